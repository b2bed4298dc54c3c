"""An FM-index over passages of word ids, with search vectorised across passages.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Claude and
Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from linkhealth.llm.batches import lengths_to_offsets, concat_ranges

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of small integers, stored level by level as packed bits with rank directories."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            is_one = (values >> shift & 1).astype(bool)
            padded = np.concatenate([is_one, np.zeros(64 - len(values) % 64, bool)])
            bits = np.packbits(padded, bitorder="little").view("<u8")
            directory = lengths_to_offsets(np.bitwise_count(bits)).astype(np.int32)
            self._levels.append(
                (shift, bits, directory, len(values) - int(directory[-1]))
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    @property
    def nbytes(self) -> int:
        """Size of the bit vectors and rank directories in bytes."""
        return sum(
            bits.nbytes + directory.nbytes for _, bits, directory, _ in self._levels
        )

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaf level, following the bits of each value.

        For a given value, the difference between two results is its number of occurrences between
        the two positions.
        """
        for shift, bits, directory, n_zeros in self._levels:
            ones = _rank1(bits, directory, positions)
            zeros = positions - ones
            positions = zeros + (values >> shift & 1) * (n_zeros + ones - zeros)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval, given a row of starts and a row of ends."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for shift, bits, directory, n_zeros in self._levels:
            ones = _rank1(bits, directory, intervals)
            zeros = intervals - ones
            only_ones = (zeros[0] == zeros[1]).astype(np.int64)
            min_values |= only_ones << shift
            intervals = zeros + only_ones * (n_zeros + ones - zeros)
        return min_values


def _rank1(
    bits: np.ndarray, directory: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return directory.take(word_idx) + np.bitwise_count(
        bits.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
    )


class FMIndex:
    """An index of passages and their owner ids, stored as two wavelet trees.

    One tree holds the Burrows-Wheeler transform and the other the owner of each sorted suffix.
    Neither the text nor the suffix array is stored.

    Args:
        word_ids: Zero-based word ids of all passages, concatenated.
        lengths: Number of words in each passage.
        owner_ids: Zero-based owner id of each passage.
    """

    def __init__(
        self, word_ids: np.ndarray, lengths: np.ndarray, owner_ids: np.ndarray
    ):
        text = np.insert(
            word_ids.astype(np.int32) + 1, lengths_to_offsets(lengths)[1:], 0
        )
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(
            np.repeat(owner_ids.astype(np.int32), lengths + 1)[suffix_array]
        )
        counts = np.bincount(text)
        leaf_offsets = self._transform.descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self._leaf_to_row = (lengths_to_offsets(counts)[:-1] - leaf_offsets).astype(
            np.int32
        )

    @property
    def nbytes(self) -> int:
        """Size of the index in bytes."""
        return self._transform.nbytes + self._owners.nbytes + self._leaf_to_row.nbytes

    def matching_statistics(
        self,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        owner_ids: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word of the query passages.

        Only matches in indexed passages with a smaller owner id count. Lengths are capped at
        `threshold`, and words too close to the start of their passage to reach it get 0.
        `word_ids` must use the same vocabulary as the index.

        Backward search runs on all passages in lockstep. When a match cannot be extended, the
        search restarts at the last word whose match length is still unresolved.
        """
        statistics = np.zeros(len(word_ids), np.int32)
        offsets = lengths_to_offsets(lengths)
        zeros = np.zeros(len(lengths), np.int64)
        searches = np.stack(
            [offsets[:-1], offsets[1:], owner_ids, zeros, zeros, zeros + self._size]
        )
        while (
            searches := searches.compress(
                searches[1] - searches[0] >= threshold, axis=1
            )
        ).size:
            (start, end, owner_id, match_length), interval = searches[:4], searches[4:]
            symbol = word_ids[end - match_length - 1].astype(np.int64) + 1
            prev_count = interval[1] - interval[0]
            interval[:] = (
                self._transform.descend(symbol, interval) + self._leaf_to_row[symbol]
            )
            found = interval[0] < interval[1]
            # The minimum owner id can only change if the interval narrowed.
            narrowed = np.flatnonzero(found & (interval[1] - interval[0] < prev_count))
            found[narrowed] = (
                self._owners.minimum(interval.take(narrowed, axis=1))
                < owner_id[narrowed]
            )
            match_length += found

            finished = np.flatnonzero(~found | (end - match_length == start))
            n_resolved = np.maximum(match_length[finished] - threshold + 1, 1)
            end[finished] -= n_resolved
            capped_lengths = np.minimum(match_length[finished], threshold)
            statistics[concat_ranges(end[finished], n_resolved)] = np.repeat(
                capped_lengths, n_resolved
            )
            searches[3:, finished] = [[0], [0], [self._size]]
        return statistics


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Passage terminators (zeros) are ranked by position."""
    is_terminator = text == 0
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + np.count_nonzero(is_terminator)
    )
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        dense_ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if dense_ranks[-1] == len(text):
            return order
        ranks[order] = dense_ranks
        prefix_length *= 2
