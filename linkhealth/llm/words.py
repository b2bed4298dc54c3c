"""Vectorized word tokenization that represents words as UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkhealth.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    numpy_to_binary,
    binary_to_numpy,
)

# An odd multiplier: the 64-bit golden ratio constant.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of binary texts split into words, indexed consecutively across the batch.

    A word is a run of bytes other than ASCII whitespace. A null text has no words.

    Attributes:
        bounds: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self._data, self._offsets = binary_to_numpy(terminated)
        self._starts, self._ends = find_true_runs(
            (self._data != 0x20) & (self._data - 0x09 > 0x0D - 0x09)
        )
        self.bounds = np.searchsorted(self._starts, self._offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=1)

        def hash_lane(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            n_remaining = n_remaining.astype(np.uint64)
            return mix64(
                (uint64_view[starts] << 8 * (8 - np.minimum(n_remaining, 8)))
                + n_remaining
            )

        lengths = self._ends - self._starts
        hashes = hash_lane(self._starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_lanes = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_lanes)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_lanes)
        np.add.at(
            hashes,
            word_idx,
            hash_lane(self._starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each given range with single spaces."""
        boundaries = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        words = numpy_to_binary(self._data, boundaries).take(
            2 * concat_ranges(starts, lengths)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), words), b" "
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given word ranges and their trailing whitespace removed.

        The ranges must be disjoint and sorted, and each must lie within one text.
        """
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        text_ends = self._offsets[1:] - 1
        next_word_offsets = np.append(self._starts, len(self._data))[ends]
        n_bytes = (
            np.minimum(next_word_offsets, text_ends[text_idx]) - self._starts[starts]
        )
        keep_mask = np.ones(len(self._data), bool)
        keep_mask[concat_ranges(self._starts[starts], n_bytes)] = False
        keep_mask[text_ends] = False
        lengths = np.diff(self._offsets) - 1
        np.subtract.at(lengths, text_idx, n_bytes)
        return numpy_to_binary(self._data[keep_mask], lengths_to_offsets(lengths))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive words."""
    n_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)
