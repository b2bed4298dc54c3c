"""BPE encoding and decoding, with cached encoding of text repeated across documents.

Texts are split with content-defined chunking: a boundary is placed wherever a rolling hash of the
last 32 bytes falls below a threshold, so a repeated passage is split the same way at any position.
Each distinct chunk is encoded once. A boundary may fall inside a word, so the text around it is
re-encoded in a window that expands until its token ids match those of the chunks on both sides.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    xxhash64,
)
from tokenizers import Tokenizer

from linkhealth.llm.batches import (
    BatchFunction,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    replace_column,
    numpy_to_binary,
    binary_to_numpy,
)
from linkhealth.llm.tokenizer import (
    TOKEN_ID,
    BroadcastTokenizer,
    WordCachingTokenizer,
    to_valid_utf8,
)

_AVERAGE_CHUNK = 512
_SHORTEST_CHUNK = 32
_MAX_SHARED_CHUNK_BYTES = 4_096

# Per-byte random values for the Gear hash from Xia et al., "FastCDC" (2016).
_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    shared_chunks: int = 8_192,
    decoded: bool = False,
) -> DataFrame:
    """Replace `text` with `ids`, identical to the tokenizer's output without special tokens.

    Token ids are packed into one binary value as little-endian unsigned 32-bit integers. Null or
    empty text produces no tokens. Rows are encoded independently, regardless of document id, and
    empty input produces empty output. Text is never truncated. Input columns that share a name with
    an output column are overwritten.

    Args:
        docs: DataFrame with a `text` column.
        tokenizer_path: Path to a `tokenizers` file. Truncation and padding settings are ignored.
        shared_chunks: Number of most frequent chunks (at most 4 KiB each) to encode once for the
            whole corpus and broadcast. Finding them takes two extra scans; pass 0 to skip this.
            All other chunks are cached per task. Does not affect the result.
        decoded: Whether to add a `decoded` column with the text decoded from the token ids.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _encode_frequent_chunks(docs, tokenizer, shared_chunks) if shared_chunks else {}
    )

    def make_batch_fn() -> BatchFunction:
        encoder = ChunkEncoder(tokenizer.caching(), broadcast_cache.value)
        if not decoded:
            return lambda texts: [encoder.encode(texts)]
        return lambda texts: [
            ids := encoder.encode(texts),
            _decode(tokenizer.plain(), ids),
        ]

    schema = "ids binary, decoded string" if decoded else "ids binary"
    return replace_column(docs, "text", to_valid_utf8(), schema, make_batch_fn)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with decoded `text`, keeping special tokens. Null is treated as empty."""
    tokenizer = BroadcastTokenizer(encoded.sparkSession, tokenizer_path)

    def make_batch_fn() -> BatchFunction:
        return lambda ids: [_decode(tokenizer.plain(), ids)]

    return replace_column(
        encoded, "ids", coalesce("ids", lit(b"")), "text string", make_batch_fn
    )


def _decode(tokenizer: Tokenizer, ids: pa.Array) -> pa.Array:
    sequences = (np.frombuffer(value.as_buffer(), TOKEN_ID).tolist() for value in ids)
    return pa.array(
        (tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences),
        pa.string(),
    )


def _encode_frequent_chunks(
    docs: DataFrame, tokenizer: BroadcastTokenizer, limit: int
) -> dict[bytes, bytes]:
    """Map the `limit` most frequent repeated chunks to token ids. Counting shuffles only hashes."""

    def split_into_chunks(texts: pa.Array) -> list[pa.Array]:
        data, offsets = binary_to_numpy(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, offsets), numpy_to_binary(data, boundaries)
            )
        ]

    def make_batch_fn() -> BatchFunction:
        return lambda texts: [texts, tokenizer.caching().encode(texts)]

    docs = docs.select("text")
    chunks = (
        replace_column(
            docs,
            "text",
            to_valid_utf8(),
            "chunks array<binary>",
            lambda: split_into_chunks,
        )
        .select(explode("chunks").alias("chunk"))
        .filter(length("chunk") <= _MAX_SHARED_CHUNK_BYTES)
        .withColumn("digest", xxhash64("chunk"))
    )
    counts = chunks.groupBy("digest").count().filter(col("count") > 1)
    top_digests = broadcast(counts.orderBy(desc("count"), "digest").limit(limit))
    frequent_chunks = (
        chunks.join(top_digests, "digest", "left_semi").select("chunk").distinct()
    )
    encoded = replace_column(
        frequent_chunks,
        "chunk",
        col("chunk"),
        "chunk binary, ids binary",
        make_batch_fn,
    )
    return dict(zip(*encoded.toArrow().to_pydict().values()))


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of chunk boundaries in UTF-8 texts, including the text boundaries."""
    rolling_hash = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8, 16):
        rolling_hash[width:] += rolling_hash[:-width] << width
    boundaries = np.flatnonzero(rolling_hash < (1 << 32) // _AVERAGE_CHUNK)
    boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
    text_starts = offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    boundaries = boundaries[boundaries - text_starts >= _SHORTEST_CHUNK]
    return np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= _SHORTEST_CHUNK], offsets
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, caching each chunk's token ids.

    Args:
        tokenizer: Tokenizer for uncached chunks and the windows around chunk boundaries.
        known: Precomputed token ids, keyed by chunk.
        cache_bytes: Bytes of additional entries to cache before resetting the cache to `known`.
    """

    def __init__(
        self,
        tokenizer: WordCachingTokenizer,
        known: Mapping[bytes, bytes],
        cache_bytes: int = 1 << 25,
    ):
        self._tokenizer = tokenizer
        self._known = known
        self._cache_bytes = cache_bytes
        self._cache, self._n_cached_bytes = dict(known), 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text in a binary array."""
        data, offsets = binary_to_numpy(texts)
        boundaries = find_chunk_boundaries(data, offsets)
        draft_ids, draft_offsets = _flatten_ids(
            self._encode_chunks(numpy_to_binary(data, boundaries).to_pylist())
        )
        text_idx, starts, ends, patches = self._repairs(
            data, offsets, boundaries, draft_ids, draft_offsets
        )

        patch_ids, patch_offsets = _flatten_ids(patches)
        spans = np.empty((2, 2 * len(starts) + 1), np.int64)
        spans[:, ::2] = np.append(0, ends), np.append(starts, len(draft_ids))
        spans[:, 1::2] = (
            len(draft_ids) + patch_offsets[:-1],
            len(draft_ids) + patch_offsets[1:],
        )
        ids = np.concatenate([draft_ids, patch_ids])[
            concat_ranges(spans[0], spans[1] - spans[0])
        ]
        lengths = np.diff(draft_offsets[np.searchsorted(boundaries, offsets)])
        np.add.at(lengths, text_idx, np.diff(patch_offsets) - (ends - starts))
        return numpy_to_binary(ids, lengths_to_offsets(lengths))

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        if self._n_cached_bytes > self._cache_bytes:
            self._cache, self._n_cached_bytes = dict(self._known), 0
        uncached = [
            chunk for chunk in dict.fromkeys(chunks) if chunk not in self._cache
        ]
        ids = self._tokenizer.encode(pa.array(uncached, pa.binary()))
        self._cache.update(zip(uncached, ids.to_pylist()))
        self._n_cached_bytes += sum(map(len, uncached)) + ids.nbytes
        return pa.array([self._cache[chunk] for chunk in chunks], pa.binary())

    def _repairs(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        boundaries: np.ndarray,
        draft_ids: np.ndarray,
        draft_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Re-encode windows around the chunk boundaries inside each text.

        Returns each window's text index, the start and end of the `draft_ids` range it replaces,
        and its token ids. Windows are aligned to word starts, and overlapping windows are merged.
        """
        word_starts = self._tokenizer.word_starts(data, offsets)
        inner_idx = np.flatnonzero(~np.isin(boundaries, offsets))
        text_idx = np.searchsorted(offsets, boundaries[inner_idx]) - 1
        # A word start on a chunk's last byte could not be detected when the chunk was encoded.
        prev_word = np.searchsorted(word_starts, boundaries[inner_idx] - 1) - 1
        next_word = np.searchsorted(word_starts, boundaries[inner_idx], "right")
        margin = np.zeros(len(inner_idx), np.int64)
        while True:
            left = np.maximum(
                word_starts.take(prev_word - margin, mode="clip"), offsets[text_idx]
            )
            right = np.minimum(
                word_starts.take(next_word + margin, mode="clip"), offsets[text_idx + 1]
            )
            left = np.minimum.accumulate(left[::-1])[::-1]
            right = np.maximum.accumulate(right)
            is_first = left >= np.append(0, right)[:-1]
            first = np.flatnonzero(is_first)
            last = np.flatnonzero(np.roll(is_first, -1))
            left, right = left[first], right[last]

            # Encode each full window, then its overlap with its first chunk, then with its last.
            span_starts = np.concatenate([left, left, boundaries[inner_idx[last]]])
            span_lengths = (
                np.concatenate([right, boundaries[inner_idx[first]], right])
                - span_starts
            )
            texts = numpy_to_binary(
                data[concat_ranges(span_starts, span_lengths)],
                lengths_to_offsets(span_lengths),
            )
            encoded_spans = self._tokenizer.encode(texts)
            ids, id_offsets = _flatten_ids(encoded_spans)
            n_new, n_before, n_after = np.diff(id_offsets).reshape(3, -1)
            starts = draft_offsets[inner_idx[first]] - n_before
            ends = draft_offsets[inner_idx[last]] + n_after

            new_ends = np.cumsum(n_new)
            new_ids = np.append(ids, 0)
            old_ids = np.append(draft_ids, 0)
            edges_match = (left == offsets[text_idx[first]]) | (
                new_ids[new_ends - n_new] == old_ids[starts]
            )
            edges_match &= (right == offsets[text_idx[first] + 1]) | (
                new_ids[new_ends - 1] == old_ids[ends - 1]
            )
            if edges_match.all():
                return text_idx[first], starts, ends, encoded_spans[: len(first)]
            margin = np.where(
                edges_match[np.cumsum(is_first) - 1], margin, 2 * margin + 1
            )


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_numpy(ids)
    return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
