"""Cross-document substring deduplication using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content:

1. Documents are partitioned into *blocks* of a few megabytes. The *anchor* (minimizer) of a window
   of words is the minimum hash of its n-grams, so identical windows have the same anchor.
2. Document frequencies are computed per anchor. A window whose anchor occurs in only one document
   cannot be a duplicate.
3. Consecutive windows with the same anchor form a *passage*, which is routed to that anchor's
   shard. To avoid skew, windows with a hot anchor are routed individually by their full hash.
4. Each shard builds an FM-index of its passages and queries it with the same passages. It emits
   the intervals where the matching statistic against earlier documents reaches the window length.
5. Each block removes those intervals from its documents.

Hashes are used only for routing. Every removal is verified by comparing the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import IntegralType, NullType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkhealth.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    numpy_to_binary,
    binary_to_numpy,
)
from linkhealth.llm.columns import quote_identifier
from linkhealth.llm.fm_index import FMIndex
from linkhealth.llm.words import TokenizedTexts, ngram_hashes
from linkhealth.operators.skew import skew_join
from linkhealth.sources.scratch import materialize

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_RESULT_COLUMNS = ("n_words", "n_removed", "removed_spans")

# An anchor and its document count are packed into one 64-bit value. The count saturates.
_COUNT_BITS = 12
_MAX_COUNT = (1 << _COUNT_BITS) - 1

# A range of word positions, relative to the start of a block.
_INTERVAL_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])

# Maximum windows per passage, since periodic text can keep the same anchor indefinitely.
_PASSAGE_WINDOWS = 32

# Above this many blocks per task, use more partitions than `spark.sql.shuffle.partitions`.
_BLOCKS_PER_TASK = 16

_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 1 << 22,
    common_anchor_docs: int = 1_000,
    held_passages: int = 200_000,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, so the earliest document keeps its copy. Repeats that occur only within one
    document are retained.

    Every row is returned with its deduplicated `text`, plus `n_words`, `n_removed` and
    `removed_spans`, the half-open ranges of removed word positions. A word is removed with its
    trailing whitespace; all other bytes are preserved. Null, empty and short texts are unchanged.
    Rows with the same id are not deduplicated against each other, and a null id is treated as the
    largest id. Empty input gives empty output. Existing columns with an output name are replaced.

    Args:
        docs: Documents with an integer `doc_id` and `text`. Other id types are rejected.
        window: Minimum length of a duplicate to remove, in words.
        block_bytes: Target text size a task holds in memory. Larger documents are not split.
        common_anchor_docs: Document count at which an anchor is hot and spread across shards.
        held_passages: Number of passages a task buffers before deduplicating them.

    The last three arguments affect only the execution plan, never the result.
    """
    if window < 1 or not 2 <= common_anchor_docs <= _MAX_COUNT:
        raise ValueError(
            f"window must be positive and common_anchor_docs 2 to {_MAX_COUNT}"
        )
    if not isinstance(
        docs.select("doc_id").schema[0].dataType, IntegralType | NullType
    ):
        raise TypeError("doc_id must be an integer, as the smaller id keeps a passage")
    docs = docs.drop(*_RESULT_COLUMNS)
    rows = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
        col("text").cast("string").cast("binary").alias("text"),
        struct(*map(quote_identifier, docs.drop("text").columns)).alias("others"),
    )
    n_bytes, n_repeated_bytes = _measure_input_bytes(rows)
    steps = _Steps(
        window, n_bytes // block_bytes + 1, common_anchor_docs, held_passages
    )
    deduplicate = (
        _deduplicate_passages_in_distinct_rows
        if n_repeated_bytes > block_bytes
        else _deduplicate_passages
    )
    return (
        deduplicate(rows, steps)
        .select("others.*", col("text").cast("string"), *_RESULT_COLUMNS)
        .select(*map(quote_identifier, docs.columns), *_RESULT_COLUMNS)
    )


def _measure_input_bytes(rows: DataFrame) -> tuple[int, int]:
    """Estimate the total bytes, and the maximum bytes per id excluding that id's longest row."""
    size = zeroifnull(length("text")) + 64
    id_sizes = rows.groupBy("doc_id").agg(
        F.sum(size).alias("total"), F.max(size).alias("longest")
    )
    total, repeated = id_sizes.agg(
        F.sum("total"), F.max(col("total") - col("longest"))
    ).first()
    return total or 0, repeated or 0


def _deduplicate_passages_in_distinct_rows(
    rows: DataFrame, steps: "_Steps"
) -> DataFrame:
    """Run `_deduplicate_passages` on distinct rows and join back, to avoid skewed blocks."""
    join_key = struct("doc_id", sha2("text", 256).alias("digest"))
    distinct = materialize(
        rows.select("doc_id", "text").distinct().withColumn("others", join_key)
    )
    deduped = _deduplicate_passages(distinct, steps).withColumnRenamed("others", "key")
    return skew_join(
        rows.select(join_key.alias("key"), "others"), deduped, "key", "left"
    ).drop("key")


def _deduplicate_passages(rows: DataFrame, steps: "_Steps") -> DataFrame:
    """Transform `doc_id, text, others` into `others`, deduplicated `text` and removal stats."""
    # All three consumers of the blocks read the same columns, so they reuse one shuffle.
    block_id = pmod(xxhash64("doc_id", "text"), steps.n_blocks)
    rows = rows.select(block_id.cast("int").alias("block"), "*")
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min(steps.n_blocks, shuffle_partitions), steps.n_blocks // _BLOCKS_PER_TASK
    )

    def group_by_id(id_col: str, df: DataFrame) -> GroupedData:
        # Blocks and shards are evenly sized, so round-robin by id balances better than hashing.
        return df.repartitionById(n_partitions, col(id_col)).groupBy(id_col)

    def cogroup_with_blocks(df: DataFrame) -> PandasCogroupedOps:
        return group_by_id("block", rows.toDF(*rows.columns)).cogroup(
            group_by_id("block", df)
        )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return steps.search(batches)

    anchors = group_by_id("block", rows).applyInArrow(
        lambda block: steps.anchors(block), "bucket int, block int, anchors binary"
    )
    shared_anchors = group_by_id("bucket", anchors).applyInArrow(
        _find_shared_anchors, "block int, anchors binary"
    )
    passages = cogroup_with_blocks(shared_anchors).applyInArrow(
        lambda block, anchor_counts: steps.passages(block, anchor_counts),
        "shard int, passage binary, doc_id long, block int, intervals binary",
    )
    duplicates = group_by_id("shard", passages).applyInArrow(
        search_shard, "block int, intervals binary"
    )
    schema = StructType(
        [rows.schema["others"], *StructType.fromDDL(f"text binary, {_RESULT_SCHEMA}")]
    )
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return cogroup_with_blocks(duplicates).applyInArrow(
        lambda block, intervals: _remove_intervals(block, intervals).cast(arrow_schema),
        schema,
    )


@dataclass(frozen=True)
class _Steps:
    """Per-block and per-shard processing steps. The shard count equals the block count."""

    window: int
    n_blocks: int
    common_anchor_docs: int
    held_passages: int

    def anchors(self, block: pa.Table) -> pa.Table:
        """Return a block's anchors and their document counts, packed into one row per bucket."""
        words = TokenizedTexts(block["text"].combine_chunks())
        doc_idx, _, _, anchors = self._stretches(words, words.hashes())
        order = np.argsort(anchors, kind="stable")
        doc_idx, anchors = doc_idx[order], anchors[order]
        anchors, counts = np.unique(
            anchors[_find_group_starts(anchors, doc_idx)], return_counts=True
        )
        buckets, payloads = _pack_by_key(
            anchors % (self.n_blocks // 8 + 1), _pack_anchor_counts(anchors, counts)
        )
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table({"bucket": buckets, "block": block_ids, "anchors": payloads})

    def passages(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's passages that have shared anchors and assign each to a shard.

        A passage duplicated within the block is emitted only for its earliest document. Later
        duplicates are emitted as interval-only rows with a null passage.
        """
        block = _in_order(block)
        words = TokenizedTexts(block["text"].combine_chunks())
        starts, n_windows, shard_keys = self._routed(
            words, _unpack_values(shared_anchors["anchors"], np.uint64)[0]
        )
        lengths = n_windows + self.window - 1
        doc_ids = block["doc_id"].to_numpy()[
            np.searchsorted(words.bounds, starts, "right") - 1
        ]
        block_id, tables = block["block"][0], []
        for chunk in np.array_split(
            np.arange(len(starts)), len(starts) // self.held_passages + 1
        ):
            intervals = _build_intervals(starts[chunk], starts[chunk] + lengths[chunk])
            table = pa.table(
                {
                    "shard": (shard_keys[chunk] % self.n_blocks).astype(np.int32),
                    "passage": words.joined(starts[chunk], lengths[chunk]),
                    "doc_id": doc_ids[chunk],
                    "block": pa.repeat(block_id, len(chunk)),
                    "intervals": numpy_to_binary(intervals, np.arange(len(chunk) + 1)),
                }
            )
            is_duplicate = _is_later_duplicate(table)
            duplicates = {
                "shard": block_id,
                "block": block_id,
                "intervals": intervals[is_duplicate].tobytes(),
            }
            tables += [
                table.filter(~is_duplicate),
                pa.Table.from_pylist([duplicates], table.schema),
            ]
        return pa.concat_tables(tables)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the intervals in a shard that also occur in an earlier document, keyed by block.

        The same passage can arrive from every block. Whenever the buffer fills, later duplicates
        are flushed immediately, so memory usage scales with the number of distinct passages.
        """
        buffer, n_new_rows = [], 0
        for batch in batches:
            is_resolved = batch["passage"].is_null()
            yield batch.filter(is_resolved).select(["block", "intervals"])
            buffer.append(batch.filter(pc.invert(is_resolved)))
            n_new_rows += batch.num_rows
            if n_new_rows > self.held_passages:
                passages = pa.concat_batches(buffer)
                is_duplicate = _is_later_duplicate(pa.table(passages))
                yield passages.filter(is_duplicate).select(["block", "intervals"])
                buffer = [passages.filter(~is_duplicate)]
                n_new_rows = 0
        if (passages := pa.Table.from_batches(buffer)).num_rows:
            yield self._matches(passages)

    def _matches(self, passages: pa.Table) -> pa.RecordBatch:
        distinct, codes, min_doc_ids = _distinct_passages(passages)
        word_lists = pc.split_pattern(distinct, b" ")
        word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
        lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
        doc_ranks = np.unique(min_doc_ids, return_inverse=True)[1]
        index = FMIndex(word_ids, lengths, doc_ranks)

        # All later duplicates of a passage have the same matching statistics, so query only one.
        is_duplicate = passages["doc_id"].to_numpy() > min_doc_ids[codes]
        query_keys, query_idx = np.unique(2 * codes + is_duplicate, return_inverse=True)
        codes, is_duplicate = np.divmod(query_keys, 2)
        word_ids = word_ids[
            concat_ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        ]
        match_lengths = index.matching_statistics(
            word_ids, lengths[codes], doc_ranks[codes] + is_duplicate, self.window
        )
        run_offsets, run_starts, run_ends = _find_segment_runs(
            match_lengths >= self.window, lengths_to_offsets(lengths[codes])
        )

        n_runs = np.diff(run_offsets)[query_idx]
        run_idx = concat_ranges(run_offsets[query_idx], n_runs)
        passage_starts = np.repeat(
            _unpack_values(passages["intervals"], _INTERVAL_DTYPE)[0]["start"], n_runs
        )
        block_ids, payloads = _pack_by_key(
            np.repeat(passages["block"].to_numpy(), n_runs),
            _build_intervals(
                passage_starts + run_starts[run_idx] + 1 - self.window,
                passage_starts + run_ends[run_idx],
            ),
        )
        return pa.record_batch({"block": block_ids, "intervals": payloads})

    def _stretches(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start, window count and anchor of each same-anchor run."""
        ngram_size = max(self.window // 2, 1)
        ngrams = ngram_hashes(hashes, ngram_size) >> _COUNT_BITS
        anchors = ngrams[: max(len(words) - self.window + 1, 0)].copy()
        for shift in range(1, self.window - ngram_size + 1):
            np.minimum(anchors, ngrams[shift : shift + len(anchors)], out=anchors)
        n_windows = np.maximum(np.diff(words.bounds) - self.window + 1, 0)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        doc_idx = np.repeat(np.arange(len(n_windows)), n_windows)
        anchors = anchors[starts]
        run_starts = _find_group_starts(anchors, doc_idx)
        return (
            doc_idx[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
            anchors[run_starts],
        )

    def _routed(
        self, words: TokenizedTexts, shared_anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start position, window count and shard key of each candidate passage."""
        hashes = words.hashes()
        _, starts, n_windows, anchors = self._stretches(words, hashes)
        anchor_idx = pc.index_in(anchors, pa.array(shared_anchors >> _COUNT_BITS))
        doc_counts = (
            pa.array(shared_anchors & _MAX_COUNT)
            .take(anchor_idx)
            .fill_null(0)
            .to_numpy()
        )
        is_hot = doc_counts >= self.common_anchor_docs
        stride = np.where(is_hot, 1, _PASSAGE_WINDOWS)
        n_passages = np.where(doc_counts > 0, -(-n_windows // stride), 0)

        run_idx = np.repeat(np.arange(len(starts)), n_passages)
        offsets = concat_ranges(np.zeros_like(starts), n_passages) * stride[run_idx]
        starts = starts[run_idx] + offsets
        shard_keys = anchors[run_idx]
        is_hot = is_hot[run_idx]
        shard_keys[is_hot] = ngram_hashes(hashes, self.window)[starts[is_hot]]
        return (
            starts,
            np.minimum(n_windows[run_idx] - offsets, stride[run_idx]),
            shard_keys,
        )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple documents, with their document counts."""
    anchor_counts, sizes = _unpack_values(bucket["anchors"], np.uint64)
    anchors = anchor_counts >> _COUNT_BITS
    codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, anchor_counts & _MAX_COUNT)[codes]
    shared_idx = np.flatnonzero(totals > 1)
    source_blocks = np.repeat(bucket["block"].to_numpy(), sizes)
    block_ids, payloads = _pack_by_key(
        source_blocks[shared_idx],
        _pack_anchor_counts(anchors[shared_idx], totals[shared_idx]),
    )
    return pa.table({"block": block_ids, "anchors": payloads})


def _remove_intervals(block: pa.Table, duplicates: pa.Table) -> pa.Table:
    """Remove the duplicate intervals from the documents in a block."""
    block = _in_order(block)
    texts = block["text"].combine_chunks()
    words = TokenizedTexts(texts)
    intervals, _ = _unpack_values(duplicates["intervals"], _INTERVAL_DTYPE)
    start_counts = np.bincount(intervals["start"], minlength=len(words) + 1)
    end_counts = np.bincount(intervals["end"], minlength=len(words) + 1)
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    span_offsets, starts, ends = _find_segment_runs(is_covered, words.bounds)
    doc_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
    deduped_texts = words.without(doc_starts + starts, doc_starts + ends)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "others": block["others"],
            "text": pc.if_else(texts.is_null(), texts, deduped_texts),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _in_order(block: pa.Table) -> pa.Table:
    """Sort a block so that word positions are deterministic regardless of shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _distinct_passages(passages: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct passages, each row's dictionary code and each passage's minimum `doc_id`."""
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, passages["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _is_later_duplicate(passages: pa.Table) -> np.ndarray:
    _, codes, min_doc_ids = _distinct_passages(passages)
    return passages["doc_id"].to_numpy() > min_doc_ids[codes]


def _find_segment_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find the runs of true values within each segment delimited by `offsets`.

    Returns per-segment offsets into the runs, and each run's segment-relative start and end.
    """
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    padded_offsets = offsets + np.arange(len(offsets))
    run_offsets = np.searchsorted(starts, padded_offsets)
    segment_starts = np.repeat(padded_offsets[:-1], np.diff(run_offsets))
    return run_offsets, starts - segment_starts, ends - segment_starts


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _pack_anchor_counts(anchors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return anchors << _COUNT_BITS | np.minimum(counts, _MAX_COUNT).astype(np.uint64)


def _build_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([starts, ends], _INTERVAL_DTYPE)


def _pack_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and one binary payload of values per key, to reduce shuffle size."""
    order = np.argsort(keys)
    starts = _find_group_starts(keys[order])
    payloads = numpy_to_binary(values[order], np.append(starts, len(keys)))
    return keys[order[starts]].astype(np.int32), payloads


def _unpack_values(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary payloads into a flat array of values and the value count of each payload."""
    data, offsets = binary_to_numpy(payloads.combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
