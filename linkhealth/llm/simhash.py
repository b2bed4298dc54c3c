"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi et
al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linkhealth.llm.batches import lengths_to_offsets, concat_ranges
from linkhealth.llm.columns import text_bytes
from linkhealth.llm.forests import merge_components
from linkhealth.operators.components import connected_components
from linkhealth.operators.skew import skew_join
from linkhealth.sources.lookup import split_by_bloom_filter
from linkhealth.sources.scratch import materialize

_SEED = 42

# Per-task buffer limits for shingle hashes, candidate pairs and edges.
_MAX_BUFFERED_SHINGLES = (1 << 16) - 1
_MAX_BUFFERED_PAIRS = 1 << 20
_MAX_BUFFERED_LINKS = 1 << 18

_COMPARISONS_PER_TASK = 1 << 30
_MAX_TASKS = 200_000


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Cluster near duplicates and return `doc_id, fingerprint, component_id` for every row.

    Fingerprints within a Hamming distance of `max_distance` are connected, and `component_id` is
    the minimum `doc_id` in the row's connected component. Exact duplicates share a fingerprint,
    which is searched only once. Null texts and texts without words get fingerprint 0 and are
    clustered like any other. Rows with duplicate or null ids are clustered by their own text; a
    component with only null ids has a null `component_id`. Empty input gives empty output. Texts
    are never truncated, and other columns are ignored regardless of their names.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, n_segments)
    )
    roots = components.select(col("node").alias("fingerprint"), "root")
    nodes_with_root = skew_join(nodes, roots, "fingerprint", "left")
    nodes_with_root = nodes_with_root.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = skew_join(nodes_with_root, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, n_segments: int = 2
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of near duplicates.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    as a retained document are all retained; use exact deduplication to remove them. Empty input
    gives empty output. Texts are never truncated, and all columns are returned unchanged
    regardless of their names.
    """
    doc_key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(text_bytes()).alias("text_hash"),
    ).alias("doc_id")
    keyed_texts = docs.select(doc_key, "text")
    clusters = group_near_duplicates(
        keyed_texts, shingle_words, max_distance, n_segments
    )
    duplicates = materialize(
        clusters.filter("doc_id != component_id").select("doc_id").distinct()
    )
    keyed_rows = docs.select(doc_key, struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(keyed_rows, duplicates, "doc_id")
    return unmatched.union(
        skew_join(candidates, duplicates, "doc_id", "left_anti")
    ).select("row.*")


def simhash(shingle_words: int = 3, column: str = "text") -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Shingles are hashed
    with XXH64 and weighted by frequency; a bit is set if a strict majority of the hashes set it.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return compute_fingerprints(text_bytes(column))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_BUFFERED_SHINGLES):
        bits = np.unpackbits(
            hashes[start : start + _MAX_BUFFERED_SHINGLES].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    cell_size: int = 1_024,
) -> DataFrame:
    """Return edges `a, b` that connect distinct fingerprints into near-duplicate clusters.

    Two fingerprints within a Hamming distance of `max_distance` must have a segment that differs
    in at most `max_distance // n_segments` bits. Each fingerprint therefore probes a Hamming ball
    of that radius around each of its segments, and candidates are verified on the full distance.

    Hot index keys are salted into cells of about `cell_size` fingerprints, and cell pairs are
    distributed across tasks. Verified pairs are never shuffled: each task emits only their
    spanning forest, which has the same connected components.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = np.zeros((2, 0), np.int64)
        for a, b in chain.from_iterable(map(_iter_candidate_pairs, batches)):
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            forest = _spanning_forest(np.hstack([forest, [a[is_match], b[is_match]]]))
            if forest.shape[1] > _MAX_BUFFERED_LINKS:
                yield pa.record_batch(list(forest), names=["a", "b"])
                forest = forest[:, :0]
        yield pa.record_batch(list(forest), names=["a", "b"])

    cell_pairs = build_candidate_cell_pairs(
        fingerprints, max_distance, n_segments, cell_size
    )
    return cell_pairs.mapInArrow(verify_candidates, "a long, b long")


def build_candidate_cell_pairs(
    fingerprints: DataFrame, max_distance: int, n_segments: int, cell_size: int
) -> DataFrame:
    """Return `queries, candidates, is_same` for each cell pair to compare, evenly partitioned."""
    if n_segments not in (2, 4, 8) or max_distance < 0:
        raise ValueError("segments must be 2, 4 or 8, and max_distance not negative")
    width = 64 // n_segments
    segment_keys = [
        shiftright("fingerprint", i * width).bitwiseAND((1 << width) - 1) + (i << width)
        for i in range(n_segments)
    ]
    probe_masks = [
        sum(1 << bit for bit in bits)
        for radius in range(max_distance // n_segments + 1)
        for bits in combinations(range(width), radius)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*segment_keys)).alias("key")
    )
    key_counts = entries.groupBy("key").agg(count("*").alias("size"))
    n_cells = ceil(col("size") / cell_size)
    index = materialize(
        skew_join(entries, key_counts, "key")
        .groupBy("key", pmod(xxhash64("fingerprint"), n_cells).alias("cell"))
        .agg(collect_list("fingerprint").alias("candidates"))
    )

    # Hamming distance is symmetric, so only probe keys up to the query's own key and, within
    # that key, cells up to the query's own cell.
    query_cols = ["own_key", "own_cell"]
    is_same_key = col("key") == col("own_key")
    probes = (
        index.toDF(*query_cols, "queries")
        .withColumn("key", explode(lit(probe_masks)))
        .withColumn("key", col("own_key").bitwiseXOR(col("key")))
        .filter(col("key") <= col("own_key"))
    )
    hits = materialize(
        skew_join(probes, key_counts, "key").filter(~is_same_key | (col("size") > 1))
    )

    # Size partitions by comparison count. AQE only sees bytes and would coalesce them into one.
    n_comparisons = hits.agg(
        F.sum(size("queries") * col("size").cast("double"))
    ).first()[0]
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions,
        min(int(n_comparisons or 0) // _COMPARISONS_PER_TASK, _MAX_TASKS),
    )
    last_cell = when(is_same_key, col("own_cell")).otherwise(n_cells - 1)
    cell_probes = hits.repartition(n_partitions, *query_cols).withColumn(
        "cell", explode(sequence(lit(0), last_cell))
    )
    is_same_cell = is_same_key & (col("cell") == col("own_cell"))
    cell_pairs = skew_join(cell_probes, index, ["key", "cell"]).repartition(
        n_partitions, *query_cols, "key", "cell"
    )
    return cell_pairs.select("queries", "candidates", is_same_cell.alias("is_same"))


def _iter_candidate_pairs(
    matches: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query-candidate pairs in chunks, skipping self and mirrored pairs within a cell."""
    queries, candidates = (
        matches[name].flatten().to_numpy() for name in ("queries", "candidates")
    )
    n_queries = matches["queries"].value_lengths().to_numpy()
    offsets = lengths_to_offsets(matches["candidates"].value_lengths().to_numpy())
    row_idx = np.repeat(np.arange(len(matches)), n_queries)
    is_same_cell = matches["is_same"].to_numpy(zero_copy_only=False)[row_idx]
    starts = offsets[row_idx] + is_same_cell * concat_ranges(
        np.ones_like(n_queries), n_queries
    )
    counts = offsets[row_idx + 1] - starts
    splits = (
        np.flatnonzero(np.diff(lengths_to_offsets(counts)[:-1] // _MAX_BUFFERED_PAIRS))
        + 1
    )
    for chunk in np.split(np.arange(len(queries)), splits):
        yield np.repeat(queries[chunk], counts[chunk]), candidates[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = merge_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])
