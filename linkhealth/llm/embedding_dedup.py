"""Near-duplicate detection for embeddings, using collision counting over sorted projections.

Collisions are counted per *tile*, a pair of vector blocks. Candidate pairs with enough collisions
are verified in the same task, so they are never shuffled. Three optimisations limit the tile count:

- Identical vectors are deduplicated before the search.
- Vectors of a large label are partitioned into cells by their most extreme projections, and blocks
  are only compared within a cell. A pair that shares several cells is assigned to the lowest one.
- Dense clusters of near-duplicates that exceed one block are covered by a *ball* whose radius is
  half the threshold angle. By the triangle inequality, any two vectors in a ball are linked, so
  they do not need to be compared.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkhealth.llm.forests import merge_components
from linkhealth.llm.projections import (
    ProjectionWindows,
    calibrate_routers,
    normalize_rows,
)
from linkhealth.operators.components import connected_components
from linkhealth.operators.skew import (
    CELL_COLUMNS,
    salt_into_cells,
    anti_join,
    find_hot_keys,
    skew_join,
)
from linkhealth.sources.lookup import split_by_bloom_filter
from linkhealth.sources.scratch import materialize

_GROUP_KEYS = ["label", "dimensions"]
_VECTOR_KEYS = ["label", "hash", "second_hash"]
_NO_BALL = -1

# Fraction of the false-negative budget allotted to collision counting. Routing gets the rest.
_WINDOW_MISS_FRACTION = 0.05

# Minimum number of sampled vectors required to form a ball.
_MIN_BALL_SAMPLES = 4

_COMPARISON_BATCH_SIZE = 256


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    n_projections: int = 40,
    block_rows: int = 8_192,
    sample_rows: int = 2_000,
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for each `vec_id, embedding, label` row.

    Rows with the same label are linked if their double-precision cosine similarity is at least
    `threshold`. `n_links` is the number of direct links, `component_id` is the smallest id in the
    row's connected component, and `kept` is true if that is the row's own id. Use a constant label
    to compare all rows.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Rows with
    duplicate or null ids are counted individually, and `component_id` is null only if every id in
    the component is null. Empty input gives empty output, and all other columns are ignored.

    Args:
        recall: Probability of finding a pair exactly at the threshold, regardless of input size.
            More similar pairs are more likely to be found, identical vectors are always found,
            and pairs below the threshold are never linked.
        block_rows: Vectors per block. A task holds about twice this many at once.
        sample_rows: Sample size for detecting balls. Missing a ball loses no links, but costs
            time quadratic in its size.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    hashed = _with_vector_hashes(vectors)
    nodes = materialize(
        hashed.filter(isnotnull("hash"))
        .groupBy(*_VECTOR_KEYS, "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("weight"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("vector")}
        )
    )
    members = nodes.select(*_GROUP_KEYS, "node", "weight", "vector")
    miss_rate = 1 - recall
    windows = ProjectionWindows.calibrated(
        threshold, 1 - miss_rate * _WINDOW_MISS_FRACTION, n_projections
    )

    hot_keys = find_hot_keys(members, _GROUP_KEYS, block_rows)
    if hot_keys is None:
        links = _find_tile_links(_assign_single_tiles(members), windows, threshold)
    else:
        routing_recall = 1 - miss_rate * (1 - _WINDOW_MISS_FRACTION)
        routed = _assign_cells_and_balls(
            members, hot_keys, threshold, routing_recall, block_rows, sample_rows
        )
        single_tiles = _assign_single_tiles(anti_join(members, hot_keys, *_GROUP_KEYS))
        tiles = single_tiles.unionByName(
            _replicate_to_tiles(routed, block_rows).select(single_tiles.columns)
        )
        links = _find_tile_links(tiles, windows, threshold).unionByName(
            _find_ball_links(routed)
        )

    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        hashed, _assign_components(nodes, materialize(links)), _VECTOR_KEYS, "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_similar_vectors(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the rows that `groups` marks as near-duplicates, preserving all columns.

    `groups` is the output of `group_similar_vectors`. `rows` can be its input or any other table
    keyed by the same `vec_id`, such as the source texts. A Bloom filter lets almost all retained
    rows skip the shuffle.

    Rows that share an id are all retained if any of them is kept. Rows whose id is null or missing
    from `groups` are also retained. No column is overwritten, and empty input gives empty output.
    """
    vec_id = col("vec_id").cast(rows.schema["vec_id"].dataType).alias("vec_id")
    keep_flags = groups.groupBy(vec_id).agg(bool_or("kept").alias("kept"))
    duplicate_ids = materialize(keep_flags.filter("NOT kept").select("vec_id"))
    packed = rows.select("vec_id", struct("*").alias("row"))
    candidates, non_candidates = split_by_bloom_filter(packed, duplicate_ids, "vec_id")
    return non_candidates.union(anti_join(candidates, duplicate_ids, "vec_id")).select(
        "row.*"
    )


def count_true_links(
    vectors: DataFrame,
    is_query: Column,
    threshold: float = 0.93,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return `vec_id, n_links` for the rows matching `is_query`, using brute-force comparison.

    Links are defined as in `group_similar_vectors`, but the counts are exact. Each task compares
    one block of distinct queries with one block of distinct vectors that have the same label.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        vector_counts = (
            rows.filter(isnotnull("hash")).groupBy(*_VECTOR_KEYS, "vector").count()
        )
        return materialize(vector_counts.withColumn("dimensions", size("vector")))

    def compare_blocks(queries: pa.Table, members: pa.Table) -> pa.Table:
        return queries.select(_VECTOR_KEYS).append_column(
            "n_near", pa.array(_count_neighbors(queries, members, threshold))
        )

    query_rows = _with_vector_hashes(vectors.filter(is_query))
    sides = salt_into_cells(
        deduplicate(query_rows),
        deduplicate(_with_vector_hashes(vectors)),
        _GROUP_KEYS,
        block_rows,
    )
    queries, members = (side.groupBy(*_GROUP_KEYS, *CELL_COLUMNS) for side in sides)
    link_counts = (
        queries.cogroup(members)
        .applyInArrow(
            compare_blocks, "label string, hash long, second_hash long, n_near long"
        )
        .groupBy(_VECTOR_KEYS)
        .agg((F.sum("n_near") - 1).alias("n_links"))
    )
    n_links = zeroifnull("n_links").alias("n_links")
    return skew_join(query_rows, link_counts, _VECTOR_KEYS, "left").select(
        "vec_id", n_links
    )


def measure_recall(
    vectors: DataFrame,
    groups: DataFrame,
    threshold: float = 0.93,
    sample_every: int = 20,
) -> DataFrame:
    """Measure the link recall of `groups`, returning one `n_queries, n_true, n_found, recall` row.

    `groups` is the output of `group_similar_vectors` for the same vectors and threshold. Rows whose
    id is divisible by `sample_every` are used as queries. Recall is 1 if they have no true links.
    """
    is_query = col("vec_id") % sample_every == 0
    true_counts = count_true_links(vectors, is_query, threshold).selectExpr(
        "n_links AS n_true"
    )
    found_counts = groups.filter(is_query).selectExpr("n_links AS n_found")
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("n_true", "n_found"))
    return (
        true_counts.unionByName(found_counts, allowMissingColumns=True)
        .agg(count("n_true").alias("n_queries"), *sums)
        .withColumn("recall", coalesce(try_divide("n_found", "n_true"), lit(1.0)))
    )


def _count_neighbors(
    queries: pa.Table, members: pa.Table, threshold: float
) -> np.ndarray:
    """Count, per query, the rows whose vector is identical or meets the similarity threshold."""
    if not (len(queries) and len(members)):
        return np.zeros(len(queries), np.int64)
    unit_vectors = _extract_unit_vectors(members)
    counts = []
    hashes = {name: members[name].to_numpy() for name in ("hash", "second_hash")}
    for batch in queries.to_batches(_COMPARISON_BATCH_SIZE):
        hash_matches = (
            batch[name].to_numpy()[:, None] == values for name, values in hashes.items()
        )
        is_neighbor = np.logical_and(*hash_matches) | (
            _extract_unit_vectors(batch) @ unit_vectors.T >= threshold
        )
        counts.append(is_neighbor @ members["count"].to_numpy())
    return np.concatenate(counts)


def _with_vector_hashes(vectors: DataFrame) -> DataFrame:
    """Identify each vector by two 64-bit hashes. `hash` is null for rows that cannot be linked."""
    vector = col("embedding")
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda value: value != 0)
    return vectors.select(
        "vec_id",
        col("label").cast("string"),
        vector.alias("vector"),
        when(is_valid, xxhash64(vector)).alias("hash"),
        xxhash64(lit(1), vector).alias("second_hash"),
    )


def _assign_single_tiles(members: DataFrame) -> DataFrame:
    """Assign each group to a single tile. Intended for groups that fit in one block."""
    zeros = dict.fromkeys(["cell", "block", "low", "high"], lit(0).cast("long"))
    return members.withColumns(
        {**zeros, "cells": array(zeros["cell"]), "ball": lit(_NO_BALL)}
    )


def _assign_cells_and_balls(
    members: DataFrame,
    hot_keys: DataFrame,
    threshold: float,
    recall: float,
    block_rows: int,
    sample_rows: int,
) -> DataFrame:
    """Return the members of the `hot_keys` groups with `cells` and `ball` columns added."""
    members = skew_join(members, hot_keys, _GROUP_KEYS)
    sample = members.orderBy(xxhash64("vector")).limit(sample_rows).toArrow()
    sizes = (
        hot_keys.groupBy("dimensions").agg(F.max("n_rows"), F.sum("n_rows")).collect()
    )
    min_samples = max(
        block_rows * len(sample) / sum(total for *_, total in sizes), _MIN_BALL_SAMPLES
    )
    # Cosine of half the threshold angle, plus a margin for rounding error.
    ball_threshold = sqrt((1 + threshold) / 2) + 1e-12
    plans = {
        dimensions: (
            calibrate_routers(
                dimensions, threshold, recall, max_group_size, block_rows
            ),
            _find_cluster_centroids(
                sample.filter(pc.field("dimensions") == dimensions),
                threshold,
                min_samples,
            ),
        )
        for dimensions, max_group_size, _ in sizes
    }
    broadcast_plans = members.sparkSession.sparkContext.broadcast(plans)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_shapes = (
                pa.table(batch)
                .group_by(["dimensions", "n_rows"])
                .aggregate([])
                .to_pylist()
            )
            for dimensions, n_rows in map(dict.values, group_shapes):
                has_shape = (pc.field("dimensions") == dimensions) & (
                    pc.field("n_rows") == n_rows
                )
                rows, (routers, centroids) = (
                    batch.filter(has_shape),
                    broadcast_plans.value[dimensions],
                )
                unit_vectors = _extract_unit_vectors(rows)
                balls = np.full(len(rows), _NO_BALL, np.int32)
                for ball, centroid in reversed(list(enumerate(centroids))):
                    balls[unit_vectors @ centroid >= ball_threshold] = ball
                cells = min(
                    routers, key=lambda router: router.copies(n_rows, block_rows)
                ).cells(unit_vectors)
                offsets = np.arange(len(cells) + 1) * cells.shape[1]
                cell_lists = pa.ListArray.from_arrays(offsets, cells.ravel())
                yield rows.append_column("cells", cell_lists).append_column(
                    "ball", pa.array(balls)
                )

    schema = f"{members.schema.toDDL()}, cells array<long>, ball int"
    return materialize(members.mapInArrow(route_batches, schema))


def _find_cluster_centroids(
    sample: pa.Table, threshold: float, min_samples: float
) -> list[np.ndarray]:
    """Return the unit centroids of clusters with at least `min_samples` vectors, largest first."""
    if not len(sample):
        return []
    unit_vectors = _extract_unit_vectors(sample)
    centroids = []
    is_neighbor = unit_vectors @ unit_vectors.T >= threshold
    while (
        in_cluster := is_neighbor[is_neighbor.sum(axis=1).argmax()].copy()
    ).sum() >= min_samples:
        centroids.append(
            normalize_rows(unit_vectors[in_cluster].sum(axis=0, keepdims=True))[0]
        )
        is_neighbor[in_cluster] = is_neighbor[:, in_cluster] = False
    return centroids


def _replicate_to_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Salt each cell into blocks and replicate each vector to its block's `low, high` tiles.

    The largest ball in a cell (the core) takes the last blocks. Core blocks are paired with every
    non-core block, but not with each other.
    """
    cell_keys = [*_GROUP_KEYS, "cell"]
    members = routed.withColumn("cell", explode("cells"))
    largest_ball = F.max(when(col("ball") != _NO_BALL, struct("count", "ball")))
    n_core = zeroifnull(largest_ball["count"])
    layouts = (
        members.groupBy(*cell_keys, "ball")
        .count()
        .groupBy(cell_keys)
        .agg(
            largest_ball["ball"].alias("core"),
            ceil(n_core / block_rows).alias("core_blocks"),
            ceil((F.sum("count") - n_core) / block_rows).alias("loose_blocks"),
        )
    )
    is_core = col("ball") == col("core")
    salt = xxhash64("node")
    n_non_core = col("loose_blocks")
    n_core = col("core_blocks")
    block = when(is_core, n_non_core + pmod(salt, n_core)).otherwise(
        pmod(salt, n_non_core)
    )
    n_partners = when(is_core, n_non_core).otherwise(n_non_core + n_core)
    return (
        skew_join(members, materialize(layouts.filter(n_non_core > 0)), cell_keys)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_tile_links(
    tiles: DataFrame, windows: ProjectionWindows, threshold: float
) -> DataFrame:
    """Return `node, n_links, root`: each vector's linked row count and component root, per tile."""

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, windows, threshold)

    by_tile = tiles.groupBy(*_GROUP_KEYS, "cell", "low", "high")
    return by_tile.applyInArrow(search, "node long, n_links long, root long")


def _search_tile(
    tile: pa.Table, windows: ProjectionWindows, threshold: float
) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    unit_vectors = _extract_unit_vectors(tile)
    cell = tile["cell"][0].as_py()
    nodes, weights, balls, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "ball", "block")
    )
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    n_queries = blocks.searchsorted(tile["low"][0].as_py(), "right")
    member_offset = blocks.searchsorted(tile["high"][0].as_py())

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    queries = unit_vectors[:n_queries]
    members = unit_vectors[member_offset:]
    for rows, columns, is_linked in (
        windows.candidates(queries, members) if len(members) else ()
    ):
        columns = columns + member_offset
        is_linked &= (rows[:, None] < columns) & (
            unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        )
        is_linked &= (balls[rows, None] != balls[columns]) | (
            balls[columns] == _NO_BALL
        )
        if not is_linked.any():
            continue
        has_link = is_linked.any(axis=1)
        rows = rows[has_link]
        is_linked = is_linked[has_link]
        is_linked &= ~_share_earlier_cell(cells[rows], cells[columns], cell)
        n_links[rows] += is_linked @ weights[columns]
        n_links[columns] += weights[rows] @ is_linked
        row_idx, col_idx = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
        roots = merge_components(roots, np.stack([rows[row_idx], columns[col_idx]]))
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _share_earlier_cell(left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    """Return a mask of the `left`, `right` row pairs that share a cell id lower than `cell`."""
    earlier_cells = np.unique(left[left < cell])

    def build_membership_matrix(cells: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(np.isin(cells, earlier_cells))
        matrix = np.zeros((len(cells), len(earlier_cells)), np.float32)
        matrix[rows, earlier_cells.searchsorted(cells[rows, columns])] = 1
        return matrix

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0


def _find_ball_links(routed: DataFrame) -> DataFrame:
    """Return the links within each ball, using the same schema as `_find_tile_links`."""
    ball_keys = [*_GROUP_KEYS, "ball"]
    members = routed.filter(col("ball") != _NO_BALL).select(
        *ball_keys, "node", "weight"
    )
    totals = members.groupBy(ball_keys).agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    n_links = col("total") - col("weight")
    return skew_join(members, totals, ball_keys).select(
        "node", n_links.alias("n_links"), "root"
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links, component_id` for each distinct vector that has a duplicate or a link."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.selectExpr("node AS a", "root AS b"))
    n_links = col("weight") - 1 + zeroifnull("n_links")
    linked_nodes = materialize(
        nodes.join(link_counts.join(roots, "node"), "node", "left")
        .withColumns({"n_links": n_links, "root": coalesce("root", "node")})
        .filter("n_links > 0")
        .select(*_VECTOR_KEYS, "first_id", "n_links", "root")
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(linked_nodes, component_ids, "root").select(
        *_VECTOR_KEYS, "n_links", "component_id"
    )


def _extract_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the `vector` column as a matrix of unit vectors. All must have the same dimension."""
    values = pc.list_flatten(rows["vector"]).to_numpy()
    return normalize_rows(values.astype(np.float64).reshape(len(rows), -1))
