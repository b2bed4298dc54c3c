"""Test SimHash fingerprints and near-duplicate grouping against an all-pairs comparison."""

import random
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id, when
from xxhash import xxh64_intdigest

from linkhealth.llm import queries
from linkhealth.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
    build_candidate_cell_pairs,
)
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.llm.corpus import documents, edge_case_rows, random_text


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    bit_strings = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(bit_strings)] for column in zip(*bit_strings)
    )
    return int("0" + "".join(majority_bits), 2)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = connected_components(values, pairs_within_distance(values, 3))
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_edge_cases_and_chained_edits_match_brute_force(spark):
    words = random_text(7, 900).split()
    rows = edge_case_rows() + [
        (200 - n, " ".join(words[3 * n : 700 + 3 * n])) for n in range(40)
    ]
    result = group_near_duplicates(documents(spark, rows, "fingerprint", "root"))
    assert_rows(
        result,
        [
            (doc_id, to_signed_int64(value), group_id)
            for doc_id, value, group_id in brute_force(rows)
        ],
    )


@pytest.mark.parametrize("distance, segments", [(3, 2), (5, 4)])
def test_skewed_buckets_preserve_connectivity_with_few_edges(spark, distance, segments):
    rng = random.Random(distance)
    values = {
        to_signed_int64(0xF000_0000_0000_0000 + low_bits) for low_bits in range(300)
    }
    for _ in range(150):
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        values |= {to_signed_int64(value), to_signed_int64(value ^ flip_mask)}
    fingerprints_df = make_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, distance, segments, cell_size=32
    ).collect()
    pairs = pairs_within_distance(values, distance)
    assert connected_components(values, edges) == connected_components(values, pairs)
    assert len(edges) < len(pairs) / 4


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_skewed_bucket_pairs_are_compared_once_and_spread_across_partitions(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    suffixes = random.Random(1).sample(range(2**32), 12_000)
    fingerprints_df = make_dataframe(
        spark, [((7 << 32) + suffix,) for suffix in suffixes], "fingerprint long"
    )
    n_queries = size("queries")
    n_candidates = size("candidates")
    n_pairs = when(col("is_same"), n_queries * (n_queries - 1) / 2).otherwise(
        n_queries * n_candidates
    )
    partition_counts_df = (
        build_candidate_cell_pairs(fingerprints_df, 3, 2, 1_024)
        .groupBy(spark_partition_id())
        .agg(F.sum(n_pairs))
    )
    pair_fractions = [
        count / comb(len(suffixes), 2) for _, count in partition_counts_df.collect()
    ]
    assert (
        sum(pair_fractions) == pytest.approx(1, abs=1e-4) and max(pair_fractions) < 0.25
    )


def test_keeps_one_document_per_group(spark):
    text = random_text(1, 3_000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text.upper()),
        (7, random_text(2, 50)),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "row"))
    assert_rows(deduped_df.select("doc_id", "row"), [(3, "extra"), (7, "extra")])


def test_keeps_one_document_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (random_text(n, 300) for n in range(3))
    rows = [(None, first), (None, first.upper()), (4, second), (4, second.upper())]
    rows += [(1, third), (4, third.upper())]
    deduped_df = drop_near_duplicates(documents(spark, rows)).selectExpr(
        "doc_id", "lower(text)"
    )
    assert_rows(deduped_df, [(None, first), (4, second), (1, third)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])


def test_query_matches_brute_force(spark, tiny_dir):
    rows = queries.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, tiny_dir), expected)
