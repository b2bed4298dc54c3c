"""Compare the distributed algorithms with brute-force Python reference implementations.

Size thresholds are set low so that a few hundred rows exercise the code paths for very large shops.
"""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id

from linkhealth import schemas
from linkhealth.operators import assignment
from linkhealth.operators.assignment import assign_one_to_one
from linkhealth.operators.components import connected_components
from linkhealth.operators.mirrors import (
    find_mirror_candidates,
    find_mirror_pairs,
    distinct_shop_handles,
)
from linkhealth.operators.redirects import resolve_chains
from linkhealth.operators.similar_handles import find_similar_matches
from linkhealth.operators.skew import (
    CELL_COLUMNS,
    salt_into_cells,
    find_hot_keys,
    pair_join,
    with_running_counts,
    top_k,
)
from linkhealth.operators.substrings import find_first_link_containing
from linkhealth.operators.timelines import build_handle_versions, with_latest_mark
from linkhealth.settings import PREFERRED_LOCALES
from tests.comparison import assert_rows
from tests.frames import make_dataframe

START = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def rng():
    return random.Random(1)


def test_salting_splits_hot_keys_into_small_cells_and_preserves_all_pairs(spark):
    sizes = {
        "both": (120, 90),
        "left": (100, 2),
        "right": (1, 100),
        "calm": (3, 4),
        "one": (50, 0),
    }
    left = make_dataframe(
        spark, [(k, x) for k in sizes for x in range(sizes[k][0])], "k string, x int"
    )
    right = make_dataframe(
        spark, [(k, y) for k in sizes for y in range(sizes[k][1])], "k string, y int"
    )
    pairs = [
        (k, x, y) for k, (nx, ny) in sizes.items() for x in range(nx) for y in range(ny)
    ]
    assert_rows(pair_join(left, right, ["k"], cell_rows=10), pairs)
    for side in salt_into_cells(left, right, ["k"], cell_rows=10):
        assert (
            side.groupBy("k", *CELL_COLUMNS).count().agg(F.max("count")).first()[0]
            <= 25
        )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize("n_distinct", [1_000, 1])
def test_pair_join_spreads_hot_key_across_tasks(
    spark, configure, broadcast_bytes, n_distinct
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    key = (col("id") < 1_000).alias("k")
    value = col("id") % n_distinct
    left, right = (spark.range(1_003).select(key, value.alias(name)) for name in "xy")
    pairs = pair_join(left, right, ["k"], cell_rows=100)
    rows_per_task = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1_000_009 and max(rows_per_task) < 250_000


@pytest.mark.parametrize("n_hot", [0, 3, 1500])
def test_find_hot_keys_returns_all_keys_above_limit(spark, n_hot):
    df = spark.range(2000).union(spark.range(n_hot))
    hot_keys = find_hot_keys(df, ["id"], limit=1)
    if n_hot:
        assert_rows(hot_keys, [(key, 2) for key in range(n_hot)])
    else:
        assert hot_keys is None


def test_top_k_is_exact_above_window_group_limit_threshold(spark, configure):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    df = make_dataframe(
        spark, [(n % 2, n // 4) for n in range(400)], "k int, value int"
    )
    top = top_k(df, ["k"], [col("value")], 5)
    assert_rows(
        top, [(k, (rank - 1) // 2, rank) for k in (0, 1) for rank in range(1, 6)]
    )


@pytest.mark.parametrize("split_groups", [False, True])
def test_running_counts(spark, rng, configure, split_groups):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(rng.choice("aaaaaabc"), n, rng.random() < 0.4) for n in range(500)]
    totals, expected = Counter(), []
    for key, n, flag in rows:
        totals[key] += flag
        expected.append((key, n, totals[key]))
    df = make_dataframe(
        spark, rng.sample(rows, len(rows)), "k string, n int, flag boolean"
    )
    actual = with_running_counts(
        df, ["k"], ["n"], {"so_far": col("flag")}, split_groups
    )
    assert_rows(actual.select("k", "n", "so_far"), expected)


@pytest.mark.parametrize("cell_rows", [12, 100_000])
def test_first_link_containing(spark, rng, cell_rows):
    def random_text(length_limit):
        return "".join(
            rng.choices("ab-/%_\0\u00e9\U0001f9e6", k=rng.randrange(length_limit))
        )

    shops = ["giant"] * 8 + ["small", "tiny"]
    links = [
        (rng.choice(shops), n, random_text(40)) for n in rng.sample(range(999), 150)
    ]
    links += [(shop, n + 1000, url) for shop, n, url in links[:20]] + [
        ("no-keys", 5000, "ab")
    ]
    keys = {(rng.choice(shops), random_text(10)) for _ in range(60)} | {
        ("no-links", ""),
        ("giant", None),
    }
    for shop, _, url in links[:-1]:
        start = rng.randrange(len(url) + 1)
        keys |= {(shop, url[start : start + rng.randrange(20)]), (shop, url)}

    expected = []
    for shop, key in keys:
        matches = [
            (n, url)
            for s, n, url in links
            if s == shop and key is not None and key in url
        ]
        expected += [(shop, key, *min(matches))] if matches else []
    actual = find_first_link_containing(
        make_dataframe(spark, keys, "domain string, key string"),
        make_dataframe(spark, links, "domain string, link_no long, url string"),
        cell_rows,
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("cell_rows", [5000, 40, 4])
def test_similar_matches_are_exact_for_any_cell_size(spark, rng, cell_rows):
    def trigram_jaccard(*handles):
        a, b = (
            {handle[i : i + 3] for i in range(len(handle) - 2)} for handle in handles
        )
        return round(len(a & b) / len(a | b), 9) if a and b else 0

    words = [
        "wool",
        "linen",
        "hat",
        "scarf",
        "red",
        "navy",
        "kids",
        "xl",
        "\U0001f9e6",
        "2",
    ]
    shops = "aaaaaaab"
    catalog_keys, link_keys = (
        {
            (rng.choice(shops), "-".join(rng.sample(words, rng.randrange(6))))
            for _ in range(400)
        }
        for _ in range(2)
    )
    expected = set()
    for shop, handle in catalog_keys - link_keys:
        neg_similarity, url = min(
            (-trigram_jaccard(handle, link), link) for s, link in link_keys if s == shop
        )
        if -neg_similarity >= 0.6:
            expected.add((handle, shop, url, -neg_similarity))

    catalog = make_dataframe(
        spark,
        [(handle, handle, shop) for shop, handle in catalog_keys],
        schemas.CATALOG,
    )
    links = make_dataframe(
        spark, [(shop, handle, handle) for shop, handle in link_keys], schemas.LINKS
    )
    assert len(expected) > 50
    assert_rows(find_similar_matches(catalog, links, cell_rows), expected)


def greedy_assignment(catalog, links):
    def locale_sort_key(url):
        return [locale in url for locale in (*PREFERRED_LOCALES, "")].index(True), url

    candidates = defaultdict(set)
    for product, handle, shop in catalog:
        for url in (url for s, url, h in links if (s, h) == (shop, handle)):
            candidates[product].add(locale_sort_key(url))
    result = dict.fromkeys(candidates, (None, None))
    assigned_links = set()
    for link, product in sorted(
        (link, p) for p in candidates for link in candidates[p]
    ):
        if link not in assigned_links and result[product][0] is None:
            assigned_links.add(link)
            result[product] = link[1], sorted(candidates[product]).index(link) + 1
    return [(product, *outcome) for product, outcome in result.items()]


@pytest.mark.parametrize(("seed", "sortable_rows"), [(1, 10**6), (2, 10**6), (3, 5)])
def test_one_to_one_assignment(spark, seed, sortable_rows):
    rng = random.Random(seed)
    handles = ["hot"] * 6 + [f"h{n}" for n in range(16)]
    shops = "aaab"
    catalog = {
        (f"p{rng.randrange(50)}", rng.choice(handles), rng.choice(shops))
        for _ in range(90)
    }
    urls = [f"/{rng.choice([*PREFERRED_LOCALES, 'fr', 'de'])}/{n}" for n in range(55)]
    links = [
        (rng.choice(shops), rng.choice(urls), rng.choice(handles)) for _ in range(60)
    ]
    assigned = assign_one_to_one(
        make_dataframe(spark, catalog, schemas.CATALOG),
        make_dataframe(spark, links, schemas.LINKS),
        sortable_rows,
    )
    assert_rows(assigned, greedy_assignment(catalog, links))


@pytest.mark.parametrize(("sortable_rows", "most_passes"), [(10**6, 0), (1_500, 6)])
def test_assignment_resolves_long_conflict_chain_in_few_passes(
    spark, monkeypatch, sortable_rows, most_passes
):
    monkeypatch.setattr(assignment, "PARQUET", Mock(wraps=assignment.PARQUET))
    catalog = [
        (f"p{n:04}", f"h{n + offset:04}", "a") for n in range(2000) for offset in (0, 1)
    ]
    catalog.append(("first", "h0000", "a"))
    links = [("a", f"/h{n:04}", f"h{n:04}") for n in range(2001)]
    assigned = assign_one_to_one(
        make_dataframe(spark, catalog, schemas.CATALOG),
        make_dataframe(spark, links, schemas.LINKS),
        sortable_rows,
    )
    assert assignment.PARQUET.write.call_count <= most_passes
    second_choices = [(f"p{n:04}", f"/h{n + 1:04}", 2) for n in range(2000)]
    assert_rows(assigned, [("first", "/h0000", 1), *second_choices])


def test_assignment_avoids_cartesian_product_for_hot_handle(spark):
    key_columns = {"domain": lit("a"), "producthandle": lit("")}
    padded_id = format_string("%06d", "id")
    catalog = (
        spark.range(100_000).select(padded_id.alias("id")).withColumns(key_columns)
    )
    links = spark.range(90_000).select(padded_id.alias("url")).withColumns(key_columns)
    assigned = assign_one_to_one(catalog, links, sortable_rows=10_000)
    ranks_match = (col("id") == col("url")) & (
        col("choice_no") == col("id").cast("int") + 1
    )
    assert_rows(assigned.groupBy(ranks_match).count(), [(True, 90_000), (None, 10_000)])


def test_connected_components(spark, rng):
    chain = rng.sample(range(1000, 2000), 150)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(800, 1000))]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in components.items()
        if len(nodes) > 1
    ]
    df = make_dataframe(
        spark, [*edges, *edges[:9], (5000, 5000), (5001, None)], "a int, b int"
    )
    assert_rows(connected_components(df), expected)


@pytest.mark.parametrize("max_hops", [1, 4, 7])
def test_resolve_chains(spark, rng, max_hops):
    hops = {}
    for n in range(150):
        target = rng.choice([str(n + 1)] * 12 + [None, "end", str(n), str(n // 2)])
        hops[str(n)] = rng.choice([301, 301, 308, 302]), target

    def follow_redirects(url):
        is_permanent = True
        for n_hops in range(1, max_hops + 1):
            status, url = hops[url]
            is_permanent &= status != 302
            if url is None:
                return "no_target", n_hops, None, None
            if url not in hops:
                return "resolved", n_hops, url, is_permanent
        return "too_many", max_hops, None, None

    df = make_dataframe(
        spark, [(source, *hop) for source, hop in hops.items()], schemas.REDIRECT_HOPS
    )
    assert_rows(
        resolve_chains(df, max_hops),
        [(source, *follow_redirects(source)) for source in hops],
    )


@pytest.mark.parametrize("sortable_rows", [50, 10**6])
def test_handle_versions_within_and_across_minutes(spark, rng, sortable_rows):
    rows, expected = [], []
    for product_id, handles in enumerate(["ab", "aaaaaaaaaaaab", "abc", "a"] * 2):
        timestamps = (
            START + timedelta(seconds=rng.randrange(900))
            for _ in range(product_id * 25 + 10)
        )
        observations = sorted((ts, rng.choice(handles)) for ts in timestamps)
        rows += [("shop", str(product_id), handle, ts) for ts, handle in observations]
        runs = [
            list(run)
            for _, run in groupby(dict(observations).items(), lambda item: item[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                ("shop", str(product_id), version, run[0][1], run[0][0], end, len(run))
            )
    rng.shuffle(rows)
    assert_rows(
        build_handle_versions(
            make_dataframe(spark, rows, schemas.OBSERVATIONS), sortable_rows
        ),
        expected,
    )


def test_latest_mark_within_and_across_minutes(spark, rng):
    events = [
        (key, START + timedelta(seconds=second), rng.random() < probability)
        for key, probability in enumerate([0.0, 0.03, 0.5])
        for second in rng.sample(range(900), 100)
    ]
    expected = [
        (
            key,
            ts,
            max(
                (t for k, t, is_marked in events if k == key and is_marked and t <= ts),
                default=None,
            ),
        )
        for key, ts, _ in events
    ]
    df = make_dataframe(spark, events, "k int, at timestamp, is_marked boolean")
    assert_rows(with_latest_mark(df, ["k"]).select("k", "at", "marked_at"), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_mirror_pairs(spark, rng, threshold):
    base_catalogs = [rng.sample(range(60), rng.randrange(3, 12)) for _ in range(12)]
    shops = {}
    for n in range(70):
        sampled = {handle for handle in rng.choice(base_catalogs) if rng.random() < 0.9}
        shops[f"shop{n:02}"] = (
            sampled | {"gift-card"} | set(rng.sample(range(200), rng.randrange(3)))
        )

    expected = []
    for (a, handles_a), (b, handles_b) in combinations(shops.items(), 2):
        similarity = len(handles_a & handles_b) / len(handles_a | handles_b)
        if min(len(handles_a), len(handles_b)) >= 5 and similarity >= threshold:
            expected.append((a, b, len(handles_a & handles_b), round(similarity, 9)))
    rows = [(shop, None, str(handle), None) for shop in shops for handle in shops[shop]]
    assert expected
    assert_rows(
        find_mirror_pairs(
            make_dataframe(spark, rows * 2, schemas.OBSERVATIONS), threshold
        ),
        expected,
    )


def test_shared_handle_pool_yields_few_mirror_candidates(spark, rng):
    shops = {f"shop{n:04}": rng.sample(range(200), 8) for n in range(1_000)}
    mirrors = {
        f"{shop}-mirror": shops[shop][:6] + ["x", "y"] for shop in list(shops)[:50]
    }
    rows = [
        (shop, None, str(n), None)
        for shop, handles in (shops | mirrors).items()
        for n in handles
    ]
    observations = make_dataframe(spark, rows, schemas.OBSERVATIONS)
    assert (
        find_mirror_candidates(distinct_shop_handles(observations), 0.6, 5).count()
        < 0.002 * 1_050**2 / 2
    )
    actual_pairs = {
        (row.domain_a, row.domain_b)
        for row in find_mirror_pairs(observations).collect()
    }
    assert actual_pairs >= {
        (mirror.removesuffix("-mirror"), mirror) for mirror in mirrors
    }
