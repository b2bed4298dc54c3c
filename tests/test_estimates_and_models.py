"""Tests for approximate queries and models: error bounds, recall and accuracy on held-out data."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64

from linkhealth import queries, schemas
from linkhealth.learning import link_matcher, url_rewrites
from linkhealth.learning.failure_clusters import (
    cluster_profiles,
    build_failure_profiles,
)
from linkhealth.learning.shop_risk import backtest_latest_run
from linkhealth.operators.health import compute_daily_verdicts
from linkhealth.operators.repairs import select_best_repairs
from linkhealth.queries import catalog_sql, health_sql, matching_sql
from linkhealth.reports.probes import estimate_dead_share
from linkhealth.sources.inputs import Inputs
from tests.comparison import assert_rows, row_multiset, run_sql
from tests.frames import make_dataframe


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_weekly_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[0]: row[1:]
        for row in row_multiset(run_sql(catalog_sql.EXACT_WEEKLY_COUNTS, data_dir))
    }
    estimates = queries.approx_weekly_products(spark, data_dir).collect()
    assert sorted(row.enddate for row in estimates) == sorted(exact)
    for enddate, n_rows, *counts in estimates:
        assert n_rows == exact[enddate][0]
        assert counts == pytest.approx(exact[enddate][1:], rel=0.05, abs=2)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = run_sql(health_sql.SORTED_LATENCIES, data_dir).to_pylist()
    exact = {
        (group["run_date"], group["used_fallback"]): group["times"] for group in groups
    }
    estimates = queries.approx_probe_latency(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        latencies = exact[row.run_date, row.used_fallback]
        assert (row.n_probes, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * len(latencies)))
            assert (
                value
                in latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(latencies))
                ]
            )


def test_dead_share_is_exact_when_sample_covers_all_urls(spark, data_dir):
    [(n_urls, dead_share)] = row_multiset(
        run_sql(health_sql.EXACT_DEAD_SHARE, data_dir)
    )
    assert_rows(
        queries.estimate_dead_links(spark, data_dir), [(n_urls, n_urls, dead_share)]
    )


def test_dead_share_estimate_is_accurate_and_deterministic_for_large_population(spark):
    status = when(col("id") < 60_000, 404).otherwise(200)
    probes = spark.range(200_000).withColumns(
        {"url": col("id").cast("string"), "https_status": status, "http_status": status}
    )
    products = probes.union(probes.where("https_status = 404")).select("url")
    estimate = estimate_dead_share(products, probes, "42").first()
    assert estimate == (200_000, 20_000, pytest.approx(0.3, abs=0.02))
    assert (
        estimate_dead_share(products.repartition(3), probes, "42").first() == estimate
    )


def test_similar_handle_match_has_exact_scores_and_high_recall(spark, data_dir):
    exact_scores = defaultdict(dict)
    for product, shop, url, similarity in row_multiset(
        run_sql(matching_sql.SIMILAR_LINKS, data_dir)
    ):
        exact_scores[product, shop][url] = similarity
    matches = list(
        row_multiset(queries.similar_handle_match(spark, data_dir)).elements()
    )

    assert len({row[:2] for row in matches}) == len(matches) > 0
    assert all(exact_scores[row[:2]][row[2]] == row[3] for row in matches)
    n_best = sum(row[3] == max(exact_scores[row[:2]].values()) for row in matches)
    assert n_best >= math.floor(0.95 * len(exact_scores))


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    return queries.learn_link_matcher(spark, small_dir)


class TestLinkMatcher:
    def test_held_out_auc_meets_threshold(self, spark, small_dir, scores):
        pairs = Inputs(spark, small_dir).labelled_pairs
        unseen = pairs.where("same_product IS NULL OR pair_id % 5 = 0")
        assert row_multiset(scores.select("pair_id")) == row_multiset(
            unseen.select("pair_id")
        )
        eval_df = scores.join(
            unseen.dropna(subset="same_product"), "pair_id"
        ).toPandas()
        assert area_under_roc(eval_df.score, eval_df.same_product) >= 0.9
        assert (eval_df.is_match == (eval_df.score >= 0.5)).all()

    def test_scores_ignore_held_out_labels_and_row_order(
        self, spark, small_dir, folder, scores
    ):
        flipped_label = col("same_product") != (col("pair_id") % 5 == 0)
        pairs = Inputs(spark, small_dir).labelled_pairs.withColumn(
            "same_product", flipped_label
        )
        training, unseen = link_matcher.split_pairs(pairs.repartition(3))
        link_matcher.train(training, folder)
        assert row_multiset(link_matcher.score(unseen, folder)) == row_multiset(scores)

    def test_edge_case_pairs_have_valid_scores(self, spark, odd_dir):
        rows = queries.learn_link_matcher(spark, odd_dir).collect()
        assert rows and all(0 <= row.score <= 1 for row in rows)


def test_shop_risk_predicts_latest_run_without_label_leakage(spark, small_dir):
    labels = run_sql(health_sql.DAILY_VERDICTS, small_dir).to_pandas()
    target_date = labels.run_date.max()
    risks = queries.predict_shop_flag(spark, small_dir)

    history = (
        labels[labels.run_date < target_date]
        .groupby("domain")
        .needs_repair.agg(["count", "sum"])
    )
    assert_rows(risks.drop("risk"), history.itertuples(name=None))
    eval_df = risks.toPandas().merge(
        labels[labels.run_date == target_date], on="domain"
    )
    assert area_under_roc(eval_df.risk, eval_df.needs_repair) >= 0.85

    flipped_label = col("needs_repair") != (col("run_date") == target_date)
    verdicts = compute_daily_verdicts(Inputs(spark, small_dir).probe_log)
    flipped_label_risks = backtest_latest_run(
        verdicts.withColumn("needs_repair", flipped_label)
    )
    assert row_multiset(flipped_label_risks) == row_multiset(risks)


def test_shop_risk_defaults_to_half_without_training_data(spark):
    verdicts = spark.sql(
        "SELECT 'a' AS domain, explode(array(DATE '2024-01-01', DATE '2024-01-08')) AS run_date, "
        "10L AS n_sampled, 10L AS n_broken, true AS needs_repair"
    )
    assert_rows(backtest_latest_run(verdicts), [("a", 1, 1, 0.5)])


def test_failure_clusters_are_compact_and_deterministic(spark, small_dir):
    clusters = queries.cluster_shop_failures(spark, small_dir)
    shops = clusters.toPandas().set_index("domain")
    profiles = shops.drop(columns="cluster_id")

    probes = run_sql(health_sql.LOGGED_PROBES, small_dir).to_pandas()
    shares = pd.crosstab(probes.domain, probes.outcome, normalize="index")
    shares = shares.rename(columns={"error_counted_alive": "other_error"})
    assert ((profiles - shares).abs() < 1e-12).all(axis=None)

    assert set(shops.cluster_id) <= set(range(5))
    within_sq_errors = (
        profiles - profiles.groupby(shops.cluster_id).transform("mean")
    ) ** 2
    total_sq_errors = (profiles - profiles.mean()) ** 2
    assert within_sq_errors.to_numpy().sum() <= 0.35 * total_sq_errors.to_numpy().sum()

    repartitioned = build_failure_profiles(
        Inputs(spark, small_dir).probe_log
    ).repartition(5)
    assert row_multiset(cluster_profiles(repartitioned)) == row_multiset(clusters)


def test_rewrites_are_proposed_only_for_unrepaired_products_missing_from_sitemaps(
    spark,
):
    handles = ["hat", "cap", "sock", "listed", " Caf\u00e9"]
    products = [
        (f"{s}_{n}", s, f"{s}/p/old{n}") for s in "ab" for n in range(len(handles))
    ]
    observations = [
        (s, str(n), handle, None) for s in "ab" for n, handle in enumerate(handles)
    ]
    repairs = {
        "a_0": "https://a/fr/hat-2/",
        "a_1": "https://a/fr/cap-2/",
        "a_2": "https://a/other/sock",
        "b_0": "https://b/once/hat",
    }
    proposals = url_rewrites.propose_urls(
        make_dataframe(spark, products, schemas.PRODUCTS),
        make_dataframe(spark, observations, schemas.OBSERVATIONS),
        make_dataframe(
            spark,
            [(*repair, "d1", "d2") for repair in repairs.items()],
            schemas.REPAIRS,
        ),
        make_dataframe(spark, [("a", "https://a/products/listed/", "")], schemas.LINKS),
    )
    rule = "https://a/fr/{current_handle}-2/"
    assert_rows(
        proposals, [("a_4", "a", "https://a/fr/caf%C3%A9-2/", rule, 2, round(2 / 3, 9))]
    )


def test_rewrites_outperform_old_url_baseline_on_held_out_repairs(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    stems = url_rewrites.extract_product_stems(inputs.products, inputs.observations)
    repairs = select_best_repairs(inputs.published).dropna()
    is_held_out = pmod(xxhash64("id"), lit(4)) == 0
    rules = url_rewrites.learn_rules(stems, repairs.where(~is_held_out))

    ground_truth = repairs.where(is_held_out).select("id", col("url").alias("truth"))
    baseline = inputs.products.groupBy("id").agg(
        concat(lit("https://"), F.max("url")).alias("old")
    )
    eval_df = (
        url_rewrites.apply_rules(stems, rules)
        .join(ground_truth, "id")
        .join(baseline, "id")
        .toPandas()
    )
    accuracy = (eval_df.url == eval_df.truth).mean()
    assert len(eval_df) >= 100
    assert accuracy >= 0.5
    assert accuracy >= 2 * (eval_df.old == eval_df.truth).mean()
