"""Test URL rules and the trained URL classifier. All URLs are synthetic."""

import random
from math import exp

import pytest
from pyspark.sql.functions import avg, col, crc32
from xxhash import xxh64_intdigest

from linkhealth.llm import queries
from linkhealth.llm.url_examples import (
    BENIGN_SITES,
    BLOCKED_SITES,
    generate_labelled_urls,
)
from linkhealth.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tests.comparison import assert_rows
from tests.frames import final_plan, make_dataframe
from tests.llm.corpus import random_text

EXAMPLES_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "test"),
    UrlRule(ALLOW, "shop.test", "/en/"),
    UrlRule(ALLOW, "tie.example"),
    UrlRule(BLOCK, "tie.example"),
]


def test_longest_matching_rule_takes_precedence_over_model(spark):
    long_path = "/" + "a" * 100_000
    expected = [
        (
            "https://WWW.Shop.test/en/A?x=/1#y",
            "www.shop.test",
            "/en/A",
            "shop.test/en/",
            ALLOW,
        ),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", BLOCK),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", BLOCK),
        ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
        ("http://shop.test?to=/en/", "shop.test", "", None, ALLOW),
        ("x://\u00c9latest/a://b\n", "\u00c9latest", "/a://b\n", None, ALLOW),
        (f"://a{long_path}", "a", long_path, None, ALLOW),
        ("shop.test/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = make_dataframe(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, verdict int"
    )
    result = classify_urls(pages, UrlModel(-1.0, [0.0]), RULES)
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


def test_holdout_urls_are_classified_by_host_and_path(spark):
    def make_example(seed):
        name, page = random_text(seed, 2).replace(".", "").split()
        host, path = [(name, page), (f"{name}-casino", page), (name, f"warez/{page}")][
            seed % 3
        ]
        return f"https://{host}.example/{path}", seed % 3 > 0

    training_rows = [
        *map(make_example, range(300)),
        (None, True),
        ("https://a.example/", None),
    ]
    model = fit_url_model(make_dataframe(spark, training_rows, EXAMPLES_SCHEMA))
    result = classify_urls(
        make_dataframe(
            spark, map(make_example, range(300, 600)), EXAMPLES_SCHEMA
        ).repartition(2),
        model,
    )
    plan = final_plan(result)
    assert "Python" not in plan and "UDF" not in plan and "split(" not in plan
    assert all((row.verdict == BLOCK) == row.blocked for row in result.collect())


@pytest.mark.parametrize("examples", [[], [("https://a.example/", True)]])
def test_nothing_is_blocked_when_training_data_is_missing_a_class(spark, examples):
    pages = make_dataframe(spark, examples, EXAMPLES_SCHEMA)
    result = classify_urls(pages, fit_url_model(pages))
    assert_rows(result.select("verdict"), [(ALLOW,)] * len(examples))


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")


def murmur3(value: int) -> int:
    """Return Spark's `hash` of a long as an unsigned integer."""

    def rotate_left(bits: int, distance: int) -> int:
        return (bits % 2**32 << distance | bits % 2**32 >> 32 - distance) % 2**32

    state = 42
    for block in (value % 2**32, value >> 32):
        state = (
            rotate_left(state ^ rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593, 13)
            * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ 8
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def test_block_probabilities_match_reference(spark):
    rng = random.Random(1)
    model = UrlModel(0.3, [round(rng.uniform(-0.2, 0.2), 6) for _ in range(256)])
    urls = [
        None,
        "a://b",
        "https://Caf\u00e9.test/aaaaaa/x\ny?q",
        f"ftp://x.test/{random_text(1, 30)}",
    ]
    for row in classify_urls(
        make_dataframe(spark, zip(urls), "url string"), model
    ).collect():
        logit = model.intercept
        for part, text in (("host", f"#{row.host}#"), ("path", f"#{row.path}#")):
            seed = xxh64_intdigest(part, 42)
            ngrams = (
                text[start : start + n]
                for n in (3, 4, 5)
                for start in range(len(text) - n + 1)
            )
            logit += sum(
                model.weights[murmur3(xxh64_intdigest(ngram, seed)) % 256]
                for ngram in ngrams
            )
        assert row.block_chance == pytest.approx(1 / (1 + exp(-logit)), abs=1e-6)


def test_model_trained_on_builtin_examples_generalizes_to_unseen_sites(spark):
    examples = generate_labelled_urls(spark)
    is_listed = col("site").isin(BENIGN_SITES + BLOCKED_SITES)
    is_holdout = is_listed & (crc32("site") % 4 == 0)
    predictions = classify_urls(
        examples.filter(is_holdout), fit_url_model(examples.filter(~is_holdout))
    )
    is_correct = (col("verdict") == BLOCK) == col("blocked")
    accuracy = dict(
        predictions.groupBy("blocked").agg(avg(is_correct.cast("int"))).collect()
    )
    assert accuracy[False] >= 0.9 and accuracy[True] >= 0.85, accuracy


def test_query_applies_rules_then_model_trained_on_given_examples(spark, tiny_dir):
    inverted_examples = generate_labelled_urls(spark).withColumn(
        "blocked", ~col("blocked")
    )
    rows = queries.url_verdicts(spark, tiny_dir).orderBy("page_id").collect()
    assert len(rows) == queries.read_corpus_table(spark, tiny_dir, "pages").count()
    inverted_verdicts = queries.url_verdicts(spark, tiny_dir, inverted_examples)
    for row, inverted_row in zip(
        rows, inverted_verdicts.orderBy("page_id").collect(), strict=True
    ):
        matching_rules = [
            (len(str(rule)), str(rule), rule.verdict)
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        model_fallback = (0, None, ALLOW if inverted_row.verdict == BLOCK else BLOCK)
        assert (row.rule, row.verdict) == max(matching_rules, default=model_fallback)[
            1:
        ]
