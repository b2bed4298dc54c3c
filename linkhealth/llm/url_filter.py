"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

URLs are parsed, hashed and scored with DataFrame functions only, in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from linkhealth.llm.columns import text_or_empty, bind_once
from linkhealth.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking, with one weight per n-gram hash bucket."""

    intercept: float
    weights: Sequence[float]


def fit_url_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 1 << 14,
    reg_param: float = 0.001,
) -> UrlModel:
    """Fit a model on the `url` and boolean `blocked` columns, dropping rows where either is null.

    Training uses at most `max_examples` distinct examples, sampled by hash. If the sample does not
    contain both classes, the returned model blocks nothing.
    """
    distinct_examples = (
        examples.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = materialize(
        distinct_examples.orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .withColumns(url_parts())
        .select(
            _ngram_hashes().alias("grams"), col("blocked").cast("double").alias("label")
        )
    )
    if sample.select("label").distinct().count() < 2:
        return UrlModel(0.0, [0.0])
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    )
    model = estimator.fit(hashing_tf.transform(sample))
    return UrlModel(
        round(model.intercept, 6), model.coefficients.toArray().round(6).tolist()
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `block_chance` and `verdict`.

    The longest matching rule takes precedence; ties go to the longer host, then to the block rule.
    If no rule matches, a URL is blocked when its predicted probability exceeds `threshold`.
    A URL that is null or lacks `://` gets an empty host and path and is scored as usual.
    Rows are classified independently, without truncation. Empty input gives empty output. Rules
    are inlined into the query plan, which scales to a few hundred of them. Existing columns with
    the same names as the output columns are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    )
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )

    # Catalyst constant-folds this into one array. `hash` gives the same buckets as `HashingTF`.
    weights = split(lit(" ".join(map(str, model.weights))), " ").cast("array<double>")
    logit = bind_once(
        weights,
        lambda bucket_weights: aggregate(
            _ngram_hashes(),
            lit(model.intercept),
            lambda acc, ngram: acc
            + bucket_weights[pmod(F.hash(ngram), len(model.weights))],
        ),
    )
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(url_parts())
        .withColumn("rule", best_match["rule"])
        .withColumn("block_chance", F.round(1 / (1 + exp(-logit)), 6))
        .withColumn("verdict", coalesce(best_match["verdict"], model_verdict))
    )


def url_parts(column: str = "url") -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased `host` and its `path`, excluding the query and fragment."""
    url, pattern = text_or_empty(column), "://([^/?#]*)([^?#]*)"
    return {
        "host": translate(
            regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
        ),
        "path": regexp_extract(url, pattern, 2),
    }


def _ngram_hashes() -> Column:
    """Hash the character n-grams of `host` and `path`, padding each with `#` on both sides."""

    def hash_ngrams(column: str) -> Column:
        padded = concat(lit("#"), column, lit("#"))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_LENGTHS
        ]
        return transform(concat(*ngrams), lambda ngram: xxhash64(lit(column), ngram))

    return concat(hash_ngrams("host"), hash_ngrams("path"))
