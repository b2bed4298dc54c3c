"""Data quality checks for crawl table errors that would silently drop or corrupt repairs."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    greatest,
    lit,
    when,
    zeroifnull,
)

from linkhealth.functions.dates import on_or_after
from linkhealth.functions.text import is_missing

Rules = Mapping[str, Column]

_DUPLICATE_ROW_RULE = "repeated_row"


def product_rules() -> Rules:
    """Return named predicates that are true for invalid product rows."""
    product_id = col("id")
    domain = col("domain")
    url = col("url")
    has_domain_prefix = product_id.startswith(concat(domain, lit("_")))
    return {
        "missing_id": is_missing(product_id),
        "missing_domain": is_missing(domain),
        "missing_url": is_missing(url),
        "foreign_id": ~is_missing(product_id)
        & ~is_missing(domain)
        & ~has_domain_prefix,
        "prefixed_url": url.rlike(r"\A(https?://|www\.)"),
    }


def observation_rules(run_date: date) -> Rules:
    """Return named predicates that are true for invalid observations."""
    return {
        "missing_key": is_missing(col("domain")) | is_missing(col("productid")),
        "missing_handle": is_missing(col("producthandle")),
        "untidy_handle": col("producthandle").rlike(r"[A-Z \t]"),
        "missing_time": col("createdat").isNull(),
        "future_time": on_or_after(col("createdat"), run_date + timedelta(days=1)),
    }


def find_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each invalid or duplicated row once, with its `n_copies` and `broken_rules`."""
    checks = {**rules, _DUPLICATE_ROW_RULE: col("n_copies") > 1}
    failed_rules = array(
        *(when(is_invalid, name) for name, is_invalid in checks.items())
    )
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .filter(greatest(*checks.values()))
        .withColumn("broken_rules", array_compact(failed_rules))
    )


def summarize_rule_failures(
    table_name: str, df: DataFrame, invalid_df: DataFrame, rules: Rules
) -> DataFrame:
    """Count the failing rows per rule, including rules with no failures.

    Returns `table_name, rule_name, n_rows, n_failed`.
    """
    n_copies = col("n_copies")
    failures = {
        name: when(array_contains("broken_rules", name), n_copies) for name in rules
    }
    failures[_DUPLICATE_ROW_RULE] = n_copies - 1
    totals = invalid_df.agg(
        *(zeroifnull(F.sum(n)).alias(name) for name, n in failures.items())
    )
    return totals.unpivot([], list(failures), "rule_name", "n_failed").select(
        lit(table_name).alias("table_name"),
        "rule_name",
        df.agg(count("*")).scalar().alias("n_rows"),
        "n_failed",
    )
