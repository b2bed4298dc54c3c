"""Risk model that predicts which shops the next run will flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lag, lead, sqrt

from linkhealth.learning import logistic
from linkhealth.sources.scratch import materialize


def forecast_flags(verdicts: DataFrame) -> DataFrame:
    """Predict each shop's probability of being flagged at its next check.

    Expects one verdict per shop and `run_date`, and returns `domain, n_checks, n_flagged, risk`.
    Each shop's latest check is scored. Every earlier check is a training example, with features
    from the shop's history up to that check and the next check's verdict as the label.
    """
    history_window = Window.partitionBy("domain").orderBy("run_date")
    flagged = col("needs_repair").cast("double")
    dead_rate = col("n_broken") / col("n_sampled")
    features = {
        "flagged": flagged,
        "dead_share": dead_rate,
        "dead_share_before": coalesce(lag(dead_rate).over(history_window), dead_rate),
        "usual_dead_share": avg(dead_rate).over(history_window),
        "usually_flagged": avg(flagged).over(history_window),
        "sampling_noise": 1 / sqrt("n_sampled"),
    }
    checks = materialize(
        verdicts.withColumns(
            {
                **features,
                "n_checks": count("*").over(history_window),
                "n_flagged": count_if("needs_repair").over(history_window),
                "flagged_next": lead("needs_repair").over(history_window),
            }
        )
    )
    is_latest = col("flagged_next").isNull()
    model = logistic.fit(checks.filter(~is_latest), list(features), "flagged_next")
    predictions = logistic.with_probability(model, checks.filter(is_latest), "risk")
    return predictions.select("domain", "n_checks", "n_flagged", "risk")


def backtest_latest_run(verdicts: DataFrame) -> DataFrame:
    """Run `forecast_flags` for the latest `run_date`, using only data from earlier runs."""
    verdicts = materialize(verdicts)
    latest_run_date = verdicts.agg(F.max("run_date")).scalar()
    return forecast_flags(verdicts.filter(col("run_date") < latest_run_date))
