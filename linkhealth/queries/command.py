"""Run the weekly job through the CLI, as a scheduler would."""

from pyspark.sql import DataFrame, SparkSession

from linkhealth import cli
from linkhealth.sources.scratch import new_scratch_folder


def run_weekly_refresh_command(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "2024-02-01",
    seed: str = "7",
    sample_size: int = 5,
) -> DataFrame:
    """Run the weekly job through the CLI and return the row count for each stage."""
    arguments = [
        "refresh",
        f"--data={data_dir}",
        f"--workspace={new_scratch_folder(spark).path}",
        f"--run-date={run_date}",
        f"--seed={seed}",
        f"--sample-size={sample_size}",
    ]
    return cli.run(spark, arguments)
