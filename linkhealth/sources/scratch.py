"""Materialize intermediate results in the cluster's shared checkpoint folder.

Writing them as Parquet protects against executor loss, truncates the lineage of iterative jobs,
and gives the optimiser accurate size statistics for choosing broadcast joins.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from linkhealth.sources.folders import Folder
from linkhealth.sources.formats import PARQUET

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkhealth-"))
    return Folder(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    parent = _unique_scratch_path(spark)
    parent.make_temporary()
    return parent / "data"


def _unique_scratch_path(spark: SparkSession) -> Folder:
    return get_scratch_root(spark) / f"linkhealth-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and read them back. The files are deleted when the application exits."""
    return _materialize_with_cleanup(rows)[0]


@contextmanager
def temporarily_materialize(
    rows: DataFrame, spark: SparkSession
) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on context exit, for jobs that run indefinitely.

    The data is read back through `spark` because a stateful stream's session has adaptive query
    execution disabled.
    """
    checkpoint_df, cleanup = _materialize_with_cleanup(rows, spark)
    try:
        yield checkpoint_df
    finally:
        cleanup()


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_final: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until its result satisfies `is_final`, checkpointing every iteration.

    Each checkpoint is deleted once the next one has been written.
    """
    checkpoint_df, cleanup = _materialize_with_cleanup(rows)
    while True:
        checkpoint_df, next_cleanup = _materialize_with_cleanup(step(checkpoint_df))
        cleanup()
        cleanup = next_cleanup
        if is_final(checkpoint_df):
            return checkpoint_df


def apply_with_checkpoints(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, checkpointing each result and then deleting the previous one."""
    cleanup = None
    for step in steps:
        rows, next_cleanup = _materialize_with_cleanup(step(rows))
        if cleanup:
            cleanup()
        cleanup = next_cleanup
    return rows


def _materialize_with_cleanup(
    rows: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, Callable[[], None]]:
    folder = _unique_scratch_path(spark or rows.sparkSession)
    cleanup = folder.make_temporary()
    PARQUET.write(rows, folder / "data")
    return PARQUET.read(folder / "data", rows.schema), cleanup
