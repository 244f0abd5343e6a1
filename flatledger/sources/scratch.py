"""Checkpointing and caching of intermediate DataFrames, resilient to executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from flatledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchSpace:
    """Context manager that tracks scratch folders created in its scope for early cleanup."""

    current: ContextVar["ScratchSpace | None"] = ContextVar(
        "scratch_space", default=None
    )

    def __init__(self):
        self.removers: list[Callable[[], object]] = []

    def __enter__(self) -> Self:
        self._outer = self.current.set(self)
        return self

    def __exit__(self, *_) -> None:
        self.current.reset(self._outer)

    def release(self) -> None:
        """Delete the tracked folders. DataFrames backed by them can no longer be read."""
        while self.removers:
            self.removers.pop()()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in the checkpoint directory, deleted on application exit."""
    path, cleanup = Folder(spark, _get_checkpoint_folder(spark)).make_temporary(
        f"flatledger-{purpose}"
    )
    if scratch_space := ScratchSpace.current.get():
        scratch_space.removers.append(cleanup)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as IDs or counts, with at most one file per core.

    Shuffle partitions are sized for wide tables, so one file per partition would produce tiny
    files. Rebalancing before the coalesce preserves the parallelism of upstream stages.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(rows.hint("rebalance").coalesce(num_cores))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block, for recurring steps that must leave no files.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatledger-"))
    return sc.getCheckpointDir()
