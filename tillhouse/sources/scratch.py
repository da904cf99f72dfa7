"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode
from tillhouse.sources.storage import Storage


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/tillhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def _round_trip_parquet(path: str, frame: DataFrame) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to scratch storage and read it back, truncating its lineage and giving accurate size statistics."""
    return _round_trip_parquet(new_scratch_path(frame.sparkSession, "table"), frame)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes its scratch folder on exit.

    Unlike a cache, this survives executor loss and does not leave a small result spread over every shuffle partition.
    """
    scratch_path = new_scratch_path(frame.sparkSession, "table")
    try:
        yield _round_trip_parquet(scratch_path, frame)
    finally:
        Storage(frame.sparkSession, scratch_path).remove(scratch_path)
