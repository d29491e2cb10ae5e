"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.files import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_session_folder(spark: SparkSession, shared_folder: str) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder)


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _get_session_folder(spark, _get_scratch_root(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the application or the enclosing `scratch_scope` ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames used after the block must not depend on them."""
    with TemporaryFolder(spark, str(_get_current_folder(spark))) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as a scratch table and read it back, in its own session unless another is given.

    Downstream queries get column pruning and accurate size statistics, and need not recompute the
    input when an executor is lost.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
