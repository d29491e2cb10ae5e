"""Durable checkpoints that let a long-running job resume after an application restart."""

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.files import HadoopPath
from snapledger.sources.scratch import scratch_scope

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"


def fingerprint_input_files(*tables: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the tables' input files, without reading any data columns."""
    file_hashes = reduce(
        DataFrame.union, (_hash_file_metadata(table) for table in tables)
    ).distinct()
    return file_hashes.selectExpr("lower(hex(coalesce(bit_xor(file), 0)))").first()[0]


def _hash_file_metadata(table: DataFrame) -> DataFrame:
    return table.select(
        table.metadataColumn("_metadata").alias("_metadata")
    ).selectExpr(_FILE_HASH_EXPR)


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed attempt's output from ``checkpoint_dir``, computing and writing it first if there is none.

    Each attempt writes to its own subdirectory, so partial output is never read and does not block a retry.
    """
    root = HadoopPath(spark, checkpoint_dir)
    attempt_id = next(
        (name for name in root.names() if (root / name / "_SUCCESS").exists()), None
    )
    if attempt_id is None:
        attempt_id = uuid4().hex
        with scratch_scope(spark):
            compute().write.parquet(f"{root}/{attempt_id}")
    return spark.read.parquet(f"{root}/{attempt_id}")
