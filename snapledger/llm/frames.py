"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, max_by, struct

from snapledger.operators.joins import set_apart
from snapledger.operators.sizes import ensure_parallelism
from snapledger.sources.scratch import stage

# Spark's defaults suit narrow rows: 64 MB per Arrow batch sent to Python and 4,096 rows per Parquet reader batch.
_BATCH_SIZE_CONFIGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_small_batches(spark: SparkSession) -> None:
    """Configure small batch sizes for long texts, preserving any limits already set on the session.

    Each batch is held both in JVM off-heap memory and in the Python worker, and neither releases what it allocates.
    """
    for key, default in _BATCH_SIZE_CONFIGS.items():
        spark.conf.set(key, spark.conf.get(key, default))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a corpus directory, with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the greatest row per id by ``order_by``.

    Duplicates are detected from the id column alone, so only rows that may be duplicates are shuffled in full.
    """
    rows = rows.filter(isnotnull(id_column))
    duplicate_ids_df = (
        rows.select(col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids_df.isEmpty():
        return rows
    packed_df = rows.select(
        col(id_column).alias("id"), pack_row(), struct(*order_by).alias("preference")
    )
    possible_duplicates_df, unique_df = set_apart(
        packed_df, stage(duplicate_ids_df), "id"
    )
    deduplicated_df = possible_duplicates_df.groupBy("id").agg(
        max_by("row", "preference").alias("row")
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct so that their names cannot collide with internal columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the struct from `pack_row` and add ``extra_columns``, replacing any columns of the same name."""
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")
