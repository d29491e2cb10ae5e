"""Exactly-once streaming writes to a ledger.

State is kept in ledger tables rather than Spark's state store: record hashes and facts never expire,
late data is always accepted, and batch jobs must see the same state. Watermarks are therefore not used.
"""

from collections.abc import Callable
from contextlib import suppress
from copy import copy
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapledger.sources.ledger import ConcurrentUpdateError, Draft, Ledger
from snapledger.sources.schemas import SCHEMAS
from snapledger.sources.scratch import scratch_scope, stage

_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTED_FILE_COST_BYTES = 1024


def read_inbox(spark: SparkSession, inbox_dir: str, table: str) -> DataFrame:
    """Stream a table's rows from an inbox directory that receives one folder of Parquet files per delivery.

    Write each delivery elsewhere and rename it into the inbox. A micro-batch reads all available
    deliveries, so it never contains a partial one.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**_MAX_FILE_AGE_OPTIONS)
        .parquet(f"{inbox_dir}/*")
    )


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, tuned to pack many files and subfolders into each task.

    By default Spark starts one task per listed subfolder and another per file in a batch, and it estimates the cost
    of opening a file in megabytes. With many small downloads, that overhead far exceeds the time to load them.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A reused session may list application-level settings, which cannot be changed per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    session.conf.set("spark.sql.files.openCostInBytes", _LISTED_FILE_COST_BYTES)
    return session


def read_listing(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Stream the path, modification time and length of each new file in a folder, without reading its content."""
    reader = (
        _create_listing_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    listing = (
        reader.options(**_MAX_FILE_AGE_OPTIONS, recursiveFileLookup=recursive)
        .load(folder)
        .drop("content")
    )
    # A global temp view exposes the stream to the caller's session, while the source keeps its original settings.
    listing.createGlobalTempView(view_name := f"snapledger_{uuid4().hex}")
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start_ledger_stream(
    ledger: Ledger,
    name: str,
    stream: DataFrame,
    handler: Callable[[Draft, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs ``handler`` on each micro-batch and commits one ledger version for it.

    The version records the batch ID, so a batch that Spark replays after a restart is skipped.
    If another job commits first, the handler is retried on the newer version. Call
    `Ledger.refresh` to see what the stream has committed.

    Args:
        name: The name of the checkpoint directory, which is stored inside the ledger.
        every: The trigger interval, such as ``"10 minutes"``. If None, the query processes all
            available data and stops.
    """
    # The stream runs in its own thread, so give it its own copy of the ledger object.
    spark, ledger = ledger.spark, copy(ledger)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            staged_df = stage(batch_df, spark)
            ledger.refresh()
            while batch_id > ledger.batches.get(query_id, -1):
                with suppress(ConcurrentUpdateError), ledger.transaction() as draft:
                    handler(draft, staged_df)
                    draft.batches[query_id] = batch_id
                ledger.refresh()

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{ledger.location}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
