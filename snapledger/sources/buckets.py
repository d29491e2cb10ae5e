"""Bucketed tables, which can be joined with a batch by shuffling only the batch.

Spark gets bucketing metadata only from the catalog, so each read and write temporarily registers an external table.
The bucket count is persisted in each directory name.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from os.path import commonprefix
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct

from snapledger.operators.sizes import input_bytes

BUCKET_BYTES_SETTING = "spark.snapledger.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 * 1024 * 1024
_REBUCKET_FACTOR = 4
_BUCKET_SUFFIX_PATTERN = re.compile(r"-in-(\d+)-buckets\Z")


def choose_bucket_count(*dfs: DataFrame) -> int:
    """Choose the bucket count for a table built from ``dfs``: one per core, or more if buckets would be too large."""
    spark = dfs[0].sparkSession
    buckets_by_size = sum(map(input_bytes, dfs)) / int(
        spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(math.ceil(buckets_by_size), spark.sparkContext.defaultParallelism),
        max_buckets,
    )


@dataclass(frozen=True)
class Bucketed:
    """A DataFrame hash-partitioned by ``keys``. ``buckets`` is the bucket count, or None if it is not bucketed."""

    rows: DataFrame
    keys: tuple[str, ...]
    buckets: int | None = None

    def align(self, batch: DataFrame) -> DataFrame:
        """Repartition ``batch`` to match this table's buckets. No shuffle occurs if it is already co-partitioned."""
        return batch.repartition(self.buckets, *self.keys)

    def holding(self, batch: DataFrame) -> "Bucketed":
        """Return a copy with the same bucketing and ``batch`` as its rows."""
        return replace(self, rows=self.align(batch))

    def sized_for(self, buckets: int) -> "Bucketed":
        """Rebucket the rows only if they are unbucketed or have far fewer buckets than requested."""
        if self.buckets and self.buckets * _REBUCKET_FACTOR > buckets:
            return self
        return replace(self, buckets=buckets).holding(self.rows)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the existing rows whose keys appear in ``batch``, which must have one row per key."""
        return self.rows.join(self.align(batch.select(*self.keys)), list(self.keys))

    def upserted(
        self, batch: DataFrame, resolve: Callable[[str, str], Column] = coalesce
    ) -> "Bucketed":
        """Return the table with ``batch`` upserted by key. Both sides must have one row per key.

        ``resolve`` chooses between a key's new and old row, given as struct columns of which one may be null.
        """
        row_struct = struct(*self.rows.columns)
        existing = self.rows.select(*self.keys, row_struct.alias("old"))
        updates = batch.select(*self.keys, row_struct.alias("new"))
        # A full outer join is never broadcast, so each task processes one bucket and writes one file.
        merged = existing.join(self.align(updates), list(self.keys), "full")
        return replace(
            self, rows=merged.select(resolve("new", "old").alias("row")).select("row.*")
        )

    def write(self, path_prefix: str, options: Mapping[str, str]) -> str:
        """Write the rows, bucketed and sorted by key, to a new path starting with ``path_prefix``, and return it."""
        path = f"{path_prefix}-in-{self.buckets}-buckets"
        with _temporary_table(self.rows.sparkSession) as table_name:
            writer = self.rows.write.bucketBy(self.buckets, *self.keys).sortBy(
                *self.keys
            )
            writer.options(**options).saveAsTable(table_name, "parquet", path=path)
        return path


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and plans that read them stay valid."""
    table_name = f"snapledger_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(
    unbucketed_df: DataFrame, paths: Sequence[str], keys: tuple[str, ...]
) -> Bucketed:
    """Re-read ``unbucketed_df`` from ``paths`` as a bucketed table if `Bucketed.write` gave them all the same layout.

    A table has a single location, so multiple paths need a glob. If no glob matches exactly those paths, this falls
    back to the unbucketed rows.
    """
    layouts = {
        (urlsplit(path)[:2], *_BUCKET_SUFFIX_PATTERN.findall(path)) for path in paths
    }
    root = commonprefix(list(paths)).rpartition("/")[0]
    relative_paths = [path.removeprefix(f"{root}/") for path in paths]
    if (
        len(layouts) != 1
        or "," in "".join(relative_paths)
        or not (suffix_match := _BUCKET_SUFFIX_PATTERN.search(paths[0]))
    ):
        return Bucketed(unbucketed_df, keys)
    spark = unbucketed_df.sparkSession
    key_columns = ", ".join(keys)
    location = (
        paths[0] if len(paths) == 1 else f"{root}/{{{','.join(relative_paths)}}}"
    ).replace("'", r"\'")
    bucket_spec = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {suffix_match[1]} BUCKETS"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        bucketed_df = spark.table(table_name)
    return (
        Bucketed(bucketed_df, keys, int(suffix_match[1]))
        if input_bytes(bucketed_df) == input_bytes(unbucketed_df)
        else Bucketed(unbucketed_df, keys)
    )
