"""Key-based lookups on large tables."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators.joins import join_lookup, prefilter_by_batch_keys

# Above this many keys, nearly every row group contains a match, so predicate pushdown stops helping.
MAX_PUSHED_KEYS = 1000


def build_key_table(spark: SparkSession, keys: Sequence[str], column: str) -> DataFrame:
    """Create a single-column DataFrame from a key or list of keys."""
    return spark.createDataFrame(
        pa.table(
            {column: pa.array([keys] if isinstance(keys, str) else keys, pa.string())}
        )
    )


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a table to the keys in a single-column DataFrame. False positives may remain.

    Small key sets are pushed down to the scan, which skips row groups using min/max statistics, dictionaries and
    Bloom filters. With larger key sets, non-matching rows are still read but are dropped before the shuffle.
    """
    (column,) = keys.columns
    key_values = [key for (key,) in keys.take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) > MAX_PUSHED_KEYS:
        return lambda table: prefilter_by_batch_keys(table, keys, column)
    key_predicate = col(column).isin(key_values)
    return lambda table: table.filter(key_predicate)


def filter_by_keys(
    table: DataFrame, keys: Sequence[str] | None, column: str = "ncid"
) -> DataFrame:
    """Return exactly the rows matching a key or list of keys, or all rows for None. Small key sets are pushed down."""
    if keys is None:
        return table
    unique_keys = [keys] if isinstance(keys, str) else list(dict.fromkeys(keys))
    if len(unique_keys) <= MAX_PUSHED_KEYS:
        return table.filter(col(column).isin(unique_keys))
    keys_df = build_key_table(table.sparkSession, unique_keys, column)
    return join_lookup(
        prefilter_by_batch_keys(table, keys_df, column), keys_df, column, "left_semi"
    ).select(*table.columns)
