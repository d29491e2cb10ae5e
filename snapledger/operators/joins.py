"""Joins that choose a strategy based on input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from snapledger.operators.lanes import split_by_skew
from snapledger.operators.sizes import input_bytes, is_broadcastable

_KEY_BUCKETS = 2**22
_SIZE_RATIO_THRESHOLD = 20


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, such as the manifest or a code list.

    A small table is broadcast. A large one uses a shuffle join, with hot keys handled separately.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), key, how)
    return split_by_skew(df, key).lookup(df, table, how)


def fan_out(df: DataFrame, table: DataFrame, key: str, condition: Column) -> DataFrame:
    """Perform a many-to-many join on ``key``, keeping the pairs that satisfy ``condition``.

    The key has low cardinality, so any value may be hot. A small table is broadcast. For a large one, only the
    hot keys are salted: their table rows are replicated once per salt, and each input row joins to one replica.
    """
    if is_broadcastable(table):
        return df.join(broadcast(table), key).filter(condition)
    return split_by_skew(df, key).run(
        lambda lane: lane.meet(lane.rows(df), table).filter(condition)
    )


def _should_prefilter(table: DataFrame, batch: DataFrame, key: str) -> bool:
    return input_bytes(table) >= _SIZE_RATIO_THRESHOLD * input_bytes(
        batch
    ) and not is_broadcastable(table.select(key))


def _join_on_key_buckets(
    table: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on the hash buckets of the batch's keys. The bucket count is bounded, so they are safe to broadcast."""
    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    buckets_df = batch.select(bucket.alias("_bucket")).distinct()
    return table.join(broadcast(buckets_df), bucket == buckets_df["_bucket"], how)


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a stored table whose key is not in a much smaller batch.

    This avoids shuffling the entire log for a small load. False positives are possible, but false negatives are not.
    """
    return (
        _join_on_key_buckets(table, batch, key, "left_semi")
        if _should_prefilter(table, batch, key)
        else table
    )


def set_apart(
    table: DataFrame, batch: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows that may match a batch key and rows that definitely don't.

    All rows with the same key end up in the same output.
    """
    return _join_on_key_buckets(table, batch, key, "left_semi"), _join_on_key_buckets(
        table, batch, key, "left_anti"
    )


def anti_join_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored table whose key is not in the batch. Both inputs have one row per key.

    If the batch is much smaller, only the rows that may match a batch key are shuffled.
    """
    if not _should_prefilter(table, batch, key):
        return table.join(batch, key, "left_anti")
    candidates_df, unmatched_df = set_apart(table, batch, key)
    return unmatched_df.unionByName(candidates_df.join(batch, key, "left_anti"))
