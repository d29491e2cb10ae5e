"""DataFrame helpers shared across operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode_outer,
    json_tuple,
    max_by,
    min_by,
    struct,
)

from snapledger.functions.records import parse_json_record
from snapledger.functions.text import empty_if_null
from snapledger.operators.sizes import ensure_parallelism


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that references it,
    but does not inline the output of a generator.
    """
    return df.withColumn(name, F.explode(array(value)))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. With partial aggregation, a hot key shuffles only one row per task."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key; see `first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def max_id_subquery(table: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum id, after which new ids start; 0 for an empty table."""
    return table.selectExpr(f"coalesce(max({column}), 0)").scalar()


def with_json_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Add one string column per field, parsing the JSON in ``data`` once. Missing and null fields both yield null."""
    return ensure_parallelism(records).select(
        "*", json_tuple("data", *fields).alias(*fields)
    )


def explode_fields(records: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Explode the JSON column ``data`` into one row per ``field`` and ``value``.

    With ``keep_empty``, a null or empty record is retained as field ``''`` with a null value.
    """
    explode = explode_outer if keep_empty else F.explode
    fields = records.select(
        "*", explode(parse_json_record("data")).alias("field", "value")
    )
    return fields.withColumn("field", empty_if_null("field")).drop("data")
