"""Field-level change statistics: which fields change, and for how many voters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    json_object_keys,
    xxhash64,
)

from snapledger.functions.times import utc_year
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.rows import explode_fields
from snapledger.operators.sizes import ensure_parallelism
from snapledger.sources.ledger import open_tables

# HyperLogLog sketches with 2**14 buckets have a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _read_modifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("voter_changes").filter("op_code = 'M'")


def field_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modifications, affected voters and removed values per loaded file and field.

    Modifications that contain no fields are counted under the field ``''``.
    """
    changes = _read_modifications(spark, data_dir).select("ncid", "file_id", "data")
    # Shuffle before exploding: one row per change is far less data than one row per field.
    per_voter = split_by_skew(changes, "ncid", "file_id").run(
        lambda lane: explode_fields(lane.gather(changes))
        .groupBy("ncid", "file_id", "field")
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(field != '' AND coalesce(value, '') = '') AS removals"),
        )
    )
    per_field = per_voter.groupBy("file_id", "field").agg(
        F.sum("changes").alias("change_count"),
        count("*").alias("voter_count"),
        F.sum("removals").alias("removed_count"),
    )
    profile = per_field.join(changes.groupBy("file_id").count(), "file_id")
    return profile.withColumn("share", expr("change_count / count")).drop("count")


def approx_changed_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct voters modified per field and year, with the overall total reported as year 0.

    The overall estimate merges the yearly HLL sketches, so the log is read once and only sketches are shuffled.
    """
    modified_fields = ensure_parallelism(_read_modifications(spark, data_dir)).select(
        xxhash64("ncid").alias("voter"),
        utc_year("snapshot_dt").alias("change_year"),
        json_object_keys("data").alias("fields"),
    )
    yearly_sketches = (
        modified_fields.withColumn("field", explode("fields"))
        .groupBy("field", "change_year")
        .agg(
            count("*").alias("changes"),
            hll_sketch_agg("voter", _HLL_LG_CONFIG_K).alias("voters"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "change_year", expr("explode(array(change_year, 0))")
        )
        .groupBy("field", "change_year")
        .agg(
            F.sum("changes").alias("change_count"),
            hll_sketch_estimate(hll_union_agg("voters")).alias("voter_estimate"),
        )
    )
