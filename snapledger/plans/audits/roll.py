"""Audits that reconcile the roll with the code lists and the latest snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from snapledger.operators.facets import derive_facet, with_label
from snapledger.operators.joins import join_lookup
from snapledger.operators.manifest import ARRIVAL_ORDER, get_statewide_line_counts
from snapledger.operators.parsing import validate_lines, filter_valid_lines
from snapledger.operators.rows import with_json_fields
from snapledger.plans.drilldown.serving import get_current_facets
from snapledger.plans.quality.lines import read_pending_lines
from snapledger.sources.ledger import open_tables


def unknown_city_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct city in the pending files that is missing from the code list, with its first occurrence."""
    tables = open_tables(spark, data_dir)
    records = filter_valid_lines(
        validate_lines(read_pending_lines(tables), fields=["res_city_desc"])
    )
    records = records.withColumn("city", expr("coalesce(record.res_city_desc, '')"))
    known_cities = (
        tables.read("code_labels")
        .filter("facet = 'res_city_desc'")
        .selectExpr("code AS city")
    )
    unknown_cities = (
        join_lookup(records, known_cities, "city", "left_anti")
        .groupBy("city")
        .agg(
            count("*").alias("record_count"),
            count_distinct("ncid").alias("voter_count"),
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        )
    )
    return unknown_cities.selectExpr(
        "city",
        "record_count",
        "voter_count",
        "first.file_id AS first_file_id",
        "first.line_no AS first_line_no",
    )


def county_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's most frequent name in the voter records with its name in the code list."""
    tables = open_tables(spark, data_dir)
    voters = with_json_fields(tables.read("voters"), "county_id", "county_desc")
    counties = (
        voters.withColumn("county_id", derive_facet("county_id"))
        .filter("county_id IS NOT NULL AND county_desc != ''")
        .groupBy("county_id", "county_desc")
        .count()
        .groupBy("county_id")
        .agg(
            expr("sum(count) AS voter_count"),
            expr("min_by(county_desc, (-count, county_desc)) AS data_name"),
        )
    )
    verdict_sql = """
        CASE WHEN listed_label IS NULL THEN 'unlisted' WHEN upper(listed_label) = upper(data_name) THEN 'agrees'
             ELSE 'differs' END AS verdict
    """
    labelled = with_label(
        counties,
        tables.read("code_labels"),
        "county_id",
        col("county_id"),
        "listed_label",
    )
    return labelled.selectExpr("*", verdict_sql)


def absent_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored voters who are missing from the largest statewide snapshot, without deleting them.

    County files are ignored, since a voter missing from one may simply have moved.
    """
    tables = open_tables(spark, data_dir)
    line_counts = get_statewide_line_counts(
        tables.read("source_files"), tables.read("snapshot_lines")
    )
    file_id = line_counts.selectExpr("max_by(file_id, (line_count, file_id))").first()[
        0
    ]

    snapshot_ncids = (
        validate_lines(read_pending_lines(tables).filter(col("file_id") == file_id))
        .select("ncid")
        .distinct()
    )
    absent = (
        get_current_facets(tables)
        .filter(lit(file_id is not None))
        .join(snapshot_ncids, "ncid", "left_anti")
    )
    last_changes = (
        tables.read("voter_changes")
        .groupBy("ncid")
        .agg(F.max("snapshot_dt").alias("last_changed"))
    )
    return absent.join(last_changes, "ncid", "left").select(
        "voter_id", "ncid", "status_cd", "last_changed"
    )
