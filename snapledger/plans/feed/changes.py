"""Change feed jobs: single-field queries, batched requests and JSON export for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from snapledger.functions.times import format_iso_timestamp
from snapledger.operators.feed import (
    run_feed_queries,
    build_field_feed,
    get_first_page,
    resolve_same_timestamp_values,
)
from snapledger.operators.requests import (
    DEFAULT_FEED_LIMIT,
    parse_change_queries,
    get_request_errors,
)
from snapledger.sources.exports import export
from snapledger.sources.ledger import open_for_update, open_tables
from snapledger.sources.scratch import new_scratch_path, stage


def _filter_after_cursor(voters: DataFrame, ncid: str) -> DataFrame:
    (cursor_id,) = voters.filter(col("ncid") == ncid).agg(F.max("voter_id")).first()
    if cursor_id is None:
        raise ValueError(f"no page can follow the unknown voter {ncid!r}")
    return voters.filter(col("voter_id") > cursor_id)


def change_feed(
    spark: SparkSession,
    data_dir: str,
    field: str = "last_name",
    new: str | None = None,
    limit: int = 0,
    peers: bool = False,
    after: str | None = None,
) -> DataFrame:
    """Return each voter's latest change to a field, with the old value, new value and timestamp.

    ``new`` restricts the feed to changes to that value. A positive ``limit`` returns that many voters in first-seen
    order, numbered by ``seq``. With ``peers``, a voter's changes that share a timestamp are applied together.
    To get the next page, pass the last ``ncid`` of a page as ``after``. With this keyset pagination, later pages
    cost no more than the first, and loads between pages never cause a voter to appear twice.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    if after is not None and not limit:
        raise ValueError("after needs a limit, since only pages have an order")
    tables = open_tables(spark, data_dir)
    log = tables.read("voter_changes")
    voters = tables.read("voters")
    if limit:
        return get_first_page(
            log,
            voters if after is None else _filter_after_cursor(voters, after),
            field,
            new,
            limit,
            peers,
        )
    feed = build_field_feed(log, field, new)
    return resolve_same_timestamp_values(stage(feed), log, field) if peers else feed


def change_feed_with_peers(
    spark: SparkSession,
    data_dir: str,
    field: str = "last_name",
    new: str | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return the change feed versioned by timestamp only, so changes that share a timestamp show the same value."""
    return change_feed(spark, data_dir, field, new, limit, peers=True)


def change_feed_new_value(
    spark: SparkSession, data_dir: str, field: str = "party_cd", new: str = "UNA"
) -> DataFrame:
    """Return the first page of voters whose field changed to ``new``, by default those who became unaffiliated."""
    return change_feed(spark, data_dir, field, new, DEFAULT_FEED_LIMIT)


def change_feed_requests(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Run all change feed requests in one batch, writing rejected ones to ``feed_request_problems``."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    queries = parse_change_queries(
        ledger.read("web_requests").filter("page = 'changes'")
    )
    ledger.replace("feed_request_problems", get_request_errors(queries))
    return run_feed_queries(
        queries.filter("refusal IS NULL"),
        ledger.read("voter_changes"),
        ledger.read("voters"),
    )


def change_feed_json_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    field: str = "county_desc",
) -> DataFrame:
    """Export a field's change feed as JSON Lines, one document per voter, and return the exported records."""
    documents = change_feed(spark, data_dir, field).select(
        "ncid",
        col("new_value").alias("new"),
        col("old_value").alias("old"),
        format_iso_timestamp("changed_at").alias("when"),
        struct("full_name", "age").alias("voter"),
    )
    exported = export(
        documents,
        export_dir or new_scratch_path(spark, "feed"),
        "json",
        ignoreNullFields="false",
    )
    return exported.selectExpr(
        "ncid", "new AS new_value", "old AS old_value", "`when` AS when_text", "voter.*"
    )
