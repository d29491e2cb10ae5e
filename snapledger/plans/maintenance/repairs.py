"""Repair stored voter records: backfill missing records, convert age types, and apply logged changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, initcap, lit, when

from snapledger.functions.records import (
    parse_json_record,
    get_raw_json_value,
    replace_raw_json_value,
)
from snapledger.operators.joins import anti_join_batch
from snapledger.operators.replay import (
    STORED_ORDER,
    apply_changes,
    replay_keys,
    with_arrival_times,
)
from snapledger.operators.rows import compute_once, explode_fields
from snapledger.sources.ledger import Draft, Ledger, open_for_update
from snapledger.sources.scratch import stage

# Matches the integers 0 to 149, with no sign, whitespace or leading zeros.
_VALID_AGE_PATTERN = r"\A([1-9]?[0-9]|1[0-4][0-9])\z"


def state_backfill(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Backfill voters that have no record by replaying their changes, and return the new records."""
    ledger = open_for_update(spark, data_dir, ledger_dir)
    voters = ledger.read("voters")
    backfilled = stage(
        replay_keys(ledger.read("voter_changes"), voters.filter("data IS NULL"))
    )
    ledger.replace("voters", voters.filter("data IS NOT NULL").unionByName(backfilled))
    return explode_fields(backfilled).select("voter_id", "field", "value", "ncid")


def _rewrite_ages(ledger: Ledger, new_age: Column) -> DataFrame:
    """Replace the age with the raw JSON ``new_age`` where that is not null, preserving the rest of the record's text.

    ``new_age`` can reference ``text`` (the old age) and ``is_string`` (whether it was a JSON string).
    Returns the voters that have an age.
    """
    voters = compute_once(
        ledger.read("voters"), "old_age", get_raw_json_value("data", "age")
    )
    parsed = voters.withColumns(
        {
            "is_string": col("old_age").startswith('"'),
            "text": parse_json_record("data")["age"],
        }
    )
    converted = parsed.withColumns(
        {"age": coalesce(new_age, "old_age"), "rewritten": new_age.isNotNull()}
    )
    updated_data = when(
        col("rewritten"), replace_raw_json_value("data", "age", col("age"))
    ).otherwise(col("data"))
    ledger.replace("voters", converted.withColumn("data", updated_data))
    return converted.filter("age IS NOT NULL")


def age_retype_reverse(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Convert every age to a string: numbers keep their digits; null, true and false become None, True and False."""
    string_age = format_string('"%s"', coalesce(initcap("text"), lit("None")))
    converted = _rewrite_ages(
        open_for_update(spark, data_dir, ledger_dir),
        when(~col("is_string"), string_age),
    )
    return converted.selectExpr(
        "voter_id", "string(parse_json(age)) AS age_text", "rewritten"
    )


def age_retype(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Convert string ages that are plain integers from 0 to 149 to JSON numbers, leaving other values unchanged.

    Returns each stored age. `age_retype_reverse` reverts the conversion.
    """
    numeric_age = when(
        col("is_string") & col("text").rlike(_VALID_AGE_PATTERN), col("text")
    )
    return _rewrite_ages(
        open_for_update(spark, data_dir, ledger_dir), numeric_age
    ).selectExpr(
        "voter_id",
        "try_cast(age AS bigint) AS age_number",
        """if(startswith(age, '"'), string(parse_json(age)), NULL) AS age_text""",
        "rewritten",
    )


def apply_change_batch(draft: Draft, batch: DataFrame) -> DataFrame:
    """Upsert a batch of logged changes into ``voter_copy``, in the order in which they were stored."""
    replica = draft.read("voter_copy")
    upserts = stage(
        apply_changes(
            replica, with_arrival_times(batch, draft.read("source_files")), STORED_ORDER
        )
    )
    return draft.replace(
        "voter_copy", anti_join_batch(replica, upserts, "ncid").unionByName(upserts)
    )


def change_batch_apply(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Rebuild ``voter_copy`` from the full change log with inserts and field updates, as a downstream consumer would."""
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        draft.clear("voter_copy")
        return explode_fields(
            apply_change_batch(draft, draft.read("voter_changes")), keep_empty=False
        )
