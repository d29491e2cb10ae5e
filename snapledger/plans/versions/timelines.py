"""Ordered change history per voter, for all voters or for selected keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.events import build_event_timeline
from snapledger.operators.lookups import (
    build_key_prefilter,
    build_key_table,
    filter_by_keys,
)
from snapledger.operators.rows import with_json_fields
from snapledger.operators.versions import (
    compare_versions,
    build_version_history,
    link_changes,
    join_change_log,
)
from snapledger.sources.ledger import Tables, open_tables
from snapledger.sources.scratch import stage

VERSION_FIELDS = ("last_name", "party_cd", "status_cd", "county_id", "zip_code")
# Placeholder id shared by unrelated applicants.
PLACEHOLDER_ID = "ZZ000000"


def version_history(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = VERSION_FIELDS,
    peers: bool = False,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Expand the change log into full versions of ``fields``, each with its validity period (SCD Type 2).

    With ``peers``, a voter's changes that share a timestamp all show the record after the last of them. With
    ``keys``, only those voters are read.
    """
    return build_version_history(
        filter_by_keys(open_tables(spark, data_dir).read("voter_changes"), keys),
        fields,
        peers=peers,
    )


def previous_change(
    spark: SparkSession,
    data_dir: str,
    peers: bool = False,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Link each change to the same voter's previous change.

    With ``peers``, link to the last other change with the same timestamp, if there is one. With ``keys``, only those
    voters are read.
    """
    linked = link_changes(
        filter_by_keys(open_tables(spark, data_dir).read("voter_changes"), keys),
        peers=peers,
    )
    return linked.select(
        "change_id", "ncid", "prev_change_id", "prev_snapshot_dt", "is_latest"
    )


def voter_timeline(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = VERSION_FIELDS,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Build an event timeline per voter, combining fields being set, changed and cleared with voting history.

    It shows, for example, how long after their last vote someone was removed, and whether they voted again; see
    `build_event_timeline`. With ``keys``, only those voters are read from the change log and voting history.
    """
    tables = open_tables(spark, data_dir)
    change_log, history = (
        filter_by_keys(tables.read(name), keys)
        for name in ("voter_changes", "voter_history")
    )
    return build_event_timeline(change_log, history, fields)


def _lookup_voters_and_changes(
    tables: Tables, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one voter row per key (null columns if unknown) and a change log that includes all their changes."""
    keys = stage(keys.dropna().distinct())
    prefilter = build_key_prefilter(keys)
    return keys.join(prefilter(tables.read("voters")), "ncid", "left"), prefilter(
        tables.read("voter_changes")
    )


def voter_with_log(
    spark: SparkSession, data_dir: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Look up voters with their stored record and ordered changes, defaulting to all in the pending history rows.

    Keys are deduplicated and matched exactly. With few keys, row groups that cannot match are skipped.
    """
    tables = open_tables(spark, data_dir)
    lookup_keys = (
        tables.read("history_rows").select("ncid")
        if keys is None
        else build_key_table(spark, keys, "ncid")
    )
    voters, change_log = _lookup_voters_and_changes(tables, lookup_keys)
    joined = join_change_log(
        with_json_fields(voters, "last_name", "status_cd").drop("data"), change_log
    )
    return joined.select(
        "ncid",
        "seq",
        "voter_id",
        "last_name",
        "status_cd",
        "change_id",
        "op_code",
        "snapshot_dt",
    )


def _get_spot_check_keys(tables: Tables) -> DataFrame:
    first_last_expr = "min_by(ncid, voter_id), max_by(ncid, voter_id)"
    keys_df = tables.read("voters").selectExpr(
        f"array('{PLACEHOLDER_ID}', '{PLACEHOLDER_ID.lower()}', {first_last_expr}) AS keys"
    )
    return keys_df.selectExpr("explode(keys) AS ncid")


def voter_lookup(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] | None = None,
    versions: int = 1,
) -> DataFrame:
    """Compare each field's stored value, replayed value and value ``versions`` changes ago for the given voters.

    Accepts one key or a list; unknown keys are also reported. By default, spot-checks the placeholder id in upper
    and lower case, plus the first and last voter. With few keys, row groups that cannot match are skipped.
    """
    tables = open_tables(spark, data_dir)
    lookup_keys = (
        _get_spot_check_keys(tables)
        if keys is None
        else build_key_table(spark, keys, "ncid")
    )
    return compare_versions(
        *_lookup_voters_and_changes(tables, lookup_keys), versions
    ).select(
        "ncid",
        "field",
        "voter_id",
        "change_count",
        "stored_value",
        "current_value",
        "earlier_value",
    )
