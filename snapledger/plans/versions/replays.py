"""Rebuilding the voter roll from the change log alone, with one row per voter and field.

Point-in-time and current replays start from the latest applicable state checkpoint written by `store_roll_states`.
Every replay accepts ``keys`` to rebuild only those voters. With few keys, row groups that cannot match are skipped.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.lookups import filter_by_keys
from snapledger.operators.replay import as_of, replay_fields
from snapledger.plans.versions.states import read_log_since_state
from snapledger.sources.ledger import open_tables


def replay_current(
    spark: SparkSession,
    data_dir: str,
    drop_tombstones: bool = False,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild every voter's latest record, with the change that set each field."""
    change_log = filter_by_keys(
        read_log_since_state(open_tables(spark, data_dir)), keys
    )
    return replay_fields(change_log, drop_tombstones=drop_tombstones).drop("set_at")


def replay_versions_back(
    spark: SparkSession,
    data_dir: str,
    versions: int = 2,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild every voter's record as it was ``versions`` changes ago, omitting voters with too few changes."""
    change_log = filter_by_keys(
        open_tables(spark, data_dir).read("voter_changes"), keys
    )
    return replay_fields(change_log, versions_back=versions).drop("change_id", "set_at")


def replay_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2016, 1, 1, 5, tzinfo=UTC),
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild the voter roll as of ``moment``, with the timestamp at which each field was set."""
    change_log = filter_by_keys(
        read_log_since_state(open_tables(spark, data_dir), moment), keys
    )
    return replay_fields(as_of(change_log, moment)).drop("change_id")
