"""State checkpoints of the voter roll, which let replays resume instead of starting from the first change.

A checkpoint holds the result of `compact_changes` up to its timestamp. It is itself a change log, so a late-arriving
snapshot does not invalidate it: the ledger tracks the changes appended since, and replays include the backdated ones.
After a rollback or purge, checkpoints are ignored until they are rebuilt.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    json_object_keys,
    lit,
    size,
)

from snapledger.operators.replay import as_of, compact_changes
from snapledger.sources.ledger import Draft, Tables, open_for_update

# The start of three election years, in New York time.
ELECTION_YEARS = tuple(
    datetime(year, 1, 1, 5, tzinfo=UTC) for year in (2012, 2016, 2020)
)


def _to_utc(moment: datetime) -> datetime:
    return moment.astimezone(UTC)


def _get_state_timestamps(tables: Tables) -> list[datetime]:
    """Return the checkpoint timestamps in UTC, one for each timestamp that callers have requested."""
    if not tables.has("state_moments"):
        return []
    return list(
        map(_to_utc, tables.read("state_moments").toArrow()["moment"].to_pylist())
    )


def read_log_since_state(tables: Tables, moment: datetime | None = None) -> DataFrame:
    """Return changes that replay to the same text values as the full log at ``moment`` or any later time.

    The result is the union of the latest checkpoint at or before ``moment``, the changes dated after that checkpoint,
    and late-arriving changes dated up to it. ``moment`` defaults to the end of the log.
    """
    change_log = tables.read("voter_changes").drop("md5_hash")
    appended_changes = tables.added_since("roll_states")
    usable_timestamps = (
        []
        if appended_changes is None
        else [
            ts
            for ts in _get_state_timestamps(tables)
            if not moment or ts <= _to_utc(moment)
        ]
    )
    if not usable_timestamps:
        return change_log
    checkpoint_ts = max(usable_timestamps)
    checkpoint = (
        tables.read("roll_states").filter(col("moment") == checkpoint_ts).drop("moment")
    )
    late_changes = as_of(appended_changes, checkpoint_ts).drop("md5_hash")
    return (
        change_log.filter(col("snapshot_dt") > checkpoint_ts)
        .unionByName(checkpoint)
        .unionByName(late_changes)
    )


def state_period(tables: Tables) -> Column:
    """Count the checkpoints preceding each change. Sorting the log by this first lets replays skip earlier periods."""
    return sum(
        (
            (col("snapshot_dt") > moment).cast("int")
            for moment in _get_state_timestamps(tables)
        ),
        lit(0),
    )


def append_late_changes(draft: Draft) -> None:
    """Append late-arriving changes to each usable checkpoint whose timestamp is at or after theirs."""
    appended_changes = draft.added_since("roll_states")
    if appended_changes is not None and not draft.is_current("roll_states"):
        changes_per_checkpoint = appended_changes.withColumn(
            "moment", explode(lit(_get_state_timestamps(draft)))
        )
        draft.append(
            "roll_states", changes_per_checkpoint.filter("snapshot_dt <= moment")
        )
        draft.mark_current("roll_states")


def store_roll_states(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    moments: Sequence[datetime] = ELECTION_YEARS,
) -> DataFrame:
    """Checkpoint the voter roll at each of ``moments``, so replays read only the changes after the nearest one.

    Each checkpoint is built incrementally from the previous one. Existing checkpoints are kept, and are rebuilt if
    log rows were replaced. Returns the voter, change and field counts of each checkpoint.
    """
    with open_for_update(spark, data_dir, ledger_dir).transaction() as draft:
        target_timestamps = {*map(_to_utc, moments), *_get_state_timestamps(draft)}
        if draft.added_since("roll_states") is None:
            draft.clear("roll_states", "state_moments")
        append_late_changes(draft)
        for moment in sorted(target_timestamps - set(_get_state_timestamps(draft))):
            checkpoint, moment_col = compact_changes(
                as_of(read_log_since_state(draft, moment), moment)
            ), lit(moment)
            moment_df = spark.range(1).select(moment_col.alias("moment"))
            draft.write(
                append={
                    "roll_states": checkpoint.withColumn("moment", moment_col),
                    "state_moments": moment_df,
                }
            )
            draft.mark_current("roll_states")
    checkpoint_stats = (
        draft.read("roll_states")
        .groupBy("moment")
        .agg(
            count_distinct("ncid").alias("voter_count"),
            count("*").alias("change_count"),
            F.sum(size(json_object_keys("data"))).alias("field_count"),
        )
    )
    return (
        draft.read("state_moments").join(checkpoint_stats, "moment", "left").fillna(0)
    )
