"""Incrementally maintain change log summaries from a stream of changes that may arrive out of order.

Both jobs append to their state tables and recompute only the voters affected by a batch. State is bucketed
by voter, so a batch shuffles only the rows of its own voters, regardless of how much state is stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.feed import get_latest_field_updates
from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.replay import LOG_ORDER, with_field_updates
from snapledger.sources.buckets import Bucketed, choose_bucket_count
from snapledger.sources.ledger import Draft, Ledger
from snapledger.sources.scratch import stage
from snapledger.streaming.batches import start_ledger_stream

GROUP_FIELDS = ("county_id", "party_cd", "status_cd")
# A voter with more field updates than this in one batch is a hot key that would skew its bucket.
MAX_MENTIONS = 32


def _prepare_bucketed_append(draft: Draft, name: str, new_df: DataFrame) -> Bucketed:
    """Return the rows to append, in the table's bucket layout.

    If the table is unbucketed or has outgrown its buckets, it is cleared and the result also includes
    its existing rows for rebucketing.
    """
    existing = draft.bucketed(name)
    resized = existing.sized_for(choose_bucket_count(existing.rows, new_df))
    if resized is existing:
        return existing.holding(new_df)
    draft.clear(name)
    return resized.holding(existing.rows.unionByName(new_df))


def _store_mentions(draft: Draft, updates: DataFrame, update_counts: DataFrame) -> None:
    hot_keys = update_counts.filter(col("count") > MAX_MENTIONS).select("ncid")
    if not hot_keys.isEmpty():
        draft.append(
            "crowded_mentions", join_lookup(updates, hot_keys, "ncid", "left_semi")
        )
        updates = join_lookup(updates, hot_keys, "ncid", "left_anti")
    draft.write(
        append={
            "feed_mentions": _prepare_bucketed_append(draft, "feed_mentions", updates)
        }
    )


def update_feed(draft: Draft, changes: DataFrame, field: str) -> None:
    """Upsert changes into ``feed``, which has one row per field and voter.

    Every update to the field is retained, since a late one can fall between any two others. Updates for a batch's
    hot keys go to the unbucketed ``crowded_mentions`` table. A batch with no updates to the field writes nothing.
    """
    updates = with_field_updates(changes, mentioned=field).filter(
        "mentioned IS NOT NULL"
    )
    updates = stage(
        updates.select(lit(field).alias("field"), "ncid", *LOG_ORDER, "mentioned")
    )
    if updates.isEmpty():
        return
    update_counts = stage(updates.groupBy("ncid").count())
    _store_mentions(draft, updates, update_counts)
    history = draft.bucketed("feed_mentions").matching(update_counts)
    if draft.has("crowded_mentions"):
        history = history.unionByName(
            join_lookup(
                draft.read("crowded_mentions"), update_counts, "ncid", "left_semi"
            )
        )
    history = stage(history.filter(col("field") == field))
    latest_df = split_by_skew(history, "ncid").run(
        lambda lane: get_latest_field_updates(lane, lane.rows(history))
    )
    # Materialize the field column: a literal would be constant-folded out of the join keys, which then
    # wouldn't match the bucket keys.
    latest_df = stage(latest_df.withColumn("field", lit(field)))
    feed = draft.bucketed("feed")
    draft.write(
        replace={
            "feed": feed.sized_for(choose_bucket_count(feed.rows, latest_df)).upserted(
                latest_df
            )
        }
    )


def update_group_counts(draft: Draft, changes: DataFrame) -> None:
    """Merge changes into ``group_counts`` by moving each affected voter from their old group to their new one.

    ``voter_groups`` gains at most one row per voter per batch, so a hot voter cannot skew a bucket.
    """
    updates = with_field_updates(changes, **{field: field for field in GROUP_FIELDS})
    # Each struct starts with the log order columns, so max() picks the latest value regardless of arrival order.
    latest_aggs = (
        F.max(when(isnotnull(f), struct(*LOG_ORDER, f"{f}.value"))).alias(f)
        for f in GROUP_FIELDS
    )
    incoming = updates.groupBy("ncid").agg(struct(*latest_aggs).alias("arrived"))
    state = draft.bucketed("voter_groups")
    incoming = state.align(incoming) if state.buckets else incoming
    by_voter = incoming.join(
        state.rows.withColumn("stored", lit(True)), "ncid", "left"
    ).groupBy("ncid")
    before = struct(*(F.max(f).alias(f) for f in GROUP_FIELDS))
    after = struct(*(F.max(greatest(f, f"arrived.{f}")).alias(f) for f in GROUP_FIELDS))
    transitions = stage(
        by_voter.agg(
            expr("count(stored) > 0 AS counted"),
            before.alias("before"),
            after.alias("after"),
        )
    )
    changed_voters = transitions.filter("NOT counted OR before != after").select(
        "ncid", "after.*"
    )

    deltas = transitions.selectExpr(
        "stack(2, before, -bigint(counted), after, 1L) AS (fields, voter_count)"
    ).selectExpr(
        *(f"coalesce(fields.{field}.value, '') AS {field}" for field in GROUP_FIELDS),
        "voter_count",
    )
    by_group = draft.read("group_counts").unionByName(deltas).groupBy(*GROUP_FIELDS)
    draft.write(
        append={
            "voter_groups": _prepare_bucketed_append(
                draft, "voter_groups", changed_voters
            )
        },
        replace={
            "group_counts": by_group.agg(
                F.sum("voter_count").alias("voter_count")
            ).filter("voter_count > 0")
        },
    )


def watch_feed(
    ledger: Ledger,
    changes: DataFrame,
    field: str = "status_cd",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each voter's latest change to a field in ``feed``."""
    return start_ledger_stream(
        ledger,
        f"feed-{field}",
        changes,
        lambda draft, batch: update_feed(draft, batch, field),
        every,
    )


def watch_group_counts(
    ledger: Ledger, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains voter counts by county, party and status in ``group_counts``."""
    return start_ledger_stream(
        ledger, "group-counts", changes, update_group_counts, every
    )
