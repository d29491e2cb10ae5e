"""Field-level change feed with the voter, old value, new value and timestamp of each change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from snapledger.functions.records import may_contain_field
from snapledger.operators.joins import join_lookup, fan_out
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.lookups import build_key_prefilter
from snapledger.operators.replay import LOG_ORDER, last_field_value, with_field_updates
from snapledger.operators.rows import explode_fields
from snapledger.operators.sampling import take_first_rows
from snapledger.operators.scans import position, previous
from snapledger.operators.sizes import ensure_parallelism
from snapledger.sources.scratch import stage

FEED_COLUMNS = ("ncid", "old_value", "new_value", "changed_at", "full_name", "age")

_NAME_FIELDS = ("first_name", "midl_name", "last_name")
_SUMMARY_FIELDS = {field: field for field in (*_NAME_FIELDS, "age")}
# String tombstones ('') are excluded from the feed. Numeric tombstones are null and are included.
_IS_FIELD_UPDATE_EXPR = (
    "op_code = 'M' AND mentioned IS NOT NULL AND NOT mentioned.value <=> ''"
)


def _with_old_values(
    lane: Lane, changes_df: DataFrame, *partition_cols: str
) -> DataFrame:
    return lane.scan(
        changes_df,
        LOG_ORDER,
        per=partition_cols,
        mentioned_before=previous("mentioned"),
    )


def _last_match(predicate: Column) -> Column:
    """Return an aggregate for the latest change matching ``predicate`` as a ``match`` struct, or null if none."""
    match_expr = """
        named_struct('change_id', change_id,
                     'old_value', if(mentioned_before IS NULL, '', mentioned_before.value),
                     'new_value', mentioned.value,
                     'changed_at', snapshot_dt)
    """
    return max_by(expr(match_expr), when(predicate, struct(*LOG_ORDER))).alias("match")


def _voter_summary_aggregates() -> list[Column]:
    """Return aggregates for the voter's latest name and age. Missing name parts keep their separator."""
    name_parts = [coalesce(last_field_value(field), lit("")) for field in _NAME_FIELDS]
    age = when(count("age") > 0, last_field_value("age")).otherwise("")
    return [concat_ws(" ", *name_parts).alias("full_name"), age.alias("age")]


def get_latest_field_updates(lane: Lane, updates_df: DataFrame) -> DataFrame:
    """Return each voter's latest update to one field, given changes that carry that field in ``mentioned``."""
    latest_df = (
        _with_old_values(lane, updates_df)
        .groupBy("ncid")
        .agg(_last_match(expr(_IS_FIELD_UPDATE_EXPR)))
    )
    return latest_df.filter("match IS NOT NULL").select("ncid", "match.*")


def _is_matching_update(field: str, new_value: str | None) -> Column:
    if not field:
        raise ValueError("name the field whose changes you want")
    return (
        expr(_IS_FIELD_UPDATE_EXPR) & (col("mentioned.value") == new_value)
        if new_value
        else expr(_IS_FIELD_UPDATE_EXPR)
    )


def build_field_feed(
    log: DataFrame, field: str, new_value: str | None = None
) -> DataFrame:
    """Return the latest modification of ``field`` for each voter who has one, as `FEED_COLUMNS`.

    If ``new_value`` is given, only changes to that value match, even if the field has changed again since.
    Records are pruned to five fields before the single shuffle.
    """
    predicate = _is_matching_update(field, new_value)

    def build_lane_feed(lane: Lane) -> DataFrame:
        changes_df = with_field_updates(
            lane.rows(log).drop("md5_hash"), mentioned=field, **_SUMMARY_FIELDS
        )
        changes_df = changes_df.filter(
            coalesce("mentioned", *_SUMMARY_FIELDS).isNotNull()
        )
        return (
            _with_old_values(lane, changes_df)
            .groupBy("ncid")
            .agg(_last_match(predicate), *_voter_summary_aggregates())
        )

    matched_df = (
        split_by_skew(log, "ncid").run(build_lane_feed).filter("match IS NOT NULL")
    )
    return matched_df.select("*", "match.*").select(*FEED_COLUMNS)


def resolve_same_timestamp_values(
    feed_df: DataFrame, log: DataFrame, field: str
) -> DataFrame:
    """Where a voter has several changes at ``changed_at``, set the old and new values to the value after all of them."""
    same_timestamp_df = (
        split_by_skew(log, "ncid")
        .lookup(log, feed_df.select("ncid", "changed_at"))
        .filter("snapshot_dt = changed_at")
    )
    by_voter = with_field_updates(same_timestamp_df, mentioned=field).groupBy("ncid")
    ties_df = by_voter.agg(
        expr("count(*) > 1 AS _shared"), last_field_value("mentioned").alias("_value")
    )
    resolved_cols = {
        name: expr(f"if(_shared, _value, {name})")
        for name in ("old_value", "new_value")
    }
    return (
        feed_df.join(ties_df, "ncid")
        .withColumns(resolved_cols)
        .select(*feed_df.columns)
    )


def get_first_page_voters(
    log: DataFrame, voters: DataFrame, field: str, new_value: str | None, limit: int
) -> DataFrame:
    """Return the ``ncid`` of each voter on the feed's first page, numbered in ``seq`` in first-seen order.

    Feed membership doesn't depend on change order, so the changes are not sorted. The scan is prefiltered to
    modifications whose raw JSON may contain the field and value, and only those are parsed.
    """
    predicate = _is_matching_update(field, new_value)
    candidates_df = log.filter(
        (col("op_code") == "M") & may_contain_field("data", field, new_value)
    ).select("ncid", "op_code", "data")
    changed_ids_df = (
        with_field_updates(candidates_df, mentioned=field)
        .filter(predicate)
        .select("ncid")
        .distinct()
    )
    return take_first_rows(
        changed_ids_df.join(voters.select("ncid", "voter_id"), "ncid"),
        ["voter_id"],
        limit,
    ).drop("voter_id")


def get_first_page(
    log: DataFrame,
    voters: DataFrame,
    field: str,
    new_value: str | None,
    limit: int,
    resolve_ties: bool,
) -> DataFrame:
    """Return the `build_field_feed` rows for the voters from `get_first_page_voters`, with their ``seq``.

    Only those voters' changes are read, sorted and replayed.
    """
    page_df = stage(get_first_page_voters(log, voters, field, new_value, limit))
    filtered_log = build_key_prefilter(page_df.select("ncid"))(log)
    feed_df = build_field_feed(filtered_log, field, new_value).join(page_df, "ncid")
    return (
        resolve_same_timestamp_values(stage(feed_df), filtered_log, field)
        if resolve_ties
        else feed_df
    )


def _explode_field_values(log: DataFrame, fields_df: DataFrame) -> DataFrame:
    """Return one row per change and requested ``field`` it contains, with the value in ``mentioned``."""
    values_df = join_lookup(
        explode_fields(ensure_parallelism(log), keep_empty=False),
        fields_df.distinct(),
        "field",
        "left_semi",
    )
    return values_df.selectExpr(
        "ncid", "field", *LOG_ORDER, "struct(value) AS mentioned"
    )


def _join_query_predicates(
    updates_df: DataFrame, predicates_df: DataFrame
) -> DataFrame:
    """Join each field update to the query predicates (``question``) it satisfies, by wildcard or exact value."""
    candidates_df = updates_df.filter(_IS_FIELD_UPDATE_EXPR).selectExpr(
        "*", "explode(array('', mentioned.value)) AS wanted"
    )
    return join_lookup(
        candidates_df.withColumn("question", struct("field", "wanted")),
        predicates_df,
        "question",
    )


def _get_page_voters_by_request(
    queries_df: DataFrame, predicates_df: DataFrame, log: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return the voters on each request's page, with their ``seq``. As in `get_first_page_voters`, changes are not sorted."""
    updates_df = _explode_field_values(
        log.filter("op_code = 'M'"), predicates_df.select("question.field")
    )
    matched_df = (
        _join_query_predicates(updates_df, predicates_df)
        .select("ncid", "question")
        .distinct()
    )
    matched_df = stage(matched_df.join(voters.select("ncid", "voter_id"), "ncid"))
    ranked_df = split_by_skew(matched_df, "question").scan(
        matched_df, ["voter_id"], seq=position()
    )
    return fan_out(
        ranked_df, queries_df, "question", expr("row_limit = 0 OR seq <= row_limit")
    )


def run_feed_queries(
    queries_df: DataFrame, log: DataFrame, voters: DataFrame
) -> DataFrame:
    """Return the first feed page for each query in a batch, using two shared passes over the log.

    Each query has ``request_id``, ``field``, ``wanted`` (``''`` for any value) and ``row_limit`` (0 for no
    limit). Queries that differ only in their limit are evaluated once. The first pass selects each page's voters
    from the modifications, and the second sorts and replays only those voters' changes.
    """
    queries_df = stage(
        queries_df.selectExpr(
            "request_id", "struct(field, wanted) AS question", "row_limit"
        )
    )
    predicates_df = queries_df.select("question").distinct()
    pages_df = stage(
        _get_page_voters_by_request(queries_df, predicates_df, log, voters)
    )
    page_ids_df = pages_df.select("ncid").distinct()
    filtered_log = build_key_prefilter(page_ids_df)(log)
    required_fields = explode(
        array("question.field", *map(lit, _SUMMARY_FIELDS))
    ).alias("field")
    values_df = _explode_field_values(
        filtered_log, predicates_df.select(required_fields)
    )

    def add_old_values(lane: Lane) -> DataFrame:
        return _with_old_values(
            lane, lane.lookup(lane.rows(values_df), page_ids_df, "left_semi"), "field"
        )

    updates_df = stage(split_by_skew(filtered_log, "ncid").run(add_old_values))
    matches_df = (
        _join_query_predicates(updates_df, predicates_df)
        .groupBy("ncid", "question")
        .agg(_last_match(lit(True)))
    )
    summary_cols = {
        field: when(col("field") == field, col("mentioned"))
        for field in _SUMMARY_FIELDS
    }
    summaries_df = (
        updates_df.withColumns(summary_cols)
        .groupBy("ncid")
        .agg(*_voter_summary_aggregates())
    )
    results_df = matches_df.select("ncid", "question", "match.*").join(
        summaries_df, "ncid"
    )
    return pages_df.join(results_df, ["ncid", "question"]).select(
        "request_id", *FEED_COLUMNS, "seq"
    )
