"""Change data capture (CDC): detect new records and diff each against its previous version.

Any number of snapshots can be processed in one pass. Whether a record is accepted depends only on the
preceding hashes, and an accepted record is compared only with the previous accepted record, so
neither step needs to loop over files.

The functions take *records*: the key column, the ordering columns, ``md5_hash``, and, for
`build_change_records`, the typed record as JSON in ``data``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    when,
)

from snapledger.functions.records import build_json_delta, diff_fields
from snapledger.operators.lanes import Lane
from snapledger.operators.rows import first_per_key
from snapledger.operators.scans import Scan, lead_value, position, previous
from snapledger.sources.buckets import Bucketed
from snapledger.spec import RecordSpec


def filter_new_records(
    lane: Lane, incoming: DataFrame, existing: Bucketed, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each deduplication key not in ``existing``, partitioned for later steps.

    If ``existing`` is bucketed, incoming rows are aligned with its buckets and only the new ones are shuffled by
    record key. Otherwise the existing rows are unioned in and sorted first, so one shuffle by key serves all steps.
    """
    dedup_keys = list(existing.keys)
    if existing.buckets:
        candidates = existing.align(lane.thinned(incoming, dedup_keys, order_by))
        # Use a left join: the optimizer would push an anti-join below the shuffle that aligns rows with the buckets.
        joined = candidates.join(
            existing.rows.withColumn("_known", lit(True)), dedup_keys, "left"
        )
        return lane.gather(
            first_per_key(
                joined.filter("_known IS NULL").drop("_known"), dedup_keys, order_by
            )
        )
    existing_rows = existing.rows.withColumn("_incoming", lit(False))
    candidates = incoming.withColumn("_incoming", lit(True)).unionByName(
        existing_rows, allowMissingColumns=True
    )
    return (
        first_per_key(lane.gather(candidates), dedup_keys, ["_incoming", *order_by])
        .filter("_incoming")
        .drop("_incoming")
    )


def filter_changed_records(
    lane: Lane,
    records: DataFrame,
    order_by: Sequence[str],
    last_stored: DataFrame | None = None,
) -> DataFrame:
    """Return the records whose hash differs from the immediately preceding one, so reverts are preserved.

    ``last_stored`` has one row per key, with the ``md5_hash`` to compare that key's first record against.
    """
    with_previous = lane.scan(
        lane.gather(records), order_by, _before=previous("md5_hash")
    )
    if last_stored is not None:
        with_previous = lane.lookup(
            with_previous,
            last_stored.selectExpr(*lane.keys, "md5_hash AS _stored"),
            "left",
        )
        with_previous = with_previous.withColumn(
            "_before", coalesce("_before", "_stored")
        )
    return with_previous.filter("NOT md5_hash <=> _before").drop("_before", "_stored")


def assign_version_numbers(
    lane: Lane, accepted: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``version_no``, ``op_code`` and ``is_revert``, which is true if the key had the same content earlier."""
    versioned = lane.scan(accepted, order_by, version_no=position())
    with_occurrence = lane.scan(
        versioned, order_by, per=["md5_hash"], _visit=position()
    )
    flagged = with_occurrence.selectExpr(
        "*", "if(version_no = 1, 'A', 'M') AS op_code", "_visit > 1 AS is_revert"
    )
    return flagged.drop("_visit")


def build_change_records(
    lane: Lane,
    accepted: DataFrame,
    state: DataFrame,
    order_by: Sequence[str],
    spec: RecordSpec,
    **scans: Scan
) -> DataFrame:
    """Convert accepted records into change records.

    Args:
        state: One row per existing key, with the JSON record ``baseline`` that the key's first accepted
            record is compared with. Its other columns are passed through.
        scans: Additional columns to compute in the same pass over each key's accepted records.

    Returns:
        The records with ``op_code`` set to ``A`` for the first record of a new key and ``M`` otherwise.
        For ``M`` records, ``data`` holds only the delta. Each key's last change has
        ``is_last`` set and keeps the full record in ``final_record``.
    """
    enriched = lane.scan(
        accepted,
        order_by,
        _before=previous("data"),
        _next=lead_value("md5_hash"),
        **scans
    )
    enriched = lane.lookup(enriched, state, "left")
    old_record = coalesce("_before", "baseline")
    change_columns = {
        "op_code": when(old_record.isNull(), "A").otherwise("M"),
        "data": when(old_record.isNull(), col("data")).otherwise(
            build_json_delta(old_record, "data", spec)
        ),
        "is_last": isnull("_next"),
        "final_record": expr("if(_next IS NULL, data, NULL)"),
    }
    return enriched.withColumns(change_columns).drop("_before", "_next", "baseline")


def diff_files(
    records: DataFrame, old_id: int | None, new_id: int | None, spec: RecordSpec
) -> DataFrame:
    """Diff each key's last record between two files, returning ``old_value`` and ``new_value`` per ``field``.

    ``kind`` is ``added``, ``removed`` or ``changed``. A key present in only one file produces a single
    row with the field ``''`` and the kind ``appeared`` or ``vanished``.
    """

    def get_last_record(file_id: int | None) -> Column:
        return max_by("data", when(col("file_id") == file_id, col("line_no")))

    record_pairs = records.groupBy(spec.key).agg(
        get_last_record(old_id).alias("old"), get_last_record(new_id).alias("new")
    )
    placeholder_diff = expr(
        "map('', named_struct('old_value', string(NULL), 'new_value', string(NULL)))"
    )
    field_diffs = explode(
        coalesce(diff_fields("old", "new", spec), placeholder_diff)
    ).alias("field", "pair")
    kind_expr = """
        CASE WHEN appeared THEN 'appeared' WHEN vanished THEN 'vanished'
             WHEN pair.old_value IS NULL THEN 'added' WHEN pair.new_value IS NULL THEN 'removed'
             ELSE 'changed' END AS kind
    """
    return (
        record_pairs.filter("NOT old <=> new")
        .select(
            spec.key,
            isnull("old").alias("appeared"),
            isnull("new").alias("vanished"),
            field_diffs,
        )
        .selectExpr(spec.key, "field", kind_expr, "pair.*")
    )
