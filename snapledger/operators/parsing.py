"""Parse raw snapshot lines into validated, typed and hashed records, without a shuffle.

All functions take the output of `with_headers`. Record hashes and full JSON records cost more than
all other steps combined, so they are computed only on request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, struct

from snapledger.functions.text import to_integer
from snapledger.functions.times import parse_leading_date, local_midnight
from snapledger.operators.cells import parse_tsv_lines
from snapledger.operators.joins import join_lookup
from snapledger.operators.rows import compute_once
from snapledger.operators.sizes import ensure_parallelism
from snapledger.spec import VOTER_ROLL, RecordSpec

_MAX_FILES_FOR_LAYOUT_LOOKUP = 200
_ISO_DATE_LENGTH = len("2018-12-31")
# Wrapping the length-prefixed fields in 'd' and 'e' forms a bencoded dictionary.
_FINGERPRINT_SQL = "md5(concat('d', encoded, 'e'))"
_INTERMEDIATE_COLUMNS = ("surplus", "picked", "encoded", "other_members")


def missing_key_error(spec: RecordSpec) -> str:
    """Return the error code for a line whose record has no key."""
    return f"no_{spec.key}"


def with_headers(lines: DataFrame, files: DataFrame, *extra_columns: str) -> DataFrame:
    """Join each line to its file's layout, ``created`` and ``extra_columns``, dropping files without a header.

    Headers are longer than most lines and few are distinct, so they are dictionary-encoded: ``layout`` is a 1-based
    index into a list in that column's metadata. The list is built from the first files only, and ``header_line`` is
    populated only for headers that are missing from it.
    """
    headers = files.filter("header_line IS NOT NULL").select(
        "file_id", "header_line", "created", *extra_columns
    )
    layouts = sorted(
        {
            header
            for (header,) in headers.select("header_line").take(
                _MAX_FILES_FOR_LAYOUT_LOOKUP
            )
        }
    )
    layout_index = array_position(
        lit(layouts).cast("array<string>"), col("header_line")
    )
    headers = headers.select(
        "*", layout_index.alias("layout", metadata={"headers": layouts})
    )
    headers = headers.withColumn(
        "header_line", expr("if(layout = 0, header_line, NULL)")
    )
    return join_lookup(ensure_parallelism(lines), headers, "file_id")


def parse_raw_records(lines: DataFrame, spec: RecordSpec = VOTER_ROLL) -> DataFrame:
    """Return lines that match their header or can be repaired, with the cleaned cells as untyped JSON in ``data``."""
    parsed = parse_tsv_lines(
        lines, spec, picked=(), encode=False, keep_others=True
    ).filter("has_record")
    json_object_sql = "concat('{', left(other_members, length(other_members) - 1), '}')"
    return parsed.withColumn("data", expr(json_object_sql)).drop(
        "has_record", *_INTERMEDIATE_COLUMNS
    )


def _cast_field(name: str, raw_sql: str, spec: RecordSpec) -> Column:
    if name in spec.integer_fields:
        return to_integer(expr(raw_sql))
    if name in spec.flag_fields:
        return expr(f"coalesce({raw_sql} IN ('Y', 'y'), false)")
    return expr(
        f"left({raw_sql}, {_ISO_DATE_LENGTH})" if name in spec.day_fields else raw_sql
    )


def validate_lines(
    lines: DataFrame,
    spec: RecordSpec = VOTER_ROLL,
    fields: Sequence[str] = (),
    fingerprint: bool = False,
    data: bool = False,
) -> DataFrame:
    """Parse, validate and cast lines. Malformed lines never fail the job.

    Returns:
        One row per line with the key column and:

        * ``has_record``: whether the cells align with the header, even if their values are invalid.
        * ``warning``: ``extra_<n>`` if extra cells were dropped to repair the line.
        * ``error``: ``too_many``, ``too_few``, ``no_<key>`` or ``bad_value``; null for a valid line.
        * ``snapshot_dt``: the record's effective time, or the file's arrival time if the line has no date.
        * ``record``: a struct of the spec's typed fields plus ``fields``.
        * ``md5_hash``, if ``fingerprint`` is set: the hash of the untyped record, excluding its time field.
        * ``data``, if ``data`` is set: the full typed record of a valid line, as JSON.
    """
    record_fields = list(
        dict.fromkeys(
            [
                spec.key,
                *spec.integer_fields,
                *spec.flag_fields,
                *spec.day_fields,
                *fields,
            ]
        )
    )
    raw_sql = {
        name: f"picked[{index}]"
        for index, name in enumerate([*record_fields, spec.time_field])
    }
    parsed = parse_tsv_lines(
        lines, spec, list(raw_sql), encode=fingerprint, keep_others=data
    )

    record = struct(
        *(_cast_field(name, raw_sql[name], spec).alias(name) for name in record_fields)
    )
    typed = compute_once(parsed, "record", record).withColumn(
        "_day", parse_leading_date(expr(raw_sql[spec.time_field]))
    )
    typed_to_raw = {
        f"record.`{name}`": raw_sql[name] for name in spec.integer_fields
    } | {"_day": raw_sql[spec.time_field]}
    cast_failed_sql = " OR ".join(
        f"({value} IS NULL AND {raw} IS NOT NULL)"
        for value, raw in typed_to_raw.items()
    )
    column_sql = {
        spec.key: raw_sql[spec.key],
        "warning": "if(has_record AND surplus > 0, concat('extra_', surplus), NULL)",
        "error": f"""
            CASE WHEN NOT has_record THEN if(surplus > 0, 'too_many', 'too_few')
                 WHEN {raw_sql[spec.key]} IS NULL THEN '{missing_key_error(spec)}'
                 WHEN {cast_failed_sql} THEN 'bad_value' END
        """,
    }
    if fingerprint:
        column_sql["md5_hash"] = _FINGERPRINT_SQL
    if data:
        column_sql["data"] = (
            "concat('{', other_members, substr(to_json(record, map('ignoreNullFields', 'true')), 2))"
        )
    output_columns = {name: expr(sql) for name, sql in column_sql.items()}
    output_columns["snapshot_dt"] = coalesce(
        local_midnight(col("_day"), spec.zone), "created"
    )
    return typed.withColumns(output_columns).drop("_day", *_INTERMEDIATE_COLUMNS)


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the validated lines that have no error, including repaired lines."""
    return validated.filter("error IS NULL").drop(
        "line", "warning", "error", "has_record"
    )


def extract_line_problems(validated: DataFrame) -> DataFrame:
    """Return one row per warning or error in the validated lines, with ``is_warning`` and ``message``."""
    problem_lines = validated.filter("warning IS NOT NULL OR error IS NOT NULL")
    unpivot_sql = "stack(2, true, warning, false, error) AS (is_warning, message)"
    return problem_lines.selectExpr("file_id", "line_no", unpivot_sql, "line").filter(
        "message IS NOT NULL"
    )
