"""Column expressions for records: maps from field name to string, stored as flat JSON objects.

A field in a change record has three possible states: absent (unchanged), a value, or a tombstone (removed),
which is ``''`` or null. Records are maps because a struct cannot distinguish all three.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_zip_with,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    transform_values,
    when,
)

from snapledger.spec import RecordSpec

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_VALUE = rf"{_JSON_STRING}|[^\s,}}]++"


def parse_json_record(json_col: Column | str) -> Column:
    """Parse a JSON object into a map of string values, preserving JSON nulls."""
    return from_json(json_col, "map<string,string>")


def extract_json_members(json_col: Column | str) -> Column:
    """Map each field of a JSON object to its verbatim ``"name":value`` member."""
    members = regexp_extract_all(
        json_col, lit(rf"{_JSON_STRING}\s*:\s*(?:{_JSON_VALUE})"), 0
    )
    return map_from_arrays(json_object_keys(json_col), members)


def _member_pattern(field: str) -> str:
    """Build a regex for a member whose name is plain letters, literal or Unicode-escaped. Group 2 is the value."""
    name_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in field
    )
    # Quotes inside JSON strings are escaped, so only a complete member can match.
    return rf'([{{,]\s*"{name_pattern}"\s*:\s*)({_JSON_VALUE})'


def get_raw_json_value(json_col: Column | str, field: str) -> Column:
    """Return the verbatim JSON text of a field's value, or null if the field is absent."""
    return nullif(regexp_extract(json_col, _member_pattern(field), 2), lit(""))


def replace_raw_json_value(json_col: Column | str, field: str, value: Column) -> Column:
    """Replace a field's value with the given JSON text, leaving the rest of the record unchanged."""
    escaped_value = regexp_replace(value, r"[\\$]", r"\\$0")
    return regexp_replace(
        json_col, lit(_member_pattern(field)), concat(lit("$1"), escaped_value)
    )


def may_contain_field(json_col: str, field: str, value: str | None = None) -> Column:
    """Build a pushdown-friendly prefilter that matches every JSON record containing ``field`` (and ``value``, if set).

    Records containing an escape sequence always match, since escapes can encode any character.
    """
    json_text = col(json_col)
    has_literal = (
        json_text.contains(f'"{field}"') & json_text.contains(value)
        if value
        else json_text.contains(f'"{field}"')
    )
    return has_literal | json_text.contains("\\")


def to_json_record(record: Column | str, spec: RecordSpec) -> Column:
    """Serialize a typed record or delta to JSON, with integer and boolean fields unquoted."""
    json_text = to_json(record)
    unquoted_fields = "|".join(map(re.escape, spec.integer_fields + spec.flag_fields))
    if not unquoted_fields:
        return json_text
    # Quotes inside JSON strings are escaped, so only a complete member can match.
    return regexp_replace(
        json_text,
        rf'"(?<=[{{,]")({unquoted_fields})":"(-?[0-9]+|true|false)"',
        '"$1":$2',
    )


def get_field_entry(record: Column, field: str) -> Column:
    """Return ``struct(value)`` if the field is present, else null, to distinguish a null tombstone from absence."""
    return when(map_contains_key(record, field), struct(record[field].alias("value")))


def diff_fields(old: Column | str, new: Column | str, spec: RecordSpec) -> Column:
    """Map each field that differs between two JSON records to its ``old_value`` and ``new_value``.

    ``new`` contains no null values, so a null ``new_value`` means the field was removed. An unlogged field
    is reported only when it is added or removed.
    """

    def diff_field(name: Column, old_value: Column, new_value: Column) -> Column:
        was_present = old_value.isNotNull() | array_contains(
            json_object_keys(old), name
        )
        is_unchanged = new_value.eqNullSafe(old_value) | (
            name.isin(*spec.unlogged_fields) & was_present
        )
        return when(
            new_value.isNull() | ~is_unchanged,
            struct(old_value.alias("old_value"), new_value.alias("new_value")),
        )

    diffs = map_zip_with(parse_json_record(old), parse_json_record(new), diff_field)
    return map_filter(diffs, lambda _, diff: diff.isNotNull())


def build_json_delta(old: Column | str, new: Column | str, spec: RecordSpec) -> Column:
    """Build the JSON delta from ``old`` to ``new``, consisting of new values and tombstones."""

    def to_delta_value(name: Column, diff: Column) -> Column:
        return coalesce(
            diff["new_value"], when(~name.isin(*spec.null_tombstone_fields), "")
        )

    return to_json_record(
        transform_values(diff_fields(old, new, spec), to_delta_value), spec
    )
