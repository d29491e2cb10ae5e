"""Column expressions for parsing and formatting dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    left,
    lit,
    make_timestamp,
    month,
    regexp_replace,
    regexp_substr,
    replace,
    unix_micros,
    when,
    year,
)

_YEAR = r"((?!0000)[0-9]{4})"


def parse_leading_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return regexp_substr(text, lit(rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}")).try_cast(
        "date"
    )


def parse_election_date(text: Column) -> Column:
    """Parse the entire string as month/day/year or year-month-day, returning null if it is not a valid date."""
    year_first = regexp_replace(text, r"\A([0-9]+)/([0-9]+)/([0-9]+)\z", "$3-$1-$2")
    return regexp_substr(
        year_first, lit(rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z")
    ).try_cast("date")


def local_midnight(date: Column, time_zone: str) -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    zero = lit(0)
    return make_timestamp(
        year(date), month(date), day(date), zero, zero, zero, lit(time_zone)
    )


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(to_utc_date(timestamp))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``2016-01-01T05:00:00+00:00``, including microseconds only if they are nonzero."""
    padded = concat(_to_utc_timestamp_ntz(timestamp).cast("string"), lit("00000"))
    is_whole_second = unix_micros(timestamp) % 1_000_000 == 0
    truncated = left(
        padded, when(is_whole_second, len("2016-01-01 05:00:00")).otherwise(26)
    )
    return concat(replace(truncated, lit(" "), lit("T")), lit("+00:00"))
