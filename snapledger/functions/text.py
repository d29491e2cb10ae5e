"""Column expressions for cleaning and parsing text from dirty input files."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    ltrim,
    nullif,
    octet_length,
    replace,
    when,
)

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def cell_count(line: Column | str) -> Column:
    """Count the tab-separated cells in a line. A blank line has one cell."""
    return octet_length(line) - octet_length(replace(line, lit("\t"))) + 1


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only strips spaces."""
    return btrim(text, lit(WHITESPACE))


def null_if_blank(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null."""
    # Fast path: most values start with a visible ASCII character, which is much cheaper to check than trimming.
    return when(text.between("!", "~") | (ltrim(text, lit(WHITESPACE)) != ""), text)


def null_if_empty(text: Column | str) -> Column:
    """Replace ``''`` with null."""
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with ``''``."""
    return coalesce(text, lit(""))


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits as ``data_type``, returning null if invalid or out of range.

    A plain cast would also accept padding and control characters.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def extract_phone_number(get_field: Callable[[str], Column]) -> Column:
    """Extract the phone number from either file layout. Returns null unless it is ten digits and not all zeros."""
    full_number = null_if_empty(get_field("full_phone_number"))
    digits = coalesce(
        full_number, concat_ws("", get_field("area_cd"), get_field("phone_num"))
    )
    return when(digits.rlike(r"\A(?!0{10})[0-9]{10}\z"), digits)
