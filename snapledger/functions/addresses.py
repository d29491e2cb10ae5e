"""Normalize addresses from either file layout so they can be compared."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
)

from snapledger.functions.text import WHITESPACE

# The historical layout splits an address into these fields plus a unit number; the current layout uses one field.
_STREET_FIELDS = (
    "house_num",
    "half_code",
    "street_dir",
    "street_name",
    "street_type_cd",
    "street_sufx_cd",
)
ADDRESS_FIELDS = (*_STREET_FIELDS, "unit_num", "res_street_address")


def build_residential_address() -> Column:
    """Build an uppercase, single-spaced address from the `ADDRESS_FIELDS` columns. Missing fields must be null."""
    raw_address = coalesce(
        "res_street_address",
        concat_ws(" ", *_STREET_FIELDS, concat(lit("#"), "unit_num")),
    )
    normalized = trim(regexp_replace(raw_address, f"[{WHITESPACE}]+", " "))
    return translate(normalized, string.ascii_lowercase, string.ascii_uppercase)


def extract_zip5(zip_code: Column | str) -> Column:
    """Return the first five characters of a ZIP code if they are all digits, otherwise null."""
    return regexp_substr(zip_code, lit(r"\A[0-9]{5}"))
