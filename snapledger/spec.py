"""Loader configuration for a record type."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RecordSpec:
    """Rules for parsing the cells of a snapshot line into a keyed, typed record.

    Field names come from each file's header, so a spec lists only the fields that need special handling.

    Attributes:
        key: The field that identifies an entity. Also the name of the ledger's key column.
        time_field: The field that holds a line's snapshot date. Excluded from the record's hash and stored data.
        zone: The time zone used to convert that date to a timestamp at midnight.
        integer_fields: Fields that must be integers and are stored as numbers.
        flag_fields: Boolean fields. ``Y`` or ``y`` is true; anything else, including a missing value, is false.
        day_fields: Date fields in any format, stored as strings without the time component.
        unlogged_fields: Volatile fields that change with every snapshot, so their new values are not logged.
        null_tombstone_fields: Fields whose removal is logged as null rather than ``''``.
        stray_cell_index: The zero-based position where stray tabs are known to add extra cells.
        stray_cell_counts: The extra-cell counts for which a line is repaired by dropping cells at that position.
    """

    key: str
    time_field: str = "snapshot_dt"
    zone: str = "UTC"
    integer_fields: tuple[str, ...] = ()
    flag_fields: tuple[str, ...] = ()
    day_fields: tuple[str, ...] = ()
    unlogged_fields: tuple[str, ...] = ()
    null_tombstone_fields: tuple[str, ...] = ()
    stray_cell_index: int = 0
    stray_cell_counts: tuple[int, ...] = ()


# Field names and known defects of the published voter roll, covering both of its file layouts.
VOTER_ROLL = RecordSpec(
    key="ncid",
    zone="America/New_York",
    integer_fields=("county_id", "age", "birth_age", "birth_year"),
    flag_fields=("drivers_lic", "confidential_ind"),
    day_fields=("registr_dt",),
    unlogged_fields=("age", "load_dt"),
    null_tombstone_fields=("county_id", "age", "birth_age", "birth_year"),
    stray_cell_index=45,
    stray_cell_counts=(1, 3),
)
