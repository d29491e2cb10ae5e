"""Ledger table definitions. Schemas are declared explicitly, so reads trigger no schema inference job."""

from enum import IntEnum

VOTER_FILE = "voter"
HISTORY_FILE = "history"
# The staging table that holds the raw text of each kind of file until it is loaded.
STAGING_TABLES = {VOTER_FILE: "snapshot_lines", HISTORY_FILE: "history_rows"}


def validate_file_kind(kind: str) -> None:
    """Raise ValueError unless ``kind`` is one of the two supported file kinds."""
    if kind not in STAGING_TABLES:
        raise ValueError(f"kind must be {VOTER_FILE!r} or {HISTORY_FILE!r}")


class FileStatus(IntEnum):
    """Processing status of a file in the manifest."""

    UNPROCESSED = 0
    PROCESSING = 1
    PROCESSED = 2
    CANCELLED = 3


# The columns of a published history file and their storage types.
HISTORY_COLUMNS = {
    "ncid": "string",
    "county_id": "smallint",
    "county_desc": "string",
    "voter_reg_num": "string",
    "election_lbl": "date",
    "election_desc": "string",
    "voting_method": "string",
    "voted_party_cd": "string",
    "voted_party_desc": "string",
    "pct_label": "string",
    "pct_description": "string",
    "voted_county_id": "smallint",
    "voted_county_desc": "string",
    "vtd_label": "string",
    "vtd_description": "string",
}

_HISTORY_RAW_SCHEMA = ", ".join(f"{name} string" for name in HISTORY_COLUMNS)
_HISTORY_TYPED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in HISTORY_COLUMNS.items()
)
_LOG_ORDER_SCHEMA = "snapshot_dt timestamp, op_code string, file_id bigint, file_lineno bigint, change_id bigint"
_LAST_VALUE_TYPE = f"struct<{_LOG_ORDER_SCHEMA}, value string>"
_REQUEST_PROBLEM_SCHEMA = (
    "request_id bigint, is_warning boolean, problem string, parameter string"
)

SCHEMAS = {
    # Landing and staging tables. A landed file's bytes are either inline in content or in the copy at stored_at.
    "landing_files": (
        "landing_id bigint, path string, etag string, data_file_kind string, county_num int, "
        "fetched_at timestamp, content binary, stored_at string"
    ),
    "source_files": (
        "file_id bigint, etag string, filename string, data_file_kind string, county_num int, "
        "created timestamp, file_status smallint, header_line string"
    ),
    "archive_members": "file_id bigint, landing_id bigint, member string, size_bytes bigint, content_md5 string",
    "snapshot_lines": "file_id bigint, line_no bigint, line string",
    "history_rows": f"file_id bigint, line_no bigint, {_HISTORY_RAW_SCHEMA}",
    # Core tables written by loads.
    "voters": "voter_id bigint, ncid string, data string, deleted boolean",
    "voter_changes": (
        "change_id bigint, ncid string, op_code string, md5_hash string, data string, "
        "snapshot_dt timestamp, file_id bigint, file_lineno bigint"
    ),
    "voter_history": f"history_id bigint, voter_ncid string, {_HISTORY_TYPED_SCHEMA}, file_id bigint, line_no bigint",
    "voter_copy": "ncid string, data string",
    # Indexes and checkpoints that let loads and replays skip most of the change log and the history.
    "change_identities": "ncid string, md5_hash string",
    "fact_identities": "ncid string, election_desc string",
    "latest_fingerprints": (
        "ncid string, created timestamp, file_id bigint, file_lineno bigint, change_id bigint, md5_hash string"
    ),
    "roll_states": f"moment timestamp, ncid string, {_LOG_ORDER_SCHEMA}, data string",
    "state_moments": "moment timestamp",
    # Rejected input and per-file load metrics.
    "corrupt_archives": "landing_id bigint, path string, etag string, fetched_at timestamp, failure string",
    "unrecognised_archives": "landing_id bigint, path string, fetched_at timestamp",
    "bad_lines": (
        "bad_line_id bigint, filename string, line_no bigint, line string, message string, is_warning boolean"
    ),
    "bad_line_ranges": (
        "range_id bigint, filename string, first_line_no bigint, last_line_no bigint, "
        "example_line string, message string, is_warning boolean, file_id bigint"
    ),
    "rejected_history_rows": f"file_id bigint, line_no bigint, {_HISTORY_RAW_SCHEMA}, problem string",
    "snapshot_tallies": (
        "file_id bigint, line_count bigint, below_mark bigint, skipped bigint, rejected bigint, "
        "already_seen bigint, added bigint, modified bigint"
    ),
    "history_tallies": (
        "file_id bigint, row_count bigint, rejected bigint, added bigint, ignored bigint, orphans bigint"
    ),
    # Reports on bad lines.
    "quarantine": "file_id bigint, line_no bigint, is_warning boolean, message string, line string",
    "quarantine_ranges": (
        "file_id bigint, first_line_no bigint, is_warning boolean, last_line_no bigint, "
        "filename string, message string, example_line string"
    ),
    "collapsed_bad_lines": (
        "filename string, first_line_no bigint, last_line_no bigint, message string, "
        "is_warning boolean, example_line string"
    ),
    "expanded_bad_ranges": (
        "range_id bigint, line_no bigint, filename string, line string, message string, is_warning boolean"
    ),
    # Website requests and serving tables.
    "code_labels": "facet string, code string, label string",
    "web_requests": (
        "request_id bigint, requested_at timestamp, page string, "
        "params array<struct<name string, value string>>"
    ),
    "drilldown_request_problems": _REQUEST_PROBLEM_SCHEMA,
    "feed_request_problems": _REQUEST_PROBLEM_SCHEMA,
    "facets": (
        "voter_id bigint, ncid string, party_cd string, county_id int, race_ethnicity_code string, "
        "status_cd string, birth_state string, gender_code string, age int, res_city_desc string, "
        "zip_code string"
    ),
    "saved_counts": "saved_id bigint, qs_filters string, voter_count bigint",
    "facet_cube": (
        "status_cd string, party_cd string, gender_code string, race_ethnicity_code string, "
        "county_id int, depth int, voter_count bigint"
    ),
    "model_quality": (
        "model string, fitted_at timestamp, voters bigint, positives bigint, brier_score double, auc double"
    ),
    # Streaming state and output tables.
    "feed_mentions": f"field string, ncid string, {_LOG_ORDER_SCHEMA}, mentioned struct<value string>",
    "crowded_mentions": f"field string, ncid string, {_LOG_ORDER_SCHEMA}, mentioned struct<value string>",
    "feed": (
        "field string, ncid string, change_id bigint, old_value string, new_value string, changed_at timestamp"
    ),
    "voter_groups": f"ncid string, county_id {_LAST_VALUE_TYPE}, party_cd {_LAST_VALUE_TYPE}, status_cd {_LAST_VALUE_TYPE}",
    "group_counts": "county_id string, party_cd string, status_cd string, voter_count bigint",
}

# A derived table changes only when it is refreshed. The ledger records which state of its source table it reflects.
DERIVED_FROM = {
    "facets": "voters",
    "saved_counts": "facets",
    "facet_cube": "facets",
    "change_identities": "voter_changes",
    "fact_identities": "voter_history",
    "latest_fingerprints": "voter_changes",
    "roll_states": "voter_changes",
}

# Bucketing keys for the tables that loads and streams join with every batch.
BUCKET_KEYS = {
    "voters": ("ncid",),
    "facets": ("ncid",),
    "change_identities": ("ncid", "md5_hash"),
    "fact_identities": ("ncid", "election_desc"),
    "latest_fingerprints": ("ncid",),
    "feed": ("field", "ncid"),
    "feed_mentions": ("ncid",),
    "voter_groups": ("ncid",),
}

# ID columns whose maximum is recorded on every write, so that new IDs can be assigned without a scan.
ID_COLUMNS = {
    "source_files": ("file_id",),
    "snapshot_lines": ("file_id",),
    "history_rows": ("file_id",),
    "voters": ("voter_id",),
    "voter_changes": ("change_id", "file_id"),
    "voter_history": ("history_id",),
    "bad_line_ranges": ("range_id",),
}

# A load's rows span all voters, so only a Bloom filter lets a lookup skip the row groups that lack its keys.
_NCID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#ncid": "true",
    "parquet.bloom.filter.fpp#ncid": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#ncid": "10",
    "parquet.bloom.filter.max.bytes": str(2 * 1024 * 1024),
    "parquet.block.size": str(32 * 1024 * 1024),
}
WRITE_OPTIONS = {
    # Lines are expensive to parse, so use small row groups to spread the work across more tasks.
    "snapshot_lines": {"parquet.block.size": str(16 * 1024 * 1024)},
    "voters": _NCID_BLOOM_FILTER_OPTIONS,
    "voter_changes": _NCID_BLOOM_FILTER_OPTIONS,
    "voter_history": _NCID_BLOOM_FILTER_OPTIONS,
    "roll_states": _NCID_BLOOM_FILTER_OPTIONS,
}
