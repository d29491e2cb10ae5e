"""Factories for test rows. All names, addresses and numbers in the tests are synthetic."""

import io
import json
import warnings
import zipfile
from datetime import date

from snapledger.sources.schemas import HISTORY_COLUMNS
from tests.support.tables import day


def make_source_file(file_id: int, header: str | None = None, **overrides) -> dict:
    row = {
        "file_id": file_id,
        "etag": f"tag-{file_id}",
        "filename": f"roll-{file_id}.txt",
        "header_line": header,
    }
    return (
        row
        | {"data_file_kind": "voter", "created": day(file_id), "file_status": 0}
        | overrides
    )


def make_lines(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def voter(voter_id: int, ncid: str, data: dict | None) -> dict:
    return {
        "voter_id": voter_id,
        "ncid": ncid,
        "data": None if data is None else json.dumps(data),
        "deleted": False,
    }


def make_change(
    change_id: int, ncid: str, op_code: str, data: dict, **overrides
) -> dict:
    row = {
        "change_id": change_id,
        "ncid": ncid,
        "op_code": op_code,
        "data": json.dumps(data),
        "file_id": 1,
    }
    return (
        row
        | {
            "md5_hash": f"hash-{change_id}",
            "snapshot_dt": day(change_id),
            "file_lineno": change_id,
        }
        | overrides
    )


def make_history_row(
    file_id: int, line_no: int, ncid: str | None, election: str | None, **overrides
) -> dict:
    row = {
        "file_id": file_id,
        "line_no": line_no,
        "ncid": ncid,
        "election_desc": election,
    }
    return (
        row
        | {"county_id": "41", "voted_county_id": "41", "election_lbl": "11/13/2018"}
        | overrides
    )


def make_history_fact(history_id: int, ncid: str, election: str, **overrides) -> dict:
    row = dict.fromkeys(HISTORY_COLUMNS, "") | {"county_id": 41, "voted_county_id": 41}
    row |= {
        "history_id": history_id,
        "ncid": ncid,
        "voter_ncid": ncid,
        "election_desc": election,
    }
    return row | {"election_lbl": date(2018, 11, 13)} | overrides


def make_landing_file(landing_id: int, path: str, content: bytes, **overrides) -> dict:
    row = {
        "landing_id": landing_id,
        "path": path,
        "content": content,
        "etag": None,
        "county_num": None,
    }
    return row | {"data_file_kind": "voter", "fetched_at": day(landing_id)} | overrides


def make_web_request(request_id: int, page: str, *params: tuple[str, str]) -> dict:
    pairs = [{"name": name, "value": value} for name, value in params]
    return {
        "request_id": request_id,
        "requested_at": day(request_id % 7),
        "page": page,
        "params": pairs,
    }


def make_zip_archive(*members: tuple[str, bytes]) -> bytes:
    """Build a ZIP archive, leaving its members uncompressed so that tests can corrupt them."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()
