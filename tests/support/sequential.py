"""Sequential reference implementation of archive extraction and loading, used to compute expected results."""

import hashlib
import io
import json
import re
import zipfile
from datetime import datetime
from operator import itemgetter
from zoneinfo import ZoneInfo

INTEGER_FIELDS = {"county_id", "age", "birth_age", "birth_year"}


def decode_lines(content: bytes) -> list[str]:
    text = (
        content[2:].decode("utf-16-le", "replace")
        if content[:2] == b"\xff\xfe"
        else content.decode("latin-1")
    )
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def parse_history_records(content: bytes) -> list[list[str]]:
    """Parse a tab-delimited history file into records, starting with the header."""
    cell_pattern = r'(?:"((?:[^"]|"")*+)(?:"|\Z))?([^\t\r\n]*)(\t|[\r\n]+|\Z)'
    records, cells = [], []
    for match in re.finditer(
        cell_pattern, content.decode("utf-8", "ignore").lstrip("\r\n")
    ):
        quoted, unquoted, delimiter = match.groups("")
        cells.append(quoted.replace('""', '"') + unquoted)
        if delimiter != "\t":
            records += [cells] if match.group() or len(cells) > 1 else []
            cells = []
    return records


def compute_record_hash(raw: dict[str, str]) -> str:
    parts = (
        part
        for item in sorted(raw.items())
        if item[0] != "snapshot_dt"
        for part in item
    )
    return hashlib.md5(
        ("d" + "".join(f"{len(part)}:{part}" for part in parts) + "e").encode()
    ).hexdigest()


def parse_raw_record(header: str, line: str) -> dict[str, str] | None:
    names, cells = (
        [re.sub(r'\A\0\Z|\A"*\s*|\s*"*\Z', "", c) for c in text.split("\t")]
        for text in (header, line)
    )
    num_extra = len(cells) - len(names)
    if num_extra not in (0, 1, 3):
        return None
    return {
        name.lower(): cell
        for name, cell in zip(names, cells[:45] + cells[45 + num_extra :])
        if cell
    }


def cast_record(raw: dict[str, str], arrival_time: datetime) -> tuple[dict, datetime]:
    """Return the typed record and its effective time. Raise ValueError if a value is invalid."""
    record = {"drivers_lic": False, "confidential_ind": False}
    snapshot_dt = arrival_time
    for name, text in raw.items():
        if name == "snapshot_dt":
            snapshot_dt = datetime.strptime(text[:10].ljust(10), "%Y-%m-%d").replace(
                tzinfo=ZoneInfo("America/New_York")
            )
        elif name in INTEGER_FIELDS:
            if (
                not re.fullmatch("[+-]?[0-9]+", text)
                or not -(2**31) <= int(text) < 2**31
            ):
                raise ValueError(text)
            record[name] = int(text)
        elif name in record:
            record[name] = text in ("Y", "y")
        else:
            record[name] = text[:10] if name == "registr_dt" else text
    return record, snapshot_dt


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


class SequentialLedger:
    """In-memory ledger that tracks voter records and previously seen record hashes, one line at a time."""

    def __init__(self, voters: list[dict], changes: list[dict]):
        self.seen = {(change["ncid"], change["md5_hash"]) for change in changes}
        self.records = {
            voter["ncid"]: json.loads(voter["data"] or "{}") for voter in voters
        }
        ncids_without_data = {
            voter["ncid"] for voter in voters if voter["data"] is None
        }
        for change in sorted(
            changes,
            key=itemgetter(
                "snapshot_dt", "op_code", "file_id", "file_lineno", "change_id"
            ),
        ):
            if change["ncid"] in ncids_without_data:
                self.records[change["ncid"]] |= json.loads(change["data"])

    def take(self, header: str, line: str, arrival_time: datetime) -> dict | None:
        """Apply a line and return the resulting change, or None if the line is invalid or a duplicate."""
        raw = parse_raw_record(header, line) or {}
        ncid = raw.get("ncid")
        md5_hash = compute_record_hash(raw)
        try:
            record, snapshot_dt = cast_record(raw, arrival_time)
        except ValueError:
            return None
        if ncid is None or (ncid, md5_hash) in self.seen:
            return None
        previous = self.records.get(ncid)
        diff = dict(record)
        for name, value in (previous or {}).items():
            if name not in record:
                diff[name] = None if name in INTEGER_FIELDS else ""
            elif name in ("age", "load_dt") or _as_text(value) == _as_text(
                record[name]
            ):
                del diff[name]
        self.seen.add((ncid, md5_hash))
        self.records[ncid] = record
        op_code = "A" if previous is None else "M"
        return {
            "ncid": ncid,
            "op_code": op_code,
            "md5_hash": md5_hash,
            "snapshot_dt": snapshot_dt,
            "data": diff,
        }


def classify_archives(
    landing_files: list[dict], source_files: list[dict]
) -> list[tuple[dict, str, dict[str, bytes]]]:
    """Return each archive in fetch order, with its status and the members to register."""
    seen_etags = {file["etag"] for file in source_files}
    results = []
    for row in sorted(landing_files, key=itemgetter("fetched_at", "landing_id")):
        if not row["path"].endswith(".zip"):
            continue
        if row["etag"] and row["etag"] in seen_etags:
            results.append((row, "known", {}))
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                members = {
                    info.filename: archive.read(info) for info in archive.infolist()
                }
        except zipfile.BadZipFile:
            results.append((row, "corrupt", {}))
            continue
        text_members = {
            name: members[name]
            for name in sorted(members)
            if re.fullmatch(r"[^/]*\.txt", name)
        }
        results.append((row, "registered" if text_members else "no_text", text_members))
        seen_etags |= {row["etag"]} if text_members else set()
    return results
