"""Generate small, seeded test tables in which nearly every row is an edge case.

All data is synthetic, and the malformed lines, files and archives are intentional.
The data is skewed: one hot voter ID accounts for a third of the lines, changes and votes.
"""

import json
from datetime import date
from random import Random

from snapledger.sources.schemas import HISTORY_COLUMNS
from tests.support.rows import (
    make_change,
    make_history_fact,
    make_history_row,
    make_landing_file,
    make_source_file,
    voter,
    make_web_request,
    make_zip_archive,
)
from tests.support.sequential import compute_record_hash, parse_raw_record
from tests.support.tables import day

HOT_ID = "ZZ0"
KNOWN_IDS = [HOT_ID, "k1", "K1 ", "Ü7", *(f"K{number}" for number in range(1, 40))]

TEXT_VALUES = {
    "last_name": ["OAK", "oak", 'O"AK', "O\\AK", "ÖAK𝔸", 'x","age":"7', "a\x01b\x00"],
    "first_name": ["ANA", "BO", "ANA  B"],
    "midl_name": ["LU", "MO"],
    "middle_name": ["LU", "NI"],
    "party_cd": ["DEM", "UNA", "UNA", "una", "XYZ"],
    "status_cd": ["A", "A", "A", "I", "R"],
    "gender_code": ["F", "F", "M"],
    "sex_code": ["F", "U"],
    "race_code": ["B", "W", "?"],
    "ethnic_code": ["HL", "NL", "hl"],
    "birth_state": ["QA"],
    "birth_place": ["QA", "QB"],
    "res_city_desc": ["ELM", "Elm", "NEW  ELM"],
    "county_desc": ["FIR", "fir", 'ÉPI "2"'],
    "zip_code": ["01000", "1000"],
    "full_phone_number": ["0120000001", "0000000000", "12"],
    "area_cd": ["012"],
    "phone_num": ["0000001", "0120000002"],
    "house_num": ["7"],
    "res_street_address": ["7 ELM ST"],
    "load_dt": ["2016-01-02", "2016-01-03"],
    "registr_dt": ["2010-05-06 00:00:00", "5/6/2010", "éééééééééééé"],
    "odd.`name'": ["null", "true"],
}
NUMERIC_STRINGS = {
    "county_id": ["41", "41", "+041", "7", "-3"],
    "age": ["30", "030", "64", "0"],
    "birth_age": ["18", "49", "2147483647"],
    "birth_year": ["1980"],
}
CELL_VALUES = (
    TEXT_VALUES
    | NUMERIC_STRINGS
    | {"drivers_lic": ["Y", "y", "N", "YES"], "confidential_ind": ["Y", "N"]}
)
INVALID_NUMBERS = ["UNK", "4.0", "1_0", "2147483648", "٤١", "4 1", "-", "1e2"]
DATE_STRINGS = [
    "2016-01-01 00:00:00",
    "2015-07-04",
    "2016-02-29T09",
    "2016-03-13",
    "1999-12-31x",
]
INVALID_DATE_STRINGS = [
    "2015-02-29",
    "2015-7-4",
    "07/04/2015",
    "0000-01-01",
    "2015-13-01",
]
PADDING = ["", "", "", "  ", "\xa0", "\x1f ", "\u3000", "\x85"]

HEADERS = {
    "padded": ["Snapshot_Dt", *(f"spare{n}" for n in range(24)), *CELL_VALUES, "NCID"],
    "quoted": [
        "ncid",
        *sorted(set(CELL_VALUES) - {"age", "load_dt", "sex_code", "midl_name"}),
    ],
    "repeats": [
        "last_name",
        "ncid",
        "party_cd",
        "LAST_NAME",
        "age",
        "ncid",
        "county_id",
    ],
}


def _random_voter_id(rng: Random, strangers: bool = False) -> str:
    candidate_ids = (
        KNOWN_IDS[:12] + ["NEW1", "NEW2", "NEW3"] if strangers else KNOWN_IDS[:-3]
    )
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(candidate_ids)


def _generate_line(rng: Random, layout: str) -> str:
    """Generate a snapshot line with random defects.

    Each voter has only a few record variants, so duplicates and reverts are common.
    """
    ncid = _random_voter_id(rng, strangers=True)
    variant_rng = Random(f"{ncid}{rng.randrange(12 if ncid == HOT_ID else 3)}")
    record = {
        name: variant_rng.choice([*values, ""]) for name, values in CELL_VALUES.items()
    }
    record |= {"ncid": ncid, "snapshot_dt": rng.choice([*DATE_STRINGS, ""])}
    defects = [
        {"ncid": ""},
        {"county_id": rng.choice(INVALID_NUMBERS)},
        {"snapshot_dt": rng.choice(INVALID_DATE_STRINGS)},
    ]
    record |= rng.choice([*defects, {"age": "31"}, *[{}] * 14])

    cells = []
    for name in HEADERS[layout]:
        value = record.get(name.lower(), "")
        quotes = '"' * rng.choice([1, 1, 2]) if layout == "quoted" else ""
        cell = quotes + rng.choice(PADDING) + value + rng.choice(PADDING) + quotes
        cells.append("\0" if not value and rng.random() < 0.1 else cell)
    cell_delta = rng.choice([0] * 12 + [1, 1, 3, 2, 4, -1, -len(cells)])
    return "\t".join(
        cells[:cell_delta]
        if cell_delta < 0
        else cells[:45] + ["stray"] * cell_delta + cells[45:]
    )


def _build_header(layout: str) -> str:
    return "\t".join(
        f'"{name}"' if layout == "quoted" else f"{name} " for name in HEADERS[layout]
    )


def _generate_stored_record(rng: Random, fill_rate: float) -> dict:
    choices = {
        name: [*values, *values, "", None] for name, values in TEXT_VALUES.items()
    }
    choices["county_id"] = [41, 41, 41, "041", 7, 9, None, "x", ""]
    choices["age"] = [
        30,
        "45",
        "045",
        "149",
        "150",
        "0",
        " 4",
        "UNK",
        "",
        None,
        2**40,
        -1,
    ]
    choices["birth_age"] = [18, 49, 65, None, ""]
    choices["drivers_lic"] = [True, False]
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < fill_rate
    }


def _generate_source_files() -> tuple[list[dict], dict[int, str]]:
    layouts = {
        4: "padded",
        5: "quoted",
        6: "padded",
        7: "quoted",
        8: "repeats",
        9: "padded",
        10: "quoted",
    }
    file_overrides = {
        1: {"file_status": 2},
        2: {"file_status": 3, "filename": "slices/20150101.txt"},
        3: {"file_status": 2, "created": day(1)},
        4: {"file_status": 1},
        5: {"created": day(7.000001)},
        6: {"filename": "roll-4.txt"},
        7: {"county_num": 41, "created": day(6)},
        8: {"county_num": 41, "etag": ""},
        9: {"county_num": 41, "created": day(2)},
        10: {"file_status": 3, "county_num": 7},
        11: {},
        12: {"header_line": "ncid"},
        13: {"data_file_kind": "history", "created": day(20)},
        14: {"data_file_kind": "history", "county_num": 41},
        15: {"data_file_kind": "history", "file_status": 3},
        16: {"data_file_kind": "history"},
    }
    files = [
        make_source_file(
            n, _build_header(layouts[n]) if n in layouts else None, **overrides
        )
        for n, overrides in file_overrides.items()
    ]
    return files, layouts


def _generate_changes(rng: Random, known_hashes: list[tuple[str, str]]) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(1, 900), 300):
        ncid, md5_hash = (
            rng.choice(known_hashes)
            if rng.random() < 0.08
            else (_random_voter_id(rng), "unknown")
        )
        op_code = rng.choice("AMMMM")
        file_id = rng.choice([1, 1, 2, 3, 4])
        data = _generate_stored_record(
            rng, 0.9 if op_code == "A" else rng.choice([0, 0.2, 0.4])
        )
        snapshot_dt = day(
            rng.choice([-400, -0.01, 5 / 24, 5 / 24, 100.5000001, 365.99, 366, 1047.9])
        )
        row = make_change(
            change_id,
            ncid,
            op_code,
            data,
            md5_hash=md5_hash,
            snapshot_dt=snapshot_dt,
            file_id=file_id,
        )
        serialized = json.dumps(
            data, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        payload = (
            serialized.replace("last_name", "l\\u0061st_name")
            if rng.random() < 0.2
            else serialized
        )
        changes.append(row | {"data": payload, "file_lineno": rng.randrange(1, 9)})
    return changes


def _generate_history(rng: Random) -> tuple[list[dict], list[dict]]:
    elections = [
        "GENERAL",
        "general",
        "GENERAL ",
        *(f"LOCAL {number}" for number in range(6)),
    ]
    column_values = {
        "county_id": ["41"] * 9 + [" +041\t", "\xa07", "32768", "4.0", "", None],
        "election_lbl": ["11/13/2018"] * 9
        + ["2018-11-13", "1/2/2016", "2016-1-2", "2/30/2016", "1/2/16", " 1/2/2016"],
        "voting_method": ["POST", "POST ", "POLL", " ", None],
    }
    rows = [
        make_history_row(
            rng.choice([13, 13, 14, 15, 99]),
            line_no,
            rng.choice([_random_voter_id(rng, strangers=True)] * 12 + [None, " "]),
            rng.choice([*elections, ""]),
            **{name: rng.choice(values) for name, values in column_values.items()},
        )
        for line_no in range(3, 400, 2)
    ]
    facts = []
    for history_id in rng.sample(range(1, 500), 90):
        ncid = _random_voter_id(rng, strangers=True)
        voter_ncid = ncid if ncid in KNOWN_IDS and rng.random() < 0.8 else None
        vote_fields = {
            "voted_party_cd": rng.choice(["", "DEM", "UNA"]),
            "voting_method": rng.choice(["", "POST", "POLL"]),
        }
        election_date = rng.choice(
            [
                date(2014, 1, 1),
                date(2015, 12, 31),
                date(2016, 12, 31),
                date(2018, 11, 13),
            ]
        )
        facts.append(
            make_history_fact(
                history_id,
                ncid,
                rng.choice(elections[:5]),
                voter_ncid=voter_ncid,
                election_lbl=election_date,
                **vote_fields,
            )
        )
    return rows, facts


def _generate_landing_files(rng: Random) -> list[dict]:
    def generate_snapshot(layout: str, line_ending: str = "\r\n") -> str:
        return line_ending.join(
            [_build_header(layout), *(_generate_line(rng, layout) for _ in range(12))]
        )

    def encode_latin1(text: str) -> bytes:
        return text.encode("latin-1", "replace")

    def encode_utf16(text: str) -> bytes:
        return b"\xff\xfe" + text.encode("utf-16-le")

    history_content = b"\n" + "\t".join(reversed(HISTORY_COLUMNS)).encode()
    history_content += b'\r\n"a\tb"\t"c""\r\nd"\t \tcaf\xe9\t\xef\xbf\xbd\r\r""\n'
    valid_zip = make_zip_archive(
        ("roll.txt", encode_latin1(generate_snapshot("quoted", "\n")))
    )
    multi_member_zip = make_zip_archive(
        ("b.txt", b"replaced"),
        ("b.txt", encode_utf16(generate_snapshot("padded"))),
        ("a.txt", encode_latin1(generate_snapshot("repeats", "\r"))),
        ("empty.txt", b""),
        ("docs/c.txt", b"x"),
        ("D.TXT", b"x"),
    )
    return [
        make_landing_file(1, "downloads/cut.zip", valid_zip[:-30], etag="one"),
        make_landing_file(2, "downloads/retry.zip", valid_zip, etag="one"),
        make_landing_file(
            3, "downloads/again.zip", b"<html>", etag="one", fetched_at=day(2)
        ),
        make_landing_file(4, "downloads/listed.zip", valid_zip, etag="tag-1"),
        make_landing_file(
            5,
            "downloads/several.zip",
            multi_member_zip,
            fetched_at=day(0),
            county_num=41,
        ),
        make_landing_file(
            6,
            "downloads/checksum.zip",
            make_zip_archive(("a.txt", b"ncid"), ("b.pdf", b"pages")).replace(
                b"pages", b"pagez"
            ),
        ),
        make_landing_file(7, "downloads/none.zip", make_zip_archive(), etag="two"),
        make_landing_file(
            8,
            "downloads/ballots.zip",
            make_zip_archive(("b.txt", history_content)),
            etag="two",
            data_file_kind="history",
        ),
        make_landing_file(9, "downloads/upper.ZIP", valid_zip),
        make_landing_file(
            10,
            "downloads/untagged.zip",
            make_zip_archive(
                ("roll.txt", encode_utf16(generate_snapshot("quoted") + "\r\n\r\n"))
            ),
        ),
        make_landing_file(
            11, "slices/20150101.txt", encode_latin1("a\x85b\x0c\r\rc\n\n")
        ),
        make_landing_file(
            12,
            "slices/x/201402031200.txt",
            encode_utf16("a Ā\n") + b"\x00\xd8b\x00\n\x00c",
        ),
        make_landing_file(13, "slices/20140203.txt", b""),
        make_landing_file(14, "slices/copy.txt", b"\xff\xfe"),
        make_landing_file(15, "Slices/20140203.txt", b"\xfe\xff\x00a"),
        make_landing_file(
            16,
            "ballots/one.txt",
            history_content + b"\t".join([b"x"] * 17),
            data_file_kind="history",
        ),
        make_landing_file(
            17,
            "ballots/two.txt",
            b'ncid\tother\tncid\nfirst\t"open"ed\tlast\n"never closed\n',
            data_file_kind="history",
        ),
        make_landing_file(18, "ballots/empty.txt", b"", data_file_kind="history"),
    ]


def _generate_web_requests(rng: Random) -> list[dict]:
    ages = ["", "", "0", "18", "+30", "64", "-5", "x"]
    filters = [
        *(
            [(name, value)]
            for name in ("party_cd", "status_cd", "zip_code")
            for value in [*TEXT_VALUES[name], ""]
        ),
        *([("county_id", value)] for value in ("41", "041", "", "4x")),
        *([("race_ethnicity_code", value)] for value in ("B", "H", "W", "")),
        *([("age", rng.choice(ages)), ("age", rng.choice(ages))] for _ in range(12)),
        [("age", "30")],
        [("Party_cd", "DEM")],
        [("gender_code", "F")],
        [("birth_state", "QA")],
        [("res_city_desc", "ELM")],
    ]
    feed_params = [
        *(
            ("changed", field)
            for field in (
                "last_name",
                "party_cd",
                "county_id",
                "odd.`name'",
                "shoe_size",
            )
        ),
        *(("new", value) for value in ("", "UNA", "41")),
        *(("limit", value) for value in ("0", "2", "+3", "-1", "", "ten")),
    ]
    requests = []
    for request_id in range(1, 150):
        page = rng.choice(["drilldown", "drilldown", "sample", "changes"])
        if page == "changes":
            params = rng.choices(
                feed_params[:5], k=rng.choice([0, 1, 1, 1])
            ) + rng.choices(feed_params, k=2)
        else:
            params = [
                pair
                for pairs in rng.choices(filters, k=rng.randrange(4))
                for pair in pairs
            ]
        requests.append(make_web_request(request_id, page, *params))
    return requests


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    files, layouts = _generate_source_files()
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": _generate_line(rng, layout)}
        for file_id, layout in (layouts | {11: "quoted", 99: "quoted"}).items()
        for line_no in rng.sample(range(1, 60), 50 if file_id < 11 else 3)
    ]
    raw_records = (
        parse_raw_record(_build_header(layouts[row["file_id"]]), row["line"])
        for row in lines
        if row["file_id"] in layouts
    )
    known_hashes = [
        (raw["ncid"], compute_record_hash(raw))
        for raw in raw_records
        if raw and raw.get("ncid") in KNOWN_IDS
    ]
    history_rows, facts = _generate_history(rng)
    filter_sets = [
        {},
        {"county_id": "041"},
        {"status_cd": "A", "party_cd": "UNA"},
        {"party_cd": ""},
        {"race_ethnicity_code__in": []},
        {"race_ethnicity_code__in": ["B"]},
        {"race_ethnicity_code__in": ["H", "H", "W"], "age__lte": 2**40},
        {"age__gte": 0},
        {"age__lte": 64, "age__gte": 18},
        {
            "res_city_desc": "ELM",
            "zip_code": "01000",
            "gender_code": "F",
            "birth_state": "QA",
        },
    ]
    labels = [
        ("party_cd", "DEM", "Democrat"),
        ("party_cd", "UNA", "Unaffiliated"),
        ("party_cd", "GRE", "Green"),
        ("gender_code", "F", "Female"),
        ("gender_code", "U", "Undesignated"),
        ("race_ethnicity_code", "H", "Hispanic"),
        ("county_id", "41", "Fir"),
        ("county_id", "7", "Ash"),
        ("res_city_desc", "ELM", "Elm"),
    ]
    ranges = [
        ("roll-4.txt", 3, 11),
        ("roll-4.txt", 9, 9),
        ("roll-7.txt", 5, 4),
        ("slices/20150101.txt", 1, 50_002),
    ]
    return {
        "source_files": files,
        "snapshot_lines": lines,
        "history_rows": history_rows,
        "landing_files": _generate_landing_files(rng),
        "voters": [
            voter(
                voter_id,
                ncid,
                rng.choice([None, {}, *[_generate_stored_record(rng, 0.9)] * 6]),
            )
            for voter_id, ncid in zip(
                rng.sample(range(1, 99), len(KNOWN_IDS)), KNOWN_IDS
            )
        ],
        "voter_changes": _generate_changes(rng, known_hashes),
        "voter_history": facts,
        "bad_lines": [
            {
                "bad_line_id": number,
                "filename": f"roll-{number % 2}.txt",
                "line_no": number // 2,
            }
            | {
                "line": rng.choice(["", "x\0"]),
                "message": rng.choice("aaaaaA"),
                "is_warning": number > 150,
            }
            for number in rng.sample(range(200), 170)
        ],
        "bad_line_ranges": [
            {
                "range_id": range_id,
                "filename": filename,
                "first_line_no": first,
                "last_line_no": last,
            }
            | {"example_line": "x", "message": "too_few", "is_warning": False}
            for range_id, (filename, first, last) in enumerate(ranges)
        ],
        "code_labels": [dict(zip(("facet", "code", "label"), row)) for row in labels],
        "saved_counts": [
            {
                "saved_id": saved_id,
                "qs_filters": json.dumps(filters),
                "voter_count": 1000 + saved_id,
            }
            for saved_id, filters in enumerate(filter_sets)
        ],
        "web_requests": _generate_web_requests(rng),
    }
