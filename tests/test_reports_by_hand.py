"""Tests that check reports against hand-computed results, covering tie-breaking, defaults and tombstones."""

from datetime import date

import pytest

from snapledger.operators import sampling
from snapledger.operators.filters import Equals
from snapledger.plans.audits.removals import removal_audit
from snapledger.plans.audits.roll import (
    absent_voters,
    county_name_audit,
    unknown_city_audit,
)
from snapledger.plans.drilldown.funnels import drilldown_as_of, drilldown_in_words
from snapledger.plans.drilldown.serving import facet_count_cube, facet_value_counts
from snapledger.plans.feed.changes import change_feed_with_peers
from snapledger.plans.history.reports import (
    party_at_election,
    turnout_by_facet,
    voter_participation_summary,
)
from snapledger.plans.maintenance.repairs import age_retype_reverse
from snapledger.plans.matching.duplicates import duplicate_registration_clusters
from snapledger.plans.quality.lines import snapshot_parse_lines
from snapledger.plans.rosters.lists import (
    contact_roster,
    new_resident_roster,
    selection_export,
)
from snapledger.plans.rosters.samples import sample_requests
from snapledger.plans.snapshots.comparisons import (
    capture_keep_reverts,
    layout_neutral_changes,
    snapshot_pair_diff,
)
from snapledger.plans.trends.fields import field_change_profile
from snapledger.plans.trends.movements import (
    county_move_flows,
    party_switch_matrix,
    registration_trend,
)
from snapledger.plans.versions.replays import replay_as_of
from snapledger.plans.versions.timelines import voter_with_log
from tests.support.rows import (
    make_change,
    make_history_fact,
    make_history_row,
    make_lines,
    make_source_file,
    voter,
    make_web_request,
)
from tests.support.tables import day, collect_sorted_tuples


@pytest.fixture
def report(spark, tables):
    """Return a helper that runs a job on the given tables and collects a space-separated list of columns."""
    return lambda job, columns, **rows_by_table: collect_sorted_tuples(
        job(spark, tables(**rows_by_table)), *columns.split()
    )


def roll(*records: dict | None) -> list[dict]:
    return [
        voter(voter_id, f"K{voter_id}", record)
        for voter_id, record in enumerate(records, start=1)
    ]


def make_change_log(ncid: str, *versions: dict, first: int = 1) -> list[dict]:
    return [
        make_change(n, ncid, "A" if n == first else "M", data)
        for n, data in enumerate(versions, start=first)
    ]


def labels(**labels_by_facet: dict[str, str]) -> list[dict]:
    return [
        {"facet": facet, "code": code, "label": label}
        for facet, codes in labels_by_facet.items()
        for code, label in codes.items()
    ]


def test_voter_with_log_returns_ordered_changes_for_requested_keys(report):
    assert report(
        voter_with_log,
        "ncid seq voter_id last_name change_id",
        history_rows=[
            make_history_row(1, n, key, "X")
            for n, key in enumerate(["K1", "K1", "K2", "K1 ", None])
        ],
        voters=roll({"last_name": "OAK"}, None, {}),
        voter_changes=[
            make_change(1, "K1", "M", {}),
            make_change(2, "K1", "A", {}, snapshot_dt=day(1)),
        ]
        + make_change_log("K3", {}, first=3),
    ) == [
        ("K1", 1, 1, "OAK", 2),
        ("K1", 2, 1, "OAK", 1),
        ("K1 ", 0, None, None, None),
        ("K2", 0, 2, None, None),
    ]


def test_unknown_city_audit_reports_first_occurrence(report):
    assert report(
        unknown_city_audit,
        "city record_count voter_count first_file_id first_line_no",
        source_files=[
            make_source_file(1, "ncid\tres_city_desc", created=day(9)),
            make_source_file(2, "ncid\tres_city_desc"),
        ],
        snapshot_lines=make_lines(1, "K1\tOakby", "K2\t", "\tELMBY")
        + make_lines(2, "K3\tOAKBY", "K1\tOakby"),
        code_labels=labels(
            res_city_desc={"OAKBY": "Oakby"}, party_cd={"Oakby": "Other"}
        ),
    ) == [("", 1, 1, 1, 2), ("Oakby", 2, 1, 2, 2)]


def test_contact_roster_applies_fallback_fields_and_defaults(report):
    legacy_record = {
        "first_name": "A",
        "midl_name": "B",
        "middle_name": "X",
        "house_num": "1",
        "street_type_cd": "ST",
    }
    legacy_record |= {
        "area_cd": "010",
        "phone_num": "2",
        "gender_code": "",
        "sex_code": "F",
    }
    legacy_record |= {"race_code": "W", "ethnic_code": "HL"}
    current_record = {
        "middle_name": "C",
        "last_name": "D",
        "res_street_address": "3  RD",
        "house_num": "9",
        "party_cd": "?",
    }
    code_labels = labels(
        race_ethnicity_code={"H": "h", "U": "r"},
        gender_code={"F": "f", "U": "g"},
        party_cd={"UNA": "p"},
    )
    assert report(
        contact_roster,
        "ncid full_name race_label gender_label party_label address city zip_code phone",
        voters=roll(
            legacy_record,
            current_record | {"full_phone_number": "4", "zip_code": "007"},
            None,
        ),
        code_labels=code_labels,
    ) == [
        ("K1", "A B", "h", "f", "p", "1 ST", "", "", "010 2"),
        ("K2", "C D", "r", "g", None, "3  RD", "", "007", "4"),
    ]


def test_revert_is_captured_as_flagged_version(report):
    assert report(
        capture_keep_reverts,
        "line_no version_no op_code is_revert",
        source_files=[make_source_file(1, "ncid\tname")],
        snapshot_lines=make_lines(1, "K1\tX", "K1\tX", "K1\tY", "K1\tX"),
    ) == [(1, 1, "A", False), (3, 2, "M", False), (4, 3, "M", True)]


def test_snapshot_diff_compares_latest_records_of_two_largest_snapshots(report):
    header = "ncid\tage\ta\tb\tc"
    assert report(
        snapshot_pair_diff,
        "ncid field kind old_value new_value",
        source_files=[
            make_source_file(1, header, created=day(9)),
            make_source_file(2, header),
            make_source_file(3, header),
        ],
        snapshot_lines=make_lines(1, "K1\t1\tq\tq\tq", "K1\t2\t\tnew\tz", "K3\t\t\t\t")
        + make_lines(2, "K1\t1\tx\told\t", "K2\t\t\t\t")
        + make_lines(3, "K8\t\t\t\t", "K9\t\t\t\t"),
    ) == [
        ("K1", "a", "removed", "x", None),
        ("K1", "b", "changed", "old", "new"),
        ("K1", "c", "added", None, "z"),
        ("K2", "", "vanished", None, None),
        ("K3", "", "appeared", None, None),
    ]


def test_schema_change_is_not_reported_as_data_change(report):
    assert report(
        layout_neutral_changes,
        "file_id line_no facet old_value new_value",
        source_files=[
            make_source_file(1, "ncid\tsex_code\tage"),
            make_source_file(2, "ncid\tgender_code\tbirth_age"),
        ],
        snapshot_lines=make_lines(1, "K1\tF\t30")
        + make_lines(2, "K1\tF\t31", "K1\t\t31", "K1\tF\t31"),
    ) == [(2, 2, "gender_code", "F", None), (2, 3, "gender_code", None, "F")]


def test_each_file_is_parsed_with_its_own_header_across_many_schemas(report):
    assert report(
        snapshot_parse_lines,
        "file_id field",
        source_files=[
            make_source_file(file_id, f"field_{file_id}") for file_id in range(250)
        ],
        snapshot_lines=[
            line for file_id in range(250) for line in make_lines(file_id, "x")
        ],
    ) == [(file_id, f"field_{file_id}") for file_id in range(250)]


def test_replay_as_of_includes_cutoff_and_keeps_tombstones(report):
    cutoff = day(0).replace(hour=5)
    changes = [
        make_change(1, "K1", "M", {"a": "", "age": None}, snapshot_dt=cutoff),
        make_change(2, "K1", "A", {"a": "x", "b": "y", "age": 3}, snapshot_dt=day(-1)),
        make_change(3, "K1", "M", {"b": "later"}),
    ]
    expected = [("a", "", cutoff), ("age", None, cutoff), ("b", "y", day(-1))]
    assert report(replay_as_of, "field value set_at", voter_changes=changes) == expected


def test_selection_export_includes_all_fields_of_matching_records(report):
    matching_fields = {"party_cd": "UNA", "status_cd": "A"}
    voters = roll(
        matching_fields | {"age": 49, "note": None},
        matching_fields | {"birth_age": 50, "age": 20},
        matching_fields,
    )
    expected = [
        (1, "age", "49"),
        (1, "note", None),
        (1, "party_cd", "UNA"),
        (1, "status_cd", "A"),
    ]
    assert report(selection_export, "voter_id field value", voters=voters) == expected


def test_facet_counts_group_missing_values_and_include_unused_codes(report):
    rows = report(
        facet_value_counts,
        "facet code label voter_count",
        voters=roll({"party_cd": "DEM"}, {"party_cd": "dem"}, {"party_cd": ""}, None),
        code_labels=labels(party_cd={"DEM": "d", "UNA": "u"}),
    )
    expected_party_counts = [
        ("", None, 2),
        ("DEM", "d", 1),
        ("UNA", "u", 0),
        ("dem", None, 1),
    ]
    assert [
        row[1:] for row in rows if row[0] == "party_cd"
    ] == expected_party_counts and sum(row[3] for row in rows) == 9 * 4


def test_cube_excludes_voters_missing_a_grouped_facet(report):
    voters = roll({"status_cd": "A", "county_id": 7}, {"status_cd": "A"}, None)
    expected = [(None, None, 0, 3), (None, 7, 1, 1), ("A", None, 1, 2), ("A", 7, 2, 1)]
    assert (
        report(facet_count_cube, "status_cd county_id depth voter_count", voters=voters)
        == expected
    )


def test_county_audit_uses_most_frequent_name_and_breaks_ties_alphabetically(report):
    county_names = [
        (1, "OAK"),
        (1, "ASH"),
        (2, "FIR"),
        (2, "FIR"),
        (2, "ELM"),
        (3, "YEW"),
        (3, ""),
    ]
    assert report(
        county_name_audit,
        "county_id voter_count data_name listed_label verdict",
        voters=roll(
            *(
                {"county_id": county_id, "county_desc": name}
                for county_id, name in county_names
            )
        ),
        code_labels=labels(county_id={"1": "Ash", "2": "Elm"}),
    ) == [
        (1, 2, "ASH", "Ash", "agrees"),
        (2, 3, "FIR", "Elm", "differs"),
        (3, 1, "YEW", None, "unlisted"),
    ]


def test_drilldown_as_of_drops_tombstones_before_applying_fallback_fields(report):
    record = {
        "status_cd": "A",
        "gender_code": "M",
        "sex_code": "F",
        "party_cd": "UNA",
        "county_id": 41,
    }
    changes = [
        *make_change_log("K1", record, {"gender_code": ""}),
        make_change(400, "K1", "M", {"county_id": None}),
    ]
    counts = report(
        drilldown_as_of,
        "step count_then count_now",
        voter_changes=changes + make_change_log("K2", {}, first=500),
    )
    assert counts == [(0, 1, 2), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)]


def test_drilldown_descriptions_use_labels_and_fall_back_to_codes(spark, tables):
    voters = roll({"county_id": 7, "party_cd": "DEM"}, {"county_id": 7}, {}, None)
    data_dir = tables(
        voters=voters,
        code_labels=labels(county_id={"7": "Oakshire"}, status_cd={"DEM": "Other"}),
    )
    steps_df = drilldown_in_words(
        spark, data_dir, [Equals("county_id", 7), Equals("party_cd", "DEM")]
    )
    expected = [
        (0, "all voters", 1.0),
        (1, "county is Oakshire", 0.5),
        (2, "party is DEM", 0.25),
    ]
    assert collect_sorted_tuples(steps_df, "step", "description", "share") == expected


def test_absent_voters_checks_only_largest_statewide_snapshot(report):
    assert report(
        absent_voters,
        "ncid status_cd last_changed",
        source_files=[
            make_source_file(1, "ncid"),
            make_source_file(2, "ncid\tage"),
            make_source_file(3, "ncid", county_num=7),
        ],
        snapshot_lines=make_lines(1, "K1")
        + make_lines(2, "K2\tbad")
        + make_lines(3, "K1", "K3"),
        voters=roll({"status_cd": "A"}, {}, None),
        voter_changes=make_change_log("K1", {}, {}),
    ) == [("K1", "A", day(2)), ("K3", None, None)]


def test_field_change_profile_counts_tombstones_and_empty_changes(report):
    changes = make_change_log(
        "K1", {"a": "0"}, {"a": ""}, {"a": "x", "age": None}, {}
    ) + make_change_log("K2", {}, {"a": "y"}, first=5)
    expected = [("", 1, 1, 0, 0.25), ("a", 3, 2, 1, 0.75), ("age", 1, 1, 1, 0.25)]
    columns = "field change_count voter_count removed_count share"
    assert report(field_change_profile, columns, voter_changes=changes) == expected


def test_party_switch_matrix_counts_every_switch_and_treats_tombstones_as_values(
    report,
):
    changes = make_change_log(
        "K1", *({"party_cd": party} for party in ("DEM", "DEM", "", "DEM", None))
    )
    columns = "change_year old_party new_party switch_count voter_count"
    expected = [(2016, "", "DEM", 1, 1), (2016, "DEM", "", 2, 1)]
    assert report(party_switch_matrix, columns, voter_changes=changes) == expected


def test_county_moves_skip_tombstones_and_break_origin_ties_by_lowest_id(report):
    assert report(
        county_move_flows,
        "county_id county_label moves_in moves_out net_moves top_origin",
        voter_changes=make_change_log(
            "K1", *({"county_id": county_id} for county_id in (9, None, 7, 8, "07"))
        ),
        code_labels=labels(county_id={"7": "Oak"}),
    ) == [(7, "Oak", 2, 1, 1, 8), (8, None, 1, 1, 0, 7), (9, None, 0, 1, -1, None)]


def test_registration_trend_forward_fills_voter_state(report):
    changes = make_change_log(
        "K1", {"party_cd": "DEM", "status_cd": "A"}, {"party_cd": ""}
    ) + make_change_log("K2", {}, first=3)
    expected = [(2, "DEM", "A", 1), (3, "", "A", 1), (4, "", "", 1), (4, "", "A", 1)]
    assert (
        report(
            registration_trend,
            "day(as_of) party_cd status_cd voter_count",
            voter_changes=changes,
        )
        == expected
    )


def test_turnout_deduplicates_voters_and_excludes_orphan_votes(report):
    rows = report(
        turnout_by_facet,
        "facet code voter_count voted_count turnout",
        voters=roll({"party_cd": "DEM"}, {"party_cd": "DEM"}, None),
        voter_history=[
            make_history_fact(1, "K1", "X", voter_ncid=None),
            make_history_fact(2, "K1", "X"),
            make_history_fact(3, "K9", "X"),
        ],
    )
    assert [row[1:] for row in rows if row[0] == "party_cd"] == [
        ("", 1, 0, 0.0),
        ("DEM", 2, 1, 0.5),
    ]


def test_party_at_election_includes_same_day_changes_and_excludes_later_ones(report):
    ballots = [(1, "DEM"), (2, "DEM"), (2, "REP"), (2, ""), (3, "DEM")]
    votes = [
        make_history_fact(n, "K1", "X", election_lbl=date(2016, 1, d), voted_party_cd=p)
        for n, (d, p) in enumerate(ballots)
    ]
    assert report(
        party_at_election,
        "history_id party_then known_since crossed",
        voter_changes=[
            make_change(1, "K1", "A", {"party_cd": "DEM"}, snapshot_dt=day(1.9)),
            make_change(2, "K1", "M", {"party_cd": ""}),
        ],
        voter_history=votes,
    ) == [
        (0, None, None, None),
        (1, "DEM", day(1.9), False),
        (2, "DEM", day(1.9), True),
        (3, "DEM", day(1.9), None),
        (4, None, day(2), None),
    ]


def test_new_resident_roster_reports_latest_move_into_county(report):
    resident = {"status_cd": "A", "county_id": 41, "last_name": "OAK"}
    assert report(
        new_resident_roster,
        "ncid moved_at from_county_id from_county_label full_name",
        voters=roll(resident, resident),
        voter_changes=make_change_log(
            "K1", *({"county_id": county_id} for county_id in (7, 41, 8, None, 41, 41))
        )
        + make_change_log("K2", resident, first=9),
        code_labels=labels(county_id={"8": "Elm"}),
    ) == [("K1", day(5), 8, "Elm", "OAK")]


def test_participation_keeps_first_vote_per_election_and_breaks_method_ties_alphabetically(
    report,
):
    votes = [("A", "MAIL"), ("A", "MAIL"), ("B", "CURB"), ("C", ""), ("D", "")]
    assert report(
        voter_participation_summary,
        "ncid election_count year(first_voted) year(last_voted) usual_method",
        voters=roll({}, None),
        voter_history=[
            make_history_fact(
                n,
                "K1",
                election,
                voting_method=method,
                election_lbl=date(2010 + n, 1, 1),
            )
            for n, (election, method) in enumerate(votes)
        ],
    ) == [("K1", 4, 2010, 2014, "CURB"), ("K2", 0, None, None, None)]


def test_duplicates_are_clustered_by_valid_phone_or_by_name_and_zip(report):
    records = [
        {"full_phone_number": "0101234567"},
        {"area_cd": "010", "phone_num": "1234567", "last_name": "OAK", "zip_code": "1"},
        {"last_name": "OAK", "zip_code": "1"},
        *[{"full_phone_number": "0000000000", "last_name": "OAK", "zip_code": ""}] * 2,
        {"first_name": "Ann", "full_phone_number": "0101234567"},
    ]
    voters = roll(*({"first_name": "ANN"} | record for record in records))
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert (
        report(
            duplicate_registration_clusters,
            "voter_id cluster_id cluster_size",
            voters=voters,
        )
        == expected
    )


def test_feed_with_peers_reports_value_after_all_changes_at_same_timestamp(report):
    changes = make_change_log(
        "K1", {"last_name": "OAK"}, {"last_name": "ASH"}
    ) + make_change_log("K2", {}, {"last_name": "ELM"}, first=4)
    changes.append(make_change(3, "K1", "M", {"last_name": ""}, snapshot_dt=day(2)))
    expected = [("K1", "", "", day(2)), ("K2", "", "ELM", day(5))]
    assert (
        report(
            change_feed_with_peers,
            "ncid old_value new_value changed_at",
            voter_changes=changes,
        )
        == expected
    )


def test_age_retype_reverse_casts_every_age_to_string(report):
    voters = roll(
        {"age": -(10**20)},
        {"age": True},
        {"age": False},
        {"age": " unk"},
        {"birth_age": 5},
    )
    expected = [
        (1, str(-(10**20)), True),
        (2, "True", True),
        (3, "False", True),
        (4, " unk", False),
    ]
    assert (
        report(age_retype_reverse, "voter_id age_text rewritten", voters=voters)
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_removal_audit_includes_reason_votes_and_reinstatement(
    request, tables, session
):
    versions = [
        {"status_cd": status} for status in ("R", "A", "", "R", "R", "I", "A", "R")
    ] + [{}] * 8
    versions[0]["county_id"], versions[3]["reason_cd"], versions[4]["reason_cd"] = (
        7,
        "MOVED",
        "",
    )
    votes = [
        make_history_fact(n, "K1", "X", election_lbl=date(2016, 1, n), voter_ncid=None)
        for n in (2, 5, 6, 7)
    ]
    data_dir = tables(
        voter_changes=make_change_log("K1", *versions), voter_history=votes
    )
    assert collect_sorted_tuples(
        removal_audit(request.getfixturevalue(session), data_dir)
    ) == [
        (
            4,
            "K1",
            day(4),
            "A",
            "7",
            "MOVED",
            day(6),
            date(2016, 1, 5),
            date(2016, 1, 6),
        ),
        (8, "K1", day(8), "A", "7", None, None, date(2016, 1, 7), None),
    ]


def test_samples_are_independent_of_oversampling_margin(report, monkeypatch):
    requests = [
        make_web_request(request_id, "sample", ("party_cd", "DEM"))
        for request_id in range(6)
    ]
    samples = []
    for oversampling_margin in (10**6, sampling.SPARE_ROWS, -20):
        monkeypatch.setattr(sampling, "SPARE_ROWS", oversampling_margin)
        voters = roll(*[{"party_cd": "DEM"}, {}] * 200)
        samples.append(
            report(
                sample_requests,
                "request_id seq voter_id",
                voters=voters,
                web_requests=requests,
            )
        )
    assert len(samples[0]) == 6 * 20 and samples[0] == samples[1] == samples[2]
