"""Tests for the address and precinct reports, using hand-computed expected rows."""

from datetime import date

import pytest

from snapledger.plans.audits.mail import mail_address_audit
from snapledger.plans.history.precincts import precinct_turnout
from snapledger.plans.rosters.households import household_mailing_list
from snapledger.plans.trends.precincts import precinct_reassignments
from snapledger.sources.exports import get_current_export_path
from snapledger.statements import load_statement
from tests.support.rows import make_change, make_history_fact, voter
from tests.support.tables import (
    assert_tables_equal,
    day,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def test_full_and_component_addresses_group_into_one_household(spark, tables, tmp_path):
    address_parts = {
        "house_num": 7,
        "street_dir": "N",
        "street_name": "Élm",
        "street_type_cd": "ST",
        "unit_num": "2b",
    }
    records = [
        {
            "res_street_address": " 7 n  Élm\tst #2B",
            "zip_code": "010001234",
            "first_name": "ANA",
            "midl_name": "",
        },
        address_parts | {"res_street_address": "", "half_code": None},
        {
            "res_street_address": "7 N éLM ST #2B",
            "middle_name": "LU",
            "last_name": "OAK",
        },
        {"res_street_address": "7 N éLM ST #2B", "party_cd": ""},
        address_parts | {"status_cd": "I"},
        address_parts | {"zip_code": "0100"},
        address_parts | {"res_street_address": " "},
    ]
    defaults = {"status_cd": "A", "zip_code": "01000", "party_cd": "DEM"}
    voters = [voter(i, f"K{i}", defaults | record) for i, record in enumerate(records)]
    folder = tables(voters=[*voters, voter(9, "K9", None)])
    households_df = household_mailing_list(spark, folder, str(tmp_path / "mail"))
    assert collect_sorted_tuples(households_df) == [
        ("01000", "7 N ÉLM ST #2B", 2, "K0", "ANA", "DEM"),
        ("01000", "7 N éLM ST #2B", 2, "K2", "LU OAK", None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(get_current_export_path(spark, str(tmp_path / "mail")))
    ) == collect_sorted_tuples(households_df)
    assert_tables_equal(
        households_df.toArrow(),
        run_sql(folder, load_statement("household_mailing_list")),
    )


def test_turnout_uses_registrations_as_of_end_of_election_day(spark, tables):
    first_election = date(2016, 1, 11)
    second_election = date(2016, 1, 21)
    north_record = {"county_id": 41, "precinct_abbrv": "N", "status_cd": "A"}
    changes = [
        *(make_change(i, f"K{i}", "A", north_record) for i in (1, 2, 3)),
        make_change(
            4,
            "K2",
            "M",
            {"precinct_abbrv": "S", "status_cd": "I"},
            snapshot_dt=day(10.99),
        ),
        make_change(11, "K2", "M", {"status_cd": "R"}),
        make_change(12, "K3", "M", {"county_id": None}),
        make_change(21, "K4", "A", north_record),
    ]
    votes = [
        ("K1", first_election),
        ("K1", first_election),
        ("K2", first_election),
        ("K2", second_election),
        ("K4", second_election),
    ]
    history = [
        make_history_fact(i, ncid, f"RACE {i}", election_lbl=election_date)
        for i, (ncid, election_date) in enumerate(votes)
    ]
    assert collect_sorted_tuples(
        precinct_turnout(spark, tables(voter_changes=changes, voter_history=history))
    ) == [
        (first_election, "41", "N", 2, 1, 0, 0.5),
        (first_election, "41", "S", 1, 1, 0, 1.0),
        (second_election, "", "", 0, 0, 1, None),
        (second_election, "", "N", 1, 0, 0, 0.0),
        (second_election, "41", "N", 1, 0, 0, 0.0),
        (second_election, "41", "S", 0, 0, 1, None),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_precinct_change_at_same_address_counts_as_reassignment(
    request, tables, session
):
    address_parts = {"house_num": 7, "street_name": "ELM", "street_type_cd": "ST"}
    versions = [
        {"county_id": 41, "precinct_abbrv": "N", "zip_code": "01000"} | address_parts,
        {
            "precinct_abbrv": "S",
            "res_street_address": "7  elm st",
            "zip_code": "010001234",
        }
        | dict.fromkeys(address_parts),
        {"res_street_address": "9 ELM ST"},
        {"precinct_abbrv": "N"},
        {"precinct_abbrv": "", "status_cd": "R"},
        {"res_street_address": "1 OAK RD"},
        {"precinct_abbrv": "N", "county_id": 7},
        {"party_cd": "DEM"},
        {"precinct_abbrv": "E", "zip_code": ""},
        {"precinct_abbrv": ""},
        {"precinct_abbrv": "E"},
    ]
    changes = [
        make_change(i, "K1", "M" if i > 1 else "A", data)
        for i, data in enumerate(versions, start=1)
    ]
    folder = tables(voter_changes=changes)
    report_df = precinct_reassignments(request.getfixturevalue(session), folder)
    assert collect_sorted_tuples(report_df) == [
        (date(2016, 1, 3), "41", "N", "41", "S", 1, 0, 0),
        (date(2016, 1, 5), "41", "S", "41", "N", 1, 0, 0),
        (date(2016, 1, 8), "41", "N", "7", "N", 0, 1, 0),
        (date(2016, 1, 10), "7", "N", "7", "E", 0, 0, 1),
    ]
    assert_tables_equal(
        report_df.toArrow(), run_sql(folder, load_statement("precinct_reassignments"))
    )


def test_reassignments_shuffle_change_log_by_ncid_once(unbroadcast, data_dir):
    assert (
        get_physical_plan(precinct_reassignments(unbroadcast, data_dir)).count(
            "Exchange hashpartitioning(ncid"
        )
        == 1
    )


def test_mail_audit_flags_other_county_only_if_zip_has_no_same_county_residents(
    spark, tables
):
    records = [
        {"county_id": 7, "zip_code": "02000", "status_cd": "R"},
        {"county_id": 7, "zip_code": "03000"},
        {"zip_code": "03000"},
        {"mail_zipcode": "030001234"},
        {"mail_zipcode": "02000"},
        {"mail_zipcode": "02000", "status_cd": "I"},
        {"mail_zipcode": "02000", "county_id": "UNK"},
        {"mail_zipcode": "03000", "mail_state": "QB"},
        {"mail_addr1": "BOX 1", "mail_zipcode": "020"},
        {"mail_zipcode": "09999", "mail_state": "QA"},
        {"mail_addr1": "", "mail_state": None},
    ]
    defaults = {
        "status_cd": "A",
        "county_id": 41,
        "state_cd": "QA",
        "zip_code": "01000",
    }
    voters = [voter(i, f"K{i}", defaults | record) for i, record in enumerate(records)]
    folder = tables(voters=[*voters, voter(99, "K99", None)])
    findings_df = mail_address_audit(spark, folder)
    assert collect_sorted_tuples(findings_df) == [
        (4, "K4", 41, None, "02000", 7, "other_county"),
        (7, "K7", 41, "QB", "03000", 7, "other_state"),
        (8, "K8", 41, None, None, None, "no_zip"),
        (9, "K9", 41, "QA", "09999", None, "unknown_zip"),
    ]
    assert_tables_equal(
        findings_df.toArrow(), run_sql(folder, load_statement("mail_address_audit"))
    )
