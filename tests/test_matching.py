"""Tests for connected components and fuzzy matching against injected duplicates. All personal data is synthetic."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from snapledger.operators.components import assign_clusters
from snapledger.plans.matching.fuzzy import fuzzy_voter_matching
from tests.support.rows import make_change, voter
from tests.support.tables import collect_dicts, create_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE partition coalescing disabled, so no single task sees a whole component."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_chain_and_star_graphs_each_form_one_cluster(scattered):
    ids = Random(2).sample(range(-500, 5000), 400)
    chain = ids[:200]
    star = ids[200:350]
    isolated_nodes = ids[350:]
    edges = list(zip(chain, chain[1:])) + [(star[0], node) for node in star]
    clustered_df = assign_clusters(
        create_df(scattered, [(node,) for node in ids], "id bigint"),
        "id",
        create_df(scattered, edges, "node bigint, hub bigint").repartition(4),
    )
    components = [chain, star, *([node] for node in isolated_nodes)]
    assert collect_sorted_tuples(clustered_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def generate_people(rng, count):
    def generate_name():
        return "".join(
            rng.choice("BDFGKLMNPRSTV") + rng.choice("AEIOU") for _ in range(3)
        )

    first_names = [generate_name() for _ in range(count // 5)]
    last_names = [generate_name() for _ in range(count // 3)]
    return [
        {
            "first_name": rng.choice(first_names),
            "middle_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "gender_code": rng.choice("FM"),
            "birth_year": rng.randrange(1930, 1998),
            "res_street_address": f"{rng.randrange(1, 3000)} {generate_name()} ST",
            "zip_code": f"0{rng.randrange(1000, 1050)}",
            "full_phone_number": f"0{rng.randrange(10**8, 10**9)}",
        }
        for _ in range(count)
    ]


def make_reregistration_cases(person, other_person):
    """Return scenarios in which a person re-registers under a new ID, each as the version history of that ID."""
    new_address = {key: other_person[key] for key in ("res_street_address", "zip_code")}
    new_phone = {"full_phone_number": other_person["full_phone_number"]}
    new_last_name = {"last_name": other_person["last_name"]}
    first_name = person["first_name"]
    last_name = person["last_name"]
    alternate_schema_record = {
        "first_name": first_name.lower(),
        "last_name": last_name,
        "sex_code": person["gender_code"],
        "age": 2016 - person["birth_year"],
        "house_num": person["res_street_address"].split()[0],
        "zip_code": person["zip_code"],
    }
    return [
        [person | new_address | new_last_name],
        [
            person
            | new_address
            | new_last_name
            | {"first_name": first_name[:2] + first_name[3:]}
        ],
        [
            person
            | new_phone
            | {"first_name": first_name[1] + first_name[0] + first_name[2:]}
        ],
        [person | new_phone | {"last_name": last_name[:-1] + "Y"}],
        [person | new_address | new_phone],
        [person | new_last_name | {"birth_year": 1850}],
        [person, new_address | new_phone | new_last_name | {"middle_name": ""}],
        [alternate_schema_record],
    ]


def test_matches_injected_duplicates_with_high_precision_and_recall(spark, tables):
    rng = Random(4)
    people = generate_people(rng, 1500)
    histories = [[person] for person in people]
    expected_pairs = set()
    for i, other_person in enumerate(generate_people(rng, 160)):
        expected_pairs.add((i, len(histories)))
        histories.append(make_reregistration_cases(people[i], other_person)[i % 8])
    for i in range(200, 300):
        spouse = {key: people[i + 100][key] for key in ("first_name", "middle_name")}
        same_name_parent = {"birth_year": people[i]["birth_year"] - 22}
        histories.append([people[i] | (spouse if i % 2 else same_name_parent)])
    placeholder_id_history = people[500:560] + [generate_people(rng, 50)[0]]
    histories += [placeholder_id_history, [{}]]

    voters, changes = [], []
    for i, versions in enumerate(histories):
        voters.append(
            voter(
                i,
                f"K{i}",
                {key: v for version in versions for key, v in version.items()},
            )
        )
        for version_no, version in enumerate(versions, start=1):
            changes.append(
                make_change(
                    version_no, f"K{i}", "M" if version_no > 1 else "A", version
                )
                | {"change_id": len(changes)}
            )
    result_rows = collect_dicts(
        fuzzy_voter_matching(spark, tables(voters=voters, voter_changes=changes))
    )

    voter_ids_by_person = defaultdict(list)
    for row in result_rows:
        voter_ids_by_person[row["person_id"]].append(row["voter_id"])
    matched_pairs = {
        pair
        for voter_ids in voter_ids_by_person.values()
        for pair in combinations(sorted(voter_ids), 2)
    }
    assert len(result_rows) == len(voters)
    assert len(matched_pairs & expected_pairs) >= 0.98 * len(expected_pairs) and len(
        matched_pairs & expected_pairs
    ) >= 0.98 * len(matched_pairs)
    assert all(
        (row["registrations"] > 1) == bool(row["evidence"]) for row in result_rows
    )


def test_edge_case_matches_are_identical_with_and_without_skew_handling(
    spark, strained, odd_dir
):
    assert collect_sorted_tuples(
        fuzzy_voter_matching(strained, odd_dir)
    ) == collect_sorted_tuples(fuzzy_voter_matching(spark, odd_dir))


@pytest.mark.parametrize("population", [2_000, 40_000])
def test_moved_voters_get_scored_candidates_regardless_of_population_size(
    spark, tables, population
):
    rng = Random(5)
    pool = generate_people(rng, 1500)
    fields = ("first_name", "last_name", "gender_code", "birth_year")
    people = dict.fromkeys(
        tuple(rng.choice(pool)[field] for field in fields) for _ in range(population)
    )
    records = [dict(zip(fields, person)) for person in people]
    voters = [
        voter(i, f"K{i}", record) for i, record in enumerate(records + records[:100])
    ]
    matches_df = fuzzy_voter_matching(
        spark, tables(voters=voters, voter_changes=[make_change(1, "K0", "A", {})])
    )
    candidate_pairs = collect_sorted_tuples(
        matches_df.filter(f"voter_id >= {len(records)} AND strangers > 0"),
        "voter_id",
        "candidate_id",
    )
    assert candidate_pairs == [(len(records) + i, i) for i in range(100)]


def test_matches_changed_and_short_first_names_without_merging_people_via_shared_id(
    spark, tables
):
    people = generate_people(Random(6), 1000)
    people[2]["first_name"] = "AMY"
    name_change_history = [
        people[1],
        *({"first_name": letter * 5} for letter in "BCDFG"),
    ]
    histories = [
        people[10:40],
        *([person] for person in people[1:]),
        name_change_history,
        [people[2] | {"first_name": "AMI"}],
    ]
    voters, changes = [], []
    for i, versions in enumerate(histories):
        voters.append(voter(i, f"K{i}", versions[-1]))
        changes += [
            make_change(n, f"K{i}", "M", data, file_id=i)
            for n, data in enumerate(versions)
        ]
    matches_df = fuzzy_voter_matching(
        spark, tables(voters=voters, voter_changes=changes)
    )
    shared_id_match, *other_matches = collect_sorted_tuples(
        matches_df.filter("voter_id != person_id"), "person_id", "voter_id"
    )
    assert shared_id_match[0] == 0 and other_matches == [(1, 1000), (2, 1001)]


def test_other_candidates_counts_unlisted_matches(spark, tables):
    shared_fields = {"first_name": "ANABEL", "gender_code": "F", "birth_year": 1980}
    records = [
        shared_fields | {"last_name": "OAKLEY", "full_phone_number": "0120000001"},
        shared_fields | {"last_name": "OAKLEY"},
        shared_fields | {"last_name": "ASHDOWN", "full_phone_number": "0120000001"},
        {"first_name": "BO"},
    ]
    voters = [voter(i, f"K{i}", record) for i, record in enumerate(records)]
    matches_df = fuzzy_voter_matching(
        spark, tables(voters=voters, voter_changes=[make_change(1, "K0", "A", {})])
    )
    assert collect_sorted_tuples(matches_df, "voter_id", "other_candidates") == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
