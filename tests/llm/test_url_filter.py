"""Test token-indexed URL rule matching against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re

import pytest

from snapledger.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from snapledger.llm.url_filter import (
    MAX_INLINE_RULES,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.support.tables import (
    assert_tables_equal,
    create_df,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def matches_url_pattern(pattern: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = pattern.partition("/")
    domains = [
        host[start:]
        for start in range(len(host) + 1)
        if start == 0 or host[start - 1] == "."
    ]
    host_regex, path_regex = (
        ".*".join(map(re.escape, part.split("*")))
        for part in (rule_host, slash + rule_path)
    )
    return any(re.fullmatch(host_regex, domain) for domain in domains) and bool(
        re.match(path_regex, path)
    )


def test_sample_verdicts_match_reference_sql(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|RDD|Exchange|Join", get_physical_plan(verdicts_df)
    )
    assert_tables_equal(verdicts_df.toArrow(), run_sql(data_dir, URL_VERDICTS_SQL))


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_urls_get_expected_verdicts(request, session):
    spark = request.getfixturevalue(session)
    long_path = "/de/" + "a/" * 100_000
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "unknown"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "unknown"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "unknown"),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "unknown"),
        ("://É\n.COM/de/\n", "É\n.com", "/de/\n", "com/de/", "block"),
        (f"x://com{long_path}", "com", long_path, "com/de/", "block"),
        ("example.org/es/", "", "", None, "unknown"),
        ("", "", "", None, "unknown"),
        (None, "", "", None, "unknown"),
    ] * 2
    pages_df = create_df(
        spark, [(i, case[0]) for i, case in enumerate(cases)], "target int, url string"
    )
    verdicts_df = apply_url_rules(
        pages_df.selectExpr("*", "0 AS host"),
        create_rule_table(spark, URL_RULES),
        default="unknown",
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (i, *case) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("session", "n"),
    [("spark", MAX_INLINE_RULES // 2 - 2), ("spark", 80), ("strained", 80)],
)
def test_random_patterns_match_brute_force(request, session, n):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)

    def join_random_segments(
        separator: str, segments: list[str], min_count: int
    ) -> str:
        return separator.join(rng.choices(segments, k=rng.randint(min_count, 3)))

    literals = ["a", "ab", "b", "c-a", "c+"]
    wildcards = ["*", "a*", "*b"]
    urls = {
        (
            join_random_segments(".", literals, 1),
            rng.choice(["", "/" + join_random_segments("/", literals, 0)]),
        )
        for _ in range(500)
    }
    patterns = [
        join_random_segments(".", literals + wildcards, 1)
        + rng.choice(["", "/" + join_random_segments("/", literals + wildcards, 0)])
        for _ in range(n)
    ]
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns * 2]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule for rule in rules if matches_url_pattern(rule[0], host, path)
        ]
        best_rule = min(
            matching_rules,
            key=lambda rule: (-len(rule[0]), rule[1] != "block", rule[0]),
            default=(None, "allow"),
        )
        expected.append((host, path, *best_rule))
    pages_df = create_df(
        spark, [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    rules_df = create_df(
        spark,
        [*rules, (None, "block"), ("", "block"), ("*", None)],
        "pattern string, verdict string",
    )
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, rules_df).drop("url")
    ) == sorted(expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark,
        list(zip(["example"] * 9 + ["org"] * 5 + ["en"] * 3 + [""] * 9)),
        "token string",
    )
    patterns = [
        "example.org",
        "example.org/en/1",
        "example.org/en",
        "ads*.example.*",
        "rare.org/en/",
        "*/x",
    ]
    index_df = index_rules(
        create_rule_table(spark, dict.fromkeys(patterns, "block")), tokens_df
    )
    assert dict(collect_sorted_tuples(index_df, "rule", "token")) == dict(
        zip(patterns, ["org", "en", "org", "example", "rare", ""])
    )


def test_handles_empty_rules_and_empty_input(spark):
    pages_df = create_df(spark, [("http://a.org/",)], "url string")
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, create_rule_table(spark, {})), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(
        pages_df.limit(0), create_rule_table(spark, URL_RULES)
    ).isEmpty()
