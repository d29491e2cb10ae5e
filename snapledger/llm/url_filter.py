"""Allow or block URLs against a list of patterns, using only built-in Spark functions.

A pattern is a host and an optional path: ``example.org``, ``org/``, ``example.org/en/``. It matches that
host and all its subdomains, provided the URL's path starts with the pattern's. ``*`` matches any sequence
of characters within the host or the path, as in ``*/wp-admin/`` or ``cdn*.example.org/*/ads/``.

A block list has far too many rules to evaluate against every URL, so each rule is indexed by one of its
literal tokens: the least frequent one in the input URLs. Each URL is then matched only against the
regular expressions of the rules indexed by its own tokens.

For a small rule set, the index is inlined in the query plan, so the input rows are not shuffled. For a
large one, the index is joined with the distinct URLs. Both strategies produce the same verdicts.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from snapledger.llm.frames import unpack_row, pack_row
from snapledger.operators.joins import join_lookup, fan_out
from snapledger.operators.rows import first_per_key
from snapledger.operators.sizes import is_broadcastable
from snapledger.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
MAX_INLINE_RULES = 32
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip alphanumeric runs next to a wildcard, since they may be only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Every URL has this token, so a rule with no other token is evaluated against all URLs.
_CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_url_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to ``/``, ``?``, ``#`` or the end; ``''`` if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_url_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?``, ``#`` or the end; ``''`` if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small mapping of pattern to verdict."""
    patterns, values = (
        lit(list(items)).cast("array<string>")
        for items in (verdicts, verdicts.values())
    )
    return spark.range(0, 1, 1, 1).select(
        explode(map_from_arrays(patterns, values)).alias("pattern", "verdict")
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), array(lit(_CATCH_ALL_TOKEN))
    )


def compile_rules(rules: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, host-and-path ``regex`` and the ``tokens`` a match must contain."""
    valid_rules = rules.filter("pattern != '' AND verdict IS NOT NULL")
    host = _ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    path_regex = when(path == "", r"(?:/|\z)").otherwise(_wildcard_to_regex(path, ".*"))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"), path_regex
    )
    tokens = _extract_tokens(
        concat(host, path, when(path == "", "").otherwise("*")), _WHOLE_TOKEN_PATTERN
    )
    return valid_rules.select(
        col("pattern").alias("rule"),
        "verdict",
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``url_tokens``; ties go to the longest token."""
    candidates = stage(
        compile_rules(rules).select(
            "rule", "verdict", "regex", explode("tokens").alias("token")
        )
    )
    matched_tokens = join_lookup(
        url_tokens.select("token"),
        stage(candidates.select("token").distinct()),
        "token",
        "left_semi",
    )
    with_counts = join_lookup(
        candidates, stage(matched_tokens.groupBy("token").count()), "token", "left"
    ).fillna(0, "count")
    rarest = first_per_key(
        with_counts.withColumn("shortness", -length("token")),
        ["rule", "verdict"],
        ["count", "shortness", "token"],
    )
    return stage(rarest.select("token", "rule", "verdict", "regex"))


def _rule_priority_struct() -> Column:
    """Return a struct containing the rule and verdict that sorts the highest-priority rule first."""
    return struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")


def _explode_tokens(targets: DataFrame) -> DataFrame:
    return targets.select(
        "target", explode(_extract_tokens(col("target"), _TOKEN_PATTERN)).alias("token")
    )


def _match_rules_inline(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each row's best match among at most `MAX_INLINE_RULES` rules as ``winner``, shuffling only token counts."""
    index = (
        index_rules(rules, _explode_tokens(parsed))
        .orderBy(_rule_priority_struct())
        .take(MAX_INLINE_RULES)
    )
    match_exprs = (
        when(
            array_contains("tokens", entry.token) & col("target").rlike(entry.regex),
            struct(lit(entry.rule).alias("rule"), lit(entry.verdict).alias("verdict")),
        )
        for entry in index
    )
    best_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule string, verdict string>")
    )
    return parsed.withColumn(
        "tokens", _extract_tokens(col("target"), _TOKEN_PATTERN)
    ).withColumn("winner", best_match)


def _match_rules_by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each row's best match among any number of rules as ``winner``, evaluating each distinct URL once."""
    tokens = _explode_tokens(stage(parsed.select("target").distinct()))
    matches = fan_out(
        tokens, index_rules(rules, tokens), "token", regexp_like("target", "regex")
    )
    best_matches = stage(
        matches.groupBy("target").agg(F.min(_rule_priority_struct()).alias("winner"))
    )
    return join_lookup(parsed, best_matches, "target", "left")


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any existing columns with those names.

    ``rules`` has ``pattern`` and ``verdict`` columns; rules missing either are ignored. The longest matching
    pattern takes precedence. Ties go to blocking rules, then to the lexicographically first pattern. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null URL or one without ``://`` has an empty
    host and path. All rows are preserved, identical URLs get the same verdict, and empty input gives empty output.
    """
    parsed = df.select(
        pack_row(),
        extract_url_host(url_column).alias("host"),
        extract_url_path(url_column).alias("path"),
    )
    parsed = parsed.withColumn("target", concat("host", "path"))
    can_inline = rules.limit(
        MAX_INLINE_RULES + 1
    ).count() <= MAX_INLINE_RULES and is_broadcastable(rules)
    with_verdicts = (_match_rules_inline if can_inline else _match_rules_by_join)(
        parsed, rules
    ).withColumns(
        {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return unpack_row(with_verdicts, "host", "path", "rule", "verdict")
