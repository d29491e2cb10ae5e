"""Fuzzy matching of registrations across misspelled names, surname changes and address changes.

There is no pairwise comparison. Each past or present identity is hashed into blocking keys (signatures), and
ids that share a key are linked. Misspellings are handled by also hashing every single-character deletion of
the name: two names that are one edit apart have a variant in common. Each link is scored by the
expected number of chance matches on its values. High-confidence links are clustered into persons, and each
voter's best link is reported regardless of its score.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from snapledger.operators.components import link_to_hubs, assign_clusters
from snapledger.operators.lanes import split_by_skew
from snapledger.operators.rows import first_per_key
from snapledger.plans.matching.identities import (
    MATCH_ATTRIBUTES,
    extract_voter_identities,
)
from snapledger.sources.ledger import open_tables
from snapledger.sources.scratch import stage


class BirthYearCriterion(NamedTuple):
    """How closely two birth years must match.

    Attributes:
        share: The fraction of unrelated voters who meet the criterion by chance.
        periods: SQL for the birth periods in an identity's blocking keys; two identities match if they share one.
        can_be_hub: SQL predicate for whether other identities may be linked to this one.
    """

    share: float
    periods: str
    can_be_hub: str = "true"


SAME_YEAR = BirthYearCriterion(1 / 30, "born")
# Four overlapping 16-year periods: years up to 12 apart share one, and a parent and a child never do.
SAME_GENERATION = BirthYearCriterion(
    1 / 3, "sequence(born[0] DIV 4, born[0] DIV 4 + 3)"
)
UNKNOWN_BIRTH_YEAR = BirthYearCriterion(1, "array(0)", can_be_hub="born IS NULL")


class MatchRule(NamedTuple):
    """The conditions under which two identities match.

    Attributes:
        name: The rule name, reported as evidence.
        exact: Attributes that must be equal.
        birth: How closely the birth years must match.
        similar: A name attribute that may differ by one edit; if set, gender must also be equal.
    """

    name: str
    exact: tuple[str, ...]
    birth: BirthYearCriterion = SAME_YEAR
    similar: str | None = None


MATCH_RULES = (
    MatchRule("phone", ("phone",), similar="first"),
    MatchRule("phone", ("phone", "first"), SAME_GENERATION),
    MatchRule("phone", ("phone", "first"), UNKNOWN_BIRTH_YEAR),
    MatchRule("phone", ("phone", "first", "middle"), UNKNOWN_BIRTH_YEAR),
    MatchRule("home", ("home",), similar="first"),
    MatchRule("home", ("home", "first"), SAME_GENERATION),
    MatchRule("home", ("home", "first"), UNKNOWN_BIRTH_YEAR),
    MatchRule("full_name", ("last",), similar="first"),
    MatchRule("full_name", ("first",), similar="last"),
    MatchRule("all_names", ("first", "middle", "last")),
    MatchRule("given_names", ("first", "middle")),
)

# Allowing similar spellings raises a name's chance match rate; requiring equal gender partly offsets that.
_SIMILAR_NAME_FACTOR = 2
# Below this length, the shorter a name is, the more other names are within one edit of it.
_MIN_DISTINCTIVE_LETTERS = 4


def _with_value_frequencies(identities: DataFrame, population: int) -> DataFrame:
    """Add ``<attribute>_share``: the fraction of other voters (counting at least one) who ever had the same value."""
    stack_args = ", ".join(
        f"'{attr}', xxhash64('{attr}', {attr}), {attr} IS NOT NULL"
        for attr in MATCH_ATTRIBUTES
    )
    unpivoted = identities.selectExpr(
        "*", f"stack({len(MATCH_ATTRIBUTES)}, {stack_args}) AS (trait, value, known)"
    ).filter("known")
    frequencies = unpivoted.groupBy("value").agg(
        expr(f"greatest(count(DISTINCT voter_id) - 1, 1) / {population} AS share")
    )
    pivot_columns = [
        expr(f"max(share) FILTER (WHERE trait = '{attr}') AS {attr}_share")
        for attr in MATCH_ATTRIBUTES
    ]
    return (
        split_by_skew(unpivoted, "value")
        .lookup(unpivoted, frequencies)
        .groupBy(*identities.columns)
        .agg(*pivot_columns)
    )


def _build_blocking_keys(rule_index: int, rule: MatchRule, population: int) -> Column:
    """Build a struct of an identity's blocking key components for one rule, with the expected chance matches."""
    factors = [
        f"{population * rule.birth.share}D",
        "first_names",
        *(f"{attr}_share" for attr in rule.exact),
    ]
    variants_sql = "array(0L)"
    if fuzzy_attr := rule.similar:
        factors += [
            f"{fuzzy_attr}_share",
            str(_SIMILAR_NAME_FACTOR),
            f"greatest(1, {_MIN_DISTINCTIVE_LETTERS} / length({fuzzy_attr}))",
        ]
        # Deleting at the position just past the end yields the unmodified name.
        deletion_positions = f"sequence(length({fuzzy_attr}) + 1, 1)"
        variants_sql = f"transform({deletion_positions}, cut -> xxhash64(overlay({fuzzy_attr}, '', cut, 1), gender))"
    return expr(f"""
        named_struct('evidence', '{rule.name}',
                     'strangers', {" * ".join(factors)},
                     'stem', xxhash64({rule_index}, {", ".join(rule.exact)}),
                     'spellings', {variants_sql},
                     'periods', {rule.birth.periods},
                     'can_be_hub', {rule.birth.can_be_hub})
    """)


def _find_candidate_links(identities: DataFrame, population: int) -> DataFrame:
    """Return each blocking key that an ``identity`` of one voter (``node``) shares with another voter (``other``)."""
    name_counts = identities.groupBy("voter_id").agg(
        count_distinct("first").alias("first_names")
    )
    enriched = split_by_skew(identities, "voter_id").lookup(
        _with_value_frequencies(identities, population), name_counts
    )
    rule_keys = inline(
        array(
            *(
                _build_blocking_keys(i, rule, population)
                for i, rule in enumerate(MATCH_RULES)
            )
        )
    )
    blocking_keys = (
        enriched.select(col("voter_id").alias("node"), "identity", rule_keys)
        .filter("strangers IS NOT NULL")
        .select("*", posexplode("spellings").alias("slip", "spelling"))
        .withColumn("period", explode("periods"))
        .withColumn("signature", xxhash64("stem", "spelling", "period"))
        .select(
            "node",
            "identity",
            "signature",
            "evidence",
            "strangers",
            "slip",
            "can_be_hub",
        )
    )
    return stage(link_to_hubs(stage(blocking_keys), "signature", col("can_be_hub")))


def _filter_consistent_identities(
    identities: DataFrame, best_links: DataFrame
) -> DataFrame:
    """Keep each voter's best-matched identity, plus any with a compatible birth year and at least two equal attributes.

    Unrelated applicants may share an id. This lets the id match one person without linking the others to that person.
    """
    anchors = identities.join(best_links, "identity", "left_semi").select(
        "voter_id", struct("*").alias("anchor")
    )
    match_count_sql = " + ".join(
        f"int(coalesce({attr} = anchor.{attr}, false))" for attr in MATCH_ATTRIBUTES
    )
    is_consistent = f"identity = anchor.identity OR ({match_count_sql} >= 2 AND arrays_overlap(born, anchor.born) IS NOT FALSE)"
    return (
        split_by_skew(identities, "voter_id")
        .lookup(identities, anchors)
        .filter(is_consistent)
        .select("identity")
    )


def match_registrations(
    voters: DataFrame, change_log: DataFrame, max_strangers: float = 0.005
) -> DataFrame:
    """Return each voter's best match and ``person_id``, the minimum ``voter_id`` reachable by high-confidence links.

    ``candidate_id`` is the best-matching voter and ``candidate_evidence`` is the rule that matched. ``strangers`` is
    the expected number of chance matches for that link; it grows with the size of the roll and the number of first
    names the id has had. Links scoring at most ``max_strangers`` are high-confidence: ``evidence`` lists their rules,
    and ``registrations`` counts the person's ids. ``other_candidates`` counts the other linked voters at any score.
    """
    identities = stage(
        extract_voter_identities(voters, change_log).withColumn(
            "identity", xxhash64(to_json(struct("*")))
        )
    )
    candidate_links = _find_candidate_links(identities, voters.count())
    best_links = stage(
        first_per_key(
            candidate_links,
            ["node"],
            ["strangers", "slip", "other", "evidence", "identity"],
        )
    )

    confident_links = candidate_links.filter(col("strangers") <= max_strangers).join(
        _filter_consistent_identities(identities, best_links), "identity"
    )
    edges = link_to_hubs(
        stage(confident_links.drop("hub")), "signature", col("can_be_hub")
    )
    edges = stage(edges.select("node", "hub", "evidence").distinct())
    evidence = edges.groupBy(col("node").alias("voter_id")).agg(
        array_join(sort_array(collect_set("evidence")), ",").alias("evidence")
    )
    candidates = best_links.selectExpr(
        "node AS voter_id",
        "other AS candidate_id",
        "evidence AS candidate_evidence",
        "strangers",
    )
    other_counts = candidate_links.groupBy(col("node").alias("voter_id")).agg(
        expr("count(DISTINCT other) - 1 AS other_candidates")
    )
    clusters = assign_clusters(voters.select("voter_id", "ncid"), "voter_id", edges)
    persons = clusters.withColumnsRenamed(
        {"cluster_id": "person_id", "cluster_size": "registrations"}
    )
    matched = persons.join(evidence, "voter_id", "left").join(
        candidates.join(other_counts, "voter_id"), "voter_id", "left"
    )
    return matched.fillna({"other_candidates": 0})


def fuzzy_voter_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match registrations of the same person across voter ids, using both current and historical values."""
    tables = open_tables(spark, data_dir)
    return match_registrations(tables.read("voters"), tables.read("voter_changes"))
