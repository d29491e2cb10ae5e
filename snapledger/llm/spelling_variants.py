"""Group rare spelling variants under frequent words at edit distance 1.

Neighbours are found by traversing tries with joins. A *state* is a word, a position in it, a trie node and
the number of edits so far. Each level joins all states with that level's edge table, and a state that reaches
a leaf after exactly one edit has found a neighbour. Words are never compared pairwise outside a trie.

Four optimizations keep the frontier small:

* A single edit leaves one half of a word intact. Words are therefore indexed forward and reversed, in one trie
  per length and direction, and traversal starts below the first half, where the branching factor is low.
* An insertion is a deletion from the other word, and substitutions are only tried from the word that sorts first.
* Edges are path-compressed, so a traversal takes one level per branch rather than per letter.
* A state joins only the edges of its own node, at most one per letter, so a skewed node can be split.
"""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    struct,
    translate,
    when,
)

from snapledger.llm.arrays import sanitize_text
from snapledger.sources.scratch import stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# A trie is identified by its word length, negated if it stores reversed words. A node is identified by its prefix.
_SUFFIX_EXPR = "substr(if(trie > 0, word, reverse(word)), position + 1)"
_IS_LEAF_EXPR = "length(node) = abs(trie)"
_MAX_SHORT_LABEL_LENGTH = 64


def extract_words(
    documents: DataFrame,
    min_length: int = 1,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    ``letters`` is the body of a regex character class. Texts are not truncated, and duplicate rows are not
    removed. Null or empty texts and empty tables produce no rows. Other columns are not read.
    """
    matches = regexp_extract_all(
        sanitize_text(text_column), lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = documents.select(id_column, explode(matches).alias("word"))
    word = col("word")
    lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(word.rlike("[A-Z]"), lowercased).otherwise(word)
    )


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Start each word below its first half in four tries: its own length and one shorter, forward and reversed."""
    tries = expr(
        "explode(array(length(word), -length(word), length(word) - 1, 1 - length(word)))"
    )
    midpoints = words.withColumn("trie", tries).withColumn(
        "position", expr("int(if(trie > 0, trie, 1 - trie) div 2)")
    )
    node_expr = "left(if(trie > 0, word, reverse(word)), position) AS node"
    return midpoints.filter("position < abs(trie)").selectExpr(
        "word", "n", "position", "trie", node_expr, "0 AS edits"
    )


def _common_prefix(first: str, second: str) -> Column:
    """Return the longest common prefix of two equal-length string columns."""
    char_matches = f"zip_with(split({first}, ''), split({second}, ''), (a, b) -> a = b)"
    return expr(
        f"if({first} = {second}, {first}, left({first}, int(array_position({char_matches}, false)) - 1))"
    )


def _build_trie_edges(states: DataFrame) -> DataFrame:
    """Build one level's edges (source ``node`` and ``label``) from the unedited states of each trie's own words."""
    suffixes = states.filter("edits = 0 AND length(word) = abs(trie)").selectExpr(
        "trie", "node", f"{_SUFFIX_EXPR} AS rest"
    )
    branches = suffixes.groupBy("trie", "node", expr("left(rest, 1)"))
    suffix_ranges = branches.agg(
        F.min("rest").alias("least"), F.max("rest").alias("greatest")
    )
    return suffix_ranges.select(
        "trie", "node", _common_prefix("least", "greatest").alias("label")
    )


def _strip_matching_half(pair: Column, _: Column) -> Column:
    """Strip the first or last half that two strings share. Return null if neither matches, which implies 2+ edits."""
    half = shiftright(length(pair["other"]), 1)

    def keep_side(substring_fn) -> Column:
        return struct(
            *(
                substring_fn(pair[name], length(pair[name]) - half).alias(name)
                for name in ("word", "other")
            )
        )

    same_prefix, same_suffix = (
        substring_fn(pair["word"], half) == substring_fn(pair["other"], half)
        for substring_fn in (left, right)
    )
    return when(same_prefix, keep_side(right)).when(same_suffix, keep_side(left))


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check in linear time whether one deletion or substitution turns a long word into another.

    ``levenshtein`` is quadratic even with a threshold, so both words are first bisected down to where they differ.
    """
    bisection_steps = sequence(
        lit(0), log2(length(other) / _MAX_SHORT_LABEL_LENGTH).cast("int")
    )
    pair = struct(word.alias("word"), other.alias("other"))
    return (
        aggregate(
            bisection_steps,
            pair,
            _strip_matching_half,
            lambda acc: levenshtein(acc.word, acc.other, 1),
        )
        == 1
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along the edges that its word matches exactly, or with its one remaining edit.

    A word that is too long for its trie uses its edit for a deletion, as late as possible, and any other word
    for a substitution, so the path from a word to a node is unique. An edit within a long label is not checked
    here; `find_one_edit_pairs` verifies it if the traversal reaches a leaf.
    """
    length_diff = expr("length(word) - abs(trie)")
    is_exact_match = col("rest").startswith(col("label"))
    segment = left("rest", length("label") + length_diff)
    can_edit = (col("edits") == 0) & ((length_diff == 1) | (segment < col("label")))
    transitions = states.withColumn("rest", expr(_SUFFIX_EXPR)).join(
        edges, ["trie", "node"]
    )
    is_fuzzy_match = (length("label") > _MAX_SHORT_LABEL_LENGTH) | (
        levenshtein(segment, "label", 1) == 1
    )
    return transitions.filter(is_exact_match | (can_edit & is_fuzzy_match)).select(
        "word",
        "n",
        (
            col("position")
            + length("label")
            + when(is_exact_match, 0).otherwise(length_diff)
        ).alias("position"),
        "trie",
        concat("node", "label").alias("node"),
        when(is_exact_match, col("edits")).otherwise(1).alias("edits"),
    )


def iter_frontiers(words: DataFrame) -> Iterator[DataFrame]:
    """Yield the states after each trie level until only leaves remain, given distinct words with counts ``n``."""
    active_states = _build_initial_states(words)
    while True:
        frontier = stage(
            _advance_states(active_states, _build_trie_edges(active_states))
        )
        yield frontier
        active_states = frontier.filter(f"NOT {_IS_LEAF_EXPR}")
        if active_states.isEmpty():
            return


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    Takes distinct ``word`` values with their counts ``n``, and adds ``neighbour`` and ``neighbour_n``.
    """
    leaf_states = reduce(DataFrame.union, iter_frontiers(words)).filter(_IS_LEAF_EXPR)
    # An unconsumed letter at a leaf counts as a deletion.
    pairs = leaf_states.filter("edits + length(word) - position = 1")
    pairs = pairs.withColumn("neighbour", expr("if(trie > 0, node, reverse(node))"))
    pairs = pairs.filter(
        (length("node") <= _MAX_SHORT_LABEL_LENGTH)
        | _is_one_edit_apart(col("word"), col("neighbour"))
    )
    # A deletion in the middle leaves both halves intact, so keep only the match from the forward trie.
    unique_pairs = pairs.filter(
        "trie > 0 OR NOT startswith(word, left(neighbour, int(-trie div 2)))"
    )
    neighbour_counts = words.selectExpr("word AS neighbour", "n AS neighbour_n")
    return unique_pairs.join(neighbour_counts, "neighbour").select(
        "word", "n", "neighbour", "neighbour_n"
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word that has a form to the root of its chain by pointer jumping, doubling the depth each pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = stage(roots.join(roots.toDF("root", "further"), "root", "left"))
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    word_column: str = "word",
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count and ``n_near`` its number of neighbours (see `find_one_edit_pairs`). ``form`` is the
    most frequent neighbour, with ties going to the first in code point order, and ``form_n`` is its count. Both
    are null unless that count is at least ``dominance`` times ``n``. ``root`` is the last word in the chain of
    forms, or the word itself if it has no form.

    Every input row counts as an occurrence, including duplicates. Null and empty words are dropped, word length
    is unbounded, and an empty table produces no rows. Other columns are not read.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    eligible = occurrences.select(col(word_column).alias("word")).filter(
        length("word") >= max(min_length, 1)
    )
    words = stage(
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    symmetric_expr = (
        "stack(2, word, n, neighbour, neighbour_n, neighbour, neighbour_n, word, n)"
    )
    pairs = find_one_edit_pairs(words).selectExpr(
        f"{symmetric_expr} AS (word, n, neighbour, neighbour_n)"
    )
    candidate = when(
        col("neighbour_n") >= dominance * col("n"),
        expr("struct(-neighbour_n AS rank, neighbour)"),
    )
    by_word = pairs.unionByName(words, allowMissingColumns=True).groupBy("word", "n")
    aggregated = by_word.agg(
        count("neighbour").alias("n_near"), F.min(candidate).alias("best")
    )
    forms = stage(
        aggregated.selectExpr(
            "word", "best.neighbour AS form", "n", "n_near", "-best.rank AS form_n"
        )
    )
    with_roots = forms.join(_resolve_root_forms(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
