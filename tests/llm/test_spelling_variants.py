"""Test spelling variant grouping against a brute-force edit search. All words and misspellings are synthetic."""

import random
from itertools import product

import pytest

from snapledger.llm.frames import read_documents
from snapledger.llm.spelling_variants import (
    iter_frontiers,
    group_spellings,
    find_one_edit_pairs,
    extract_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_letters,
    brute_force_spelling_groups,
)
from tests.support.tables import create_df, read_rows, collect_sorted_tuples


def make_occurrences_df(spark, words):
    df = create_df(spark, [(word,) for word in words], "word string")
    return df.selectExpr(
        "*", "1 AS n", "2 AS node", "3 AS trie", "4 AS form", "5 AS root"
    )


def make_word_counts_df(spark, words):
    return create_df(spark, [(word, 1) for word in words], "word string, n bigint")


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    docs_df = documents(spark, ["Über-Größe2ÉTÉ  naïve×Ωmega", None, ""]).selectExpr(
        "*", "'x' AS word"
    )
    words = ["größe", "mega", "naïve×", "ÉtÉ", "Über"]
    assert collect_sorted_tuples(extract_words(docs_df)) == [
        (0, word) for word in words
    ]
    assert (
        collect_sorted_tuples(
            extract_words(docs_df.union(docs_df), min_length=6), "word"
        )
        == [("naïve×",)] * 2
    )


def test_canonical_forms_ties_and_chains_match_expected_rows(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelink": 20,
        "spalink": 2,
        "spellings": 201,
        "smelling": 1,
    }
    counts |= {
        "beatles": 20,
        "bottles": 20,
        "beetles": 20,
        "bettles": 2,
        "kettles": 3,
        "short": 50,
    }
    result_df = group_spellings(
        make_occurrences_df(
            spark, [word for word, n in counts.items() for _ in range(n)] + [None] * 2
        )
    )
    assert collect_sorted_tuples(result_df) == [
        ("beatles", None, "beatles", 20, 2, None),
        ("beetles", None, "beetles", 20, 2, None),
        ("bettles", "beatles", "beatles", 2, 4, 20),
        ("bottles", None, "bottles", 20, 1, None),
        ("kettles", None, "kettles", 3, 1, None),
        ("spalink", "spelink", "spelling", 2, 1, 20),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("spelink", "speling", "spelling", 20, 2, 200),
        ("spelling", None, "spelling", 2000, 2, None),
        ("spellings", None, "spellings", 201, 1, None),
    ]


@pytest.mark.parametrize(
    ("letters", "longest", "share"), [("ab", 8, 1), ("abc", 7, 0.1), ("aé😀￿", 5, 0.3)]
)
def test_dense_and_sparse_tries_match_brute_force(spark, letters, longest, share):
    rng = random.Random(1)
    candidates = (
        "".join(word)
        for length in range(longest + 1)
        for word in product(letters, repeat=length)
    )
    words = [
        word
        for word in candidates
        if rng.random() < share
        for _ in range(rng.choice((1, 1, 2, 4, 8, 16)))
    ]
    result_df = group_spellings(
        make_occurrences_df(spark, words), min_length=1, min_count=1, dominance=2
    )
    assert collect_sorted_tuples(result_df) == brute_force_spelling_groups(
        words, 1, 1, 2
    )


def test_sample_data_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    words = [
        word
        for row in read_rows(sf_dir, "documents")
        for word in tokenize_letters(row["text"])
    ]
    assert collect_sorted_tuples(
        group_spellings(extract_words(read_documents(spark, sf_dir)))
    ) == brute_force_spelling_groups(words)


def test_traversal_depth_scales_with_branches_not_word_length(spark):
    stem = "ab" * 2500
    words = [
        stem,
        stem[:-1],
        stem[:-1] + "x",
        "x" + stem[1:],
        stem[:2500] + stem[2501:],
        stem[:-2] + "xx",
    ]
    assert len(list(iter_frontiers(make_word_counts_df(spark, words)))) <= 3
    expected_pairs = [(0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (2, 5)]
    actual_pairs = collect_sorted_tuples(
        find_one_edit_pairs(make_word_counts_df(spark, words)), "word", "neighbour"
    )
    assert (
        sorted(tuple(sorted(map(words.index, pair))) for pair in actual_pairs)
        == expected_pairs
    )


def test_matches_one_edit_but_not_two_anywhere_in_long_trie_edge(spark):
    rng = random.Random(3)
    words = []
    expected_pairs = []
    for pos in range(301):
        word = "".join(rng.choices("abé😀", k=301))
        replaced = word[:pos] + "x" + word[pos + 1 :]
        deleted = word[:pos] + word[pos + 1 :]
        second_pos = (pos + rng.choice((1, 2, 40, 150))) % 301
        one_edit_word = (replaced, deleted)[pos % 2]
        two_edit_word = "".join(
            "y" if i in (pos, second_pos) else letter for i, letter in enumerate(word)
        )
        words += [word, one_edit_word, two_edit_word]
        expected_pairs.append(sorted((word, one_edit_word)))
    assert sorted(
        map(
            sorted,
            collect_sorted_tuples(
                find_one_edit_pairs(make_word_counts_df(spark, words)),
                "word",
                "neighbour",
            ),
        )
    ) == sorted(expected_pairs)


def test_finds_one_edit_pairs_in_million_character_words(spark):
    stem = "".join(random.Random(4).choices("abcé", k=1_000_000))
    words = [stem, stem[:700_000] + stem[700_001:], stem[:123] + "x" + stem[124:]]
    actual_pairs = collect_sorted_tuples(
        find_one_edit_pairs(make_word_counts_df(spark, words)), "word", "neighbour"
    )
    assert sorted(tuple(sorted(map(words.index, pair))) for pair in actual_pairs) == [
        (0, 1),
        (0, 2),
    ]


def test_shared_prefix_does_not_cause_quadratic_candidate_pairs(spark):
    rng = random.Random(2)
    words = {"prefixed" + "".join(rng.choices("abcdefghij", k=8)) for _ in range(3000)}
    assert sum(
        frontier_df.count()
        for frontier_df in iter_frontiers(make_word_counts_df(spark, words))
    ) < 60 * len(words)


def test_edge_case_texts_empty_input_and_invalid_dominance(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    assert collect_sorted_tuples(group_spellings(extract_words(docs_df))) == [
        (EDGE_CASE_TEXTS[-1], None, EDGE_CASE_TEXTS[-1], 2, 0, None)
    ]
    assert collect_sorted_tuples(group_spellings(extract_words(docs_df.limit(0)))) == []
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(extract_words(docs_df), dominance=1)
