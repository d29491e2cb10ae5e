"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import pytest

from snapledger.llm import near_duplicates
from snapledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from snapledger.llm.queries import duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_duplicate_groups,
    prose,
)
from tests.support.tables import create_df, read_rows, collect_sorted_tuples


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"n{number}" for number in range(start, stop))


def make_overlapping_texts() -> list[str | None]:
    rng = random.Random(1)
    base = prose(rng, 200)
    boilerplate = prose(rng, 120)
    long_text = prose(rng, 90_000)
    variants = [replace_random_words(rng, base, rng.randint(1, 16)) for _ in range(150)]
    edit_chain = [prose(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    texts = [
        *variants,
        *(replace_random_words(rng, text, 2) for text in variants[:40]),
        *edit_chain,
        *[edit_chain[9]] * 60,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [base[: rng.randint(700, len(base))] for _ in range(20)]
    texts += [
        f"{boilerplate} {prose(rng, rng.choice((10, 20, 40)))}" for _ in range(80)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[:400_000] + prose(rng, 30_000),
        base.upper().replace(" ", "\t\n"),
    ]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    assert collect_sorted_tuples(
        duplicate_groups(spark, data_dir)
    ) == brute_force_duplicate_groups(texts, 2)


@pytest.mark.parametrize(
    ("session", "width", "block_texts"),
    [("spark", 5, 96), ("spark", 2, 8), ("strained", 5, 3)],
)
def test_variants_edit_chains_and_boilerplate_match_brute_force(
    request, session, width, block_texts
):
    texts = make_overlapping_texts()
    docs_df = documents(request.getfixturevalue(session), texts)
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(width, block_texts=block_texts)
    )
    assert collect_sorted_tuples(groups_df) == brute_force_duplicate_groups(
        dict(enumerate(texts)), width
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        make_numbered_text(0, 101),
        make_numbered_text(0, 81),
        make_numbered_text(200, 301),
        make_numbered_text(200, 280),
        "É",
        "é",
        "ONE",
        " one\n",
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), SimilarityConfig(2))
    shingle_counts = [100, 80, 100, 79, 1, 1, 1, 1]
    component_ids = [0, 0, 2, 3, 4, 5, 6, 6]
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == list(zip(range(8), shingle_counts, component_ids))


def test_large_groups_need_few_comparisons_with_bounded_tile_size(spark, monkeypatch):
    rng = random.Random(2)
    tile_dfs = []
    original_tiles = near_duplicates._tiles
    base = prose(rng, 150)
    boilerplate = prose(rng, 100)
    texts = [base, *(replace_random_words(rng, base, 1) for _ in range(1999))]
    texts += [f"{boilerplate} {prose(rng, 30)}" for _ in range(2000)]

    def spy_tiles(members_df):
        tile_dfs.append(original_tiles(members_df))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(block_texts=20)
    )
    assert collect_sorted_tuples(groups_df.filter("kept"), "doc_id") == [
        (0,),
        *((doc_id,) for doc_id in range(2000, 4000)),
    ]
    tile_sizes = [
        size
        for df in tile_dfs
        for _, size in collect_sorted_tuples(df.groupBy("tile").count())
    ]
    assert max(tile_sizes) <= 60 and sum(tile_sizes) <= 1.5 * len(texts)


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    rows = [
        (-5, "a b", 1),
        (3, "a b", 2),
        (3, "a b", 2),
        (4, "a b", 3),
        (4, "z", 4),
        (None, "q", 5),
        (6, None, None),
    ]
    docs_df = create_df(spark, rows, "doc_id int, text string, kept int")
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("kept", "doc_id", "text", "0 AS node", "0 AS id", "0 AS row")
    )
    assert deduplicated_df.columns == ["kept", "doc_id", "text", "node", "id", "row"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept") == [
        (-5, "a b", 1),
        (4, "z", 4),
        (6, None, None),
    ]


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.isEmpty()
    )


def test_default_lsh_config_has_low_false_negative_and_false_positive_rates():
    assert (
        SimilarityConfig().miss_probability(0.8) < 0.0001
        and SimilarityConfig().miss_probability(0.2) > 0.999
    )
    with pytest.raises(ValueError):
        SimilarityConfig(collections=1)
