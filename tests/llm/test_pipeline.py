"""End-to-end pipeline tests on a synthetic corpus, and edge-case tests for each stage."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from snapledger.llm.frames import read_table
from snapledger.llm.vocabulary import decode, load_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, insulting, junk, prose
from tests.support.tables import collect_dicts, create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_COUNT = 400


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of clean documents (70% from one source), then toxic, junk, duplicate and near-duplicate ones."""
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("corpus")
    generators = [prose] * CLEAN_DOC_COUNT + [insulting, junk] * 80
    texts = [generator(rng, 150) for generator in generators]
    texts += [*texts[:20], *(f"{text} {prose(rng, 10)}" for text in texts[:20])]
    sources = ["web"] * 28 + ["books", "code", "news", "forum"] * 3
    rows = [
        (doc_id, text, "en", sources[doc_id % 40], len(text))
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (i, int(generator is insulting), int(generator is not junk))
        for i, generator in enumerate(generators)
        if i % 3
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, toxic int, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, corpus_dir, tmp_path):
    result_df = run(spark, corpus_dir, str(tmp_path))
    rows = collect_sorted_tuples(
        result_df.select("doc_id", "source", decode("token_ids", load_vocabulary()))
    )
    assert len(set(rows)) == len(rows) and max(rows)[0] < CLEAN_DOC_COUNT
    assert set(rows) <= set(
        collect_sorted_tuples(
            read_table(spark, corpus_dir, "documents"), "doc_id", "source", "text"
        )
    )
    assert Counter(row[1] for row in rows) == {
        "web": 280,
        "books": 30,
        "code": 30,
        "news": 30,
        "forum": 30,
    }
    assert result_df.filter("n_tokens != size(token_ids)").isEmpty()

    reweighted_df = run(
        spark, corpus_dir, str(tmp_path), weights={"web": 3, "books": 1}
    )
    assert Counter(
        source for (source,) in collect_sorted_tuples(reweighted_df, "source")
    ) == {"web": 14 * 8, "books": 30}
    assert [
        len(list(tmp_path.glob(f"{name}*/*/*/_SUCCESS"))) for name, _ in STAGES
    ] == [1, 1, 1, 2, 2]


def test_tokenization_overwrites_existing_output_columns(spark, corpus_dir):
    docs_df = create_df(
        spark, [(1, "one two", None, None, None)], DOCUMENTS_SCHEMA
    ).selectExpr("*", "'x' n_tokens", "'y' token_ids")
    assert collect_sorted_tuples(
        dict(STAGES)["tokenization"](spark, docs_df, corpus_dir),
        "n_tokens",
        "size(token_ids)",
    ) == [(2, 2)]


def test_mixing_stage_interleaves_sources(spark, corpus_dir):
    rows = [(doc_id, "text", "en", "ab"[doc_id // 24], 4) for doc_id in range(48)]
    mixed_df = dict(STAGES)["mixing"](
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), corpus_dir
    )
    assert (
        "".join(row["source"] for row in collect_dicts(mixed_df))
        == ("a" * 8 + "b" * 8) * 3
    )


@pytest.mark.parametrize(
    ("name", "copies_kept"),
    [
        ("toxicity", 3),
        ("quality", 3),
        ("near_duplicates", 1),
        ("mixing", 3),
        ("tokenization", 3),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, copies_kept
):
    clean_text = prose(random.Random(2), 150)
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(doc_id, clean_text, "en", "web", 1) for doc_id in (50, 50, None)]
    conflicting_columns = [
        f"1 AS {column}"
        for column in ("score", "key", "row", "position", "kept", "node", "_bucket")
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    apply_stage = dict(STAGES)[name]
    result_df = apply_stage(spark, docs_df, corpus_dir)
    assert (
        sum(
            row["source"] == "web" and row["score"] == row["position"] == 1
            for row in collect_dicts(result_df)
        )
        == copies_kept
    )
    assert name == "tokenization" or result_df.dtypes == docs_df.dtypes
    assert collect_dicts(apply_stage(spark, docs_df.limit(0), corpus_dir)) == []
