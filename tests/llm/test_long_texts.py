"""Tests that windowed processing bounds memory for a ten-million-character text and does not change results."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from snapledger.llm import arrays, shingles, text_statistics, toxicity
from snapledger.llm.frames import configure_small_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

STEPS = {
    "n-grams": lambda texts: toxicity._count_term_frequencies(
        toxicity._iter_ngram_keys(texts, (4, 8)), 4
    ),
    "characters": lambda texts: text_statistics._compute_character_stats(
        texts
    ).values(),
    "words": lambda texts: text_statistics._compute_word_stats(
        *arrays.to_byte_buffer(texts)
    ).values(),
    "shingles": lambda texts: shingles.compute_shingle_sets(texts, 5),
}


@pytest.fixture(scope="module")
def book() -> pa.Array:
    vocabulary = prose(random.Random(1), 20_000).split()
    return pa.array(
        [" ".join(random.Random(2).choices(vocabulary, k=1_700_000))[:10_000_000]]
    )


@pytest.mark.parametrize(
    ("step", "most_mb"),
    [("n-grams", 60), ("characters", 20), ("words", 140), ("shingles", 70)],
)
def test_peak_memory_scales_at_most_with_word_count(book, step, most_mb):
    tracemalloc.start()
    STEPS[step](book)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < most_mb * 10**6


@pytest.mark.parametrize("step", STEPS)
def test_results_do_not_depend_on_window_size(monkeypatch, step):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[1:-1],
            prose(random.Random(3), 300),
            "ÉTÉ été " * 20,
            "z" * 100,
        ]
    )
    expected = [np.asarray(output).tolist() for output in STEPS[step](texts)]
    monkeypatch.setattr(toxicity, "_WINDOW", 5)
    monkeypatch.setattr(text_statistics, "_SLICE_BYTES", 5)
    monkeypatch.setattr(arrays, "_WORD_WINDOW_BYTES", 5)
    monkeypatch.setattr(shingles, "_CHAINED_AT_A_TIME", 5)
    assert [np.asarray(output).tolist() for output in STEPS[step](texts)] == expected


def test_configure_small_batches_preserves_session_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "7")
    configure_small_batches(session)
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "7"
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "2m"
