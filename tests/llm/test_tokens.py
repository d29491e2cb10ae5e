"""Test encoding and decoding against the tokenizers library, and incremental token totals against a full recompute."""

import hashlib
import json
import os
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapledger.llm.arrays import to_byte_buffer, to_list_array, to_string_array
from snapledger.llm.chunked_bpe import (
    find_chunk_boundaries,
    encode_documents,
    repair_chunk_boundaries,
    find_shared_chunks,
)
from snapledger.llm.queries import token_round_trip
from snapledger.llm.token_totals import TokenTotals, count_tokens
from snapledger.llm.vocabulary import (
    DEFAULT_TOKENIZER_FILE,
    Encoder,
    decode,
    load_vocabulary,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support.tables import create_df, read_rows, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000'.1é漢😀’",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir, library):
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = library.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                hashlib.sha256(packed_ids).hexdigest(),
                hashlib.sha256(text_bytes).hexdigest(),
            )
        )
    assert collect_sorted_tuples(token_round_trip(spark, data_dir)) == sorted(expected)


def test_repairs_chunk_boundaries_at_any_position(library, vocabulary):
    encoder = Encoder(vocabulary)
    token_sizes = vocabulary.token_sizes()
    fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=3),
        st.randoms(),
    )
    def check(texts, rng):
        data, text_offsets = to_byte_buffer(pa.array(texts))
        random_offsets = [
            offset
            for offset in np.flatnonzero(data & 0xC0 != 0x80)
            if rng.random() < 0.3
        ]
        boundaries = np.unique([*random_offsets, *text_offsets])
        ids = repair_chunk_boundaries(
            data,
            text_offsets,
            boundaries,
            encoder.encode(data, boundaries)[0],
            encoder,
            token_sizes,
        )
        assert to_list_array(*ids).to_pylist() == [
            library.encode(text).ids for text in texts
        ]

    check()


def test_unicode_splitting_matches_reference_tokenizer(library, vocabulary):
    characters = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x10000),
            *range(0x10000, 0x34000, 97),
        )
    ]
    texts = [f"{character}'s {character}\n\n{character}" for character in characters]
    ids = Encoder(vocabulary).encode(*to_byte_buffer(pa.array(texts)))
    assert vocabulary.merges_by_id and to_list_array(*ids).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_respects_merge_order_that_differs_from_token_id_order(library, tmp_path):
    definition = json.loads(library.to_str())
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    text = prose(random.Random(1), 200)
    reversed_vocabulary = load_vocabulary(str(tmp_path / "reversed.json"))
    ids, _ = Encoder(reversed_vocabulary).encode(*to_byte_buffer(pa.array([text])))
    assert (
        library.encode(text).ids
        != ids.tolist()
        == Tokenizer.from_str(reversed_vocabulary.definition).encode(text).ids
    )


def test_chunking_is_stable_across_surrounding_text():
    rng = random.Random(1)
    passage = prose(rng, 2000)
    data, text_offsets = to_byte_buffer(
        pa.array([passage, f"{prose(rng, 70)} {passage} {prose(rng, 30)}"])
    )
    chunk_counts = Counter(
        to_string_array(data, find_chunk_boundaries(data, text_offsets)).to_pylist()
    )
    assert sum(
        len(chunk) for chunk, count in chunk_counts.items() if count == 2
    ) > 0.85 * len(passage)


def test_only_repeated_chunks_are_shared(spark, library, vocabulary):
    rng = random.Random(2)
    passage = prose(rng, 1000)
    docs_df = documents(spark, [f"{prose(rng, 200)} {passage}" for _ in range(8)])
    shared_chunks = collect_sorted_tuples(
        find_shared_chunks(docs_df, vocabulary, "text", 1000)
    )
    assert (
        len(shared_chunks) > 10
        and find_shared_chunks(docs_df, vocabulary, "text", 3).count() == 3
    )
    assert all(chunk in passage for chunk, _ in shared_chunks)
    assert all(
        list(np.frombuffer(ids, "<i4")) == library.encode(chunk).ids
        for chunk, ids in shared_chunks
    )


@pytest.mark.parametrize("max_shared_chunks", [0, 1000])
def test_edge_case_texts_round_trip_exactly(
    spark, library, vocabulary, max_shared_chunks
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20_000)),
        " " * 5000,
        prose(rng, 200_000),
        "漢字" * 4000,
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'old' AS token_ids", "1 AS hash", "2 AS chunk"
    )
    encoded_df = encode_documents(
        docs_df.union(docs_df), vocabulary, max_shared_chunks=max_shared_chunks
    )
    assert encoded_df.columns == docs_df.columns
    actual = collect_sorted_tuples(
        encoded_df.select("doc_id", "token_ids", decode("token_ids", vocabulary))
    )
    assert actual == sorted(
        2
        * [
            (i, library.encode(text or "").ids, text or "")
            for i, text in enumerate(texts)
        ]
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(4)
    # IDs below 256 are single bytes, so these sequences are deliberately invalid UTF-8.
    id_lists = [[rng.randrange(256) for _ in range(40)] for _ in range(200)] + [
        [50256, 60000, 13],
        [],
    ]
    ids_df = create_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 13]])),
        "number int, ids array<int>",
    )
    actual = [
        text
        for _, text in collect_sorted_tuples(
            ids_df.select("number", decode("ids", vocabulary))
        )
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        ".",
    ]


def test_encoding_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_sorted_tuples(encode_documents(documents(spark, []), vocabulary)) == []
    )


def test_rejects_tokenizer_that_normalizes_input():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_totals_match_reference_tokenizer(spark, tmp_path, library, vocabulary):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'web' AS source", "'en' AS lang", "-1 AS n_tokens"
    )
    totals = TokenTotals(spark, str(tmp_path))
    totals.commit("first", count_tokens(docs_df, vocabulary))
    expected_tokens = sum(
        len(library.encode(text or "").ids) for text in EDGE_CASE_TEXTS
    )
    assert collect_sorted_tuples(totals.totals()) == [
        ("web", "en", vocabulary.version, len(EDGE_CASE_TEXTS), expected_tokens)
    ]


def test_incremental_totals_match_full_recompute_after_each_batch(spark, tmp_path):
    rng, current_state, totals = random.Random(5), {}, TokenTotals(spark, str(tmp_path))
    for batch in range(5):
        deleted_ids = rng.choices(range(35), k=6)
        keys = [(rng.randrange(30), rng.choice(["v1", "v2"])) for _ in range(20)]
        upserts = {
            key: (
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                rng.randrange(3),
            )
            for key in keys
        }
        current_state = {
            key: value
            for key, value in current_state.items()
            if key[0] not in deleted_ids
        } | upserts
        rows = [
            (doc_id, source, lang, tokenizer, count)
            for (doc_id, tokenizer), (source, lang, count) in upserts.items()
        ]
        assert totals.commit(
            f"day {batch}",
            create_df(spark, rows, TOKEN_COUNTS_SCHEMA),
            create_df(spark, list(zip(deleted_ids)), "doc_id int"),
        )
        if batch == 2:
            totals.compact()
        counts_by_group: dict[tuple, list[int]] = {}
        for (_, tokenizer), (source, lang, count) in current_state.items():
            counts_by_group.setdefault((source, lang, tokenizer), []).append(count)
        assert set(collect_sorted_tuples(totals.totals())) == {
            (*group, len(counts), sum(counts))
            for group, counts in counts_by_group.items()
        }


def test_commit_is_idempotent_and_atomic(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path))
    counts_df = create_df(spark, [(1, "a", "en", "v1", 5)], TOKEN_COUNTS_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        totals.commit("first", counts_df.filter("raise_error('lost') IS NULL"))
    assert totals.totals().isEmpty() and totals.commit("first", counts_df)
    assert totals.commit("second", counts_df.replace(5, 8))
    assert not TokenTotals(spark, str(tmp_path)).commit("first", counts_df)
    assert collect_sorted_tuples(totals.totals()) == [("a", "en", "v1", 1, 8)]


def test_totals_handle_duplicates_nulls_and_empty_batches(spark, tmp_path):
    rows = [
        (1, "a", "en", "v1", 5),
        (1, "a", "en", "v1", 5),
        (1, "b", "en", "v1", 4),
        (None, "a", "en", "v1", 9),
    ]
    counts_df = create_df(
        spark, [*rows, (2, None, None, None, None)], TOKEN_COUNTS_SCHEMA
    ).selectExpr("*", "7 AS n_documents", "1 AS only")
    totals = TokenTotals(spark, str(tmp_path))
    assert (
        totals.commit("nothing")
        and totals.commit("odd", counts_df, counts_df)
        and totals.commit("none", counts_df.limit(0))
    )
    assert collect_sorted_tuples(totals.totals()) == [
        (None, None, "", 1, 0),
        ("a", "en", "v1", 1, 5),
    ]
