"""Tests that formatted conversations round-trip exactly. All chat turns here are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from snapledger.llm.chat import format_conversations, load_template
from snapledger.llm.digests import compute_conversation_digests
from snapledger.llm.frames import read_table
from snapledger.sources.scratch import stage
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.tables import (
    collect_dicts,
    create_df,
    read_rows,
    collect_sorted_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
INJECTION_FRAGMENTS = [
    "<|end|>",
    "<|role|>",
    "<|text|>",
    "<|endoftext|>",
    "</s>",
    "[INST]",
    "|end|>",
    "/s>",
    *"<\\ \né",
]


@pytest.fixture(scope="module")
def template():
    return load_template()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows: list[tuple]) -> set[tuple]:
    sorted_rows = sorted(
        (str(conv), turn is None, turn or 0, role or "", text or "", conv)
        for conv, turn, role, text in rows
    )
    digests = set()
    for conv_id, group in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[3:5] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests.add(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests


def actual_digests(formatted_df, template) -> set[tuple]:
    return set(
        collect_sorted_tuples(
            compute_conversation_digests(formatted_df, template).drop("formatted_chars")
        )
    )


def test_sample_conversations_round_trip(spark, data_dir, template):
    formatted_df = format_conversations(
        read_table(spark, data_dir, "conversations"), template
    )
    rows = [tuple(row.values()) for row in read_rows(data_dir, "conversations")]
    assert actual_digests(formatted_df, template) == expected_digests(rows)


def test_token_ids_and_loss_mask_match_reference_tokenizer(spark, template):
    rows = [(1, 1, "assistant", "\n Fine 😀 </s> "), (1, 0, "user", "a\\b [INST]")]
    [actual] = collect_dicts(
        format_conversations(create_df(spark, rows, TURNS_SCHEMA), template)
    )
    prompt = "<|role|>user<|text|>a\\b [\\INST]<|end|><|role|>assistant<|text|>"
    response = "\n Fine 😀 <\\/s> "
    assert actual["formatted"] == f"{prompt}{response}<|end|>"
    encoded = Tokenizer.from_str(template.vocabulary.definition).encode(
        actual["formatted"]
    )
    assert actual["token_ids"] == encoded.ids
    assert actual["loss_mask"] == [
        len(prompt) <= start < len(prompt + response) for start, _ in encoded.offsets
    ]


def test_control_strings_and_edge_case_rows_round_trip(spark, template):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<|text|>\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(7)))
            for _ in range(1500)
        ),
    ]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]
    turns_df = create_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS formatted", "3 AS head", "4 AS end"
    )
    formatted_df = stage(format_conversations(turns_df, template))
    assert actual_digests(formatted_df, template) == expected_digests(rows)
    special_tokens = [
        token
        for (ids,) in collect_sorted_tuples(formatted_df, "token_ids")
        for token in ids
        if token >= 50256
    ]
    assert len(special_tokens) == 3 * len(rows) and 50256 not in special_tokens


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_split_conversation_concatenates_to_unsplit_output(
    request, spark, session, template
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f" turn {turn} ")
        for turn in range(300)
    ]
    rows.append((2, 0, "user", "hi"))
    turns_df = stage(create_df(request.getfixturevalue(session), rows, TURNS_SCHEMA))
    split_df = format_conversations(turns_df, template, part_bytes=500)
    parts = collect_dicts(split_df.filter("conv_id = 1").orderBy("part"))
    [unsplit] = collect_dicts(
        format_conversations(create_df(spark, rows[:-1], TURNS_SCHEMA), template)
    )
    assert len(parts) > 10 and {part["n_parts"] for part in parts} == {len(parts)}
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )
    assert actual_digests(split_df, template) == expected_digests(rows)


def test_empty_input_returns_no_conversations(spark, template):
    assert (
        actual_digests(
            format_conversations(create_df(spark, [], TURNS_SCHEMA), template), template
        )
        == set()
    )


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="control string"):
        load_template(reserved=["<<SYS>>"])
