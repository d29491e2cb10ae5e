"""Tokenize conversations with a loss mask that covers exactly the assistant's text.

Each conversation is rendered as a single string and encoded once, so its tokens match what the model sees
at inference time. Rendering yields the byte span of each text to train on, and encoding yields the byte span
of each token. Both lists are sorted, so a binary search maps each text to its tokens.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    get,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snapledger.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    ranges,
    slices,
    to_byte_buffer,
    to_list_array,
    sanitize_text,
)
from snapledger.llm.vocabulary import (
    SLICE_BYTES,
    Encoder,
    Vocabulary,
    decode,
    load_vocabulary,
)
from snapledger.operators.arrow import portable_arrow_udf
from snapledger.operators.lanes import Lane, split_by_skew
from snapledger.operators.scans import running_sum

# Control tokens from common chat formats. These are escaped too, so that input text cannot inject them.
RESERVED_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``role_marker``, role, ``text_marker``, text, ``end_marker``; see `load_template`.

    The markers are special tokens, so no token crosses a text boundary. A control token that appears in a role
    or text is escaped by inserting a backslash after its first character: ``</s>`` becomes ``<\\/s>``, and
    ``<\\/s>`` gains a second backslash. Escaping is reversible and leaves all other text unchanged.
    """

    vocabulary: Vocabulary
    role_marker: str
    text_marker: str
    end_marker: str
    controls: tuple[str, ...]

    def __post_init__(self):
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string can hold no backslash, and no control's first character after its own"
            )

    def _openers(self, backslash_pattern: str) -> str:
        """A pattern for the first character of any control string that has such backslashes after it."""
        return "|".join(
            f"{re.escape(first_char)}(?={backslash_pattern}(?:{'|'.join(re.escape(control[1:]) for control in group)}))"
            for first_char, group in groupby(self.controls, lambda control: control[0])
        )

    def escape(self, text: Column | str) -> Column:
        """A text in which no control string occurs."""
        return regexp_replace(text, self._openers(r"\\*+"), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Restore the original text; the inverse of `escape`."""
        return regexp_replace(text, "(" + self._openers(r"\\++") + r")\\", "$1")


def load_template(
    tokenizer_path: str | None = None,
    markers: tuple[str, str, str] = ("<|role|>", "<|text|>", "<|end|>"),
    reserved: Sequence[str] = RESERVED_CONTROL_TOKENS,
) -> ChatTemplate:
    """A template whose control strings are its markers, the tokenizer's special tokens and the ``reserved`` ones."""
    vocabulary = load_vocabulary(tokenizer_path, markers)
    return ChatTemplate(
        vocabulary, *markers, tuple(sorted({*vocabulary.special_ids, *reserved}))
    )


def _tokenize_with_loss_mask(
    text_column: str, starts: Column, ends: Column, vocabulary: Vocabulary
) -> Column:
    @portable_arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def encode_with_mask(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        token_sizes = vocabulary.token_sizes()
        for texts, span_starts, span_ends in batches:
            for row_slice in slices(to_byte_buffer(texts)[1], SLICE_BYTES):
                data, text_offsets = to_byte_buffer(texts[row_slice])
                ids, id_offsets = encoder.encode(data, text_offsets)
                token_offsets = sizes_to_offsets(token_sizes[ids])
                (flat_starts, span_offsets), (flat_ends, _) = flatten_list_array(
                    span_starts[row_slice]
                ), flatten_list_array(span_ends[row_slice])
                slice_spans = (
                    np.array([flat_starts, flat_ends])
                    + text_offsets[offsets_to_row_indices(span_offsets)]
                )
                mask = np.zeros(len(ids), bool)
                mask[ranges(*np.searchsorted(token_offsets, slice_spans))] = True
                columns = {
                    "token_ids": to_list_array(ids, id_offsets),
                    "loss_mask": to_list_array(mask, id_offsets),
                }
                yield pa.record_batch(columns).to_struct_array()

    return encode_with_mask(text_column, starts, ends)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 2**22,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one tokenized row per conversation.

    The output columns are ``conv_id``, ``part``, ``n_parts``, ``formatted``, ``token_ids`` and ``loss_mask``.
    A conversation larger than ``part_bytes`` is split into parts at turn boundaries, so that no task has to hold
    all of it. Concatenating the parts in ``part`` order reproduces the full conversation exactly.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    header = concat(
        lit(template.role_marker), template.escape("role"), lit(template.text_marker)
    )
    body = template.escape("text")
    end_marker_bytes = len(template.end_marker.encode())
    sized_df = turns_df.withColumns(
        {
            "is_unnumbered": isnull("turn"),
            "size": octet_length(header) + octet_length(body) + end_marker_bytes,
        }
    )

    def assemble_parts(lane: Lane) -> DataFrame:
        offsets_df = lane.scan(
            lane.gather(sized_df),
            ["is_unnumbered", "turn", "role", "text"],
            end=running_sum("size"),
        )
        start = col("end") - col("size")
        span = struct(
            (start + octet_length(header)).alias("start"),
            (col("end") - end_marker_bytes).alias("end"),
        )
        rendered_turn = struct(
            "end", concat(header, body, lit(template.end_marker)).alias("text")
        )
        parts_df = offsets_df.groupBy(
            "conv_id", floor(start / part_bytes).alias("part")
        ).agg(
            F.min(start).alias("origin"),
            concat_ws("", sort_array(collect_list(rendered_turn))["text"]).alias(
                "formatted"
            ),
            sort_array(
                collect_list(when(col("role").isin(*trained_roles), span))
            ).alias("spans"),
        )
        return lane.totals(parts_df, n_parts=count("*"))

    starts, ends = (
        transform(col("spans")[field], lambda offset: offset - col("origin"))
        for field in ("start", "end")
    )
    tokens = _tokenize_with_loss_mask("formatted", starts, ends, template.vocabulary)
    encoded_df = (
        split_by_skew(turns_df, "conv_id")
        .run(assemble_parts)
        .withColumn("tokens", tokens)
    )
    return encoded_df.select("conv_id", "part", "n_parts", "formatted", "tokens.*")


def _decode_and_split_turns(ids: Column | str, template: ChatTemplate) -> Column:
    return regexp_extract_all(
        decode(ids, template.vocabulary),
        lit(f"(?s)(.*?){re.escape(template.end_marker)}"),
    )


def decode_turns(ids: Column | str, template: ChatTemplate) -> Column:
    """Decode a conversation's token ids into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(
            turn,
            f"{re.escape(template.role_marker)}|{re.escape(template.text_marker)}",
            3,
        )
        return struct(
            template.unescape(fields[1]).alias("role"),
            template.unescape(fields[2]).alias("text"),
        )

    return transform(_decode_and_split_turns(ids, template), parse_turn)


def decode_masked_text(
    ids: Column | str, mask: Column | str, template: ChatTemplate
) -> Column:
    """All text under a loss mask. Each turn is unescaped on its own, since two may form a control string together."""
    end_id = template.vocabulary.special_ids[template.end_marker]
    masked_ids = F.filter(
        ids, lambda token_id, index: get(mask, index) | (token_id == end_id)
    )
    return concat_ws(
        "",
        transform(
            _decode_and_split_turns(masked_ids, template),
            lambda text: template.unescape(text),
        ),
    )
