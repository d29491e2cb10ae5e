"""Language-agnostic text statistics for quality filtering: character composition, structure and repetition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from snapledger.llm.arrays import (
    MAX_SLICE_ROWS,
    combine_hashes,
    to_code_points,
    build_character_table,
    offsets_to_row_indices,
    find_run_starts,
    hash_spans,
    split_spans,
    to_byte_buffer,
    iter_text_slices,
    iter_text_windows,
    sanitize_text,
    hash_words,
)
from snapledger.operators.arrow import portable_arrow_udf

# Each character belongs to exactly one class; "symbols" is the catch-all.
_CHARACTER_RATIO_NAMES = (
    "capitals",
    "small_letters",
    "digits",
    "white_space",
    "punctuation",
    "symbols",
)
STATISTIC_NAMES = (
    *_CHARACTER_RATIO_NAMES,
    "words",
    "word_length",
    "short_words",
    "top_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "line_length",
    "sentence_lines",
    "repeated_lines",
)
_PUNCTUATION = list(".,;:?'\"()-")
_SENTENCE_ENDS = list(b".!?")
_SHORT_WORD_BYTES = 3
_SLICE_BYTES = 2**19
_ROW_BITS = MAX_SLICE_ROWS.bit_length() - 1


def _safe_divide(numerators: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(totals, 1)


def _count_repeats(
    hashes: np.ndarray, rows: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of items that duplicate an earlier one and the count of the most frequent item."""
    keys = np.sort(rows.astype(np.uint64) << (64 - _ROW_BITS) | hashes >> _ROW_BITS)
    starts = find_run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(row_count, np.int64)
    np.maximum.at(max_counts, rows[starts], counts)
    return np.bincount(rows[starts], counts - 1, row_count), max_counts


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    alphabet = build_character_table(code_points.max(initial=0) + 1)
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    )
    masks = [
        *(predicate(alphabet) for predicate in predicates),
        np.isin(alphabet, _PUNCTUATION),
        np.ones(len(alphabet), bool),
    ]
    class_ids = np.argmax(masks, axis=0)[code_points]
    return np.bincount(
        class_ids * len(texts) + offsets_to_row_indices(offsets),
        minlength=len(masks) * len(texts),
    ).reshape(len(masks), -1)


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    zero_counts = np.zeros((len(_CHARACTER_RATIO_NAMES), len(texts)), np.int64)
    counts = sum(
        (
            _count_character_classes(window[:-1])
            for window in iter_text_windows(texts, _SLICE_BYTES)
        ),
        zero_counts,
    )
    return dict(zip(_CHARACTER_RATIO_NAMES, _safe_divide(counts, counts.sum(axis=0))))


def _compute_word_stats(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    hashes, sizes, offsets = hash_words(data, text_offsets)
    rows = offsets_to_row_indices(offsets).astype(np.uint16)
    word_counts = np.diff(offsets)
    repeat_counts, max_counts = _count_repeats(hashes, rows, len(word_counts))
    is_doubled = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    is_within_text = rows[:-2] == rows[2:]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[
        is_within_text
    ]
    return {
        "words": word_counts.astype(float),
        "word_length": _safe_divide(
            np.bincount(rows, sizes, len(word_counts)), word_counts
        ),
        "short_words": _safe_divide(
            np.bincount(rows, sizes <= _SHORT_WORD_BYTES, len(word_counts)), word_counts
        ),
        "top_word": _safe_divide(max_counts, word_counts),
        "doubled_words": _safe_divide(
            np.bincount(rows[1:], is_doubled, len(word_counts)), word_counts
        ),
        "repeated_words": _safe_divide(repeat_counts, word_counts),
        "repeated_triples": _safe_divide(
            _count_repeats(trigrams, rows[2:][is_within_text], len(word_counts))[0],
            word_counts - 2,
        ),
    }


def _compute_line_stats(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, ends, offsets = split_spans(
        (data == ord("\n")) | (data == ord("\r")), text_offsets
    )
    rows = offsets_to_row_indices(offsets)
    line_counts = np.diff(offsets)
    return {
        "line_length": _safe_divide(
            np.bincount(rows, ends - starts, len(line_counts)), line_counts
        ),
        "sentence_lines": _safe_divide(
            np.bincount(
                rows, np.isin(data[ends - 1], _SENTENCE_ENDS), len(line_counts)
            ),
            line_counts,
        ),
        "repeated_lines": _safe_divide(
            _count_repeats(hash_spans(data, starts, ends), rows, len(line_counts))[0],
            line_counts,
        ),
    }


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct with one field per entry in `STATISTIC_NAMES`. All fields are 0 for a null or empty text.

    ``words`` is a count, and ``word_length`` and ``line_length`` are means in bytes. The other fields are
    fractions of the text's characters, words, word trigrams or non-empty lines.
    """

    @portable_arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                stats = (
                    _compute_character_stats(text_slice)
                    | _compute_word_stats(*to_byte_buffer(text_slice))
                    | _compute_line_stats(*to_byte_buffer(text_slice))
                )
                yield pa.record_batch(stats).select(STATISTIC_NAMES).to_struct_array()

    return statistics(sanitize_text(text))
