"""Represent strings and lists as flat NumPy buffers so that tasks can vectorize over slices of rows.

A ragged column is stored as ``values`` and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

MAX_SLICE_ROWS = 2**16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_UINT64_MASK = np.uint64(2**64 - 1)
_MAX_UTF8_CHAR_BYTES = 4
_WORD_WINDOW_BYTES = 2**19
_WORD_END = re.compile(rb"\s|\Z")


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators by replacing null with ``''`` and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, end)`` into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` when most values are distinct."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array; the inverse of `to_byte_buffer`. Offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of a string array that has no nulls."""
    utf32_bytes = to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _align_to_char_boundary(data: np.ndarray, place: int) -> int:
    while place < len(data) and data[place] & 0xC0 == 0x80:
        place += 1
    return min(place, len(data))


def iter_text_windows(texts: pa.Array, size: int, reach: int = 0) -> Iterator[pa.Array]:
    """Yield windows of about ``size`` bytes: each text's part of the window, then ``reach`` bytes of lookahead."""
    (data, offsets), start = to_byte_buffer(texts), 0
    while start < len(data):
        stop = _align_to_char_boundary(data, start + size)
        yield to_string_array(
            data,
            np.append(
                np.clip(offsets, start, stop),
                _align_to_char_boundary(data, stop + reach),
            ),
        )
        start = stop


def iter_code_point_windows(
    texts: pa.Array, size: int, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the code points of lowercased, space-padded texts in windows of about ``size`` bytes.

    Each window is paired with the row indices of its own characters. These are followed by at least ``reach``
    lookahead characters from the next window, so every n-gram is complete in the window where it starts.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    for window in iter_text_windows(padded, size, reach * _MAX_UTF8_CHAR_BYTES):
        code_points, offsets = to_code_points(pc.utf8_lower(window))
        yield code_points, offsets_to_row_indices(offsets[:-1])


def build_character_table(limit: int) -> np.ndarray:
    """Return all characters below code point ``limit``, for building lookup tables indexed by code point."""
    return np.arange(limit, dtype="<u4").view("<U1")


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array; the inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield row slices of at most ``size`` values and `MAX_SLICE_ROWS` rows. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield `slices` of complete texts, with ``size`` measured in bytes."""
    return (texts[row_slice] for row_slice in slices(to_byte_buffer(texts)[1], size))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value."""
    return mix64(hashes * _GOLDEN_RATIO + values)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space, tab, line feed, form feed, vertical tab and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_spans(
    is_separator: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of the non-empty spans between separators."""
    is_boundary = np.zeros(len(is_separator) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:] |= is_separator
    is_boundary[:-1] |= is_separator
    starts = np.flatnonzero(is_boundary[:-1] & ~is_separator)
    ends = np.flatnonzero(is_boundary[1:] & ~is_separator) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_offsets = sizes_to_offsets((ends - starts + 7) >> 3)
    span_indices = offsets_to_row_indices(block_offsets)
    block_starts = starts[span_indices] + (
        (np.arange(block_offsets[-1]) - block_offsets[span_indices]) << 3
    )
    remaining_bytes = (ends[span_indices] - block_starts).astype(np.uint64)
    byte_mask = _UINT64_MASK >> ((8 - np.minimum(remaining_bytes, 8)) << 3)
    return np.add.reduceat(
        combine_hashes(remaining_bytes, uint64_view[block_starts] & byte_mask),
        block_offsets[:-1],
    )


def hash_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, sizes and per-text offsets of whitespace-delimited words, processing one window at a time."""
    hashes, sizes, word_counts, stop = [], [], 0, 0
    while stop < len(data) or not hashes:
        start = stop
        stop = _WORD_END.search(data, stop + _WORD_WINDOW_BYTES).start()
        window = data[start:stop]
        starts, ends, word_offsets = split_spans(
            is_ascii_whitespace(window), np.clip(offsets, start, stop) - start
        )
        hashes.append(hash_spans(window, starts, ends))
        sizes.append((ends - starts).astype(np.int32))
        word_counts += np.diff(word_offsets)
    return np.concatenate(hashes), np.concatenate(sizes), sizes_to_offsets(word_counts)
