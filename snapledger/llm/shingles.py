"""Word shingle sets: hashing, MinHash sketches, and exact Jaccard comparison of small groups.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle
size yields a single shingle of all its words, and a text without words yields none. Each shingle is
represented as a 64-bit hash.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from snapledger.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    distinct,
    matrix_to_list_array,
    offsets_to_row_indices,
    ranges,
    mix64,
    to_byte_buffer,
    iter_text_slices,
    to_list_array,
    hash_words,
)
from snapledger.operators.arrow import portable_arrow_udf

_SLICE_BYTES = 2**19
_CHAINED_AT_A_TIME = 2**15
_COMPARISON_BATCH_SIZE = 8192


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array, with per-text offsets."""
    word_hashes, _, offsets = hash_words(*to_byte_buffer(pc.ascii_lower(texts)))
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, np.diff(offsets) > 0)
    shingle_starts = ranges(offsets[:-1], offsets[:-1] + counts)
    text_ends = np.repeat(offsets[1:].astype(np.int32), counts)
    shingles = word_hashes[shingle_starts]
    for start, step in product(
        range(0, len(shingle_starts), _CHAINED_AT_A_TIME), range(1, shingle_size)
    ):
        chunk = slice(start, start + _CHAINED_AT_A_TIME)
        indices = shingle_starts[chunk] + step
        shingles[chunk] = combine_hashes(
            shingles[chunk],
            word_hashes.take(indices, mode="clip") * (indices < text_ends[chunk]),
        )
    del word_hashes, shingle_starts, text_ends
    sets = [
        distinct(text_shingles)
        for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1])
    ]
    return np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return the distinct shingle hashes of ``text``, which must not be null."""

    @portable_arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                values, offsets = compute_shingle_sets(text_slice, shingle_size)
                yield to_list_array(values.view(np.int64), offsets)

    return shingles(text)


def sketch(
    text: Column, shingle_size: int, collections: int, hashes_per_collection: int
) -> Column:
    """Return a struct of the text's shingle set ``size`` and its ``half_keys``, one digest per MinHash collection."""
    multipliers = (
        mix64(
            np.arange(1, collections * hashes_per_collection + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )

    @portable_arrow_udf("size bigint, half_keys array<bigint>")
    def minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                shingles, offsets = compute_shingle_sets(text_slice, shingle_size)
                values, sizes = shingles.astype(np.uint32), np.diff(offsets)
                minhashes = np.zeros((len(multipliers), len(text_slice)), np.uint64)
                minhashes[:, sizes > 0] = [
                    np.minimum.reduceat(values * multiplier, offsets[:-1][sizes > 0])
                    for multiplier in multipliers
                ]
                half_keys = np.arange(1, collections + 1, dtype=np.uint64)[:, None]
                for next_minhashes in minhashes.reshape(
                    hashes_per_collection, collections, -1
                ):
                    half_keys = combine_hashes(half_keys, next_minhashes)
                columns = {
                    "size": sizes,
                    "half_keys": matrix_to_list_array(half_keys.view(np.int64).T),
                }
                yield pa.record_batch(columns).to_struct_array()

    return minhash(text)


def find_similar_pairs(
    texts: pa.Array, shingle_size: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts whose exact Jaccard similarity is at least ``min_percent`` percent.

    The number of texts must be bounded. Intersection sizes are the product of the incidence matrix and its
    transpose, restricted to shingles that occur in more than one text.
    """
    slice_sets = [
        compute_shingle_sets(text_slice, shingle_size)
        for text_slice in iter_text_slices(texts, _SLICE_BYTES)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in slice_sets])
    shingles = np.concatenate([values for values, _ in slice_sets])
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = offsets_to_row_indices(sizes_to_offsets(sizes))[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COMPARISON_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COMPARISON_BATCH_SIZE)
        incidence = np.zeros(
            (len(texts), columns[in_batch].max() - start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    is_similar = (
        100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    ) & (overlaps > 0)
    return np.nonzero(np.triu(is_similar, 1))
