"""BPE encoding that tokenizes repeated passages only once.

Content-defined chunking splits texts with a rolling hash instead of at fixed offsets, so a passage produces
the same chunks in every document that contains it. Chunks are counted across the corpus, and the shared ones
are encoded once. Each document is then assembled from the tokens of its chunks. A chunk boundary may fall
inside a token, so the text around each boundary is re-encoded in a window that expands until it matches
the chunks on both sides. The resulting ids are identical to those from encoding each text in one pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snapledger.llm.arrays import (
    sizes_to_offsets,
    distinct,
    ranges,
    mix64,
    hash_spans,
    split_spans,
    to_byte_buffer,
    iter_text_slices,
    to_list_array,
    to_string_array,
    sanitize_text,
)
from snapledger.llm.vocabulary import (
    SLICE_BYTES,
    Encoder,
    Vocabulary,
    unpack_ids,
    find_word_boundaries,
)
from snapledger.operators.arrow import portable_arrow_udf, map_batches

# A 16-bit gear hash depends on the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_HASH_WINDOW_BYTES = 16
_MEAN_CHUNK_BYTES = 256
_MAX_SHARED_CHUNK_BYTES = 2048
_CHUNK_CACHE_BYTES = 8 * 2**20


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted chunk boundaries. Split points fall between characters and have a minimum spacing."""
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    split_points = np.flatnonzero(rolling_hash[:-1] < 2**16 // _MEAN_CHUNK_BYTES) + 1
    offset_in_text = (
        split_points - offsets[np.searchsorted(offsets, split_points, side="right") - 1]
    )
    split_points = split_points[
        (offset_in_text >= _HASH_WINDOW_BYTES) & (data[split_points] & 0xC0 != 0x80)
    ]
    return distinct(
        np.concatenate(
            [
                split_points[np.diff(split_points, prepend=0) >= _HASH_WINDOW_BYTES],
                offsets,
            ]
        )
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            data, offsets = to_byte_buffer(text_slice)
            chunk_offsets = find_chunk_boundaries(data, offsets)
            hashes = hash_spans(data, chunk_offsets[:-1], chunk_offsets[1:]).view(
                np.int64
            )
            chunks = to_string_array(data, chunk_offsets).cast(pa.string())
            yield pa.record_batch(
                {"hash": hashes, "size": np.diff(chunk_offsets), "chunk": chunks}
            )


def find_shared_chunks(
    documents_df: DataFrame, vocabulary: Vocabulary, text_column: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` repeated chunks by bytes saved, as rows of ``chunk`` and packed ``ids``.

    Counting shuffles only the hashes; a second scan fetches the text of the selected chunks.
    """
    texts_df = documents_df.select(sanitize_text(text_column).alias("text"))

    def compute_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (chunks.select(["hash", "size"]) for chunks in _hash_chunks(batches))

    counts_df = (
        map_batches(texts_df, compute_hashes, "hash bigint, size bigint")
        .groupBy("hash", "size")
        .count()
    )
    repeated_df = counts_df.filter(f"count > 1 AND size <= {_MAX_SHARED_CHUNK_BYTES}")
    top_hashes = (
        repeated_df.orderBy(expr("(count - 1) * size").desc(), "hash")
        .limit(limit)
        .toArrow()["hash"]
        .to_numpy()
    )

    def select_top_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            chunks.select(["chunk"]).filter(np.isin(chunks["hash"], top_hashes))
            for chunks in _hash_chunks(batches)
        )

    @portable_arrow_udf("binary")
    def encode_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for chunks in batches:
            yield from (
                pa.array(encoder.packed_ids(text_slice))
                for text_slice in iter_text_slices(chunks, SLICE_BYTES)
            )

    return (
        map_batches(texts_df, select_top_chunks, "chunk string")
        .distinct()
        .withColumn("ids", encode_chunks("chunk"))
    )


def repair_chunk_boundaries(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_offsets: np.ndarray,
    ids: np.ndarray,
    encoder: Encoder,
    token_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert concatenated per-chunk token ids into the token ids and offsets of the full texts.

    Each re-encoding window starts as the word that a chunk boundary split. It expands by one word on each side
    where its outermost token differs from the chunk's. Windows end only at word boundaries (see
    `find_word_boundaries`), so a match there is not a coincidence: no token beyond it can change.
    """
    word_offsets = find_word_boundaries(data, offsets)
    token_offsets = sizes_to_offsets(token_sizes[ids])
    text_edges = np.searchsorted(word_offsets, offsets)
    boundary_words = np.searchsorted(word_offsets, chunk_offsets, side="right") - 1
    is_stable = np.ones(len(word_offsets) - 1, bool)
    is_stable[boundary_words[word_offsets[boundary_words] != chunk_offsets]] = False
    while True:
        start_words, end_words, _ = split_spans(is_stable, text_edges)
        starts = word_offsets[start_words]
        ends = word_offsets[end_words]
        byte_indices = ranges(starts, ends)
        new_ids, new_offsets = encoder.encode(
            data[byte_indices], sizes_to_offsets(ends - starts)
        )
        expand_left = (
            new_ids[new_offsets[:-1]] != ids[np.searchsorted(token_offsets, starts)]
        ) & ~np.isin(start_words, text_edges)
        expand_right = (
            new_ids[new_offsets[1:] - 1]
            != ids[np.searchsorted(token_offsets, ends) - 1]
        ) & ~np.isin(end_words, text_edges)
        if not (expand_left.any() or expand_right.any()):
            break
        is_stable[start_words[expand_left] - 1] = is_stable[end_words[expand_right]] = (
            False
        )

    token_at_byte = np.full(len(data), -1, np.int32)
    token_at_byte[token_offsets[:-1]] = ids
    token_at_byte[byte_indices] = -1
    token_at_byte[byte_indices[sizes_to_offsets(token_sizes[new_ids])[:-1]]] = new_ids
    token_starts = np.flatnonzero(token_at_byte >= 0)
    return token_at_byte[token_starts], np.searchsorted(token_starts, offsets)


def _encode_text(
    text: Column, vocabulary: Vocabulary, shared_chunks: dict[str, bytes]
) -> Column:
    @portable_arrow_udf("array<int>")
    def encode_by_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, token_sizes, cache, cached_bytes = (
            Encoder(vocabulary),
            vocabulary.token_sizes(),
            dict(shared_chunks),
            0,
        )
        for text_slice in (
            text_slice
            for texts in batches
            for text_slice in iter_text_slices(texts, SLICE_BYTES)
        ):
            if cached_bytes > _CHUNK_CACHE_BYTES:
                cache, cached_bytes = dict(shared_chunks), 0
            data, offsets = to_byte_buffer(text_slice)
            chunk_offsets = find_chunk_boundaries(data, offsets)
            chunks = to_string_array(data, chunk_offsets).to_numpy(zero_copy_only=False)
            cache_misses = list({chunk for chunk in chunks if chunk not in cache})
            cache.update(
                zip(
                    cache_misses,
                    encoder.packed_ids(pa.array(cache_misses, pa.large_string())),
                )
            )
            cached_bytes += sum(map(len, cache_misses))
            ids, _ = unpack_ids([cache[chunk] for chunk in chunks])
            yield to_list_array(
                *repair_chunk_boundaries(
                    data, offsets, chunk_offsets, ids, encoder, token_sizes
                )
            )

    return encode_by_chunks(text)


def encode_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_shared_chunks: int = 10_000,
) -> DataFrame:
    """Add or replace the ``token_ids`` column. `snapledger.llm.vocabulary.decode` is the inverse.

    Every row is encoded without truncation, including duplicates, and null text is treated as empty. No special
    tokens are added, but any that appear in the text are encoded as their ids. Documents are never shuffled,
    and empty input produces empty output.

    Args:
        max_shared_chunks: Maximum number of pre-encoded chunks sent to each task. Tasks encode all other
            chunks themselves and cache them temporarily, so this limit never affects the ids.
    """
    shared_chunks = dict(
        find_shared_chunks(
            documents_df, vocabulary, text_column, max_shared_chunks
        ).collect()
    )
    return documents_df.withColumn(
        "token_ids", _encode_text(sanitize_text(text_column), vocabulary, shared_chunks)
    )
