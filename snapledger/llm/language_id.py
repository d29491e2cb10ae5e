"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram *binds* its letters by multiplying their vectors
elementwise, each permuted once for every letter that follows it. A text *bundles* its trigrams by summing
them, and a language's prototype bundles all its texts. Random vectors are nearly orthogonal, so the cosine
similarity of two profiles measures how similar their trigrams are.

Letter vectors are derived by hashing, so there is no alphabet or vocabulary to fit, and a model holds one
vector per language regardless of the amount of training text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from snapledger.llm.arrays import (
    iter_code_point_windows,
    build_character_table,
    flatten_list_array,
    matrix_to_list_array,
    find_run_starts,
    mix64,
    slices,
    to_byte_buffer,
    sanitize_text,
)
from snapledger.operators.arrow import portable_arrow_udf, map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# A 64-bit key packs three letters above the text's row index within its slice. All letters are below U+40000.
_LETTER_BITS = 18
_ROW_BITS = 9
_WINDOW_BYTES = 2**19
_TEXTS_PER_BATCH = 64
_TRIGRAMS_PER_BATCH = 8192
_VECTORS_PER_CACHE_BLOCK = 128


def _iter_batch_slices(texts: pa.Array, max_rows: int) -> Iterator[slice]:
    for rows in slices(to_byte_buffer(texts)[1], _WINDOW_BYTES):
        starts = range(rows.start, rows.stop, max_rows)
        yield from (slice(start, min(start + max_rows, rows.stop)) for start in starts)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted trigram keys of the texts and their occurrence counts.

    Each letter is the centre of one trigram. All non-letter characters map to the same boundary symbol.
    """
    keys = counts = np.empty(0, np.int64)
    for code_points, rows in iter_code_point_windows(texts, _WINDOW_BYTES, reach=2):
        char_table = build_character_table(code_points.max() + 1)
        letters = np.where(
            np.strings.isalpha(char_table), np.arange(len(char_table)), 0
        ).take(code_points)
        trigrams = (
            (letters[:-2] << _LETTER_BITS | letters[1:-1]) << _LETTER_BITS | letters[2:]
        )[: len(rows)]
        window_keys = np.sort(
            (trigrams << _ROW_BITS | rows[: len(trigrams)])[
                letters[1 : len(trigrams) + 1] != 0
            ]
        )
        starts = find_run_starts(window_keys)
        new_keys = window_keys[starts]
        new_counts = np.diff(starts, append=len(window_keys))
        if len(keys):
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    return keys, counts


def _weighted_bit_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the vectors' bits for each row of weights. Small integers sum exactly in float32."""
    blocks = (
        slice(start, start + _VECTORS_PER_CACHE_BLOCK)
        for start in range(0, len(vectors), _VECTORS_PER_CACHE_BLOCK)
    )
    packed = vectors.view(np.uint8)
    return sum(
        weights[:, block] @ np.unpackbits(packed[block], axis=1).astype(np.float32)
        for block in blocks
    )


def _normalize_rows(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class HypervectorSpace:
    """A space of random hypervectors, stored as bits (1 encodes -1) so that multiplication is XOR.

    Attributes:
        dimensions: The vector size, a multiple of 64. Larger sizes improve accuracy on similar languages and
            short texts.
        seed: The random seed for the letter vectors.
    """

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 256 or self.dimensions % 64 or self.seed < 0:
            raise ValueError(
                "dimensions must be a multiple of 64 from 256 up, and seed must not be negative"
            )

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return the bit vector of each letter, packed into 64-bit words."""
        word_count = self.dimensions // 64
        counters = (letters[:, None] * word_count + np.arange(word_count)).astype(
            np.uint64
        )
        return mix64(counters + mix64(np.array([self.seed + 1], np.uint64)))

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the bit vector of each trigram, using a one-word rotation as the permutation."""
        shifts = np.arange(3)
        code_points = trigrams >> shifts[:, None] * _LETTER_BITS & (2**_LETTER_BITS - 1)
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors = self.letter_vectors(letters)
        last, middle, first = (
            np.roll(vectors, shift, axis=1)[inverse[shift]] for shift in shifts
        )
        return first ^ middle ^ last

    def bundle(self, texts: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Return one profile per group for a small batch of texts. ``groups`` holds each text's 0-based group id.

        A trigram's weight grows by one each time its count in a text doubles, so repetition cannot dominate.
        """
        keys, counts = _count_trigrams(texts)
        group_ids = groups[keys & (2**_ROW_BITS - 1)]
        weights = np.frexp(counts)[1]
        offsets = np.append(find_run_starts(keys >> _ROW_BITS), len(keys))
        n_groups = groups.max() + 1
        bit_sums = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(offsets) - 1, _TRIGRAMS_PER_BATCH):
            batch_offsets = offsets[start : start + _TRIGRAMS_PER_BATCH + 1]
            batch = slice(batch_offsets[0], batch_offsets[-1])
            n_trigrams = len(batch_offsets) - 1
            flat_indices = (
                np.repeat(np.arange(n_trigrams), np.diff(batch_offsets))
                + group_ids[batch] * n_trigrams
            )
            weight_matrix = (
                np.bincount(flat_indices, weights[batch], n_groups * n_trigrams)
                .reshape(n_groups, n_trigrams)
                .astype(np.float32)
            )
            bit_sums += _weighted_bit_sums(
                weight_matrix, self.bind(keys[batch_offsets[:-1]] >> _ROW_BITS)
            )
        return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * bit_sums


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model with sorted ``languages`` and a ``prototypes`` matrix holding one row per language."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, the full text's nearest language, and ``score``, their cosine in [0, 1].

        Ties go to the first language. A text that is null, empty or has no letters is `UNDETERMINED` with
        score 0, as is every text if the model has no languages. Identical texts get identical results.
        """
        space = self.space
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = _normalize_rows(
            self.prototypes if self.languages else np.zeros((1, space.dimensions))
        )

        @portable_arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in _iter_batch_slices(texts, _TEXTS_PER_BATCH):
                    profiles = space.bundle(
                        texts[rows], np.arange(rows.stop - rows.start)
                    )
                    # Unlike matmul, einsum sums in the same order regardless of a text's position in the batch.
                    cosines = np.einsum(
                        "td,ld->tl", _normalize_rows(profiles), prototypes
                    )
                    nearest = np.where(
                        profiles.any(axis=1), cosines.argmax(axis=1), len(labels) - 1
                    )
                    columns = {
                        "lang_pred": labels.take(nearest),
                        "score": cosines.max(axis=1).clip(0, 1),
                    }
                    yield pa.record_batch(columns).to_struct_array()

        return predict_language(sanitize_text(text))


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
) -> LanguageModel:
    """Fit one prototype per language from the full labelled texts, in a single pass and without shuffling them.

    Each task pre-aggregates its texts, so even a skewed language emits only one vector per task. The sums are
    integers and do not depend on the partitioning. Rows with a null language or no letters are ignored,
    duplicate rows count each time, and other columns are not read. An empty input yields a model with no
    languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for rows in _iter_batch_slices(batch["text"], 2**_ROW_BITS):
                encoded = batch["language"][rows].dictionary_encode()
                profiles = space.bundle(
                    batch["text"][rows], encoded.indices.to_numpy()
                ).astype(np.int64)
                for language, profile in zip(encoded.dictionary.to_pylist(), profiles):
                    sums[language] += profile
        for language, profile in sums.items():
            if profile.any():
                yield pa.record_batch(
                    {
                        "language": [language],
                        "profile": matrix_to_list_array(profile[None]),
                    }
                )

    language = col(language_column).cast("string")
    labelled_df = documents.filter(language.isNotNull()).select(
        sanitize_text(language), sanitize_text(text_column)
    )
    partials_df = map_batches(
        labelled_df.toDF("language", "text"),
        bundle_by_language,
        "language string, profile array<bigint>",
    )
    sums_df = (
        partials_df.select("language", posexplode("profile"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    profiles_df = sums_df.groupBy("language").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("profile")
    )
    profile_table = profiles_df.limit(MAX_LANGUAGES + 1).toArrow().sort_by("language")
    if len(profile_table) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    prototypes = flatten_list_array(profile_table["profile"].combine_chunks())[
        0
    ].reshape(-1, space.dimensions)
    return LanguageModel(
        space, tuple(profile_table["language"].to_pylist()), prototypes
    )
