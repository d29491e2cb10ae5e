"""Toxicity classification using character n-grams scaled by their naive Bayes log-count ratios.

This is the linear model of Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an
n-gram's capped term frequency over the full text, and only n-grams associated with toxicity become
features. A few insults therefore weigh the same at any text length, and clean padding cannot dilute them.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from snapledger.llm.arrays import (
    MAX_SLICE_ROWS,
    iter_code_point_windows,
    build_character_table,
    offsets_to_row_indices,
    find_run_starts,
    iter_text_slices,
    to_list_array,
    sanitize_text,
)
from snapledger.llm.classifiers import (
    count_classes,
    sample_labelled_examples,
    prior_log_odds,
    probability,
)
from snapledger.operators.arrow import portable_arrow_udf, map_batches
from snapledger.sources.scratch import scratch_scope, stage

_WINDOW = 2**15
_COUNT_BATCH_BYTES = 2**20
_KEY_COMPACTION_THRESHOLD = 2**21
_HASH_STEP = np.uint64(0xD6E8FEB86659FD93)
# A 64-bit key packs the n-gram hash in the high bits and the text's row index within its slice in the low bits.
_ROW_BITS = MAX_SLICE_ROWS.bit_length() - 1
_PREFILTER_BITS = 20
_MAX_TERM_FREQUENCY = 4
_SMOOTHING_DOCUMENTS = 4.0
_FITTING_TASKS = 4
_MAX_ITERATIONS = 60


def _iter_ngram_keys(texts: pa.Array, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield a packed key for every n-gram of the lower-cased texts, one window at a time.

    N-grams stay within one word and its two boundaries. Any non-alphanumeric character is a boundary.
    """
    for code_points, rows in iter_code_point_windows(texts, _WINDOW, max(lengths) - 1):
        window = (
            code_points
            * np.strings.isalnum(build_character_table(code_points.max() + 1))[
                code_points
            ]
        ).astype(np.uint64)
        hashes = (window + 1) * _HASH_STEP
        is_within_word = (window[:-1] | window[1:]) != 0
        for length in range(2, max(lengths) + 1):
            hashes = (hashes[:-1] + window[length - 1 :]) * _HASH_STEP
            if length in lengths:
                positions = np.flatnonzero(is_within_word[: len(rows)])
                yield hashes[positions] >> _ROW_BITS << _ROW_BITS | rows[
                    positions
                ].view(np.uint64)
            is_within_word = is_within_word[:-1] & (window[length - 1 : -1] != 0)


def _cap_key_repeats(chunks: list[np.ndarray], max_count: int) -> np.ndarray:
    """Concatenate and sort the keys, keeping at most ``max_count`` copies of each."""
    keys = np.concatenate(chunks)
    keys.sort()
    return np.concatenate(
        [keys[:max_count], keys[max_count:][keys[max_count:] != keys[:-max_count]]]
    )


def _count_term_frequencies(
    windows: Iterable[np.ndarray], max_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes, text row indices and term frequencies capped at ``max_count``, sorted by hash.

    Keys are compacted incrementally, so a long text only needs memory for its distinct n-grams.
    """
    chunks, num_pending = [], 0
    for keys in windows:
        chunks.append(_cap_key_repeats([keys], max_count))
        num_pending += len(chunks[-1])
        if num_pending > max(len(chunks[0]), _KEY_COMPACTION_THRESHOLD):
            chunks = [_cap_key_repeats(chunks, max_count)]
            num_pending = 0
    keys = _cap_key_repeats(chunks, max_count)
    starts = find_run_starts(keys)
    ngrams = keys[starts] >> _ROW_BITS
    rows = keys[starts] & (MAX_SLICE_ROWS - 1)
    return ngrams.view(np.int64), rows.view(np.int64), np.diff(starts, append=len(keys))


def _iter_sparse_features(
    texts: pa.Array, lengths: Sequence[int], ngrams: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield CSR-format features for each slice of the texts: indices into ``ngrams``, counts and per-text offsets."""
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[ngrams >> (64 - _ROW_BITS - _PREFILTER_BITS)] = True
    for text_slice in iter_text_slices(texts, _WINDOW):
        candidate_keys = (
            keys[prefilter[(keys >> (64 - _PREFILTER_BITS)).view(np.int64)]]
            for keys in _iter_ngram_keys(text_slice, lengths)
        )
        hashes, rows, counts = _count_term_frequencies(
            candidate_keys, _MAX_TERM_FREQUENCY
        )
        matches = np.flatnonzero(
            np.searchsorted(ngrams, hashes, "right") > np.searchsorted(ngrams, hashes)
        )
        matches = matches[np.argsort(rows[matches], kind="stable")]
        offsets = np.searchsorted(rows[matches], np.arange(len(text_slice) + 1))
        yield np.searchsorted(ngrams, hashes[matches]), counts[matches], offsets


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    Attributes:
        lengths: The n-gram lengths, in characters.
        grams: The hashes of the feature n-grams, in ascending order.
        weights: Each n-gram's log-odds contribution per occurrence: its log-count ratio times its fitted weight.
        intercept: The log odds of a text that contains no feature n-grams.
    """

    lengths: tuple[int, ...]
    grams: tuple[int, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored by the intercept alone."""
        lengths = self.lengths
        ngrams = np.array(self.grams, np.int64)
        weights = np.array(self.weights)

        @portable_arrow_udf("double")
        def toxic_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for indices, counts, offsets in _iter_sparse_features(
                    texts, lengths, ngrams
                ):
                    sums = np.bincount(
                        offsets_to_row_indices(offsets),
                        weights[indices] * counts,
                        len(offsets) - 1,
                    )
                    yield pa.array(sums, pa.float64())

        return probability(toxic_evidence(sanitize_text(text)) + self.intercept)


def count_ngrams(examples: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each n-gram, keyed by its hash ``gram``."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy().astype(np.int64)
            for text_slice in iter_text_slices(batch["text"], _COUNT_BATCH_BYTES):
                ngrams, rows, _ = _count_term_frequencies(
                    _iter_ngram_keys(text_slice, lengths), 1
                )
                starts = find_run_starts(ngrams)
                toxic_counts = np.add.reduceat(labels[rows], starts)
                clean_counts = np.diff(starts, append=len(ngrams)) - toxic_counts
                yield pa.record_batch(
                    {
                        "gram": ngrams[starts],
                        "toxic": toxic_counts,
                        "clean": clean_counts,
                    }
                )
                labels = labels[len(text_slice) :]

    counts = map_batches(
        examples.select("text", "label"),
        count_slices,
        "gram bigint, toxic bigint, clean bigint",
    )
    return counts.groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def select_significant_ngrams(
    counts: DataFrame, toxic_prior: float, min_evidence: float
) -> pa.Table:
    """Select the n-grams significantly associated with the toxic class, each with its log-count ``ratio``."""
    doc_frequency = col("toxic") + col("clean")
    priors = {"toxic": toxic_prior, "clean": 1 - toxic_prior}
    smoothed_toxic, smoothed_clean = (
        col(name) / prior + _SMOOTHING_DOCUMENTS for name, prior in priors.items()
    )
    evidence = sum(
        col(name) * log(greatest(name, lit(1)) / (doc_frequency * prior))
        for name, prior in priors.items()
    )
    scored = counts.select(
        "gram",
        log(smoothed_toxic / smoothed_clean).alias("ratio"),
        evidence.alias("evidence"),
    )
    significant = scored.filter((col("ratio") > 0) & (col("evidence") >= min_evidence))
    return significant.drop("evidence").toArrow().sort_by("gram")


def _build_scaled_features(
    text: Column, lengths: Sequence[int], ngrams: np.ndarray, ratios: np.ndarray
) -> Column:
    @portable_arrow_udf(VectorUDT())
    def sparse_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for indices, counts, offsets in _iter_sparse_features(
                texts, lengths, ngrams
            ):
                fields = {
                    "type": np.zeros(len(offsets) - 1, np.int8),
                    "size": np.full(len(offsets) - 1, len(ngrams), np.int32),
                    "indices": to_list_array(indices.astype(np.int32), offsets),
                    "values": to_list_array(ratios[indices] * counts, offsets),
                }
                yield pa.record_batch(fields).to_struct_array()

    return sparse_vectors(text)


def _fit_logistic(
    examples: DataFrame, penalty: float, lasso_share: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept on ``features`` and ``label``. Unstandardized, large features are penalized less."""
    regression = LogisticRegression(
        regParam=penalty,
        elasticNetParam=lasso_share,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = regression.fit(examples)
    return model.coefficients.toArray(), model.intercept


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    lengths: Sequence[int] = (4, 5, 6, 7, 8),
    max_examples: int = 50_000,
    min_evidence: float = 5.0,
    penalty: float = 1.0,
    lasso_share: float = 0.0,
) -> ToxicityModel:
    """Fit a toxicity classifier on the ``text`` of the documents, joined to their labels on ``doc_id``.

    No other document column affects the score. See `sample_labelled_examples` for null and duplicate labels.
    If either class has no examples, the model predicts the smoothed toxic class prior for every text.

    Args:
        lengths: The n-gram lengths, each at least 2.
        max_examples: The maximum number of labelled documents to train on, which also bounds the model size.
        min_evidence: The minimum log-likelihood ratio between an n-gram's counts and chance. Every
            n-gram that meets this threshold becomes a feature.
        penalty: The elastic net regularization strength, relative to the loss summed over all examples.
        lasso_share: The L1 fraction of the penalty, which drives weights to zero.
    """
    lengths = tuple(lengths)
    with scratch_scope(documents.sparkSession):
        examples = sample_labelled_examples(
            documents, labels, label_column, max_examples
        )
        num_toxic, num_clean = count_classes(examples)
        prior_model = ToxicityModel(
            lengths, (), (), prior_log_odds(num_toxic, num_clean)
        )
        if not num_toxic or not num_clean:
            return prior_model
        significant = select_significant_ngrams(
            count_ngrams(examples, lengths),
            num_toxic / (num_toxic + num_clean),
            min_evidence,
        )
        if not significant.num_rows:
            return prior_model
        ngrams = significant["gram"].to_numpy()
        ratios = significant["ratio"].to_numpy()
        features = _build_scaled_features(col("text"), lengths, ngrams, ratios).alias(
            "features"
        )
        training_data = stage(examples.select("label", features)).coalesce(
            _FITTING_TASKS
        )
        weights, intercept = _fit_logistic(
            training_data, penalty / (num_toxic + num_clean), lasso_share
        )
    is_nonzero = weights != 0
    return ToxicityModel(
        lengths,
        tuple(ngrams[is_nonzero].tolist()),
        tuple((weights * ratios)[is_nonzero].tolist()),
        intercept,
    )
