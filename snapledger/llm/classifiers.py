"""Shared helpers for the toxicity and quality classifiers: sampling examples and converting log odds to scores."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, xxhash64

from snapledger.llm.arrays import sanitize_text
from snapledger.llm.frames import deduplicate_by_id
from snapledger.sources.scratch import stage


def sample_labelled_examples(
    documents_df: DataFrame, labels_df: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning their ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1, including null, are ignored. Duplicate ids keep their maximum label and text.
    """
    valid_df = labels_df.select(
        "doc_id", col(label_column).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents_df, "doc_id", "left_semi")
    )
    sample_df = broadcast(
        stage(matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples))
    )
    examples_df = documents_df.select(
        "doc_id", sanitize_text("text").alias("text")
    ).join(sample_df, "doc_id")
    return stage(deduplicate_by_id(examples_df, "doc_id", "text"))


def count_classes(examples_df: DataFrame) -> tuple[int, int]:
    """Return the number of positive (label 1) and negative (label 0) examples."""
    return tuple(
        examples_df.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    )


def prior_log_odds(positives: int, negatives: int) -> float:
    """Return the smoothed log odds of the class prior, i.e. the intercept of a model with no features."""
    return math.log((positives + 1) / (negatives + 1))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))
