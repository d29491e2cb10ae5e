"""Turn raw documents into token ids: filter toxic and low-quality text, deduplicate, mix sources and tokenize.

Each stage takes a session, the output of the previous stage and the corpus directory. The two classifiers
are trained on that directory's ``documents`` and ``labels`` tables. Every stage except the last preserves
its input columns, whatever their names. Null text is treated as empty, text is never truncated, and empty
input produces empty output. Stages that pass text to Python workers call `configure_small_batches`.
"""

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from snapledger.llm.chunked_bpe import encode_documents
from snapledger.llm.frames import read_documents, read_table, configure_small_batches
from snapledger.llm.mixing import interleave_sources
from snapledger.llm.near_duplicates import drop_near_duplicates
from snapledger.llm.quality import fit_quality
from snapledger.llm.queries import QUALITY_THRESHOLD, TOXICITY_THRESHOLD
from snapledger.llm.resuming import fingerprint_input_files, load_or_compute
from snapledger.llm.toxicity import fit_toxicity
from snapledger.llm.vocabulary import load_vocabulary
from snapledger.operators.sizes import ensure_parallelism
from snapledger.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. Duplicate rows are all kept or all dropped."""
    configure_small_batches(spark)
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return ensure_parallelism(docs).filter(model.score() < TOXICITY_THRESHOLD)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the quality threshold. Duplicate rows are all kept or all dropped."""
    configure_small_batches(spark)
    model = fit_quality(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return ensure_parallelism(docs).filter(model.score() >= QUALITY_THRESHOLD)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of texts that share 80% of their five-word shingles.

    Texts with no words are never clustered and are kept. Duplicate ids are reduced to one row; null ids are dropped.
    """
    configure_small_batches(spark)
    return drop_near_duplicates(ensure_parallelism(docs))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Interleave the sources so that every prefix is within one block of the target ``weights``.

    With explicit weights, the rows left over once the first source is exhausted are dropped. Otherwise each source
    is weighted by its size and all rows are kept. A null source is treated as the source ``''``. Rows with the same
    ``doc_id`` and source share a position.
    """
    return interleave_sources(docs, weights)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Decoding the ids recovers the text.

    Existing columns with either name are overwritten.
    """
    configure_small_batches(spark)
    encoded_df = encode_documents(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_duplicates),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet.

    Args:
        work_dir: Shared directory for stage checkpoints. A stage that has already completed there for the same
            input files is skipped, so use a new directory after changing a stage's code or the tokenizer.
            By default, outputs go to scratch tables that are deleted when the application ends.
        weights: Target weight of each source; see `mix`. Changing the weights reruns only the last two stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    for name, apply_stage in STAGES:
        if apply_stage is mix and weights is not None:
            apply_stage = partial(mix, weights=weights)
            name += (
                "-"
                + hashlib.sha256(repr(sorted(weights.items())).encode()).hexdigest()[
                    :16
                ]
            )
        stage_dir = (
            f"{work_dir}/{name}/{fingerprint_input_files(docs, labels)}"
            if work_dir
            else new_scratch_path(spark, name)
        )
        docs = load_or_compute(
            spark, stage_dir, partial(apply_stage, spark, docs, sf_dir)
        )
    return docs
