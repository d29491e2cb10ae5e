"""Queries that run each corpus operator on a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from snapledger.llm.chunked_bpe import encode_documents
from snapledger.llm.digests import compute_token_digests
from snapledger.llm.frames import read_documents, read_table
from snapledger.llm.language_id import fit_language_model
from snapledger.llm.metric_tree import (
    build_metric_trees,
    quantize_vector,
    search_metric_trees,
)
from snapledger.llm.mixing import mix_sources, compute_temperature_weights
from snapledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from snapledger.llm.prefix_forest import find_approximate_neighbours
from snapledger.llm.quality import fit_quality
from snapledger.llm.toxicity import fit_toxicity
from snapledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from snapledger.llm.vocabulary import load_vocabulary

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Reference implementations of two of the queries in DuckDB SQL, used to check their results in tests.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id != query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _build_predictions(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third of the documents are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(documents, held_out, model.score(), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One fifth of the documents are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(documents, held_out, model.score(), QUALITY_THRESHOLD)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language by nearest prototype. One fifth are ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    nearest = fit_language_model(documents.filter(~held_out)).identify()
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), nearest.alias("nearest")
    )
    return predictions.select("doc_id", "held_out", "nearest.*")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    return search_metric_trees(
        build_metric_trees(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of both results."""
    vocabulary = load_vocabulary(tokenizer_path)
    encoded = encode_documents(read_documents(spark, data_dir), vocabulary)
    return encoded.withColumn(
        "digests", compute_token_digests("token_ids", vocabulary)
    ).select("doc_id", "digests.*")


def source_mix(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Assign each document a ``position`` in a weighted mix of sources; documents in excess of ``weights`` get none.

    Without weights, each source is weighted by the square root of its character count, and every document gets
    a position: once a source is exhausted, the remaining sources continue in their relative proportions.
    """
    documents = read_table(spark, data_dir, "documents")
    doc_sources = documents.select("doc_id", "source")
    if weights is None:
        return mix_sources(
            doc_sources,
            compute_temperature_weights(documents, "n_chars"),
            slots=math.inf,
        )
    return mix_sources(doc_sources, weights)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page's verdict under `URL_RULES`. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using two-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
