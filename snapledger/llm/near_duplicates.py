"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each text gets 24 collections
of four minhashes, each hashed into a half key, and every pair of half keys forms the key of one table:
276 tables of eight minhashes from 96 minhashes instead of 2,208 (Andoni and Indyk, 2006). Two texts with
similarity 0.8 share no table key with probability 0.00006, and the miss rate falls quickly above that.

Texts that share a key are candidates, and each edge is verified on the full shingle sets. No step
materializes all pairs in a bucket or truncates a bucket:

1. Identical texts are deduplicated into one *node*.
2. Buckets are merged into *groups* by their most typical node, the *hub*. Each node is compared with
   its best hub, which connects most of a duplicate cluster in linear time.
3. Only nodes outside their hub's connected component can still add an edge. They are compared with their
   group in *tiles* of bounded size, each of which returns a spanning forest rather than all its edges.
4. A group too large for one tile is first split by an exact prefix filter (Xiao et al., 2008), so
   texts that share only boilerplate are never compared.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)

from snapledger.llm.arrays import sanitize_text
from snapledger.llm.frames import deduplicate_by_id
from snapledger.llm.shingles import shingle_set, find_similar_pairs, sketch
from snapledger.operators.arrow import pickle_by_value
from snapledger.operators.components import connected_components, build_star_edges
from snapledger.operators.joins import (
    join_lookup,
    prefilter_by_batch_keys,
    anti_join_batch,
)
from snapledger.operators.sizes import get_task_count
from snapledger.sources.scratch import stage

_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of a match, in percent. Below 80, use more or smaller collections.
        collections: Number of half keys per text.
        hashes_each: Number of minhashes per half key.
        block_texts: Average number of texts per block; a tile compares two blocks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 24
    hashes_each: int = 4
    block_texts: int = 96

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.hashes_each,
                self.block_texts,
                self.collections - 1,
            )
            < 1
        ):
            raise ValueError(
                "sizes must be positive, and there must be at least two collections"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts with the given similarity share fewer than two half keys."""
        p_match = similarity**self.hashes_each
        return (1 - p_match) ** self.collections + self.collections * p_match * (
            1 - p_match
        ) ** (self.collections - 1)


def _filter_repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs more than once, adding its frequency as ``count``."""
    repeated_keys = stage(rows.groupBy(key).count().filter("count > 1"))
    return join_lookup(
        prefilter_by_batch_keys(rows, repeated_keys, key), repeated_keys, key
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that could share a table key, keeping only the ``half_keys`` that another node also has.

    ``typicality`` increases with the frequency of those half keys. Its low bits are a hash, so it also identifies the node.
    """
    shared = _filter_repeated_keys(
        nodes.select("node", "weight", explode("half_keys").alias("half_key")),
        "half_key",
    )
    total_frequency = least(F.sum("count"), lit(2**31 - 1))
    typicality = shiftleft(total_frequency, 32) + shiftrightunsigned(
        xxhash64("node"), 32
    )
    per_node = shared.groupBy("node", "weight").agg(
        collect_list("half_key").alias("half_keys"), typicality.alias("typicality")
    )
    return stage(per_node.filter("size(half_keys) > 1"))


def _build_lsh_keys(candidates: DataFrame) -> DataFrame:
    """Return one row per pair of a node's half keys, with the hash of the pair as ``key``."""
    repartitioned = candidates.repartition(
        get_task_count(candidates.sparkSession), "node"
    )
    pairs = repartitioned.withColumn("left", explode("half_keys")).withColumn(
        "right", explode("half_keys")
    )
    keyed = pairs.filter(col("left") < col("right")).withColumn(
        "key", xxhash64("left", "right")
    )
    return keyed.drop("half_keys", "left", "right")


def _assign_bucket_hubs(buckets: DataFrame, distinct_column: str) -> DataFrame:
    """Replace ``key`` with ``hub``, the bucket's maximum typicality. Drop buckets where ``distinct_column`` is constant."""
    hubs = buckets.groupBy("key").agg(
        F.max("typicality").alias("hub"),
        (F.min(distinct_column) < F.max(distinct_column)).alias("is_mixed"),
    )
    return stage(
        join_lookup(buckets, stage(hubs.filter("is_mixed").drop("is_mixed")), "key")
        .drop("key")
        .distinct()
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that each ``is_lead`` member shares a tile with every other member of its group."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / _BLOCK_BYTES)

    is_lead = col("is_lead")
    block_counts = members.groupBy("hub").agg(
        count_blocks(is_lead).alias("leads"), count_blocks(~is_lead).alias("others")
    )
    block_expr = (
        "if(is_lead, pmod(xxhash64(node), leads), leads + pmod(xxhash64(node), others))"
    )
    with_block = join_lookup(
        members, stage(block_counts.filter("leads > 0")), "hub"
    ).withColumn("block", expr(block_expr))
    block_pairs = with_block.withColumn(
        "partner", expr("explode(sequence(0, if(is_lead, leads + others, leads) - 1))")
    )
    return block_pairs.filter("partner != block OR leads + others = 1").selectExpr(
        "node", "xxhash64(hub, least(block, partner), greatest(block, partner)) AS tile"
    )


def _make_edge_verifier(
    texts: DataFrame, config: SimilarityConfig
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that compares the texts of group members and returns the verified edges."""
    shingle_words = config.shingle_words
    min_percent = config.min_percent

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left, right = find_similar_pairs(
            tile["text"].combine_chunks(), shingle_words, min_percent
        )
        return pa.Table.from_batches([build_star_edges(nodes[left], nodes[right])])

    def verify_edges(members: DataFrame) -> DataFrame:
        tiles = (
            _tiles(members)
            .join(texts, "node")
            .repartition(get_task_count(texts.sparkSession), "tile")
        )
        return tiles.groupBy("tile").applyInArrow(
            pickle_by_value(verify_tile), "node bigint, hub bigint"
        )

    return verify_edges


def _select_best_groups(groups: DataFrame) -> DataFrame:
    """Keep each non-hub member only in the group of its most typical hub, and flag the hubs with ``is_lead``."""
    non_hubs = (
        groups.filter("typicality < hub")
        .groupBy("node", "weight")
        .agg(F.max("hub").alias("hub"))
    )
    hubs = (
        groups.filter("typicality = hub")
        .join(non_hubs.select("hub").distinct(), "hub")
        .drop("typicality")
    )
    return stage(
        hubs.withColumn("is_lead", lit(True)).unionByName(
            non_hubs.withColumn("is_lead", lit(False))
        )
    )


def _find_unresolved_groups(groups: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components.

    ``is_lead`` flags members outside the hub's component, and ``crowded`` flags groups too large for one tile.
    """
    summaries = groups.groupBy("hub").agg(
        max_by("component", "typicality").alias("of_hub"),
        (F.min("component") < F.max("component")).alias("is_open"),
        (F.sum("weight") > 2 * _BLOCK_BYTES).alias("crowded"),
    )
    members = join_lookup(groups, stage(summaries.filter("is_open")), "hub")
    return members.withColumn("is_lead", col("component") != col("of_hub")).drop(
        "of_hub", "is_open"
    )


def _build_prefix_filter_keys(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate ``key`` rows for each node such that any two similar members of a group share a key.

    Shingles that a member does not share with its hub are ordered by ascending frequency; shared ones come
    last, under a single key. ``rest`` counts the shingles from a key onward, so it bounds the overlap of two sets
    that share no earlier key. At threshold t, sets of sizes a and b need an overlap of (a + b) t / (1 + t).
    """
    nodes = stage(
        members.select("node", "weight", "typicality", "component").distinct()
    )
    shingles = texts.join(nodes, "node", "left_semi").select(
        "node", shingle_set("text", config.shingle_words)
    )
    shingles = stage(
        members.select("node", "typicality", "hub").join(
            shingles.toDF("node", "shingles"), "node"
        )
    )
    hub_shingles = stage(
        shingles.filter("typicality = hub")
        .groupBy("hub")
        .agg(F.max("shingles").alias("of_hub"))
    )
    diffs = join_lookup(shingles, hub_shingles, "hub").selectExpr(
        "node", "hub", "size(shingles) AS size", "array_except(shingles, of_hub) AS own"
    )
    diffs = stage(diffs).withColumn("common", expr("bigint(size - size(own))"))
    non_hub_keys = diffs.withColumn("own", explode("own")).selectExpr(
        "node", "hub", "size", "common", "own ^ hub AS key"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node", "hub").orderBy(desc("count"), "key")
    )
    ranked = _filter_repeated_keys(non_hub_keys, "key").select(
        "node", "size", "key", (frequency_rank + col("common")).alias("rest")
    )
    ranked = ranked.union(diffs.select("node", "size", "hub", "common"))

    def can_reach_threshold(other_size: str) -> Column:
        required = config.min_percent * (col("size").cast("bigint") + expr(other_size))
        return col("rest") * (100 + config.min_percent) >= required

    prefixes = stage(ranked.filter(can_reach_threshold("rest")))
    min_sizes = (
        prefixes.filter(can_reach_threshold("size"))
        .groupBy("key")
        .agg(F.min("size").alias("smallest"))
    )
    feasible = (
        join_lookup(prefixes, stage(min_sizes), "key")
        .filter("size >= smallest")
        .filter(can_reach_threshold("smallest"))
    )
    return stage(feasible.select("node", "key").join(nodes, "node"))


def _find_components(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to the minimum id in its connected ``component``, omitting the minimum nodes themselves."""
    groups = _assign_bucket_hubs(_build_lsh_keys(_find_candidates(nodes)), "node")
    grouped_nodes = stage(groups.select("node").distinct())
    texts = stage(
        prefilter_by_batch_keys(documents, grouped_nodes, "node").join(
            grouped_nodes, "node", "left_semi"
        )
    )
    verify_edges = _make_edge_verifier(texts, config)

    star_edges = stage(
        connected_components(
            verify_edges(_select_best_groups(groups)).hint("rebalance", "hub")
        )
    )
    labelled = groups.join(star_edges.toDF("node", "component"), "node", "left")
    members = stage(
        _find_unresolved_groups(
            labelled.withColumn("component", coalesce("component", "node"))
        )
    )
    if not members.filter("crowded").isEmpty():
        subgroups = _assign_bucket_hubs(
            _build_prefix_filter_keys(members.filter("crowded"), texts, config),
            "component",
        )
        members = stage(
            _find_unresolved_groups(
                members.filter("NOT crowded")
                .select(subgroups.columns)
                .union(subgroups)
                .distinct()
            )
        )
    edges = star_edges.unionByName(verify_edges(members)).hint("rebalance", "hub")
    return connected_components(edges).toDF("node", "component")


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning one row per integer id with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component of similar texts, and only that id is kept.
    Null texts and texts without words never match, even when identical. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the maximum text. Other columns are not read, and empty
    input gives empty output.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    texts = deduplicate_by_id(texts, "id", "text")
    sketch_expr = sketch(
        "text", config.shingle_words, config.collections, config.hashes_each
    )
    weight = greatest(octet_length("text"), lit(_BLOCK_BYTES // config.block_texts))
    sketches = texts.select(
        "id", unhex(sha2("text", 256)), least(weight, lit(_BLOCK_BYTES)), sketch_expr
    )
    sketches = stage(
        sketches.toDF("id", "digest", "weight", "sketch").select(
            "id", "digest", "weight", "sketch.*"
        )
    )

    non_empty = sketches.filter("size > 0")
    canonical_ids = (
        non_empty.groupBy("digest")
        .agg(F.min("id").alias("node"), count("*").alias("count"))
        .filter("count > 1")
    )
    exact_duplicates = stage(
        join_lookup(non_empty, stage(canonical_ids), "digest")
        .filter("id != node")
        .select("id", "node")
    )
    nodes = anti_join_batch(non_empty, exact_duplicates, "id").withColumnRenamed(
        "id", "node"
    )
    components = stage(_find_components(texts.toDF("node", "text"), nodes, config))

    duplicate_components = join_lookup(
        exact_duplicates, components, "node", "left"
    ).selectExpr("id", "coalesce(component, node)")
    labelled = sketches.join(
        duplicate_components.union(components).toDF("id", "component"), "id", "left"
    )
    return labelled.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the minimum id in each group from `find_near_duplicate_groups`."""
    documents = deduplicate_by_id(documents, id_column, text_column)
    groups = find_near_duplicate_groups(documents, config, id_column, text_column)
    deduplicated = anti_join_batch(
        documents, stage(groups.filter("NOT kept").select(id_column)), id_column
    )
    return deduplicated.to(documents.schema)
