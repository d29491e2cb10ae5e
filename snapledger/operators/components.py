"""Connected components: cluster ids that are transitively linked by shared values.

Members of a group are linked to a single hub rather than pairwise, so a group of n produces n edges, not
n squared. An edge consists of a ``node`` and a ``hub``, both bigint.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from snapledger.operators.arrow import map_batches
from snapledger.operators.joins import join_lookup
from snapledger.operators.lanes import split_by_skew
from snapledger.sources.scratch import stage

_MAX_BUFFERED_BATCHES = 500


def link_to_hubs(
    members: DataFrame, group_column: str, can_be_hub: Column | None = None
) -> DataFrame:
    """Add ``hub``, the minimum eligible ``node`` per group, dropping singleton groups and those with no eligible node.

    Also adds ``other``, which equals ``hub`` except on the hub's own row, where it is another node in the group.
    """
    eligible_node = col("node") if can_be_hub is None else when(can_be_hub, col("node"))
    with_hubs = split_by_skew(members, group_column).totals(
        members, hub=F.min(eligible_node), _low=F.min("node"), _high=F.max("node")
    )
    other_node = expr(
        "CASE WHEN node != hub THEN hub WHEN node != _low THEN _low ELSE _high END"
    )
    return (
        with_hubs.filter("hub IS NOT NULL AND _low < _high")
        .withColumn("other", other_node)
        .drop("_low", "_high")
    )


def build_star_edges(nodes: np.ndarray, hubs: np.ndarray) -> pa.RecordBatch:
    """Replace in-memory edges with one star per connected component, centered on the component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([nodes, hubs]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = ids != ids[root]
    return pa.record_batch({"node": ids[is_leaf], "hub": ids[root][is_leaf]})


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `build_star_edges` to a bounded number of edges at a time."""
    while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(chunk)
        yield build_star_edges(edges["node"].to_numpy(), edges["hub"].to_numpy())


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    return stage(
        map_batches(
            edges.select("node", "hub"),
            _contract_edge_batches,
            "node bigint, hub bigint",
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars: no id has two hubs, and no hub has a hub of its own."""
    hub_assignments = edges.selectExpr("stack(2, node, hub, hub, hub) AS (id, hub)")
    return (
        hub_assignments.groupBy("id")
        .agg(expr("min(hub) < max(hub) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each node from its hub to that hub's own minimum hub, if it has one."""
    min_hubs = stage(edges.groupBy("node").agg(F.min("hub")).toDF("hub", "least"))
    return join_lookup(edges, min_hubs, "hub", "left").selectExpr(
        "node", "coalesce(least, hub) AS hub"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its hubs, to the minimum of those hubs."""
    with_min_hub = split_by_skew(edges, "node").totals(edges, least=F.min("hub"))
    return (
        with_min_hub.selectExpr("explode(array(node, hub)) AS node", "least AS hub")
        .filter("node != hub")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id of its component as ``hub``; the minimum id itself has no row.

    Edges are first contracted within each partition, so input partitioned by component needs only one pass.
    Remaining edges are merged with the large-star/small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), whose iteration count grows logarithmically with path length.
    """
    edges = _contract_within_partitions(edges)
    while not _has_converged(edges):
        edges = _contract_within_partitions(_small_star(stage(_large_star(edges))))
    return edges.distinct()


def assign_clusters(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the minimum id in each row's connected component, and ``cluster_size``."""
    components = connected_components(edges)
    sizes = components.groupBy("hub").agg((count("*") + 1).alias("size"))
    members = (
        split_by_skew(components, "hub")
        .lookup(components, sizes)
        .unionByName(sizes.withColumn("node", col("hub")))
    )
    clustered = df.join(members.withColumnRenamed("node", id_column), id_column, "left")
    return clustered.selectExpr(
        *df.columns,
        f"coalesce(hub, {id_column}) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
