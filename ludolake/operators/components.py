"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path
lengths shrink geometrically, and no step increases the edge count. An edge always points from a
``node`` to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` and component ``size``.

    A component is identified by its smallest node. Nodes with only self-loops are excluded. Each
    iteration is checkpointed to ``scratch`` to truncate the lineage and survive executor loss.
    """
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    distinct_edges = oriented.filter(F.col("node") != F.col("parent")).distinct()
    edges = scratch.keep(_contract_batches(distinct_edges))
    nodes = scratch.keep(_compute_node_stats(edges))
    # The graph has converged to stars once every node with a parent has degree 1.
    while not nodes.filter(
        F.col("lowest").isNotNull() & (F.col("count") > 1)
    ).isEmpty():
        edges = scratch.keep(_small_star(_large_star(edges, nodes), nodes))
        nodes = scratch.keep(_compute_node_stats(edges))

    members = nodes.select("node", F.coalesce("lowest", "node").alias("component"))
    roots = nodes.filter(F.col("lowest").isNull()).select(
        F.col("node").alias("component"), "count"
    )
    joined = salted_join(members, roots, ["component"], spread_by="node", counts=roots)
    return joined.select("node", "component", (F.col("count") + 1).alias("size"))


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Contract the components within each Arrow batch to stars, to save distributed iterations."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = ids != ids[root]
            yield pa.record_batch(
                [ids[is_leaf], ids[root][is_leaf]], schema=batch.schema
            )

    return edges.mapInArrow(contract, edges.schema)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``lowest`` parent (null if none) and its degree (``count``)."""
    endpoints = edges.select(
        F.explode(F.array("node", "parent")).alias("node"), "parent"
    )
    min_parent = F.min(F.when(F.col("parent") < F.col("node"), F.col("parent")))
    return endpoints.groupBy("node").agg(
        min_parent.alias("lowest"), F.count("*").alias("count")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's ``parent`` with that node's own lowest parent, if it has one."""
    parents = nodes.withColumnRenamed("node", "parent")
    joined = salted_join(
        edges, parents.drop("count"), ["parent"], "left", "node", parents
    )
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node and its other parents to its lowest parent.

    The large-star step never increases a node's parent count, so the earlier counts can be reused.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = salted_join(edges, min_parents, ["node"], spread_by="parent", counts=nodes)
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child, "lowest").toDF("node", "parent").distinct()
