"""Distributed connected components for graphs too large for a single machine.

Each edge is sent to the partitions that own its two endpoints. Each partition computes its local components and
rewrites its edges so that every node points to the smallest node in the same component and partition, which in turn
points to the smallest node in the component. This repeats until no partition changes (based on Kim, Han and Park,
"UniCon", 2022). The number of iterations is logarithmic in the length of the longest chain, and a giant component
stays distributed across all partitions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farerank.session import ship_package
from farerank.sources.storage import materialise

EDGES_PER_PARTITION = 500_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the node pairs in ``left`` and ``right``. ``roots`` maps each node to its component's smallest node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    links: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` holds the edges as 64-bit integer columns ``left`` and ``right``. Root nodes get no row of their own.
    """
    spark = links.sparkSession
    ship_package(spark)
    endpoint_cols = [
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    ]
    links = materialise(
        links.filter(F.col("left") != F.col("right")).select(*endpoint_cols), "links"
    )
    n_partitions = max(
        math.ceil(links.count() / edges_per_partition),
        spark.sparkContext.defaultParallelism,
    )
    partition_cols = {
        f"{endpoint}_part": F.pmod(F.xxhash64(endpoint), F.lit(n_partitions)).cast(
            "int"
        )
        for endpoint in ("node", "parent")
    }
    while True:
        contracted_df = materialise(
            links.withColumns(partition_cols)
            .withColumn("part", F.explode(F.array_distinct(F.array(*partition_cols))))
            .repartitionById(n_partitions, "part")
            .groupBy("part")
            .applyInArrow(
                _contract_edges,
                "node bigint, parent bigint, root bigint, is_own boolean, changed boolean",
            ),
            "links",
        )
        if contracted_df.filter("changed").isEmpty():
            return contracted_df.filter("is_own").select("node", "root")
        links = contracted_df.select("node", "parent")


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, edge_indices = np.unique(
        np.stack([links["node"], links["parent"]]), return_inverse=True
    )
    partition_ids = np.empty(len(nodes), np.int64)
    partition_ids[edge_indices] = np.stack([links["node_part"], links["parent_part"]])
    node_indices = np.arange(len(nodes))
    roots = union_components(node_indices, *edge_indices)

    _, local_roots, group_ids = np.unique(
        partition_ids * len(nodes) + roots, return_index=True, return_inverse=True
    )
    parents = np.where(
        local_roots[group_ids] == node_indices, roots, local_roots[group_ids]
    )
    columns = {
        "node": nodes,
        "parent": nodes[parents],
        "root": nodes[roots],
        "is_own": partition_ids == links["part"][0].as_py(),
        "changed": np.full(
            len(nodes), (parents[edge_indices[0]] != edge_indices[1]).any()
        ),
    }
    return pa.table(columns).filter(roots != node_indices)
