"""Distributed connected components over a DataFrame of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from mindgauge.llm.blocks import iter_row_blocks
from mindgauge.llm.tables import salted_join
from mindgauge.sources.scratch import stash

EDGES_PER_BLOCK = 1_000_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with an edge to its smallest node from all the others."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(
    edges_df: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given integer edges (node, root), map each `node` to its component's smallest node, `root`.

    The smallest node itself has no row. Each iteration contracts blocks of edges within tasks,
    then applies pointer jumping, which redirects every edge to the smallest neighbours of its
    endpoints and halves all path lengths (Liu and Tarjan 2019). Iterations are materialized and
    repeat until no edge changes. The join on `root` is salted to avoid skew from large components.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, edges_per_block):
            star_edges = contract_to_stars(
                block["node"].to_numpy(), block["root"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), names=["node", "root"])

    while True:
        edges_df = stash(
            edges_df.distinct().mapInArrow(
                contract_partition, "node bigint, root bigint"
            )
        )
        updated_df = stash(_jump_pointers(edges_df))
        if updated_df.where("moved").isEmpty():
            return edges_df
        edges_df = updated_df.drop("moved")


def _jump_pointers(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
    root_parents_df = parents_df.toDF("root", "above_root")
    new_node = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    new_root = coalesce("above_root", "root")
    has_changed = (new_node != col("node")) | (new_root != col("root"))
    joined_df = salted_join(edges_df, root_parents_df, ["root"], "left").join(
        parents_df, "node"
    )
    return joined_df.select(
        new_node.alias("node"), new_root.alias("root"), has_changed.alias("moved")
    )
