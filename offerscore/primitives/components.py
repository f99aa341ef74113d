"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscore.primitives.staging import Measured, checkpoint_with_size
from offerscore.session import BROADCAST_LIMIT


def connected_components(edges: DataFrame) -> Measured:
    """Label every linked ``node`` with a ``component``, given edges between bigints ``a``, ``b``.

    In each iteration, every node merges into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant fraction each time, so even a long chain takes a
    logarithmic number of iterations, and a high-degree node costs one aggregation like any other.
    Once the contracted graph is within the broadcast limit, it is labelled in a single task.
    """
    mappings: list[Measured] = []
    remaining_edges = _normalize_edges(edges)
    while remaining_edges.count:
        mapping = _choose_merges(remaining_edges.rows, seed=len(mappings))
        remaining_edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges.rows, "a", mapping), "b", mapping
            )
        )
        mappings.append(mapping)
        if remaining_edges.fits(BROADCAST_LIMIT):
            break

    # Propagate labels back from the smallest graph so that all but the last join stay small.
    labels = checkpoint_with_size(_label_small_graph(remaining_edges.rows))
    while mappings:
        labels = checkpoint_with_size(
            _relabel_nodes(mappings.pop().rows, "component", labels)
        )
    return labels


def _normalize_edges(edges: DataFrame) -> Measured:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return checkpoint_with_size(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> Measured:
    hashed_nodes = [
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed_nodes).alias("best")
    )
    return checkpoint_with_size(
        endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: Measured) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmapped nodes unchanged."""
    lookup_df = mapping.select("node", "component").for_join().toDF(node_col, "_target")
    relabeled_df = df.join(lookup_df, node_col, "left").withColumn(
        node_col, F.coalesce("_target", node_col)
    )
    return relabeled_df.select(*df.columns)


def _label_small_graph(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        endpoints = np.stack([table["a"].to_numpy(), table["b"].to_numpy()])
        nodes = np.unique(endpoints)
        endpoints = np.searchsorted(nodes, endpoints)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        return pa.table({"node": nodes, "component": nodes[roots]})

    return edges.groupBy().applyInArrow(
        label_components, "node bigint, component bigint"
    )
