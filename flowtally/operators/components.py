"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from flowtally.operators.joins import BROADCAST_BYTES, lookup
from flowtally.workspace import materialize, scratch_tables

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(
    edges: DataFrame,
    edges_per_task: int = 250_000,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Map each ``node`` of the ``(source, target)`` edges to its ``component``, a member node's ID.

    Each iteration repartitions the edges evenly, runs union-find within each partition, maps every
    node to its lowest-ranked label across partitions, and rewrites the edges with those labels.
    Labels are ranked by a freshly seeded hash each time, so the graph is expected to shrink by a
    constant factor regardless of topology, and even long chains take O(log n) iterations. Adjacency
    lists are never collected, and joins skewed by hubs or giant components are salted.
    """

    def relabel(
        df: DataFrame, node_col: str, labels: DataFrame, spread_by: str
    ) -> DataFrame:
        lookup_df = labels.toDF(node_col, "label")
        joined_df = lookup(
            df,
            lookup_df,
            node_col,
            spread_by=spread_by,
            broadcast_bytes=broadcast_bytes,
        )
        return joined_df.withColumn(node_col, coalesce("label", node_col)).select(
            df.columns
        )

    with scratch_tables(edges.sparkSession, "contractions") as materialize_temp:
        edges, contractions = materialize_temp(edges.select(*_ENDPOINT_COLUMNS)), []
        while num_edges := edges.count():
            partitioned_edges = edges.repartition(-(-num_edges // edges_per_task))
            labels = materialize_temp(
                _contract_edges(partitioned_edges, seed=len(contractions))
            )
            contractions.append(labels)
            relabelled_edges = edges.withColumn("edge", xxhash64(*_ENDPOINT_COLUMNS))
            for endpoint in _ENDPOINT_COLUMNS:
                relabelled_edges = relabel(
                    relabelled_edges, endpoint, labels, spread_by="edge"
                )
            canonical_edges = relabelled_edges.select(
                least(*_ENDPOINT_COLUMNS), greatest(*_ENDPOINT_COLUMNS)
            ).toDF(*_ENDPOINT_COLUMNS)
            edges = materialize_temp(
                canonical_edges.where("source != target").distinct()
            )

        components = (
            contractions.pop() if contractions else edges.toDF("node", "component")
        )
        for labels in reversed(contractions):
            components = materialize_temp(
                relabel(labels, "component", components, spread_by="node")
            )
        return materialize(components, "components")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (batches := list(batches)):
            return
        pdf = pd.concat(batches)
        endpoints = np.concatenate([pdf["source"], pdf["target"]])
        ranks = np.concatenate([pdf["source_rank"], pdf["target_rank"]])
        nodes = pd.Index(endpoints[np.argsort(ranks)]).unique()
        left, right = nodes.get_indexer(endpoints).reshape(2, -1)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    def hash_rank(node_col: str):
        return xxhash64(node_col, lit(seed))

    node_type = edges.schema["source"].dataType.simpleString()
    ranked_edges = edges.withColumns(
        {"source_rank": hash_rank("source"), "target_rank": hash_rank("target")}
    )
    local_labels = ranked_edges.mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )
    return local_labels.groupBy("node").agg(
        min_by("component", hash_rank("component")).alias("component")
    )
