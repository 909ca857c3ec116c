"""Cluster linked items without materializing the full edge list.

A group of n near-duplicates has O(n^2) links, so each task emits one summary row per item instead:
its `node`, the number of `links` found in that task, and a `hub` node it is connected to. Summing these
rows gives exact link counts, and the node-to-hub edges preserve the graph's connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.components import connected_components
from forecourt.workspace import materialize, prepare_lookup_for_join

LINK_COUNT_SCHEMA = "node long, links long, hub long"


def assign_node_ids(distinct_items: DataFrame) -> DataFrame:
    """Assign each row a unique `node` ID. The result is materialized so the IDs stay stable after executor loss."""
    return materialize(
        distinct_items.withColumn("node", F.monotonically_increasing_id())
    )


def build_link_counts(
    nodes: np.ndarray, degrees: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's link count and hub. `left` and `right` are edge endpoints as indices into `nodes`."""
    labels = np.arange(len(nodes))
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    hubs = nodes.copy()
    np.minimum.at(hubs, labels, nodes)
    has_links = degrees > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": degrees[has_links],
            "hub": hubs[labels[has_links]],
        }
    )


def cluster_nodes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return `fingerprint`, `n_links` and `leader` for every node with at least one link.

    Each node represents `copies` mutually linked items, the smallest of which is `first`.
    `leader` is the minimum `first` in the node's connected component.
    """
    totals = link_counts.groupBy("node").agg(
        F.sum("links").alias("links"), F.collect_set("hub").alias("hubs")
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    hub = F.coalesce(F.array_min("hubs"), "node").alias("hub")
    linked = nodes.join(totals, "node", "left").select(
        "fingerprint", "first", n_links, hub, "hubs"
    )
    linked = materialize(linked.filter("n_links > 0"))

    # Most clusters have a single hub. Only nodes with multiple hubs produce edges that still need merging.
    hub_edges = linked.selectExpr("hub AS source", "explode(hubs) AS target").filter(
        "source != target"
    )
    components = connected_components(hub_edges).withColumnRenamed("node", "hub")
    labelled = linked.join(components, "hub", "left").withColumn(
        "component", F.coalesce("component", "hub")
    )
    leaders = prepare_lookup_for_join(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return prepare_lookup_for_join(
        labelled.join(leaders, "component").select("fingerprint", "n_links", "leader")
    )
