"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and
its neighbours. A new hash per iteration shrinks any graph by a constant factor, so long chains take
logarithmically many iterations. An iteration is one pre-aggregated minimum and two joins; adjacency
lists are never collected.

Every other iteration orders nodes by ID instead of by hash, which immediately resolves the common
case of many nodes that all point to one with a lower ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`source`, `target`) edge list with its `component`, a representative node ID."""
    edges = materialize(edges.select("source", "target"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_hubs(edges, salt=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return edges.toDF("node", "component").limit(0)

    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.selectExpr("node AS component", "component AS onward")
        labels = materialize(
            mapping.join(next_labels, "component", "left").selectExpr(
                "node", "coalesce(onward, component) AS component"
            )
        )
    return labels


def _choose_hubs(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = ["source", "target"]
    sort_keys = {
        endpoint: F.xxhash64(endpoint, F.lit(salt)) if salt % 2 else F.col(endpoint)
        for endpoint in endpoints
    }
    min_endpoint = F.least(
        *(
            F.struct(key.alias("lot"), F.col(endpoint).alias("hub"))
            for endpoint, key in sort_keys.items()
        )
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.hub", "offer.lot").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for column in ("source", "target"):
        edges = (
            edges.join(mapping.withColumnRenamed("node", column), column)
            .drop(column)
            .withColumnRenamed("component", column)
        )
    non_loop_edges = edges.filter("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()
