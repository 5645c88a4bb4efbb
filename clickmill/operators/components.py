"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). In each iteration every node merges into the member of its neighbourhood with the smallest
hash. The graph shrinks by a constant factor in expectation, so the number of iterations is
logarithmic in the component size, even for long chains. High-degree nodes are processed only
through partial aggregates and skew-safe joins.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from clickmill.operators.frames import explode_records
from clickmill.operators.skew import KeyDistribution
from clickmill.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of (``node``, ``neighbour``) edges.

    Returns ``node`` and ``component``, which is one of the component's nodes. Nodes with only
    self-loops or null neighbours are excluded.
    """
    graph = _normalise_edges(edges)
    contractions: list[tuple[DataFrame, KeyDistribution]] = []
    for seed in count():
        if graph.isEmpty():
            break
        merge_targets, distribution, graph = _shrink(graph, seed)
        contractions.append((merge_targets, distribution))

    # Propagate labels backwards: each node inherits its target's label from the next iteration.
    labels = labelled_nodes = graph.select("node", col("node").alias("component"))
    for merge_targets, distribution in reversed(contractions):
        by_target = merge_targets.select(
            col("node").alias("member"), col("target").alias("node")
        )
        labels = distribution.join(by_target, labels, bound=labelled_nodes).select(
            col("member").alias("node"),
            coalesce("component", "node").alias("component"),
        )
        labelled_nodes = merge_targets
    return labels


def _shrink(
    graph: DataFrame, seed: int
) -> tuple[DataFrame, KeyDistribution, DataFrame]:
    """Run one contraction and return the merge targets, node distribution and contracted graph."""
    node = col("node")
    neighbour = col("neighbour")
    directions = [
        {"node": node, "neighbour": neighbour},
        {"node": neighbour, "neighbour": node},
    ]
    symmetric_edges = graph.select(explode_records(directions))

    def sort_key(node_id: Column) -> Column:
        # The first iteration orders by node ID, which immediately contracts any star centred on
        # its smallest node.
        node_hash = xxhash64(lit(seed), node_id) if seed else lit(0)
        return struct(node_hash.alias("draw"), node_id.alias("holder"))

    target = F.min(least(sort_key(node), sort_key(neighbour)))["holder"]
    merge_targets = materialize(
        symmetric_edges.groupBy("node").agg(target.alias("target"))
    )
    distribution = KeyDistribution(symmetric_edges, ["node"])

    def relabel_and_reverse(edges: DataFrame) -> DataFrame:
        return distribution.join(edges, merge_targets, "inner").select(
            neighbour.alias("node"), col("target").alias("neighbour")
        )

    return (
        merge_targets,
        distribution,
        _normalise_edges(relabel_and_reverse(relabel_and_reverse(graph))),
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate undirected edges and materialize the result."""
    return materialize(
        edges.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )
