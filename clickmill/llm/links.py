"""Connected-component helpers for the near-duplicate operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from clickmill.operators.components import connected_components
from clickmill.operators.skew import lookup_join
from clickmill.workspace import materialize


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its component's minimum node id, as ``component``."""
    labels = materialize(connected_components(edges))
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    joined = lookup_join(labels, min_nodes, ["component"])
    return materialize(joined.select("node", col("least").alias("component")))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node id for isolated nodes."""
    joined = lookup_join(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))
