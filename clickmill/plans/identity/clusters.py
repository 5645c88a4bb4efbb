"""Cluster sessions into visitors by the accounts and non-gateway IP addresses they share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    when,
)

from clickmill.functions.conditions import all_not_null
from clickmill.operators.components import connected_components
from clickmill.operators.skew import KeyDistribution, lookup_join
from clickmill.workspace import materialize

# An IP address with more users than this is a shared gateway and cannot identify a visitor.
MAX_USERS_PER_PRIVATE_ADDRESS = 5


def cluster_sessions(
    events: DataFrame, max_users: int = MAX_USERS_PER_PRIVATE_ADDRESS
) -> DataFrame:
    """Return one row per session with its cluster's id, size and user (if there is exactly one).

    To avoid a self-join of sessions, connected components are computed on a much smaller graph.
    Its nodes are accounts and non-gateway IP addresses, linked when they occur in the same
    session. Each session is assigned to one node.
    """
    identifiers = _sightings(events, max_users)
    sessions = materialize(
        identifiers.groupBy("session_id").agg(
            coalesce(F.min("node"), _build_node_id("session", "session_id")).alias(
                "node"
            ),
            (F.min("node") < F.max("node")).alias("bridges"),
        )
    )

    multi_node_sessions = materialize(
        sessions.filter("bridges").withColumnRenamed("node", "neighbour")
    )
    session_edges = lookup_join(
        identifiers, multi_node_sessions, ["session_id"], "inner"
    )
    address_edges = identifiers.select("node", col("address").alias("neighbour"))
    edges = address_edges.unionByName(session_edges.select("node", "neighbour"))
    components = materialize(connected_components(edges))

    users = (
        identifiers.filter(all_not_null("user_id")).select("user_id", "node").distinct()
    )
    members = sessions.drop("bridges").unionByName(users, allowMissingColumns=True)
    labelled_members = KeyDistribution(sessions, ["node"]).join(members, components)
    cluster = coalesce("component", "node").alias("cluster")
    return _summarize_clusters(
        materialize(labelled_members.select("session_id", "user_id", cluster))
    )


def _build_node_id(node_type: str, id_col: str) -> Column:
    return concat(lit(f"{node_type}:"), id_col)


def _sightings(events: DataFrame, max_users: int) -> DataFrame:
    """Map each distinct combination of session, user and IP address to graph node ids.

    ``address`` is the IP address node, or null for a shared gateway. ``node`` is the account node,
    falling back to ``address``; it is null if the row has no usable identifier.
    """
    identifiers = materialize(
        events.filter(all_not_null("session_id"))
        .select("session_id", "user_id", "ip_address")
        .distinct()
    )
    gateways = materialize(
        identifiers.filter(all_not_null("ip_address", "user_id"))
        .groupBy("ip_address")
        .agg((count_distinct("user_id") > max_users).alias("shared"))
        .filter("shared")
    )
    address_node = when(col("shared").isNull(), _build_node_id("address", "ip_address"))
    node = coalesce(_build_node_id("account", "user_id"), address_node)
    return materialize(
        lookup_join(identifiers, gateways, ["ip_address"]).select(
            "session_id", "user_id", address_node.alias("address"), node.alias("node")
        )
    )


def _summarize_clusters(members: DataFrame) -> DataFrame:
    """Compute per-cluster statistics and join them to each session.

    ``members`` has one row per session and one per user, each with its ``cluster``.
    """
    cluster_stats = members.groupBy("cluster").agg(
        F.min("session_id").alias("cluster_id"),
        count("session_id").alias("cluster_sessions"),
        count("user_id").alias("cluster_users"),
        when(count("user_id") == 1, F.min("user_id")).alias("resolved_user_id"),
    )
    sessions = members.filter(all_not_null("session_id")).drop("user_id")
    return lookup_join(sessions, cluster_stats, ["cluster"]).drop("cluster")
