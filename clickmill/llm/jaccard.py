"""Exact Jaccard similarity self-join on word shingles, returning groups or pairs.

Documents with identical shingle sets are deduplicated into one node. Each node is indexed by its
prefix signatures (see ``prefixes``), and nodes that share a signature are verified on their full
sets.

Near-duplicates share signatures, so comparing all nodes with a signature would be quadratic in the
group size. To find groups, each node is first verified against the signature's hub (its most
central node), which connects such a group with a few comparisons per member. After that, only nodes
still in different components are compared. No edge that could change a component is missed.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    pmod,
    shiftleft,
    size,
    xxhash64,
)

from clickmill.llm.links import label_components_by_min_node, with_component
from clickmill.llm.prefixes import POSTINGS_SCHEMA, postings
from clickmill.llm.shingles import SimilarityRules, build_ordered_sets
from clickmill.operators.components import connected_components
from clickmill.operators.skew import KeyDistribution, lookup_join
from clickmill.session import EAGER_SHUFFLE_CLEANUP_SETTINGS, set_for_now
from clickmill.workspace import materialize, scratch_scope


def find_similar_groups(
    docs: DataFrame,
    rules: SimilarityRules = SimilarityRules(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles, or its entire word sequence if that is shorter than one shingle. Two documents are
    linked if their Jaccard similarity is at least ``rules.percent`` percent, and ``component_id``
    is the minimum id in the connected component. Shingles are compared by 64-bit hash.

    Null or blank text has no shingles and no links. A row with a null id has no links and a null
    component. Rows with the same id each get a result, and count as one document when linked.
    Other columns are ignored. Empty input produces empty output.

    Texts are read twice and never truncated, so ``docs`` should be a materialized table. Each
    task's Python worker needs up to 25 times ``shard_bytes`` of memory. Larger shards produce
    fewer, larger messages, so for a large corpus set it as high as executor memory allows.
    """
    spark = docs.sparkSession
    with set_for_now(spark, EAGER_SHUFFLE_CLEANUP_SETTINGS), scratch_scope(
        spark
    ) as retain:
        members, nodes = _build_members_and_nodes(docs, rules, shard_bytes)
        grouped = with_component(
            members, label_components_by_min_node(_find_spanning_edges(nodes, rules))
        )
        return retain(
            grouped.selectExpr("doc_id", "n_shingles", "component AS component_id")
        )


def find_similar_pairs(
    docs: DataFrame,
    rules: SimilarityRules = SimilarityRules(),
    shard_bytes: int = 8 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-node mapping.

    The first DataFrame has ``node``, ``neighbour`` and ``similarity``, with ``node < neighbour``.
    The second has each row's ``doc_id``, ``n_shingles`` and ``node`` (the minimum id with the same
    set). Edge cases are handled as in ``find_similar_groups``. Prefer that function when there are
    many near-duplicates, since this one returns every pair of them.
    """
    spark = docs.sparkSession
    with set_for_now(spark, EAGER_SHUFFLE_CLEANUP_SETTINGS), scratch_scope(
        spark
    ) as retain:
        members, nodes = _build_members_and_nodes(docs, rules, shard_bytes)
        postings_df = _build_postings(nodes, rules).drop("centrality")
        candidates = _join_postings(postings_df, postings_df).filter("node < neighbour")
        return retain(_verify_candidates(candidates, nodes, rules)), retain(members)


def _build_members_and_nodes(
    docs: DataFrame, rules: SimilarityRules, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-node mapping and the shingle set of each linkable node."""
    sets = materialize(build_ordered_sets(docs, rules, shard_bytes))
    is_linkable = col("digest").isNotNull() & col("doc_id").isNotNull()
    set_aggs = (
        first(name).alias(name) for name in ("shared", "class_sizes", "centrality")
    )
    nodes = materialize(
        sets.filter(is_linkable)
        .groupBy("digest", col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("node"), *set_aggs)
    )
    digests = sets.select("doc_id", "n_shingles", "digest")
    linkable_docs = lookup_join(
        digests.filter(is_linkable), nodes.select("digest", "node"), ["digest"]
    )
    isolated_docs = digests.filter(~is_linkable).withColumn("node", col("doc_id"))
    return materialize(linkable_docs.unionByName(isolated_docs).drop("digest")), nodes


def _build_postings(nodes: DataFrame, rules: SimilarityRules) -> DataFrame:
    return materialize(
        nodes.drop("digest").mapInArrow(partial(postings, rules=rules), POSTINGS_SCHEMA)
    )


def _find_spanning_edges(nodes: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that give the same components as all similar pairs."""
    postings_df = _assign_hubs(_build_postings(nodes, rules))
    hub_edges = _verify_candidates(
        postings_df.filter(_passes_size_filter()), nodes, rules
    )
    hub_components = materialize(connected_components(hub_edges))

    remaining_postings = postings_df.filter("holders > 2").select(
        "signature", "node", "size", "max_partner"
    )
    candidates = _pairs_across_components(
        materialize(with_component(remaining_postings, hub_components))
    )
    return (
        _verify_candidates(candidates, nodes, rules)
        .drop("similarity")
        .union(hub_components)
    )


def _assign_hubs(postings_df: DataFrame) -> DataFrame:
    """Keep the postings that could have a match and add their signature's hub as ``neighbour``."""
    # The low bits break ties so that all of a hub's columns come from the same row.
    tie_break = pmod(xxhash64("node"), lit(2**44))
    priority = shiftleft((col("centrality") * 2**13).cast("long"), 44) + tie_break
    hubs = materialize(
        postings_df.groupBy("signature")
        .agg(
            count("*").alias("holders"),
            F.min("size").alias("least_size"),
            F.max("max_partner").alias("greatest_partner"),
            max_by("node", priority).alias("neighbour"),
            max_by("size", priority).alias("neighbour_size"),
            max_by("max_partner", priority).alias("neighbour_max_partner"),
        )
        .filter("holders > 1 AND least_size <= greatest_partner")
    )
    return materialize(
        lookup_join(postings_df.drop("centrality"), hubs, ["signature"], "inner")
        .filter(
            "node != neighbour AND max_partner >= least_size AND size <= greatest_partner"
        )
        .drop("least_size", "greatest_partner")
    )


def _pairs_across_components(postings_df: DataFrame) -> DataFrame:
    """Per signature, pair nodes outside the largest component with nodes in any other component."""
    multi_component_signatures = materialize(
        postings_df.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
        .drop("components")
    )
    candidates = materialize(
        lookup_join(postings_df, multi_component_signatures, ["signature"], "inner")
    )
    outside_largest = candidates.filter("component != largest").drop("largest")
    return _join_postings(candidates, outside_largest).filter(
        "component = largest OR component < neighbour_component"
    )


def _join_postings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join postings on signature, with ``right`` as ``neighbour``, and apply the size filter."""
    renames = {
        name: f"neighbour_{name}" for name in right.columns if name != "signature"
    }
    neighbours = right.withColumnsRenamed(renames | {"node": "neighbour"})
    return lookup_join(left, neighbours, ["signature"], "inner").filter(
        _passes_size_filter()
    )


def _passes_size_filter() -> Column:
    return expr("size <= neighbour_max_partner AND neighbour_size <= max_partner")


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return the distinct candidate pairs whose full sets meet the similarity threshold."""
    pairs = joined = materialize(candidates.select("node", "neighbour").distinct())
    for key in ("neighbour", "node"):
        sets = nodes.select("node", "size", "shared").toDF(
            key, f"{key}_size", f"{key}_shared"
        )
        joined = KeyDistribution(pairs, [key]).join(joined, sets, "inner", bound=nodes)
    overlap = size(array_intersect("node_shared", "neighbour_shared")).cast("long")
    size_sum = col("node_size") + col("neighbour_size")
    is_similar = (100 + rules.percent) * overlap >= rules.percent * size_sum
    similarity = (overlap / (size_sum - overlap)).alias("similarity")
    return joined.filter(is_similar).select("node", "neighbour", similarity)
