"""Group near-duplicate embeddings using lattice LSH, verifying each edge by cosine similarity.

Identical vectors are deduplicated into one node. Each node is assigned to its own cell and the
probed cells of every hash table (see ``lattice``), and the vectors in a cell are compared by matrix
multiplication. A larger corpus needs more tables, so cells are processed in multiple passes and
only one pass's shuffle data is on disk at a time.

An oversized cell is split into blocks, and the block pairs (tiles) are distributed across tasks.
Very close vectors skip pairwise comparison: those within half the threshold angle of an oversized
cell's centroid all meet the threshold with each other. They form a clique, whose edges can be
counted directly.
"""

from collections.abc import Callable
from functools import partial
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clickmill.llm.columns import bind_once
from clickmill.llm.lattice import LatticeIndex, design_index
from clickmill.llm.links import label_components_by_min_node, with_component
from clickmill.llm.vector_tasks import TILE_EDGES_SCHEMA, find_tile_edges, with_cells
from clickmill.operators.frames import union_all
from clickmill.operators.skew import KeyDistribution, fits_broadcast, lookup_join
from clickmill.session import EAGER_SHUFFLE_CLEANUP_SETTINGS, set_for_now
from clickmill.workspace import materialize, scratch_scope

# Approximate number of vector components per task.
VALUES_PER_TASK = 2_000_000
# Approximate number of times each vector is shuffled per pass.
CELLS_PER_WAVE = 3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability ``recall``, more similar pairs with higher
    probability, and pairs below it are never linked. ``component_id`` is the minimum id in the
    connected component, and the vector with that id is marked as ``kept``.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or
    has a null id. Vectors of different dimensions are never linked. Duplicate rows link to each
    other, and rows with the same id get the same result. Other columns are ignored. Empty input
    produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        is_finite & exists("embedding", lambda x: x != 0) & col("vec_id").isNotNull()
    )
    digest = when(
        is_valid, array(*(xxhash64(lit(salt), "embedding") for salt in (0, 1)))
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), "embedding", digest.alias("digest")
    )

    spark = embeddings.sparkSession
    with set_for_now(spark, EAGER_SHUFFLE_CLEANUP_SETTINGS), scratch_scope(
        spark
    ) as retain:
        digests = materialize(
            vectors.select("vec_id", "digest", size("embedding").alias("size"))
        )
        valid_digests = digests.filter("digest IS NOT NULL")
        n_vectors, avg_dim = valid_digests.agg(count("*"), avg("size")).first()
        index = design_index(n_vectors, threshold, recall, seed)
        nodes = _build_distinct_nodes(vectors.filter("digest IS NOT NULL"), index)
        cliques, build_tiles = _plan_tiles(nodes, threshold, block_rows)

        def find_edges(rows: pa.Table) -> pa.Table:
            return find_tile_edges(rows, index, threshold)

        n_cells = index.tables * (1 + index.probes)
        n_passes = ceil(n_cells / CELLS_PER_WAVE)
        n_tasks = ceil(
            n_vectors
            * CELLS_PER_WAVE
            * ((avg_dim or 0) + 2 * n_cells)
            / VALUES_PER_TASK
        )
        task_id = pmod("tile", lit(max(n_tasks, spark.sparkContext.defaultParallelism)))

        def run_pass(pass_id: int) -> DataFrame:
            tiles = build_tiles(
                pmod(F.hash("cell"), lit(n_passes)) == pass_id
            ).withColumn("task", task_id)
            return materialize(
                tiles.groupBy("task").applyInArrow(find_edges, TILE_EDGES_SCHEMA)
            )

        edges = union_all(
            [*map(run_pass, range(n_passes)), _build_clique_edges(cliques)]
        )
        degrees = materialize(edges.groupBy("node").agg(F.sum("links").alias("links")))
        results = nodes.select("digest", "node", "copies").join(degrees, "node", "left")
        results = materialize(
            with_component(results, label_components_by_min_node(edges))
        )
        valid_rows = lookup_join(valid_digests, results, ["digest"]).selectExpr(
            "vec_id",
            "zeroifnull(links) + copies - 1 AS n_links",
            "component AS component_id",
        )
        invalid_rows = digests.filter("digest IS NULL").select(
            "vec_id", lit(0), "vec_id"
        )
        return retain(
            valid_rows.union(invalid_rows).withColumn(
                "kept", expr("vec_id <=> component_id")
            )
        )


def _build_distinct_nodes(vectors: DataFrame, index: LatticeIndex) -> DataFrame:
    nodes = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    schema = f"{nodes.schema.toNullable().toDDL()}, cells array<long>"
    return materialize(nodes.mapInArrow(partial(with_cells, index=index), schema))


def _plan_tiles(
    nodes: DataFrame, threshold: float, block_rows: int
) -> tuple[DataFrame, Callable[[Column], DataFrame]]:
    """Return the clique members and a function that builds (node, tile) rows for a cell filter.

    Each block of an oversized cell contains either members of its largest clique (``core``) or the
    remaining nodes (``rim``). A tile pairs a rim block with any block, so core nodes are never
    compared with each other.
    """
    node_cells = nodes.select("node", explode("cells").alias("cell"))
    oversized_cells = materialize(
        node_cells.groupBy("cell").count().filter(col("count") > block_rows)
    )
    distribution = KeyDistribution(oversized_cells, ["cell"], "count")
    cliques = _find_cliques(
        nodes, distribution.join(node_cells, oversized_cells, "inner"), threshold
    )
    with_cliques = lookup_join(nodes.drop("digest"), cliques.drop("copies"), ["node"])
    if not fits_broadcast(cliques):
        # Materialize the join to avoid reshuffling all vectors on every pass.
        with_cliques = materialize(with_cliques)
    entries = with_cliques.withColumn("cell", explode("cells"))

    largest_clique = F.max(when(col("clique").isNotNull(), struct("count", "clique")))
    core_rows = zeroifnull(largest_clique["count"])
    layout = materialize(
        distribution.join(
            entries.select("cell", "clique"), oversized_cells, "left_semi"
        )
        .groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            largest_clique["clique"].alias("core"),
            F.ceil(core_rows / block_rows).alias("core_blocks"),
            F.ceil((F.sum("count") - core_rows) / block_rows).alias("rim_blocks"),
        )
    )
    rim_blocks = coalesce("rim_blocks", lit(1))
    core_blocks = zeroifnull("core_blocks")
    in_core = col("clique") == col("core")
    node_hash = xxhash64("node")
    last_paired = when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks) - 1
    block = when(in_core, rim_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, rim_blocks)
    )
    block_pair = sort_array(array("block", "paired_block"))

    def build_tiles(cell_filter: Column) -> DataFrame:
        return (
            distribution.join(entries.filter(cell_filter), layout.filter(cell_filter))
            .filter(rim_blocks > 0)
            .withColumn("block", block)
            .withColumn(
                "paired_block", explode(sequence(lit(0).cast("long"), last_paired))
            )
            .withColumn("tile", xxhash64("cell", block_pair))
            .drop("core", "core_blocks", "rim_blocks")
        )

    return cliques, build_tiles


def _find_cliques(
    nodes: DataFrame, oversized_cell_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Group nodes by their largest cell, as ``clique``, and keep those close to the centroid."""
    largest_cell = F.max(struct("count", "cell"))["cell"].alias("clique")
    candidates = materialize(oversized_cell_nodes.groupBy("node").agg(largest_cell))
    vector = col("embedding").cast("array<double>")

    def normalise(norm: Column) -> Column:
        return when(norm.between(1e-100, 1e100), transform(vector, lambda x: x / norm))

    unit_vector = bind_once(F.sqrt(_dot(vector, vector)), normalise).alias("unit")
    unit_vectors = materialize(
        nodes.join(candidates, "node").select("node", "copies", "clique", unit_vector)
    )
    centroids = materialize(
        unit_vectors.select("clique", posexplode("unit"))
        .groupBy("clique", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("clique")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    # The margin keeps rounding errors from admitting a pair just below the threshold.
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-9
    centroid = col("centre")
    is_close = _dot(col("unit"), centroid) > half_angle_cosine * F.sqrt(
        _dot(centroid, centroid)
    )
    members = lookup_join(unit_vectors, centroids, ["clique"], "inner").filter(is_close)
    return materialize(members.select("node", "copies", "clique"))


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    """Build the equivalent of the ``find_tile_edges`` output for the pairs within each clique."""
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("node").alias("least")
    )
    members = lookup_join(cliques, materialize(totals), ["clique"])
    return members.selectExpr("node", "all - copies AS links", "least AS neighbour")


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )
