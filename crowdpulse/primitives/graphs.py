"""Graph algorithms over an edge DataFrame with `source` and `target` columns.

Each iteration is materialized to shared storage to truncate lineage, so losing an executor only
reruns tasks from the current iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    stack,
    when,
    xxhash64,
    zeroifnull,
)

from crowdpulse.primitives.joins import lookup_join
from crowdpulse.session import materialize, new_work_dir


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each undirected edge in both directions."""
    endpoints = stack(lit(2), "source", "target", "target", "source")
    return edges.select(endpoints.alias("source", "target"))


def _reduce_batches_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce each Arrow batch to star graphs with the same components, like a map-side combine."""

    def to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, node_indices = np.unique(
                batch.to_numpy().ravel(), return_inverse=True
            )
            sources = node_indices[::2]
            targets = node_indices[1::2]
            roots = np.arange(len(nodes))
            while not np.array_equal(roots[sources], roots[targets]):
                min_roots, max_roots = np.sort([roots[sources], roots[targets]], axis=0)
                np.minimum.at(roots, max_roots, min_roots)
                while not np.array_equal(roots[roots], roots):
                    roots = roots[roots]
            is_leaf = roots != np.arange(len(nodes))
            yield pd.DataFrame(
                {"source": nodes[is_leaf], "target": nodes[roots[is_leaf]]}
            )

    return edges.mapInPandas(to_stars, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("source").alias("target")).agg(
        F.min("target").alias("least")
    )
    joined = edges.join(min_neighbours, "target", "left")
    return joined.select("source", coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("least"))
    new_source = when(col("target") == col("least"), col("source")).otherwise(
        col("target")
    )
    return edges.join(min_neighbours, "source").select(
        new_source.alias("source"), col("least").alias("target")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    is_non_leaf_source = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_source.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in the path length.
    Edges always point from the larger node ID to the smaller.
    """
    edges = edges.select("source", "target")
    while not _is_star_forest(
        edges := materialize(_reduce_batches_to_stars(edges).distinct())
    ):
        edges = _small_star(_large_star(edges)).distinct()
    members = edges.select(explode(array("source", "target")), "target")
    return members.toDF("node", "component").distinct()


def _run_local_bfs(arcs: DataFrame) -> DataFrame:
    """Run a level-by-level breadth-first search in NumPy on each `batch` of complete components."""

    def search(batch: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [batch[col_name].to_numpy() for col_name in ("node", "neighbour")]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        sources, targets = np.split(node_indices, 2)
        frontier = np.unique(sources[batch["is_seed"].to_numpy()])
        targets = targets[np.argsort(sources)]
        degrees = np.bincount(sources)
        edge_starts = np.cumsum(degrees) - degrees
        hops = np.full(len(nodes), -1, np.int32)
        nearest_seed = np.full(len(nodes), len(nodes))
        nearest_seed[frontier], distance = frontier, 0
        while len(frontier):
            hops[frontier], edge_counts = distance, degrees[frontier]
            offsets = np.repeat(
                edge_starts[frontier] - np.cumsum(edge_counts) + edge_counts,
                edge_counts,
            )
            neighbours = targets[offsets + np.arange(len(offsets))]
            seeds = np.repeat(nearest_seed[frontier], edge_counts)
            is_unvisited = hops[neighbours] < 0
            np.minimum.at(nearest_seed, neighbours[is_unvisited], seeds[is_unvisited])
            frontier = np.unique(neighbours[is_unvisited])
            distance = distance + 1
        node_ids = pa.array(nodes, batch["node"].type)
        visited = np.flatnonzero(hops >= 0)
        columns = [
            node_ids.take(visited),
            node_ids.take(nearest_seed[visited]),
            hops[visited],
        ]
        return pa.table(columns, names=["node", "seed", "hops"])

    node_type = arcs.schema["node"].dataType.simpleString()
    return arcs.groupBy("batch").applyInArrow(
        search, f"node {node_type}, seed {node_type}, hops int"
    )


def _search_by_joins(arcs: DataFrame) -> DataFrame:
    """Run a distributed breadth-first search with one job per level, writing to a single table.

    In an undirected graph, the frontier's neighbours are at most one level back, so each iteration
    anti-joins against the last two levels instead of the full visited set.
    """
    spark = arcs.sparkSession
    edges = arcs.select("node", "neighbour")
    work_dir = new_work_dir(spark, "search")
    frontier = (
        arcs.where("is_seed").select("node", col("node").alias("seed")).distinct()
    )
    recent_levels = []
    for hops in count():
        frontier.write.parquet(f"{work_dir}/hops={hops}")
        recent_levels = [
            *recent_levels[-1:],
            spark.read.schema(frontier.schema).parquet(f"{work_dir}/hops={hops}"),
        ]
        if recent_levels[-1].isEmpty():
            return spark.read.parquet(work_dir)
        frontier = (
            lookup_join(edges, recent_levels[-1], "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(F.min("seed").alias("seed"))
            .join(reduce(DataFrame.unionByName, recent_levels), "node", "left_anti")
        )


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, max_local_arcs: int = 2**19
) -> DataFrame:
    """Return the nearest `seed` and its distance in `hops` for each reachable, non-isolated `node`.

    Ties go to the smallest seed ID. Components with at most `max_local_arcs` directed edges are
    searched within a task, in one pass regardless of path length. Only larger components need an
    iteration per hop.
    """
    edges = materialize(edges)
    seed_flags = seeds.select("node", lit(True).alias("is_seed")).distinct()
    nodes = (
        connected_components(edges)
        .join(seed_flags, "node", "left")
        .fillna({"is_seed": False})
    )
    arcs = materialize(
        lookup_join(symmetrize_edges(edges).toDF("node", "neighbour"), nodes, "node")
    )
    sizes = arcs.groupBy("component").agg(
        F.count("*").alias("arcs"), F.max("is_seed").alias("any")
    )
    sizes = materialize(sizes.where("any").drop("any"))
    reachable_arcs = lookup_join(arcs, sizes, "component")
    is_large = col("arcs") > max_local_arcs

    batch_id = pmod(xxhash64("component"), lit(arcs.count() // max_local_arcs + 1))
    local_results = _run_local_bfs(
        reachable_arcs.where(~is_large).withColumn("batch", batch_id)
    )
    if sizes.where(is_large).isEmpty():
        return local_results
    return local_results.unionByName(
        _search_by_joins(materialize(reachable_arcs.where(is_large)))
    )


def _build_tiled_nodes(tiled_edges: DataFrame) -> DataFrame:
    """Return each `node`'s `outgoing` and `incoming` weight and its outgoing edges' `tiles`."""

    def sum_weights(endpoint_col: str, output_col: str) -> DataFrame:
        return tiled_edges.groupBy("tile", col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        sum_weights("source", "outgoing")
        .unionByName(
            sum_weights("target", "incoming").drop("tile"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("outgoing").alias("outgoing"),
            zeroifnull(F.sum("incoming")).alias("incoming"),
            collect_list("tile").alias("tiles"),
        )
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    tile_edges: int = 2**23,
) -> DataFrame:
    """Compute each `node`'s PageRank `score` and `incoming` weight.

    Edges are directed and must have a `weight`. Scores are initialized uniformly, and dangling
    nodes distribute their score across all nodes.

    Edges are shuffled once into a square grid of tiles (2D partitioning) with up to about
    `tile_edges` each: the source determines the row and the target the column. In each iteration,
    a node sends its score to only one row of tiles and receives contributions from only one column,
    regardless of its degree. The grid also reduces skew from high-degree nodes.
    """
    edges = materialize(edges)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    grid_size = max(ceil(sqrt(edges.count() / tile_edges)), round(sqrt(parallelism)))
    row, column = (
        pmod(xxhash64(col_name), lit(grid_size)) for col_name in ("source", "target")
    )
    tiled_edges = (
        edges.select(
            (row * grid_size + column).cast("int").alias("tile"),
            "source",
            "target",
            "weight",
        )
        .repartitionById(grid_size**2, "tile")
        .sortWithinPartitions("tile", "source")
        .persist()
    )
    try:
        # Populate the cache first; only then can the planner use its partitioning.
        tiled_edges.count()
        nodes = materialize(_build_tiled_nodes(tiled_edges))
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            shares = scores.select(
                explode("tiles").alias("tile"),
                col("node").alias("source"),
                (col("score") / col("outgoing")).alias("share"),
            ).repartitionById(grid_size**2, "tile")
            contributions = tiled_edges.join(shares.hint("merge"), ["tile", "source"])
            inflow = F.sum(col("share") * col("weight")).alias("inflow")
            inflows = contributions.groupBy(col("target").alias("node")).agg(inflow)
            nodes_with_inflow = materialize(
                nodes.join(inflows.hint("merge"), "node", "left")
            )
            total_inflow = nodes_with_inflow.agg(zeroifnull(F.sum("inflow"))).first()[0]
            score = (
                damping * zeroifnull("inflow")
                + (1 - damping * total_inflow) * uniform_score
            )
            scores = nodes_with_inflow.withColumn("score", score)
    finally:
        tiled_edges.unpersist()
    return scores.select("node", "score", "incoming")
