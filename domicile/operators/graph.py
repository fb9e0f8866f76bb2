"""Algorithms for bipartite graphs of nodes linked by shared hubs, such as customers by addresses.

A graph is represented as distinct (`node`, `hub`) memberships. A hub's members are never expanded
into pairs, so its cost is linear in its size. Every iteration is written to the shared checkpoint
folder, and the algorithms run until convergence.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    xxhash64,
)

from domicile.operators.joins import lookup_join
from domicile.operators.lineage import CheckpointFn, intermediates, materialize
from domicile.operators.skew import find_hot_keys
from domicile.sources import files

# Maximum number of edges that a task buffers in memory.
EDGES_PER_CHUNK = 1_000_000


def connected_groups(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `group_id`, `group_size`) for every node that shares a hub with another.

    Each group is a connected component, identified by its smallest node.
    """
    anchors = memberships.groupBy("hub").agg(
        F.min("node").alias("a"), count("*").alias("size")
    )
    star_edges = lookup_join(
        memberships, anchors.where("size > 1").drop("size"), ["hub"], "inner"
    )
    labels = components(star_edges.select("a", col("node").alias("b")))
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(labels, groups, ["component"], "inner").drop("component")


def components(edges: DataFrame, store_labels: CheckpointFn | None = None) -> DataFrame:
    """Return connected components (`node`, `component`) of edges (`a`, `b`), ignoring self-loops.

    In each iteration, every task contracts each of its local components to a single root. A node
    seen by several tasks links their roots, and these links form the next, smaller graph. Roots
    are chosen by a hash that is reseeded per iteration, which removes a constant fraction of the
    nodes each time, so even a long chain converges in a logarithmic number of iterations.

    Intermediate checkpoints are deleted at the end. Only the labels are persisted, using
    `store_labels` if provided.
    """
    with intermediates(edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(edges.where("a != b"))
        levels: list[DataFrame] = []
        while True:
            local_components = _find_local_components(edges, seed=len(levels))
            distinct_roots = sort_array(collect_set("root")).alias("roots")
            nodes = checkpoint(local_components.groupBy("node").agg(distinct_roots))
            first_root = col("roots")[0]
            levels.append(nodes.select("node", first_root.alias("component")))
            boundary_nodes = nodes.where(size("roots") > 1)
            if boundary_nodes.isEmpty():
                break
            links = boundary_nodes.select(
                first_root.alias("a"), explode("roots").alias("b")
            )
            edges = checkpoint(links.where("a != b").distinct())
        labels = levels.pop()
        while len(levels) > 1:
            labels = checkpoint(_propagate_labels(labels, levels.pop()))
        labels = reduce(_propagate_labels, levels, labels)
        return store_labels(labels) if store_labels else materialize(labels, "labels")


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the distinct `sources` (`node`).

    Returns (`node`, `hops`, `source`) for the sources and all reachable nodes. `hops` is the number
    of shared hubs on the shortest path to a source, and `source` is the smallest source at that
    distance. Shared hubs are checkpointed once, as numeric ids. Each iteration advances one hop
    and writes only the newly reached nodes. The graph is undirected, so any visited neighbour of
    the frontier is in either the current or the previous frontier.
    """
    spark = memberships.sparkSession
    min_source = F.min("source").alias("source")
    folder = files.work_folder(spark, "hops")

    def save_frontier(df: DataFrame, hops: int) -> DataFrame:
        df.write.parquet(files.join(folder, f"hops={hops}"))
        return spark.read.schema(df.schema).parquet(files.join(folder, f"hops={hops}"))

    with intermediates(spark, "links") as checkpoint:
        shared_hubs = memberships.groupBy("hub").count().where("count > 1")
        hub_ids = checkpoint(
            shared_hubs.select("hub", monotonically_increasing_id().alias("link"))
        )
        links = checkpoint(
            lookup_join(memberships, hub_ids, ["hub"], "inner").drop("hub")
        )
        hot_links = find_hot_keys(links, ["link"])
        hot_nodes = find_hot_keys(links, ["node"])

        hops = 0
        frontier = previous = save_frontier(
            sources.select("node", col("node").alias("source")), hops
        )
        while not frontier.isEmpty():
            frontier_links = lookup_join(links, frontier, ["node"], "inner", hot_nodes)
            reached_hubs = frontier_links.groupBy("link").agg(min_source)
            candidates = lookup_join(
                links, reached_hubs, ["link"], "inner", hot_links
            ).groupBy("node")
            unvisited = candidates.agg(min_source).join(
                frontier.union(previous), "node", "anti"
            )
            hops += 1
            frontier, previous = save_frontier(unvisited, hops), frontier
    return spark.read.parquet(folder).select("node", col("hops").cast("int"), "source")


def _propagate_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Propagate component labels from a contracted graph to the nodes of the previous level."""
    merged = lookup_join(fine, coarse.toDF("component", "merged"), ["component"])
    return merged.select("node", coalesce("merged", "component").alias("component"))


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return (`node`, `root`) for the connected components each task finds in its own edges."""
    edges_per_chunk = EDGES_PER_CHUNK

    def find_roots(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoints] = np.concatenate([chunk["a_draw"], chunk["b_draw"]])
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        return pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order[parent]]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield find_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_roots(pd.concat(buffer))

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    hot_keys = find_hot_keys(symmetric_edges, ["a"])
    partitioned = symmetric_edges.repartition(
        "a", *([hot_keys.salt(["b"])] if hot_keys else [])
    )
    # Coalesce small partitions: the more of the graph a task sees, the more it can contract.
    partitioned = partitioned.coalesce(8 * edges.count() // edges_per_chunk + 1)
    hash_cols = {f"{endpoint}_draw": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    schema = symmetric_edges.toDF("node", "root").schema
    # Roots depend on chunk boundaries, so a retried task must see rows in exactly the same order.
    sorted_edges = partitioned.sortWithinPartitions("a", "b")
    return sorted_edges.withColumns(hash_cols).mapInPandas(contract_partition, schema)
