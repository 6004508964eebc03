"""Connected components and shortest paths on graphs of any size and diameter.

Road graphs have a large diameter, so advancing one hop per Spark job would take hundreds of jobs.
Edges are instead partitioned into size-bounded blocks that preserve locality. Each task solves its
block locally, and Spark iterations are only needed to propagate results between blocks. The edges
of a very high-degree node are split across many blocks.

Edges have the columns ``src`` and ``dst``, which must have the same type.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from jamcast.kernels.graph import block_components, block_distances
from jamcast.operators.skew import find_hot_keys, salted_join
from jamcast.session import (
    materialize,
    run_concurrently,
    estimate_task_count,
    write_scratch,
)

EDGES_PER_BLOCK = 1_000_000
PASSES_BEFORE_CONTRACTION = 6
MAX_SHORTCUTS_PER_NODE = 36


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to at least one other node.

    A component is identified by one of its nodes. Each pass ranks the nodes by a reseeded hash
    and merges every node into the lowest-ranked node it is connected to in any block. This removes
    a constant fraction of the nodes on average, so the number of passes is logarithmic regardless
    of partitioning (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    ``near`` lists sort columns that co-locate nearby edges; with good locality, one or two passes
    are enough.
    """
    is_not_self_loop = col("src") != col("dst")
    edges = materialize(edges.filter(is_not_self_loop))
    node_type = edges.schema["src"].dataType.simpleString()
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        ranks = {
            f"{endpoint}_rank": xxhash64(endpoint, lit(len(mappings)))
            for endpoint in ("src", "dst")
        }
        block_roots = materialize(
            _partition_edges(edges, () if mappings else near)
            .withColumns(ranks)
            .groupBy("block")
            .applyInArrow(
                block_components,
                f"node {node_type}, root {node_type}, root_rank bigint",
            )
        )
        min_rank_root = F.min(struct("root_rank", "root"))["root"]
        mapping = materialize(
            block_roots.groupBy("node").agg(min_rank_root.alias("component"))
        )
        mappings.append(mapping)
        edges = write_scratch(
            salted_join(block_roots, mapping.toDF("root", "dst"), "root", ["node"])
            .join(mapping.toDF("node", "src"), "node")
            .filter(is_not_self_loop)
            .select("src", "dst")
            .distinct()
        )

    if not mappings:
        return edges.select(col("src").alias("node"), col("dst").alias("component"))
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = salted_join(
            mapping, final_mapping, "component", ["node"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, near: Sequence[str] = ()
) -> DataFrame:
    """Return ``node``, ``hops`` and the ``nearest`` source for every node that can reach a source.

    Edges are directed from ``src`` to ``dst``, and ties are broken by the smallest source ID.
    ``sources`` has the column ``node``. Each pass propagates improved paths within each block.

    If paths cross many block boundaries, the graph is also contracted between passes: a fraction
    of the nodes is replaced by shortcut edges, so the number of passes is logarithmic in the length
    of a chain. The block size stays constant. Paths for the contracted nodes are recovered from
    their neighbours at the end.
    """
    known = write_scratch(
        sources.select("node", lit(0).alias("hops"), col("node").alias("nearest"))
    )
    sources = known.select("node")
    edges = edges.filter(col("src") != col("dst")).join(
        sources.toDF("src"), "src", "left_anti"
    )
    edges = write_scratch(edges.select(*near, "src", "dst", lit(1).alias("length")))
    n_edges = edges.count()
    block_size = min(
        max(math.ceil(n_edges / estimate_task_count(edges)), 1), EDGES_PER_BLOCK
    )
    blocks, hubs = _materialize_blocks_and_hubs(
        edges, near, math.ceil(n_edges / block_size)
    )
    contraction_history: list[DataFrame] = []
    for n_passes in itertools.count():
        frontier = write_scratch(_better_offers(blocks, known, hubs))
        if frontier.isEmpty():
            break
        new_paths = (
            blocks.join(frontier.select("block").distinct(), "block", "left_semi")
            .unionByName(frontier, allowMissingColumns=True)
            .groupBy("block")
            .applyInArrow(block_distances, known.schema)
        )
        known = write_scratch(_select_shortest_paths(known.unionByName(new_paths)))
        if n_passes >= PASSES_BEFORE_CONTRACTION:
            edges, out_edges = _contract_graph(edges, sources, near, hubs, n_passes)
            contraction_history.append(out_edges)
            blocks, hubs = _materialize_blocks_and_hubs(
                edges, near, math.ceil(edges.count() / block_size)
            )

    for out_edges in reversed(contraction_history):
        candidates = _extend_paths(out_edges, known, hubs).select(
            col("src").alias("node"), "hops", "nearest"
        )
        known = write_scratch(_select_shortest_paths(known.unionByName(candidates)))
    return known


def _materialize_blocks_and_hubs(
    edges: DataFrame, near: Sequence[str], n_blocks: int
) -> list[DataFrame]:
    return run_concurrently(
        edges.sparkSession,
        lambda: write_scratch(_partition_edges(edges, near, max(n_blocks, 1))),
        lambda: write_scratch(find_hot_keys(edges, "dst")),
    )


def _extend_paths(edges: DataFrame, known: DataFrame, hubs: DataFrame) -> DataFrame:
    """Join each edge to the known path from its ``dst`` and add the edge length to ``hops``."""
    paths = known.withColumnRenamed("node", "dst")
    candidates = salted_join(edges, paths, "dst", ["src"], hot=hubs)
    return candidates.withColumn("hops", col("hops") + col("length"))


def _better_offers(edges: DataFrame, known: DataFrame, hubs: DataFrame) -> DataFrame:
    path = struct("hops", "nearest")
    current_paths = known.select(col("node").alias("src"), path.alias("own"))
    candidates = _extend_paths(edges, known, hubs).join(current_paths, "src", "left")
    return candidates.filter(col("own").isNull() | (path < col("own"))).drop("own")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest_path = F.min(struct("hops", "nearest")).alias("best")
    return paths.groupBy("node").agg(shortest_path).select("node", "best.*")


def _contract_graph(
    edges: DataFrame,
    sources: DataFrame,
    near: Sequence[str],
    hubs: DataFrame,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a distance-preserving contraction of the graph and the removed nodes' outgoing edges.

    A node is removed if it needs few shortcuts and fewer than its neighbours, so the removed nodes
    form an independent set.
    """
    endpoints = edges.select(posexplode(array("src", "dst")).alias("is_in", "node"))
    n_shortcuts = F.sum("is_in") * F.sum(1 - col("is_in"))
    ranks = write_scratch(
        endpoints.groupBy("node")
        .agg(
            struct(n_shortcuts.alias("n"), xxhash64("node", lit(seed)), "node").alias(
                "rank"
            )
        )
        .filter(col("rank.n") <= MAX_SHORTCUTS_PER_NODE)
        .join(sources, "node", "left_anti")
    )
    excluded_nodes = (
        salted_join(edges, ranks.toDF("dst", "dst_rank"), "dst", ["src"], hot=hubs)
        .join(ranks.toDF("src", "src_rank"), "src")
        .select(greatest("src_rank", "dst_rank")["node"].alias("node"))
    )
    removed_nodes = ranks.join(excluded_nodes, "node", "left_anti").select(
        "node", lit(True)
    )
    flagged_edges = write_scratch(
        salted_join(
            edges, removed_nodes.toDF("dst", "enters"), "dst", ["src"], "left", hubs
        ).join(removed_nodes.toDF("src", "leaves"), "src", "left")
    )
    out_edges = flagged_edges.filter("leaves").select(*edges.columns)
    next_hops = out_edges.selectExpr("src AS via", "dst", "length AS rest")
    in_edges = flagged_edges.filter("enters").withColumnRenamed("dst", "via")
    shortcuts = in_edges.join(next_hops, "via").withColumn(
        "length", col("length") + col("rest")
    )
    contracted = (
        flagged_edges.filter("enters IS NULL AND leaves IS NULL")
        .unionByName(
            shortcuts.filter(col("src") != col("dst")), allowMissingColumns=True
        )
        .groupBy(*near, "src", "dst")
        .agg(F.min("length").alias("length"))
    )
    return write_scratch(contracted), out_edges


def _partition_edges(
    edges: DataFrame, near: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Partition edges into numbered blocks. A total sort order keeps task retries deterministic."""
    sort_cols = [*near, "src", "dst"]
    block_id = call_function("div", monotonically_increasing_id(), lit(EDGES_PER_BLOCK))
    partitioned = edges.repartitionByRange(
        *([n_partitions, *sort_cols] if n_partitions else sort_cols)
    )
    return partitioned.sortWithinPartitions(*sort_cols).withColumn("block", block_id)
