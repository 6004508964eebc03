"""Task-local graph algorithms that run on a single block of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.kernels.arrays import flatten_to_numpy


def block_components(edges: pa.Table) -> pa.Table:
    """Label each node with the lowest-ranked node of its connected component within the block."""
    nodes, src, dst = _encode_nodes(edges)
    ranks = np.empty(len(nodes), np.int64)
    ranks[src], ranks[dst] = flatten_to_numpy(edges["src_rank"]), flatten_to_numpy(
        edges["dst_rank"]
    )
    rank_order = np.argsort(ranks)
    local_rank = np.argsort(rank_order)
    src = local_rank[src]
    dst = local_rank[dst]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        crosses_components = parent[src] != parent[dst]
        src = parent[src[crosses_components]]
        dst = parent[dst[crosses_components]]
    roots = rank_order[parent[local_rank]]
    return pa.table(
        {"node": nodes, "root": nodes.take(roots), "root_rank": ranks[roots]}
    )


def block_distances(edges: pa.Table) -> pa.Table:
    """Compute multi-source shortest paths within a block, traversing edges in reverse.

    The search is seeded from the ``src`` nodes that have ``hops`` and ``nearest`` set. Each path is
    encoded as one integer that sorts by hops and then by source. Each iteration relaxes the
    incoming edges of all nodes whose cost just improved.
    """
    nodes, src, dst = _encode_nodes(edges)
    seeds = edges.filter(edges["hops"].is_valid())
    sources = pc.unique(seeds["nearest"]).sort()
    dst_order = np.argsort(dst)
    offsets = np.searchsorted(dst[dst_order], np.arange(len(nodes) + 1))
    edge_costs = flatten_to_numpy(edges["length"]) * np.int64(len(sources))

    infinity = np.iinfo(np.int64).max
    best_costs = np.full(len(nodes), infinity)
    candidates = src[flatten_to_numpy(edges["hops"].is_valid())]
    new_costs = flatten_to_numpy(seeds["hops"]) * np.int64(len(sources))
    new_costs += flatten_to_numpy(pc.index_in(seeds["nearest"], sources))
    while len(frontier := np.unique(candidates[new_costs < best_costs[candidates]])):
        np.minimum.at(best_costs, candidates, new_costs)
        counts = offsets[frontier + 1] - offsets[frontier]
        indices = np.arange(counts.sum()) + np.repeat(
            offsets[frontier + 1] - counts.cumsum(), counts
        )
        in_edges = dst_order[indices]
        candidates = src[in_edges]
        new_costs = best_costs[dst[in_edges]] + edge_costs[in_edges]
    reached = np.flatnonzero(best_costs < infinity)
    hops, source_index = np.divmod(best_costs[reached], len(sources))
    return pa.table(
        {
            "node": nodes.take(reached),
            "hops": hops.astype(np.int32),
            "nearest": sources.take(source_index),
        }
    )


def _encode_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    src, dst = np.split(flatten_to_numpy(endpoints.indices), 2)
    return endpoints.dictionary, src, dst
