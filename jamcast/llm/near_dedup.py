"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

Each set gets ``m`` *half keys* of three minhashes each, and every pair of half keys is the key of
one hash table. The ``m (m - 1) / 2`` tables therefore cost only ``3 m`` minhashes (Andoni and Indyk,
"Efficient algorithms for substring near neighbor problem", 2006). Sets that collide in a table are
candidates. They are verified without enumerating the pairs in any bucket:

1. Identical sets are deduplicated into one *node*.
2. Each candidate is compared with the most central node of its buckets, and takes that node as its
   *label* if they are similar. One comparison per node resolves most of a group of any size.
3. A node is pruned if it shares too few shingles with other labels to match any of them.
4. Remaining nodes that share a bucket across labels are compared exhaustively, in tiles of bounded
   size that return only a spanning forest. Bucket sizes and comparisons are never capped.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from jamcast.llm.frames import apply_in_slices, materialize, unique_column_name
from jamcast.llm.kernels.shingles import (
    HASHES_PER_HALF_KEY,
    link_tiles,
    shingle_sets,
    compute_minhash_sketch,
)
from jamcast.operators.graph import connected_components
from jamcast.operators.skew import salted_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MISS_PROBABILITY = 1e-6

NODES_PER_TILE = 1024
SHINGLES_PER_TILE = 500_000

_MIN_PERCENT = 50
_CENTRALITY_SHIFT = 53


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Each document is represented by the distinct shingles of its full ``text``, with A-Z lowercased
    and words split on ASCII whitespace. Documents are linked if their Jaccard similarity is at least
    ``percent``. The false negative rate is at most ``miss_probability`` at that threshold and far
    lower for more similar pairs. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true if it equals the row's own id.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id
    are also never linked, and are kept with a null component. Rows that share an id are evaluated
    independently by text. Other columns are ignored, and empty input returns no rows.
    """
    if (
        shingle_words < 1
        or not _MIN_PERCENT <= percent <= 100
        or not 0 < miss_probability < 1
    ):
        raise ValueError(
            "Use at least 1 word, 50 to 100 percent and a probability inside (0, 1)."
        )
    n_half_keys = min_half_keys(percent / 100, miss_probability)
    sketch_col = apply_in_slices(
        lambda texts: compute_minhash_sketch(texts, shingle_words, n_half_keys),
        "text",
        "n_shingles long, set_id binary, half_keys array<long>",
    )
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    sketches = materialize(
        texts.withColumn("sketch", sketch_col).select("doc_id", "text_hash", "sketch.*")
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "half_keys")).alias(
        "first"
    )
    distinct_sets = materialize(
        sketches.filter(can_link)
        .groupBy("set_id")
        .agg(first_doc)
        .select("set_id", "first.*")
    )

    candidates = _fetch_shingles(
        _with_centres(_find_colliding_nodes(distinct_sets)), texts, shingle_words
    )
    labelled = _label_by_centre(candidates, percent)
    unresolved = _find_candidate_buckets(
        _filter_linkable_nodes(labelled, percent), percent
    )
    edges = _build_label_edges(unresolved, labelled, percent)
    canonical_ids = (
        distinct_sets.select("set_id", col("doc_id").alias("component_id"))
        .union(_select_canonical_documents(labelled, connected_components(edges)))
        .groupBy("set_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    doc_sets = sketches.withColumn("set_id", when(can_link, col("set_id")))
    component = coalesce("component_id", "doc_id")
    return salted_join(
        doc_sets, canonical_ids, "set_id", ["doc_id", "text_hash"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the original rows kept by ``near_duplicate_groups``, deduplicated by id and text."""
    key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "number")
    canonical = near_duplicate_groups(docs, shingle_words, percent).filter("kept")
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(docs.drop("text")["*"]))
    )
    return (
        docs.withColumn(key_col, struct("doc_id", xxhash64("text").alias("text_hash")))
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .join(
            canonical.select(struct("doc_id", "text_hash").alias(key_col)).distinct(),
            key_col,
        )
        .drop(key_col, row_num_col)
    )


def min_half_keys(similarity: float, miss_probability: float) -> int:
    """Return the fewest half keys with P(under two match) <= ``miss_probability`` at ``similarity``."""
    p_match = similarity**HASHES_PER_HALF_KEY
    return next(
        m
        for m in itertools.count(2)
        if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
        <= miss_probability
    )


def _find_colliding_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share at least two half keys with other sets, keeping only those keys.

    Unshared half keys cannot be part of a collision. The high bits of the ``node`` id encode how
    frequent the set's half keys are, so the largest id in a bucket is its most central node.
    """
    half_keys = distinct_sets.select("set_id", explode("half_keys").alias("half_key"))
    shared_keys = half_keys.groupBy("half_key").count().filter(col("count") > 1)
    centrality = least(
        F.sum(ceil(log2("count"))), lit(2 ** (63 - _CENTRALITY_SHIFT) - 1)
    )
    node_id = shiftleft("centrality", _CENTRALITY_SHIFT) + monotonically_increasing_id()
    return materialize(
        salted_join(half_keys, shared_keys, "half_key", ["set_id"])
        .groupBy("set_id")
        .agg(
            sort_array(collect_list("half_key")).alias("half_keys"),
            centrality.alias("centrality"),
        )
        .filter(F.size("half_keys") > 1)
        .join(distinct_sets.drop("half_keys"), "set_id")
        .withColumn("node", node_id)
        .drop("centrality")
    )


def _explode_lsh_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per node and hash table, with ``bucket`` hashed from a pair of half keys."""
    exploded = nodes.select(
        *columns, "half_keys", posexplode("half_keys").alias("place", "first")
    )
    remaining_keys = F.slice("half_keys", col("place") + 2, F.size("half_keys"))
    key_pairs = exploded.select(
        *columns, "first", explode(remaining_keys).alias("second")
    )
    return key_pairs.select(*columns, xxhash64("first", "second").alias("bucket"))


def _with_centres(nodes: DataFrame) -> DataFrame:
    """Keep the nodes that share a bucket and add ``centre``, their most frequent bucket leader."""
    members = _explode_lsh_buckets(nodes, "node")
    leaders = members.groupBy("bucket").agg(
        F.max("node").alias("leader"), count("*").alias("n")
    )
    centres = (
        salted_join(members, leaders.filter(col("n") > 1), "bucket", ["node"])
        .groupBy("node")
        .agg((-mode(-col("leader"), deterministic=True)).alias("centre"))
    )
    return nodes.join(centres, "node")


def _fetch_shingles(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    shingles = apply_in_slices(
        lambda column: shingle_sets(column, shingle_words), "text", "array<long>"
    )
    join_keys = ["doc_id", "text_hash"]
    row_num = row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id"))
    deduplicated = texts.withColumn("number", row_num).filter(col("number") == 1)
    with_shingles = deduplicated.join(nodes, join_keys).withColumn("shingles", shingles)
    return materialize(with_shingles.drop("text", "text_hash", "number"))


def _label_by_centre(candidates: DataFrame, percent: int) -> DataFrame:
    """Add ``label``: the node's centre if the two are similar, otherwise the node itself."""
    centres = candidates.select(
        col("node").alias("centre"), col("shingles").alias("other")
    )
    n_common = F.size(array_intersect("shingles", "other"))
    is_linked = _meets_jaccard_threshold(
        percent, n_common, F.size("shingles"), F.size("other")
    )
    label = when(is_linked, col("centre")).otherwise(col("node"))
    joined = salted_join(candidates, centres, "centre", ["node"])
    return materialize(joined.withColumn("label", label).drop("centre", "other"))


def _filter_linkable_nodes(labelled: DataFrame, percent: int) -> DataFrame:
    """Keep nodes whose maximum overlap with other labels, ``n_shared``, could meet the threshold."""
    # A label's shingle overlap with other labels is an upper bound for each of its nodes.
    label_shingles = labelled.select(
        "label", explode("shingles").alias("shingle")
    ).distinct()
    totals = label_shingles.groupBy("label").agg(count("shingle").alias("n"))
    unshared_deltas = (
        label_shingles.groupBy("shingle")
        .agg(count("*").alias("n_labels"), F.min("label").alias("label"))
        .filter(col("n_labels") == 1)
        .select("label", lit(-1))
    )
    shared_counts = (
        totals.union(unshared_deltas).groupBy("label").agg(F.sum("n").alias("n_shared"))
    )
    nodes = labelled.select("node", "label", "n_shingles", "half_keys")
    return materialize(
        salted_join(nodes, shared_counts, "label", ["node"])
        .withColumn("n_shared", least("n_shared", "n_shingles"))
        .filter(
            _meets_jaccard_threshold(
                percent, col("n_shared"), col("n_shingles"), col("n_shared")
            )
        )
    )


def _find_candidate_buckets(nodes: DataFrame, percent: int) -> DataFrame:
    """Return the nodes that could still link to another label, with their candidate ``buckets``.

    ``top_label`` is the most central label in the largest of those buckets.
    """
    members = _explode_lsh_buckets(nodes, "node", "label", "n_shingles", "n_shared")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("label").alias("bottom_label"),
        F.max("label").alias("top_label"),
        F.min("n_shingles").alias("smallest"),
        count("*").alias("n_members"),
    )
    min_match_size = greatest("smallest", "n_shared")
    top_label = F.max(struct("n_members", "top_label"))["top_label"]
    return materialize(
        salted_join(
            members, bucket_stats.filter("bottom_label < top_label"), "bucket", ["node"]
        )
        .filter(
            _meets_jaccard_threshold(
                percent, col("n_shared"), col("n_shingles"), min_match_size
            )
        )
        .groupBy("node", "label", "n_shingles")
        .agg(collect_list("bucket").alias("buckets"), top_label.alias("top_label"))
    )


def _build_label_edges(
    members: DataFrame, labelled: DataFrame, percent: int
) -> DataFrame:
    """Build (``src``, ``dst``) edges connecting all labels with similar nodes in a shared bucket.

    Nodes are grouped into blocks (the ``crowd`` column) by top label, so a large bucket contains
    few blocks. Nodes that have the top label itself need no comparison with each other, so they
    form a separate block with a negative id.
    """
    top_label = col("top_label")
    members = members.withColumn(
        "crowd", when(col("label") == top_label, -1 - top_label).otherwise(top_label)
    )
    load = greatest(
        count("*") / NODES_PER_TILE, F.sum("n_shingles") / SHINGLES_PER_TILE
    )
    tile_counts = members.groupBy("crowd").agg(
        least(ceil(load), count("*")).alias("n_tiles")
    )
    members = materialize(salted_join(members, tile_counts, "crowd", ["node"]))

    bucket_blocks = members.select(
        explode("buckets").alias("bucket"), "crowd", "n_tiles"
    ).distinct()
    is_same_block = col("crowd") == col("other_crowd")
    tile_pairs = (
        bucket_blocks.join(
            bucket_blocks.toDF("bucket", "other_crowd", "n_other_tiles"), "bucket"
        )
        .filter(
            (col("crowd") < col("other_crowd")) | (is_same_block & (col("crowd") >= 0))
        )
        .drop("bucket")
        .distinct()
        .withColumn("number", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumn("other_number", explode(sequence(lit(0), col("n_other_tiles") - 1)))
        .filter(~is_same_block | (col("number") <= col("other_number")))
        .select(
            array(_tile("crowd", "number"), _tile("other_crowd", "other_number")).alias(
                "pair"
            )
        )
        .select("pair", posexplode(array_distinct("pair")).alias("side", "tile"))
    )
    node_tiles = members.select(
        "node", _tile("crowd", pmod(xxhash64("node"), "n_tiles")).alias("tile")
    )
    return materialize(
        labelled.join(node_tiles, "node")
        .join(tile_pairs, "tile")
        .select("pair", (col("side") == 1).alias("is_second"), "label", "shingles")
        .groupBy("pair")
        .applyInArrow(lambda pair: link_tiles(pair, percent), "src long, dst long")
    )


def _select_canonical_documents(
    labelled: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each labelled node's ``set_id`` to the smallest document id in its component."""
    nodes = labelled.select("set_id", "doc_id", "label")
    nodes = materialize(
        salted_join(
            nodes, components.toDF("label", "component"), "label", ["set_id"], "left"
        ).select("set_id", "doc_id", coalesce("component", "label").alias("component"))
    )
    canonical_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(nodes, canonical_ids, "component", ["set_id"]).select(
        "set_id", "component_id"
    )


def _meets_jaccard_threshold(
    percent: int, n_common: Column, size: Column, other_size: Column
) -> Column:
    """Check whether Jaccard similarity is at least ``percent``, using integer arithmetic."""
    return (100 + percent) * n_common.cast("long") >= percent * (
        size.cast("long") + other_size
    )


def _tile(block_col: str, tile_index: Column | str) -> Column:
    return struct(block_col, tile_index).cast("struct<crowd: long, number: long>")
