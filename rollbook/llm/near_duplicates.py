"""Group near-duplicate documents using bottom-k sketches.

1. Sketch each text as its k smallest shingle hashes. Texts with identical sets become one node.
2. Apply prefix filtering. A similar pair must share many sketch values, so it shares at least one
   of each node's rarest values. Indexing only those keeps widely quoted passages out of the
   posting lists.
3. Compare each node with its hub, the most representative node in its longest posting list, and
   with a block of other nodes assigned to that hub. This connects a cluster of near duplicates of
   any size in linear time.
4. Compare all other pairs that share a posting list, unless both are connected to the same hub.
   In large comparison groups, first prune nodes with too many unique shingles to match anything.
   This avoids all-pairs comparison of texts that mostly consist of the same boilerplate.

Comparisons run in tiles of bounded size, never as one row per pair. Pairs are filtered by their
union sketch first, and only texts that pass are shuffled for exact verification. Joins on
potentially skewed keys are planned so that adaptive query execution can split their partitions.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.totals import min_of
from rollbook.llm.bottom_k import (
    SimilarityConfig,
    count_private_shingles,
    deal_shingles,
    estimate_tiles,
    sketch_texts,
    verify_tiles,
)
from rollbook.llm.expressions import whole_text
from rollbook.llm.tasks import map_slices_to_columns, map_partition_rows
from rollbook.operators.components import connected_components
from rollbook.operators.skew import (
    broadcast_if_small,
    measure_table_size,
    with_key_totals,
)
from rollbook.sources.scratch import materialize, store

DEFAULT_SIMILARITY = SimilarityConfig()
TEXTS_PER_BLOCK = 1024
# A text with more shingles than this counts as multiple texts when sizing blocks.
SHINGLES_PER_TEXT = 512
SHINGLES_PER_BUCKET = 2**20


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    text_col: str = "text",
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if it equals the row's id.
    Rows with no words or a null id are never matched and are always kept. Rows with duplicate ids
    are each evaluated on their own text. ``block_texts`` controls the tile size and does not
    affect the result. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, similarity, text_col, block_texts).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, preserving the input schema.

    If several kept rows share an id, the one whose text sorts first is retained, with ties broken
    by the other columns. Only rows with duplicate ids are shuffled for this step.
    """
    assignments = materialize(
        _assign_components(docs, similarity, text_col, TEXTS_PER_BLOCK).dropna()
    )
    drop_keys = (
        assignments.filter("NOT kept").select("doc_id", "text_hash").toDF("id", "hash")
    )
    drop_keys = broadcast_if_small(drop_keys, measure_table_size(drop_keys))
    same_text = F.xxhash64(whole_text(text_col)) == drop_keys.hash
    deduped_df = docs.join(drop_keys, (docs.doc_id == drop_keys.id) & same_text, "anti")
    duplicate_ids = (
        assignments.filter("kept")
        .groupBy(F.col("doc_id").alias("id"))
        .count()
        .filter("count > 1")
    )
    size = measure_table_size(duplicate_ids)
    if not size.rows:
        return deduped_df
    duplicate_ids = broadcast_if_small(duplicate_ids, size)
    unique_df, duplicate_df = (
        deduped_df.join(duplicate_ids, deduped_df.doc_id == duplicate_ids.id, how)
        for how in ("anti", "semi")
    )
    rank_col = "_" * (1 + max(map(len, docs.columns)))
    duplicate_df = duplicate_df.withColumn(
        rank_col, F.xxhash64(F.struct("*").cast("string"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(text_col, rank_col)
    )
    return unique_df.union(
        duplicate_df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, text_col: str, block: int
) -> DataFrame:
    texts = docs.select("doc_id", whole_text(text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    schema = "n_shingles long, digest binary, sketch array<long>"
    sketch_fn = partial(sketch_texts, similarity)
    sketches = store(
        map_slices_to_columns(texts, texts.text, schema, lambda: sketch_fn).drop(
            "text"
        ),
        "rows",
    )

    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representative = F.min_by(
        F.struct("doc_id", "text_hash", "n_shingles", "sketch"), "doc_id"
    )
    nodes = (
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(representative.alias("first"))
    )
    nodes = nodes.select(
        F.monotonically_increasing_id().alias("node"), "digest", "first.*"
    )
    nodes = store(nodes, "nodes")

    members = _find_candidate_nodes(_build_prefix_index(nodes, similarity))
    members = materialize(members.join(nodes.drop("digest"), "node"))
    texts = _store_candidate_texts(members, texts)
    find_edges = partial(_find_similar_edges, members, texts, similarity, block)
    hub_edges = find_edges(_hub_comparison_groups(members), mingle=True)
    remaining_groups = _prune_large_groups(
        _remaining_comparison_groups(members, hub_edges), texts, similarity, block
    )
    edges = hub_edges.union(find_edges(remaining_groups))

    component_id = F.when(is_matchable, F.col("smallest_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(_min_id_per_component(nodes, edges), "digest", "left")
        .select("doc_id", "text_hash", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _join_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join rows to their per-key aggregates on a potentially skewed key.

    Adaptive query execution splits a skewed join only if both sides are shuffled for it. The
    redundant second join key prevents Spark from reusing the partitioning of ``totals``.
    """
    rows, totals = (df.withColumn("key_hash", F.hash(key)) for df in (rows, totals))
    return rows.join(totals.hint("merge"), [key, "key_hash"]).drop("key_hash")


def _build_prefix_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted index as ``(value, node, typicality)`` postings.

    A node that needs an overlap of n values omits its n - 1 most frequent values, as well as any
    that no other node has.
    """
    threshold_overlap = F.ceil(F.size("sketch") * similarity.percent / 100).cast("int")
    min_overlap = F.least(threshold_overlap, F.lit(similarity.least_shared)).alias(
        "needed"
    )
    sketch_values = nodes.select("node", min_overlap, "sketch").selectExpr(
        "node", "needed", "explode(sketch) AS value"
    )
    value_counts = sketch_values.groupBy("value").count().filter("count > 1")
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value"))).value
    return (
        _join_totals(sketch_values, value_counts, "value")
        .groupBy("node", "needed")
        .agg(values_by_frequency.alias("shared"), F.sum("count").alias("typicality"))
        .filter("size(shared) >= needed")
        .selectExpr(
            "explode(slice(shared, 1, size(shared) - needed + 1)) AS value", "*"
        )
        .drop("shared", "needed")
    )


def _find_candidate_nodes(postings: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a posting list, with its ``hub`` and shared ``lists``."""
    postings = materialize(postings)
    representative = F.max(F.struct("typicality", "node")).alias("top")
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), representative
    )
    hub = F.max(F.struct("length", "top")).top.node
    return (
        _join_totals(postings, list_stats.filter("length > 1"), "value")
        .groupBy("node")
        .agg(hub.alias("hub"), F.collect_list("value").alias("lists"))
    )


def _store_candidate_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Store one text per candidate node, shuffling to deduplicate only if input rows repeat."""
    keys = members.select("node", "doc_id", "text_hash")
    size = measure_table_size(keys)
    candidate_texts = texts.join(
        broadcast_if_small(keys, size), ["doc_id", "text_hash"]
    )
    candidate_texts = store(candidate_texts.select("node", "text"), "texts")
    return (
        candidate_texts
        if candidate_texts.count() == size.rows
        else store(candidate_texts.distinct(), "texts")
    )


def _hub_comparison_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per hub, with the hub on the left and its nodes on the right.

    The ``meeting`` column holds the group id.
    """
    non_hub_nodes = members.filter("node != hub")
    sides_expr = "stack(2, false, hub, 1L, true, node, n_shingles) AS (on_right, node, n_shingles)"
    return non_hub_nodes.selectExpr(
        "string(hub) AS meeting", "false AS is_inner", sides_expr
    ).distinct()


def _remaining_comparison_groups(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Build a comparison group for each pair of clusters that share a posting list.

    A group contains only the nodes in those shared lists. Each hub's nodes are split into two
    clusters, identified by ``party``: those connected to the hub, and the rest. The rest get a
    negative id and must also be compared with each other.
    """
    linked_nodes = hub_edges.selectExpr("a AS hub", "b AS node", "true AS linked")
    cluster_expr = "if(linked OR node = hub, hub, ~hub) AS party"
    flagged_nodes = members.join(linked_nodes, ["hub", "node"], "left")
    postings = flagged_nodes.selectExpr(
        "node", "n_shingles", cluster_expr, "explode(lists) AS value"
    )
    clusters_by_value = postings.selectExpr("value", "party AS other").distinct()
    group_id_expr = (
        "concat_ws(':', least(party, other), greatest(party, other)) AS meeting"
    )
    return (
        postings.join(clusters_by_value.hint("merge"), "value")
        .filter("party != other OR party < 0")
        .selectExpr(
            group_id_expr,
            "party = other AS is_inner",
            "party > other AS on_right",
            "node",
            "n_shingles",
        )
        .distinct()
    )


def _prune_large_groups(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Drop nodes from large comparison groups if they provably have no match in the group.

    Shingles unique to one node add to the union of any pair containing it, but never to the
    intersection, which gives an upper bound on its Jaccard similarity.
    """
    sized_groups = materialize(
        _join_totals(seats, seats.groupBy("meeting").count(), "meeting")
    )
    large_groups = sized_groups.filter(sized_groups["count"] > block)
    small_groups = sized_groups.filter(sized_groups["count"] <= block)
    (total_shingles,) = large_groups.agg(F.sum("n_shingles")).first()
    if not total_shingles:
        return small_groups
    bucket_fn = partial(
        deal_shingles, similarity, math.ceil(total_shingles / SHINGLES_PER_BUCKET)
    )
    bucketed_shingles = map_partition_rows(
        texts.join(large_groups, "node", "semi"),
        "bucket long, node long, hashes binary",
        bucket_fn,
    )
    bucketed_shingles = bucketed_shingles.repartition("bucket").sortWithinPartitions(
        "bucket"
    )
    partial_counts = map_partition_rows(
        bucketed_shingles, "node long, private long", count_private_shingles
    )
    unique_counts = partial_counts.groupBy("node").agg(
        F.sum("private").alias("private")
    )
    large_groups = materialize(large_groups.join(unique_counts, "node"))
    min_unique_counts = large_groups.groupBy("meeting").agg(
        F.min("private").alias("fewest")
    )
    can_match = (
        f"100 * (n_shingles - private) >= {similarity.percent} * (n_shingles + fewest)"
    )
    pruned_groups = _join_totals(large_groups, min_unique_counts, "meeting").filter(
        can_match
    )
    return small_groups.unionByName(pruned_groups.select(small_groups.columns))


def _find_similar_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block: int,
    seats: DataFrame,
    mingle: bool = False,
) -> DataFrame:
    """Return the edges ``(a, b)`` that connect similar nodes within each comparison group."""
    sort_cols = ["tile", "on_right", "node"]
    tiles = _tiles(seats, block).join(members.select("node", "sketch"), "node")
    candidates = map_partition_rows(
        tiles.select(*sort_cols, "sketch")
        .repartition("tile")
        .sortWithinPartitions(sort_cols),
        "tile string, seat int, node long, partners binary",
        partial(estimate_tiles, similarity, mingle=mingle),
    )
    tiles = candidates.join(texts, "node").select(*candidates.columns, "text")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "seat")
    return materialize(
        map_partition_rows(tiles, "a long, b long", partial(verify_tiles, similarity))
    )


def _tiles(seats: DataFrame, block: int) -> DataFrame:
    """Split both sides of each group into blocks and replicate each node to its block's tiles.

    A self-join group (``is_inner``) has only one side, whose blocks are paired with each other
    and with themselves.
    """

    def count_blocks(on_side: Column) -> Column:
        weight = F.least(F.ceil(F.col("n_shingles") / SHINGLES_PER_TEXT), F.lit(block))
        return F.ceil(F.sum(F.when(on_side, weight).otherwise(0)) / block)

    group_sizes = seats.groupBy("meeting").agg(
        count_blocks(~seats.on_right).alias("lefts"),
        count_blocks(seats.on_right).alias("rights"),
        F.count("*").alias("nodes"),
    )
    return (
        _join_totals(seats, group_sizes.filter("nodes > 1 AND lefts > 0"), "meeting")
        .filter("is_inner OR rights > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), if(on_right, rights, lefts)) AS own",
            "explode(sequence(0, if(on_right OR is_inner, lefts, rights) - 1)) AS other",
        )
        .withColumn("on_right", F.expr("if(is_inner, own > other, on_right)"))
        .selectExpr(
            "concat_ws('/', meeting, if(on_right, other, own), if(on_right, own, other)) AS tile",
            "on_right",
            "node",
        )
    )


def _min_id_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``digest`` with the ``smallest_id`` in its connected component."""
    labels = connected_components(edges.selectExpr("string(a) AS a", "string(b) AS b"))
    labelled_nodes = nodes.select("node", "digest", "doc_id").join(
        labels.selectExpr("bigint(node) AS node", "bigint(component) AS component"),
        "node",
        "left",
    )
    labelled_nodes = labelled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = with_key_totals(
        labelled_nodes, ["component"], {"smallest_id": min_of("doc_id")}, "node"
    )
    return min_ids.select("digest", "smallest_id")
