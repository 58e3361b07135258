"""Group near-duplicate documents using MinHash LSH with tensored banding.

1. Documents with equal shingle sets collapse into one node, so exact duplicates add no further cost.
2. Every pair of a node's half keys forms an LSH key; nodes with the same key share a bucket.
3. The members of a bucket are compared with its most central member, using their full shingle sets.
   This connects a group of any size with a few comparisons per member.
4. Where a bucket still contains several groups, an exact prefix filter finds every candidate pair
   that could connect two of them, and those pairs are verified too. As a result, no bucket is
   capped and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorloom.llm.corpus import (
    ROW_KEY,
    pack_row_struct,
    select_with_row_key,
    unpack_row_struct,
)
from sensorloom.llm.minhash import SKETCH_SCHEMA, MinHashSimilarity
from sensorloom.llm.workers import make_text_udf
from sensorloom.operators.components import connected_components
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.runtime.scratch import staged, materialize_to_parquet

Stage = Callable[[DataFrame], DataFrame]

# Maximum number of bucket centres a node is first compared with; the prefix filter covers the rest.
FIRST_COMPARISONS = 3
# Approximate rows per salt bucket (lane) when joining the nodes that share a passage.
LANE_ROWS = 500

_CHUNK_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``component_id``, ``kept`` and ``leads`` for each row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` is true if that
    is the row's own id. ``leads`` marks the single row key retained per group, which matters when
    ids are null or tied: null ids sort last, and the text hash breaks ties. A group with only null
    ids has a null ``component_id``. Texts without words never match, not even their own
    duplicates. Other input columns are ignored.
    """
    sketch_udf = make_text_udf(
        docs.sparkSession, similarity.sketches, SKETCH_SCHEMA, _CHUNK_BYTES
    )
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        rows = stage(
            select_with_row_key(docs, sketch_udf("text").alias("sketch")).select(
                *ROW_KEY, "sketch.*"
            )
        )
        nodes = stage(_distinct_shingle_sets(rows))
        groups = _link_nodes(docs, nodes, similarity, stage)
        return materialize_to_parquet(_label_rows(rows, nodes, groups))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep exactly one unchanged row per group, plus every row whose text has no words."""
    nonempty = near_duplicate_groups(docs, similarity).where(col("n_shingles") > 0)
    key_counts = nonempty.groupBy(*ROW_KEY, "leads").count()
    duplicate_keys = key_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    flagged = lookup_join(
        pack_row_struct(docs), duplicate_keys, ROW_KEY, null_safe=True
    )
    deduped_leaders = flagged.where("leads").dropDuplicates(list(ROW_KEY))
    return unpack_row_struct(
        flagged.where(col("leads").isNull()).unionByName(deduped_leaders)
    )


def _min_row_key() -> Column:
    """Return an aggregate for the lowest row key of a group, with null ids last."""
    return F.min(struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY))


def _distinct_shingle_sets(rows: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, keeping its lowest row key."""
    by_digest = rows.where(col("n_shingles") > 0).groupBy("digest", "n_shingles")
    return by_digest.agg(
        _min_row_key().alias("first"),
        first("halves").alias("halves"),
        count("*").alias("copies"),
    ).select(
        monotonically_increasing_id().alias("node"),
        *(f"first.{name}" for name in ROW_KEY),
        "digest",
        "n_shingles",
        "halves",
        "copies",
    )


def _link_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashSimilarity, stage: Stage
) -> DataFrame:
    """Return the ``group`` of every ``node`` that shares a bucket with another node."""
    members = stage(_bucket_members(nodes, stage))
    sets = stage(
        _shingle_sets(docs, nodes.join(members, "node", "left_semi"), similarity)
    )

    singletons = sets.select("node", col("node").alias("group"))
    groups = stage(
        _merge_groups(
            singletons,
            _verify_pairs(_initial_candidate_pairs(members), sets, similarity),
        )
    )

    labeled = members.join(broadcast_if_small(groups), "node")
    mixed_buckets = (
        labeled.groupBy("key")
        .agg(_has_multiple_values("group").alias("mixed"))
        .where("mixed")
    )
    unresolved = (
        lookup_join(labeled, mixed_buckets, ["key"], "left_semi")
        .select("node", "group")
        .distinct()
    )
    prefixes = stage(
        _build_prefix_index(
            lookup_join(sets, unresolved, ["node"], "inner"), similarity
        )
    )
    cross_group_edges = _verify_pairs(
        _cross_group_candidate_pairs(prefixes, similarity), sets, similarity
    )
    return stage(
        _merge_groups(
            groups,
            cross_group_edges.select("group", "other_group").toDF("node", "other"),
        )
    )


def _bucket_members(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return ``key``, ``node`` and the bucket's ``centre`` for all buckets with at least two nodes.

    A half key unique to one node cannot be part of a shared key, so it is dropped before the half
    keys are paired. The centre is the node whose shared half keys have the highest total frequency.
    """
    halves = nodes.select("node", explode("halves").alias("half"))
    shared_halves = halves.groupBy("half").count().where(col("count") > 1)
    by_node = lookup_join(halves, shared_halves, ["half"], "inner").groupBy("node")
    pairable = stage(
        by_node.agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("popularity"),
        ).where(array_size("halves") > 1)
    )
    first_halves = pairable.select("*", posexplode("halves").alias("place", "first"))
    remaining_halves = F.slice("halves", col("place") + 2, array_size("halves"))
    keys = first_halves.withColumn("second", explode(remaining_halves)).select(
        xxhash64("first", "second").alias("key"), "node", "popularity"
    )
    centre = F.max(struct("popularity", "node"))["node"]
    buckets = keys.groupBy("key").agg(centre.alias("centre"), count("*").alias("size"))
    centres = buckets.where(col("size") > 1).drop("size")
    return lookup_join(keys.drop("popularity"), centres, ["key"], "inner")


def _shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Recompute the full shingle sets of the given nodes from their texts."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        return sets.with_values(sets.values.view(np.int64)).to_lists()

    shingles_udf = make_text_udf(
        docs.sparkSession, compute_shingles, "array<bigint>", _CHUNK_BYTES
    )
    node_keys = nodes.select(*ROW_KEY, "node")
    texts = lookup_join(
        select_with_row_key(docs, "text"), node_keys, ROW_KEY, "inner", null_safe=True
    )
    return (
        texts.select("node", "text")
        .distinct()
        .select("node", shingles_udf("text").alias("set"))
    )


def _initial_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the centres it shares the most buckets with."""
    non_centres = members.where(col("node") != col("centre"))
    pair_counts = non_centres.groupBy("node", col("centre").alias("other")).count()
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "other"))
    ranked = pair_counts.withColumn("rank", rank)
    return ranked.where(col("rank") <= FIRST_COMPARISONS).select("node", "other")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    joined = pairs.join(sets, "node").join(sets.toDF("other", "other_set"), "other")
    overlap = array_size(array_intersect("set", "other_set"))
    summed_sizes = array_size("set") + array_size("other_set")
    return joined.where(
        _meets_jaccard_threshold(overlap, summed_sizes, similarity)
    ).select(*pairs.columns)


def _meets_jaccard_threshold(
    overlap: Column, summed_sizes: Column, similarity: MinHashSimilarity
) -> Column:
    intersection_size = overlap.cast("bigint")
    return 100 * intersection_size >= similarity.percent * (
        summed_sizes - intersection_size
    )


def _build_prefix_index(sets: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Index the passages through which each node could still match a node in another group.

    Shingles that occur in exactly the same nodes collapse into one weighted ``passage``, and those
    confined to a single group are ignored. Given the rarest passage two nodes share, ``rest`` is an
    upper bound on their overlap: the shingles in that passage and in all more frequent ones.
    """
    shingles = sets.select(
        "node",
        "group",
        array_size("set").alias("size"),
        explode("set").alias("shingle"),
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        bit_xor(xxhash64("node")).alias("passage"),
        count("*").alias("holders"),
        _has_multiple_values("group").alias("crosses"),
    )
    passages = shingle_stats.where("crosses").groupBy("passage", "holders")
    weights = passages.agg(
        F.min("shingle").alias("shingle"), count("*").alias("weight")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "passage")
    node_passages = lookup_join(shingles, weights, ["shingle"], "inner").select(
        "passage",
        "node",
        "group",
        "size",
        F.sum("weight").over(frequency_window).alias("rest"),
    )
    return node_passages.where(
        100 * col("rest") >= similarity.percent * col("size").cast("bigint")
    )


def _cross_group_candidate_pairs(
    prefixes: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return cross-group node pairs whose rarest shared passage allows enough overlap to match.

    The probe side excludes each passage's largest group, so that group is never joined with itself.
    The join is salted by ``lane`` so that no single task holds all the nodes of a skewed passage.
    """
    group_counts = prefixes.groupBy("passage", "group").count()
    passage_stats = group_counts.groupBy("passage").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        ceil(F.sum("count") / LANE_ROWS).alias("lanes"),
    )
    with_stats = lookup_join(prefixes, passage_stats, ["passage"], "inner")
    probe_side = with_stats.where(col("group") != col("largest")).withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted_side = with_stats.select(
        "passage",
        pmod(xxhash64("node"), "lanes").alias("lane"),
        col("node").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("group", "size", "rest")),
    )
    is_canonical_order = (col("other_group") == col("largest")) | (
        col("other_group") > col("group")
    )
    can_match = _meets_jaccard_threshold(
        least("rest", "other_rest"), col("size") + col("other_size"), similarity
    )
    pairs = probe_side.join(salted_side, ["passage", "lane"]).where(
        is_canonical_order & can_match
    )
    return pairs.select("node", "other", "group", "other_group").distinct()


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a common id to groups connected by ``edges``."""
    components = connected_components(edges).toDF("group", "merged")
    joined = groups.join(components, "group", "left")
    return joined.select("node", coalesce("merged", "group").alias("group"))


def _label_rows(rows: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    candidate_nodes = nodes.join(groups, "node", "left").where(
        col("group").isNotNull() | (col("copies") > 1)
    )
    labeled = candidate_nodes.select(
        "digest", *ROW_KEY, coalesce("group", "node").alias("group")
    )
    min_key = _min_row_key()
    leaders = labeled.groupBy("group").agg(
        *(min_key[name].alias(f"first_{name}") for name in ROW_KEY)
    )
    leader_by_digest = lookup_join(labeled, leaders, ["group"], "inner").drop(*ROW_KEY)

    is_ungrouped = col("group").isNull()
    component = when(is_ungrouped, col("doc_id")).otherwise(col("first_doc_id"))
    same_id, same_text = (
        col(name).eqNullSafe(col(f"first_{name}")) for name in ROW_KEY
    )
    return lookup_join(rows, leader_by_digest, ["digest"]).select(
        *ROW_KEY,
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
        (is_ungrouped | (same_id & same_text)).alias("leads"),
    )
