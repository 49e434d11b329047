"""Approximate nearest neighbours by Jaccard similarity, with bounded candidates per set.

Items with identical sets are interchangeable, so the search runs over distinct sets. Among sets
that have the same intersection with a set A, the smallest are the most similar to A. Each set is
therefore indexed by a fixed number of its subsets and compared with the few smallest sets in each
of those buckets. The subsets are prefixes of the set under several global permutations of the
labels, so sets with high overlap tend to share buckets. Candidate selection is approximate;
similarity scores are exact.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.frames import get_shuffle_partitions
from ludolake.operators.ranking import top_n_per_group
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch

_ORDERS = 32
_PREFIX_LENGTHS = [1, 2, 3, 4, 5, 6, 8, 12, 20]
# A set of a few bytes explodes into hundreds of rows, so size tasks by set count, not by bytes.
_SETS_PER_TASK = 2000


def nearest_by_jaccard(items: DataFrame, count: int, scratch: Scratch) -> DataFrame:
    """Return up to ``count`` nearest neighbours per ``id`` by Jaccard similarity of ``labels``.

    ``labels`` must be a non-empty set in ascending order. Output rows have ``peer_id``,
    ``similarity`` and a 1-based rank in ``place``, with ties broken by ascending id.
    """
    # Keep one extra candidate, since an item is among the top matches for its own set.
    num_candidates = count + 1
    items = scratch.keep(items)
    sets = scratch.keep(
        top_n_per_group(items, ["labels"], ["id"], num_candidates)
        .groupBy("labels")
        .agg(F.min("id").alias("set_id"), F.collect_list("id").alias("members"))
    )
    tasks = max(
        get_shuffle_partitions(scratch.spark), math.ceil(sets.count() / _SETS_PER_TASK)
    )
    top_peers = _best_members(
        _generate_candidates(sets, num_candidates, tasks, scratch),
        sets,
        num_candidates,
        tasks,
    )
    with_peers = salted_join(items, top_peers, ["labels"], spread_by="id")
    non_self_peers = F.filter("peers", lambda peer: peer.peer_id != F.col("id"))
    return with_peers.select(
        "id", F.posexplode(F.slice(non_self_peers, 1, count))
    ).select(
        "id",
        (F.col("pos") + 1).cast("long").alias("place"),
        "col.peer_id",
        "col.similarity",
    )


def _generate_candidates(
    sets: DataFrame, wanted: int, tasks: int, scratch: Scratch
) -> DataFrame:
    """Pair each ``set_id`` with itself and the ``wanted`` smallest sets in each of its buckets."""

    def make_sort_key(label: Column) -> Column:
        return F.struct(F.xxhash64("order", label), label.alias("label"))

    repartitioned = sets.repartition(tasks, "set_id")
    subset_hash = F.xxhash64(F.sort_array(F.slice("labels", 1, F.col("length")))).alias(
        "subset"
    )
    bucketed = scratch.keep(
        repartitioned.withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.lit(_ORDERS)))
        )
        .withColumn(
            "labels", F.sort_array(F.transform("labels", make_sort_key))["label"]
        )
        .withColumn(
            "length", F.explode(F.slice(F.lit(_PREFIX_LENGTHS), 1, F.size("labels")))
        )
        .select("set_id", F.size("labels").alias("size"), subset_hash)
        .distinct()
    )
    smallest_sets = top_n_per_group(bucketed, ["subset"], ["size", "set_id"], wanted)
    inverted_index = smallest_sets.groupBy("subset").agg(
        F.collect_list("set_id").alias("peer_sets")
    )
    # Shuffle peers as arrays, and explode them into pairs only after repartitioning by set.
    return scratch.keep(
        salted_join(bucketed, inverted_index, ["subset"], spread_by="set_id")
        .repartition(tasks, "set_id")
        .select(
            "set_id",
            F.explode(F.array_append("peer_sets", F.col("set_id"))).alias("peer_set"),
        )
        .distinct()
    )


def _best_members(
    candidates: DataFrame, sets: DataFrame, wanted: int, tasks: int
) -> DataFrame:
    """Return each set's ``labels`` with the most similar items from its candidates as ``peers``."""
    peer_sets = sets.select("set_id", "labels", "members").toDF(
        "peer_set", "peer_labels", "members"
    )
    # A shuffle hash join on each partition's few sets avoids sorting their many candidates.
    query_sets = (
        sets.select("set_id", "labels")
        .repartition(tasks, "set_id")
        .hint("shuffle_hash")
    )
    label_cols = ("labels", "peer_labels")
    scored_pairs = (
        salted_join(
            candidates, peer_sets, ["peer_set"], spread_by="set_id", tasks=tasks
        )
        .repartition(tasks, "set_id")
        .join(query_sets, "set_id")
        .withColumn(
            "similarity",
            F.size(F.array_intersect(*label_cols)) / F.size(F.array_union(*label_cols)),
        )
    )
    sortable_peer = F.struct(
        (-F.col("similarity")).alias("rank"), "peer_id", "similarity"
    )
    return (
        top_n_per_group(
            scored_pairs, ["set_id"], [F.desc("similarity"), "peer_set"], wanted
        )
        .filter(F.col("similarity") > 0)
        .withColumn("peer_id", F.explode("members"))
        .groupBy("set_id", "labels")
        .agg(
            F.slice(F.sort_array(F.collect_list(sortable_peer)), 1, wanted).alias(
                "peers"
            )
        )
    )
