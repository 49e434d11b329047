"""Detect games listed under multiple ids, which inflate every mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.games import has_title, plain_title
from ludolake.operators.components import connected_components
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch, materialize


def cluster_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Cluster duplicate game ids, given ``game_id``, ``name`` and a ``released`` string column.

    Two ids share an edge if they were ever listed with the same title and release date. Clusters
    are connected components, so they span any chain of renames. Each id is linked only to the
    minimum id for its title and date, which keeps the edge count linear rather than quadratic.
    """
    is_valid = (
        F.col("game_id").isNotNull()
        & (F.col("released") != "")
        & has_title(F.col("name"))
    )
    match_key = F.struct(plain_title(F.col("name")).alias("title"), "released")
    keyed_df = listings.filter(is_valid).select("game_id", match_key.alias("listing"))
    key_stats = keyed_df.groupBy("listing").agg(
        F.min("game_id").alias("first_id"),
        F.max("game_id").alias("last_id"),
        F.count("*").alias("count"),
    )
    with Scratch(listings.sparkSession) as scratch:
        duplicate_keys = scratch.keep(
            key_stats.filter(F.col("first_id") < F.col("last_id"))
        )
        edges = salted_join(
            keyed_df, duplicate_keys, ["listing"], counts=duplicate_keys
        )
        clusters = connected_components(edges.select("game_id", "first_id"), scratch)
        return materialize(clusters.toDF("game_id", "cluster_id", "cluster_size"))
