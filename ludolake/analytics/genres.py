"""Genre analytics: share of games, top games, ratings and co-occurrence.

Unlike the marts, these reports deduplicate games and ignore null ids.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.functions.games import is_rated
from ludolake.functions.numbers import ceil_div, floor_div
from ludolake.operators.dedup import first_per_key, last_per_key
from ludolake.operators.label_sets import (
    sum_by_label_pair,
    collect_label_sets,
    explode_labels,
)
from ludolake.operators.ranking import top_n_per_group, with_running_total
from ludolake.operators.similarity import nearest_by_jaccard
from ludolake.storage.scratch import Scratch, materialize


def compute_genre_share_by_year(game_genre: DataFrame) -> DataFrame:
    """Compute each genre's share of games and rank per load year, with prior-year values."""
    games = collect_label_sets(game_genre, "genre_id", ["game_id", "year"])
    # Also count every game under a null genre to get the yearly total in the same pass.
    genre = F.explode(F.array_prepend("genre_ids", None)).alias("genre_id")
    counts = games.select("year", genre).groupBy("year", "genre_id").count()
    by_year = Window.partitionBy("year")
    ranked_df = (
        counts.withColumn("share", F.col("count") / F.max("count").over(by_year))
        .filter(F.col("genre_id").isNotNull())
        .withColumn(
            "genre_rank", F.rank().over(by_year.orderBy(F.desc("count"))).cast("long")
        )
        .withColumnRenamed("count", "games_count")
    )
    prior_year_window = (
        Window.partitionBy("genre_id").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked_df.select(
        "*",
        F.max("genre_rank").over(prior_year_window).alias("previous_rank"),
        F.max("share").over(prior_year_window).alias("previous_share"),
    )


def get_top_games(games: DataFrame, game_genre: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` games by ``added`` per genre and load year; ties go to the lower id."""
    key = ["game_id", "year"]
    order_by = [F.bitwise_not("added"), F.isnull("name"), "name"]
    deduped_df = first_per_key(
        games.dropna(subset="added"), key, order_by, ["name", "added"]
    )
    labeled_df = explode_labels(deduped_df, game_genre, "genre_id", key)
    top_games = top_n_per_group(
        labeled_df, ["year", "genre_id"], [F.desc("added"), "game_id"], n
    )
    return top_games.select("year", "genre_id", "place", "game_id", "name", "added")


def compute_weighted_rating(games: DataFrame, game_genre: DataFrame) -> DataFrame:
    """Compute each genre's vote-weighted mean and exact median rating, excluding unrated games."""
    rated_df = games.filter(is_rated() & (F.col("ratings_count") > 0))
    value_cols = ["ratings_count", "rating"]
    latest_df = last_per_key(rated_df, ["game_id"], ["year", *value_cols], value_cols)
    histogram = (
        explode_labels(latest_df, game_genre, "genre_id")
        .groupBy("genre_id", "rating")
        .agg(F.count("*").alias("games"), F.sum("ratings_count").alias("votes"))
    )
    rating = F.col("rating")
    preceding = F.col("before")
    total = F.col("total")
    sort_keys = [F.floor(rating * 1000), rating]
    ranked_df = with_running_total(histogram, ["genre_id"], sort_keys, F.col("games"))
    lower_median, upper_median = (
        F.max(F.when(preceding <= floor_div(n, 2), rating)) for n in (total - 1, total)
    )
    return ranked_df.groupBy("genre_id").agg(
        F.sum("games").alias("games_count"),
        F.sum("votes").alias("votes"),
        (F.sum(rating * F.col("votes")) / F.sum("votes")).alias("weighted_rating"),
        ((lower_median + upper_median) / 2).alias("median_rating"),
    )


def compute_engagement_concentration(
    games: DataFrame, game_genre: DataFrame
) -> DataFrame:
    """Compute the top 1% of games' share of ``added`` and the Gini coefficient for each genre.

    Tied games occupy consecutive ranks, so both metrics can be computed from a histogram.
    """
    max_df = get_max_added_per_game(games.filter(F.col("added") >= 0))
    histogram = (
        explode_labels(max_df, game_genre, "genre_id")
        .groupBy("genre_id", "added")
        .count()
    )
    added, freq, preceding, total = map(F.col, ("added", "count", "before", "total"))
    ranked_df = with_running_total(
        histogram, ["genre_id"], [F.shiftright(added, 16), added], freq
    )

    following = total - preceding - freq
    top_count = F.greatest(F.least(freq, ceil_div(total, 100) - following), F.lit(0))
    total_added = F.sum(added * freq)
    gini_numerator = F.sum(added.cast("double") * freq * (preceding - following))
    return ranked_df.groupBy("genre_id").agg(
        F.sum(freq).alias("games_count"),
        total_added.alias("total_added"),
        F.try_divide(F.sum(added * top_count), total_added).alias("top_share"),
        F.try_divide(gini_numerator / F.sum(freq), total_added).alias("gini"),
    )


def get_max_added_per_game(games: DataFrame) -> DataFrame:
    """Return the maximum ``added`` per game, omitting games where it is always null."""
    non_null_df = games.filter(F.col("added").isNotNull())
    return non_null_df.groupBy("game_id").agg(F.max("added").alias("added"))


def compute_genre_cooccurrence(game_genre: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for every pair of genres that share a game."""
    pair_counts = sum_by_label_pair(
        collect_label_sets(game_genre, "genre_id"), "genre_ids", both=F.lit(1)
    )
    # Window maxima give the marginal counts, because pair count <= genre count <= total games.
    # Rows with a null label_a hold the total, which the label_b window propagates to each pair.
    counts = pair_counts.withColumn(
        "with_a", F.max("both").over(Window.partitionBy("label_a"))
    )
    by_label_b = Window.partitionBy("label_b")
    marginals = counts.withColumns(
        {
            "with_b": F.max("both").over(by_label_b),
            "games": F.max("with_a").over(by_label_b),
        }
    )
    count_ab, count_a, count_b, total = map(
        F.col, ("both", "with_a", "with_b", "games")
    )
    return marginals.filter(F.col("label_a") < F.col("label_b")).select(
        F.col("label_a").alias("genre_a"),
        F.col("label_b").alias("genre_b"),
        count_ab.alias("games_count"),
        (count_ab / (count_a + count_b - count_ab)).alias("jaccard"),
        (count_ab.cast("double") * total / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    game_genre: DataFrame, min_games: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find genre sets with at least ``min_games`` games and ``1 / support_divisor`` support."""
    baskets = materialize(
        collect_label_sets(game_genre, "genre_id").select("genre_ids")
    )
    num_games = baskets.count()
    min_count = max(min_games, -(-num_games // support_divisor))
    # FP-growth uses ceil(minSupport * num_games); subtracting 0.5 makes that exactly min_count.
    min_support = min((min_count - 0.5) / max(num_games, 1), 1.0)
    input_df = baskets if num_games >= min_count else baskets.limit(0)
    itemsets = (
        FPGrowth(itemsCol="genre_ids", minSupport=min_support)
        .fit(input_df)
        .freqItemsets
    )
    return itemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), "+").alias(
            "genre_set"
        ),
        F.size("items").cast("long").alias("set_size"),
        F.col("freq").alias("games_count"),
        (F.col("freq") / num_games).alias("support"),
    )


def find_similar_games(game_genre: DataFrame, k: int = 5) -> DataFrame:
    """Find each game's ``k`` nearest neighbors by the Jaccard similarity of their genres."""
    items = collect_label_sets(game_genre, "genre_id").toDF("id", "labels")
    neighbors = nearest_by_jaccard(items, k, Scratch(game_genre.sparkSession))
    return neighbors.withColumnRenamed("id", "game_id")
