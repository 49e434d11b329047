"""Sketch-based estimates, similarity search and ML models over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.analytics import genres, releases, sketches
from ludolake.learning import critic_score, genre_suggestion, popularity, segments
from ludolake.operators.label_sets import count_shared_games
from ludolake.queries.sandbox import create_lake
from ludolake.queries.shared_sql import PAIRS
from ludolake.sources.snapshot import Snapshot


def _catalog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return Snapshot(spark, snapshot_dir)["catalog_games"]


def approx_genre_platform_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count distinct games per genre and platform, for all platforms.

    The count is exact: once labels are collected per game, counting is cheaper than using a sketch.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    counts = count_shared_games(
        snapshot["game_genre"], "genre_id", snapshot["game_platform"], "platform_id"
    )
    return counts.withColumnRenamed("games_count", "games_estimate")


APPROX_GENRE_PLATFORM_GAMES_SQL = f"""
WITH {PAIRS}
SELECT genre_id, platform_id, count(*) AS games_estimate
FROM genre_pairs JOIN platform_pairs USING (game_id) GROUP BY ALL
"""


def approx_heavy_release_days(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find frequent release dates, including placeholders, which range bisection cannot split."""
    return releases.find_frequent_release_dates(_catalog(spark, snapshot_dir)).toDF(
        "released", "games_estimate"
    )


APPROX_HEAVY_RELEASE_DAYS_SQL = """
SELECT released, count(*) AS games_estimate FROM catalog_games WHERE released IS NOT NULL
GROUP BY released HAVING count(*) >= (SELECT count(released) / 1000 FROM catalog_games)
"""


def approx_games_across_years(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate distinct games per genre for every year range from stored yearly sketches."""
    sketch_table = create_lake(spark).table(sketches.GENRE_SKETCHES)
    sketches.store_genre_sketches(
        Snapshot(spark, snapshot_dir)["game_genre"], sketch_table
    )
    return sketches.estimate_distinct_games(sketch_table.read())


def approx_added_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ``added`` per genre."""
    snapshot = Snapshot(spark, snapshot_dir)
    return sketches.estimate_added_quantiles(snapshot["games"], snapshot["game_genre"])


def similar_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find each game's five nearest neighbors by genre similarity."""
    return genres.find_similar_games(Snapshot(spark, snapshot_dir)["game_genre"])


def predict_metacritic(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Predict each game's Metacritic score and log the test error."""
    return critic_score.predict_metacritic(_catalog(spark, snapshot_dir)).report()


def predict_popular_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Predict each game's probability of being added by 100 users and log the test ROC AUC."""
    return popularity.predict_popular(_catalog(spark, snapshot_dir)).report()


def suggest_genres(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Predict a genre for each game from its title alone and log the test hit rate."""
    return genre_suggestion.suggest_genres(_catalog(spark, snapshot_dir)).report()


def genre_engagement_effects(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate each genre's association with engagement, controlling for co-occurring genres."""
    return popularity.fit_genre_effects(_catalog(spark, snapshot_dir))


def cluster_games(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group games with engagement metrics into six clusters and log the cluster means and sizes."""
    assignments, _segments = segments.segment_games(_catalog(spark, snapshot_dir))
    return assignments
