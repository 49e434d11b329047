"""Predict a genre from the title so that unlabeled games can be included in the genre marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.functions.games import id_set
from ludolake.learning.holdout import EvaluationResult, filter_subset, assign_subset
from ludolake.operators.dedup import last_per_key
from ludolake.operators.salting import salted_join
from ludolake.storage.scratch import Scratch, materialize

# Pseudocount added to each word's document frequency, so that a word seen only once does not
# produce a high-confidence rule.
_SMOOTHING = 8


def suggest_genres(catalog: DataFrame) -> EvaluationResult:
    """Predict each game's genre from the highest-confidence word in its title.

    Each word maps to the most common genre among training titles that contain it, with that genre's
    smoothed share as its confidence. If no word exceeds the majority genre's prior, the prediction
    falls back to that genre, which is also the baseline. The model is a table with one row per
    word, so there is no limit on vocabulary size.
    """
    labels = id_set("genres.id")
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    with Scratch(catalog.sparkSession) as scratch:
        games = scratch.keep(
            catalog.select(
                F.col("id").alias("game_id"),
                assign_subset(F.size(labels) > 0),
                labels.alias("labels"),
                F.array_distinct(words).alias("words"),
            )
        )
        train_df = filter_subset(games, "train")
        majority_genre, majority_prior = _get_most_common_genre(train_df)
        rules = scratch.keep(
            _fit_word_rules(train_df).filter(F.col("strength") > majority_prior)
        )
        title_words = games.select("game_id", F.explode("words").alias("word"))
        matches = salted_join(title_words, rules, ["word"], spread_by="game_id")
        best_matches = last_per_key(
            matches, ["game_id"], ["strength", "genre_id"], ["genre_id"]
        )
        suggestion = F.coalesce("genre_id", F.lit(majority_genre).cast("long"))
        result = materialize(
            games.join(best_matches, "game_id", "left").select(
                "game_id", "subset", suggestion.alias("suggested_genre_id"), "labels"
            )
        )

    predictions = (F.col("suggested_genre_id"), F.lit(majority_genre).cast("long"))
    hit_rates = (
        F.avg(F.array_contains("labels", pred).cast("int")) for pred in predictions
    )
    scores = filter_subset(result, "test").agg(*hit_rates).first()
    return EvaluationResult(result.drop("labels"), "hit rate", *scores)


def _count_genres(games: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's most common ``genre_id``, its count (``hits``) and total ``games``."""
    genre = F.explode(F.array_prepend("labels", None)).alias("genre_id")
    counts = games.select(*group_cols, genre).groupBy(*group_cols, "genre_id").count()
    order_by = [F.col("genre_id").isNotNull(), "count", "genre_id"]
    top_df = last_per_key(
        counts, group_cols, order_by, ["genre_id", "count"], games=F.max("count")
    )
    return top_df.withColumnRenamed("count", "hits")


def _get_most_common_genre(train_df: DataFrame) -> tuple[int | None, float]:
    row = _count_genres(train_df).first()
    return row.genre_id, row.hits / row.games if row.games else 0.0


def _fit_word_rules(train_df: DataFrame) -> DataFrame:
    word_stats = _count_genres(
        train_df.select(F.explode("words").alias("word"), "labels"), "word"
    )
    confidence = F.col("hits") / (F.col("games") + _SMOOTHING)
    return word_stats.select("word", "genre_id", confidence.alias("strength"))
