"""Time series reports on game releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludolake.frames import get_partition_values
from ludolake.functions.numbers import sum_or_zero
from ludolake.models.marts import games_by_year
from ludolake.operators.date_ranges import count_by_day
from ludolake.operators.label_sets import explode_labels


def compute_year_over_year(staged_games: DataFrame) -> DataFrame:
    """Count releases per calendar year, with year-over-year growth and a running total."""
    yearly_counts = games_by_year(staged_games).withColumn(
        "release_year", F.year("release_year").cast("long")
    )
    # An unpartitioned window is safe here because there is only one row per year.
    year_window = Window.orderBy("release_year")
    previous_count = F.sum("games_count").over(year_window.rangeBetween(-1, -1))
    return yearly_counts.select(
        "*",
        previous_count.alias("previous_count"),
        (F.col("games_count") / previous_count - 1).alias("growth"),
        F.sum("games_count").over(year_window).alias("running_total"),
    )


def build_release_calendar(
    staged_games: DataFrame, game_platform: DataFrame
) -> DataFrame:
    """Build monthly and trailing 12-month release counts for each platform.

    Every month from a platform's first release to its last gets a row. A game with multiple
    release dates is counted at the latest one.
    """
    release_months = (
        staged_games.groupBy("game_id")
        .agg(F.trunc(F.max("released_date"), "month").alias("month"))
        .filter(F.col("month").isNotNull())
    )
    releases = explode_labels(release_months, game_platform, "platform_id")
    counts = releases.groupBy("platform_id", "month").count()
    # Fill gaps by exploding each row over the empty months before the next release.
    window = Window.partitionBy("platform_id")
    gap_end = F.coalesce(
        F.add_months(F.lead("month").over(window.orderBy("month")), -1), "month"
    )
    filled_df = counts.withColumn("until", gap_end).select(
        "*",
        F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias(
            "month_start"
        ),
    )
    games_count = F.when(
        F.col("month_start") == F.col("month"), F.col("count")
    ).otherwise(0)
    trailing_window = window.orderBy("month_start").rowsBetween(-11, 0)
    return filled_df.select(
        "platform_id",
        "month_start",
        games_count.alias("games_count"),
        F.sum(games_count).over(trailing_window).alias("trailing_12"),
    )


def find_frequent_release_dates(
    catalog: DataFrame, support_divisor: int = 1000
) -> DataFrame:
    """Find release dates that account for at least ``1 / support_divisor`` of games with a date.

    The counts are exact. With only a few thousand distinct dates, one counter per date uses less
    memory than a frequent-items sketch of useful accuracy would.
    """
    daily_counts = count_by_day(catalog, "released")
    total = daily_counts.agg(F.sum("day_count")).scalar()
    return daily_counts.filter(F.col("day_count") * support_divisor >= total)


def forecast_genre_releases(game_genre: DataFrame) -> DataFrame:
    """Forecast each genre's game count one year ahead from a least-squares fit over load years.

    A year in which a genre has no games counts as 0. Zeros do not affect the sums below, so
    missing years do not need to be filled in.
    """
    valid_df = game_genre.dropna()
    years = get_partition_values(valid_df) or [0]
    mean_year = sum(years) / len(years)
    sum_squares = sum((year - mean_year) ** 2 for year in years)

    counts = valid_df.distinct().groupBy("genre_id", "year").count()
    year, games_count = F.col("year"), F.col("count")
    slope = (
        F.sum((year - mean_year) * games_count) / sum_squares
        if sum_squares
        else F.lit(0.0)
    )
    forecast = F.sum(games_count) / len(years) + slope * (years[-1] + 1 - mean_year)
    return counts.groupBy("genre_id").agg(
        F.lit(years[-1] + 1).cast("long").alias("forecast_year"),
        sum_or_zero(F.when(year == years[-1], games_count)).alias("last_count"),
        slope.alias("slope"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )
