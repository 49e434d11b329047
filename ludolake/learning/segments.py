"""Segment the catalog into engagement profiles."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.storage.scratch import Scratch

log = logging.getLogger(__name__)

MEASURES = ("added", "ratings_count", "playtime")

Point = Sequence[float]


@dataclass(frozen=True)
class Segment:
    """A cluster summary. ``mean`` is the average ``ln(1 + x)`` of each of :data:`MEASURES`."""

    number: int
    games: int
    mean: Point


def segment_games(catalog: DataFrame, k: int = 6) -> tuple[DataFrame, list[Segment]]:
    """Assign each game a k-means ``segment`` and compute its ``distance`` from the segment mean.

    Games with null or negative measures are skipped. Many games have identical measures, so the
    model is fitted on distinct points weighted by game count. All ``k`` segments are non-empty if
    there are at least ``k`` distinct points.
    """
    valid_df = catalog.filter(" AND ".join(f"{name} >= 0" for name in MEASURES))
    games_df = valid_df.select(
        F.col("id").alias("game_id"), *(F.log1p(name).alias(name) for name in MEASURES)
    )
    with Scratch(catalog.sparkSession) as scratch:
        points_df = scratch.keep(
            games_df.groupBy(*MEASURES).agg(F.count("*").alias("games"))
        )
        k = min(k, points_df.count())
        centres = _fit_centres(points_df, k)
        segments = _summarize_segments(points_df, centres)
        # K-means can leave a cluster empty. Reseed it at the point farthest from any centre.
        while len(segments) < k:
            centres = [centres[segment.number] for segment in segments]
            farthest = points_df.orderBy(
                F.array_min(_distances_to_centres(centres)).desc()
            ).first()
            centres.append([farthest[name] for name in MEASURES])
            segments = _summarize_segments(points_df, centres)
    for segment in segments:
        log.info("%s", segment)

    means = [segment.mean for segment in segments] or centres
    assigned_df = games_df.withColumn("segment", _nearest_centre_index(centres))
    distance = F.get(_distances_to_centres(means), F.col("segment").cast("int"))
    return (
        assigned_df.select("game_id", "segment", distance.alias("distance")),
        segments,
    )


def _fit_centres(points_df: DataFrame, k: int) -> list[Point]:
    if k < 2:
        return [[0.0] * len(MEASURES)]
    features_df = points_df.select(
        array_to_vector(F.array(*MEASURES)).alias("features"), "games"
    )
    model = KMeans(k=k, weightCol="games", seed=1, tol=0.01).fit(features_df)
    return [centre.tolist() for centre in model.clusterCenters()]


def _summarize_segments(points_df: DataFrame, centres: list[Point]) -> list[Segment]:
    mean = F.array(
        *(F.sum(F.col(name) * F.col("games")) / F.sum("games") for name in MEASURES)
    )
    summary_df = points_df.groupBy(_nearest_centre_index(centres)).agg(
        F.sum("games"), mean
    )
    return [Segment(*row) for row in sorted(summary_df.collect())]


def _distances_to_centres(centres: list[Point]) -> Column:
    def build_distance_sql(centre: Point) -> str:
        squares = (
            f"pow({name} - ({value!r}D), 2)" for name, value in zip(MEASURES, centre)
        )
        return f"sqrt({' + '.join(squares)})"

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})")


def _nearest_centre_index(centres: list[Point]) -> Column:
    distances = _distances_to_centres(centres)
    return F.array_position(distances, F.array_min(distances)) - 1
