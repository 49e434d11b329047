"""Test sketches against exact results and evaluate models on held-out games."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from ludolake.learning import critic_score, genre_suggestion, popularity, segments
from ludolake.queries import estimates
from ludolake.queries.shared_sql import PAIRS
from tests.builders import as_multiset, game, table
from tests.comparison import assert_near_best_peers, run_sql


@pytest.fixture(scope="module")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_catalog(snapshot_dir: str) -> pd.DataFrame:
    sql = """
        SELECT id AS game_id, added, ratings_count, playtime, metacritic,
            list_distinct([g.id FOR g IN coalesce(genres, [])]) AS labels
        FROM catalog_games"""
    return run_sql(sql, snapshot_dir).to_pandas()


def with_ground_truth(result, snapshot_dir: str) -> pd.DataFrame:
    return (
        result.toArrow()
        .to_pandas()
        .merge(read_catalog(snapshot_dir), validate="one_to_one")
    )


def test_yearly_sketches_estimate_every_year_range_within_five_percent(spark, any_dir):
    sql = """
        WITH pairs AS (FROM game_genre WHERE game_id IS NOT NULL AND genre_id IS NOT NULL),
        years AS (SELECT DISTINCT year FROM pairs)
        SELECT genre_id, a.year AS first, b.year AS last, count(DISTINCT game_id) AS games
        FROM pairs JOIN years AS a ON a.year <= pairs.year JOIN years AS b ON b.year >= pairs.year
        GROUP BY ALL"""
    exact_counts = [tuple(row.values()) for row in run_sql(sql, any_dir).to_pylist()]
    result = estimates.approx_games_across_years(spark, any_dir)
    approx_counts = {row[:3]: row[3] for row in result.collect()}
    assert len(approx_counts) == len(exact_counts)
    assert all(
        abs(approx_counts[row[:3]] - row[3]) <= max(2, 0.05 * row[3])
        for row in exact_counts
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    sql = f"""
        WITH {PAIRS}, peaks AS (SELECT game_id, max(added) AS added FROM games GROUP BY ALL)
        SELECT genre_id, list(added ORDER BY added) AS values
        FROM peaks JOIN genre_pairs USING (game_id) WHERE added IS NOT NULL GROUP BY ALL"""
    values_by_genre = dict(row.values() for row in run_sql(sql, any_dir).to_pylist())
    actual = estimates.approx_added_quantiles(spark, any_dir).collect()
    assert {row.genre_id: row.games_count for row in actual} == {
        g: len(v) for g, v in values_by_genre.items()
    }
    for genre_id, num_games, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values_by_genre[genre_id], value) + 1
            max_rank = bisect_right(values_by_genre[genre_id], value)
            tolerance = 0.005 * num_games + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * num_games
                <= max_rank + tolerance
            )


def test_genre_effects_match_ridge_regression_solution(spark, any_dir):
    games = read_catalog(any_dir).query("added >= 0")
    genres = sorted({genre for labels in games.labels for genre in labels})
    design_matrix = np.array(
        [[1, *(genre in labels for genre in genres)] for labels in games.labels]
    )
    penalty = np.eye(len(genres) + 1)[1:]
    target = np.concatenate([np.log1p(games.added), np.zeros(len(genres))])
    expected, *_ = np.linalg.lstsq(np.vstack([design_matrix, penalty]), target)

    actual = (
        estimates.genre_engagement_effects(spark, any_dir).orderBy("genre_id").collect()
    )
    assert [row[:2] for row in actual] == list(
        zip([None, *genres], design_matrix.sum(axis=0))
    )
    assert [row.effect for row in actual] == pytest.approx(expected, abs=1e-9)


def test_high_cardinality_genre_effects_match_dense_solver(spark):
    rng = np.random.default_rng(1)
    design_matrix = np.zeros((3000, 2501))
    design_matrix[:, 0], added = 1, rng.integers(0, 1000, 3000).tolist()
    genres = [[1 + n % 2500, *rng.integers(1, 100, 2).tolist()] for n in range(3000)]
    for row, genre_ids in zip(design_matrix, genres):
        row[genre_ids] = 1
    gram_matrix = design_matrix.T @ design_matrix + np.diag([0, *[1] * 2500])
    games = [game(n, genre_ids, added=added[n]) for n, genre_ids in enumerate(genres)]
    actual = popularity.fit_genre_effects(table(spark, "catalog_games", games)).orderBy(
        "genre_id"
    )
    expected = np.linalg.solve(gram_matrix, design_matrix.T @ np.log1p(added))
    assert [row.effect for row in actual.collect()] == pytest.approx(expected, abs=1e-8)


def test_critic_score_model_learns_from_rarest_of_many_genres(spark):
    common_games = [game(n, range(1100), metacritic=50) for n in range(1, 80)]
    rare_games = [game(n, [*range(1100), 5000], metacritic=90) for n in range(80, 160)]
    result = critic_score.predict_metacritic(
        table(spark, "catalog_games", common_games + rare_games)
    )
    predictions = dict(result.report().select("game_id", "predicted").collect())
    assert predictions[100] > predictions[5] + 10


def test_similar_games_approximate_exact_nearest_neighbours(spark, any_dir):
    sql = f"WITH {PAIRS} SELECT game_id, list(genre_id) AS ids FROM genre_pairs GROUP BY ALL"
    genres_by_game = {
        row["game_id"]: set(row["ids"]) for row in run_sql(sql, any_dir).to_pylist()
    }
    assert_near_best_peers(estimates.similar_games(spark, any_dir), genres_by_game)


def test_segments_have_low_inertia_and_report_centroid_distances(spark, any_dir):
    games = with_ground_truth(estimates.cluster_games(spark, any_dir), any_dir)
    feature_cols = list(segments.MEASURES)
    points = np.log1p(games[feature_cols])
    residuals = points - points.groupby(games.segment).transform("mean")

    assert len(games) == (read_catalog(any_dir)[feature_cols] >= 0).all(axis=1).sum()
    assert set(games.segment) == set(range(6))
    assert games.groupby(feature_cols).segment.nunique().max() == 1
    assert games.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-9
    )
    assert (games.distance**2).sum() <= 0.25 * (
        (points - points.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 6, 7])
def test_uses_as_many_segments_as_distinct_points_allow(spark, distinct):
    added_counts = [10**6] * 50 * bool(distinct) + list(range(distinct - 1))
    games = [
        game(n, added=added, ratings_count=0, playtime=0)
        for n, added in enumerate(added_counts)
    ]
    assignments, summaries = segments.segment_games(
        table(spark, "catalog_games", [*games, game(-1)])
    )
    assert {row.segment for row in assignments.collect()} == set(
        range(min(distinct, 6))
    )
    assert sum(segment.games for segment in summaries) == len(added_counts)


def test_predicted_scores_beat_mean_baseline_on_held_out_games(spark, sample_dir):
    games = with_ground_truth(
        estimates.predict_metacritic(spark, sample_dir), sample_dir
    )
    test = games.query("subset == 'test'")
    train = games.query("subset == 'train'")
    assert games.predicted.between(0, 100).all() and (test.game_id % 5 == 0).all()
    error = np.linalg.norm(test.metacritic - test.predicted)
    assert error <= 0.8 * np.linalg.norm(test.metacritic - train.metacritic.mean())


def test_popularity_model_meets_auc_threshold(spark, sample_dir):
    games = with_ground_truth(
        estimates.predict_popular_games(spark, sample_dir), sample_dir
    )
    test = games.query("subset == 'test'")
    positives, negatives = (
        test.query(condition).probability.values
        for condition in ("added >= 100", "added < 100")
    )
    assert games.probability.between(0, 1).all()
    assert np.greater.outer(positives, negatives).mean() >= 0.75


def test_suggested_genres_beat_most_frequent_baseline(spark, sample_dir):
    games = with_ground_truth(estimates.suggest_genres(spark, sample_dir), sample_dir)
    test = games.query("subset == 'test'")
    train_labels = games.query("subset == 'train'").labels.explode()
    num_correct = sum(
        genre in labels for genre, labels in zip(test.suggested_genre_id, test.labels)
    )
    most_frequent_genre = train_labels.mode()[0]
    assert set(games.suggested_genre_id) <= set(train_labels)
    assert num_correct >= 1.5 * sum(
        most_frequent_genre in labels for labels in test.labels
    )


MODELS = [
    critic_score.predict_metacritic,
    popularity.predict_popular,
    genre_suggestion.suggest_genres,
]


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("training_games", [0, 1, 2])
def test_models_predict_for_every_game_with_little_or_no_training_data(
    spark, model, training_games
):
    train = [
        game(1, [3], added=500, metacritic=90),
        game(2, name="B", added=0, metacritic=10),
    ]
    edge_cases = [
        {"id": 3},
        game(5, [None, 8], name="", rating=float("nan"), added=-1, metacritic=50),
    ]
    games = [*train[:training_games], *edge_cases]
    predictions = [
        row[-1]
        for row in model(table(spark, "catalog_games", games)).predictions.collect()
    ]
    if model is genre_suggestion.suggest_genres:
        assert predictions == [3 if training_games else None] * len(games)
    else:
        assert len(predictions) == len(games) and all(
            0 <= prediction <= 100 for prediction in predictions
        )


@pytest.mark.parametrize(
    ("model", "leak"),
    list(zip(MODELS, [{"metacritic": 0}, {"added": 0}, {"genres": [{"id": 99}]}])),
)
def test_held_out_labels_do_not_leak_into_training(spark, model, leak):
    games = [
        game(
            n, [n % 3], name=f"Word{n % 3}", rating=1 + n % 4, added=n * 4, metacritic=n
        )
        for n in range(60)
    ]
    relabeled_games = [
        {**record, **leak} if record["id"] % 5 == 0 else record for record in games
    ]

    def fit_predict(records: list[dict]) -> list:
        result = model(table(spark, "catalog_games", records)).predictions
        return [row[-1] for row in result.orderBy("game_id").collect()]

    assert fit_predict(relabeled_games) == pytest.approx(fit_predict(games), abs=1e-3)


def test_genre_suggestion_uses_title_case_insensitively(spark):
    games = [
        game(n, [1 + (n % 3 == 0)], name="Orc" if n % 3 == 0 else "Car")
        for n in range(90)
    ]
    unlabeled = [game(101, name="the ORC!"), game(102, name="unseen"), game(103)]
    result = genre_suggestion.suggest_genres(
        table(spark, "catalog_games", games + unlabeled)
    )
    suggestions = result.predictions.where("subset = 'unlabeled'").drop("subset")
    assert as_multiset(suggestions) == as_multiset([(101, 2), (102, 1), (103, 1)])
    assert (result.score, result.baseline) == pytest.approx((1, 2 / 3))
