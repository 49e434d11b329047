"""Tests for query plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from ludolake.models import marts, staging
from ludolake.operators import salting
from ludolake.queries import audits, extraction, processing
from ludolake.sources.snapshot import Snapshot
from tests.builders import as_multiset, frame


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_duplicate_game_ids_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(10**6)
    games_df = duplicates_df.selectExpr("7L AS game_id", "2L AS added")
    bridge_df = duplicates_df.selectExpr("7L AS game_id", "1L AS genre_id")
    genres_df = frame(spark, "genre_id bigint, genre_name string", [(1, "Indie")])
    popularity_df = marts.genre_popularity(bridge_df, genres_df, games_df)
    assert as_multiset(popularity_df) == as_multiset([("Indie", 1, 2.0, 2 * 10**12)])


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("spread_by", [None, "id"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, spread_by):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 5)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(200, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = frame(
        spark, "key bigint, note string", [(k, "x") for k in (0, 0, 1, None, 999)]
    )
    salted_df = salting.salted_join(skewed_df, lookup_df, ["key"], how, spread_by)
    assert as_multiset(salted_df) == as_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_identical_rows_across_partitions(
    spark, settings, monkeypatch, hot_key
):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 100)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_expr = f"if(id % 10 > 0, {hot_key}, id) AS key"
    skewed_df = spark.range(20_000, numPartitions=50).selectExpr(key_expr)
    joined_df = salting.salted_join(
        skewed_df, spark.range(100).toDF("key"), ["key"], "full"
    )
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6_000


def test_marts_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    staged = staging.stage(Snapshot(spark, awkward_dir).warehouse())
    assert "ReadSchema: struct<game_id:bigint,added:bigint>" in plan_of(
        marts.GENRE_POPULARITY.rows(staged)
    )
    assert re.search(
        r"PushedFilters: .*In\(platform_id",
        plan_of(marts.GENRE_PLATFORM_DISTRIBUTION.rows(staged)),
    )


def test_range_count_prunes_name_columns_and_avoids_nested_loop_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(extraction.range_count(spark, awkward_dir))
    assert "name:string" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.check_page_shape,
        audits.repeated_record_conflicts,
        processing.build_genres,
    ],
)
def test_pages_are_parsed_once_and_reparsed_only_on_failure(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert plan.count('concat({"envelope_') == 2 and "Python" not in plan


def test_year_filter_uses_partition_pruning(spark, lake, awkward_dir, plan_of):
    lake.raw.append(Snapshot(spark, awkward_dir)["raw_pages"])
    assert re.search(
        r"PartitionFilters: .*= 2020", plan_of(lake.raw.read().filter("year = 2020"))
    )
