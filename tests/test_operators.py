"""Test the operators against brute-force reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ludolake.frames import get_shuffle_partitions
from ludolake.operators import date_ranges, paging, similarity
from ludolake.operators.components import connected_components
from ludolake.operators.dedup import (
    deduplicate_within_batches,
    first_per_key,
    last_per_key,
)
from ludolake.operators.merge import merge_rows
from ludolake.operators.similarity import nearest_by_jaccard
from ludolake.storage.scratch import Scratch
from tests.builders import as_multiset, frame
from tests.comparison import assert_near_best_peers


def test_deduplication_preserves_null_values_and_groups_null_keys(spark):
    df = frame(
        spark,
        "key bigint, turn bigint, value string",
        [(1, 2, "later"), (1, 1, None), (None, 1, "first"), (None, 2, None)],
    ).repartition(3)
    first_df = first_per_key(df, ["key"], ["turn"], ["value"])
    last_df = last_per_key(df, ["key"], ["turn"], ["value"])
    assert as_multiset(first_df) == as_multiset([(1, None), (None, "first")])
    assert as_multiset(last_df) == as_multiset([(1, "later"), (None, None)])


def test_deduplicates_within_batches_without_losing_keys(spark):
    df = spark.range(1000, numPartitions=2).selectExpr("if(id % 100 = 0, id, 7) AS key")
    assert as_multiset(deduplicate_within_batches(df, "key")) == as_multiset(
        [(n,) for n in (7, 7, *range(0, 1000, 100))]
    )


def test_merge_upserts_rows_and_never_matches_null_keys(spark):
    schema = "id bigint, name string"
    target_df = frame(
        spark, schema, [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "x")]
    )
    source_df = frame(spark, schema, [(2, "B"), (3, None), (4, "d"), (None, "y")])
    assert as_multiset(merge_rows(target_df, source_df, "id")) == {
        (1, "a", "kept"): 1,
        (2, "B", "updated"): 2,
        (3, None, "updated"): 1,
        (4, "d", "inserted"): 1,
        (None, "x", "kept"): 1,
        (None, "y", "inserted"): 1,
    }


def bisect_range(
    days: list[date], start: date, end: date, cap: int, depth: int = 0
) -> list[tuple]:
    game_count = sum(start <= day <= end for day in days)
    if game_count <= cap or start == end:
        return [(start, end, depth, game_count)] if game_count else []
    midpoint = start + timedelta((end - start).days // 2)
    halves = ((start, midpoint), (midpoint + timedelta(1), end))
    return [
        leaf for half in halves for leaf in bisect_range(days, *half, cap, depth + 1)
    ]


@pytest.mark.parametrize("cap", [1, 25, 1000])
def test_ranges_match_recursive_bisection(spark, cap):
    rng = random.Random(cap)
    days = [date(2019, 12, 1) + timedelta(rng.randrange(900)) for _ in range(400)]
    days += [date(2020, 12, 31)] * 200
    spans = [
        *date_ranges.calendar_years([2020, 2030]),
        (date(2021, 11, 5), date(2022, 2, 1)),
    ]
    spans.append((max(days), max(days)))

    releases_df = frame(spark, "released date", [(day,) for day in [*days, None]])
    tree_df = date_ranges.build_bisection_tree(
        date_ranges.create_ranges_df(spark, spans),
        date_ranges.count_by_day(releases_df, "released"),
    )
    ranges_df = date_ranges.select_ranges_within_cap(tree_df, F.lit(cap)).drop("year")
    assert as_multiset(ranges_df) == as_multiset(
        [leaf for span in spans for leaf in bisect_range(days, *span, cap)]
    )


def test_pagination_matches_global_sort_for_arbitrary_ids(spark):
    rng = random.Random(1)
    ids = {
        rng.choice([1, -1]) * rng.getrandbits(rng.choice([6, 18, 41, 63]))
        for _ in range(600)
    }
    games = [
        (game_id, date(2020, 1, rng.choice([1, 2, 3, 3, 3, 9]))) for game_id in ids
    ]
    span = (date(2020, 1, 1), date(2020, 1, 3))

    paginated_df = paging.paginate(
        frame(spark, "id bigint, released date", games),
        date_ranges.create_ranges_df(spark, [span]),
        40,
    )
    in_range = sorted(
        (-day.toordinal(), game_id) for game_id, day in games if day <= span[1]
    )
    expected = [
        (game_id, n + 1, n // 40 + 1, len(in_range))
        for n, (_, game_id) in enumerate(in_range)
    ]
    assert as_multiset(
        paginated_df, "id", "position", "page", "range_count"
    ) == as_multiset(expected)


@pytest.mark.parametrize("edges_per_batch", ["5", "10000"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, settings, edges_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    rng = random.Random(2)
    chain = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-100, 200), rng.randrange(-100, 200)) for _ in range(150)]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    with Scratch(spark) as scratch:
        actual_df = connected_components(
            frame(spark, "a bigint, b bigint", edges * 2), scratch
        )
        assert as_multiset(actual_df) == as_multiset(expected)


@pytest.mark.parametrize(
    ("sizes", "count"), [([1, 1, 2, 2, 3, 4, 6, 12, 30], 200), (range(12, 25), 1500)]
)
def test_nearest_by_jaccard_approximates_all_pairs_search(spark, sizes, count):
    rng = random.Random(3)
    label_sets = [set(rng.sample(range(35), rng.choice(sizes))) for _ in range(count)]
    label_sets += [{5}] * 100 + [
        {900},
        {901, 902},
        {902},
        set(range(35)),
        set(range(35)),
    ]
    items = dict(zip(rng.sample(range(-5000, 5000), len(label_sets)), label_sets))
    rows = [(item, sorted(labels)) for item, labels in items.items()]
    with Scratch(spark) as scratch:
        items_df = frame(spark, "id bigint, labels array<bigint>", rows)
        assert_near_best_peers(nearest_by_jaccard(items_df, 5, scratch), items)


def test_similarity_task_count_scales_with_set_count(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_partitions = get_shuffle_partitions(spark)
    task_counts = []
    original_best_members = similarity._best_members

    def record_task_count(*args):
        best_df = original_best_members(*args)
        task_counts.append(best_df.rdd.getNumPartitions())
        return best_df

    monkeypatch.setattr(similarity, "_best_members", record_task_count)
    monkeypatch.setattr(similarity, "_SETS_PER_TASK", 5, raising=False)
    items = {item: {item, item + 1} for item in range(10 * num_partitions)}
    rows = [(item, sorted(labels)) for item, labels in items.items()]
    with Scratch(spark) as scratch:
        items_df = frame(spark, "id bigint, labels array<bigint>", rows)
        assert_near_best_peers(nearest_by_jaccard(items_df, 5, scratch), items)
    assert task_counts == [2 * num_partitions]
