"""Stage and flow tests on a six-record catalog with hand-computed expected results."""

from datetime import date

import pytest

from ludolake import cli
from ludolake.plans import flows, load, repair
from ludolake.plans.build import FailurePolicy, build_marts
from ludolake.plans.process import ProcessingError, process_year, process_years
from ludolake.plans.raw_zone import CORRUPT_PAGES
from ludolake.quality.data_tests import DataTestError
from ludolake.scope import Scope
from ludolake.sources.remote_catalog import RemoteCatalog
from ludolake.sources.table_catalog import TableCatalog
from tests.builders import URL, FakeService, as_multiset, frame, game, page, table

ACTION = (4, "Action")
CASUAL = (40, "Casual")
INDIE = (51, "Indie")
RENAMED = (51, "Independent")
ALPHA_MEASURES = {"rating": 4.5, "added": 100}
PAGES = [
    page(
        "games_20200101_20200701_001.json",
        [
            game(
                1,
                [ACTION, INDIE],
                [4, 7],
                name="Alpha",
                released="2020-06-01",
                **ALPHA_MEASURES
            ),
            game(
                2,
                [INDIE, INDIE],
                [4],
                name="Beta",
                released="2020-03-05",
                rating=0,
                added=0,
            ),
            game(3, [], [18], name="Gamma", added=7),
        ],
    ),
    page(
        "games_20200702_20201231_001.json",
        [
            game(
                1,
                [CASUAL],
                [187],
                name="Alpha v2",
                released="2020-08-01",
                rating=1.0,
                added=999,
            ),
            game(
                4,
                [ACTION, CASUAL],
                [186, 4],
                name="Délta",
                released="2020",
                rating=3.25,
            ),
        ],
    ),
    page(
        "games_20210101_20211231_001.json",
        [game(5, [RENAMED], [4, 18], name="Epsilon", released="2021-01-15", added=20)],
        year=2021,
    ),
]
POPULARITY = [
    ("Action", 1, 100.0, 100),
    ("Casual", 1, 100.0, 100),
    ("Independent", 3, 40.0, 120),
]
CATALOG = [
    game(1, [INDIE], released=date(2020, 6, 1), added=10),
    game(2, [RENAMED], released=date(2021, 6, 1), added=5),
    game(3, [], released=date(2022, 6, 1)),
    game(4, [ACTION], released=date(2023, 6, 1)),
]


def load_pages(spark, lake, years=(2020, 2021), last_only=False):
    process_years(
        table(spark, "raw_pages", PAGES), lake.processed, set(years), last_only
    )
    for year in years:
        load.load_year(lake.processed, lake.warehouse, year)


def zone_contents(zone) -> dict:
    return {name: as_multiset(df) for name, df in zone.read().items()}


def test_loading_and_reloading_two_years_builds_expected_marts(spark, lake):
    load_pages(spark, lake, years=(2021, 2020, 2020, 2021))
    build_marts(lake.warehouse.read(), lake.marts)

    assert as_multiset(spark.table("stg_games"), "game_id", "name") == as_multiset(
        list(enumerate(["Alpha", "Beta", "Gamma", "Délta", "Epsilon"], 1))
    )
    platform_counts = {"P4": 2, "P7": 1, "P186": 1, "P187": 1}
    assert zone_contents(lake.marts) == {
        "games_by_year": as_multiset([(date(2020, 1, 1), 2), (date(2021, 1, 1), 1)]),
        "games_by_genre": as_multiset(
            [("Action", 2), ("Casual", 2), ("Independent", 3)]
        ),
        "genre_avg_rating": as_multiset(
            [("Action", 2, 3.88), ("Casual", 2, 3.88), ("Independent", 2, 2.25)]
        ),
        "genre_popularity": as_multiset(POPULARITY),
        "genre_platform_distribution": as_multiset(
            [
                (genre, *entry)
                for genre in ("Action", "Casual")
                for entry in platform_counts.items()
            ]
            + [
                ("Independent", "P4", 3),
                ("Independent", "P7", 1),
                ("Independent", "P187", 1),
            ]
        ),
    }


def test_last_only_mode_drops_dimension_ids(spark, lake):
    load_pages(spark, lake, last_only=True)
    assert as_multiset(lake.warehouse["genres"].read()) == as_multiset(
        [CASUAL, RENAMED]
    )
    platforms_df = lake.warehouse["platforms"].read()
    assert as_multiset(platforms_df, "platform_id") == as_multiset(
        [(4,), (7,), (18,), (187,)]
    )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ([*PAGES, page("cut.json", '{"results": [')], r"bad_page: year=2020/cut\.json"),
        ([*PAGES, page("z.json", [game(1, metacritic=80.5)])], r"bad_score: .*z\.json"),
        ([page("a.json", [game(1)])], "empty: no rows for game_genre, genres"),
        ([], "empty: no records"),
    ],
)
def test_year_failing_validation_writes_nothing(spark, lake, files, complaint):
    with pytest.raises(ProcessingError, match=complaint):
        process_year(table(spark, "raw_pages", files), lake.processed, 2020)
    assert not any(
        output_table.exists() for output_table in lake.processed.tables.values()
    )
    with pytest.raises(FileNotFoundError):
        load.load_year(lake.processed, lake.warehouse, 2020)


def test_data_test_failures_abort_or_skip_marts_until_warehouse_is_repaired(
    spark, lake
):
    load_pages(spark, lake)
    build_marts(lake.warehouse.read(), lake.marts)
    before = zone_contents(lake.marts)
    postponed_games = [{"game_id": 2, "genre_id": 40, "added": 50, "year": 2021}]
    for name in ("games", "game_genre"):
        lake.warehouse[name].append(table(spark, name, postponed_games))

    with pytest.raises(DataTestError, match=r"unique\(games\.game_id\): 1"):
        build_marts(lake.warehouse.read(), lake.marts)
    assert zone_contents(lake.marts) == before

    outcomes = build_marts(
        lake.warehouse.read(), lake.marts, FailurePolicy.SKIP_DEPENDENTS
    )
    changed = {
        name for name, rows in zone_contents(lake.marts).items() if rows != before[name]
    }
    assert changed == {"games_by_genre", "genre_platform_distribution"}
    assert changed == {outcome.mart for outcome in outcomes if outcome.built}

    repair.keep_latest_year(lake.warehouse.read(), lake.warehouse)
    build_marts(lake.warehouse.read(), lake.marts)
    assert as_multiset(lake.marts["genre_popularity"].read()) == as_multiset(
        [POPULARITY[0], ("Casual", 2, 75.0, 150), ("Independent", 2, 60.0, 120)]
    )


def test_initial_dimension_load_keeps_conflicting_names_and_later_loads_upsert(
    spark, lake
):
    schema = "genre_id bigint, name string, year bigint"
    genres = lake.warehouse["genres"]
    initial_rows = [
        (1, "a", 2020),
        (1, "a", 2020),
        (1, "b", 2020),
        (2, "c", 2020),
        (2, None, 2021),
    ]
    load.upsert_dimension(frame(spark, schema, initial_rows), genres)
    assert as_multiset(genres.read()) == as_multiset([(1, "a"), (1, "b"), (2, None)])

    load.upsert_dimension(
        frame(spark, schema, [(1, "x", 2019), (None, "n", 2019)]), genres
    )
    assert as_multiset(genres.read()) == as_multiset(
        [(1, "x"), (1, "x"), (2, None), (None, "n")]
    )
    with pytest.raises(FileExistsError):
        load.create_dimension(frame(spark, schema, initial_rows), genres)


def test_rebuild_quarantines_corrupt_pages(spark, lake):
    flows.rebuild_from_raw(
        table(spark, "raw_pages", [*PAGES, page("cut.json", "{")]), lake
    )
    assert as_multiset(lake.marts["genre_popularity"].read()) == as_multiset(POPULARITY)
    corrupt_df = lake.table(CORRUPT_PAGES).read()
    assert as_multiset(corrupt_df) == as_multiset(
        [("year=2020/cut.json", "invalid_json", 2020)]
    )


def test_backfill_stops_at_failed_year_and_refresh_is_idempotent(spark, lake):
    catalog = TableCatalog(table(spark, "catalog_games", CATALOG))
    with pytest.raises(flows.StageFailed, match="process failed for 2022"):
        flows.backfill(catalog, lake, 2020, 2023)
    after_backfill = zone_contents(lake.warehouse)
    assert as_multiset(lake.warehouse["games"].read(), "year") == as_multiset(
        [(2020,), (2021,)]
    )
    assert not lake.marts["genre_popularity"].exists()

    flows.refresh_year(catalog, lake, 2021)
    assert zone_contents(lake.warehouse) == after_backfill
    assert as_multiset(lake.marts["genre_popularity"].read()) == as_multiset(
        [("Independent", 2, 7.5, 15)]
    )


def test_flow_error_reports_failed_stage(spark, lake):
    unauthorized_catalog = RemoteCatalog(
        spark, URL, "wrong", transport=FakeService(CATALOG)
    )
    with pytest.raises(flows.StageFailed, match="extract failed for 2020"):
        flows.refresh_year(unauthorized_catalog, lake)

    lake.warehouse["games"].append(
        table(spark, "games", [{"game_id": 1, "year": 2019}])
    )
    with pytest.raises(flows.StageFailed, match="test failed for 2020"):
        flows.refresh_year(TableCatalog(table(spark, "catalog_games", CATALOG)), lake)
    assert not any(mart.exists() for mart in lake.marts.tables.values())


@pytest.mark.parametrize("from_command_line", [False, True])
def test_refresh_replaces_year_when_date_ranges_change(
    spark, lake, monkeypatch, from_command_line
):
    for ids, added in (((1, 2, 3), 10), ((1, 2, 4, 5), 100)):
        games = [
            game(n, [INDIE], released=date(2020, 13 - 2 * n, 1), added=added)
            for n in ids
        ]
        catalog = TableCatalog(table(spark, "catalog_games", games), Scope(range_cap=3))
        if from_command_line:
            monkeypatch.setattr(cli, "_catalog", lambda _args, catalog=catalog: catalog)
            assert (
                cli.main(["refresh", "--lake", lake.root, "--catalog-table", "unused"])
                == 0
            )
        else:
            flows.refresh_year(catalog, lake)
    assert as_multiset(lake.marts["genre_popularity"].read()) == as_multiset(
        [("Indie", 4, 100.0, 400)]
    )
