"""Tests for external file imports, wide dimensions, history, versioning and persistent views."""

import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludolake import cli
from ludolake.operators.date_ranges import split_ranges
from ludolake.plans import history, load
from ludolake.plans.raw_zone import store_pages
from ludolake.schemas import LONG, STRING, TableSpec, struct_of
from ludolake.storage.metastore import publish_staging_views
from ludolake.storage.raw_table import RawTable
from tests.builders import arrow_table, as_multiset, frame, game, page, table


def test_load_parquet_infers_partition_year_and_rejects_missing_year(
    spark, lake, tmp_path
):
    games = lake.warehouse["games"]
    lake.processed["games"].append(
        table(spark, "games", [{"game_id": 1, "year": 2020}])
    )
    load.load_parquet(f"{lake.processed['games'].path}/year=2020", games)

    unpartitioned_path = str(tmp_path / "yearless.parquet")
    pq.write_table(pa.table({"game_id": [2]}), unpartitioned_path)
    with pytest.raises(ValueError, match="no load year"):
        load.load_parquet(unpartitioned_path, games, truncate=True)
    load.load_parquet(unpartitioned_path, games, year=2021)
    assert as_multiset(games.read(), "game_id", "year") == as_multiset(
        [(1, 2020), (2, 2021)]
    )


def test_import_processed_casts_types_and_merges_years_without_duplicates(
    lake, tmp_path
):
    for year, genre in ((2021, "New"), (2020, "Old")):
        games = arrow_table("games", [{"game_id": year}, {"game_id": -year}])
        source_tables = {
            "games": games.drop(["added", "year"]).append_column(
                "added", [[3.0, float("nan")]]
            ),
            "game_genre": pa.table(
                {"game_id": pa.array([year], pa.int32()), "genre_id": [1]}
            ),
            "game_platform": arrow_table("game_platform", []),
            "genres": pa.table({"genre_id": [1, year], "name": [genre, "Own"]}),
            "platforms": arrow_table("platforms", []),
        }
        (tmp_path / f"year={year}").mkdir()
        for name, source_table in source_tables.items():
            pq.write_table(source_table, tmp_path / f"year={year}/{name}.parquet")

    load.import_processed(str(tmp_path), lake.warehouse)
    reimport_args = ["--lake", lake.root, "--source", str(tmp_path), "--years", "2021"]
    assert cli.main(["import-processed", *reimport_args]) == 0
    with pytest.raises(FileNotFoundError, match="year=2022/games.parquet"):
        load.import_processed(str(tmp_path), lake.warehouse, [2020, 2022])
    warehouse = lake.warehouse.read()
    assert as_multiset(warehouse["games"], "year", "added") == as_multiset(
        [(2020, 3), (2020, None), (2021, 3), (2021, None)]
    )
    assert as_multiset(warehouse["genres"]) == as_multiset(
        [(1, "New"), (2020, "Own"), (2021, "Own")]
    )


def test_upsert_dimension_supports_custom_key_and_value_columns(spark, lake):
    stores = lake.table(
        TableSpec("stores", struct_of(code=STRING, owner=STRING, size=LONG))
    )
    schema = "code string, owner string, size long"
    load.upsert_dimension(
        frame(spark, schema, [("a", "x", 1), ("b", "y", 2)] * 2), stores, "code"
    )
    load.upsert_dimension(frame(spark, schema, [("a", None, 3)] * 2), stores, "code")
    size_updates_df = frame(spark, schema, [("b", "z", 4), ("c", "z", 5)])
    load.upsert_dimension(size_updates_df, stores, "code", ["size"])
    assert as_multiset(stores.read()) == as_multiset(
        [("a", None, 3), ("b", "y", 4), ("c", None, 5)]
    )


def test_scd2_history_tracks_updates_deletes_and_reinserts(spark, lake):
    history_table = lake.table(history.GAME_HISTORY)

    def apply_snapshot(version: int, *games: tuple) -> None:
        rows = [
            {"game_id": game_id, "added": added, "year": 2020}
            for game_id, added in games
        ]
        history.update_game_history(table(spark, "games", rows), history_table, version)

    apply_snapshot(1, (1, None), (2, 5), (2, 4), (3, 7), (None, 1))
    apply_snapshot(2, (1, None), (2, 6))
    apply_snapshot(2, (1, None), (2, 6))
    apply_snapshot(3, (1, None), (2, 6), (3, 7))
    with pytest.raises(ValueError, match="ascending"):
        apply_snapshot(2)
    assert as_multiset(
        history_table.read(), "game_id", "added", "valid_from", "valid_to"
    ) == as_multiset(
        [
            (1, None, 1, None),
            (2, 5, 1, 2),
            (2, 6, 2, None),
            (3, 7, 1, 2),
            (3, 7, 3, None),
        ]
    )


def test_version_is_committed_only_when_run_completes(spark, lake):
    versions = lake.raw_versions
    for body in ("first", "second"):
        with versions.new_version([2020]) as raw:
            store_pages(table(spark, "raw_pages", [page("a.json", body)]), raw)
    with pytest.raises(KeyboardInterrupt), versions.new_version([2020]) as raw:
        store_pages(table(spark, "raw_pages", [page("a.json", "unfinished")]), raw)
        raise KeyboardInterrupt

    assert as_multiset(versions.read(2020), "body") == as_multiset([("second",)])
    assert as_multiset(versions.read(2020, 1), "body") == as_multiset([("first",)])
    with pytest.raises(FileNotFoundError):
        versions.read(2020, 3)


def test_views_on_empty_warehouse_expose_new_partitions_to_other_sessions(spark, lake):
    lake.warehouse.overwrite(lake.warehouse.read())
    for _ in range(2):
        publish_staging_views(lake.warehouse, "staged")
    other_session = spark.newSession()
    assert len(other_session.catalog.listTables("staged")) == 5
    assert other_session.table("staged.stg_games").isEmpty()

    new_rows = [{"game_id": 1, "released": "2030-3-5", "year": 2030}]
    lake.warehouse["games"].overwrite(table(spark, "games", new_rows), [2030])
    assert as_multiset(
        other_session.sql("SELECT released_date FROM staged.stg_games")
    ) == {(date(2030, 3, 5),): 1}


@pytest.mark.parametrize("day", [5, 4])
def test_unsplittable_range_error_reports_bounds(spark, day):
    bounds = [(2020, date(2020, 3, 5), date(2020, 3, day))]
    with pytest.raises(Exception, match=f"from 2020-03-05 to 2020-03-0{day}"):
        split_ranges(
            frame(spark, "year long, range_start date, range_end date", bounds)
        ).collect()


def test_version_compresses_pages_losslessly(spark, lake):
    pages = [
        page(f"{name}.json", [game(n, [4, 51]) for n in range(200)]) for name in "ab"
    ]
    with lake.raw_versions.new_version([2020]) as raw:
        store_pages(table(spark, "raw_pages", pages), raw)
    files = [file.read_bytes() for file in Path(raw.path).rglob("part-*")]
    assert sum(map(len, files)) < sum(len(raw_page["body"]) for raw_page in pages) / 5

    expected = as_multiset(
        [(raw_page["file_path"], raw_page["body"]) for raw_page in pages]
    )
    lines = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file).splitlines()
    ]
    assert (
        as_multiset([(line["file_path"], line["body"]) for line in lines]) == expected
    )
    assert as_multiset(lake.raw_versions.read(2020), "file_path", "body") == expected


def test_uncompressed_version_is_readable(spark, lake):
    with lake.raw_versions.new_version([2020]) as raw:
        uncompressed_table = RawTable(spark, str(Path(raw.path).parent))
        store_pages(
            table(spark, "raw_pages", [page("a.json", "plain")]), uncompressed_table
        )
    assert as_multiset(lake.raw_versions.read(2020), "body") == as_multiset(
        [("plain",)]
    )
