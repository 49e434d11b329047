from datetime import date

import pytest

from ludolake import cli
from ludolake.quality.lake import AUDITS
from ludolake.streaming.pages import LIVE_GAMES
from tests.builders import URL, as_multiset, game, table, write_snapshot


def test_pipeline_stages_run_individually(spark, lake, tmp_path):
    write_snapshot(
        tmp_path, catalog_games=[game(1, [5], released=date(2021, 6, 1), added=3)]
    )
    catalog_args = ["--catalog-table", str(tmp_path / "catalog_games.parquet")]

    def run_cli(command: str, *options: str) -> int:
        return cli.main([command, "--lake", lake.root, *options])

    assert run_cli("rebuild") == 1
    assert run_cli("extract", "--year", "2021", *catalog_args) == 0
    assert run_cli("process", "--year", "2020") == 1
    assert run_cli("process", "--year", "2021") == 0
    assert run_cli("load", "--year", "2021") == 0
    assert run_cli("build") == 0
    assert run_cli("register", "--database", "dashboard") == 0
    assert as_multiset(spark.table("dashboard.genre_popularity")) == as_multiset(
        [("G5", 1, 3.0, 3)]
    )
    assert as_multiset(
        spark.newSession().table("dashboard.stg_games"), "game_id"
    ) == as_multiset([(1,)])
    assert run_cli("record-history", "--load", "1") == 0
    assert run_cli("follow", "games") == 0
    assert as_multiset(
        lake.change_log(LIVE_GAMES).read(), "year", "game_id"
    ) == as_multiset([(2021, 1)])

    assert run_cli("process", "--year", "2021", "--versioned") == 1
    assert run_cli("extract", "--year", "2021", "--versioned", *catalog_args) == 0
    assert run_cli("process", "--year", "2021", "--version", "1") == 0

    assert run_cli("delete-year", "--year", "2021") == 0
    assert lake.warehouse["games"].read().isEmpty()
    assert run_cli("rebuild") == 0
    assert as_multiset(lake.warehouse["games"].read(), "game_id") == as_multiset([(1,)])


@pytest.mark.parametrize("name", AUDITS)
def test_audits_run_on_empty_lake(lake, name):
    assert cli.main(["audit", name, "--lake", lake.root]) == 0


def test_bridge_tables_support_streaming_and_batch_loads(spark, lake, tmp_path):
    source = str(tmp_path / "arriving")
    table(
        spark, "game_genre", [{"game_id": 1, "genre_id": 2, "year": 2024}]
    ).write.parquet(source)
    assert (
        cli.main(
            ["follow-loads", "game_genre", "--lake", lake.root, "--source", source]
        )
        == 0
    )
    assert as_multiset(lake.warehouse["game_genre"].read()) == as_multiset(
        [(1, 2, 2024)]
    )
    assert (
        cli.main(
            ["load-parquet", "game_genre", "--lake", lake.root, "--source", source]
        )
        == 0
    )
    assert lake.warehouse["game_genre"].read().count() == 2


def test_import_pages_requires_year_partition_directory(lake, tmp_path):
    command = ["import-pages", "--lake", lake.root, "--source", str(tmp_path)]
    assert cli.main(command) == 1
    (tmp_path / "year=2020").mkdir()
    (tmp_path / "year=2020" / "a.json").write_text("{}")
    assert cli.main(command) == 0
    assert as_multiset(lake.raw.read(), "file_path") == as_multiset(
        [("year=2020/a.json",)]
    )


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "stg_genres" in capsys.readouterr().out

    snapshot = write_snapshot(tmp_path, genres=[{"genre_id": 1}])
    output = str(tmp_path / "out")
    assert (
        cli.main(["query", "stg_genres", "--snapshot", snapshot, "--output", output])
        == 0
    )
    assert as_multiset(spark.read.parquet(output)) == as_multiset([(1, None)])


def test_catalog_api_requires_access_key(lake, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        cli.main(["refresh", "--lake", lake.root, "--catalog-url", URL])
