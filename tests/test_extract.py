"""Extraction tests against a fake API, with a page size of 2 and a cap of 6 games per range."""

import json
import logging
import os
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from ludolake import cli
from ludolake.operators.date_ranges import create_ranges_df
from ludolake.plans.extract import ExtractTotals, RerunMode, extract_year
from ludolake.quality.lake import AUDITS
from ludolake.quality.raw_zone import build_page_inventory
from ludolake.scope import Scope
from ludolake.sources import remote_catalog
from ludolake.sources.catalog import ServiceError
from ludolake.sources.client import RetryPolicy
from ludolake.sources.remote_catalog import RemoteCatalog
from ludolake.sources.table_catalog import TableCatalog
from ludolake.streaming.fetch_log import RANGE_PROGRESS
from tests.builders import ACCESS_KEY, URL, FakeService, as_multiset, game, page, table

SCOPE = Scope(page_size=2, range_cap=6)
NEW_YEAR = date(2020, 1, 1)
LAST_DAY = date(2020, 12, 31)
GAMES = [
    *(game(n, [1], name="Délta", released=date(2020, 1, n)) for n in range(1, 6)),
    *(game(n, [1], (4, 18), released=LAST_DAY) for n in range(100, 115)),
    game(200, platforms=[18], released=NEW_YEAR),
    game(201, stores=[9], released=NEW_YEAR),
    game(202, released=date(2021, 1, 1)),
]
IN_SCOPE = [*range(1, 6), *range(100, 115)]


def make_remote_catalog(
    spark, key: str = ACCESS_KEY, **service_kwargs
) -> RemoteCatalog:
    return RemoteCatalog(
        spark,
        URL,
        key,
        SCOPE,
        connections=2,
        transport=FakeService(GAMES, **service_kwargs),
    )


def landed_ids(lake, year: int = 2020) -> list[int]:
    bodies = lake.raw.read().filter(f"year = {year}").select("body").collect()
    return sorted(
        record["id"] for (body,) in bodies for record in json.loads(body)["results"]
    )


def test_remote_and_table_catalogs_land_identical_pages(spark, lake, caplog):
    with caplog.at_level(logging.WARNING):
        totals = extract_year(make_remote_catalog(spark), lake.raw, 2020)
    assert totals == ExtractTotals(
        2020, 2, requests=11, records=20, pages=11, ranges_visited=2
    )
    assert "2020-12-31 alone holds 15 games" in caplog.text
    assert landed_ids(lake) == IN_SCOPE
    files = Path(lake.raw.path).glob("year=2020/*/*.json")
    stored_text = "".join(file.read_text("utf-8") for file in files)
    assert "Délta" in stored_text and ACCESS_KEY not in stored_text

    remote_inventory = as_multiset(build_page_inventory(lake.raw.read()))
    assert (
        2020,
        "games_20200101_20200701_001.json",
        5,
        True,
        (5, 4),
    ) in remote_inventory
    catalog = TableCatalog(table(spark, "catalog_games", GAMES), SCOPE)
    assert extract_year(catalog, lake.raw, 2020) == totals
    assert as_multiset(build_page_inventory(lake.raw.read())) == remote_inventory


def test_max_pages_prioritizes_earliest_range(spark, lake):
    assert (
        extract_year(make_remote_catalog(spark), lake.raw, 2020, max_pages=0).pages == 0
    )
    assert (
        extract_year(make_remote_catalog(spark), lake.raw, 2020, max_pages=4).pages == 4
    )
    assert landed_ids(lake) == [1, 2, 3, 4, 5, 100, 101]


def test_404_stops_pagination_only_for_affected_range(spark, lake):
    totals = extract_year(
        make_remote_catalog(spark, statuses={(LAST_DAY, 2): 404}), lake.raw, 2020
    )
    assert (totals.requests, totals.pages) == (5, 4)
    assert landed_ids(lake) == [1, 2, 3, 4, 5, 100, 101]


def test_resume_after_failure_skips_landed_pages(spark, lake, tmp_path):
    with pytest.raises(ServiceError, match="2020-12-31, page 8: HTTP 429"):
        extract_year(
            make_remote_catalog(spark, statuses={(LAST_DAY, 8): 429}), lake.raw, 2020
        )
    assert landed_ids(lake) == IN_SCOPE[:-1]

    requests_file = tmp_path / "requests"
    extract_year(
        make_remote_catalog(spark, requests_file=requests_file),
        lake.raw,
        2020,
        rerun=RerunMode.RESUME,
    )
    assert landed_ids(lake) == IN_SCOPE
    assert requests_file.read_text().count("page_size=2") == 1


@pytest.mark.parametrize(
    ("rerun", "stale"),
    [(RerunMode.OVERWRITE, [999]), (RerunMode.REPLACE, []), (RerunMode.FINISH, [])],
)
def test_rerun_mode_controls_stale_page_deletion(spark, lake, rerun, stale):
    old_pages = [
        page("games_20200101_20201231_001.json", [game(999)], year)
        for year in (2019, 2020)
    ]
    other_feed_page = page("retro_games_20200101_20201231_001.json", [game(500)])
    lake.raw.append(table(spark, "raw_pages", [*old_pages, other_feed_page]))
    extract_year(make_remote_catalog(spark), lake.raw, 2020, rerun=rerun)
    assert landed_ids(lake) == [*IN_SCOPE, 500, *stale]
    assert landed_ids(lake, 2019) == [999]


def test_batches_fetch_each_block_once(spark, lake, monkeypatch):
    monkeypatch.setattr(remote_catalog, "BLOCKS_PER_TASK", 1)
    extract_year(make_remote_catalog(spark), lake.raw, 2020)
    assert landed_ids(lake) == IN_SCOPE


@pytest.mark.parametrize("blocks_per_task", [1, 16])
def test_ignores_errors_on_pages_after_404(spark, lake, monkeypatch, blocks_per_task):
    monkeypatch.setattr(remote_catalog, "BLOCKS_PER_TASK", blocks_per_task)
    games = [*GAMES, *(game(n, released=NEW_YEAR) for n in range(300, 320))]
    statuses = {(NEW_YEAR, 2): 404, (NEW_YEAR, 4): 500, (NEW_YEAR, 7): 500}
    service = FakeService(games, statuses)
    catalog = RemoteCatalog(
        spark, URL, ACCESS_KEY, SCOPE, connections=3, transport=service
    )
    extract_year(catalog, lake.raw, 2020)
    assert landed_ids(lake) == [*IN_SCOPE, 300]


def test_interrupted_run_resumes_from_next_batch(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(remote_catalog, "BLOCKS_PER_TASK", 1)
    interrupted_catalog = make_remote_catalog(spark)
    original_fetch = interrupted_catalog.fetch

    def interrupt_after_first_batch(*args):
        yield next(original_fetch(*args))
        raise KeyboardInterrupt

    interrupted_catalog.fetch = interrupt_after_first_batch
    with pytest.raises(KeyboardInterrupt):
        extract_year(interrupted_catalog, lake.raw, 2020)
    assert lake.raw.read().count() == 6

    requests_file = tmp_path / "requests"
    extract_year(
        make_remote_catalog(spark, requests_file=requests_file),
        lake.raw,
        2020,
        rerun=RerunMode.RESUME,
    )
    assert landed_ids(lake) == IN_SCOPE
    assert requests_file.read_text().count("page_size=2") == 5


def test_fetch_log_reconciles_with_landed_pages(spark, lake):
    service, failed_urls = FakeService(GAMES), set()

    def flaky_transport(url: str, timeout: float) -> tuple[int, str]:
        if "page=3" in url and url not in failed_urls:
            failed_urls.add(url)
            raise TimeoutError
        return service(url, timeout)

    scope = replace(SCOPE, feed="main")
    retry = RetryPolicy(step_seconds=0)
    catalog = RemoteCatalog(
        spark, URL, ACCESS_KEY, scope, retry, 2, lake.fetch_log, flaky_transport
    )
    totals = asdict(extract_year(catalog, lake.raw, 2020))

    (run,) = AUDITS["runs"](lake).drop("run_id").collect()
    assert {"year": 2020, **run.asDict()} == totals
    assert as_multiset(AUDITS["landed-pages"](lake), "state") == {("current",): 11}
    assert as_multiset(
        AUDITS["requests"](lake).filter("attempts > 1"), "page", "outcome"
    ) == {(3, "ok"): 2}
    assert cli.main(["follow", "range-progress", "--lake", lake.root]) == 0
    assert as_multiset(lake.table(RANGE_PROGRESS).read(), "state") == {("complete",): 2}


def test_rejects_invalid_url_before_adding_access_key(spark):
    with pytest.raises(ValueError, match="Not a web address"):
        RemoteCatalog(spark, "catalog.invalid/games", ACCESS_KEY)


def test_task_retries_do_not_lose_or_duplicate_records(spark, lake):
    service = FakeService(GAMES)

    def crashing_transport(url: str, timeout: float) -> tuple[int, str]:
        if "page=2" in url and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return service(url, timeout)

    extract_year(
        RemoteCatalog(spark, URL, ACCESS_KEY, SCOPE, transport=crashing_transport),
        lake.raw,
        2020,
    )
    assert landed_ids(lake) == IN_SCOPE


@pytest.mark.parametrize(
    "spans", [[(LAST_DAY, NEW_YEAR)], [(NEW_YEAR, LAST_DAY), (LAST_DAY,) * 2]]
)
def test_rejects_reversed_and_overlapping_date_ranges(spark, spans):
    with pytest.raises(ValueError):
        create_ranges_df(spark, spans)


def test_unauthorized_probe_fails_before_any_write(spark, lake):
    with pytest.raises(ServiceError, match="HTTP 401"):
        extract_year(make_remote_catalog(spark, key="wrong"), lake.raw, 2020)
    assert not lake.raw.exists()


def test_catalog_read_raises_on_server_error(spark):
    ranges_df = create_ranges_df(spark, [(NEW_YEAR, date(2020, 1, 31))])
    assert as_multiset(
        make_remote_catalog(spark).read(ranges_df), "page", "records"
    ) == as_multiset([(1, 2), (2, 2), (3, 1)])
    with pytest.raises(ServiceError, match="page 2: HTTP 500"):
        make_remote_catalog(spark, statuses={(NEW_YEAR, 2): 500}).read(ranges_df)
