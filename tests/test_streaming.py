"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ludolake.plans.raw_zone import CORRUPT_PAGES, store_pages
from ludolake.queries import streams
from ludolake.queries.index import all_queries
from ludolake.schemas import FETCH_LOG, LONG, TableSpec, struct_of
from ludolake.sources.snapshot import SCHEMAS, Snapshot
from ludolake.storage import change_log
from ludolake.streaming import fetch_log, overwrites, pages
from ludolake.streaming.runner import StreamRun
from tests.builders import arrow_table, as_multiset, frame, game, page, table
from tests.comparison import assert_matches_sql

STREAMS = {
    name: query
    for name, query in all_queries().items()
    if query.run.__module__ == streams.__name__
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_batch_replay(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def stream_in_three_batches(_snapshot, table_name):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet"))
        for file_index in range(3):
            batch_rows = rows.take(list(range(file_index, len(rows), 3)))
            pq.write_table(batch_rows, tmp_path / f"{file_index}.parquet")
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path))

    original_start, batch_ids = StreamRun.start, []

    def start_with_restart(run, df, sink, mode="append"):
        def fail_once_before_commit(batch_df, batch_id):
            sink(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("stopped on purpose")

        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            original_start(run, df, fail_once_before_commit, mode).awaitTermination()
        return original_start(run, df, fail_once_before_commit, mode)

    monkeypatch.setattr(Snapshot, "stream", stream_in_three_batches)
    monkeypatch.setattr(StreamRun, "start", start_with_restart)
    assert_matches_sql(
        STREAMS[name].run(spark, awkward_dir), STREAMS[name].sql, awkward_dir
    )
    assert batch_ids == [0, 1, 1, 2]


def land_and_run_stream(spark, lake, start_stream, *raw_pages: dict) -> None:
    store_pages(table(spark, "raw_pages", list(raw_pages)), lake.raw)
    start_stream(
        lake.raw.read_stream(), lake, StreamRun(f"{lake.root}/checkpoint")
    ).awaitTermination()


def test_reingested_page_updates_only_its_own_games(spark, lake):
    initial_pages = [
        page("a.json", [game(7, added=1)]),
        page("b.json", [game(8)]),
        page("c.json", "{"),
    ]
    land_and_run_stream(spark, lake, pages.follow_games, *initial_pages)
    games = lake.change_log(pages.LIVE_GAMES)
    files_before = set(Path(games.path).rglob("*.parquet"))

    land_and_run_stream(
        spark, lake, pages.follow_games, page("a.json", [game(7, added=2)], day=2)
    )
    assert as_multiset(games.read(), "game_id", "added", "copies") == as_multiset(
        [(7, 2, 2), (8, None, 1)]
    )
    assert as_multiset(lake.table(CORRUPT_PAGES).read()) == {
        ("year=2020/c.json", "invalid_json", 2020): 1
    }
    changed_files = set(Path(games.path).rglob("*.parquet")) ^ files_before
    assert sum(pq.read_metadata(file).num_rows for file in changed_files) == 1


def test_genre_engagement_uses_only_latest_page_version(spark, lake, tmp_path):
    source_dir = tmp_path / "landings"
    checkpoint = tmp_path / "checkpoint"
    source_dir.mkdir()

    def process_batch(name: str, *raw_pages: dict):
        pq.write_table(
            arrow_table("raw_pages", list(raw_pages)), source_dir / f"{name}.parquet"
        )
        stream_df = spark.readStream.schema(SCHEMAS["raw_pages"]).parquet(
            str(source_dir)
        )
        run = ReplayingStreamRun(str(checkpoint))
        overwrites.follow_genre_engagement(stream_df, lake, run).awaitTermination()
        return as_multiset(overwrites.genre_engagement(lake).drop("year"))

    page_a = page("a.json", [game(1, [5], added=10), game(2, [6], added=3)])
    page_b = page("b.json", [game(1, [7], added=20), game(3, [6])])
    assert process_batch("first", page_a, page_b, page_a) == as_multiset(
        [(5, 1, 10), (6, 2, 3), (7, 1, 10)]
    )
    expected_after_overwrite = as_multiset([(6, 1, None), (7, 1, 20)])
    assert (
        process_batch("rerun", page("a.json", [], day=3), page_b)
        == expected_after_overwrite
    )
    assert (
        process_batch("late", page("a.json", [game(9, [5])], day=2))
        == expected_after_overwrite
    )


class ReplayingStreamRun(StreamRun):
    def start(self, df, sink, mode="append"):
        return super().start(df, lambda *args: [sink(*args) for _ in range(2)], mode)


def test_change_log_compacts_and_is_idempotent_on_replay(spark, lake, monkeypatch):
    monkeypatch.setattr(change_log, "SLOTS_PER_TIER", 2)
    log = lake.change_log(
        TableSpec("notes", struct_of(id=LONG, value=LONG), key=("id",))
    )
    keys = [1, None, 2, 3, 2, None, 4, 2, 5]
    for batch_id in [*range(8), 7, 8]:
        log.upsert(
            frame(spark, "id long, value long", [(keys[batch_id], batch_id)]), batch_id
        )
    assert as_multiset(log.read()) == as_multiset(
        [(1, 0), (None, 5), (2, 7), (3, 3), (4, 6), (5, 8)]
    )
    assert len(list(Path(log.path).glob("slot=*"))) == 7


MIDNIGHT = datetime(2026, 2, 1)


def stream_faults(
    spark, lake, source_dir: Path, start_stream, *batches: list[int]
) -> None:
    """Write and process each batch of faults, given as offsets in seconds from MIDNIGHT."""
    for batch_index, offsets in enumerate(batches):
        faults = [
            {
                "attempt_id": offset,
                "feed": "f",
                "attempt": 1,
                "http_status": 503,
                "requested_at": MIDNIGHT + timedelta(seconds=offset),
            }
            for offset in offsets
        ]
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            arrow_table("fetch_log", faults), source_dir / f"{batch_index}.parquet"
        )
        stream_df = spark.readStream.schema(FETCH_LOG.schema).parquet(str(source_dir))
        start_stream(
            stream_df, lake, StreamRun(f"{lake.root}/checkpoint")
        ).awaitTermination()


def test_late_fault_merges_outages_across_month_boundary(spark, lake, tmp_path):
    batches = ([-500, -90, -60, 60, 121], [0, 60])
    stream_faults(spark, lake, tmp_path / "log", fetch_log.follow_outages, *batches)
    outages = lake.table(fetch_log.OUTAGES).read().orderBy("started_at").collect()
    assert [((o.started_at - MIDNIGHT).total_seconds(), o.faults) for o in outages] == [
        (-500, 1),
        (-90, 4),
        (121, 1),
    ]


def test_fetch_health_includes_late_arriving_rows(spark, lake, tmp_path):
    stream_faults(
        spark, lake, tmp_path / "log", fetch_log.follow_health, [0, 86400], [10]
    )
    assert as_multiset(
        lake.table(fetch_log.FETCH_HEALTH).read(), "window_start", "attempts"
    ) == as_multiset([(MIDNIGHT, 2), (MIDNIGHT + timedelta(days=1), 1)])
