from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ludolake.schemas import LONG, STRING, TableSpec, struct_of
from ludolake.storage import scratch
from ludolake.storage.metastore import register_table
from ludolake.storage.table import Table
from tests.builders import as_multiset, frame

NOTES = TableSpec(
    "notes",
    struct_of(id=LONG, text=STRING, year=LONG),
    key=("year", "id"),
    partition_by=("year",),
)
INITIAL_ROWS = [(1, "a", 2020), (None, "b", 2020), (2, "c", 2021), (3, "d", 2022)]


def make_notes(spark, rows):
    return frame(spark, "id bigint, text string, year bigint", rows)


def list_parquet_files(table: Table, subdir: str = "") -> set[Path]:
    return set(Path(table.path, subdir).rglob("*.parquet"))


@pytest.fixture
def stored(spark, lake) -> Table:
    table = lake.table(NOTES)
    table.append(make_notes(spark, INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty_and_can_be_cleared(lake):
    table = lake.table(NOTES)
    table.clear([2020])
    assert not table.exists()
    assert table.read().schema == NOTES.schema and table.read().isEmpty()


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_replaces_or_clears_only_target_partitions(
    spark, stored, settings, session_mode
):
    settings({"spark.sql.sources.partitionOverwriteMode": session_mode})
    files_before = list_parquet_files(stored, "year=2022")
    for _ in range(2):
        stored.overwrite(
            make_notes(spark, [(9, "new", 2020), (9, "unasked", 2022)]),
            [2020, 2021, 2030],
        )
        assert as_multiset(stored.read()) == as_multiset(
            [(9, "new", 2020), (3, "d", 2022)]
        )
    assert list_parquet_files(stored, "year=2022") == files_before
    assert stored.read().schema == NOTES.schema

    stored.overwrite(make_notes(spark, [(5, "all", 2025)]))
    assert as_multiset(stored.read()) == as_multiset([(5, "all", 2025)])


@pytest.mark.parametrize("kept", [1, 2])
def test_partition_overwrite_clears_only_stale_subpartitions(spark, lake, kept):
    table = lake.table(replace(NOTES, partition_by=("year", "id")))
    table.append(make_notes(spark, [(1, "old", 2020), (2, "old", 2020)]))
    table.overwrite(make_notes(spark, [(kept, "new", 2020)]), [2020])
    assert as_multiset(table.read()) == as_multiset([(kept, "new", 2020)])


@pytest.mark.parametrize("partitions", [None, [2020]])
def test_failed_overwrite_preserves_existing_rows(spark, stored, partitions):
    failing_df = spark.range(1).selectExpr(
        "id", "raise_error('boom') AS text", "2020 AS year"
    )
    with pytest.raises(Exception, match="boom"):
        stored.overwrite(failing_df, partitions)
    assert as_multiset(stored.read()) == as_multiset(INITIAL_ROWS)


def test_append_does_not_commit_temporary_files_from_killed_job(spark, stored):
    stale_task_dir = Path(
        stored.path, "_temporary/0/task_202601010000_0001_m_000000/year=2020"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [99], "text": ["stale"]}), stale_task_dir / "part-00000.parquet"
    )
    stored.append(make_notes(spark, [(8, "f", 2020)]))
    assert as_multiset(stored.read()) == as_multiset([*INITIAL_ROWS, (8, "f", 2020)])


def test_upsert_matches_null_keys_and_appends_to_insert_only_partitions(spark, stored):
    files_before = list_parquet_files(stored, "year=2021")
    stored.upsert(make_notes(spark, [(None, "B", 2020), (7, "e", 2021)]))
    assert as_multiset(stored.read()) == as_multiset(
        [INITIAL_ROWS[0], (None, "B", 2020), (7, "e", 2021), *INITIAL_ROWS[2:]]
    )
    assert files_before < list_parquet_files(stored, "year=2021")


@pytest.mark.parametrize("partitions", [None, [2020, 2021]])
def test_interrupted_rewrite_recovers_without_data_loss(
    spark, lake, stored, monkeypatch, partitions
):
    original_overwrite = Table._overwrite

    def truncate_then_interrupt(table, df, partition_values):
        original_overwrite(table, df.limit(0), partition_values)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_overwrite", truncate_then_interrupt)
        stored.rewrite(stored.read().filter("text <> 'c'"), partitions)

    expected = [row for row in INITIAL_ROWS if row[1] != "c"]
    reopened_table = lake.table(NOTES)
    assert as_multiset(reopened_table.read()) == as_multiset(expected)
    reopened_table.append(make_notes(spark, [(8, "f", 2020)]))
    on_disk_df = spark.read.schema(NOTES.schema).parquet(stored.path)
    assert (
        as_multiset(on_disk_df)
        == as_multiset(reopened_table.read())
        == as_multiset([*expected, (8, "f", 2020)])
    )


def test_rewrite_uses_no_scratch_space_and_cleans_up_staging(stored, monkeypatch):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _spark: pytest.fail("used scratch space")
    )
    stored.rewrite(stored.read())
    assert not any(Path(stored.path).with_name("_staging").iterdir())


def test_truncated_journal_entry_is_ignored(stored):
    journal_dir = Path(stored.path).with_name("_journal")
    journal_dir.mkdir()
    (journal_dir / "notes").write_text('{"rows": "scra')
    assert as_multiset(stored.read()) == as_multiset(INITIAL_ROWS)


def test_clustered_table_is_sorted_across_files(spark, lake, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = lake.table(replace(NOTES, partition_by=(), cluster_by=("text",)))
    table.overwrite(
        make_notes(spark, [(n, str(n * 37 % 101), 2020) for n in range(100)])
    )
    files = sorted(list_parquet_files(table))
    texts = [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
    assert len(files) > 1 and texts == sorted(texts)


def test_register_table_reflects_reloads_and_rejects_name_conflicts(
    spark, lake, stored
):
    register_table(stored, "registered_notes")
    assert as_multiset(
        spark.sql("SELECT id, text, year FROM registered_notes")
    ) == as_multiset(INITIAL_ROWS)
    stored.overwrite(make_notes(spark, [(5, "all", 2025)]))
    register_table(stored, "registered_notes")
    assert as_multiset(spark.table("registered_notes")) == as_multiset(
        [(5, "all", 2025)]
    )
    with pytest.raises(FileExistsError):
        register_table(lake.raw, "registered_notes")


def test_scratch_space_uses_session_checkpoint_dir(spark):
    assert scratch.Scratch(spark).uri.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
