"""Tests for reading and storing raw pages. The corrupt payloads and access key are synthetic."""

import json
import random
from pathlib import Path

from ludolake.plans import raw_zone
from ludolake.plans.process import process_years
from ludolake.quality.raw_zone import check_page_structure, detect_schema_drift
from ludolake.sources.page_files import read_page_files
from ludolake.sources.page_json import read_records
from tests.builders import as_multiset, game, page, table


def test_classifies_page_structure(spark):
    expected = {
        '{"results": []}': "ok",
        ' {"results": [{"id": 1, "id": 2}]}\n': "ok",
        '{"count": "many", "results": [5]}': "ok",
        "{}": "no_results",
        '{"Results": [], "nested": {"results": []}}': "no_results",
        '{"results": null}': "not_list",
        '{"results": "[]"}': "not_list",
        '{"results": {}}': "not_list",
        '[{"results": []}]': "not_object",
        "null": "not_object",
        '"{}"': "not_object",
        "": "invalid_json",
        '{"results": [{"id": 1}': "invalid_json",
        '{"results": []}]}': "invalid_json",
        '{"results": []} {}': "invalid_json",
        '{"results": [{"rating": NaN}]}': "invalid_json",
        '{"results":[{"id":1}]}],"closed":true} junk': "invalid_json",
        '{"results":[]}],"values":[{"results":[]}': "invalid_json",
        '{"results": [], "results": 5}': "not_list",
    }
    files = [page(f"{index}.json", body) for index, body in enumerate(expected)]
    structure_df = check_page_structure(table(spark, "raw_pages", files))
    verdicts = dict(structure_df.select("file_path", "verdict").collect())
    assert {file["body"]: verdicts[file["file_path"]] for file in files} == expected


def test_fuzzed_page_validation_matches_strict_json_parser(spark):
    def classify_page(body: str) -> tuple:
        try:
            document = json.loads(body)
        except ValueError:
            return "invalid_json", None
        if not isinstance(document, dict):
            return "not_object", None
        if "results" not in document:
            return "no_results", 0
        results = document["results"]
        return ("ok", len(results)) if isinstance(results, list) else ("not_list", None)

    valid_body = json.dumps(
        {"count": 2, "results": [game(1, [5], name='a"]}'), game(2, rating=1.5)]}
    )
    rng = random.Random(4)
    bodies = [valid_body[:end] for end in range(len(valid_body))]
    for _ in range(3000):
        start = rng.randrange(len(valid_body) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 0-.e/\n\0', k=rng.randrange(3)))
        bodies.append(
            valid_body[:start] + noise + valid_body[start + rng.choice([0, 1, 2, 20]) :]
        )

    files = [page(f"{index}.json", body) for index, body in enumerate(bodies)]
    structure_df = check_page_structure(table(spark, "raw_pages", files))
    expected = [(file["file_path"], *classify_page(file["body"])) for file in files]
    assert as_multiset(structure_df, "file_path", "verdict", "records") == as_multiset(
        expected
    )


def test_malformed_value_does_not_affect_other_fields_or_records(spark):
    results = [
        {"id": 1, "added": "many", "rating": 4, "genres": [7, {"id": 3}]},
        "not a record",
        {"id": 2.0, "added": 5.7, "rating": {}, "genres": "none"},
    ]
    records_df = read_records(table(spark, "raw_pages", [page("a.json", results)]))
    assert as_multiset(
        records_df, "pos", "game_id", "added", "rating", "genres.id"
    ) == as_multiset([(0, 1, None, 4.0, [None, 3]), (2, 2, None, None, None)])


def test_handles_duplicate_keys_and_malformed_values_without_session_config(
    spark, lake, settings
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    labels = (
        '"genres": [{"id": 3, "name": [1]}], "platforms": [{"platform": {"id": 4}}]'
    )
    records = [
        '{"id": "x", "id": 1, "added": "many", "name": "a \\"b\\" \\\\"}',
        '{"id": 2, "rating": "NaN", "metacritic": "Infinity", "added": 9007199254740993}',
        f'{{"id": 3, "name": {{"a": 1, "a": 2}}, "released": [], "rating": 1e999, {labels}}}',
        '{"id": 4, "name": "[Demo]", "released": "{}", "rating": 2.5}',
    ]
    files = [
        page(f"{n}.json", f'{{"results": [{record}]}}')
        for n, record in enumerate(records)
    ]
    pages_df = table(spark, "raw_pages", files)
    columns = (
        "game_id",
        "name",
        "released",
        "rating",
        "metacritic",
        "added",
        "genres.name",
    )
    assert as_multiset(read_records(pages_df), *columns) == as_multiset(
        [
            (1, 'a "b" \\', None, None, None, None, None),
            (2, None, None, None, None, 9007199254740993, None),
            (3, None, None, None, None, None, [None]),
            (4, "[Demo]", "{}", 2.5, None, None, None),
        ]
    )
    assert as_multiset(check_page_structure(pages_df), "verdict") == {("ok",): 4}
    assert process_years(pages_df, lake.processed, [2020])[0].written
    id_drift_df = detect_schema_drift(pages_df).filter("field = 'id'")
    assert as_multiset(id_drift_df, "json_type", "records", "share") == as_multiset(
        [("number", 4, 1.0)]
    )


def test_non_utf8_file_is_flagged_as_corrupt(spark, tmp_path):
    (tmp_path / "year=2020").mkdir()
    (tmp_path / "year=2020/a.json").write_bytes(b'{"results": [{"name": "\xe9"}]}')
    structure_df = check_page_structure(read_page_files(spark, str(tmp_path)))
    assert as_multiset(structure_df, "verdict", "fails_year") == as_multiset(
        [("invalid_json", True)]
    )


def test_overwriting_page_does_not_rewrite_other_ranges(spark, lake):
    names = ["games_20200101_20200630_001.json", "games_20200701_20201231_001.json"]
    raw_zone.store_pages(
        table(spark, "raw_pages", [page(name, "old") for name in names]), lake.raw
    )
    files_before = set(Path(lake.raw.path).rglob("*.json"))
    raw_zone.store_pages(table(spark, "raw_pages", [page(names[0], "new")]), lake.raw)
    (unchanged_file,) = files_before & set(Path(lake.raw.path).rglob("*.json"))
    assert names[1] in unchanged_file.read_text()
    assert as_multiset(lake.raw.read(), "body") == as_multiset([("old",), ("new",)])


def test_read_page_files_includes_files_spark_skips_by_default(spark, tmp_path):
    files = {
        "year=2020/a [1].json": json.dumps({"results": [{"name": "Délta"}]}, indent=2),
        "year=2020/_patch.json": '{"results": []}',
        "year=2020/old/empty.json": "",
        "year=2021/b.json": "é",
    }
    for name, text in files.items():
        path = tmp_path / "raw zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")

    root = str(tmp_path / "raw zone")
    expected = [(name, int(name[5:9]), text) for name, text in files.items()]
    assert as_multiset(
        read_page_files(spark, root), "file_path", "year", "body"
    ) == as_multiset(expected)
    assert as_multiset(
        read_page_files(spark, root, [2021, 2022]), "body"
    ) == as_multiset([("é",)])


def test_store_pages_upserts_by_path_and_redacts_access_key(spark, lake):
    initial_pages = [
        page("a.json", "old"),
        page("b.json", ""),
        page("a.json", "other", year=2021),
    ]
    raw_zone.store_pages(
        table(spark, "raw_pages", [*initial_pages, page("notes.txt", "x")]), lake.raw
    )
    updated_pages = [page("a.json", 'é\r\n"?key=made-up"'), page("c.json", "new")]
    updates_df = table(spark, "raw_pages", updated_pages)
    for _ in range(2):
        raw_zone.store_pages(updates_df, lake.raw)
    assert as_multiset(lake.raw.read(), "file_path", "body") == as_multiset(
        [
            ("year=2020/a.json", 'é\r\n"?key=REDACTED"'),
            ("year=2020/b.json", ""),
            ("year=2020/c.json", "new"),
            ("year=2021/a.json", "other"),
        ]
    )


def test_compaction_is_idempotent(spark, lake):
    compact_table = lake.table(raw_zone.COMPACT_PAGES)

    def compact_and_read(body) -> str:
        raw_zone.compact_pages(
            table(spark, "raw_pages", [page("a.json", body)]), compact_table
        )
        (file,) = Path(compact_table.path).glob("year=2020/*.json")
        return file.read_text(encoding="utf-8")

    line = compact_and_read(
        [game(1, [5], name='Délta 🎲 "x"\n', metacritic=80, blurb="unknown"), {}]
    )
    assert line.count("\n") == 1
    assert "Délta 🎲" in line and '"added":null' in line and "blurb" not in line
    assert compact_and_read(line) == line


def test_every_record_is_either_accepted_or_rejected(spark, lake):
    records = [
        game(1, released="2020-3-5"),
        game(2, released="TBA"),
        game(None, [None]),
        game(1),
    ]
    validated_table = lake.table(raw_zone.VALIDATED_RECORDS)
    pages_df = table(spark, "raw_pages", [page("a.json", records)])
    raw_zone.validate_records(read_records(pages_df), validated_table)
    assert as_multiset(
        validated_table.read(), "pos", "status", "reasons"
    ) == as_multiset(
        [
            (0, "accepted", []),
            (1, "rejected", ["bad_date"]),
            (2, "rejected", ["null_id", "null_genre_id"]),
            (3, "accepted", []),
        ]
    )
