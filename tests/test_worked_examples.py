"""Check reports and audits against hand-computed results on a small synthetic snapshot."""

import json
from datetime import date

import pytest

from ludolake.queries.index import all_queries
from ludolake.sources.snapshot import SCHEMAS
from tests.builders import as_multiset, game, page, write_snapshot

# Game 1 appears in two years and game 2 twice in one. Games 5 and 6 and genre 30 are orphan keys.
ALPHA_2020_ROW = (1, "Alpha", "2020-11-05", 4.0, 10, 60, 1, 80, 2020)
ALPHA_2021_ROW = (1, "Alpha", "2021-01-20", 5.0, 30, 90, 1, 90, 2021)
BETA_ROW = (2, "Beta", "2020-11-30", 3.0, 10, 10, 2, 50, 2020)
DUPLICATE_BETA_ROW = (3, " beta", "2020-11-30", 0.0, 0, 0, 0, None, 2021)
INVALID_DATE_ROW = (4, "Delta", "TBA", None, None, None, None, None, 2021)
UPDATED_ALPHA_ROW = (1, "Alpha", "2021-01-20", 5.0, 30, 95, 1, 90, 2021)
NEW_GAME_ROW = (7, "Eta", None, None, None, 5, None, None, 2021)

TABLES = {
    "games": [
        ALPHA_2020_ROW,
        ALPHA_2021_ROW,
        BETA_ROW,
        BETA_ROW,
        DUPLICATE_BETA_ROW,
        INVALID_DATE_ROW,
    ],
    "game_genre": [
        *[(1, 10, 2020), (2, 10, 2020), (2, 10, 2020), (2, 20, 2020), (None, 20, 2020)],
        *[(1, 10, 2021), (3, 10, 2021), (5, 10, 2021), (6, 10, 2021), (4, 30, 2021)],
    ],
    "game_platform": [
        (1, 4, 2020),
        (2, 4, 2020),
        (2, 7, 2020),
        (1, 4, 2021),
        (3, 18, 2021),
    ],
    "genres": [(10, "Indie"), (20, "Action")],
    "platforms": [(4, "Desk"), (7, "Hand"), (18, None)],
    "batch_games": [UPDATED_ALPHA_ROW, INVALID_DATE_ROW, NEW_GAME_ROW],
    "batch_game_genre": [(1, 20, 2021), (4, 30, 2021), (7, 20, 2021)],
    "batch_game_platform": [(1, 4, 2021)],
}
CATALOG = [
    game(1, released=date(2021, 1, 20), added=100),
    game(2, stores=[9], released=date(2020, 11, 30), added=12),
    game(8, released=date(2021, 5, 1)),
    game(9, platforms=[], stores=[], released=date(2021, 5, 1), added=1),
]
FIRST = "year=2020/r_001.json"
THIRD = "year=2020/r_003.json"
API_RESULTS = {
    "r_001.json": [
        {"id": 1, "added": 5, "genres": [{"id": 10, "name": "Indie"}]},
        {"id": 2, "genres": [{"id": 10, "name": "Indie"}]},
    ],
    "r_003.json": [
        {"id": 1, "added": None, "genres": [{"id": 10, "name": "indy"}]},
        {"id": 2, "tba": False},
    ],
}

EXPECTED = {
    "check_orphans": [
        ("game_genre", "game_id", 5, 1, 2021, 2021),
        ("game_genre", "game_id", 6, 1, 2021, 2021),
        ("game_genre", "genre_id", 30, 1, 2021, 2021),
    ],
    "check_release_year": [
        (2020, "ok", 3, 1.0),
        *((2021, status, 1, 1 / 3) for status in ("ok", "other_year", "unreadable")),
    ],
    "check_year_tables": [
        *[("games", 2020, 3, 1, False), ("games", 2021, 3, 0, True)],
        *[("game_genre", 2020, 5, 1, False), ("game_genre", 2021, 5, 0, True)],
        *[("game_platform", 2020, 3, 0, True), ("game_platform", 2021, 2, 0, True)],
        *[("genres", None, 2, 0, True), ("platforms", None, 3, 0, True)],
    ],
    "reload_diff": [
        (2021, 1, "changed", ["added", "genres"]),
        (2021, 3, "gone", []),
        (2021, 4, "same", []),
        (2021, 7, "new", []),
    ],
    "upsert_games": [
        *[(*UPDATED_ALPHA_ROW, "updated"), (*BETA_ROW, "kept")] * 2,
        (*DUPLICATE_BETA_ROW, "kept"),
        (*INVALID_DATE_ROW, "updated"),
        (*NEW_GAME_ROW, "inserted"),
    ],
    "mart_incremental_refresh": [
        (2020, 10, 2, 100, False),
        (2020, 20, 1, 20, False),
        (2021, 20, 2, 100, True),
    ],
    "game_wide_table": [
        (1, date(2021, 1, 20), 90, ["Indie"], ["Desk"]),
        (2, date(2020, 11, 30), 10, ["Action", "Indie"], ["Desk", "Hand"]),
        (3, date(2020, 11, 30), 0, ["Indie"], []),
        (4, None, None, [], []),
    ],
    "warehouse_staleness": [(2020, 2, 1, 1, 0, 0), (2021, 3, 2, 0, 1, 10)],
    "range_completeness": [("year=2020/r", 81, 2, [2], 4, 2, False)],
    "raw_schema_drift": [
        (2020, "id", "number", 4, 1.0, False),
        (2020, "added", "number", 1, 0.25, False),
        (2020, "added", "null", 1, 0.25, False),
        (2020, "genres", "array", 3, 0.75, False),
        (2020, "tba", "boolean", 1, 0.25, True),
    ],
    "repeated_record_conflicts": [
        (2020, 1, 2, 2, FIRST, THIRD, True),
        (2020, 2, 2, 1, FIRST, THIRD, False),
    ],
    "label_spellings": [
        (2020, "genres", 10, "Indie", 2, 2 / 3, False),
        (2020, "genres", 10, "indy", 1, 1 / 3, True),
    ],
}


@pytest.fixture(scope="module")
def snapshot_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("worked"),
        catalog_games=CATALOG,
        raw_pages=[
            page(name, json.dumps({"count": 81, "results": results}))
            for name, results in API_RESULTS.items()
        ],
        **{
            name: [dict(zip(SCHEMAS[name].names, row)) for row in TABLES[name]]
            for name in TABLES
        },
    )


def round_floats(rows) -> list[list]:
    return [
        [round(value, 9) if isinstance(value, float) else value for value in r]
        for r in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, snapshot_dir, name):
    rows = all_queries()[name].run(spark, snapshot_dir).collect()
    assert as_multiset(round_floats(rows)) == as_multiset(round_floats(EXPECTED[name]))
