"""Generate a synthetic test snapshot covering the edge cases that the table schemas allow.

Values are drawn from small pools, so nulls, duplicates, ties and a hot game ID occur throughout.
Some page bodies are deliberately corrupt.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import write_snapshot

NAMES = [
    None,
    "",
    " ",
    "Alpha",
    "ALPHA",
    " alpha\t",
    "Be\nta",
    "be ta",
    'Q"uo\\te',
    "é",
    "é",
]
NAMES += ["￮ wide", "🎲 dice", '{"results": [1]}', "x&key=kept"]
DATES = [
    None,
    "",
    "TBA",
    "2021",
    "2021-03",
    "2021-02-30",
    "2021-3-5",
    "05/03/2021",
    "2021-03-05",
]
DATES += [" 2021-03-05", "2021-03-05\n", "2021-03-05T10:00", "0000-01-01", "2025-12-31"]
DATES += ["2020-02-29", "2023-11-30", "2024-01-01", "2018-06-15"]
GENRE_IDS = [None, 1, 2, 3, 10, 52, 52, 52, 99]
PLATFORM_IDS = [None, 4, 4, 7, 186, 187, 18, 999]
LABEL_NAMES = [None, "Indie", "indie", "Indie ", "Ação"]
STATUSES = [200, 200, 200, 404, 429, 500, 502, 503, 504, None, None]
CORRUPT_BODIES = [
    "",
    "null",
    "[]",
    '{"results": [{"id": 1}, {"id"',
    '{"results": [{"id": 1}]} trailing',
    '{"results": [{"id": 1}]}, {"results": []}',
    "{'results': [{'id': 1}]}",
    '{"results": null}',
    '{"results": "[]"}',
    '{"results": {"id": 1}}',
]


def write_edge_case_snapshot(output_dir: Path, seed: int = 7) -> None:
    gen = _RandomDataGenerator(seed)
    batch_years = [2022, 2024, 2026]
    labels = gen.labels([*batch_years, 2027])
    write_snapshot(
        output_dir,
        catalog_games=gen.catalog(),
        fetch_log=gen.fetch_log(),
        raw_pages=gen.raw_pages(),
        games=gen.games([2020, 2021, 2023, 2024]),
        game_genre=gen.bridge("genre_id", GENRE_IDS, [2019, 2020, 2021, 2024]),
        game_platform=gen.bridge("platform_id", PLATFORM_IDS, [2020, 2021, 2022, 2024]),
        genres=[
            {"genre_id": i, "name": gen.choice(LABEL_NAMES)} for i in GENRE_IDS[:-1]
        ],
        platforms=[
            {"platform_id": i, "name": gen.choice(LABEL_NAMES)}
            for i in PLATFORM_IDS[:-1]
        ],
        batch_games=_deduplicate(gen.games(batch_years), "game_id", "year"),
        batch_game_genre=_deduplicate(
            gen.bridge("genre_id", GENRE_IDS, [2021, 2024, 2026])
        ),
        batch_game_platform=_deduplicate(
            gen.bridge("platform_id", PLATFORM_IDS, [2024])
        ),
        batch_labels=2 * _deduplicate(labels, "dim_table", "label_id", "year"),
    )


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key or row): row for row in rows}.values())


class _RandomDataGenerator(random.Random):
    def game_id(self) -> int | None:
        return self.choice(
            [7, self.choice([None, -3, 0, 2**40, *range(40)]), self.randrange(60)]
        )

    def measures(self) -> dict:
        return {
            "rating": self.choice([None, 0.0, 1.25, 3.5, 4.75, 5.0, 7.5]),
            "ratings_count": self.choice([None, 0, 1, 30]),
            "added": self.choice([None, -1, 0, 0, 3, 100, 70000]),
            "playtime": self.choice([None, -1, 2, 9999]),
            "metacritic": self.choice([None, 0, 55, 80, 101]),
        }

    def some(self, factory) -> list | None:
        return self.choice(
            [None, *([factory() for _ in range(n)] for n in (0, 1, 2, 2, 5))]
        )

    def games(self, years: list[int]) -> list[dict]:
        return [
            {
                "game_id": self.game_id(),
                "name": self.choice(NAMES),
                "released": self.choice(DATES),
                **self.measures(),
                "year": self.choice(years),
            }
            for _ in range(200)
        ]

    def bridge(self, id_column: str, ids: list, years: list[int]) -> list[dict]:
        return [
            {
                "game_id": self.game_id(),
                id_column: self.choice(ids),
                "year": self.choice(years),
            }
            for _ in range(400)
        ]

    def labels(self, years: list[int]) -> list[dict]:
        return [
            {
                "label_id": self.choice(GENRE_IDS + PLATFORM_IDS),
                "dim_table": self.choice(["genres", "platforms", "Genres"]),
                "name": self.choice(LABEL_NAMES),
                "year": self.choice(years),
            }
            for _ in range(60)
        ]

    def catalog(self) -> list[dict]:
        def make_label(ids: list) -> dict:
            label_id = self.choice(ids[1:])
            return {"id": label_id, "name": LABEL_NAMES[label_id % len(LABEL_NAMES)]}

        dates = [None, date(2019, 12, 31), date(2026, 1, 1), *[date(2025, 12, 31)] * 8]
        dates += [
            date(year, month, 1) for year in range(2020, 2026) for month in (1, 3)
        ]
        game_ids = {
            self.choice([1, -1]) * self.getrandbits(self.choice([8, 20, 62]))
            for _ in range(900)
        }
        return [
            {
                "id": game_id,
                "name": self.choice(NAMES),
                "released": self.choice(dates),
                **self.measures(),
                "genres": self.some(lambda: make_label(GENRE_IDS)),
                "platforms": self.some(lambda: {"platform": make_label(PLATFORM_IDS)}),
                "stores": self.some(
                    lambda: {"store": self.choice([None, {"id": 1}, {"id": 9}])}
                ),
            }
            for game_id in game_ids
        ]

    def record(self, year: int):
        def make_label(ids: list) -> dict:
            return self.sparse(
                {"id": self.choice(ids), "name": self.choice(LABEL_NAMES)}
            )

        record = {
            "id": self.game_id(),
            "name": self.choice(NAMES),
            "released": self.choice(DATES),
            **self.measures(),
            "metacritic": self.choice([None, 80, 80.0, 80.5 if year == 2019 else 7]),
            "genres": self.some(lambda: make_label(GENRE_IDS)) if year != 2018 else [],
            "platforms": self.some(
                lambda: self.sparse({"platform": make_label(PLATFORM_IDS)})
            ),
            "Name": self.choice([True, 1.5, "x", [], {"id": 5}, None]),
        }
        if year == 2022 and self.random() < 0.1:
            return self.choice(
                [None, 5, "text", [record], {}, {**record, "added": "many"}]
            )
        return self.sparse(record)

    def sparse(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def raw_pages(self) -> list[dict]:
        files = {
            (2021, f"bad_{n:03d}.json"): body for n, body in enumerate(CORRUPT_BODIES)
        }
        files[2022, "manifest.json"] = '{"note": "\\"results\\": 5"}'
        files[2022, "notes.txt"] = files[2023, "only.JSON"] = "not a page"
        for year in range(2018, 2023):
            page_numbers = ("001", "0001", "003", "1000")
            names = [
                f"f_games_{year}0101_{year}0630_{number}.json"
                for number in page_numbers
            ]
            for name in [
                *names,
                "_patch.json",
                "é_002.json",
                "🎲_002.json",
                "￮_002.json",
            ]:
                body = {
                    "count": self.choice([None, 0, 41, 130, 45000]),
                    "next": self.choice(
                        [None, "https://catalog.invalid/?key=made-up&page=2"]
                    ),
                    "results": [
                        self.record(year) for _ in range(self.choice([0, 6, 12, 12]))
                    ],
                }
                files[year, name] = json.dumps(
                    body,
                    indent=self.choice([None, 2]),
                    ensure_ascii=self.random() < 0.5,
                )
        return [
            {
                "file_path": f"year={year}/{name}",
                "year": year,
                "landed_at": datetime(2026, 1, self.randint(1, 3), 0, 0, 0, 123456),
                "body": body,
            }
            for (year, name), body in self.sample(sorted(files.items()), len(files))
        ]

    def fetch_log(self) -> list[dict]:
        dates = [date(2020, 1, 1), date(2020, 6, 30), date(2025, 12, 31)]
        start = datetime(2026, 1, 31, 23)
        attempts = [
            {
                "attempt_id": attempt_id,
                "run_id": self.randrange(4),
                "feed": self.choice(["f", "f", "F"]),
                "year": self.choice([2020, 2021]),
                "kind": self.choice(["page", "page", "probe", "Page"]),
                "range_start": self.choice(dates),
                "range_end": self.choice(dates),
                "page": self.choice([1, 2, 3, 1000, 32768, 32769]),
                "attempt": self.randint(1, 6),
                "requested_at": start + timedelta(seconds=30 * self.randrange(240)),
                "http_status": self.choice(STATUSES),
                "net_error": self.choice([None, "timeout", "connection", "other"]),
                "elapsed_ms": self.choice([None, 5, 250]),
                "total_count": self.choice([None, 0, 40, 81]),
                "results_count": self.choice([None, 0, 40]),
            }
            for attempt_id in range(500)
        ]
        return self.choices(attempts, k=600)
