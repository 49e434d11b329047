"""Builders for small test inputs. All games, URLs and access keys are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludolake.frames import create_literal_df
from ludolake.sources.snapshot import SCHEMAS

URL = "https://catalog.invalid/games"
ACCESS_KEY = "made-up-key"


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named snapshot table's schema. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def as_multiset(rows: DataFrame | list[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def game(game_id, genres=(), platforms=(4,), stores=(1,), **fields) -> dict:
    """Build a nested game record. Each genre is an (id, name) pair or an id, named ``G<id>``."""
    genre_pairs = (
        genre if isinstance(genre, tuple) else (genre, f"G{genre}") for genre in genres
    )
    return {
        "id": game_id,
        **fields,
        "genres": [{"id": genre_id, "name": name} for genre_id, name in genre_pairs],
        "platforms": [
            {"platform": {"id": pid, "name": f"P{pid}"}} for pid in platforms
        ],
        "stores": [{"store": {"id": store_id}} for store_id in stores],
    }


def page(name: str, body: list | str, year: int = 2020, day: int = 1) -> dict:
    """Build a raw file row from a list of records, serialized as JSON, or from arbitrary text."""
    if not isinstance(body, str):
        body = json.dumps(
            {"count": len(body), "results": body}, indent=2, ensure_ascii=False
        )
    landed_at = datetime(2026, 1, day)
    return {
        "file_path": f"year={year}/{name}",
        "year": year,
        "landed_at": landed_at,
        "body": body,
    }


class FakeService:
    """Fake HTTP transport that filters, sorts and paginates records like the real API.

    ``statuses`` overrides the response status by (range start, page number). If ``requests_file``
    is set, every URL is logged to it, since requests are made in other processes.
    """

    def __init__(
        self, games: list[dict], statuses=None, requests_file: Path | None = None
    ):
        self.games = games
        self.statuses = statuses or {}
        self.requests_file = requests_file

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        if self.requests_file:
            with self.requests_file.open("a") as request_log:
                request_log.write(url + "\n")
        query = dict(parse_qsl(urlsplit(url).query))
        if query["key"] != ACCESS_KEY:
            return 401, ""
        start, end = map(date.fromisoformat, query["dates"].split(","))
        page_number = int(query["page"])
        page_size = int(query["page_size"])
        if page_size > 1 and (start, page_number) in self.statuses:
            return self.statuses[start, page_number], ""

        def matches_filter(record: dict, entity: str) -> bool:
            requested_ids = query[f"{entity}s"].split(",")
            return any(
                str(item[entity]["id"]) in requested_ids
                for item in record[f"{entity}s"]
            )

        matches = [
            record
            for record in self.games
            if start <= record["released"] <= end
            and matches_filter(record, "platform")
            and matches_filter(record, "store")
        ]
        matches.sort(key=lambda record: (-record["released"].toordinal(), record["id"]))
        next_url = f"{URL}?{urlencode({**query, 'page': page_number + 1})}"
        body = {
            "count": len(matches),
            "next": next_url if page_number * page_size < len(matches) else None,
            "results": matches[(page_number - 1) * page_size : page_number * page_size],
        }
        return 200, json.dumps(body, default=str, ensure_ascii=False)
