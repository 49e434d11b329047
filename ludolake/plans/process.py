"""Transform each year's raw pages into five validated Parquet tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ludolake.frames import cached
from ludolake.functions.numbers import is_fractional
from ludolake.models.normalize import MODEL_FIELDS, normalize
from ludolake.quality.data_tests import check_years
from ludolake.sources.page_json import CORRUPT_VERDICTS, flatten_results, parse_pages
from ludolake.storage.lake import Zone
from ludolake.storage.scratch import Scratch

log = logging.getLogger(__name__)

_ROWS_PER_WRITER = 2_000_000


@dataclass(frozen=True)
class YearOutcome:
    """The result of processing one year.

    ``status`` is ``written``, ``bad_page``, ``bad_score``, ``empty`` or ``repeated_key``.
    """

    year: int
    status: str
    detail: str = ""

    @property
    def written(self) -> bool:
        return self.status == "written"


class ProcessingError(Exception):
    """Raised when a year fails validation. Nothing is written for that year."""

    def __init__(self, outcome: YearOutcome):
        super().__init__(f"{outcome.status}: {outcome.detail}")
        self.year = outcome.year


def process_year(
    pages: DataFrame, processed: Zone, year: int, last_label_only: bool = False
) -> None:
    """Overwrite the processed tables for ``year``, or raise a :class:`ProcessingError`."""
    (outcome,) = process_years(pages, processed, [year], last_label_only)
    if not outcome.written:
        raise ProcessingError(outcome)


def process_years(
    pages: DataFrame,
    processed: Zone,
    years: Iterable[int],
    last_label_only: bool = False,
) -> list[YearOutcome]:
    """Process ``years``, parsing their pages once, and return the outcomes in ascending year order.

    A year that fails validation keeps its existing data and does not block the others.
    ``last_label_only`` builds the dimensions from only the last label of each record.
    """
    years = sorted(years)
    parsed = parse_pages(pages.filter(F.col("year").isin(years)), MODEL_FIELDS)
    with Scratch(processed.spark) as scratch:
        records = scratch.keep(flatten_results(parsed, keep_pages=True))
        errors_by_year = {
            row.year: row for row in _summarize_page_errors(records).collect()
        }
        is_valid = F.col("pos").isNotNull() & ~F.col("year").isin(*errors_by_year)
        tables = normalize(records.filter(is_valid), last_label_only)
        # Cache each table so that its key check and its write share a single shuffle.
        with cached(*tables.values()):
            checks = check_years(tables).collect()
            outcomes = [
                _validate_year(
                    year,
                    errors_by_year.get(year),
                    [check for check in checks if check.year == year],
                )
                for year in years
            ]
            if valid_years := [outcome.year for outcome in outcomes if outcome.written]:
                coalesced = {
                    name: tables[name].coalesce(_num_writers(name, checks))
                    for name in tables
                }
                processed.overwrite(coalesced, valid_years)
    for outcome in outcomes:
        log.log(
            logging.INFO if outcome.written else logging.ERROR, "Processed %s", outcome
        )
    return outcomes


def _num_writers(table_name: str, checks: list[Row]) -> int:
    row_count = sum(
        check.row_count for check in checks if check.table_name == table_name
    )
    return 1 + row_count // _ROWS_PER_WRITER


def _summarize_page_errors(records: DataFrame) -> DataFrame:
    error_detail = F.format_string("%s (%s)", "file_path", "verdict")
    is_corrupt = F.col("verdict").isin(*CORRUPT_VERDICTS)
    has_fractional_score = is_fractional(F.col("metacritic"))
    return (
        records.filter(is_corrupt | has_fractional_score)
        .groupBy("year")
        .agg(
            F.count_if(is_corrupt).alias("damaged_pages"),
            F.min(F.when(is_corrupt, error_detail)).alias("first_damaged"),
            F.min(F.when(has_fractional_score, F.col("file_path"))).alias(
                "first_fractional"
            ),
        )
    )


def _validate_year(year: int, errors: Row | None, checks: list[Row]) -> YearOutcome:
    if errors and errors.damaged_pages:
        detail = f"{errors.first_damaged}, first of {errors.damaged_pages} damaged"
        return YearOutcome(year, "bad_page", detail)
    if errors:
        return YearOutcome(
            year, "bad_score", f"fractional metacritic in {errors.first_fractional}"
        )
    if not checks:
        return YearOutcome(year, "empty", "no records")
    if empty_tables := sorted(
        check.table_name for check in checks if not check.row_count
    ):
        return YearOutcome(year, "empty", f"no rows for {', '.join(empty_tables)}")
    if tables_with_duplicates := sorted(
        check.table_name for check in checks if check.surplus_rows
    ):
        return YearOutcome(
            year, "repeated_key", f"in {', '.join(tables_with_duplicates)}"
        )
    return YearOutcome(year, "written")
