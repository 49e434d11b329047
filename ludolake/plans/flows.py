"""End-to-end flows that build the marts from the catalog or directly from the raw zone."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.frames import cached
from ludolake.models.normalize import MODEL_FIELDS, normalize
from ludolake.operators.date_ranges import calendar_years
from ludolake.operators.dedup import last_per_key
from ludolake.plans.build import MartOutcome, FailurePolicy, build_marts
from ludolake.plans.extract import RerunMode, extract_spans
from ludolake.plans.load import load_years
from ludolake.plans.process import ProcessingError, process_years
from ludolake.plans.raw_zone import CORRUPT_PAGES, damaged_pages
from ludolake.quality.data_tests import DataTestError
from ludolake.schemas import DIMENSIONS
from ludolake.sources.catalog import Catalog, ServiceError
from ludolake.sources.page_json import flatten_results, parse_pages
from ludolake.storage.lake import Lake


class StageFailed(Exception):
    """Raised when a service or data error fails a pipeline stage."""

    def __init__(self, stage: str, years: Sequence[int], reason: Exception):
        super().__init__(
            f"Stage {stage} failed for {', '.join(map(str, years))}: {reason}"
        )
        self.stage = stage
        self.years = list(years)


def refresh_year(
    catalog: Catalog,
    lake: Lake,
    year: int = 2020,
    max_pages: int | None = None,
    resume: bool = False,
) -> None:
    """Extract, process and load one year, test the warehouse, and fully rebuild the marts."""
    backfill(catalog, lake, year, year, max_pages, resume)


def backfill(
    catalog: Catalog,
    lake: Lake,
    first_year: int,
    last_year: int,
    max_pages: int | None = None,
    resume: bool = False,
) -> None:
    """Run the full pipeline for a range of years, raising :class:`StageFailed` on failure.

    Each stage handles all years in one pass, equivalent to loading them in ascending order.
    If a year fails processing, earlier years are still loaded. The marts are updated only after
    every stage succeeds, and rerunning after any interruption produces the same final state.

    A full run replaces its years by deleting pages from older range plans. A trial run with
    ``max_pages`` only overwrites pages by path. ``resume`` keeps the pages already extracted.
    """
    if last_year < first_year:
        raise ValueError(
            f"The last year, {last_year}, is before the first, {first_year}"
        )
    years = range(first_year, last_year + 1)
    if max_pages is None:
        rerun = RerunMode.FINISH if resume else RerunMode.REPLACE
    else:
        rerun = RerunMode.RESUME if resume else RerunMode.OVERWRITE
    with _wrap_stage_errors("extract", years):
        extract_spans(catalog, lake.raw, calendar_years(years), max_pages, rerun)
    with _wrap_stage_errors("process", years):
        outcomes = process_years(lake.raw.read(years), lake.processed, years)
    years_to_load = [
        outcome.year for outcome in takewhile(lambda outcome: outcome.written, outcomes)
    ]
    if years_to_load:
        with _wrap_stage_errors("load", years_to_load):
            load_years(lake.processed.read(), lake.warehouse, years_to_load)
    if len(years_to_load) < len(years):
        error = ProcessingError(outcomes[len(years_to_load)])
        raise StageFailed("process", [error.year], error) from error
    with _wrap_stage_errors("build", years):
        build_marts(lake.warehouse.read(), lake.marts, FailurePolicy.STOP)


def rebuild_from_raw(pages: DataFrame, lake: Lake) -> list[MartOutcome]:
    """Rebuild the warehouse and the marts from the raw ``pages`` of all years.

    This is a best-effort recovery: corrupt pages are listed in a quarantine table instead of
    failing their year, and failed data tests are only reported.
    """
    records = flatten_results(parse_pages(pages, MODEL_FIELDS), keep_pages=True)
    tables = dict(normalize(records.filter(F.col("pos").isNotNull())))
    for spec in DIMENSIONS:
        tables[spec.name] = last_per_key(
            tables[spec.name], spec.key, ["year"], ["name"]
        )
    with cached(records):
        lake.table(CORRUPT_PAGES).overwrite(damaged_pages(records))
        lake.warehouse.overwrite(tables)
    return build_marts(lake.warehouse.read(), lake.marts, FailurePolicy.WARN)


@contextmanager
def _wrap_stage_errors(name: str, years: Sequence[int]) -> Iterator[None]:
    try:
        yield
    except ServiceError as error:
        raise StageFailed(name, [error.year], error) from error
    except DataTestError as error:
        raise StageFailed("test", years, error) from error
    except Exception as error:
        error.add_note(f"In stage {name} for {', '.join(map(str, years))}")
        raise
