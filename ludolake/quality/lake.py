"""Registry of the audits whose only input is a lake, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ludolake.quality import data_tests, fetch_log, raw_zone, warehouse
from ludolake.storage.lake import Lake

AUDITS: dict[str, Callable[[Lake], DataFrame]] = {
    "runs": lambda lake: fetch_log.summarize_runs(lake.fetch_log.read()),
    "requests": lambda lake: fetch_log.summarize_requests(lake.fetch_log.read()),
    "landed-pages": lambda lake: fetch_log.reconcile_pages(
        lake.fetch_log.read(), lake.raw.read()
    ),
    "page-shapes": lambda lake: raw_zone.check_page_structure(lake.raw.read()),
    "completeness": lambda lake: raw_zone.range_completeness(lake.raw.read()),
    "schema-drift": lambda lake: raw_zone.detect_schema_drift(lake.raw.read()),
    "conflicts": lambda lake: raw_zone.find_record_conflicts(lake.raw.read()),
    "spellings": lambda lake: raw_zone.label_spellings(lake.raw.read()),
    "versions": lambda lake: raw_zone.summarize_versions(
        lake.raw_versions.read_all(), lake.raw_versions.versions()
    ),
    "reload-diff": lambda lake: warehouse.reload_diff(
        lake.warehouse.read(), lake.processed.read()
    ),
    "years": lambda lake: data_tests.check_years(lake.warehouse.read()),
    "null-keys": lambda lake: data_tests.count_null_keys(lake.warehouse.read()),
    "repeated-keys": lambda lake: data_tests.find_duplicate_keys(lake.warehouse.read()),
    "orphans": lambda lake: warehouse.find_orphan_keys(lake.warehouse.read()),
    "release-dates": lambda lake: warehouse.check_release_years(
        lake.warehouse["games"].read()
    ),
}
