"""Publish the staging views, test them, and rebuild the marts over all loaded years."""

import logging
from dataclasses import dataclass
from enum import Enum

from ludolake.frames import Tables, run_concurrently
from ludolake.models.marts import MARTS, Mart
from ludolake.models.staging import publish_views
from ludolake.quality.data_tests import DataTestError, FailedTest, run_key_tests
from ludolake.storage.lake import Zone

log = logging.getLogger(__name__)


class FailurePolicy(Enum):
    """How a build handles failed data tests."""

    WARN = "warn"
    SKIP_DEPENDENTS = "skip"
    STOP = "stop"


@dataclass(frozen=True)
class MartOutcome:
    mart: str
    built: bool
    failures: list[FailedTest]


def build_marts(
    warehouse: Tables, marts: Zone, on_failure: FailurePolicy = FailurePolicy.STOP
) -> list[MartOutcome]:
    """Fully refresh each mart. Skipped marts keep their existing tables."""
    staging_views = publish_views(warehouse)
    failures = run_key_tests(staging_views)
    for failure in failures:
        log.warning("Data test failed: %s", failure)
    if failures and on_failure is FailurePolicy.STOP:
        raise DataTestError(failures)

    def build_mart(mart: Mart) -> MartOutcome:
        input_tables = {table.name for table in mart.reads}
        upstream_failures = [
            failure for failure in failures if failure.table_name in input_tables
        ]
        should_build = on_failure is FailurePolicy.WARN or not upstream_failures
        if should_build:
            marts[mart.spec.name].overwrite(mart.rows(staging_views))
        return MartOutcome(mart.spec.name, should_build, upstream_failures)

    return run_concurrently(marts.spark, build_mart, MARTS)
