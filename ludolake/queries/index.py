"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ludolake.queries import (
    audits,
    estimates,
    extraction,
    flows,
    loading,
    marts,
    processing,
    reports,
    streams,
)

_MODULES = (
    flows,
    extraction,
    processing,
    loading,
    marts,
    audits,
    reports,
    estimates,
    streams,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return each public query function by name, paired with its ``<NAME>_SQL`` constant if any."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
