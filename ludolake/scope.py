"""Catalog extraction filters and API pagination settings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The API's ids for the major platforms and stores, its page size, and the maximum number of
# games in a date range that can be fully paginated.
MAJOR_PLATFORMS = (4, 7, 187, 186)
MAJOR_STORES = (1, 6, 3, 2, 11)
PAGE_SIZE = 40
RANGE_CAP = 9000

TRACKED_YEARS = range(2020, 2026)


@dataclass(frozen=True)
class Scope:
    """Extraction filter matching games on any of ``platforms`` and in any of ``stores``.

    ``feed`` names this subset of the catalog, so that multiple feeds can share one raw zone.
    """

    platforms: tuple[int, ...] = MAJOR_PLATFORMS
    stores: tuple[int, ...] = MAJOR_STORES
    page_size: int = PAGE_SIZE
    range_cap: int = RANGE_CAP
    feed: str | None = None

    @property
    def block_size(self) -> int:
        """The number of pages needed for a range with ``range_cap`` games."""
        return -(-self.range_cap // self.page_size)

    def request_parameters(self) -> dict[str, str | int]:
        """Return the API query parameters for this scope, ordering by descending release date."""
        return {
            "platforms": ",".join(map(str, self.platforms)),
            "stores": ",".join(map(str, self.stores)),
            "ordering": "-released",
            "page_size": self.page_size,
        }

    def on_platform(self) -> Column:
        return _contains_any("platforms.platform.id", self.platforms)

    def in_store(self) -> Column:
        return _contains_any("stores.store.id", self.stores)

    def select(self, catalog_df: DataFrame) -> DataFrame:
        """Filter the catalog to records in scope. Their arrays retain any out-of-scope ids."""
        return catalog_df.filter(self.on_platform() & self.in_store())


def _contains_any(array_col: str, ids: tuple[int, ...]) -> Column:
    # arrays_overlap returns null, not false, for a null array or one with a null id and no match.
    return F.arrays_overlap(
        array_col, F.lit(list(ids)).cast("array<bigint>")
    ).eqNullSafe(True)
