"""Repair a warehouse that fails key tests because games were postponed or loaded twice."""

from ludolake.frames import Tables, run_concurrently
from ludolake.operators.dedup import last_per_key
from ludolake.quality.data_tests import DataTestError, run_key_tests
from ludolake.schemas import BRIDGES, GAME_VALUES, YEARLY_TABLES, TableSpec
from ludolake.storage.lake import Zone


def keep_latest_year(tables: Tables, warehouse: Zone) -> None:
    """Deduplicate games, keeping each game's latest load year and that year's distinct bridge rows.

    Ties within a year are broken by the highest ``added``. Rows with a null id are dropped.
    ``tables`` may be read from ``warehouse`` itself, and rerunning completes an interrupted repair.
    """
    games_with_id = tables["games"].dropna(subset="game_id")
    order_cols = ["year", "added", *(name for name in GAME_VALUES if name != "added")]
    warehouse["games"].rewrite(
        last_per_key(games_with_id, ["game_id"], order_cols, order_cols)
    )
    latest_games = warehouse["games"].read()

    def repair_bridge(spec: TableSpec) -> None:
        pairs = tables[spec.name].dropna().distinct()
        warehouse[spec.name].rewrite(
            pairs.join(latest_games, ["game_id", "year"], "left_semi")
        )

    run_concurrently(warehouse.spark, repair_bridge, BRIDGES)
    failures = run_key_tests(warehouse.read(YEARLY_TABLES))
    if failures:
        raise DataTestError(failures)
