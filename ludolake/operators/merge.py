"""Upsert source rows into a target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.operators.salting import salted_join


def merge_rows(
    target: DataFrame, source: DataFrame, key: str, salted: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return each resulting row with the ``action`` taken.

    Matched target rows are ``updated`` with the source's values, including nulls, in the columns
    that the source has. Unmatched source rows are ``inserted``, and unmatched target rows are
    ``kept``. Null keys never match. Non-null keys must be unique in ``source``.
    ``salted`` handles key skew in the target, at the cost of an extra pass over it.
    """
    old = target.select(key, F.struct(*target.columns).alias("_old"))
    new = source.select(key, F.struct(*source.columns).alias("_new"))
    joined = (
        salted_join(old, new, [key], "full") if salted else old.join(new, key, "full")
    )
    target_only = F.col("_new").isNull()

    def merge_column(name: str) -> Column:
        side = "_new" if name in source.columns else "_old"
        return (
            F.when(target_only, F.col("_old")[name])
            .otherwise(F.col(side)[name])
            .alias(name)
        )

    action = (
        F.when(target_only, "kept")
        .when(F.col("_old").isNull(), "inserted")
        .otherwise("updated")
    )
    return joined.select(*map(merge_column, target.columns), action.alias("action"))
