"""Totals of a column's groups beside the rows they come from, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

HEAVY = 1_000  # a group with more than this part of all rows is heavy, so there are fewer heavy groups


def with_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows with an equal ``key``; nulls are one group.

    ``rows`` is read three times and should be stored. Sums beyond a long are null. Heavy groups are
    fewer than ``HEAVY`` and therefore broadcast; only rows of the others meet by a shuffle.
    """
    totals = stored(rows.groupBy(F.col(key).alias("__key")).agg(
        F.expr(f"try_sum(`{value}`)").alias(name), F.count("*").alias("__rows")), "totals")
    least = (totals.agg(F.sum("__rows")).first()[0] or 0) / HEAVY
    heavy = totals.filter(F.col("__rows") > least)
    here = F.col(key).eqNullSafe(F.col("__key"))
    common = rows.join(F.broadcast(heavy), here)
    others = rows.join(F.broadcast(heavy.select("__key")), here, "left_anti").join(totals.filter(F.col("__rows") <= least), here)
    return common.unionByName(others).drop("__key", "__rows")
