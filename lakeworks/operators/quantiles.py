"""Exact quantiles of groups of any size, by rank over counted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import stored


def exact_quantiles(rows: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` within each group, interpolated between the two nearest values.

    ``shares`` names the result columns. Nulls don't count, and a group without a value has no row.
    Equal values are counted first; the counts are dealt by ranges of (group, value) and stored, and one
    row for each range and group tells where the ranks of a range begin. So no task holds all values of
    a group, however many there are.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counts = stored(counts.repartitionByRange(*groups, "value").withColumn("range", F.spark_partition_id()), "value-counts")
    totals = counts.groupBy(*groups, "range").agg(F.sum("n").alias("rows"))
    before = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*groups, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"),
                           F.sum("rows").over(Window.partitionBy(*groups)).alias("all"))
    same = [F.col(f"c.{g}").eqNullSafe(F.col(f"t.{g}")) for g in groups]
    ranked = counts.alias("c").join(totals.alias("t"), [F.col("c.range") == F.col("t.range"), *same]).select("c.*", "first", "all")
    upto = Window.partitionBy("range", *groups).orderBy("value")
    ranked = ranked.withColumn("end", F.col("first") + F.sum("n").over(upto)).withColumn("start", F.col("end") - F.col("n"))

    def at(rank):  # the value that holds a place in the order, from 0
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("value")))

    result = []
    for name, share in shares.items():
        place = (F.col("all") - 1) * F.lit(share)
        low, high = at(F.floor(place)), at(F.ceil(place))
        result.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return ranked.groupBy(*groups).agg(*result)
