"""Daily trip files merged into silver trips, and tables that rewrite only touched parts."""

from __future__ import annotations
from pyspark.sql import functions as F

from lakeworks.functions.time import utc_date
from lakeworks.sources.parts import PartedTable
from lakeworks.sources.tables import read_table


def land(trips, folder: str) -> None:
    days = F.array_distinct(F.array(utc_date("tpep_pickup_datetime"), utc_date("tpep_dropoff_datetime")))
    trips.withColumn("day", F.explode(days)).repartition("day").write.mode("append").partitionBy("day").parquet(folder)


def test_a_merge_rewrites_only_touched_parts(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "t"), "zone")
    rows = lambda *r: spark.createDataFrame(list(r), "zone string, id long, n long")
    add = lambda old, new: old.unionByName(new).groupBy("zone", "id").agg(F.sum("n").alias("n"))
    table.merge(rows(("a/b", 1, 1), ("é =", 1, 1), (None, 1, 1), ("c", 5, 5)), add, step=("s", 0))
    before = table.folders()
    for _ in range(2):  # the second time is a repeated step
        table.merge(rows(("a/b", 1, 4), ("d", 2, 2), (None, 3, 3)), add, step=("s", 1))
    assert {tuple(r) for r in table.read().collect()} == {("a/b", 1, 5), ("é =", 1, 1), (None, 1, 1), (None, 3, 3), ("c", 5, 5), ("d", 2, 2)}
    after = table.folders()
    assert sum(after.get(k) == v for k, v in before.items()) == 2 and len(after) == 5 and table.done("s") == 1
    table.merge(rows(), add, step=("s", 2))
    table.merge(rows(("c", 1, 1)), lambda old, new: new.limit(0))  # a part may become empty
    assert table.folders().keys() == after.keys() - {"zone=c"} and table.done("s") == 2
