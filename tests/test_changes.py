"""Table changes, schema migration, partition overwrite, files and feature transforms on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeworks.operators.features import drop_rare_categories, drop_sparse_rows, fill_by_type, one_hot, robust_scale
from lakeworks.operators.merge import delete_where, update_where
from lakeworks.operators.schema import GeneratedColumnMismatch, Migration, migrate, with_generated
from lakeworks.sources.files import export_files, overwrite_partitions, register_external, scan_binary


def test_update_and_delete_leave_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id INT, v INT")
    up = update_where(df, F.col("v") > 15, {"v": F.col("v") * 2})
    assert sorted(map(tuple, up.collect()), key=lambda r: r[0]) == [(1, 10), (2, None), (3, 60)]
    assert sorted(r[0] for r in delete_where(df, F.col("v") > 15).collect()) == [1, 2]
    assert delete_where(df).count() == 0


def test_migration_and_generated_columns(spark):
    df = spark.createDataFrame([(1, "5", "x")], "id INT, n STRING, old STRING")
    m = migrate(df, Migration(add={"flag": F.lit(True)}, drop=["old"], rename={"n": "num"}, retype={"n": "int"}))
    assert m.columns == ["id", "num", "flag"] and m.first()["num"] == 5
    gen = {"double_id": F.col("id") * 2}
    assert with_generated(df, gen).first()["double_id"] == 2
    with pytest.raises(GeneratedColumnMismatch):
        with_generated(df.withColumn("double_id", F.lit(7)), gen)


def test_dynamic_partition_overwrite_replaces_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v INT, p STRING"), path, ["p"])
    overwrite_partitions(spark.createDataFrame([(9, "b")], "v INT, p STRING"), path, ["p"])
    assert sorted(map(tuple, spark.read.parquet(path).select("v", "p").collect())) == [(1, "a"), (9, "b")]


def test_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id INT, v STRING")
    export_files(df, str(tmp_path / "csv"), "csv")
    export_files(df, str(tmp_path / "json"), "json")
    assert spark.read.schema("id INT, v STRING").json(str(tmp_path / "json")).count() == 2
    files = scan_binary(spark, str(tmp_path / "csv"), "*.csv").select("path", "length")
    assert files.count() >= 1
    t = register_external(spark, "lakeworks_external_test", str(tmp_path / "json"), "json")
    assert t.count() == 2
    spark.sql("DROP TABLE lakeworks_external_test")
    assert spark.read.json(str(tmp_path / "json")).count() == 2


def test_feature_transforms(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", None, None), ("b", 3.0, True), (None, 4.0, None)],
                               "c STRING, x DOUBLE, f BOOLEAN")
    assert drop_sparse_rows(df, 2).count() == 2
    filled = fill_by_type(df, text="?", number=0.0, flag=False)
    assert filled.filter("c IS NULL OR x IS NULL OR f IS NULL").count() == 0
    kept = drop_rare_categories(df, "c", 0.3)
    assert sorted((r[0] or "") for r in kept.select("c").collect()) == ["", "a", "a"]
    oh = one_hot(spark.createDataFrame([(1,), (3,)], "i INT"), "i", 3, "v").collect()
    assert [r["v"] for r in oh] == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]
    scaled = robust_scale(spark.range(1, 101).select(F.col("id").cast("double").alias("x")), ["x"])
    assert abs(scaled.filter("x = 50").first()["x_robust"]) < 0.05
