"""Loaders and sinks over small files written by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lakeworks.sources.files import (
    SchemaMismatch,
    append_with_schema,
    load_new_files,
    publish_load,
    read_csv_strict,
    read_evolving,
    read_published,
)
from lakeworks.streaming.drift import ingest_run


def test_load_new_files_skips_loaded_files(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    spark.createDataFrame([(1, "a"), (1, "a")], "id BIGINT, v STRING").coalesce(1).write.json(f"{landing}/a")
    assert len(load_new_files(spark, landing, target, "id BIGINT, v STRING", suffix=".json")) == 1
    assert load_new_files(spark, landing, target, "id BIGINT, v STRING", suffix=".json") == []
    spark.createDataFrame([(2, "b")], "id BIGINT, v STRING").coalesce(1).write.json(f"{landing}/b")
    load_new_files(spark, landing, target, "id BIGINT, v STRING", suffix=".json")
    rows = sorted(tuple(r) for r in spark.read.parquet(target).select("id", "v").collect())
    assert rows == [(1, "a"), (1, "a"), (2, "b")]


def test_strict_csv_aborts_without_publishing(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.csv").write_text("id,amount\n1,2.5\n2,\n")
    publish_load(spark, read_csv_strict(spark, str(good), "id BIGINT, amount DOUBLE"), str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_published(spark, str(tmp_path / "t")).collect()) == [(1, 2.5), (2, None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.csv").write_text("id,amount\n3,1.0\n4,not-a-number\n")
    with pytest.raises(Exception):
        publish_load(spark, read_csv_strict(spark, str(bad), "id BIGINT, amount DOUBLE"), str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_published(spark, str(tmp_path / "t")).collect()) == [(1, 2.5), (2, None)]


def test_append_refuses_new_column_without_evolution(spark, tmp_path):
    path = str(tmp_path / "t")
    append_with_schema(spark, spark.createDataFrame([(1,)], "a BIGINT"), path)
    wider = spark.createDataFrame([(2, 9.0)], "a BIGINT, b DOUBLE")
    with pytest.raises(SchemaMismatch):
        append_with_schema(spark, wider, path)
    assert read_evolving(spark, path).count() == 1
    append_with_schema(spark, wider, path, evolve=True)
    assert sorted(tuple(r) for r in read_evolving(spark, path).select("a", "b").collect()) == [(1, None), (2, 9.0)]


def test_drift_policies(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text('{"id": 1, "v": "x"}\n{"id": "two", "v": "y"}\n')
    known = spark.createDataFrame([], "id BIGINT, v STRING").schema
    target, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    schema = ingest_run(spark, str(landing), target, ckpt, known, policy="fail")
    rows = sorted((r["id"] or 0, r["_rescued_data"]) for r in spark.read.parquet(target).collect())
    assert rows == [(0, '{"id":"two"}'), (1, None)]
    (landing / "b.json").write_text('{"id": 3, "v": "z", "extra": 7}\n')
    with pytest.raises(SchemaMismatch):
        ingest_run(spark, str(landing), target, ckpt, schema, policy="fail")
    ingest_run(spark, str(landing), target, ckpt, schema, policy="ignore")
    extra = [r["_rescued_data"] for r in spark.read.parquet(target).collect() if r["id"] == 3]
    assert extra == ['{"extra":"7"}']
