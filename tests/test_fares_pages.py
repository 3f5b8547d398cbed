"""Fare estimates by their laws, page tables over changing folders, and order tables that are migrated in place."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from lakeworks.operators.schema import GeneratedColumnMismatch
from lakeworks.plans import orders
from lakeworks.sources.files import only_files, publish_load, read_published, scan_binary
from lakeworks.sources.pages import read_pages, sync_pages, unreadable_pages


def test_pages_follow_their_folder(spark, tmp_path):
    folder, table = tmp_path / "pages", str(tmp_path / "table")
    (folder / "a b" / "[c] 50%").mkdir(parents=True)
    write = lambda place, data: (folder / place).write_bytes(data)
    write("1.txt", "Straße\n\r\n\0end ".encode()), write("a b/2.txt", b"\n"), write("8.txt", b""), write("a b/[c] 50%/3.txt", b"three")
    write("4.txt", b"\xff\xfe no text"), write("5.txt", b"five"), write("notes.txt", b"no page"), write("6.md", b"no page")
    first = {r["article_id"]: r for r in sync_pages(spark, str(folder), table).collect()}
    assert {i: r["page_text"] for i, r in first.items()} == {1: "Straße\n\r\n\0end ", 2: "\n", 3: "three", 5: "five"}
    assert all(r["loaded_at"] and r["bytes"] == len(r["page_text"].encode()) for r in first.values())
    assert first[3]["sha256"] == hashlib.sha256(b"three").hexdigest()
    assert [(r["article_id"], r["path"].endswith("/4.txt")) for r in unreadable_pages(spark, table).collect()] == [(4, True)]
    assert {r["article_id"]: r for r in sync_pages(spark, str(folder), table).collect()} == first

    (folder / "5.txt").unlink()
    write("1.txt", b"changed"), write("4.txt", b"text now"), write("a b/7.txt", b"new")
    (folder / "a b/2.txt").touch()  # the same contents, stored at another time
    second = {r["article_id"]: r for r in sync_pages(spark, str(folder), table).collect()}
    assert {i: r["page_text"] for i, r in second.items()} == {1: "changed", 2: "\n", 3: "three", 4: "text now", 7: "new"}
    assert second[2] == first[2] and second[3] == first[3] and second[1]["loaded_at"] > first[1]["loaded_at"]
    for file in folder.rglob("*.txt"):
        file.unlink()
    assert sync_pages(spark, str(folder), table).count() == 0 == read_pages(spark, table).count()


def test_work_of_a_sync_is_not_split_by_file(spark, tmp_path):
    folder, files = tmp_path / "pages", 200
    folder.mkdir()
    for i in range(files):
        (folder / f"{i}.txt").write_text(f"page {i}")
    sc = spark.sparkContext
    sc.setJobGroup("many-pages", "sync of many small files")
    try:
        assert sync_pages(spark, str(folder), str(tmp_path / "table")).count() == files
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    seen = sc.statusTracker()
    stages = [seen.getStageInfo(s) for j in seen.getJobIdsForGroup("many-pages") for s in seen.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) < files


def test_only_named_files_are_opened(spark, tmp_path):
    for name in ("a b.txt", "it's {1}+[2].txt", "other.txt"):
        (tmp_path / name).write_text(name)
    files = scan_binary(spark, str(tmp_path), "*.txt")
    uris = files.filter("path not like '%other.txt'").select("_metadata.file_path").localCheckpoint()
    (tmp_path / "other.txt").unlink()  # opening it would fail
    found = only_files(files, uris).select(F.col("content").cast("string")).collect()
    assert {r[0] for r in found} == {"a b.txt", "it's {1}+[2].txt"}


def test_orders_are_migrated_where_they_are_stored(spark, odd, tmp_path):
    table, old = str(tmp_path / "orders"), spark.read.parquet(f"{odd}/shop_orders.parquet")
    publish_load(spark, old, table)
    orders.migrate_orders(spark, table)
    found = rows_of_spark(read_published(spark, table))
    flags = {"Y": True, "N": False}
    at = lambda s: None if s is None else dt.datetime.fromtimestamp(s, dt.timezone.utc)
    plain = [(r[0], r[1], t and t.replace(tzinfo=None), flags.get(r[3]), r[4], r[5], t and t.date()) for r in old.collect() for t in [at(r[2])]]
    key = lambda r: repr(r)
    assert sorted(((*r[:5], repr(r[5]) != "None", r[6]) for r in found), key=key) == sorted(((*r[:5], r[5] is not None, r[6]) for r in plain), key=key)
    orders.migrate_orders(spark, table)
    assert rows_of_spark(read_published(spark, table)) == found

    new = read_published(spark, table).filter("order_id is not null").limit(2)
    with pytest.raises(GeneratedColumnMismatch):
        orders.append_orders(spark, new.withColumn("order_date", F.date_add("order_date", F.when(F.col("order_id") == new.first()[0], 1).otherwise(0))), table)
    assert rows_of_spark(read_published(spark, table)) == found
    orders.append_orders(spark, new.drop("order_date"), table)
    added = read_published(spark, table)
    assert added.count() == len(found) + 2 and added.filter("order_date is null and ordered_at is not null").count() == 0
