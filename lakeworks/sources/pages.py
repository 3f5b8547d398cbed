"""A table of page texts that follows a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import stored
from lakeworks.sources.files import exists, only_files, scan_binary
from lakeworks.sources.parts import PartedTable

PARTS = 64
TASKS_PER_CORE = 4  # Spark would start a task for every few small files
SCHEMA = ("article_id BIGINT, path STRING, modified TIMESTAMP, bytes BIGINT, sha256 STRING, page_text STRING, "
          "loaded_at TIMESTAMP, part INT")


def _table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, "part")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, path).read() if exists(spark, f"{path}/_current") else spark.createDataFrame([], SCHEMA)


def sync_pages(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Bring ``table`` in step with the files ``<article id>.txt`` anywhere below ``folder`` and return its pages.

    A file is read again only if its path, size or time of change differ from those of the last run; if
    the contents are still the same, the page keeps the time at which they were stored. Pages of deleted
    and emptied files go. A file that is no UTF-8 is set aside (see ``unreadable_pages``). Of several files for one
    article the last changed counts; files with other names are left alone.
    """
    number = F.regexp_extract("path", r"/(\d{1,18})\.txt$", 1).try_cast("long")
    files = scan_binary(spark, folder, "*.txt")
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    present = files.coalesce(tasks).select(number.alias("article_id"), "path", F.col("modificationTime").alias("modified"), F.col("length").alias("bytes"),
                           F.col("_metadata.file_path").alias("uri"))
    place = ["modified", "path", "bytes"]
    last = F.struct(*place)
    present = present.filter("article_id is not null").groupBy("article_id").agg(F.max(last).alias("now"), F.max_by("uri", last).alias("uri"))
    known = _rows(spark, table).select("article_id", F.struct(*place).alias("then"), "sha256", "loaded_at")
    changed = stored(present.join(known, "article_id", "full").filter(~F.col("now").eqNullSafe(F.col("then"))), "changed-pages")
    gone = changed.filter("now is null").select("article_id")
    again = changed.filter("now is not null")
    pages = gone
    if not again.isEmpty():
        texts = only_files(files, again.select("uri")).coalesce(tasks).select("path", "content", F.sha2("content", 256).alias("sha"))
        text, same = F.col("content").cast("string"), F.col("sha").eqNullSafe(F.col("sha256"))
        pages = again.withColumn("path", F.col("now.path")).join(texts, "path").select(
            "article_id", "path", "now.modified", F.octet_length("content").cast("long").alias("bytes"), F.col("sha").alias("sha256"),
            F.when(F.is_valid_utf8(text), text).alias("page_text"),
            F.when(same, F.col("loaded_at")).otherwise(F.current_timestamp()).alias("loaded_at")).unionByName(gone, allowMissingColumns=True)
    elif gone.isEmpty():
        return read_pages(spark, table)
    part = F.pmod(F.xxhash64("article_id"), F.lit(PARTS)).cast("int").alias("part")
    empty = spark.createDataFrame([], SCHEMA).drop("part")
    pages = stored(empty.unionByName(pages, allowMissingColumns=True).select("*", part), "page-texts")  # each file is opened once
    _table(spark, table).merge(pages, lambda old, new: old.join(new, "article_id", "left_anti").unionByName(new.filter("path is not null")))
    return read_pages(spark, table)


def read_pages(spark: SparkSession, table: str) -> DataFrame:
    """The readable pages as of the last run."""
    return _rows(spark, table).filter("page_text is not null").select("article_id", "bytes", "sha256", "page_text", "loaded_at")


def unreadable_pages(spark: SparkSession, table: str) -> DataFrame:
    """Files that were set aside because they are no UTF-8 text: article, path and size."""
    return _rows(spark, table).filter("page_text is null").select("article_id", "path", "bytes")
