"""Landed-file ingestion: idempotent incremental loads, strict CSV, and schema enforcement or evolution."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(Exception):
    """A write carries columns (or types) the table does not have, and evolution was not asked for."""


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def canonical(path: str) -> str:
    """One spelling per local file URI (``file:/x`` and ``file:///x`` both become ``/x``)."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def canonical_col(c: F.Column) -> F.Column:
    """The same spelling for the percent-encoded paths that Spark reports for rows."""
    return F.regexp_replace(F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), r"^file:/+", "/")


def list_files(spark: SparkSession, folder: str, suffix: str | None = None, hidden: bool = False) -> list[str]:
    """Data files under ``folder`` (recursive), skipping hidden and marker files unless ``hidden``."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if (name.startswith(("_", ".")) and not hidden) or (suffix and not name.endswith(suffix)):
            continue
        out.append(canonical(p.toString()))
    return sorted(out)


def load_new_files(spark: SparkSession, landing: str, target: str, schema: T.StructType | str,
                   fmt: str = "json", suffix: str | None = None, options: dict | None = None) -> list[str]:
    """Append the rows of files in ``landing`` that the target has not loaded yet.

    Every loaded row records its ``source_file``; the set of loaded files is read back from
    the target itself, so the data and the record of what was loaded are written together
    and a rerun skips what is there. Returns the files loaded by this run.
    """
    loaded: set[str] = set()
    if exists(spark, target):
        # one row per loaded file
        loaded = {r[0] for r in spark.read.parquet(target).select("source_file").distinct().collect()}
    new = [f for f in list_files(spark, landing, suffix) if f not in loaded]
    if not new:
        return []
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    df = reader.load(new).withColumn("source_file", canonical_col(F.col("_metadata.file_path")))
    df.write.mode("append").parquet(target)
    return new


def read_csv_strict(spark: SparkSession, paths: str | list[str], schema: T.StructType | str,
                    timestamp_format: str | None = None) -> DataFrame:
    """Header CSV with a declared schema, failing on any malformed line (no inference)."""
    r = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
         .option("enforceSchema", False))
    if timestamp_format:
        r = r.option("timestampFormat", timestamp_format)
    return r.csv(paths)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes of all files below a folder."""
    jpath, fs = _fs(spark, folder)
    return fs.getContentSummary(jpath).getLength()


def _pointers(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete pointers of a table, oldest first."""
    jpath, fs = _fs(spark, f"{table_dir}/_current")
    found = [s.getPath().toString() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(p for p in found if exists(spark, f"{p}/_SUCCESS"))


def point_to(spark: SparkSession, table_dir: str, folder: str) -> None:
    """Make ``folder`` the table's current version by adding a pointer; earlier pointers stay readable."""
    last = max((int(p.rsplit("/", 1)[1]) for p in _pointers(spark, table_dir)), default=0)
    spark.createDataFrame([(folder,)], "value STRING").coalesce(1).write.text(f"{table_dir}/_current/{last + 1:012d}")


def pointed_to(spark: SparkSession, table_dir: str) -> str:
    """The folder that the newest complete pointer names."""
    return spark.read.text(_pointers(spark, table_dir)[-1]).first()[0]


def publish_load(spark: SparkSession, df: DataFrame, target: str) -> str:
    """Write ``df`` into a new folder and point ``target/_current`` at it only after the write succeeded.

    A load that fails part-way (for example on a malformed line in strict mode) leaves the
    published table as it was.
    """
    folder = f"{target}/load-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(folder)
    point_to(spark, target, folder)
    return folder


def read_published(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(pointed_to(spark, target))


def check_append_schema(current: T.StructType, incoming: T.StructType, evolve: bool) -> None:
    """Refuse columns the table lacks unless ``evolve``; refuse type changes always."""
    have = {f.name: f.dataType for f in current.fields}
    extra = [f.name for f in incoming.fields if f.name not in have]
    clash = [f.name for f in incoming.fields if f.name in have and have[f.name] != f.dataType]
    if clash:
        raise SchemaMismatch(f"incompatible types for {clash}")
    if extra and not evolve:
        raise SchemaMismatch(f"columns {extra} are not in the table; append with evolution to add them")


def append_with_schema(spark: SparkSession, df: DataFrame, path: str, evolve: bool = False) -> None:
    """Append to a Parquet table, enforcing its schema, or widening it when ``evolve`` is set.

    Columns missing from ``df`` are written as NULLs. Readers merge the file schemas, so
    rows written before a column was added read it as NULL.
    """
    if exists(spark, path):
        current = spark.read.option("mergeSchema", True).parquet(path).schema
        check_append_schema(current, df.schema, evolve)
        missing = [f for f in current.fields if f.name not in df.columns]
        for f in missing:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        df = df.select(*[f.name for f in current.fields], *[c for c in df.columns if c not in current.fieldNames()])
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """INSERT OVERWRITE of single partitions: replace only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def scan_binary(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """One row per file: path, modificationTime, length and content (read only when selected)."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(folder)


def only_files(files: DataFrame, uris: DataFrame) -> DataFrame:
    """Rows of those files that ``uris`` names in its only column, as ``_metadata.file_path`` spells them.

    Spark leaves out the other files before it opens any. The names go from one plan to the other
    inside the JVM, as there may be very many.
    """
    text = files.sparkSession._jvm.org.apache.spark.sql.Encoders.STRING()
    names = getattr(uris._jdf, "as")(text).collectAsList()
    return files.filter(Column(F.col("_metadata.file_path")._jc.isInCollection(names)))


def export_files(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> None:
    """Export as CSV (with a header) or JSON lines, appending or overwriting."""
    w = df.write.mode(mode)
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(path)


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register files as a named table at their location; dropping the table leaves the files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)
