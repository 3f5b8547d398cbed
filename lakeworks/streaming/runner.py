"""Running streaming queries to completion over landed files, with checkpoints for restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeworks.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``base_dir`` as they land.

    A table may be a single file or a folder of files; either way the file source tracks
    which files it has read in its checkpoint, so a restart neither loses nor repeats one.
    """
    if schema is None:
        schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def run_available(df: DataFrame, checkpoint: str, sink: Callable | None = None, *,
                  output_mode: str = "append", fmt: str | None = None, path: str | None = None,
                  query_name: str | None = None, partition_by: list[str] | None = None) -> None:
    """Process everything available now, then stop; the checkpoint lets a later run continue."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt or "parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if path:
            writer = writer.option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_timed(df: DataFrame, checkpoint: str, sink: Callable, interval: str) -> None:
    """Start a micro-batch every ``interval`` until everything available is processed, then stop."""
    query = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(processingTime=interval).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
