"""Streaming ingestion of landed JSON files whose columns drift.

Lines are read as text and parsed against the known schema: typed fields are converted,
and anything unknown or ill-typed is kept in a ``_rescued_data`` JSON column instead of
being lost. Between runs a new-column policy decides whether new columns fail the run,
are ignored (they stay rescued) or are added to the schema. Type hints override
inferred types.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.sources.files import SchemaMismatch, canonical_col, exists
from lakeworks.streaming.runner import run_available

RESCUE = "_rescued_data"
POLICIES = ("fail", "ignore", "add")


def with_hints(schema: T.StructType, hints: dict[str, str]) -> T.StructType:
    """Replace the types of hinted columns (DDL type strings) and add hinted columns that are missing."""
    fields = {f.name: f for f in schema.fields}
    for name, ddl in hints.items():
        fields[name] = T.StructField(name, T.DataType.fromDDL(ddl), True)
    return T.StructType(list(fields.values()))


def resolve_schema(known: T.StructType, arriving: T.StructType, policy: str) -> T.StructType:
    """Apply the new-column policy to the columns seen in the landed files."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    new = [f for f in arriving.fields if f.name not in known.fieldNames() and f.name != RESCUE]
    if new and policy == "fail":
        raise SchemaMismatch(f"new columns {[f.name for f in new]} arrived; rerun with policy 'add' or 'ignore'")
    if policy == "add":
        return T.StructType(known.fields + new)
    return known


def parse_with_rescue(lines: DataFrame, schema: T.StructType, text_col: str = "value") -> DataFrame:
    """Typed columns for ``schema`` plus ``_rescued_data`` holding unknown and ill-typed fields as JSON.

    A line that is no JSON object is kept there as it is.
    """
    raw = F.from_json(F.col(text_col), "map<string,string>")
    df = lines.withColumn("__m", raw)
    typed, failed = [], []
    for f in schema.fields:
        v = F.col("__m")[f.name]
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            parsed = F.from_json(v, f.dataType)
        elif isinstance(f.dataType, T.StringType):
            parsed = v
        else:
            parsed = v.try_cast(f.dataType)
        typed.append(parsed.alias(f.name))
        failed.append(F.when(v.isNotNull() & parsed.isNull(), F.struct(F.lit(f.name).alias("k"), v.alias("v"))))
    known = F.array(*[F.lit(n) for n in schema.fieldNames()])
    unknown = F.map_filter("__m", lambda k, _: ~F.array_contains(known, k))
    bad = F.map_from_entries(F.filter(F.array(*failed), lambda x: x.isNotNull()))
    rescued = F.map_concat(unknown, bad)
    return df.select(*typed, F.when(F.col("__m").isNull(), F.col(text_col))
                     .when(F.size(rescued) > 0, F.to_json(rescued)).alias(RESCUE),
                     *[c for c in lines.columns if c != text_col])


def landed_schema(spark: SparkSession, landing: str, sampling_ratio: float = 1.0) -> T.StructType:
    """Columns present in the landed files, inferred by a batch read."""
    return (spark.read.option("samplingRatio", sampling_ratio).option("recursiveFileLookup", True)
            .json(landing).schema)


def ingest_run(spark: SparkSession, landing: str, target: str, checkpoint: str, known: T.StructType,
               hints: dict[str, str] | None = None, policy: str = "add") -> T.StructType:
    """One run: resolve the schema under the policy, then stream every new file into ``target``.

    Returns the schema used, which the next run takes as its known schema; it is also
    stored next to the target as ``<target>_schema``.
    """
    hints = hints or {}
    arriving = with_hints(landed_schema(spark, landing), hints)
    schema = with_hints(resolve_schema(known, arriving, policy), hints)
    lines = (spark.readStream.option("recursiveFileLookup", True).text(landing)
             .withColumn("source_file", canonical_col(F.col("_metadata.file_path"))))
    parsed = parse_with_rescue(lines, schema)
    run_available(parsed, checkpoint, fmt="parquet", path=target)
    spark.createDataFrame([(schema.json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(
        f"{target}_schema")
    return schema


def stored_schema(spark: SparkSession, target: str) -> T.StructType | None:
    path = f"{target}_schema"
    if not exists(spark, path):
        return None
    return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(target)
