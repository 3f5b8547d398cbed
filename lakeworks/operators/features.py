"""Feature engineering: missing markers, sparse-column drops, a saved categorical/numeric encoder,
hash-based splits, target encoding and keyed feature tables.

Fitting aggregates on the cluster and brings back only the fitted parameters (modes,
category orders, means and deviations), which are small by construction.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_MARKERS = ["", "none", "null"]


def is_missing_text(c: Column) -> Column:
    """NULL, or a whole value that after trimming is '', 'None' or 'NULL' (any case)."""
    return c.isNull() | F.lower(F.trim(c)).isin(MISSING_MARKERS)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalise_missing(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = set(keep or [])
    return df.select(*[F.when(~is_missing_text(F.col(c)), F.col(c)).alias(c)
                       if c in text_columns(df) and c not in keep else F.col(c) for c in df.columns])


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: rows, missing (NULL or a missing marker for text) and their share."""
    texts = set(text_columns(df))
    aggs = [F.count_if(is_missing_text(F.col(c)) if c in texts else F.col(c).isNull()).alias(c) for c in df.columns]
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in df.columns])
    return (one.select("__rows", F.explode(arr).alias("m"))
            .select("m.column_name", F.col("__rows").alias("rows"), "m.missing",
                    (F.col("m.missing") / F.col("__rows")).alias("missing_share")))


def sparse_columns(df: DataFrame, threshold: float, protected: list[str]) -> dict[str, float]:
    """Columns whose NULL share reaches ``threshold`` (one aggregate; one number per column comes back)."""
    one = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    n = one["__n"] or 1
    return {c: one[c] / n for c in df.columns if c not in protected and one[c] / n >= threshold}


def hash_split(df: DataFrame, key: str, seed: int, test_share: float) -> Column:
    """'train' or 'test' from a hash of the key and seed: independent of partitioning and order."""
    u = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))


def target_means(train: DataFrame, col: str, label: str) -> DataFrame:
    return train.groupBy(col).agg(F.avg(label).alias("__mean"))


def target_encode(df: DataFrame, train: DataFrame, col: str, label: str, out: str) -> DataFrame:
    """Replace ``col`` by the training mean label of its value (NULL is a value); unseen values get the overall mean."""
    overall = train.agg(F.avg(label)).first()[0]
    means = target_means(train, col, label).withColumnRenamed(col, "__v")
    joined = df.join(means, df[col].eqNullSafe(means["__v"]), "left")
    return joined.withColumn(out, F.coalesce(F.col("__mean"), F.lit(overall))).drop("__v", "__mean")


@dataclass
class Encoder:
    """Fitted encoding: imputation values, category orders, ordinal maps, buckets and standardisation."""
    impute: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)       # column -> labels, index order
    ordinal: dict = field(default_factory=dict)          # column -> {label: code}
    ordinal_out: dict = field(default_factory=dict)      # column -> output column
    buckets: dict = field(default_factory=dict)          # column -> split points
    scale: dict = field(default_factory=dict)            # column -> [mean, stddev_pop]
    passthrough: list = field(default_factory=list)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "params STRING").coalesce(1) \
            .write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoder":
        return Encoder(**json.loads(spark.read.text(path).first()[0]))

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        def imputed(c: str) -> Column:
            v = self.impute.get(c)
            return F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)
        cols = [F.col(k) for k in keep]
        cols += [imputed(c).cast("double").alias(c) for c in self.passthrough]
        for c, labels in self.categories.items():
            m = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
            cols.append(F.coalesce(m[imputed(c)], F.lit(float(len(labels)))).alias(f"{c}_idx"))
        for c, mapping in self.ordinal.items():
            m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(int(v)))])
            cols.append(m[imputed(c)].cast("int").alias(self.ordinal_out[c]))
        for c, splits in self.buckets.items():
            x = imputed(c)
            expr = None
            for i, lo in enumerate(splits[1:-1], start=1):
                expr = F.when(x < lo, F.lit(float(i - 1))) if expr is None else expr.when(x < lo, F.lit(float(i - 1)))
            cols.append(expr.otherwise(F.lit(float(len(splits) - 2))).alias(f"{c}_bucket"))
        for c, (mean, std) in self.scale.items():
            cols.append(((imputed(c) - F.lit(mean)) / F.lit(std)).alias(f"{c}_std"))
        return df.select(*cols)


def column_modes(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value per column, ties by the smallest value.

    Counts per (column, value) are reduced with ``min(struct(-count, value))``, a partial
    aggregate, so no task ever holds all the values of a column.
    """
    out: dict = {}
    numeric = [c for c in cols if not isinstance(df.schema[c].dataType, T.StringType)]
    text = [c for c in cols if c not in numeric]
    for group, cast in ((numeric, "double"), (text, "string")):
        if not group:
            continue
        long = (df.select(*[F.col(c).cast(cast).alias(c) for c in group])
                .unpivot([], group, "c", "v").filter(F.col("v").isNotNull()))
        best = (long.groupBy("c", "v").count()
                .groupBy("c").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col("v"))).alias("b")))
        for r in best.select("c", "b.v").collect():
            out[r["c"]] = r["v"]
    return out


def category_orders(df: DataFrame, cols: list[str], impute: dict) -> dict:
    """Labels per column by descending frequency after imputation, ties by ascending label."""
    if not cols:
        return {}
    filled = df.select(*[F.coalesce(F.col(c), F.lit(impute.get(c))).alias(c) for c in cols])
    counts = filled.unpivot([], cols, "c", "v").groupBy("c", "v").count()
    out: dict = {c: [] for c in cols}
    # one row per (column, category): the fitted model itself holds these
    for r in counts.orderBy("c", F.desc("count"), F.asc("v")).collect():
        if r["v"] is not None:
            out[r["c"]].append(r["v"])
    return out


def drop_sparse_rows(df: DataFrame, min_non_null: int, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with at least ``min_non_null`` non-null values among ``cols``."""
    return df.dropna(thresh=min_non_null, subset=cols)


def fill_by_type(df: DataFrame, text: str | None = None, number: float | None = None,
                 flag: bool | None = None) -> DataFrame:
    """Constant fill per column type: text, numeric and boolean columns."""
    out = df
    if text is not None:
        out = out.fillna(text, subset=[f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    if number is not None:
        out = out.fillna(number, subset=[f.name for f in df.schema.fields
                                         if isinstance(f.dataType, T.NumericType)])
    if flag is not None:
        out = out.fillna(flag, subset=[f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)])
    return out


def drop_rare_categories(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Remove rows whose value of ``col`` holds less than ``min_share`` of the rows; NULLs are kept."""
    n = df.count()
    rare = (df.filter(F.col(col).isNotNull()).groupBy(col).count()
            .filter(F.col("count") < min_share * n).select(col))
    return df.join(rare, col, "left_anti")


def one_hot(df: DataFrame, index_col: str, size: int, out: str) -> DataFrame:
    """Index to an indicator array of ``size`` slots (an index outside the slots gives all zeros)."""
    return df.withColumn(out, F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                                          lambda i: F.when(i == F.col(index_col).cast("int"), 1.0).otherwise(0.0)))


def robust_scale(df: DataFrame, cols: list[str], relative_error: float = 0.001) -> DataFrame:
    """Centre on the median and divide by the inter-quartile range (quantiles from ``approxQuantile``)."""
    qs = df.approxQuantile(cols, [0.25, 0.5, 0.75], relative_error)
    out = df
    for c, (q1, med, q3) in zip(cols, qs):
        iqr = (q3 - q1) or 1.0
        out = out.withColumn(f"{c}_robust", (F.col(c) - F.lit(med)) / F.lit(iqr))
    return out
