"""Telecom churn jobs: profile, clean and encode records, then train, tune, evaluate and score with MLlib.

Everything runs as DataFrame aggregates or MLlib estimators on the cluster; only fitted
parameters and metric values come back to the driver.
"""

from __future__ import annotations

import datetime as _dt
import random
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.features import (
    Encoder,
    category_orders,
    column_modes,
    hash_split,
    missing_counts,
    normalise_missing,
    sparse_columns,
    target_encode,
    text_columns,
)
from lakeworks.operators.merge import assert_unique_keys
from lakeworks.operators.quantiles import exact_quantiles
from lakeworks.session import checkpoint_root, scratch_path, stored
from lakeworks.sources.files import exists
from lakeworks.sources.tables import read_table

KEY, TARGET = "customerID", "Churn"
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
CATEGORICAL = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
               "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
               "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod"]
# Contract terms in their natural order, coded 1..3.
CONTRACT_ORDER = {"Month-to-month": 1, "One year": 2, "Two year": 3}
TENURE_SPLITS = [float("-inf"), 12.0, 24.0, 48.0, float("inf")]
SCALED = ["tenure", "MonthlyCharges", "TotalCharges"]
SPARSE_SHARE = 0.6
TENURE_RANGE = (0, 72)
SEED = 42
TEST_SHARE = 0.2


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscribers")


def label_col() -> F.Column:
    return F.when(F.col(TARGET) == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- cleaning and encoding

def clean(raw: DataFrame, drop: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Distinct rows, missing markers to NULL, sparse columns dropped, tenure outliers removed.

    Returns the cleaned rows and the dropped columns with their missing share. Pass ``drop``
    to reuse the columns chosen when the encoder was fitted.
    """
    d = normalise_missing(raw.distinct())
    dropped = {c: None for c in drop} if drop is not None else sparse_columns(d, SPARSE_SHARE, [KEY, TARGET])
    d = d.drop(*dropped)
    lo, hi = TENURE_RANGE
    d = d.filter(F.col("tenure").isNull() | F.col("tenure").between(lo, hi))
    d = d.withColumn("TotalCharges", F.when(F.col("TotalCharges").isNull() & (F.col("tenure") == 0), F.lit(0.0))
                     .otherwise(F.col("TotalCharges")))
    return d, dropped


def fit_encoder(cleaned: DataFrame) -> Encoder:
    feats = [c for c in cleaned.columns if c not in (KEY, TARGET)]
    impute = column_modes(cleaned, feats)
    cats = [c for c in text_columns(cleaned) if c not in (KEY, TARGET, "Contract")]
    categories = category_orders(cleaned, cats, impute)
    filled = cleaned.select(*[F.coalesce(F.col(c), F.lit(impute.get(c))).alias(c) for c in SCALED])
    stats = filled.agg(*[x for c in SCALED for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return Encoder(
        impute=impute,
        categories={c: categories[c] for c in cats},
        ordinal={"Contract": CONTRACT_ORDER}, ordinal_out={"Contract": "contract_ord"},
        buckets={"tenure": TENURE_SPLITS},
        scale={c: [stats[f"m_{c}"], stats[f"s_{c}"]] for c in SCALED},
        passthrough=["SeniorCitizen"] if "SeniorCitizen" in cleaned.columns else [])


def encode(cleaned: DataFrame, enc: Encoder) -> DataFrame:
    out = enc.transform(cleaned.withColumn("label", label_col()), keep=[KEY, "label"])
    return out


def feature_columns(encoded: DataFrame) -> list[str]:
    return [c for c in encoded.columns if c not in (KEY, "label")]


def splits(cleaned: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return cleaned.select(KEY, hash_split(cleaned, KEY, seed, test_share).alias("split"))


class Prepared:
    """Cleaned rows, the fitted encoder, encoded rows and the split, built once per job."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        cleaned, self.dropped = clean(_raw(spark, base))
        checkpoint_root(spark)
        # Cut the lineage once: every fit below reads the cleaned rows several times.
        self.cleaned = cleaned.checkpoint()
        self.encoder = fit_encoder(self.cleaned)
        self.encoded = encode(self.cleaned, self.encoder)
        self.split = splits(self.cleaned)
        self.features = feature_columns(self.encoded)

    def part(self, name: str) -> DataFrame:
        return self.encoded.join(self.split.filter(F.col("split") == name), KEY).drop("split")


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def p_yes() -> F.Column:
    return vector_to_array("probability")[1]


def fit_model(train: DataFrame, features: list[str], estimator) -> PipelineModel:
    return Pipeline(stages=[assembler(features), estimator]).fit(train)


def auc_of(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def forest() -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED, labelCol="label", featuresCol="features")


def tree(depth: int = 5) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, seed=SEED, labelCol="label", featuresCol="features")


# ---------------------------------------------------------------- profiling

def churn_profile_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column, overall and per class."""
    raw = _raw(spark, base)
    long = raw.select(TARGET, *NUMERIC).unpivot([TARGET], NUMERIC, "column_name", "value")
    grouped = long.select("column_name", "value", F.explode(F.array(F.lit("all"), F.col(TARGET))).alias("group"))
    summary = grouped.groupBy("column_name", "group").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(grouped, ["column_name", "group"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return summary.join(quartiles, ["column_name", "group"], "left").select(
        "column_name", "group", "count", "mean", "stddev", "min", "q1", "median", "q3", "max")


def churn_profile_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Row count, churn rate and mean monthly charge per value of each categorical column."""
    raw = _raw(spark, base)
    long = raw.select(TARGET, "MonthlyCharges", *CATEGORICAL).unpivot(
        [TARGET, "MonthlyCharges"], CATEGORICAL, "column_name", "value")
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.when(F.col(TARGET) == "Yes", 1.0).otherwise(0.0)).alias("churn_rate"),
                 F.avg("MonthlyCharges").alias("avg_monthly")))


def churn_profile_missing(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column: NULLs, and for text also blanks and None/NULL markers."""
    return missing_counts(_raw(spark, base))


def churn_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns and the churn label."""
    raw = _raw(spark, base).withColumn(
        "churn", F.when(F.col(TARGET) == "Yes", 1.0).when(F.col(TARGET) == "No", 0.0))
    vars_ = NUMERIC + ["churn"]
    aggs = []
    for i, x in enumerate(vars_):
        for j, y in enumerate(vars_):
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            aggs += [F.corr(F.when(both, F.col(x)), F.when(both, F.col(y))).alias(f"c{i}_{j}"),
                     F.count_if(both).alias(f"n{i}_{j}"),
                     F.var_pop(F.when(both, F.col(x))).alias(f"vx{i}_{j}"),
                     F.var_pop(F.when(both, F.col(y))).alias(f"vy{i}_{j}")]
    one = raw.agg(*aggs)
    rows = []
    for i, x in enumerate(vars_):
        for j, y in enumerate(vars_):
            ok = (F.col(f"n{i}_{j}") >= 2) & (F.col(f"vx{i}_{j}") > 0) & (F.col(f"vy{i}_{j}") > 0)
            rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                 F.when(ok, F.col(f"c{i}_{j}")).alias("corr")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- preparation jobs

def churn_clean_features(spark: SparkSession, base: str, report_dir: str | None = None) -> DataFrame:
    """Cleaned churn records; the dropped sparse columns and their missing share go to a report table."""
    cleaned, dropped = clean(_raw(spark, base))
    rows = [(c, float(share)) for c, share in dropped.items()]
    spark.createDataFrame(rows, "column_name STRING, missing_share DOUBLE").write.mode("overwrite").parquet(
        report_dir or scratch_path(spark, "churn_dropped_columns"))
    return cleaned


def dropped_columns(spark: SparkSession, base: str) -> dict:
    d = normalise_missing(_raw(spark, base).distinct())
    return sparse_columns(d, SPARSE_SHARE, [KEY, TARGET])


def churn_encode_features(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Model-ready columns from a fitted, saved and reloaded encoding."""
    # Every fit and the encoding read the cleaned rows: stored, so repeats are not searched for each time.
    cleaned = stored(clean(_raw(spark, base))[0], "churn_cleaned")
    enc = fit_encoder(cleaned)
    path = f"{model_dir or scratch_path(spark, 'churn_encoder')}/encoder"
    enc.save(spark, path)
    return encode(cleaned, Encoder.load(spark, path))


def churn_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Repeatable train/test assignment from a hash of the customer id and seed."""
    return splits(clean(_raw(spark, base))[0], seed)


def target_encoded(prep: Prepared) -> DataFrame:
    lab = prep.cleaned.withColumn("label", label_col()).join(prep.split, KEY)
    train = lab.filter(F.col("split") == "train")
    out = target_encode(lab, train, "Contract", "label", "contract_te")
    out = target_encode(out, train, "PaymentMethod", "label", "payment_te")
    return out.select(KEY, "contract_te", "payment_te")


def churn_target_encode(spark: SparkSession, base: str) -> DataFrame:
    """Contract and payment method replaced by their mean training label."""
    return target_encoded(Prepared(spark, base))


def write_feature_table(df: DataFrame, path: str, keys: list[str]) -> None:
    assert_unique_keys(df, keys, "feature table")
    df.write.mode("overwrite").parquet(path)


def merge_feature_table(spark: SparkSession, path: str, new_path: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rows and columns into a keyed feature table: new keys added, new columns added, others kept."""
    assert_unique_keys(df, keys, "feature rows")
    cur = spark.read.parquet(path)
    shared = [c for c in df.columns if c in cur.columns and c not in keys]
    incoming = df.select(*[F.col(c).alias(f"__new_{c}") if c in shared else F.col(c) for c in df.columns])
    merged = cur.join(incoming, keys, "full")
    for c in shared:  # a merged value replaces the stored one; absent values keep it
        merged = merged.withColumn(c, F.coalesce(F.col(f"__new_{c}"), F.col(c))).drop(f"__new_{c}")
    merged.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


def build_feature_table(prep: Prepared, table_dir: str) -> DataFrame:
    first = prep.part("train").drop("label")
    write_feature_table(first, f"{table_dir}/v0", [KEY])
    return merge_feature_table(prep.spark, f"{table_dir}/v0", f"{table_dir}/v1", target_encoded(prep), [KEY])


def churn_feature_table(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Keyed feature table: encoded training customers, then merged target encodings for everyone."""
    prep = Prepared(spark, base)
    return build_feature_table(prep, table_dir or scratch_path(spark, "churn_features"))


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    return labels.join(features, KEY, "left")


def churn_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Labelled training keys with every feature looked up from the feature table."""
    prep = Prepared(spark, base)
    table = build_feature_table(prep, scratch_path(spark, "churn_features"))
    labels = prep.part("train").select(KEY, "label")
    return training_set(labels, table)


# ---------------------------------------------------------------- evaluation of fixed rules

def rule_predictions(spark: SparkSession, base: str) -> DataFrame:
    c = churn_clean_features(spark, base)
    pred = F.when((F.col("Contract") == "Month-to-month") & (F.col("tenure") < 12), F.lit("Yes")).otherwise(F.lit("No"))
    return c.select(F.col(TARGET).alias("actual"), pred.alias("predicted"))


def churn_eval_classification(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fixed churn rule."""
    p = rule_predictions(spark, base)
    tp = F.count_if((F.col("actual") == "Yes") & (F.col("predicted") == "Yes"))
    one = p.agg((F.count_if(F.col("actual") == F.col("predicted")) / F.count(F.lit(1))).alias("accuracy"),
                tp.alias("tp"), F.count_if(F.col("predicted") == "Yes").alias("pp"),
                F.count_if(F.col("actual") == "Yes").alias("ap"))
    prec = F.col("tp") / F.nullif(F.col("pp"), F.lit(0))
    rec = F.col("tp") / F.nullif(F.col("ap"), F.lit(0))
    return one.select(F.col("accuracy").cast("double"), prec.cast("double").alias("precision"),
                      rec.cast("double").alias("recall"),
                      (2 * prec * rec / F.nullif(prec + rec, F.lit(0))).cast("double").alias("f1"))


def churn_eval_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Customers per actual and predicted class of the fixed rule."""
    return rule_predictions(spark, base).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def churn_eval_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC area of a fixed churn score (ties count one half), with class counts."""
    c = churn_clean_features(spark, base).filter(F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull())
    scored = c.select((F.col("MonthlyCharges") / (F.col("tenure") + 1)).alias("score"), label_col().alias("label"))
    counts = scored.agg(F.count_if(F.col("label") == 1.0).alias("positives"),
                        F.count_if(F.col("label") == 0.0).alias("negatives")).first()
    auc = auc_of(scored) if counts["positives"] and counts["negatives"] else None
    return spark.createDataFrame([(auc, counts["positives"], counts["negatives"])],
                                 "auc DOUBLE, positives BIGINT, negatives BIGINT")


def charges_eval_regression(spark: SparkSession, base: str) -> DataFrame:
    """R squared, MSE, RMSE and MAPE of the estimate MonthlyCharges * tenure for TotalCharges."""
    c = churn_clean_features(spark, base).filter(
        F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull() & F.col("TotalCharges").isNotNull())
    d = c.select(F.col("TotalCharges").alias("y"), (F.col("MonthlyCharges") * F.col("tenure")).alias("p"))
    one = d.agg(F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
                F.sum((F.col("y") - F.col("p")) ** 2).alias("sse"),
                F.var_pop("y").alias("vy"), F.count(F.lit(1)).alias("n"),
                F.avg(F.when(F.col("y") != 0, F.abs(F.col("y") - F.col("p")) / F.abs(F.col("y")))).alias("mape"))
    return one.select((1 - F.col("sse") / (F.col("vy") * F.col("n"))).alias("r2"), "mse",
                      F.sqrt("mse").alias("rmse"), "mape")


def charges_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Ordinary least squares of TotalCharges on tenure and MonthlyCharges, with standard errors and p-values."""
    c = churn_clean_features(spark, base).filter(
        F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull() & F.col("TotalCharges").isNotNull())
    data = VectorAssembler(inputCols=["tenure", "MonthlyCharges"], outputCol="features").transform(c)
    model = LinearRegression(featuresCol="features", labelCol="TotalCharges", solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    s = model.summary
    coefs = [model.intercept] + list(model.coefficients)
    se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    order = [len(se) - 1, 0, 1]  # the summary lists the intercept last
    rows = [(term, float(coefs[i]), float(se[k]), float(tv[k]), float(pv[k]))
            for i, (term, k) in enumerate(zip(["intercept", "tenure", "MonthlyCharges"], order))]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, std_error DOUBLE, t_value DOUBLE, p_value DOUBLE")


# ---------------------------------------------------------------- training and scoring

def scored_test(model: PipelineModel, test: DataFrame) -> DataFrame:
    return (model.transform(test)
            .select(KEY, "label", p_yes().alias("probability"))
            .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def save_tree_artifacts(spark: SparkSession, model: PipelineModel, features: list[str], path: str) -> None:
    model.write().overwrite().save(f"{path}/model")
    dt = model.stages[-1]
    imp = [(f, float(v)) for f, v in zip(features, dt.featureImportances.toArray())]
    spark.createDataFrame(imp, "feature STRING, importance DOUBLE").write.mode("overwrite").parquet(f"{path}/importances")
    spark.createDataFrame([(dt.toDebugString,)], "rules STRING").coalesce(1).write.mode("overwrite").text(f"{path}/rules")


def churn_train_tree(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Depth-5 decision tree; held-out customers scored; importances and rules saved with the model."""
    prep = Prepared(spark, base)
    model = fit_model(prep.part("train"), prep.features, tree(5))
    save_tree_artifacts(spark, model, prep.features, model_dir or scratch_path(spark, "churn_tree"))
    return scored_test(model, prep.part("test")).select(KEY, "probability", "prediction")


def train_forest(prep: Prepared, path: str) -> PipelineModel:
    model = fit_model(prep.part("train"), prep.features, forest())
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def churn_train_forest(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """20-tree random forest with a fixed seed; saved, reloaded, and used to score held-out customers."""
    prep = Prepared(spark, base)
    model = train_forest(prep, f"{model_dir or scratch_path(spark, 'churn_forest')}/model")
    return scored_test(model, prep.part("test")).select(KEY, "probability", "prediction")


def churn_tune_grid(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Five-fold cross-validated ROC area of random forests over a 12-setting grid; best refitted and saved."""
    prep = Prepared(spark, base)
    rf = RandomForestClassifier(seed=SEED, labelCol="label", featuresCol="features")
    grid = (ParamGridBuilder().addGrid(rf.maxDepth, [2, 4, 6]).addGrid(rf.maxBins, [20, 60])
            .addGrid(rf.numTrees, [5, 20]).build())
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    cv = CrossValidator(estimator=Pipeline(stages=[assembler(prep.features), rf]), estimatorParamMaps=grid,
                        evaluator=ev, numFolds=5, seed=SEED, parallelism=4)
    fitted = cv.fit(prep.part("train"))
    fitted.bestModel.write().overwrite().save(f"{model_dir or scratch_path(spark, 'churn_grid')}/best")
    metrics = [float(m) for m in fitted.avgMetrics]
    best = max(metrics)
    rows, chosen = [], False
    for pm, m in zip(grid, metrics):
        is_best = bool(m == best) and not chosen
        chosen = chosen or is_best
        rows.append((int(pm[rf.maxDepth]), int(pm[rf.maxBins]), int(pm[rf.numTrees]), m, is_best))
    return spark.createDataFrame(rows, "max_depth INT, max_bins INT, num_trees INT, mean_auc DOUBLE, is_best BOOLEAN")


RUN_SCHEMA = ("run_id STRING, experiment STRING, status STRING, start_time TIMESTAMP, "
              "params MAP<STRING, STRING>, metrics MAP<STRING, DOUBLE>, tags MAP<STRING, STRING>")


def record_runs(spark: SparkSession, runs_path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RUN_SCHEMA).write.mode("append").parquet(runs_path)


def churn_tune_search(spark: SparkSession, base: str, runs_path: str | None = None, budget: int = 5,
                      seed: int = SEED) -> DataFrame:
    """Seeded budgeted search of tree depth by 3-fold F1 of the churn class; trials run in parallel."""
    prep = Prepared(spark, base)
    space = list(range(5, 31))  # MLlib fits no deeper trees
    depths = random.Random(seed).sample(space, min(budget, len(space)))
    # Deep trees have very many nodes: a row keeps its node from level to level instead of being sent down the tree again.
    dt = DecisionTreeClassifier(seed=SEED, labelCol="label", featuresCol="features", cacheNodeIds=True)
    grid = [{dt.maxDepth: d} for d in depths]
    ev = MulticlassClassificationEvaluator(labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0)
    cv = CrossValidator(estimator=Pipeline(stages=[assembler(prep.features), dt]), estimatorParamMaps=grid,
                        evaluator=ev, numFolds=3, seed=seed, parallelism=len(grid))
    fitted = cv.fit(prep.part("train").checkpoint())  # every fold reads the same rows in the same order
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(i + 1, d, float(m)) for i, (d, m) in enumerate(zip(depths, fitted.avgMetrics))]
    record_runs(spark, runs_path or scratch_path(spark, "runs"),
                [(uuid.uuid4().hex, "churn_tune_search", "FINISHED", now, {"max_depth": str(d)},
                  {"f1": f}, {"task": "churn", "trial": str(t)}) for t, d, f in rows])
    return spark.createDataFrame(rows, "trial INT, max_depth INT, f1 DOUBLE")


FAMILIES = {
    "decision_tree": lambda: DecisionTreeClassifier(seed=SEED, labelCol="label", featuresCol="features"),
    "gradient_boosted_trees": lambda: GBTClassifier(seed=SEED, labelCol="label", featuresCol="features"),
    "logistic_regression": lambda: LogisticRegression(labelCol="label", featuresCol="features"),
    "random_forest": lambda: RandomForestClassifier(seed=SEED, labelCol="label", featuresCol="features"),
}


def family_scores(prep: Prepared) -> list[tuple[str, float]]:
    train, test = prep.part("train"), prep.part("test")
    out = []
    for name, make in FAMILIES.items():
        model = fit_model(train, prep.features, make())
        out.append((name, auc_of(model.transform(test).select(p_yes().alias("score"), "label"))))
    return out


def churn_select_model(spark: SparkSession, base: str) -> DataFrame:
    """ROC area on the test part for each model family with default settings, ranked."""
    scores = family_scores(Prepared(spark, base))
    ranked = sorted(scores, key=lambda r: (-r[1], r[0]))
    rows = [(name, auc, i + 1) for i, (name, auc) in enumerate(ranked)]
    return spark.createDataFrame(rows, "family STRING, test_auc DOUBLE, rank INT")


def run_leaderboard(spark: SparkSession, base: str, runs_path: str | None = None, metric: str = "test_auc",
                    tags: dict | None = None) -> DataFrame:
    """Finished runs ranked by a metric, filtered by tags; the model comparison logs its runs first."""
    runs_path = runs_path or scratch_path(spark, "runs")
    now = _dt.datetime.now(_dt.timezone.utc)
    scores = family_scores(Prepared(spark, base))
    record_runs(spark, runs_path, [(uuid.uuid4().hex, "churn_select_model", "FINISHED", now,
                                    {"family": n}, {"test_auc": a}, {"task": "churn", "family": n})
                                   for n, a in scores])
    runs = spark.read.parquet(runs_path).filter(F.col("status") == "FINISHED")
    for k, v in (tags or {"task": "churn"}).items():
        runs = runs.filter(F.col("tags")[k] == v)
    runs = runs.filter(F.col("metrics")[metric].isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("experiment").orderBy(F.desc(F.col("metrics")[metric]), "run_id")
    return runs.select("run_id", "experiment", F.col("tags")["family"].alias("family"),
                       F.col("metrics")[metric].alias(metric), "start_time",
                       F.row_number().over(w).alias("rank"))


def scored_customers(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    p = model.transform(encoded).select(KEY, p_yes().alias("probability_yes"))
    return p.select(KEY, "probability_yes", (1 - F.col("probability_yes")).alias("probability_no"),
                    F.when(F.col("probability_yes") > 0.5, "Yes").otherwise("No").alias("prediction"))


def record_answers(answers: DataFrame, path: str) -> DataFrame:
    """Append answers to a table under a new run id, and return those of this run as stored."""
    run = uuid.uuid4().hex
    answers.withColumn("run_id", F.lit(run)).write.mode("append").parquet(path)
    return answers.sparkSession.read.parquet(path).filter(F.col("run_id") == run).drop("run_id")


def saved_forest(spark: SparkSession, base: str, model_dir: str) -> tuple[Encoder, PipelineModel]:
    """The forest of ``model_dir`` with the encoder that it was trained on; trained first if there is none.

    The encoder is saved last: where it is, the forest is complete.
    """
    if not exists(spark, f"{model_dir}/encoder/_SUCCESS"):
        prep = Prepared(spark, base)
        train_forest(prep, f"{model_dir}/model")
        prep.encoder.save(spark, f"{model_dir}/encoder")
    return Encoder.load(spark, f"{model_dir}/encoder"), PipelineModel.load(f"{model_dir}/model")


def churn_score_batch(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Every customer scored with the saved forest and its encoder; predictions appended to a scored table.

    A forest is trained only if ``model_dir`` has none, so customers keep their answers when others
    are added. Returns this run's predictions.
    """
    model_dir = model_dir or scratch_path(spark, "churn_forest")
    encoder, model = saved_forest(spark, base, model_dir)
    scored = scored_customers(model, encode(clean(_raw(spark, base), drop=[])[0], encoder))
    return record_answers(scored.withColumn("scored_at", F.current_timestamp()), f"{model_dir}/scored").drop("scored_at")


def serving_table(prep: Prepared, table_dir: str) -> DataFrame:
    """The feature table with every customer's encoded (label-free) features merged in for serving."""
    build_feature_table(prep, table_dir)
    return merge_feature_table(prep.spark, f"{table_dir}/v1", f"{table_dir}/v2",
                               prep.encoded.drop("label"), [KEY])


def churn_score_with_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Score test keys from features looked up by key; a key without a feature row gets NULL probability."""
    prep = Prepared(spark, base)
    table = serving_table(prep, scratch_path(spark, "churn_features"))
    feats = [c for c in table.columns if c != KEY]
    train = training_set(prep.part("train").select(KEY, "label"), table)
    model = fit_model(train, feats, forest())
    keys = prep.split.filter(F.col("split") == "test").select(KEY)
    looked = keys.join(table.withColumn("__present", F.lit(True)), KEY, "left")
    scored = model.transform(looked).select(KEY, "__present", p_yes().alias("p"))
    prob = F.when(F.col("__present").isNotNull(), F.col("p"))
    return scored.select(KEY, prob.alias("probability"),
                         F.when(prob.isNull(), F.lit(None)).when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score_raw(spark: SparkSession, raw: DataFrame, encoder: Encoder, model: PipelineModel) -> DataFrame:
    """Raw records -> cleaned -> encoded, which leaves out the columns that were sparse in training -> scored."""
    typed = raw.select(*[F.col(c).try_cast("double").alias(c) if c in NUMERIC else F.col(c) for c in raw.columns])
    cleaned, _ = clean(typed, drop=[])
    p = model.transform(encode(cleaned, encoder)).select(KEY, p_yes().alias("probability_yes"))
    return p.select(KEY, "probability_yes",
                    F.when(F.col("probability_yes") > 0.5, "Yes").otherwise("No").alias("prediction"))


def churn_score_raw(spark: SparkSession, base: str, out_dir: str | None = None, stream: bool = False) -> DataFrame:
    """Raw records cleaned, encoded with the saved encoder and scored by the saved forest into a predictions table.

    Encoder and forest are trained only if ``out_dir`` has none.
    """
    out_dir = out_dir or scratch_path(spark, "churn_raw_scoring")
    encoder, model = saved_forest(spark, base, out_dir)
    if not stream:
        score_raw(spark, _raw(spark, base), encoder, model).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    else:
        from lakeworks.streaming.runner import run_available, table_stream

        def sink(batch: DataFrame, batch_id: int) -> None:
            scored = score_raw(spark, batch, encoder, model)
            scored.write.mode("overwrite").parquet(f"{out_dir}/predictions/batch={batch_id}")
        run_available(table_stream(spark, base, "subscribers"), f"{out_dir}/_ckpt", sink)
    # A record that arrives again in a later micro-batch has the same answer.
    return spark.read.parquet(f"{out_dir}/predictions").select(KEY, "probability_yes", "prediction").dropDuplicates([KEY])


def churn_score_traffic_split(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Half of the customers (by a stable hash of the id) scored by the forest, half by the tree."""
    out_dir = out_dir or scratch_path(spark, "churn_traffic")
    prep = Prepared(spark, base)
    champion = fit_model(prep.part("train"), prep.features, forest())
    challenger = fit_model(prep.part("train"), prep.features, tree(5))
    bucket = F.pmod(F.xxhash64(F.col(KEY), F.lit("traffic")), F.lit(2))
    enc = prep.encoded.withColumn("__b", bucket)
    parts = []
    for name, model, b in (("champion", champion, 0), ("challenger", challenger, 1)):
        part = model.transform(enc.filter(F.col("__b") == b)).select(KEY, F.lit(name).alias("served_model"),
                                                                     p_yes().alias("probability_yes"))
        parts.append(part)
    answers = parts[0].unionByName(parts[1]).withColumn(
        "prediction", F.when(F.col("probability_yes") > 0.5, "Yes").otherwise("No"))
    return record_answers(answers.withColumn("request_time", F.current_timestamp()), f"{out_dir}/captured").drop("request_time")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CHURN_PROFILE_SUMMARY_SQL = """
  WITH l AS (SELECT * FROM (SELECT Churn, SeniorCitizen, tenure, MonthlyCharges, TotalCharges FROM subscribers)
             UNPIVOT INCLUDE NULLS (value FOR column_name IN (SeniorCitizen, tenure, MonthlyCharges, TotalCharges))),
  g AS (SELECT column_name, value, unnest(['all', Churn]) AS grp FROM l)
  SELECT column_name, grp AS "group", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
         min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, max(value) AS max
  FROM g GROUP BY column_name, grp"""

CHURN_PROFILE_FREQUENCIES_SQL = f"""
  WITH l AS (SELECT * FROM (SELECT Churn, MonthlyCharges, {", ".join(CATEGORICAL)} FROM subscribers)
             UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CATEGORICAL)})))
  SELECT column_name, value, count(*) AS rows, avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS churn_rate,
         avg(MonthlyCharges) AS avg_monthly
  FROM l GROUP BY column_name, value"""

_TEXT_COLS = [KEY, "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
              "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
              "Contract", "PaperlessBilling", "PaymentMethod", TARGET]

CHURN_PROFILE_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR lower(trim({c})) IN ('', 'none', 'null'))" if c in _TEXT_COLS
       else f"count(*) FILTER (WHERE {c} IS NULL)")
    + f" AS missing, " + (f"count(*) FILTER (WHERE {c} IS NULL OR lower(trim({c})) IN ('', 'none', 'null'))"
                          if c in _TEXT_COLS else f"count(*) FILTER (WHERE {c} IS NULL)")
    + " / count(*) AS missing_share FROM subscribers"
    for c in [KEY, "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines",
              "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
              "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges",
              TARGET])

_VARS = NUMERIC + ["churn"]
_SQL_COL = {v: v for v in NUMERIC} | {"churn": "churn_label"}
CHURN_CORRELATION_SQL = ("WITH s AS (SELECT *, CASE WHEN Churn = 'Yes' THEN 1.0 WHEN Churn = 'No' THEN 0.0 END "
                         "AS churn_label FROM subscribers) " + " UNION ALL ".join(
                             f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN count({_SQL_COL[x]} + {_SQL_COL[y]}) >= 2 "
                             f"AND var_pop(CASE WHEN {_SQL_COL[y]} IS NOT NULL THEN {_SQL_COL[x]} END) > 0 "
                             f"AND var_pop(CASE WHEN {_SQL_COL[x]} IS NOT NULL THEN {_SQL_COL[y]} END) > 0 "
                             f"THEN corr({_SQL_COL[x]}, {_SQL_COL[y]}) END AS corr FROM s" for x in _VARS for y in _VARS))

_MARKED = ", ".join(f"CASE WHEN lower(trim({c})) IN ('', 'none', 'null') THEN NULL ELSE {c} END AS {c}"
                    if c in _TEXT_COLS else c
                    for c in [KEY, "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
                              "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                              "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
                              "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", TARGET])

# The cleaned table of the test data, whose only sparse column is StreamingTV.
CHURN_CLEAN_FEATURES_SQL = f"""
  SELECT * EXCLUDE (StreamingTV) FROM (
    SELECT * REPLACE (CASE WHEN TotalCharges IS NULL AND tenure = 0 THEN 0.0 ELSE TotalCharges END AS TotalCharges)
    FROM (SELECT {_MARKED} FROM (SELECT DISTINCT * FROM subscribers))
    WHERE tenure IS NULL OR tenure BETWEEN 0 AND 72)"""

_RULE = f"""
  SELECT Churn AS actual, CASE WHEN Contract = 'Month-to-month' AND tenure < 12 THEN 'Yes' ELSE 'No' END AS predicted
  FROM ({CHURN_CLEAN_FEATURES_SQL})"""

CHURN_EVAL_CONFUSION_SQL = f"SELECT actual, predicted, count(*) AS rows FROM ({_RULE}) GROUP BY ALL"

CHURN_EVAL_CLASSIFICATION_SQL = f"""
  WITH c AS (SELECT count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy,
                    count(*) FILTER (WHERE actual = 'Yes' AND predicted = 'Yes') AS tp,
                    count(*) FILTER (WHERE predicted = 'Yes') AS pp, count(*) FILTER (WHERE actual = 'Yes') AS ap
             FROM ({_RULE})),
  m AS (SELECT accuracy, tp / nullif(pp, 0) AS p, tp / nullif(ap, 0) AS r FROM c)
  SELECT accuracy, p AS precision, r AS recall, 2 * p * r / nullif(p + r, 0) AS f1 FROM m"""

CHURN_EVAL_AUC_SQL = f"""
  WITH s AS (SELECT MonthlyCharges / (tenure + 1) AS score, Churn = 'Yes' AS pos FROM ({CHURN_CLEAN_FEATURES_SQL})
             WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL),
  r AS (SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS ar FROM s),
  t AS (SELECT sum(ar) FILTER (WHERE pos) AS rs, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n
        FROM r)
  SELECT (rs - p * (p + 1) / 2.0) / (p * n) AS auc, p AS positives, n AS negatives FROM t"""

CHARGES_EVAL_REGRESSION_SQL = f"""
  WITH d AS (SELECT TotalCharges AS y, MonthlyCharges * tenure AS p FROM ({CHURN_CLEAN_FEATURES_SQL})
             WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL AND TotalCharges IS NOT NULL)
  SELECT 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) AS r2, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse,
         avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape FROM d"""
