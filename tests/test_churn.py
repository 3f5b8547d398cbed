"""Churn profiling, cleaning and evaluation against reference statements; model jobs by their laws."""

from __future__ import annotations

import os

import pytest
from conftest import DATA_DIR, assert_same_rows

from lakeworks.plans import churn

CASES = [
    (churn.churn_profile_summary, churn.CHURN_PROFILE_SUMMARY_SQL),
    (churn.churn_profile_frequencies, churn.CHURN_PROFILE_FREQUENCIES_SQL),
    (churn.churn_profile_missing, churn.CHURN_PROFILE_MISSING_SQL),
    (churn.churn_correlation, churn.CHURN_CORRELATION_SQL),
    (churn.churn_clean_features, churn.CHURN_CLEAN_FEATURES_SQL),
    (churn.churn_eval_confusion, churn.CHURN_EVAL_CONFUSION_SQL),
    (churn.churn_eval_classification, churn.CHURN_EVAL_CLASSIFICATION_SQL),
    (churn.churn_eval_auc, churn.CHURN_EVAL_AUC_SQL),
    (churn.charges_eval_regression, churn.CHARGES_EVAL_REGRESSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_split_is_a_function_of_the_key(spark, sf001):
    a = churn.churn_split(spark, sf001)
    b = churn.churn_split(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.05


def test_encoder_round_trips_and_keeps_unseen_values(spark, sf001, tmp_path):
    cleaned, _ = churn.clean(churn._raw(spark, sf001))
    enc = churn.fit_encoder(cleaned)
    enc.save(spark, str(tmp_path / "enc"))
    again = churn.Encoder.load(spark, str(tmp_path / "enc"))
    assert again == enc
    odd_row = cleaned.limit(1).withColumn("gender", churn.F.lit("never seen"))
    out = churn.encode(odd_row, again).first()
    assert out["gender_idx"] == float(len(enc.categories["gender"]))


def test_encoding_reads_the_cleaned_rows_without_searching_repeats_again(spark, sf001, tmp_path):
    raw = churn._raw(spark, sf001.replace("sf0.01", "sf0.001"))
    # Made up for the test: every row comes twice, and there is a row without any value.
    empty = raw.limit(1).select(*[churn.F.lit(None).cast(kind).alias(c) for c, kind in raw.dtypes])
    for name, rows in (("once", raw.unionAll(empty)), ("twice", raw.unionAll(raw).unionAll(empty))):
        rows.write.parquet(f"{tmp_path}/{name}/subscribers.parquet")
    found = churn.churn_encode_features(spark, f"{tmp_path}/twice")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    cleaned, _ = churn.clean(churn._raw(spark, f"{tmp_path}/once"))
    wanted = {r[churn.KEY]: r for r in churn.encode(cleaned, churn.fit_encoder(cleaned)).collect()}
    rows = {r[churn.KEY]: r for r in found.collect()}
    assert None in rows and rows.keys() == wanted.keys() and found.count() == cleaned.count()
    assert all(rows[k].asDict() == pytest.approx(wanted[k].asDict()) for k in rows)


def test_target_encoding_uses_training_rows_only(spark, sf001):
    te = churn.churn_target_encode(spark, sf001).toPandas().set_index("customerID")
    cleaned = churn.churn_clean_features(spark, sf001).toPandas().set_index("customerID")
    split = churn.churn_split(spark, sf001).toPandas().set_index("customerID")
    df = cleaned.join(split)
    df["label"] = (df["Churn"] == "Yes").astype(float)
    train = df[df["split"] == "train"]
    means = train.groupby("Contract", dropna=False)["label"].mean()
    for cid, row in df.iterrows():
        assert te.loc[cid, "contract_te"] == pytest.approx(means.get(row["Contract"], train["label"].mean()))


def test_feature_table_refuses_repeated_keys(spark, sf001, tmp_path):
    df = churn.churn_split(spark, sf001)
    with pytest.raises(Exception, match="not unique"):
        churn.write_feature_table(df.unionByName(df.limit(1)), str(tmp_path / "ft"), [churn.KEY])


def test_forest_scores_are_probabilities_and_repeatable(spark, sf001):
    a = churn.churn_train_forest(spark, sf001)
    b = churn.churn_train_forest(spark, sf001)
    assert a.filter("probability < 0 OR probability > 1").count() == 0
    assert a.exceptAll(b).count() == 0
    assert a.count() == churn.churn_split(spark, sf001).filter("split = 'test'").count()


@pytest.mark.skipif(not os.path.exists(f"{DATA_DIR}/sf0.1/subscribers.parquet"), reason="needs sf0.1")
def test_forest_quality_bound(spark):
    base = f"{DATA_DIR}/sf0.1"
    scored = churn.churn_train_forest(spark, base)
    labels = churn.churn_clean_features(spark, base).select(churn.KEY, churn.label_col().alias("label"))
    auc = churn.auc_of(scored.join(labels, churn.KEY).withColumnRenamed("probability", "score"))
    assert auc >= 0.74


def test_grid_has_twelve_settings_and_one_best(spark, sf001):
    grid = churn.churn_tune_grid(spark, sf001).collect()
    assert len(grid) == 12 and sum(r["is_best"] for r in grid) == 1
    best = max(r["mean_auc"] for r in grid)
    assert [r for r in grid if r["is_best"]][0]["mean_auc"] == best


def test_search_trials_are_distinct_and_recorded(spark, sf001, tmp_path):
    runs = str(tmp_path / "runs")
    trials = churn.churn_tune_search(spark, sf001, runs_path=runs).collect()
    assert [r["trial"] for r in trials] == [1, 2, 3, 4, 5]
    depths = [r["max_depth"] for r in trials]
    assert len(set(depths)) == 5
    assert all(d is None or 5 <= d <= 50 for d in depths)
    assert spark.read.parquet(runs).filter("experiment = 'churn_tune_search'").count() == 5


def test_search_keeps_tree_nodes_and_prepared_rows_and_scores_as_plain_trees(spark, sf001, tmp_path, monkeypatch, capsys):
    fit, seen = churn.CrossValidator.fit, []

    def spy(cv, rows):
        seen.append((cv, rows))
        return fit(cv, rows)

    monkeypatch.setattr(churn.CrossValidator, "fit", spy)
    trials = churn.churn_tune_search(spark, sf001, runs_path=str(tmp_path / "runs"), budget=2).collect()
    (cv, rows), = seen
    tree = cv.getEstimator().getStages()[-1]
    assert tree.getCacheNodeIds()
    capsys.readouterr()
    rows.explain()
    assert "Join" not in capsys.readouterr().out  # the folds read prepared rows and do not prepare them again
    tree.setCacheNodeIds(False)
    assert [r["f1"] for r in trials] == pytest.approx(fit(cv, rows).avgMetrics, abs=1e-12)
