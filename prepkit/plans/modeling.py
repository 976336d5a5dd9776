"""Modeling jobs: splits, the six models, and the two comparison jobs.

The classification task predicts Attrition from every other model-ready
column (stratified split); the regression task predicts MonthlySalary,
Attrition included as a feature (plain split).  Numeric columns are
min-max scaled with ranges from the training rows only.  The split table
is written to the shared work folder before fitting, which cuts its lineage
(windows over hash buckets) and survives executor loss while the iterative
fits scan it many times, each only the columns it needs.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import encode as EN
from prepkit.operators import evaluate as EV
from prepkit.operators import knn as KNN
from prepkit.operators import models as M
from prepkit.operators import sampling as SP
from prepkit.operators import scale as SC
from prepkit.operators import trees as TR
from prepkit.plans import employee as E
from prepkit.plans.preparation import INDICATORS, SCALARS, Prepared, encode, holdout_flags, prepare
from prepkit.session import new_work_dir, saved
from prepkit.sources.sinks import write_json_report

SEED = 42
TEST_SIZE = 0.2
CLASSIFIER_SCALED = ["Age", "YearsExperience", "MonthlySalary", "PerformanceScore"]
REGRESSOR_SCALED = ["Age", "YearsExperience", "PerformanceScore"]
DEFAULT_PARAMS = {
    "logistic_regression": {"C": 1.0, "max_iter": 1000},
    "decision_tree": {"max_depth": 5},
    "random_forest": {"n_trees": 200, "max_depth": 6},
    "k_nearest_neighbors": {"k": 7},
    "linear_regression": {},
    "decision_tree_regressor": {"max_depth": 5},
}


@dataclass
class TaskData:
    """A split, scaled model-ready table and its features."""

    table: DataFrame  # scaled and encoded columns, is_test, and the clean row as ``clean``
    inputs: list[str]  # columns with the features; the indicators are one array column
    features: list[str]  # a name for each single feature
    label: str

    @property
    def train(self) -> DataFrame:
        return self.table.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("is_test"))


def _stratified(clean: DataFrame) -> DataFrame:
    return SP.stratified_split(clean, E.LABEL, TEST_SIZE, SEED)


def _plain(clean: DataFrame) -> DataFrame:
    return SP.train_test_split(clean, TEST_SIZE, SEED)


def _features(prep: Prepared, label: str) -> tuple[list[str], list[str]]:
    return [c for c in SCALARS if c != label] + [INDICATORS], [c for c in prep.feature_columns if c != label]


def _task(spark: SparkSession, tables_dir: str, label: str, scaled: list[str],
          split: Callable[[DataFrame], DataFrame]) -> TaskData:
    run = E.clean_run(spark, tables_dir)
    # Split before encoding: ten columns to hash, not one for each category.
    rows = saved(split(run.clean), "split").withColumn("clean", F.struct(*E.ALL_COLUMNS))
    prep = encode(run, rows, scaled=False)
    ranges = SC.fit_minmax(rows.where(~F.col("is_test")), scaled)
    return TaskData(SC.apply_minmax(prep.compact, ranges), *_features(prep, label), label)


def classification_data(spark: SparkSession, tables_dir: str, split=_stratified) -> TaskData:
    return _task(spark, tables_dir, E.LABEL, CLASSIFIER_SCALED, split)


def regression_data(spark: SparkSession, tables_dir: str) -> TaskData:
    return _task(spark, tables_dir, E.TARGET, REGRESSOR_SCALED, _plain)


def catalog_params(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, int, dict]]:
    """(model, task, declared_order, params) of every declared model."""
    rows = E.table(spark, tables_dir, "model_catalog").collect()
    out = []
    for r in sorted(rows, key=lambda r: (r["task"], r["declared_order"])):
        params = dict(DEFAULT_PARAMS.get(r["model"], {}))
        params.update(json.loads(r["params"]) if r["params"] else {})
        out.append((r["model"], r["task"], r["declared_order"], params))
    return out


# ----------------------------------------------------------------- scoring


def score_logistic(data: TaskData, params: dict) -> tuple[DataFrame, object]:
    model = M.fit_logistic(data.train, data.inputs, data.label, c=float(params.get("C", 1.0)),
                           max_iter=int(params.get("max_iter", 1000)))
    scored = M.predict_proba(model, data.test, data.inputs)
    return scored, model


def score_tree(data: TaskData, params: dict) -> tuple[DataFrame, object]:
    model = TR.fit_tree(data.train, data.inputs, data.label, int(params.get("max_depth", 5)))
    return model.predict(data.test, "score"), model


def score_forest(data: TaskData, params: dict) -> tuple[DataFrame, object]:
    model = TR.fit_forest(data.train, data.inputs, data.label, int(params.get("n_trees", 200)),
                          int(params.get("max_depth", 6)), seed=SEED)
    return model.predict(data.test, "score"), model


def score_knn(data: TaskData, params: dict, exact: bool = True, keep: list[str] | None = None) -> tuple[DataFrame, None]:
    num = [c for c in data.inputs if c in CLASSIFIER_SCALED]
    cat = [c for c in data.inputs if c not in CLASSIFIER_SCALED]
    out = KNN.knn_scores(data.train, data.test, E.ROW_ID, num, cat, data.label,
                         k=int(params.get("k", 7)), exact=exact, keep=keep)
    return out, None


def _class_rows(scored: DataFrame, label: str) -> DataFrame:
    if "actual" not in scored.columns:
        scored = scored.withColumn("actual", F.col(label).cast("int"))
    return scored.select(*E.ROW_ID, F.col("actual").cast("int").alias("actual"),
                         F.col("score").cast("double").alias("score"),
                         (F.col("score") > 0.5).cast("int").alias("predicted"))


CLASSIFIERS = {"logistic_regression": score_logistic, "decision_tree": score_tree,
               "random_forest": score_forest, "k_nearest_neighbors": score_knn}


def decision_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 Gini tree on the stratified training rows; test-row class shares."""
    data = classification_data(spark, tables_dir)
    return _class_rows(score_tree(data, DEFAULT_PARAMS["decision_tree"])[0], data.label)


def random_forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200-tree forest of depth 6; test-row scores are mean leaf class shares."""
    data = classification_data(spark, tables_dir)
    return _class_rows(score_forest(data, DEFAULT_PARAMS["random_forest"])[0], data.label)


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 7-nearest-neighbour vote for the held-out employees of the score table."""
    data = classification_data(spark, tables_dir, lambda clean: holdout_flags(spark, tables_dir, clean))
    return score_knn(data, DEFAULT_PARAMS["k_nearest_neighbors"])[0]


def knn_classify_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest-neighbour scores that :func:`classify_attrition` compares, with each test row's clean values."""
    scored, _ = score_knn(classification_data(spark, tables_dir), DEFAULT_PARAMS["k_nearest_neighbors"], keep=["clean"])
    return scored.select(*[f"clean.{c}" for c in E.ALL_COLUMNS if c != E.LABEL], "actual", "score", "predicted")


def approx_knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-only 7-nearest-neighbour vote: no exhaustive pass for unproven rows."""
    data = classification_data(spark, tables_dir, lambda clean: holdout_flags(spark, tables_dir, clean))
    return score_knn(data, DEFAULT_PARAMS["k_nearest_neighbors"], exact=False)[0]


def decision_tree_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 squared-error tree on the plain training rows; test predictions."""
    data = regression_data(spark, tables_dir)
    pred = TR.fit_tree(data.train, data.inputs, data.label, 5).predict(data.test)
    return pred.select(*E.ROW_ID, F.col(data.label).alias("actual"), F.col("prediction").alias("predicted"))


def _whole_table(spark, tables_dir, label, scaled):
    prep = prepare(spark, tables_dir, scaled=False)
    return SC.minmax_scale(prep.compact, scaled), *_features(prep, label)


def logistic_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the whole scaled model-ready table."""
    table, inputs, features = _whole_table(spark, tables_dir, E.LABEL, CLASSIFIER_SCALED)
    model = M.fit_logistic(table, inputs, E.LABEL)
    return spark.createDataFrame(M.weights_rows(model, features), "feature string, weight double")


def linear_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares of monthly salary on the whole model-ready table."""
    table, inputs, features = _whole_table(spark, tables_dir, E.TARGET, REGRESSOR_SCALED)
    model = M.fit_linear(table, inputs, E.TARGET)
    return spark.createDataFrame(M.weights_rows(model, features), "feature string, weight double")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly ceil(0.2 n) model-ready rows flagged as test rows, seed 42."""
    return _plain(E.clean_rows(spark, tables_dir)).select(*E.ROW_ID, "is_test")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact test share kept in proportion within each attrition class, seed 42."""
    clean = E.clean_rows(spark, tables_dir)
    return EN.label_encode(_stratified(clean), EN.fit_categories(clean, [E.LABEL])).select(*E.ROW_ID, E.LABEL, "is_test")


def sample_exact(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Exactly min(k, n) clean rows without replacement, seed 42."""
    return SP.sample_exact(E.clean_rows(spark, tables_dir), k, SEED)


# ------------------------------------------------------------ comparisons


def _classifier_predictions(spark, tables_dir, data, models):
    preds, fitted = [], {}
    for name, _, _, params in models:
        scorer = CLASSIFIERS.get(name)
        if scorer is None:
            raise ValueError(f"unknown classifier {name}")
        scored, model = scorer(data, params)
        fitted[name] = model
        preds.append(_class_rows(scored, data.label).withColumn("model", F.lit(name)))
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out, fitted


def _regressor_predictions(spark, tables_dir, data, models):
    preds, fitted = [], {}
    for name, _, _, params in models:
        if name == "linear_regression":
            model = M.fit_linear(data.train, data.inputs, data.label)
        elif name == "decision_tree_regressor":
            model = TR.fit_tree(data.train, data.inputs, data.label, int(params.get("max_depth", 5)))
        else:
            raise ValueError(f"unknown regressor {name}")
        fitted[name] = model
        pred = model.predict(data.test, data.inputs) if name == "linear_regression" else model.predict(data.test)
        preds.append(pred.select(F.lit(name).alias("model"), *E.ROW_ID,
                                 F.col(data.label).alias("actual"), F.col("prediction").alias("predicted")))
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out, fitted


def fit_predict_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared model fitted once on its task's split; all test predictions."""
    models = catalog_params(spark, tables_dir)
    parts = []
    clf = [m for m in models if m[1] == "classification"]
    reg = [m for m in models if m[1] == "regression"]
    if clf:
        cp, _ = _classifier_predictions(spark, tables_dir, classification_data(spark, tables_dir), clf)
        parts.append(cp.select("model", *E.ROW_ID, F.col("actual").cast("double").alias("label"),
                               F.col("predicted").cast("double").alias("prediction"), "score"))
    if reg:
        rp, _ = _regressor_predictions(spark, tables_dir, regression_data(spark, tables_dir), reg)
        parts.append(rp.select("model", *E.ROW_ID, F.col("actual").alias("label"),
                               F.col("predicted").alias("prediction"), F.lit(None).cast("double").alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _catalog_df(spark, models):
    return spark.createDataFrame([(m, t, o) for m, t, o, _ in models],
                                 "model string, task string, declared_order int")


def classify_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four classifiers on a stratified holdout, compared; best by rounded F1.

    Also writes a JSON report with the comparison and the forest's eight
    largest impurity importances.
    """
    models = [m for m in catalog_params(spark, tables_dir) if m[1] == "classification"]
    data = classification_data(spark, tables_dir)
    preds, fitted = _classifier_predictions(spark, tables_dir, data, models)
    preds = saved(preds, "predictions")
    counts = data.table.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                            F.count_if(F.col("is_test")).alias("test_rows")).collect()[0]
    cmp = EV.compare_classifiers(preds, _catalog_df(spark, models))
    best = EV.best_by(cmp, "f1", "classification").select("model", F.lit(True).alias("is_best"))
    result = cmp.join(best, "model", "left").select(
        "model", F.lit(counts["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(counts["test_rows"]).cast("bigint").alias("test_rows"), "tn", "fp", "fn", "tp",
        "accuracy", "precision", "recall", "f1", "roc_auc",
        F.coalesce("is_best", F.lit(False)).alias("is_best"))
    out = new_work_dir(spark, "classify_attrition")
    write_json_report(result, f"{out}/comparison")
    if "random_forest" in fitted and fitted["random_forest"] is not None:
        shares = fitted["random_forest"].importances().tolist()
        imp = sorted(zip(data.features, shares), key=lambda r: (-r[1], r[0]))[:8]
        write_json_report(spark.createDataFrame([(i + 1, f, round(w, 3)) for i, (f, w) in enumerate(imp)],
                                                "rank int, feature string, importance double"),
                          f"{out}/forest_importances")
    return result


def predict_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two salary regressors on a plain holdout, compared; best by rounded R squared.

    Also writes a JSON report with the comparison and the linear model's
    coefficients.
    """
    models = [m for m in catalog_params(spark, tables_dir) if m[1] == "regression"]
    data = regression_data(spark, tables_dir)
    preds, fitted = _regressor_predictions(spark, tables_dir, data, models)
    counts = data.table.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                            F.count_if(F.col("is_test")).alias("test_rows")).collect()[0]
    cmp = EV.compare_regressors(preds, _catalog_df(spark, models))
    best = EV.best_by(cmp, "r2", "regression").select("model", F.lit(True).alias("is_best"))
    result = cmp.join(best, "model", "left").select(
        "model", F.lit(counts["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(counts["test_rows"]).cast("bigint").alias("test_rows"), "mae", "mse", "rmse", "r2",
        F.coalesce("is_best", F.lit(False)).alias("is_best"))
    out = new_work_dir(spark, "predict_salary")
    write_json_report(result, f"{out}/comparison")
    if "linear_regression" in fitted:
        coef = M.weights_rows(fitted["linear_regression"], data.features)
        write_json_report(spark.createDataFrame(coef, "feature string, weight double"), f"{out}/coefficients")
    return result
