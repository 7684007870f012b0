"""Scoring queries against their reference SQL, plus hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from duesight.operators import metrics
from duesight.plans import evaluation as ev
from duesight.plans import evaluation_sql as sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (ev.classification_report, sql.CLASSIFICATION_REPORT_SQL),
    (ev.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (ev.class_metrics_by_day, sql.CLASS_METRICS_BY_DAY_SQL),
    (ev.regression_error, sql.REGRESSION_ERROR_SQL),
    (ev.tolerance_accuracy, sql.TOLERANCE_ACCURACY_SQL),
    (ev.tolerance_accuracy_by_day, sql.TOLERANCE_ACCURACY_BY_DAY_SQL),
    (ev.best_candidate, sql.BEST_CANDIDATE_SQL),
    (ev.publish_evaluation_results, sql.PUBLISH_EVALUATION_RESULTS_SQL),
    (ev.estimator_leaderboard, sql.ESTIMATOR_LEADERBOARD_SQL),
    (ev.probability_metrics, sql.PROBABILITY_METRICS_SQL),
    (ev.calibration_by_decile, sql.CALIBRATION_BY_DECILE_SQL),
    (ev.decision_threshold, sql.DECISION_THRESHOLD_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, query, statement, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, base), duckdb_frame(statement, base))


def test_published_report_figures(spark):
    # Counts worked back from a published report: TN 6150, FP 1280, FN 1070, TP 4623.
    rows = ([(0.0, 0.0)] * 6150 + [(0.0, 1.0)] * 1280 + [(1.0, 0.0)] * 1070 + [(1.0, 1.0)] * 4623)
    df = spark.createDataFrame([(1, "m", "test", lbl, pred) for lbl, pred in rows],
                               "Task int, Estimator string, Split string, Label double, Prediction double")
    rep = {r["Report"]: r for r in metrics.classification_report(df, ["Task", "Estimator", "Split"]).collect()}
    assert round(rep["accuracy"]["F1"], 4) == 0.8209
    assert round(rep["macro avg"]["F1"], 4) == 0.8185
    assert round(rep["0.0"]["Precision"], 4) == 0.8518
    assert round(rep["1.0"]["Recall"], 4) == 0.8120
    assert round(rep["1.0"]["F1"], 4) == 0.7973
    assert round(rep["weighted avg"]["F1"], 4) == 0.8213
    assert round(rep["macro avg"]["Precision"], 4) == 0.8175
    assert rep["1.0"]["Support"] == 5693


def test_all_zero_day_scores_hundred(spark):
    df = spark.createDataFrame([(1, "m", "test", "2021-02-03", 0.0, 0.0)] * 3,
                               "Task int, Estimator string, Split string, DueDate string, Label double, Prediction double"
                               ).withColumn("DueDate", F.to_date("DueDate"))
    row = metrics.class_metrics_by_day(df, ["Task", "Estimator", "Split"]).collect()[0]
    assert (row["MacroF1"], row["Precision1"], row["Recall1"]) == (100.0, 100.0, 100.0)


def test_tolerance_truncates_toward_zero(spark):
    df = spark.createDataFrame([("m", "test", 0.0, -0.9), ("m", "test", 3.0, 2.9),
                                ("m", "test", 5.0, 7.2), ("m", "test", 10.0, 6.5)],
                               "Estimator string, Split string, Label double, Prediction double")
    got = {r["Tolerance"]: r["Accuracy"] for r in metrics.tolerance_accuracy(df, ["Estimator", "Split"]).collect()}
    assert got == {0: 25.0, 1: 50.0, 2: 75.0, 3: 75.0}


def test_publish_replaces_only_its_runs(spark, tmp_path):
    base = [(1, "a", "test", "2021-02-01", 1.0, 1.0), (1, "b", "test", "2021-02-01", 1.0, 0.0)]
    schema = "Task int, Estimator string, Split string, DueDate string, Label double, Prediction double"
    out = str(tmp_path / "results")
    ev.publish_results(spark.createDataFrame(base, schema), out)
    rerun = [(1, "b", "test", "2021-02-01", 1.0, 1.0)]
    ev.publish_results(spark.createDataFrame(rerun, schema), out)
    got = {(r["Estimator"], r["Metric"]): r["Value"] for r in ev.read_results(spark, out).collect()}
    assert len(got) == 4
    assert got[("a", "accuracy")] == 1.0
    assert got[("b", "accuracy")] == 1.0
