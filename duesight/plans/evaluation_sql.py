"""Reference SQL (DuckDB dialect) for the scoring queries over
``model_predictions`` and ``candidate_scores``."""

from __future__ import annotations

_CLASS_SCORES_CTE = """
p AS (SELECT * FROM model_predictions WHERE Task IN (1, 2)),
cls AS (
  SELECT DISTINCT Task, Estimator, Split, Label AS Class FROM p
  UNION SELECT DISTINCT Task, Estimator, Split, Prediction AS Class FROM p
),
cc AS (
  SELECT c.Task, c.Estimator, c.Split, c.Class,
    count(*) FILTER (WHERE p.Label = c.Class AND p.Prediction = c.Class) AS tp,
    count(*) FILTER (WHERE p.Label <> c.Class AND p.Prediction = c.Class) AS fp,
    count(*) FILTER (WHERE p.Label = c.Class AND p.Prediction <> c.Class) AS fn,
    count(*) FILTER (WHERE p.Label = c.Class) AS support
  FROM cls c JOIN p ON p.Task = c.Task AND p.Estimator = c.Estimator AND p.Split = c.Split
  GROUP BY c.Task, c.Estimator, c.Split, c.Class
),
sc AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 1.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS pr,
    CASE WHEN tp + fn = 0 THEN 1.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS re,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 1.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
  FROM cc
),
summary AS (
  SELECT Task, Estimator, Split, sum(support) AS n, sum(tp) AS hits,
    avg(pr) AS mp, avg(re) AS mr, avg(f1) AS mf,
    sum(pr * support) AS wp, sum(re * support) AS wr, sum(f1 * support) AS wf
  FROM sc GROUP BY Task, Estimator, Split
)"""

CLASSIFICATION_REPORT_SQL = "WITH " + _CLASS_SCORES_CTE + """
SELECT CAST(Task AS INT) AS Task, Estimator, Split, CAST(Class AS VARCHAR) AS Report,
  pr AS Precision, re AS Recall, f1 AS F1, CAST(support AS BIGINT) AS Support FROM sc
UNION ALL
SELECT CAST(Task AS INT), Estimator, Split, 'accuracy', CAST(hits AS DOUBLE) / n, CAST(hits AS DOUBLE) / n,
  CAST(hits AS DOUBLE) / n, CAST(n AS BIGINT) FROM summary
UNION ALL
SELECT CAST(Task AS INT), Estimator, Split, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM summary
UNION ALL
SELECT CAST(Task AS INT), Estimator, Split, 'weighted avg', wp / n, wr / n, wf / n, CAST(n AS BIGINT)
FROM summary"""

CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT * FROM model_predictions WHERE Task IN (1, 2)),
runs AS (SELECT DISTINCT Task, Estimator, Split FROM p),
grid AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) g(Label, Prediction))
SELECT CAST(r.Task AS INT) AS Task, r.Estimator, r.Split, CAST(g.Label AS DOUBLE) AS Label,
  CAST(g.Prediction AS DOUBLE) AS Prediction,
  CAST((SELECT count(*) FROM p WHERE p.Task = r.Task AND p.Estimator = r.Estimator
        AND p.Split = r.Split AND p.Label = g.Label AND p.Prediction = g.Prediction) AS BIGINT) AS Rows
FROM runs r, grid g"""

CLASS_METRICS_BY_DAY_SQL = """
WITH p AS (SELECT *, day(DueDate) AS Day FROM model_predictions WHERE Task IN (1, 2)),
cls AS (
  SELECT DISTINCT Task, Estimator, Split, Day, Label AS Class FROM p
  UNION SELECT DISTINCT Task, Estimator, Split, Day, Prediction AS Class FROM p
),
cc AS (
  SELECT c.Task, c.Estimator, c.Split, c.Day, c.Class,
    count(*) FILTER (WHERE p.Label = c.Class AND p.Prediction = c.Class) AS tp,
    count(*) FILTER (WHERE p.Label <> c.Class AND p.Prediction = c.Class) AS fp,
    count(*) FILTER (WHERE p.Label = c.Class AND p.Prediction <> c.Class) AS fn
  FROM cls c JOIN p ON p.Task = c.Task AND p.Estimator = c.Estimator AND p.Split = c.Split
       AND p.Day = c.Day
  GROUP BY c.Task, c.Estimator, c.Split, c.Day, c.Class
),
sc AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 1.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS pr,
    CASE WHEN tp + fn = 0 THEN 1.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS re,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 1.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
  FROM cc
)
SELECT CAST(Task AS INT) AS Task, Estimator, Split, CAST(Day AS INT) AS Day, 100 * avg(f1) AS MacroF1,
  100 * coalesce(max(pr) FILTER (WHERE Class = 1.0), 1.0) AS Precision1,
  100 * coalesce(max(re) FILTER (WHERE Class = 1.0), 1.0) AS Recall1
FROM sc GROUP BY Task, Estimator, Split, Day"""

REGRESSION_ERROR_SQL = """
SELECT Estimator, Split, CAST(count(*) AS BIGINT) AS Rows,
  sqrt(avg((Prediction - Label) * (Prediction - Label))) AS Rmse,
  -avg((Prediction - Label) * (Prediction - Label)) AS NegMse
FROM model_predictions WHERE Task = 3 GROUP BY Estimator, Split"""

TOLERANCE_ACCURACY_SQL = """
WITH t AS (SELECT * FROM (VALUES (0), (1), (2), (3)) v(Tolerance))
SELECT Estimator, Split, CAST(t.Tolerance AS INT) AS Tolerance,
  100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= t.Tolerance THEN 1.0 ELSE 0.0 END) AS Accuracy
FROM model_predictions, t WHERE Task = 3 GROUP BY Estimator, Split, t.Tolerance"""

TOLERANCE_ACCURACY_BY_DAY_SQL = """
WITH t AS (SELECT * FROM (VALUES (0), (1), (2), (3)) v(Tolerance))
SELECT Estimator, Split, CAST(day(DueDate) AS INT) AS Day, CAST(t.Tolerance AS INT) AS Tolerance,
  100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= t.Tolerance THEN 1.0 ELSE 0.0 END) AS Accuracy
FROM model_predictions, t WHERE Task = 3 GROUP BY Estimator, Split, day(DueDate), t.Tolerance"""

BEST_CANDIDATE_SQL = """
SELECT CAST(Task AS INT) AS Task, Estimator, Candidate, Score, Params FROM (
  SELECT *, row_number() OVER (PARTITION BY Task, Estimator ORDER BY Score DESC, Candidate) AS rn
  FROM candidate_scores WHERE Score IS NOT NULL
) WHERE rn = 1"""

_HEADLINE_CTE = "WITH " + _CLASS_SCORES_CTE + """,
reg AS (
  SELECT Task, Estimator, Split, sqrt(avg((Prediction - Label) * (Prediction - Label))) AS rmse,
    100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= 0 THEN 1.0 ELSE 0.0 END) AS w0,
    100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= 1 THEN 1.0 ELSE 0.0 END) AS w1,
    100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= 2 THEN 1.0 ELSE 0.0 END) AS w2,
    100 * avg(CASE WHEN abs(trunc(Prediction) - Label) <= 3 THEN 1.0 ELSE 0.0 END) AS w3
  FROM model_predictions WHERE Task = 3 GROUP BY Task, Estimator, Split
)"""

PUBLISH_EVALUATION_RESULTS_SQL = _HEADLINE_CTE + """
SELECT CAST(Task AS INT) AS Task, Estimator, Split, 'accuracy' AS Metric, CAST(hits AS DOUBLE) / n AS Value
FROM summary
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'macro_f1', mf FROM summary
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'rmse', rmse FROM reg
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'within_0', w0 FROM reg
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'within_1', w1 FROM reg
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'within_2', w2 FROM reg
UNION ALL SELECT CAST(Task AS INT), Estimator, Split, 'within_3', w3 FROM reg"""

ESTIMATOR_LEADERBOARD_SQL = _HEADLINE_CTE + """,
scores AS (
  SELECT Task, Split, Estimator, mf AS Score, -mf AS key FROM summary
  UNION ALL SELECT Task, Split, Estimator, rmse AS Score, rmse AS key FROM reg
)
SELECT CAST(Task AS INT) AS Task, Split, Estimator, Score,
  CAST(rank() OVER (PARTITION BY Task, Split ORDER BY key) AS INT) AS Rank
FROM scores"""


_PROBABILITIES_CTE = """
p AS (SELECT * FROM model_probabilities WHERE Label IN (0, 1) AND Probability BETWEEN 0 AND 1)"""

PROBABILITY_METRICS_SQL = "WITH " + _PROBABILITIES_CTE + """,
placed AS (
  SELECT *, rank() OVER (PARTITION BY Task, Estimator, Split ORDER BY Probability)
    + (count(*) OVER (PARTITION BY Task, Estimator, Split, Probability) - 1) / 2e0 AS place
  FROM p
),
run AS (
  SELECT Task, Estimator, Split, count(*) AS n, sum(Label) AS ones,
    sum(place) FILTER (WHERE Label = 1) AS places,
    avg(-ln(greatest(CASE WHEN Label = 1 THEN Probability ELSE 1 - Probability END, 1e-15))) AS LogLoss,
    avg(pow(Probability - Label, 2)) AS BrierScore
  FROM placed GROUP BY Task, Estimator, Split
)
SELECT CAST(Task AS INT) AS Task, Estimator, Split, CAST(n AS BIGINT) AS "Rows", CAST(ones AS BIGINT) AS Positives,
  CASE WHEN ones > 0 AND ones < n THEN (places - ones * (ones + 1) / 2) / (ones * (n - ones)) END AS AUC,
  LogLoss, BrierScore
FROM run"""

CALIBRATION_BY_DECILE_SQL = "WITH " + _PROBABILITIES_CTE + """,
placed AS (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY Task, Estimator, Split ORDER BY Probability) - 1)
    // count(*) OVER (PARTITION BY Task, Estimator, Split) AS Decile
  FROM p
)
SELECT CAST(Task AS INT) AS Task, Estimator, Split, CAST(Decile AS INT) AS Decile, CAST(count(*) AS BIGINT) AS "Rows",
  min(Probability) AS MinProbability, max(Probability) AS MaxProbability, avg(Probability) AS MeanProbability,
  avg(Label) AS ObservedShare
FROM placed GROUP BY Task, Estimator, Split, Decile"""


def _macro_f1(hits: str, predicted: str, actual: str, rows: str) -> str:
    """Macro F1 of two classes from the counts of class 1, as in ``classification_report``."""
    late = f"2e0 * ({hits}) / nullif(({predicted}) + ({actual}), 0)"
    rest = f"2e0 * (({rows}) - ({predicted}) - ({actual}) + ({hits})) / nullif(2 * ({rows}) - ({predicted}) - ({actual}), 0)"
    return f"(coalesce({late}, {rest}) + coalesce({rest}, {late})) / 2"


DECISION_THRESHOLD_SQL = "WITH " + _PROBABILITIES_CTE + f""",
v AS (
  SELECT Task, Estimator, Probability AS t,
    sum(Label) OVER from_t AS hits, count(*) OVER from_t AS predicted,
    sum(Label) OVER run AS actual, count(*) OVER run AS n
  FROM p WHERE Split = 'validation'
  WINDOW from_t AS (PARTITION BY Task, Estimator ORDER BY Probability DESC), run AS (PARTITION BY Task, Estimator)
),
scored AS (SELECT DISTINCT Task, Estimator, t, {_macro_f1("hits", "predicted", "actual", "n")} AS score FROM v),
near_best AS (SELECT * FROM scored QUALIFY score >= max(score) OVER (PARTITION BY Task, Estimator) - 1e-9),
chosen AS (SELECT Task, Estimator, min(t) AS t, arg_min(score, t) AS score FROM near_best GROUP BY Task, Estimator),
tested AS (
  SELECT Task, Estimator,
    {_macro_f1("count(*) FILTER (WHERE Probability >= t AND Label = 1)", "count(*) FILTER (WHERE Probability >= t)",
               "count(*) FILTER (WHERE Label = 1)", "count(*)")} AS own,
    {_macro_f1("count(*) FILTER (WHERE Probability >= 0.5 AND Label = 1)", "count(*) FILTER (WHERE Probability >= 0.5)",
               "count(*) FILTER (WHERE Label = 1)", "count(*)")} AS half
  FROM p JOIN chosen USING (Task, Estimator) WHERE Split = 'test' GROUP BY Task, Estimator
)
SELECT CAST(c.Task AS INT) AS Task, c.Estimator, c.t AS Threshold, c.score AS ValidationMacroF1,
  own AS TestMacroF1, half AS DefaultTestMacroF1
FROM chosen c LEFT JOIN tested USING (Task, Estimator)"""
