"""Reference SQL (DuckDB dialect) for the task dataset and scaling queries,
over the raw export tables."""

from __future__ import annotations

from duesight.operators.datasets import MODEL_FEATURES
from duesight.plans.preprocessing_sql import BUILD_MODEL_TABLE_SQL

_TASKS_CTE = f"""
mt AS ({BUILD_MODEL_TABLE_SQL}),
sp AS (
  SELECT *, CASE WHEN DueDate < DATE '2021-02-01' THEN 'train'
                 WHEN DueDate < DATE '2021-03-01' THEN 'test' END AS Split
  FROM mt
),
rows AS (
  SELECT 1 AS Task, Split, CustomerKey, DueDate, CAST(PaidLate AS DOUBLE) AS Label FROM sp
  WHERE Split IS NOT NULL
  UNION ALL
  SELECT 2, Split, CustomerKey, DueDate, CAST(PaidLateAM AS DOUBLE) FROM sp
  WHERE Split IS NOT NULL AND PaidLate = 1
  UNION ALL
  SELECT 3, Split, CustomerKey, DueDate, CAST(least(DaysLateAM, 30) AS DOUBLE) FROM sp
  WHERE Split IS NOT NULL AND PaidLate = 1
)"""

TASK_DATASETS_SQL = "WITH " + _TASKS_CTE + """
SELECT CAST(Task AS INT) AS Task, Split, CustomerKey, DueDate, Label FROM rows"""

TASK_SPLIT_SIZES_SQL = "WITH " + _TASKS_CTE + """
SELECT CAST(Task AS INT) AS Task, Split, Label, CAST(count(*) AS BIGINT) AS Rows
FROM rows GROUP BY Task, Split, Label"""

BALANCED_CLASS_WEIGHTS_SQL = "WITH " + _TASKS_CTE + """,
c AS (SELECT Task, Label, count(*) AS n FROM rows WHERE Split = 'train' AND Task IN (1, 2) GROUP BY Task, Label)
SELECT CAST(Task AS INT) AS Task, Label, CAST(n AS BIGINT) AS Rows,
  CAST(sum(n) OVER (PARTITION BY Task) AS DOUBLE) / (count(*) OVER (PARTITION BY Task) * n) AS Weight
FROM c"""


def _scale_sql(per_split: bool) -> str:
    stats = ",\n    ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.5) AS q2_{c}, "
        f"quantile_cont({c}, 0.75) AS q3_{c}" for c in MODEL_FEATURES)
    group = "Split" if per_split else "'train'"
    on = "s.Split = st.Split" if per_split else "TRUE"
    scaled = ",\n  ".join(
        f"(CAST(s.{c} AS DOUBLE) - q2_{c}) / CASE WHEN q3_{c} - q1_{c} = 0 THEN 1 ELSE q3_{c} - q1_{c} END AS {c}"
        for c in MODEL_FEATURES)
    where = "" if per_split else "WHERE Split = 'train'"
    return f"""WITH mt AS ({BUILD_MODEL_TABLE_SQL}),
sp AS (
  SELECT *, CASE WHEN DueDate < DATE '2021-02-01' THEN 'train'
                 WHEN DueDate < DATE '2021-03-01' THEN 'test' END AS Split
  FROM mt
),
st AS (
  SELECT {group} AS Split,
    {stats}
  FROM sp WHERE Split IS NOT NULL {('' if per_split else "AND Split = 'train'")}
  GROUP BY ALL
)
SELECT s.CustomerKey, s.DueDate,
  {scaled}
FROM sp s JOIN st ON {on} WHERE s.Split IS NOT NULL""".replace("{where}", where)


ROBUST_SCALE_SQL = _scale_sql(per_split=False)
ROBUST_SCALE_PER_SPLIT_SQL = _scale_sql(per_split=True)


_ROUNDED = ", ".join(f"round(CAST({c} AS DOUBLE), 8) AS {c}" for c in MODEL_FEATURES)

FEATURE_DRIFT_SQL = f"""
WITH mt AS ({BUILD_MODEL_TABLE_SQL}),
v AS (
  UNPIVOT (SELECT CASE WHEN DueDate >= DATE '2021-02-01' THEN CAST(date_trunc('month', DueDate) AS DATE) END AS DueMonth,
             {_ROUNDED} FROM mt)
  ON {", ".join(MODEL_FEATURES)} INTO NAME Feature VALUE x
),
m AS (SELECT DISTINCT DueMonth, Feature FROM v WHERE DueMonth IS NOT NULL),
-- The month's rows beside all training rows, in order.
both_sides AS (
  SELECT m.DueMonth, m.Feature, v.x, v.DueMonth IS NULL AS trained
  FROM m JOIN v ON v.Feature = m.Feature AND (v.DueMonth IS NULL OR v.DueMonth = m.DueMonth)
),
shares AS (
  SELECT DueMonth, Feature,
    count(*) FILTER (WHERE trained) OVER up_to AS t, count(*) FILTER (WHERE NOT trained) OVER up_to AS n,
    count(*) FILTER (WHERE trained) OVER whole AS TrainRows, count(*) FILTER (WHERE NOT trained) OVER whole AS "Rows"
  FROM both_sides
  WINDOW up_to AS (PARTITION BY DueMonth, Feature ORDER BY x), whole AS (PARTITION BY DueMonth, Feature)
)
SELECT DueMonth, Feature, CAST("Rows" AS BIGINT) AS "Rows", CAST(TrainRows AS BIGINT) AS TrainRows,
  max(abs(CAST(n AS DOUBLE) / "Rows" - CAST(t AS DOUBLE) / TrainRows)) AS Distance
FROM shares WHERE TrainRows > 0 GROUP BY ALL"""
