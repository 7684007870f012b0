"""Statistics of late receivables, against a plain computation per row."""

import random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from duesight.functions.late_days import late_statistics, packed_member


def expected(members, start, week):
    days = {1: [], 2: []}
    for due, late, to_month_end in members:
        if week is not None and due + late > week:
            late = max(week - due, 0)
        if due >= start and late > 0:
            days[1 if late <= to_month_end else 2].append(late)
    found = []
    for category in (1, 2):
        values = days[category]
        found += [fmean(abs(x - fmean(values)) for x in values), median(values)] if values else [0.0, 0.0]
    return found


@pytest.mark.parametrize("known", [False, True])
def test_statistics_equal_a_plain_computation(spark, known):
    random.seed(5)
    rows = [(k, [(random.randint(-400, 900), random.choice([1, 2, 9, 40, 2_900_000]), random.randint(0, 30)) for _ in range(k % 7)],
             random.randint(-300, 300), random.randint(0, 950)) for k in range(120)]
    table = spark.createDataFrame(rows, "id int, members array<struct<due:int,late:int,eom:int>>, start int, week int")
    packed = F.transform("members", lambda m: packed_member(m["due"], m["late"], m["eom"]))
    found = late_statistics(packed, F.col("start"), F.col("week") if known else None)
    got = {r["id"]: [r["mad1"], r["med1"], r["mad2"], r["med2"]] for r in table.select("id", found.alias("s")).select("id", "s.*").collect()}
    assert got == {k: pytest.approx(expected(members, start, week if known else None)) for k, members, start, week in rows}


def test_history_looks_at_no_member_one_by_one(spark, tiny_dir):
    """Functions that run per array element would take most of the job's time."""
    from duesight.operators.history import paid_history
    from duesight.plans.preprocessing import labelled_receivables

    plan = paid_history(labelled_receivables(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in plan
