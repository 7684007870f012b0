"""Credit-limit overruns and payment curves, against reference SQL and by hand."""

from datetime import date
from decimal import Decimal

import pytest

from duesight.operators import credit
from duesight.plans import credit as plans
from tests.compare import assert_same_rows, duckdb_frame

CASES = [(plans.credit_limit_overruns, plans.CREDIT_LIMIT_OVERRUNS_SQL),
         (plans.time_to_payment_curve, plans.TIME_TO_PAYMENT_CURVE_SQL)]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, query, statement):
    base_dir = request.getfixturevalue(folder)
    expected = duckdb_frame(statement, base_dir)
    assert len(expected)
    assert_same_rows(query(spark, base_dir), expected)


@pytest.fixture
def invoices(spark):
    """Made-up lines of customers 1 to 3; nulls are unpaid."""
    days = {k: date(2021, 1, k) for k in range(1, 32)} | {None: None}
    rows = [(1, 1, 5, 100), (1, 4, 8, 100), (1, 10, 12, 50), (1, 11, None, 60), (2, 1, None, 500), (3, 1, 9, 500)]
    return spark.createDataFrame([(c, days[a], days[b], Decimal(x)) for c, a, b, x in rows],
                                 "CustomerKey bigint, DocumentDate date, ClearingDate date, InvoicedAmount decimal(18,2)")


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame([(1, "A", Decimal(99)), (2, "A", None)], "CustomerKey bigint, Segment string, CreditLimit decimal(18,2)")


def test_overruns_end_where_nothing_is_owed(invoices, accounts):
    got = credit.credit_limit_overruns(invoices, accounts, "2021-01-20").collect()
    # Days 2-4 and 5-7 touch. On day 11 only 50 is owed, and from day 12 on only 60.
    assert [tuple(r) for r in got] == [(1, date(2021, 1, 2), date(2021, 1, 7), Decimal(100), Decimal(99))]
    equal = accounts.selectExpr("CustomerKey", "Segment", "cast(100 as decimal(18,2)) as CreditLimit")
    got = credit.credit_limit_overruns(invoices, equal, "2021-01-20").collect()
    assert [tuple(r)[:3] for r in got] == [(2, date(2021, 1, 2), date(2021, 1, 20))]
    assert credit.credit_limit_overruns(invoices.limit(0), accounts, "2021-01-20").isEmpty()


def test_unpaid_lines_count_while_they_are_watched(invoices, accounts):
    got = {(r["Segment"], r["Days"]): tuple(r)[2:] for r in credit.time_to_payment_curve(invoices, accounts, "2021-01-13").collect()}
    # Segment A: paid at ages 4, 4 and 2; unpaid at ages 2 and 12.
    assert got == {("A", 2): (5, 1, 0.8), ("A", 4): (3, 2, pytest.approx(0.8 / 3)), (None, 8): (1, 1, 0.0)}
