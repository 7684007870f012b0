"""Reference SQL (DuckDB dialect) for the preprocessing queries.

Each constant states what one query returns over the raw export tables
``ledger_a``, ``ledger_b``, ``ledger_c`` (and ``customer_accounts``),
registered as views under those names. The history sets are written as plain
theta joins, independent of the window and explode plan the Spark job uses.
The tests compare the Spark queries with these statements.
"""

from __future__ import annotations

from duesight.plans.preprocessing import MODEL_TABLE_COLUMNS

_DAY = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'"


def _day(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_DAY}) "
            f"THEN TRY_CAST(substr({col}, 1, 10) AS DATE) END")


_RAW_SELECT = ("TransactionType, DocumentKey, CAST(CustomerKey AS VARCHAR) AS CustomerKey, "
               "DocumentDate, DueDate, ClearingDate, InvoicedAmount")

_ALL_SHARDS = f"""
  SELECT 'ledger_a' AS Shard, {_RAW_SELECT} FROM ledger_a
  UNION ALL SELECT 'ledger_b' AS Shard, {_RAW_SELECT} FROM ledger_b
  UNION ALL SELECT 'ledger_c' AS Shard, {_RAW_SELECT} FROM ledger_c"""


def _cleaned_lines_cte(raw: str, carry: str = "") -> str:
    """CTEs ending in ``invoices``, the cleaned lines of the ``raw`` rows;
    ``carry`` lists further raw columns passed through (with a leading comma)."""
    return f"""
raw AS ({raw}
),
parsed AS (
  SELECT *,
    coalesce(TransactionType = 'FI-InvoicedDocument', false) AS is_type,
    (coalesce(DocumentKey, '') <> '' AND coalesce(CustomerKey, '') <> ''
     AND coalesce(DocumentDate, '') <> '' AND coalesce(DueDate, '') <> ''
     AND coalesce(ClearingDate, '') <> '' AND coalesce(InvoicedAmount, '') <> '') AS filled,
    CASE WHEN regexp_full_match(split_part(DocumentKey, '|', 3), '[0-9]+')
         THEN TRY_CAST(split_part(DocumentKey, '|', 3) AS BIGINT) END AS p_key,
    CASE WHEN regexp_full_match(CustomerKey, '-?[0-9]+') THEN TRY_CAST(CustomerKey AS BIGINT) END AS p_cust,
    {_day('DocumentDate')} AS p_doc,
    {_day('DueDate')} AS p_due,
    {_day('ClearingDate')} AS p_clr,
    CASE WHEN regexp_full_match(InvoicedAmount, '-?[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST(InvoicedAmount AS DECIMAL(18,2)) END AS p_amt
  FROM raw
),
flagged AS (
  SELECT *,
    is_type AND filled AS is_complete,
    is_type AND filled AND p_key IS NOT NULL AND p_cust IS NOT NULL AND p_doc IS NOT NULL
      AND p_due IS NOT NULL AND p_clr IS NOT NULL AND p_amt IS NOT NULL AS is_parsed
  FROM parsed
),
final AS (
  SELECT *, is_parsed AND coalesce(p_doc < p_due AND p_doc < p_clr AND p_amt >= 1000, false) AS is_final
  FROM flagged
),
invoices AS (
  SELECT Shard, p_key AS DocumentKey, p_cust AS CustomerKey, p_doc AS DocumentDate,
         p_due AS DueDate, p_clr AS ClearingDate, p_amt AS InvoicedAmount{carry}
  FROM final WHERE is_final
)"""


CLEANED_LINES_CTE = _cleaned_lines_cte(_ALL_SHARDS)

RECEIVABLES_CTE = CLEANED_LINES_CTE + """,
rec AS (
  SELECT CustomerKey, DueDate, min(DocumentDate) AS DocumentDate, max(ClearingDate) AS ClearingDate,
         count(*) AS InvoiceCount,
         count(*) FILTER (WHERE ClearingDate > DueDate - CAST(isodow(DueDate) - 1 AS INTEGER)) AS OSInvoiceCount,
         sum(InvoicedAmount) AS InvoiceAmount,
         coalesce(sum(InvoicedAmount) FILTER (WHERE ClearingDate > DueDate - CAST(isodow(DueDate) - 1 AS INTEGER)), 0)
           AS OSInvoiceAmount
  FROM invoices GROUP BY CustomerKey, DueDate
),
lab AS (
  SELECT *,
    date_diff('day', DocumentDate, DueDate) AS DaysToDueDate,
    date_diff('day', DueDate, last_day(DueDate)) AS DaysToEndMonth,
    isodow(last_day(DueDate)) - 1 AS WeekdayEndMonth,
    greatest(date_diff('day', DueDate, ClearingDate), 0) AS DaysLate,
    greatest(greatest(date_diff('day', DueDate, ClearingDate), 0)
             - date_diff('day', DueDate, last_day(DueDate)), 0) AS DaysLateAM
  FROM rec
),
labelled AS (
  SELECT *,
    CASE WHEN DaysLate > 0 THEN 1 ELSE 0 END AS PaidLate,
    CASE WHEN DaysLateAM > 0 THEN 1 ELSE 0 END AS PaidLateAM,
    CASE WHEN DaysLate <= 0 THEN 0 WHEN DaysLateAM <= 0 THEN 1 ELSE 2 END AS PaymentCategory
  FROM lab
)"""

_RECEIVABLE_SELECT = """CAST(CustomerKey AS BIGINT) AS CustomerKey, DocumentDate, DueDate, ClearingDate,
  CAST(InvoiceCount AS BIGINT) AS InvoiceCount, CAST(OSInvoiceCount AS BIGINT) AS OSInvoiceCount,
  CAST(OSInvoiceCount AS DOUBLE) / InvoiceCount AS R_OSInvoiceCount,
  CAST(InvoiceAmount AS DOUBLE) AS InvoiceAmount, CAST(OSInvoiceAmount AS DOUBLE) AS OSInvoiceAmount,
  coalesce(CAST(OSInvoiceAmount AS DOUBLE) / nullif(CAST(InvoiceAmount AS DOUBLE), 0), 0)
    AS R_OSInvoiceAmount"""

_LABEL_SELECT = """CAST(DaysToDueDate AS INT) AS DaysToDueDate, CAST(DaysToEndMonth AS INT) AS DaysToEndMonth,
  CAST(WeekdayEndMonth AS INT) AS WeekdayEndMonth, CAST(DaysLate AS INT) AS DaysLate,
  CAST(DaysLateAM AS INT) AS DaysLateAM, CAST(PaidLate AS INT) AS PaidLate,
  CAST(PaidLateAM AS INT) AS PaidLateAM, CAST(PaymentCategory AS INT) AS PaymentCategory"""

CLEAN_LEDGER_INVOICES_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT DocumentKey, CustomerKey, DocumentDate, DueDate, ClearingDate, InvoicedAmount FROM invoices"""

CLEANING_FUNNEL_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT coalesce(Shard, 'all') AS Shard,
       CAST(count(*) AS BIGINT) AS RawRows,
       CAST(count(*) FILTER (WHERE is_type) AS BIGINT) AS TypeRows,
       CAST(count(*) FILTER (WHERE is_complete) AS BIGINT) AS CompleteRows,
       CAST(count(*) FILTER (WHERE is_parsed) AS BIGINT) AS ParsedRows,
       CAST(count(*) FILTER (WHERE is_final) AS BIGINT) AS FinalRows
FROM final GROUP BY ROLLUP (Shard)"""

QUARANTINED_LEDGER_ROWS_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT Shard, DocumentKey AS RawDocumentKey,
  CASE WHEN p_key IS NULL THEN 'DocumentKey' WHEN p_cust IS NULL THEN 'CustomerKey'
       WHEN p_doc IS NULL THEN 'DocumentDate' WHEN p_due IS NULL THEN 'DueDate'
       WHEN p_clr IS NULL THEN 'ClearingDate' ELSE 'InvoicedAmount' END AS Reason,
  CASE WHEN p_key IS NULL THEN DocumentKey WHEN p_cust IS NULL THEN CustomerKey
       WHEN p_doc IS NULL THEN DocumentDate WHEN p_due IS NULL THEN DueDate
       WHEN p_clr IS NULL THEN ClearingDate ELSE InvoicedAmount END AS RawValue
FROM final WHERE is_complete AND NOT is_parsed"""

REPEATED_LEDGER_DOCUMENTS_SQL = "WITH " + CLEANED_LINES_CTE + """
SELECT DocumentKey, CAST(count(*) AS BIGINT) AS Lines, CAST(count(DISTINCT Shard) AS INT) AS Shards,
  CAST(count(DISTINCT (CustomerKey, DocumentDate, DueDate, ClearingDate, InvoicedAmount)) AS INT) AS Variants,
  CAST(sum(InvoicedAmount) AS DOUBLE) AS TotalAmount
FROM invoices GROUP BY DocumentKey HAVING count(*) >= 2"""

CONSOLIDATE_RECEIVABLES_SQL = "WITH " + RECEIVABLES_CTE + f"""
SELECT {_RECEIVABLE_SELECT} FROM rec"""

RECEIVABLE_LABELS_SQL = "WITH " + RECEIVABLES_CTE + f"""
SELECT {_RECEIVABLE_SELECT}, {_LABEL_SELECT} FROM labelled"""


def _history_cte(months: int, point_in_time: bool) -> str:
    if point_in_time:
        late = "greatest(date_diff('day', p.DueDate, least(p.ClearingDate, t.W)), 0)"
    else:
        late = "p.DaysLate"
    cols = ("t.CustomerKey, t.DueDate AS t_due, t.W, p.DaysToEndMonth AS p_eom, "
            "p.PaymentCategory AS p_cat, p.InvoiceCount AS cnt, p.InvoiceAmount AS amt, "
            f"{late} AS late")
    cat = ("CASE WHEN late <= 0 THEN 0 WHEN greatest(late - p_eom, 0) <= 0 THEN 1 ELSE 2 END"
           if point_in_time else "p_cat")
    return RECEIVABLES_CTE + f""",
t AS (
  SELECT CustomerKey, DueDate, DueDate - CAST(isodow(DueDate) - 1 AS INTEGER) AS W,
         CAST((DueDate - CAST(isodow(DueDate) - 1 AS INTEGER)) - INTERVAL {int(months)} MONTH AS DATE) AS S
  FROM labelled
),
pairs AS (
  SELECT 'H' AS st, {cols}
  FROM t JOIN labelled p ON p.CustomerKey = t.CustomerKey AND p.DueDate >= t.S AND p.DueDate < t.W
  UNION ALL
  SELECT 'O' AS st, {cols}
  FROM t JOIN labelled p ON p.CustomerKey = t.CustomerKey AND p.DocumentDate >= t.S
       AND p.DocumentDate < t.W AND p.ClearingDate > t.W AND p.DueDate <> t.DueDate
),
pc AS (SELECT *, {cat} AS cat FROM pairs),
pw AS (
  SELECT *, count(*) OVER g AS n, sum(late) OVER g AS s
  FROM pc WINDOW g AS (PARTITION BY st, CustomerKey, t_due, cat)
),
agg AS (
  SELECT st, CustomerKey, t_due,
    sum(cnt) AS c0,
    coalesce(sum(cnt) FILTER (WHERE cat = 1), 0) AS c1,
    coalesce(sum(cnt) FILTER (WHERE cat = 2), 0) AS c2,
    sum(amt) AS a0,
    coalesce(sum(amt) FILTER (WHERE cat = 1), 0) AS a1,
    coalesce(sum(amt) FILTER (WHERE cat = 2), 0) AS a2,
    coalesce(median(late) FILTER (WHERE cat = 1), 0) AS med1,
    coalesce(median(late) FILTER (WHERE cat = 2), 0) AS med2,
    coalesce(CAST(sum(abs(n * late - s)) FILTER (WHERE cat = 1) AS DOUBLE)
             / max(n * n) FILTER (WHERE cat = 1), 0) AS mad1,
    coalesce(CAST(sum(abs(n * late - s)) FILTER (WHERE cat = 2) AS DOUBLE)
             / max(n * n) FILTER (WHERE cat = 2), 0) AS mad2
  FROM pw GROUP BY st, CustomerKey, t_due
),
hist AS (
  SELECT l.*, h.c0 AS hc0, h.c1 AS hc1, h.c2 AS hc2, h.a0 AS ha0, h.a1 AS ha1, h.a2 AS ha2,
         h.med1 AS hmed1, h.med2 AS hmed2, h.mad1 AS hmad1, h.mad2 AS hmad2,
         o.c0 AS oc0, o.c1 AS oc1, o.c2 AS oc2, o.a0 AS oa0, o.a1 AS oa1, o.a2 AS oa2,
         o.med1 AS omed1, o.med2 AS omed2, o.mad1 AS omad1, o.mad2 AS omad2
  FROM labelled l
  LEFT JOIN agg h ON h.st = 'H' AND h.CustomerKey = l.CustomerKey AND h.t_due = l.DueDate
  LEFT JOIN agg o ON o.st = 'O' AND o.CustomerKey = l.CustomerKey AND o.t_due = l.DueDate
)"""


def _ratio(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0)"


def _set_select(p: str, names: tuple[str, ...]) -> str:
    c0, c1, c2 = (f"coalesce({p}c{i}, 0)" for i in range(3))
    a0, a1, a2 = (f"coalesce({p}a{i}, 0)" for i in range(3))
    parts = [
        f"CAST({c0} AS BIGINT) AS {names[0]}", f"CAST({c1} AS BIGINT) AS {names[1]}",
        f"CAST({c2} AS BIGINT) AS {names[2]}", f"{_ratio(c1, c0)} AS {names[3]}",
        f"{_ratio(c2, c0)} AS {names[4]}", f"CAST({a0} AS DOUBLE) AS {names[5]}",
        f"CAST({a1} AS DOUBLE) AS {names[6]}", f"CAST({a2} AS DOUBLE) AS {names[7]}",
        f"{_ratio(a1, a0)} AS {names[8]}", f"{_ratio(a2, a0)} AS {names[9]}",
    ]
    return ",\n  ".join(parts)


def _stats_select(p: str, names: tuple[str, ...]) -> str:
    return ",\n  ".join([
        f"CAST(coalesce({p}mad1, 0) AS DOUBLE) AS {names[0]}",
        f"CAST(coalesce({p}med1, 0) AS DOUBLE) AS {names[1]}",
        f"CAST(coalesce({p}mad2, 0) AS DOUBLE) AS {names[2]}",
        f"CAST(coalesce({p}med2, 0) AS DOUBLE) AS {names[3]}",
    ])


_HISTORY_SELECT = ",\n  ".join([
    _stats_select("h", ("MAD_DaysLate", "MED_DaysLate", "MAD_DaysLateAM", "MED_DaysLateAM")),
    _stats_select("o", ("MAD_OSDaysLate", "MED_OSDaysLate", "MAD_OSDaysLateAM", "MED_OSDaysLateAM")),
    _set_select("h", ("PaidCount", "PaidLateCount", "PaidLateAMCount", "R_PaidLateCount",
                      "R_PaidLateAMCount", "PaidAmount", "PaidLateAmount", "PaidLateAMAmount",
                      "R_PaidLateAmount", "R_PaidLateAMAmount")),
    _set_select("o", ("OSCount", "OSLateCount", "OSLateAMCount", "R_OSLateCount", "R_OSLateAMCount",
                      "OSAmount", "OSLateAmount", "OSLateAMAmount", "R_OSLateAmount",
                      "R_OSLateAMAmount")),
])

RECEIVABLE_HISTORY_FEATURES_SQL = "WITH " + _history_cte(120, False) + f"""
SELECT {_RECEIVABLE_SELECT},
  {_HISTORY_SELECT}
FROM hist"""

BUILD_MODEL_TABLE_SQL = "WITH " + _history_cte(120, False) + f"""
SELECT {_RECEIVABLE_SELECT},
  {_HISTORY_SELECT},
  {_LABEL_SELECT}
FROM hist"""

POINT_IN_TIME_HISTORY_FEATURES_SQL = "WITH " + _history_cte(120, True) + f"""
SELECT CAST(CustomerKey AS BIGINT) AS CustomerKey, DueDate,
  {_HISTORY_SELECT}
FROM hist"""

SHORT_LOOKBACK_HISTORY_FEATURES_SQL = "WITH " + _history_cte(1, False) + f"""
SELECT CAST(CustomerKey AS BIGINT) AS CustomerKey, DueDate,
  {_HISTORY_SELECT}
FROM hist"""

WEEKLY_OPEN_ITEMS_SQL = "WITH " + CLEANED_LINES_CTE + """,
spans AS (
  SELECT CustomerKey, DueDate, InvoicedAmount,
         unnest(generate_series(CAST(DocumentDate + CAST(8 - isodow(DocumentDate) AS INTEGER) AS TIMESTAMP),
                                CAST(ClearingDate - 1 AS TIMESTAMP), INTERVAL 7 DAY)) AS M
  FROM invoices
  WHERE DocumentDate + CAST(8 - isodow(DocumentDate) AS INTEGER) <= ClearingDate - 1
)
SELECT CAST(CustomerKey AS BIGINT) AS CustomerKey, CAST(M AS DATE) AS WeekStart,
  CAST(count(*) AS BIGINT) AS OpenInvoiceCount, CAST(sum(InvoicedAmount) AS DOUBLE) AS OpenAmount,
  CAST(count(*) FILTER (WHERE DueDate < CAST(M AS DATE)) AS BIGINT) AS OverdueInvoiceCount,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE DueDate < CAST(M AS DATE)), 0) AS DOUBLE) AS OverdueAmount
FROM spans GROUP BY CustomerKey, M"""

EXPOSURE_AGING_SQL = "WITH " + CLEANED_LINES_CTE + """,
spans AS (
  SELECT CustomerKey, InvoicedAmount, CAST(M AS DATE) AS WeekStart,
         date_diff('day', DueDate, CAST(M AS DATE)) AS overdue
  FROM (SELECT *, unnest(generate_series(
                    CAST(DocumentDate + CAST(8 - isodow(DocumentDate) AS INTEGER) AS TIMESTAMP),
                    CAST(ClearingDate - 1 AS TIMESTAMP), INTERVAL 7 DAY)) AS M
        FROM invoices
        WHERE DocumentDate + CAST(8 - isodow(DocumentDate) AS INTEGER) <= ClearingDate - 1)
)
SELECT CAST(CustomerKey AS BIGINT) AS CustomerKey, WeekStart,
  CAST(count(*) AS BIGINT) AS OpenInvoiceCount, CAST(sum(InvoicedAmount) AS DOUBLE) AS OpenAmount,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE overdue <= 0), 0) AS DOUBLE) AS Amount_current,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE overdue BETWEEN 1 AND 30), 0) AS DOUBLE) AS Amount_1_30,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE overdue BETWEEN 31 AND 60), 0) AS DOUBLE) AS Amount_31_60,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE overdue BETWEEN 61 AND 90), 0) AS DOUBLE) AS Amount_61_90,
  CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE overdue >= 91), 0) AS DOUBLE) AS Amount_90plus
FROM spans GROUP BY CustomerKey, WeekStart"""

MONTHLY_PAYMENT_CATEGORY_SUMMARY_SQL = "WITH " + RECEIVABLES_CTE + """
SELECT CAST(date_trunc('month', DueDate) AS DATE) AS DueMonth, CAST(PaymentCategory AS INT) AS PaymentCategory,
  CAST(count(*) AS BIGINT) AS Receivables, CAST(sum(InvoiceCount) AS BIGINT) AS Invoices,
  CAST(sum(InvoiceAmount) AS DOUBLE) AS Amount,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY date_trunc('month', DueDate)) AS Share
FROM labelled GROUP BY date_trunc('month', DueDate), PaymentCategory"""

SEGMENT_PAYMENT_SUMMARY_SQL = "WITH " + RECEIVABLES_CTE + """
SELECT a.Segment, a.Country, a.PartnerCustomer,
  CAST(count(*) AS BIGINT) AS Receivables, CAST(sum(l.InvoiceAmount) AS DOUBLE) AS Amount,
  CAST(count(*) FILTER (WHERE l.PaymentCategory = 1) AS DOUBLE) / count(*) AS LateShare,
  CAST(count(*) FILTER (WHERE l.PaymentCategory = 2) AS DOUBLE) / count(*) AS LateAMShare
FROM labelled l LEFT JOIN customer_accounts a ON a.CustomerKey = l.CustomerKey
GROUP BY a.Segment, a.Country, a.PartnerCustomer"""

CUSTOMER_PAYMENT_PROFILE_SQL = "WITH " + RECEIVABLES_CTE + """,
prof AS (
  SELECT CustomerKey, count(*) AS Receivables, sum(InvoiceCount) AS Invoices,
    sum(InvoiceAmount) AS Amount,
    count(*) FILTER (WHERE PaymentCategory = 0) AS OnTime,
    count(*) FILTER (WHERE PaymentCategory = 1) AS Late,
    count(*) FILTER (WHERE PaymentCategory = 2) AS LateAM,
    median(DaysLate) FILTER (WHERE DaysLate > 0) AS MedianDaysLate,
    min(DueDate) AS FirstDue, max(DueDate) AS LastDue
  FROM labelled GROUP BY CustomerKey
)
SELECT CAST(p.CustomerKey AS BIGINT) AS CustomerKey, CAST(Receivables AS BIGINT) AS Receivables,
  CAST(Invoices AS BIGINT) AS Invoices, CAST(Amount AS DOUBLE) AS Amount,
  CAST(OnTime AS BIGINT) AS OnTime, CAST(Late AS BIGINT) AS Late, CAST(LateAM AS BIGINT) AS LateAM,
  CAST(Late + LateAM AS DOUBLE) / Receivables AS LateShare,
  CAST(MedianDaysLate AS DOUBLE) AS MedianDaysLate, FirstDue, LastDue, a.Segment, a.PartnerCustomer
FROM prof p LEFT JOIN customer_accounts a ON a.CustomerKey = p.CustomerKey"""

DUNNING_EFFECT_SQL = "WITH " + _cleaned_lines_cte(
    f"SELECT 'ledger_c' AS Shard, {_RAW_SELECT}, DunningLevel FROM ledger_c", ", DunningLevel") + """,
lines AS (
  SELECT DunningLevel, InvoicedAmount,
         greatest(date_diff('day', DueDate, ClearingDate), 0) AS days
  FROM invoices
)
SELECT CAST(DunningLevel AS INTEGER) AS DunningLevel, count(*) AS Lines,
       count(*) FILTER (WHERE days > 0) AS LateLines,
       CAST(count(*) FILTER (WHERE days > 0) AS DOUBLE) / count(*) AS LateShare,
       avg(days) AS MeanDaysLate,
       quantile_cont(days, 0.5) FILTER (WHERE days > 0) AS MedianDaysLateOfLate,
       CAST(sum(InvoicedAmount) AS DOUBLE) AS Amount,
       CAST(coalesce(sum(InvoicedAmount) FILTER (WHERE days > 0), 0) AS DOUBLE) AS LateAmount,
       coalesce(CAST(sum(InvoicedAmount) FILTER (WHERE days > 0) AS DOUBLE)
                / nullif(CAST(sum(InvoicedAmount) AS DOUBLE), 0), 0) AS LateAmountShare
FROM lines GROUP BY DunningLevel
"""


_FIRST_DELIVERY = ", ".join(
    f"first_{x} AS (SELECT * FROM ledger_{x} WHERE PostingDate < '2021-06-01')" for x in "abc")
_DATES = ("DocumentDate", "ClearingDate")
_CHANGED = " OR ".join(
    f"a.{c} IS DISTINCT FROM b.{c}" if c in _DATES else f"abs(a.{c} - b.{c}) > 1e-9 * greatest(abs(a.{c}), abs(b.{c}))"
    for c in MODEL_TABLE_COLUMNS if c not in ("CustomerKey", "DueDate"))

REFRESH_MODEL_TABLE_SQL = f"""WITH {_FIRST_DELIVERY},
b AS ({BUILD_MODEL_TABLE_SQL.replace("FROM ledger_", "FROM first_")}),
a AS ({BUILD_MODEL_TABLE_SQL})
SELECT a.CustomerKey, a.DueDate, CASE WHEN b.DueDate IS NULL THEN 'added' ELSE 'changed' END AS Change,
  a.InvoiceCount, a.InvoiceAmount, CAST(a.InvoiceCount - coalesce(b.InvoiceCount, 0) AS BIGINT) AS NewInvoices
FROM a LEFT JOIN b ON a.CustomerKey = b.CustomerKey AND a.DueDate = b.DueDate
WHERE b.DueDate IS NULL OR {_CHANGED}"""
