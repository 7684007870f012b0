"""Customer payment history of each receivable.

For receivable ``t`` of customer ``c`` let ``W`` be the Monday on or before its
due date and ``S`` the day ``lookback_months`` calendar months before ``W``.
Two sets of the customer's receivables ``p`` describe ``t``:

* **H**, paid history: ``S <= p.DueDate < W``;
* **O**, open items: ``S <= p.DocumentDate < W``, ``p.ClearingDate > W`` and
  ``p.DueDate <> t.DueDate``.

Over each set the job sums invoice counts and amounts over all members, over
late members (category 1) and over late-after-month-end members (category 2),
takes their ratios, and the exact median and mean absolute deviation of
``DaysLate`` per late category: 14 columns per set, 28 in all. Empty sets and
zero denominators give 0.

How it runs on Spark:

* Receivables are hash-partitioned by customer once; every window below and
  the step that merges their results reuse that partitioning, so paid history
  costs one shuffle of the receivables.
* H sums are differences of running sums per customer: everything due before
  ``W`` (``p.DueDate < t.W`` holds exactly when ``p.W < t.W``, a window frame
  ending one day before ``W``) minus everything due before ``S`` (query rows
  merged into the customer's ordered rows). Both are linear in the rows. The
  query rows' sums return to their receivables through a window over
  ``(CustomerKey, DueDate)`` on the union of both row kinds, which the
  customer partitioning already satisfies, instead of a join that would
  shuffle both sides again.
* H medians and deviations need the late members themselves: a trailing
  window ordered by ``W`` collects the late receivables, each packed into one
  integer, over a frame starting ``31 * months + 7`` days earlier, which covers
  ``S`` in every case; they are then filtered to ``p.DueDate >= S`` exactly.
  Consolidation leaves at most one receivable per customer and day, so a
  frame holds at most one member per day of the lookback however large the
  ledger grows.
* O explodes every receivable to the Mondays strictly between its issue and
  clearing dates and equi-joins them to receivables on
  ``(CustomerKey, W)``; the work grows with the open weeks, not with the
  square of a customer's rows.

With ``point_in_time`` a member's lateness is derived from
``least(p.ClearingDate, t.W)``: only what was known on ``W`` is used. Set
membership is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duesight.functions.calendar import lookback_start, week_monday
from duesight.functions.late_days import late_statistics, packed_member
from duesight.functions.stats import array_mean_abs_dev, array_median, safe_ratio
from duesight.operators.receivables import MONEY_SUM, RECEIVABLE_KEY

DEFAULT_LOOKBACK_MONTHS = 120

PAID_COLUMNS = ("PaidCount", "PaidLateCount", "PaidLateAMCount", "R_PaidLateCount",
                "R_PaidLateAMCount", "PaidAmount", "PaidLateAmount", "PaidLateAMAmount",
                "R_PaidLateAmount", "R_PaidLateAMAmount")
OPEN_COLUMNS = ("OSCount", "OSLateCount", "OSLateAMCount", "R_OSLateCount", "R_OSLateAMCount",
                "OSAmount", "OSLateAmount", "OSLateAMAmount", "R_OSLateAmount", "R_OSLateAMAmount")
PAID_STATS = ("MAD_DaysLate", "MED_DaysLate", "MAD_DaysLateAM", "MED_DaysLateAM")
OPEN_STATS = ("MAD_OSDaysLate", "MED_OSDaysLate", "MAD_OSDaysLateAM", "MED_OSDaysLateAM")

HISTORY_COLUMNS = PAID_STATS + OPEN_STATS + PAID_COLUMNS + OPEN_COLUMNS


def _observed_week(latest_week: Column | None) -> Column:
    """The Monday of the due week, or ``latest_week`` if that is earlier."""
    monday = week_monday(F.col("DueDate"))
    return monday if latest_week is None else F.least(monday, latest_week)


def _category(late: Column, to_month_end: Column) -> Column:
    late_am = F.greatest(late - to_month_end, F.lit(0))
    return F.when(late <= 0, F.lit(0)).when(late_am <= 0, F.lit(1)).otherwise(F.lit(2))


def _set_columns(c_all, c_late, c_am, a_all, a_late, a_am, names) -> list[Column]:
    """The ten count, amount and ratio columns of one set, named in ``names``."""
    return [
        c_all.cast("bigint").alias(names[0]),
        c_late.cast("bigint").alias(names[1]),
        c_am.cast("bigint").alias(names[2]),
        safe_ratio(c_late, c_all).alias(names[3]),
        safe_ratio(c_am, c_all).alias(names[4]),
        a_all.cast(MONEY_SUM).alias(names[5]),
        a_late.cast(MONEY_SUM).alias(names[6]),
        a_am.cast(MONEY_SUM).alias(names[7]),
        safe_ratio(a_late, a_all).alias(names[8]),
        safe_ratio(a_am, a_all).alias(names[9]),
    ]


def _stat_columns(late_values: Column, late_am_values: Column, names) -> list[Column]:
    return [
        array_mean_abs_dev(late_values).alias(names[0]),
        array_median(late_values).alias(names[1]),
        array_mean_abs_dev(late_am_values).alias(names[2]),
        array_median(late_am_values).alias(names[3]),
    ]


def _running_totals(base: DataFrame, order: Column, frame_end: int | None) -> dict:
    """Window sums of counts and amounts per category, in the customer's order."""
    w = Window.partitionBy("CustomerKey").orderBy(order)
    w = w.rangeBetween(Window.unboundedPreceding, frame_end) if frame_end is not None \
        else w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cat, cnt = F.col("PaymentCategory"), F.col("InvoiceCount")
    amt = F.col("InvoiceAmount").cast(MONEY_SUM)
    zc, za = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY_SUM)
    return {
        "c0": F.sum(cnt).over(w), "c1": F.sum(F.when(cat == 1, cnt).otherwise(zc)).over(w),
        "c2": F.sum(F.when(cat == 2, cnt).otherwise(zc)).over(w),
        "a0": F.sum(amt).over(w), "a1": F.sum(F.when(cat == 1, amt).otherwise(za)).over(w),
        "a2": F.sum(F.when(cat == 2, amt).otherwise(za)).over(w),
    }


def _totals_before_start(base: DataFrame) -> DataFrame:
    """Per receivable, the sums over the customer's receivables due before ``S``.

    Each receivable adds a query row at ``S`` to its customer's receivables; a
    running sum ordered by day, with query rows before receivables of the same
    day, gives every query row the sums strictly before ``S``. This is exact for
    any lookback and linear in the rows, and it is zero whenever the lookback
    reaches back past the customer's first receivable.
    """
    zc, za = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY_SUM)
    data = base.select("CustomerKey", F.unix_date("DueDate").alias("_d"), F.lit(1).alias("_k"),
                       F.lit(None).cast("date").alias("t_due"), "PaymentCategory", "InvoiceCount",
                       F.col("InvoiceAmount").cast(MONEY_SUM).alias("InvoiceAmount"))
    queries = base.select("CustomerKey", F.col("_s").alias("_d"), F.lit(0).alias("_k"),
                          F.col("DueDate").alias("t_due"), F.lit(0).alias("PaymentCategory"),
                          zc.alias("InvoiceCount"), za.alias("InvoiceAmount"))
    both = data.unionByName(queries)
    sums = _running_totals(both, F.struct("_d", "_k"), None)
    return (both.select("CustomerKey", "_k", "t_due", *[v.alias(f"s_{k}") for k, v in sums.items()])
            .where(F.col("_k") == 0)
            .withColumnRenamed("t_due", "DueDate"))


def paid_history(labelled: DataFrame, lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                 point_in_time: bool = False, latest_week: Column | None = None) -> DataFrame:
    """Add the 14 columns over H to each labelled receivable.

    Counts and amounts are differences of running sums: everything due before
    ``W`` minus everything due before ``S``. The medians and deviations need the
    late members themselves; they are collected over a trailing window holding
    only late receivables, each packed into one integer.
    """
    monday = _observed_week(latest_week)
    base = (labelled
            .withColumn("_w", F.unix_date(monday))
            .withColumn("_s", F.unix_date(lookback_start(monday, lookback_months)))
            .repartition("CustomerKey"))
    upto_w = _running_totals(base, F.col("_w"), -1)
    late = F.col("PaymentCategory") > 0
    member = packed_member(F.unix_date("DueDate"), F.col("DaysLate"), F.col("DaysToEndMonth"))
    if point_in_time:
        member = F.struct(member.alias("packed"), F.unix_date("DueDate").alias("due"), F.unix_date("ClearingDate").alias("clear"),
                          F.col("DaysToEndMonth").alias("eom"), F.col("PaymentCategory").alias("true_cat"),
                          F.col("InvoiceCount").alias("cnt"), F.col("InvoiceAmount").cast(MONEY_SUM).alias("amt"))
    span = 31 * int(lookback_months) + 7
    frame = (Window.partitionBy("CustomerKey").orderBy(F.col("_w")).rangeBetween(-span, -1))
    df = base.select("*", *[v.alias(f"w_{k}") for k, v in upto_w.items()],
                     F.collect_list(F.when(late, member)).over(frame).alias("_h"))
    # Reduce the member arrays to scalars before merging, so the merge moves
    # and sorts fixed-width rows only.
    members = F.col("_h.packed") if point_in_time else F.col("_h")
    df = df.withColumn("_stats", late_statistics(members, F.col("_s"), F.col("_w") if point_in_time else None))
    scalars = [F.col(f"_stats.{field}").alias(name) for field, name in zip(("mad1", "med1", "mad2", "med2"), PAID_STATS)]
    if point_in_time:
        # Members unpaid at W move from their final category to the one known at W.
        def known(p):
            return F.struct(_category(F.greatest(F.col("_w") - p["due"], F.lit(0)), p["eom"]).alias("cat"), p["true_cat"], p["cnt"], p["amt"])
        unpaid = F.filter(F.col("_h"), lambda p: (p["clear"] > F.col("_w")) & (p["due"] >= F.col("_s")))
        df = df.withColumn("_m", F.transform(unpaid, known))

        def shift(kind, value, category):
            def add(acc, p):
                gain = F.when(p["cat"] == category, p[value]).otherwise(F.lit(0))
                loss = F.when(p["true_cat"] == category, p[value]).otherwise(F.lit(0))
                return (acc + (gain - loss)).cast(kind)
            return F.aggregate(F.col("_m"), F.lit(0).cast(kind), add)
        for c in (1, 2):
            scalars += [shift("bigint", "cnt", c).alias(f"m_c{c}"),
                        shift(MONEY_SUM, "amt", c).alias(f"m_a{c}")]
    df = df.select(*labelled.columns, *[f"w_{k}" for k in upto_w], *scalars)
    # Each receivable meets the query row of its own (CustomerKey, DueDate).
    before = _totals_before_start(base)
    sums = [f"s_{k}" for k in ("c0", "c1", "c2", "a0", "a1", "a2")]
    merged = df.withColumn("_k", F.lit(1)).unionByName(before, allowMissingColumns=True)
    own = Window.partitionBy("CustomerKey", "DueDate")
    df = (merged.select(*[c for c in merged.columns if c not in sums],
                        *[F.max(F.when(F.col("_k") == 0, F.col(c))).over(own).alias(c) for c in sums])
          .where(F.col("_k") == 1))
    tot = {k: F.coalesce(F.col(f"w_{k}"), F.lit(0)) - F.coalesce(F.col(f"s_{k}"), F.lit(0))
           for k in ("c0", "c1", "c2", "a0", "a1", "a2")}
    if point_in_time:
        for c in (1, 2):
            tot[f"c{c}"] = tot[f"c{c}"] + F.col(f"m_c{c}")
            tot[f"a{c}"] = (tot[f"a{c}"] + F.col(f"m_a{c}")).cast(MONEY_SUM)
    out = df.select(
        *labelled.columns,
        *PAID_STATS,
        *_set_columns(tot["c0"], tot["c1"], tot["c2"], tot["a0"], tot["a1"], tot["a2"], PAID_COLUMNS),
    )
    return out


def open_items(labelled: DataFrame, lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
               point_in_time: bool = False, latest_week: Column | None = None) -> DataFrame:
    """The 14 columns over O per ``(CustomerKey, DueDate)`` that has any open item."""
    first_monday = F.next_day(F.col("DocumentDate"), "Mon")
    # No later week looks back to the document, however late the item clears. A
    # month is added because lookbacks end on a month's last day at the latest.
    last_week = F.add_months("DocumentDate", lookback_months + 1)
    last_day_open = F.least(F.date_sub(F.col("ClearingDate"), 1), last_week)
    opened = (labelled
              .where(first_monday <= last_day_open)
              .select(F.col("CustomerKey"),
                      F.col("DueDate").alias("p_due"),
                      F.col("DocumentDate").alias("p_doc"),
                      F.col("DaysToEndMonth").alias("p_eom"),
                      F.col("DaysLate").alias("p_late"),
                      F.col("PaymentCategory").alias("p_cat"),
                      F.col("InvoiceCount").alias("p_cnt"),
                      F.col("InvoiceAmount").cast(MONEY_SUM).alias("p_amt"),
                      F.explode(F.sequence(first_monday, last_day_open,
                                           F.expr("INTERVAL 7 DAYS"))).alias("_w")))
    monday = _observed_week(latest_week)
    targets = labelled.select("CustomerKey", F.col("DueDate").alias("t_due"),
                              monday.alias("_w"),
                              lookback_start(monday, lookback_months).alias("_s"))
    pairs = (targets.join(opened, ["CustomerKey", "_w"])
             .where((F.col("p_doc") >= F.col("_s")) & (F.col("p_due") != F.col("t_due"))))
    if point_in_time:
        late = F.greatest(F.datediff(F.col("_w"), F.col("p_due")), F.lit(0))
        pairs = pairs.withColumn("p_late", late).withColumn("p_cat", _category(late, F.col("p_eom")))
    is1, is2 = F.col("p_cat") == 1, F.col("p_cat") == 2
    zero_c = F.lit(0).cast("bigint")
    zero_a = F.lit(0).cast(MONEY_SUM)
    agg = (pairs.groupBy("CustomerKey", "t_due")
           .agg(F.sum("p_cnt").alias("c0"),
                F.sum(F.when(is1, F.col("p_cnt")).otherwise(zero_c)).alias("c1"),
                F.sum(F.when(is2, F.col("p_cnt")).otherwise(zero_c)).alias("c2"),
                F.sum("p_amt").alias("a0"),
                F.sum(F.when(is1, F.col("p_amt")).otherwise(zero_a)).alias("a1"),
                F.sum(F.when(is2, F.col("p_amt")).otherwise(zero_a)).alias("a2"),
                F.collect_list(F.when(is1, F.col("p_late"))).alias("l1"),
                F.collect_list(F.when(is2, F.col("p_late"))).alias("l2")))
    return agg.select(
        "CustomerKey", F.col("t_due").alias("DueDate"),
        *_stat_columns(F.col("l1"), F.col("l2"), OPEN_STATS),
        *_set_columns(F.col("c0"), F.col("c1"), F.col("c2"), F.col("a0"), F.col("a1"),
                      F.col("a2"), OPEN_COLUMNS),
    )


def add_history(labelled: DataFrame, lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                point_in_time: bool = False, latest_week: Column | None = None) -> DataFrame:
    """Labelled receivables with all 28 history columns; nothing is null.

    With ``latest_week``, a Monday, receivables due later see the state of that week.
    """
    paid = paid_history(labelled, lookback_months, point_in_time, latest_week)
    opened = open_items(labelled, lookback_months, point_in_time, latest_week)
    joined = paid.join(opened, list(RECEIVABLE_KEY), "left")
    fills = []
    for name in OPEN_STATS + OPEN_COLUMNS:
        dtype = opened.schema[name].dataType.simpleString()
        fills.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
    return joined.select(*paid.columns, *fills)
