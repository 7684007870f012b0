"""Exact statistics and safe ratios as column expressions.

The array statistics bind intermediate values (the sum, the sorted array) as
lambda variables, so each is computed once per row and never inside the
per-element loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; a zero or missing denominator gives 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def array_median(values: Column) -> Column:
    """Median of an integer array: the middle element, or the mean of the two
    middle elements; 0 for an empty array."""
    def pick(sorted_values: Column) -> Column:
        n = F.size(sorted_values)
        lo = F.get(sorted_values, F.floor((n - 1) / 2).cast("int"))
        hi = F.get(sorted_values, F.ceil((n - 1) / 2).cast("int"))
        return F.when(n <= 0, F.lit(0.0)).otherwise((lo + hi).cast("double") / F.lit(2.0))
    # A one-element wrapper lets the sorted array be bound once as a lambda variable.
    return F.get(F.transform(F.array(F.sort_array(values)), pick), 0)


def array_mean_abs_dev(values: Column) -> Column:
    """Mean absolute deviation about the mean of an integer array; 0 when empty.

    Computed as ``sum(|n*x - sum(x)|) / n^2`` in integers with one division at
    the end, so the result does not depend on the order of the elements.
    """
    def spread(vals: Column) -> Column:
        n = F.size(vals).cast("bigint")

        def finish(total: Column) -> Column:
            dev = F.aggregate(vals, F.lit(0).cast("bigint"),
                              lambda acc, x: acc + F.abs(n * x - total))
            return F.when(n <= 0, F.lit(0.0)).otherwise(dev.cast("double") / (n * n).cast("double"))

        return F.aggregate(vals, F.lit(0).cast("bigint"), lambda acc, x: acc + x, finish)
    return F.get(F.transform(F.array(values), spread), 0)
