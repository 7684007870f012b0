"""Median and mean absolute deviation of days late, for arrays of late receivables.

A receivable takes part in many later ones' histories, so its array elements are
by far the most numerous values of the history job. Each is packed into one
integer, and whole batches of arrays are reduced at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of the days from due date to month end, and of the days late.
_MONTH_BITS, _LATE_BITS = 5, 24


def packed_member(due: Column, days_late: Column, to_month_end: Column) -> Column:
    """A late receivable as one bigint: its due day, days late and days to month end."""
    return (due.cast("bigint") * (1 << _LATE_BITS) + days_late) * (1 << _MONTH_BITS) + to_month_end


def _spread_and_median(row: np.ndarray, days: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean absolute deviation and median of the ``days`` of each row, 0 for rows without any.

    ``row`` ascends. Sums stay integers until one last division.
    """
    mad, med = np.zeros(rows), np.zeros(rows)
    if not len(row):
        return mad, med
    days = np.sort((row << _LATE_BITS) + days) & ((1 << _LATE_BITS) - 1)
    count = np.bincount(row, minlength=rows)
    some = np.flatnonzero(count)
    n = count[some]
    first = np.cumsum(n) - n
    away = np.abs(np.repeat(n, n) * days - np.repeat(np.add.reduceat(days, first), n))
    mad[some] = np.add.reduceat(away, first) / (n * n).astype(np.float64)
    med[some] = (days[first + (n - 1) // 2] + days[first + n // 2]) / 2.0
    return mad, med


def _reduced(members: pa.Array, start: pa.Array, known_week: pa.Array) -> pa.Array:
    row = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
    packed = members.flatten().to_numpy(zero_copy_only=False)
    due = packed >> (_LATE_BITS + _MONTH_BITS)
    late = (packed >> _MONTH_BITS) & ((1 << _LATE_BITS) - 1)
    to_month_end = packed & ((1 << _MONTH_BITS) - 1)
    if known_week.null_count == 0:
        week = known_week.to_numpy(zero_copy_only=False)[row]
        late = np.where(due + late > week, np.maximum(week - due, 0), late)
    kept = (due >= start.to_numpy(zero_copy_only=False)[row]) & (late > 0)
    beyond = late > to_month_end
    found = []
    for chosen in (kept & ~beyond, kept & beyond):
        found += _spread_and_median(row[chosen], late[chosen], len(members))
    return pa.StructArray.from_arrays([pa.array(f) for f in found], ["mad1", "med1", "mad2", "med2"])


def late_statistics(members: Column, start: Column, known_week: Column | None = None) -> Column:
    """Deviation and median of days late, ``mad1`` and ``med1`` for members late within
    their due month, ``mad2`` and ``med2`` for those later still; 0 without members.

    ``members`` is an array of packed ones. Those due before the day ``start`` are left
    out. With ``known_week``, a day, members unpaid then count as late as they were on
    that day, and not at all if not yet late. Days are integers.
    """
    week = F.lit(None).cast("int") if known_week is None else known_week
    return F.arrow_udf(_reduced, "mad1 double, med1 double, mad2 double, med2 double")(members, start, week)
