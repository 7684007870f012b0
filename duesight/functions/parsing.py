"""Lenient parsers for ledger text fields.

Each parser returns null instead of failing, so a caller can both keep the
good rows and quarantine the bad ones from a single scan. All are built-in
column expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by the cleaning rules.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"

MONEY = "decimal(18,2)"


def blank(c: Column) -> Column:
    """True when a raw field is null or the empty string."""
    return c.isNull() | (c == F.lit(""))


def document_number(raw_key: Column, sep: str = "|", field: int = 3) -> Column:
    """The numeric document number held in one field of a composite key.

    ``C1|2020|0000000483|001`` gives 483. A missing or non-numeric field gives
    null.
    """
    part = F.split_part(raw_key, F.lit(sep), F.lit(field))
    return F.when(part.rlike(DIGITS_PATTERN), part.try_cast("bigint"))


def account_number(raw: Column) -> Column:
    """An integer account number from text (or from an already numeric column)."""
    text = raw.cast("string")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def ledger_day(raw: Column) -> Column:
    """A calendar day from ``YYYY-MM-DD``, optionally followed by `` 00:00:00``.

    Impossible days such as ``0000-00-00`` or ``2021-02-30`` give null.
    """
    return F.when(raw.rlike(DAY_PATTERN), F.substring(raw, 1, 10).try_cast("date"))


def ledger_amount(raw: Column, money: str = MONEY) -> Column:
    """A plain decimal number as money; thousands separators give null."""
    return F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast(money))


def reaches(raw: Column, least: float) -> Column:
    """Whether a plain decimal number, before any rounding, is at least ``least``."""
    return F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("decimal(38,10)") >= F.lit(least))
