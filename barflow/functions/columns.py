"""Null-safe column helpers.

Spark 4 runs in ANSI mode, where a division by zero raises. The market
operators want a missing value instead, so every ratio goes through
``safe_div``; comparisons that meet a missing value count as false through
``flag``.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Direction classes of the three-way label, by class code.
DIRECTION_NAMES = ["Down", "Sideways", "Up"]
# Names of the two-way (up or not) label, by class code.
UP_NAMES = ["Down", "Up"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when either side is null or b is zero."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def full_window(agg, x: str | Column, w: WindowSpec, n: int) -> Column:
    """Aggregate over a trailing frame of n rows, null unless all n values exist."""
    frame = trailing(w, n)
    return F.when(F.count(col(x)).over(frame) == n, agg(col(x)).over(frame))


def series_window(keys: list[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def class_name(code: str | Column, classes: str | Column | int = 3) -> Column:
    """Down/Sideways/Up for three classes; Down/Up for two."""
    k = col(classes) if not isinstance(classes, int) else F.lit(classes)
    three = F.array(*[F.lit(n) for n in DIRECTION_NAMES])
    two = F.array(*[F.lit(n) for n in UP_NAMES])
    names = F.when(k == 3, three).otherwise(two)
    return F.try_element_at(names, (col(code) + 1).cast("int"))


def strip_money(c: str | Column) -> Column:
    """Trim a price or volume text, then drop every '$' and ','."""
    return F.translate(F.trim(col(c)), "$,", "")


def _only(s: Column, chars: str) -> Column:
    """True when the text consists of ``chars`` alone (or is empty)."""
    return F.translate(s, chars, "") == F.lit("")


def parse_decimal(c: str | Column) -> Column:
    """Money text such as ' $1,234.50' to a double; null when it is not a plain decimal number.

    Only digits, a sign and a point may remain after cleaning, which rules out
    exponents, NaN and infinities; the cast then rejects misplaced signs or points.
    """
    s = strip_money(c)
    return F.when(_only(s, "0123456789.+-"), s.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Share-count text such as '1,234,567' to a long; null when not a whole number."""
    s = strip_money(c)
    return F.when(_only(s, "0123456789+-"), s.try_cast("bigint"))
