"""Quote lines from venues that write dates month first or day first without saying which.

A single date such as 03/04/2020 doesn't tell. Over all lines of a venue, the
wrong reading meets impossible months, so the order under which more lines are
real dates is the venue's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.sources.quotes import clean_quotes

MONTH_FIRST, DAY_FIRST = "month_first", "day_first"


def slash_date(c: str = "quote_date") -> Column:
    """The trimmed text if it has the form 01/31/2020, else null."""
    text = F.trim(F.col(c))
    return F.when(text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), text)


def date_orders(lines: DataFrame) -> DataFrame:
    """Per venue: lines with a slash date, how many are real dates read either way, and the order that reads more.

    Repeated lines count each time. ``date_order`` is null where both readings
    fit equally many lines, as for a venue without slash dates.
    """
    day = slash_date()
    counts = lines.groupBy("venue").agg(
        F.count(day).alias("slash_dates"),
        F.count(F.try_to_date(day, "MM/dd/yyyy")).alias(MONTH_FIRST),
        F.count(F.try_to_date(day, "dd/MM/yyyy")).alias(DAY_FIRST),
    )
    month, other = F.col(MONTH_FIRST), F.col(DAY_FIRST)
    return counts.withColumn("date_order", F.when(month > other, MONTH_FIRST).when(other > month, DAY_FIRST))


def with_date_order(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows with their venue's ``date_order``; a null venue counts as one."""
    # No broadcast hint: there are few venues, and Spark broadcasts them once it has seen their size.
    known = orders.select(F.col("venue").alias("_venue"), "date_order")
    return rows.join(known, F.col("venue").eqNullSafe(F.col("_venue")), "left").drop("_venue")


def month_first_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines with every slash date written month first, and null where its venue's order is unclear."""
    day = slash_date()
    swapped = F.concat(F.substring(day, 4, 3), F.substring(day, 1, 3), F.substring(day, 7, 4))
    text = (
        F.when(day.isNull() | (F.col("date_order") == MONTH_FIRST), F.col("quote_date"))
        .when(F.col("date_order") == DAY_FIRST, swapped)
    )
    return with_date_order(lines, orders).withColumn("quote_date", text).drop("date_order")


def clean_mixed_quotes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One clean bar per symbol, venue and trading day, and the order of its venue's dates.

    ``orders`` is what ``date_orders`` finds in the same lines. It is read twice,
    so it should be a stored table.
    """
    return with_date_order(clean_quotes(month_first_lines(lines, orders)), orders)
