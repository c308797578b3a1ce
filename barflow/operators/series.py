"""Positions within a series, latest-n selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_series(df: DataFrame, keys: list[str], order: str = "trade_date", rn: str = "rn", n: str = "n") -> DataFrame:
    """Number each series from 0 in ``order`` and attach its length."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumns(
        {rn: (F.row_number().over(w) - 1).cast("bigint"), n: F.count(F.lit(1)).over(Window.partitionBy(*keys))}
    )


def latest_n(df: DataFrame, keys: list[str], order: str, n: int, name: str = "recency") -> DataFrame:
    """The n rows of each key with the greatest ``order``, numbered from 1 (newest).

    The rank filter sits right on the window, so Spark plans a per-partition
    group limit and sorts only what each key can keep.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
