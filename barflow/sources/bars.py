"""The typed adjusted daily bar export.

Bars arrive as doubles with NaN meaning missing, some rows repeated and some
series stored newest first. Loading turns NaN into null and keeps one bar per
(symbol, trade_date): the latest ``bar_ts``, then the highest close (null
lowest). The choice is a grouped ``max`` over a struct, so exact copies
collapse in each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from barflow.functions.columns import nan_to_null, utc_date

DAILY_BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("bar_ts", TimestampType()),
        StructField("adj_close", DoubleType()),
        StructField("close", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("open", DoubleType()),
        StructField("volume", LongType()),
    ]
)

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_BAR_SCHEMA).parquet(path)


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date), NaN prices as null."""
    typed = raw.select(
        "symbol",
        "bar_ts",
        utc_date("bar_ts").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "volume",
    )
    pick = F.struct(
        F.col("bar_ts").alias("bar_ts"),
        F.col("close").isNotNull().alias("has_close"),
        F.col("close").alias("close"),
        F.col("open").alias("open"),
        F.col("high").alias("high"),
        F.col("low").alias("low"),
        F.col("adj_close").alias("adj_close"),
        F.col("volume").alias("volume"),
    )
    return typed.groupBy("symbol", "trade_date").agg(F.max(pick).alias("b")).select(
        "symbol",
        "trade_date",
        *[F.col(f"b.{c}").alias(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]],
    )


def load_bars(spark: SparkSession, path: str) -> DataFrame:
    return clean_daily_bars(read_daily_bars(spark, path))


def bar_load_report(raw: DataFrame) -> DataFrame:
    """Rows read, exact repeats and NaN counts per price column, in one row."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    repeats = copies.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        *[F.sum(F.when(F.isnan(c), F.col("copies")).otherwise(0)).alias(f"nan_{c}") for c in PRICE_COLUMNS],
    )
    return repeats
