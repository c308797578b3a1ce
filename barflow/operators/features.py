"""Model feature sets: indicator columns plus a next-day label, incomplete rows dropped.

Each set names its features; a row is kept only when every feature and the
label are present, so warm-up rows at the start of a series and the
unlabelled last bar fall away. All sets come from one pass of
``with_indicators`` (plus the EMA windows for the neural set).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.indicators import with_indicators, with_macd

BASIC_FEATURES = [
    "open",
    "high",
    "low",
    "volume",
    "close_ret_1",
    "volume_change_1",
    "above_sma_close_5",
    "above_sma_close_10",
    "ret_std_5",
    "high_low_ratio",
    "open_close_ratio",
    "close_position",
    "prev_day_up",
    "close_mom_3",
    "volume_mom_3",
]

EXTENDED_FEATURES = [
    "open",
    "high",
    "low",
    "volume",
    "close_ret_1",
    "volume_change_1",
    "high_low_ratio",
    "open_close_ratio",
    "close_position",
    "above_sma_close_3",
    "above_sma_close_5",
    "above_sma_close_10",
    "ret_std_5",
    "ret_std_10",
    "close_mom_2",
    "close_mom_3",
    "close_mom_5",
    "volume_mom_2",
    "volume_mom_3",
    "volume_mom_5",
    "prev_day_up",
    "volume_mom_1",
    "rsi",
    "bb_position",
]

INTRADAY_FEATURES = [
    "volume",
    "price_range",
    "intraday_change",
    "intraday_pct",
    "sma_volume_5",
    "above_sma_volume_5",
]

NEURAL_FEATURES = [
    "close_ret_1",
    "range_pct",
    "body_pct",
    "upper_shadow_pct",
    "lower_shadow_pct",
    "close_sma_ratio_5",
    "close_sma_ratio_10",
    "close_sma_ratio_20",
    "sma_slope_5",
    "sma_slope_10",
    "sma_slope_20",
    "volume_sma_ratio_10",
    "volume_change_1",
    "close_std_5",
    "close_std_10",
    "vol_ratio",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "ret_lag_1",
    "ret_lag_2",
    "ret_lag_3",
    "volume_ratio_lag_1",
    "volume_ratio_lag_2",
    "volume_ratio_lag_3",
]

# feature set name -> (features, label source column, helper columns that must be present)
FEATURE_SETS = {
    "basic": (BASIC_FEATURES, "direction", ["sma_close_10"]),
    "extended": (EXTENDED_FEATURES, "direction", []),
    "intraday": (INTRADAY_FEATURES, "up", []),
    "neural": (NEURAL_FEATURES, "up", []),
}


def required_columns(name: str) -> list[str]:
    features, label, helpers = FEATURE_SETS[name]
    return features + [label] + helpers


def complete(name: str) -> Column:
    """True when a row has every column the feature set needs."""
    cond = F.lit(True)
    for c in required_columns(name):
        cond = cond & F.col(c).isNotNull()
    return cond


def with_all_indicators(bars: DataFrame, keys: list[str], need_macd: bool = True) -> DataFrame:
    df = with_indicators(bars, keys)
    return with_macd(df, keys) if need_macd else df


def feature_set(bars: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """The named feature set with its label, rows with a missing value dropped."""
    features, label, _ = FEATURE_SETS[name]
    df = with_all_indicators(bars, keys, need_macd=(name == "neural"))
    return df.filter(complete(name)).select(*keys, "trade_date", *features, F.col(label).alias("label"))


def incomplete_rows(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Per feature set and series: bars, rows kept, rows dropped as incomplete."""
    df = with_all_indicators(bars, keys)
    per_series = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"), *[F.count_if(complete(n)).alias(f"kept_{n}") for n in FEATURE_SETS]
    )
    stack = ", ".join(f"'{n}', kept_{n}" for n in FEATURE_SETS)
    long = per_series.selectExpr(*keys, "bars", f"stack({len(FEATURE_SETS)}, {stack}) as (feature_set, kept)")
    return long.select(
        "feature_set",
        *keys,
        "bars",
        "kept",
        (F.col("bars") - F.col("kept")).alias("dropped"),
        (F.lit(100.0) * (F.col("bars") - F.col("kept")) / F.col("bars")).alias("dropped_pct"),
    )


def missing_by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing count per column and the rows a complete-case filter would drop."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    any_missing = F.lit(False)
    for c in columns:
        any_missing = any_missing | F.col(c).isNull()
    wide = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("rows_lost"), *aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr("rows", "rows_lost", f"stack({len(columns)}, {stack}) as (column_name, missing_count)")
