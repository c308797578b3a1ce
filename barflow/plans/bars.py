"""Jobs over the adjusted daily bar export: one series per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import class_name
from barflow.operators.indicators import with_indicators, with_macd
from barflow.operators.series import latest_n
from barflow.session import table_path
from barflow.sources import bars as source
from barflow.sources.bars import load_bars

KEYS = ["symbol"]


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_bars(spark, table_path(data_dir, "daily_bars"))


def bar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and trading day, NaN prices as null."""
    return bars(spark, data_dir)


def bar_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the bar export, exact repeats among them, and missing prices per column."""
    return source.bar_load_report(source.read_daily_bars(spark, table_path(data_dir, "daily_bars")))


def latest_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most recent bars of every symbol, recency 1 for the newest."""
    out = latest_n(bars(spark, data_dir), KEYS, "trade_date", n, "recency")
    return out.select("symbol", "trade_date", "recency", "open", "high", "low", "close", "volume")


def forward_labels(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Next bar's close, forward return, three-way direction and up flag per bar."""
    df = with_indicators(bars(spark, data_dir), KEYS, threshold=threshold)
    return df.select(
        "symbol",
        "trade_date",
        "close",
        "next_close",
        "fwd_ret",
        "direction",
        class_name("direction", 3).alias("direction_name"),
        "up",
    )


def direction_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each symbol's next day is Down, Sideways or Up, and the share of each."""
    labelled = forward_labels(spark, data_dir).filter(F.col("direction").isNotNull())
    counts = labelled.groupBy("symbol", "direction").agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy("symbol"))
    return counts.select(
        "symbol",
        "direction",
        class_name("direction", 3).alias("direction_name"),
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "close_ret_1",
        "volume_change_1",
        "prev_volume",
        "close_mom_2",
        "close_mom_3",
        "close_mom_5",
        "volume_mom_1",
        "volume_mom_2",
        "volume_mom_3",
        "volume_mom_5",
        "ret_lag_1",
        "ret_lag_2",
        "ret_lag_3",
        "volume_ratio_lag_1",
        "volume_ratio_lag_2",
        "volume_ratio_lag_3",
        "prev_day_up",
    ]
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", *cols)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = (
        [f"sma_close_{n}" for n in [3, 5, 10, 20]]
        + ["sma_volume_5", "sma_volume_10"]
        + [f"above_sma_close_{n}" for n in [3, 5, 10, 20]]
        + ["above_sma_volume_5"]
        + [f"close_sma_ratio_{n}" for n in [5, 10, 20]]
        + ["volume_sma_ratio_10"]
        + [f"sma_slope_{n}" for n in [5, 10, 20]]
    )
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", *cols)


def volatility_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["ret_std_5", "ret_std_10", "close_std_5", "close_std_10", "vol_ratio"]
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", *cols)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", "rsi")


def bollinger_20(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["bb_middle", "bb_upper", "bb_lower", "bb_position"]
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", *cols)


def trend_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_indicators(bars(spark, data_dir), KEYS).select("symbol", "trade_date", "trend")


def bar_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from barflow.operators.indicators import with_bar_shape

    cols = [
        "high_low_ratio",
        "open_close_ratio",
        "close_position",
        "price_range",
        "intraday_change",
        "intraday_pct",
        "range_pct",
        "body_pct",
        "upper_shadow_pct",
        "lower_shadow_pct",
    ]
    return with_bar_shape(bars(spark, data_dir)).select("symbol", "trade_date", *cols)


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    with_close = bars(spark, data_dir).filter(F.col("close").isNotNull())
    cols = ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist"]
    return with_macd(with_close, KEYS).select("symbol", "trade_date", *cols)


# Bar load in DuckDB: UTC date, NaN as null, latest bar_ts then highest close per day.
# NaN is recognised through its text form, which DuckDB evaluates reliably.
BAR_LOAD_SQL = """
WITH typed AS (
  SELECT symbol, bar_ts, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS trade_date,
    CASE WHEN lower(open::VARCHAR) = 'nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(high::VARCHAR) = 'nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(low::VARCHAR) = 'nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(close::VARCHAR) = 'nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(adj_close::VARCHAR) = 'nan' THEN NULL ELSE adj_close END AS adj_close,
    volume
  FROM daily_bars)
SELECT symbol, trade_date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY bar_ts DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS pick
  FROM typed
) WHERE pick = 1
"""

LATEST_BARS_SQL = f"""
SELECT symbol, trade_date, recency, open, high, low, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS INTEGER) AS recency
  FROM ({BAR_LOAD_SQL})) WHERE recency <= 5
"""

FORWARD_LABELS_SQL = f"""
WITH b AS (
  SELECT symbol, trade_date, close, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close
  FROM ({BAR_LOAD_SQL})),
r AS (SELECT *, (next_close - close) / nullif(close, 0) AS fwd_ret FROM b)
SELECT symbol, trade_date, close, next_close, fwd_ret,
  CAST(CASE WHEN fwd_ret > 0.01 THEN 2 WHEN fwd_ret < -0.01 THEN 0 WHEN fwd_ret IS NOT NULL THEN 1 END AS INTEGER) AS direction,
  CASE WHEN fwd_ret > 0.01 THEN 'Up' WHEN fwd_ret < -0.01 THEN 'Down' WHEN fwd_ret IS NOT NULL THEN 'Sideways' END
    AS direction_name,
  CAST(CASE WHEN next_close IS NOT NULL AND close IS NOT NULL THEN (next_close > close)::INT END AS INTEGER) AS up
FROM r
"""

DIRECTION_CLASS_SHARES_SQL = f"""
SELECT symbol, direction, any_value(direction_name) AS direction_name, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM ({FORWARD_LABELS_SQL}) WHERE direction IS NOT NULL GROUP BY symbol, direction
"""


def _indicator_columns(cols: list[str]) -> str:
    from barflow.plans.indicator_sql import indicator_sql

    return f"SELECT symbol, trade_date, {', '.join(cols)} FROM ({indicator_sql(BAR_LOAD_SQL, KEYS)})"


DAILY_RETURNS_SQL = _indicator_columns(
    ["close_ret_1", "volume_change_1", "prev_volume", "close_mom_2", "close_mom_3", "close_mom_5", "volume_mom_1",
     "volume_mom_2", "volume_mom_3", "volume_mom_5", "ret_lag_1", "ret_lag_2", "ret_lag_3", "volume_ratio_lag_1",
     "volume_ratio_lag_2", "volume_ratio_lag_3", "prev_day_up"]
)
MOVING_AVERAGES_SQL = _indicator_columns(
    ["sma_close_3", "sma_close_5", "sma_close_10", "sma_close_20", "sma_volume_5", "sma_volume_10",
     "above_sma_close_3", "above_sma_close_5", "above_sma_close_10", "above_sma_close_20", "above_sma_volume_5",
     "close_sma_ratio_5", "close_sma_ratio_10", "close_sma_ratio_20", "volume_sma_ratio_10", "sma_slope_5",
     "sma_slope_10", "sma_slope_20"]
)
VOLATILITY_MEASURES_SQL = _indicator_columns(["ret_std_5", "ret_std_10", "close_std_5", "close_std_10", "vol_ratio"])
RSI_14_SQL = _indicator_columns(["rsi"])
BOLLINGER_20_SQL = _indicator_columns(["bb_middle", "bb_upper", "bb_lower", "bb_position"])
TREND_FACTOR_SQL = _indicator_columns(["trend"])
BAR_SHAPE_FEATURES_SQL = _indicator_columns(
    ["high_low_ratio", "open_close_ratio", "close_position", "price_range", "intraday_change", "intraday_pct",
     "range_pct", "body_pct", "upper_shadow_pct", "lower_shadow_pct"]
)


def _ema() -> str:
    from barflow.plans.indicator_sql import ema_sql

    return ema_sql(BAR_LOAD_SQL, KEYS)


EMA_MACD_SQL = _ema()
