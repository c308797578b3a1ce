"""Technical indicators and forward labels over bar series.

A series is the rows of one key (``symbol``, or ``symbol, venue``) in trading
day order. Every frame counts rows, not days; a trailing statistic is null
until its frame holds n non-null values. Ratios with a missing or zero
divisor are null.

``with_indicators`` adds every indicator in a few layers of window
expressions that share one partitioning and ordering, so Spark shuffles and
sorts the bars once; Catalyst drops the columns a caller does not select.
A series holds at most one bar per trading day, which bounds the rows any one
window partition sees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import flag, full_window, safe_div, series_window

SMA_CLOSE = [3, 5, 10, 20]
SMA_VOLUME = [5, 10]
CLOSE_MOMENTUM = [2, 3, 5]
VOLUME_MOMENTUM = [1, 2, 3, 5]
LAGS = [1, 2, 3]
RSI_PERIOD = 14
BOLLINGER_PERIOD = 20
BOLLINGER_WIDTH = 2.0
DIRECTION_THRESHOLD = 0.01


def _lag(c: str, k: int, w) -> Column:
    return F.lag(c, k).over(w)


def with_indicators(
    bars: DataFrame,
    keys: list[str],
    order: str = "trade_date",
    threshold: float = DIRECTION_THRESHOLD,
) -> DataFrame:
    """Add returns, moving averages, volatility, RSI, Bollinger, trend, shape and labels."""
    w = series_window(keys, order)
    close, volume = F.col("close"), F.col("volume")
    d = close - F.lag("close", 1).over(w)
    layer1 = {
        "prev_close": _lag("close", 1, w),
        "prev_volume": _lag("volume", 1, w),
        **{f"_close_lag_{k}": _lag("close", k, w) for k in CLOSE_MOMENTUM},
        **{f"_volume_lag_{k}": _lag("volume", k, w) for k in VOLUME_MOMENTUM},
        **{f"sma_close_{n}": full_window(F.avg, close, w, n) for n in SMA_CLOSE},
        **{f"sma_volume_{n}": full_window(F.avg, volume, w, n) for n in SMA_VOLUME},
        "close_std_5": full_window(F.stddev_samp, close, w, 5),
        "close_std_10": full_window(F.stddev_samp, close, w, 10),
        "_close_std_20": full_window(F.stddev_samp, close, w, BOLLINGER_PERIOD),
        "_gain": F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0)),
        "_loss": F.greatest(-F.coalesce(d, F.lit(0.0)), F.lit(0.0)),
        "next_close": F.lead("close", 1).over(w),
    }
    df = bars.withColumns(layer1)

    mid, sd = F.col("sma_close_20"), F.col("_close_std_20")
    upper = mid + F.lit(BOLLINGER_WIDTH) * sd
    lower = mid - F.lit(BOLLINGER_WIDTH) * sd
    fwd_ret = safe_div(F.col("next_close") - close, close)
    layer2 = {
        "close_ret_1": safe_div(close, "prev_close") - 1,
        "volume_change_1": safe_div(volume, "prev_volume") - 1,
        **{f"close_mom_{k}": safe_div(close, f"_close_lag_{k}") for k in CLOSE_MOMENTUM},
        **{f"volume_mom_{k}": safe_div(volume, f"_volume_lag_{k}") for k in VOLUME_MOMENTUM},
        "prev_day_up": flag(close > F.col("prev_close")),
        **{f"above_sma_close_{n}": flag(close > F.col(f"sma_close_{n}")) for n in SMA_CLOSE},
        "above_sma_volume_5": flag(volume > F.col("sma_volume_5")),
        **{f"close_sma_ratio_{n}": safe_div(close, f"sma_close_{n}") for n in [5, 10, 20]},
        "volume_sma_ratio_10": safe_div(volume, "sma_volume_10"),
        **{f"sma_slope_{n}": safe_div(f"sma_close_{n}", _lag(f"sma_close_{n}", 3, w)) - 1 for n in [5, 10, 20]},
        "vol_ratio": safe_div("close_std_5", "close_std_10"),
        "_gain_mean": full_window(F.avg, "_gain", w, RSI_PERIOD),
        "_loss_mean": full_window(F.avg, "_loss", w, RSI_PERIOD),
        "bb_middle": mid,
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_position": F.when(sd != 0, safe_div(close - lower, upper - lower)),
        "trend": F.tanh(safe_div(F.col("sma_close_5") - F.col("sma_close_20"), close)),
        "fwd_ret": fwd_ret,
        "direction": F.when(fwd_ret > threshold, F.lit(2))
        .when(fwd_ret < -threshold, F.lit(0))
        .when(fwd_ret.isNotNull(), F.lit(1)),
        "up": F.when(
            F.col("next_close").isNotNull() & close.isNotNull(), (F.col("next_close") > close).cast("int")
        ),
    }
    df = df.withColumns(layer2)

    gain, loss = F.col("_gain_mean"), F.col("_loss_mean")
    layer3 = {
        "ret_std_5": full_window(F.stddev_samp, "close_ret_1", w, 5),
        "ret_std_10": full_window(F.stddev_samp, "close_ret_1", w, 10),
        **{f"ret_lag_{k}": _lag("close_ret_1", k, w) for k in LAGS},
        **{f"volume_ratio_lag_{k}": _lag("volume_sma_ratio_10", k, w) for k in LAGS},
        "rsi": F.lit(100.0) * safe_div(gain, gain + loss),
    }
    return with_bar_shape(df.withColumns(layer3))


def with_bar_shape(bars: DataFrame) -> DataFrame:
    """Same-bar ratios, range position, intraday moves and candle proportions."""
    o, h, lo, c = (F.col(n) for n in ["open", "high", "low", "close"])
    return bars.withColumns(
        {
            "high_low_ratio": safe_div(h, lo),
            "open_close_ratio": safe_div(o, c),
            "close_position": safe_div(c - lo, h - lo),
            "price_range": h - lo,
            "intraday_change": c - o,
            "intraday_pct": safe_div(F.lit(100.0) * (c - o), o),
            "range_pct": safe_div(h - lo, c),
            "body_pct": safe_div(c - o, o),
            "upper_shadow_pct": safe_div(h - c, c),
            "lower_shadow_pct": safe_div(c - lo, c),
        }
    )


def ema_block_rows(span: int, tolerance: float = 1e-16) -> int:
    """Rows after which an exponential weight falls below ``tolerance``."""
    decay = 1.0 - 2.0 / (span + 1.0)
    return int(math.ceil(math.log(tolerance) / math.log(decay)))


def with_blocks(df: DataFrame, keys: list[str], order: str, rows: int) -> DataFrame:
    """Add ``_pos``, the 0-based position of a row in its series, and ``_block``, the number of its block of ``rows``."""
    df = df.withColumn("_pos", F.row_number().over(series_window(keys, order)) - 1)
    return df.withColumn("_block", F.floor(F.col("_pos") / rows))


def with_ema(df: DataFrame, x: str, span: int, out: str, keys: list[str], order: str, rows: int) -> DataFrame:
    """Adjusted exponential mean of ``x`` from the first row of each series, no warm-up.

    ema(t) = sum_i d^i x(t-i) / sum_i d^i with d = 1 - 2/(span+1). A single
    running sum of x * d^-t overflows on long series, so each series comes in
    blocks (see ``with_blocks``) of at least ``ema_block_rows(span)`` rows,
    beyond which a weight is below 1e-16: a running sum inside the block plus
    the previous block's end value carried in. Both windows sort by block, then
    by ``order``, so all means over the same blocks share one sort.
    """
    decay = F.lit(1.0 - 2.0 / (span + 1.0))
    j = F.col("_pos") % rows
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_block", order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(f"_local_{out}", F.pow(decay, j) * F.sum(F.col(x) * F.pow(decay, -j)).over(inside))
    carry = F.last(F.when(j == rows - 1, F.col(f"_local_{out}")), ignorenulls=True).over(before)
    numerator = F.col(f"_local_{out}") + F.pow(decay, j + 1) * F.coalesce(carry, F.lit(0.0))
    ema = numerator * (F.lit(1.0) - decay) / (F.lit(1.0) - F.pow(decay, F.col("_pos") + 1))
    return df.withColumn(out, ema).drop(f"_local_{out}")


def with_macd(
    bars: DataFrame, keys: list[str], order: str = "trade_date", fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """ema_12, ema_26, MACD line, its span-9 signal and the histogram; rows need a close.

    The longest span may be about 15 times the shortest; beyond that a shared block's weights could overflow.
    """
    rows = ema_block_rows(max(fast, slow, signal))
    if rows > 15 * ema_block_rows(min(fast, slow, signal)):
        raise ValueError(f"spans {fast}, {slow} and {signal} are too far apart")
    df = with_blocks(bars, keys, order, rows)
    df = with_ema(df, "close", fast, f"ema_{fast}", keys, order, rows)
    df = with_ema(df, "close", slow, f"ema_{slow}", keys, order, rows)
    df = df.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
    df = with_ema(df, "macd", signal, "macd_signal", keys, order, rows)
    return df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal")).drop("_pos", "_block")


def direction_name(c: str | Column = "direction") -> Column:
    from barflow.functions.columns import class_name

    return class_name(c, 3)
