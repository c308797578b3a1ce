"""DuckDB statements of the indicator, label and feature-set results.

They restate the definitions directly (trailing frames with a full-count
guard, ratios through nullif, the exponential mean as an explicit weighted
sum) so the Spark jobs can be compared with an independent engine.
"""

from __future__ import annotations

from barflow.operators.features import FEATURE_SETS


def _frame(w: str, n: int) -> str:
    return f"({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(agg: str, x: str, w: str, n: int) -> str:
    f = _frame(w, n)
    return f"CASE WHEN count({x}) OVER {f} = {n} THEN {agg}({x}) OVER {f} END"


def indicator_sql(source: str, keys: list[str], threshold: float = 0.01) -> str:
    """Every indicator column of ``with_indicators`` over the rows of ``source``."""
    k = ", ".join(keys)
    w = f"PARTITION BY {k} ORDER BY trade_date"
    l1 = [
        f"lag(close) OVER ({w}) AS prev_close",
        f"lag(volume) OVER ({w}) AS prev_volume",
        *[f"lag(close, {n}) OVER ({w}) AS close_lag_{n}" for n in (2, 3, 5)],
        *[f"lag(volume, {n}) OVER ({w}) AS volume_lag_{n}" for n in (2, 3, 5)],
        *[f"{_full('avg', 'close', w, n)} AS sma_close_{n}" for n in (3, 5, 10, 20)],
        *[f"{_full('avg', 'volume', w, n)} AS sma_volume_{n}" for n in (5, 10)],
        f"{_full('stddev_samp', 'close', w, 5)} AS close_std_5",
        f"{_full('stddev_samp', 'close', w, 10)} AS close_std_10",
        f"{_full('stddev_samp', 'close', w, 20)} AS close_std_20",
        f"greatest(coalesce(close - lag(close) OVER ({w}), 0), 0) AS gain",
        f"greatest(-coalesce(close - lag(close) OVER ({w}), 0), 0) AS loss",
        f"lead(close) OVER ({w}) AS next_close",
    ]
    fwd = "(next_close - close) / nullif(close, 0)"
    l2 = [
        "close / nullif(prev_close, 0) - 1 AS close_ret_1",
        "volume / nullif(prev_volume, 0) - 1 AS volume_change_1",
        *[f"close / nullif(close_lag_{n}, 0) AS close_mom_{n}" for n in (2, 3, 5)],
        "volume / nullif(prev_volume, 0) AS volume_mom_1",
        *[f"volume / nullif(volume_lag_{n}, 0) AS volume_mom_{n}" for n in (2, 3, 5)],
        "CASE WHEN close > prev_close THEN 1 ELSE 0 END AS prev_day_up",
        *[f"CASE WHEN close > sma_close_{n} THEN 1 ELSE 0 END AS above_sma_close_{n}" for n in (3, 5, 10, 20)],
        "CASE WHEN volume > sma_volume_5 THEN 1 ELSE 0 END AS above_sma_volume_5",
        *[f"close / nullif(sma_close_{n}, 0) AS close_sma_ratio_{n}" for n in (5, 10, 20)],
        "volume / nullif(sma_volume_10, 0) AS volume_sma_ratio_10",
        *[f"sma_close_{n} / nullif(lag(sma_close_{n}, 3) OVER ({w}), 0) - 1 AS sma_slope_{n}" for n in (5, 10, 20)],
        "close_std_5 / nullif(close_std_10, 0) AS vol_ratio",
        f"{_full('avg', 'gain', w, 14)} AS gain_mean",
        f"{_full('avg', 'loss', w, 14)} AS loss_mean",
        "sma_close_20 AS bb_middle",
        "sma_close_20 + 2.0 * close_std_20 AS bb_upper",
        "sma_close_20 - 2.0 * close_std_20 AS bb_lower",
        "CASE WHEN close_std_20 <> 0 THEN (close - (sma_close_20 - 2.0 * close_std_20)) / "
        "nullif((sma_close_20 + 2.0 * close_std_20) - (sma_close_20 - 2.0 * close_std_20), 0) END AS bb_position",
        "tanh((sma_close_5 - sma_close_20) / nullif(close, 0)) AS trend",
        f"{fwd} AS fwd_ret",
        f"CAST(CASE WHEN {fwd} > {threshold} THEN 2 WHEN {fwd} < -{threshold} THEN 0 WHEN {fwd} IS NOT NULL THEN 1 END "
        "AS INTEGER) AS direction",
        "CAST(CASE WHEN next_close IS NOT NULL AND close IS NOT NULL THEN (next_close > close)::INT END AS INTEGER) AS up",
        "high / nullif(low, 0) AS high_low_ratio",
        "open / nullif(close, 0) AS open_close_ratio",
        "(close - low) / nullif(high - low, 0) AS close_position",
        "high - low AS price_range",
        "close - open AS intraday_change",
        "100.0 * (close - open) / nullif(open, 0) AS intraday_pct",
        "(high - low) / nullif(close, 0) AS range_pct",
        "(close - open) / nullif(open, 0) AS body_pct",
        "(high - close) / nullif(close, 0) AS upper_shadow_pct",
        "(close - low) / nullif(close, 0) AS lower_shadow_pct",
    ]
    l3 = [
        _full("stddev_samp", "close_ret_1", w, 5) + " AS ret_std_5",
        _full("stddev_samp", "close_ret_1", w, 10) + " AS ret_std_10",
        *[f"lag(close_ret_1, {n}) OVER ({w}) AS ret_lag_{n}" for n in (1, 2, 3)],
        *[f"lag(volume_sma_ratio_10, {n}) OVER ({w}) AS volume_ratio_lag_{n}" for n in (1, 2, 3)],
        "100.0 * gain_mean / nullif(gain_mean + loss_mean, 0) AS rsi",
    ]
    return (
        f"WITH s AS ({source}),\n"
        f"l1 AS (SELECT *, {', '.join(l1)} FROM s),\n"
        f"l2 AS (SELECT *, {', '.join(l2)} FROM l1)\n"
        f"SELECT *, {', '.join(l3)} FROM l2"
    )


def ema_sql(source: str, keys: list[str]) -> str:
    """ema_12, ema_26, MACD, signal and histogram as explicit weighted sums over each series' past."""
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} = b.{c}" for c in keys)
    ak = ", ".join(f"a.{c}" for c in keys)
    d12, d26, d9 = (1 - 2 / 13), (1 - 2 / 27), (1 - 2 / 10)
    return f"""
WITH p AS (SELECT {k}, trade_date, close, row_number() OVER (PARTITION BY {k} ORDER BY trade_date) - 1 AS t
           FROM ({source}) WHERE close IS NOT NULL),
e AS (SELECT {ak}, a.trade_date, a.t,
        sum(pow({d12!r}, a.t - b.t) * b.close) / sum(pow({d12!r}, a.t - b.t)) AS ema_12,
        sum(pow({d26!r}, a.t - b.t) * b.close) / sum(pow({d26!r}, a.t - b.t)) AS ema_26
      FROM p a JOIN p b ON {on} AND b.t <= a.t GROUP BY ALL),
m AS (SELECT *, ema_12 - ema_26 AS macd FROM e),
g AS (SELECT {ak}, a.trade_date, any_value(a.ema_12) AS ema_12, any_value(a.ema_26) AS ema_26,
        any_value(a.macd) AS macd,
        sum(pow({d9!r}, a.t - b.t) * b.macd) / sum(pow({d9!r}, a.t - b.t)) AS macd_signal
      FROM m a JOIN m b ON {on} AND b.t <= a.t GROUP BY {ak}, a.trade_date)
SELECT {k}, trade_date, ema_12, ema_26, macd, macd_signal, macd - macd_signal AS macd_hist FROM g
"""


def feature_set_sql(source: str, keys: list[str], name: str) -> str:
    """The named feature set: its features and label on rows where all are present."""
    features, label, helpers = FEATURE_SETS[name]
    k = ", ".join(keys)
    needed = features + [label] + helpers
    cond = " AND ".join(f"{c} IS NOT NULL" for c in needed)
    if name == "neural":
        ind = indicator_sql(source, keys)
        ema = ema_sql(source, keys)
        body = f"SELECT i.*, e.macd, e.macd_signal, e.macd_hist FROM ({ind}) i JOIN ({ema}) e USING ({k}, trade_date)"
    else:
        body = indicator_sql(source, keys)
    return f"SELECT {k}, trade_date, {', '.join(features)}, {label} AS label FROM ({body}) WHERE {cond}"


def incomplete_rows_sql(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    parts = []
    for name in FEATURE_SETS:
        parts.append(
            f"SELECT '{name}' AS feature_set, b.*, coalesce(f.kept, 0) AS kept FROM "
            f"(SELECT {k}, count(*) AS bars FROM ({source}) GROUP BY ALL) b LEFT JOIN "
            f"(SELECT {k}, count(*) AS kept FROM ({feature_set_sql(source, keys, name)}) GROUP BY ALL) f USING ({k})"
        )
    union = " UNION ALL ".join(parts)
    return f"SELECT feature_set, {k}, bars, kept, bars - kept AS dropped, 100.0 * (bars - kept) / bars AS dropped_pct FROM ({union})"
