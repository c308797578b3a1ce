"""Synthetic bars for enlarging small training series.

Four generators draw base bars of the same symbol with replacement and
perturb them: Gaussian noise scaled by each column's spread, blends of two
distinct bars, small-jitter bootstrap, and nudges along the local trend. Each
ends with the OHLC repair. The work is a ``sequence`` of sample ids per
symbol, a hashed base position, an equi-join to the indexed bars and a join
to the per-symbol statistics; every draw is a hash, so a seed gives the same
rows on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import safe_div
from barflow.functions.draws import normal, uniform
from barflow.operators.indicators import with_indicators
from barflow.operators.ranking import seeded_order, sorted_positions
from barflow.operators.series import index_series
from barflow.session import staged

PRICES = ["open", "high", "low", "close", "adj_close"]
VALUES = PRICES + ["volume"]
METHODS = ["noise", "interpolation", "bootstrap", "trend"]
ADJ_TOLERANCE = 0.1
ADJ_NOISE = 0.005


def repair_ohlc(df: DataFrame, seed: int, ident: list[str], stream: str = "repair") -> DataFrame:
    """High and low become the max and min of the four prices; stray adjusted closes are redrawn."""
    o, h, lo, c, a = (F.col(x) for x in ["open", "high", "low", "close", "adj_close"])
    four = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    stray = c.isNotNull() & a.isNotNull() & (F.abs(a - c) > F.lit(ADJ_TOLERANCE) * c)
    redraw = c + normal(seed, stream, *ident) * F.lit(ADJ_NOISE) * c
    return df.withColumns(
        {
            "high": F.when(four, F.greatest(o, h, lo, c)).otherwise(h),
            "low": F.when(four, F.least(o, h, lo, c)).otherwise(lo),
            "adj_replaced": stray,
            "adj_close": F.when(stray, redraw).otherwise(a),
        }
    )


def complete_bars(bars: DataFrame) -> DataFrame:
    return bars.na.drop(subset=VALUES)


def series_stats(indexed: DataFrame) -> DataFrame:
    """Per symbol: bar count, first and last date, sample std of every value column."""
    return indexed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in VALUES],
    )


def _samples(counts: DataFrame) -> DataFrame:
    """One row per (symbol, sample) from a (symbol, samples) table."""
    return counts.filter(F.col("samples") > 0).select(
        "symbol", F.explode(F.sequence(F.lit(0), F.col("samples") - 1)).alias("sample")
    )


def _base(indexed: DataFrame, suffix: str = "") -> DataFrame:
    return indexed.select(
        "symbol", F.col("rn").alias(f"rn{suffix}"), F.col("trade_date").alias(f"base_date{suffix}"),
        *[F.col(c).alias(f"{c}{suffix}") for c in VALUES], *(["trend"] if "trend" in indexed.columns and not suffix else []),
    )


def _finish(df: DataFrame, seed: int, stream: str) -> DataFrame:
    return repair_ohlc(df, seed, ["symbol", "sample"], stream + ":adj").drop("adj_replaced")


def noise_rows(
    indexed: DataFrame, stats: DataFrame, counts: DataFrame, seed: int, factor: float = 0.02, stream: str = "noise"
) -> DataFrame:
    """Base bars picked uniformly with replacement, each value plus N(0, factor * column std)."""
    s = _samples(counts).join(stats, "symbol")
    s = s.withColumn("rn", F.floor(uniform(seed, stream + ":pick", "symbol", "sample") * F.col("n")).cast("long"))
    j = s.join(_base(indexed), on=["symbol", "rn"])
    eps = {c: normal(seed, f"{stream}:{c}", "symbol", "sample") * F.lit(factor) * F.col(f"s_{c}") for c in VALUES}
    out = j.withColumns({c: F.greatest(F.lit(0.0), F.col(c) + eps[c]) for c in PRICES}).withColumn(
        "volume", F.greatest(F.lit(1), (F.col("volume") + eps["volume"]).cast("long"))
    )
    return _finish(out, seed, stream).select(
        "symbol", F.col("sample").cast("long").alias("row_id"), "base_date", *VALUES, "first_date", "last_date"
    )


def interpolation_rows(indexed: DataFrame, stats: DataFrame, counts: DataFrame, seed: int, stream: str = "interpolation") -> DataFrame:
    """Blends alpha*a + (1-alpha)*b of two distinct bars, alpha uniform in [0.2, 0.8]."""
    s = _samples(counts).join(stats.filter(F.col("n") >= 2), "symbol")
    a = F.floor(uniform(seed, stream + ":a", "symbol", "sample") * F.col("n")).cast("long")
    step = F.floor(uniform(seed, stream + ":b", "symbol", "sample") * (F.col("n") - 1)).cast("long")
    s = s.withColumn("rn", a).withColumn("rn_b", (F.col("rn") + 1 + step) % F.col("n"))
    s = s.withColumn("alpha", F.lit(0.2) + F.lit(0.6) * uniform(seed, stream + ":alpha", "symbol", "sample"))
    j = s.join(_base(indexed), on=["symbol", "rn"]).join(_base(indexed, "_b"), on=["symbol", "rn_b"])
    al = F.col("alpha")
    out = j.withColumns({c: al * F.col(c) + (F.lit(1.0) - al) * F.col(f"{c}_b") for c in PRICES}).withColumn(
        "volume", (al * F.col("volume") + (F.lit(1.0) - al) * F.col("volume_b")).cast("long")
    )
    return _finish(out, seed, stream).select(
        "symbol",
        F.col("sample").cast("long").alias("row_id"),
        F.col("base_date").alias("base_date_a"),
        "base_date_b",
        "alpha",
        *VALUES,
        "first_date",
        "last_date",
    )


def trend_rows(indexed: DataFrame, stats: DataFrame, counts: DataFrame, seed: int, stream: str = "trend") -> DataFrame:
    """Bars from positions 20..n-1 nudged by p * trend * U(-0.02, 0.02) plus N(0, 0.015 * std)."""
    s = _samples(counts).join(stats.filter(F.col("n") >= 21), "symbol")
    s = s.withColumn(
        "rn", (F.lit(20) + F.floor(uniform(seed, stream + ":pick", "symbol", "sample") * (F.col("n") - 20))).cast("long")
    )
    j = s.join(_base(indexed), on=["symbol", "rn"])
    g = F.col("trend")
    new = {}
    for c in PRICES:
        u = F.lit(-0.02) + F.lit(0.04) * uniform(seed, f"{stream}:u:{c}", "symbol", "sample")
        eps = normal(seed, f"{stream}:{c}", "symbol", "sample") * F.lit(0.015) * F.col(f"s_{c}")
        new[c] = F.greatest(F.lit(0.0), F.col(c) + F.col(c) * g * u + eps)
    out = j.withColumns(new)
    w = F.lit(0.1) + F.lit(0.2) * uniform(seed, stream + ":w", "symbol", "sample")
    body = F.coalesce(F.abs(safe_div(F.col("close") - F.col("open"), F.col("open"))), F.lit(0.0))
    out = out.withColumn("volume", (F.col("volume") * (F.lit(1.0) + body * w)).cast("long"))
    return _finish(out, seed, stream).select(
        "symbol", F.col("sample").cast("long").alias("row_id"), "base_date", *VALUES, "first_date", "last_date"
    )


def prepare(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete bars indexed per symbol with their trend factor, and per-symbol statistics."""
    base = complete_bars(bars)
    trend = with_indicators(base, ["symbol"]).select("symbol", "trade_date", "trend")
    indexed = index_series(base.join(trend, ["symbol", "trade_date"]), ["symbol"]).drop("n")
    return indexed, series_stats(indexed)


def generator_rows(bars: DataFrame, method: str, samples: int, seed: int) -> DataFrame:
    """Rows of one generator, ``samples`` per eligible symbol."""
    indexed, stats = prepare(bars)
    counts = stats.select("symbol", F.lit(samples).alias("samples"))
    return _generate(indexed, stats, counts, method, seed)


def _generate(indexed: DataFrame, stats: DataFrame, counts: DataFrame, method: str, seed: int) -> DataFrame:
    if method == "noise":
        return noise_rows(indexed, stats.filter(F.col("n") >= 2), counts, seed, 0.02, "noise")
    if method == "bootstrap":
        return noise_rows(indexed, stats.filter(F.col("n") >= 2), counts, seed, 0.01, "bootstrap")
    if method == "interpolation":
        return interpolation_rows(indexed, stats, counts, seed)
    if method == "trend":
        return trend_rows(indexed, stats, counts, seed)
    raise ValueError(f"unknown augmentation method {method!r}; expected one of {METHODS} or 'mixed'")


def _check(method: str, seed: int | None) -> None:
    if seed is None:
        raise ValueError("augmentation needs a seed so that its rows can be reproduced")
    if method != "mixed" and method not in METHODS:
        raise ValueError(f"unknown augmentation method {method!r}; expected one of {METHODS} or 'mixed'")


def allot(m: Column, method: str, share: str) -> Column:
    """How many of the m new rows a method gets: int(0.3m), int(0.25m), int(0.25m), the rest."""
    noise = F.floor(m * F.lit(0.3))
    quarter = F.floor(m * F.lit(0.25))
    if method != "mixed":
        return m if share == method else F.lit(0)
    return {
        "noise": noise,
        "interpolation": quarter,
        "bootstrap": quarter,
        "trend": m - noise - quarter - quarter,
    }[share]


def augment(bars: DataFrame, target: int = 2000, method: str = "mixed", seed: int | None = None) -> DataFrame:
    """Enlarge every series of complete bars to ``target`` rows with synthetic bars.

    Series with at least ``target`` bars, or fewer than 21, come back unchanged.
    New rows get a uniform calendar day between the series' first and last
    date; ``row_id`` is a seeded random permutation of all output rows.
    """
    _check(method, seed)
    indexed, _ = prepare(bars)
    # every generator joins back to the indexed bars: compute them once
    indexed = staged(indexed, "augment-bars")
    stats = series_stats(indexed)
    m = F.lit(target) - F.col("n")
    eligible = stats.filter((m > 0) & (F.col("n") >= 21))
    parts = []
    for name in METHODS:
        counts = eligible.select("symbol", allot(m, method, name).cast("int").alias("samples"))
        rows = _generate(indexed, eligible, counts, name, seed)
        span = F.datediff("last_date", "first_date") + 1
        day = F.date_add("first_date", F.floor(uniform(seed, f"{name}:date", "symbol", "row_id") * span).cast("int"))
        parts.append(rows.select("symbol", "row_id", day.alias("trade_date"), *VALUES, F.lit(name).alias("origin")))
    originals = indexed.select("symbol", F.col("rn").alias("row_id"), "trade_date", *VALUES, F.lit("original").alias("origin"))
    out = originals
    for p in parts:
        out = out.unionByName(p)
    ident = ["symbol", "origin", "row_id"]
    # the permutation reads the rows twice (range bounds, then the sort)
    out = staged(out, "augment-rows")
    shuffled = sorted_positions(out.withColumn("_h", seeded_order(seed, ident)), ["_h", *ident], "_pos")
    return shuffled.select("symbol", F.col("_pos").alias("row_id"), "trade_date", *VALUES, "origin")
