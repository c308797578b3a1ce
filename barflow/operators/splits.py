"""Train/test splits and walk-forward folds.

Time splits cut each series by position. Random splits rank rows by a seeded
hash of their identity, so roles depend only on the seed and the rows, never
on partitioning or arrival order, and test sizes are exact.

Functions named ``*_roles`` take series already numbered by ``index_series``, so
that several splits can share one stored, numbered table. Those with folds return
a row once for every fold that it belongs to, or with ``only`` the rows of that fold,
without making the copies of the others. ``*_spans`` give the same folds as a few
numbers on each row, without any copies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.ranking import seeded_order, sorted_positions
from barflow.operators.series import index_series


def time_roles(ix: DataFrame, train: float = 0.8, validation: float = 0.0) -> DataFrame:
    """Earliest floor(n*train) rows of each series train, the rest test; optional validation tail."""
    t = F.floor(F.col("n") * F.lit(train))
    role = F.when(F.col("rn") >= t, F.lit("test"))
    if validation > 0:
        role = role.when(F.col("rn") >= F.floor(t * F.lit(1.0 - validation)), F.lit("validation"))
    return ix.withColumn("role", role.otherwise(F.lit("train")))


def time_split(df: DataFrame, keys: list[str], train: float = 0.8, validation: float = 0.0) -> DataFrame:
    """``time_roles`` of series in ``trade_date`` order."""
    return time_roles(index_series(df, keys), train, validation)


def largest_remainder(counts: dict, share: float) -> dict:
    """ceil(share * N) rows dealt to classes in proportion to their counts, ties to the smaller class."""
    total = sum(counts.values())
    wanted = math.ceil(share * total)
    quotas = {c: wanted * n // total for c, n in counts.items()}
    by_remainder = sorted(counts, key=lambda c: (-(wanted * counts[c] % total), c is not None, c))
    for c in by_remainder[: wanted - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def _held_out(df: DataFrame, identity: list[str], stratum: Column, share: float, seed: int) -> Column:
    """Whether a row is among those of its stratum with the smallest seeded draws, as many as its quota.

    A histogram over the draws' first 16 bits finds the slice where each stratum's
    quota ends, and only that slice is ranked. What comes back is one limit per
    stratum, so the split itself is an expression without a join or shuffle.
    """
    ids = [F.col(c) for c in identity]
    draw, second = F.xxhash64(F.lit(seed), *ids), F.xxhash64(*ids, F.lit(seed))
    rows = df.select(stratum.alias("stratum"), draw.alias("draw"), second.alias("second")).withColumn("slice", F.shiftright("draw", 48))
    slices = rows.groupBy("stratum", "slice").agg(F.count(F.lit(1)).alias("n")).persist()
    counts = {r["stratum"]: r["n"] for r in slices.groupBy("stratum").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("stratum").orderBy("slice")) - F.col("n")
    sliced = slices.withColumn("before", before)
    held = F.lit(False)
    for value, quota in largest_remainder(counts, share).items() if counts else ():
        if not quota:
            continue
        mine = F.col("stratum").eqNullSafe(F.lit(value))
        cut = sliced.where(mine & (F.col("before") < quota) & (F.col("before") + F.col("n") >= quota)).first()
        order = Window.partitionBy("slice").orderBy("draw", "second")
        ranked = rows.where(mine & (F.col("slice") == cut["slice"])).withColumn("rank", F.row_number().over(order))
        last = ranked.where(F.col("rank") == quota - cut["before"]).first()
        within = (draw < last["draw"]) | ((draw == last["draw"]) & (second <= last["second"]))
        held = held | (stratum.eqNullSafe(F.lit(value)) & within)
    slices.unpersist()
    return held


def random_split(df: DataFrame, identity: list[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test*N) rows, chosen uniformly at random for the seed, get role test.

    ``identity`` tells rows apart; rows that share it share a role. ``df`` is read
    three times, so it should be a stored table.
    """
    return df.withColumn("role", F.when(_held_out(df, identity, F.lit(0), test, seed), "test").otherwise("train"))


def stratified_split(
    df: DataFrame, identity: list[str], label: str, test: float = 0.2, seed: int = 42
) -> DataFrame:
    """Random split keeping class shares: largest-remainder quotas summing to ceil(test*N).

    Reads ``df`` as ``random_split`` does; there are a few classes, each taking two small jobs.
    """
    return df.withColumn("role", F.when(_held_out(df, identity, F.col(label), test, seed), "test").otherwise("train"))


def block_split(df: DataFrame, identity: list[str], block: int = 50, train: int = 40, seed: int = 123) -> DataFrame:
    """Random permutation position per row; the last block-train of every block are test."""
    placed = sorted_positions(df.withColumn("_h", seeded_order(seed, identity)), ["_h", *identity], "position")
    role = F.when(F.col("position") % block >= train, F.lit("test")).otherwise(F.lit("train"))
    return placed.withColumn("role", role).drop("_h")


def _in_folds(ix: DataFrame, first: Column, last: Column, only: int | None) -> DataFrame:
    """Each row with every ``fold`` from ``first`` to ``last``, or just with the fold ``only``."""
    if only is None:
        return ix.filter(first <= last).withColumn("fold", F.explode(F.sequence(first, last)))
    return ix.filter(F.lit(only).between(first, last)).withColumn("fold", F.lit(only))


def forward_chaining_roles(ix: DataFrame, k: int = 5, only: int | None = None) -> DataFrame:
    """k folds with test blocks of s = floor(n/(k+1)) rows, each training on all earlier rows."""
    s = F.floor(F.col("n") / F.lit(k + 1))
    ix = _in_folds(ix.withColumn("_s", s).filter(F.col("_s") > 0), F.lit(0), F.lit(k - 1), only)
    start = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("_s")
    end = F.col("n") - (F.lit(k - 1) - F.col("fold")) * F.col("_s")
    out = ix.filter(F.col("rn") < end).withColumn(
        "role", F.when(F.col("rn") >= start, F.lit("test")).otherwise(F.lit("train"))
    )
    return out.withColumn("fold", F.col("fold").cast("int")).drop("_s")


def forward_chaining_folds(df: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """``forward_chaining_roles`` of series in ``trade_date`` order."""
    return forward_chaining_roles(index_series(df, keys), k)


def rolling_roles(ix: DataFrame, train: int = 252, test: int = 63, only: int | None = None) -> DataFrame:
    """Walk-forward folds: train on [i-train, i), test on [i, i+test) for i = train, train+test, ..."""
    folds = F.when(F.col("n") >= train + test, F.floor((F.col("n") - train) / F.lit(test))).otherwise(F.lit(0))
    lo = F.greatest(F.lit(0), F.floor((F.col("rn") - train) / F.lit(test)))
    hi = F.least(F.col("_J") - 1, F.floor(F.col("rn") / F.lit(test)))
    ix = _in_folds(ix.withColumn("_J", folds).filter(F.col("_J") > 0), lo, hi, only)
    i = F.lit(train) + F.col("fold") * F.lit(test)
    member_train = (F.col("rn") >= i - train) & (F.col("rn") < i)
    member_test = (F.col("rn") >= i) & (F.col("rn") < i + test)
    out = ix.filter(member_train | member_test).withColumn(
        "role", F.when(member_test, F.lit("test")).otherwise(F.lit("train"))
    )
    return out.withColumn("fold", F.col("fold").cast("int")).drop("_J")


def rolling_folds(df: DataFrame, keys: list[str], train: int = 252, test: int = 63) -> DataFrame:
    """``rolling_roles`` of series in ``trade_date`` order."""
    return rolling_roles(index_series(df, keys), train, test)


def expanding_roles(ix: DataFrame, initial: int = 500, test: int = 100, only: int | None = None) -> DataFrame:
    """Walk-forward folds: train on [0, i), test on [i, i+test) for i = initial, initial+test, ..."""
    folds = F.when(F.col("n") >= initial + test, F.floor((F.col("n") - initial) / F.lit(test))).otherwise(F.lit(0))
    ix = ix.withColumn("_J", folds).filter(F.col("_J") > 0)
    lo = F.greatest(F.lit(0), F.floor((F.col("rn") - initial) / F.lit(test)))
    ix = _in_folds(ix, lo, F.col("_J") - 1, only)
    i = F.lit(initial) + F.col("fold") * F.lit(test)
    member_test = (F.col("rn") >= i) & (F.col("rn") < i + test)
    out = ix.filter((F.col("rn") < i) | member_test).withColumn(
        "role", F.when(member_test, F.lit("test")).otherwise(F.lit("train"))
    )
    return out.withColumn("fold", F.col("fold").cast("int")).drop("_J")


def expanding_folds(df: DataFrame, keys: list[str], initial: int = 500, test: int = 100) -> DataFrame:
    """``expanding_roles`` of series in ``trade_date`` order."""
    return expanding_roles(index_series(df, keys), initial, test)


@dataclass(frozen=True)
class Folds:
    """The folds of a row: it trains those from ``first`` to ``last`` and tests ``test``, which is null if it tests none."""

    first: Column
    last: Column
    test: Column


def _spans(place: Column, folds: Column, last: Column | None = None) -> Folds:
    """Folds of rows in the test window number ``place``, counted on below 0, which train the folds after it up to ``last``."""
    last = folds - 1 if last is None else F.when(folds > 0, F.least(folds - 1, last))
    first = F.greatest(F.lit(0), place + 1)
    return Folds(first, F.when(first <= last, last), F.when(place.between(0, folds - 1), place))


def time_spans(train: float = 0.8) -> Folds:
    """``time_roles`` as a single fold."""
    early = F.col("rn") < F.floor(F.col("n") * F.lit(train))
    return Folds(F.lit(0), F.when(early, 0), F.when(~early, 0))


def forward_chaining_spans(k: int = 5) -> Folds:
    """The folds of ``forward_chaining_roles``."""
    s = F.floor(F.col("n") / F.lit(k + 1))
    place = F.floor(F.try_divide(F.col("rn") - (F.col("n") - F.lit(k) * s), s))
    return _spans(place, F.when(s > 0, k))


def rolling_spans(train: int = 252, test: int = 63) -> Folds:
    """The folds of ``rolling_roles``."""
    folds = F.when(F.col("n") >= train + test, F.floor((F.col("n") - train) / F.lit(test)))
    return _spans(F.floor((F.col("rn") - train) / F.lit(test)), folds, F.floor(F.col("rn") / F.lit(test)))


def expanding_spans(initial: int = 500, test: int = 100) -> Folds:
    """The folds of ``expanding_roles``."""
    folds = F.when(F.col("n") >= initial + test, F.floor((F.col("n") - initial) / F.lit(test)))
    return _spans(F.floor((F.col("rn") - initial) / F.lit(test)), folds)
