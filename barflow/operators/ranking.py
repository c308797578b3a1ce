"""Running totals and ranks within large groups, without one task per group.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task;
when one model or class holds a third of all rows that task is the job. Here
each group is cut into value-range buckets sized by the group's row count,
and each of those again over its own value range, sized by its own count, so
that values bunched in a narrow band still spread over many buckets. Bucket
totals (a small table) are prefix-summed by a window, the offsets are joined
back, and the running total inside each bucket finishes the work. Every step
is a grouped aggregate or a window over a bounded partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import staged

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 1_000_000


def _bucket(x: Column, lo: Column, hi: Column, buckets: Column) -> Column:
    """Equal-width bucket of x in [lo, hi], monotone in x."""
    span = hi - lo
    raw = F.when(span > 0, F.floor((x - lo) / span * buckets)).otherwise(F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), buckets - 1).cast("long")


def running_totals(
    df: DataFrame,
    group: list[str],
    order: str,
    sums: dict[str, str | Column],
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Add, per row, the running sum of each expression within ``group`` in ``order``.

    ``order`` must be numeric and, with any tie-breakers folded in, unique
    within a group: rows with equal ``order`` get the same bucket and are summed
    in an unspecified order among themselves.
    """
    if not group:
        return running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order, sums, descending, rows_per_bucket, tiebreak
        ).drop("_all")
    x = F.col(order).cast("double")
    key = -x if descending else x
    stats = df.groupBy(*group).agg(
        F.min(key).alias("_lo"),
        F.max(key).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    stats = stats.withColumn(
        "_nb", F.least(F.greatest(F.ceil(F.col("_n") / F.lit(rows_per_bucket)), F.lit(1)), F.lit(MAX_BUCKETS))
    )
    value_cols = {f"_v_{name}": (F.col(e) if isinstance(e, str) else e).cast("double") for name, e in sums.items()}
    # one row per group; groups are models or classes, of which there are few
    rows = df.withColumns(value_cols).join(F.broadcast(stats), on=group, how="inner")
    rows = rows.withColumn("_b1", _bucket(key, F.col("_lo"), F.col("_hi"), F.col("_nb").cast("double")))
    fine = rows.groupBy(*group, "_b1").agg(
        F.min(key).alias("_lo2"), F.max(key).alias("_hi2"), F.count(F.lit(1)).alias("_n2")
    )
    fine = fine.withColumn(
        "_nb2", F.least(F.greatest(F.ceil(F.col("_n2") / F.lit(rows_per_bucket)), F.lit(1)), F.lit(MAX_BUCKETS))
    ).drop("_n2")
    rows = rows.join(fine, on=[*group, "_b1"], how="inner")
    # (first-level bucket, second-level bucket) as one number, increasing with the value
    b2 = _bucket(key, F.col("_lo2"), F.col("_hi2"), F.col("_nb2").cast("double"))
    rows = rows.withColumn("_b", F.col("_b1") * F.lit(MAX_BUCKETS) + b2)
    totals = rows.groupBy(*group, "_b").agg(*[F.sum(c).alias(f"_t{c}") for c in value_cols])
    w_small = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_b", *[F.coalesce(F.sum(f"_t{c}").over(w_small), F.lit(0.0)).alias(f"_o{c}") for c in value_cols]
    )
    rows = rows.join(offsets, on=[*group, "_b"], how="inner")
    w_in = (
        Window.partitionBy(*group, "_b")
        .orderBy(key.asc(), *[F.col(c).asc() for c in (tiebreak or [])])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = rows.withColumns({name: F.col(f"_o_v_{name}") + F.sum(f"_v_{name}").over(w_in) for name in sums})
    drop = ["_lo", "_hi", "_n", "_nb", "_b1", "_lo2", "_hi2", "_nb2", "_b"] + list(value_cols) + [f"_o{c}" for c in value_cols]
    return out.drop(*drop)


def dense_positions(
    df: DataFrame,
    group: list[str],
    order: str,
    out: str = "position",
    tiebreak: list[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """0-based position of each row within its group in ``order``, then ``tiebreak``."""
    ranked = df.withColumn("_one", F.lit(1))
    res = running_totals(ranked, group, order, {"_cnt": "_one"}, rows_per_bucket=rows_per_bucket, tiebreak=tiebreak)
    return res.withColumn(out, (F.col("_cnt") - 1).cast("long")).drop("_one", "_cnt")


def seeded_order(seed: int, cols: list[str]) -> Column:
    """A repeatable pseudo-random 52-bit sort key per row, exact as a double."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), 12)


_ROW_BITS = 33


def sorted_positions(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """0-based position of each row in the whole frame sorted by ``order`` (any sortable columns).

    A range-partitioned sort spreads the rows over many tasks; each row's id
    carries its partition and its place inside it. The row count of every
    partition (one row per partition, so bounded by the partition count, not
    by the data) is prefix-summed into offsets that are broadcast back.
    Positions of rows with equal keys are in an unspecified order among them.
    """
    # Written once: range bounds come from samples, so a second run of the sort could number rows differently.
    ids = staged(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    ids = ids.withColumn("_part", part)
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per partition of the sort: a table bounded by the partition count
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    out_df = ids.join(F.broadcast(offsets), "_part")
    return out_df.withColumn(out, (F.col("_offset") + local).cast("long")).drop("_id", "_part", "_offset")
