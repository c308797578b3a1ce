import math

import pytest
from pyspark.sql import functions as F

from barflow.operators import augment as A
from barflow.plans import augment as P
from tests.conftest import sf_dir


def test_repair_laws(spark):
    once = P.ohlc_repair(spark, sf_dir("odd"))
    bad = once.filter("open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL").filter(
        "low > open OR low > close OR high < open OR high < close"
    )
    assert bad.count() == 0
    twice = A.repair_ohlc(once.drop("adj_replaced"), 7, ["symbol", "trade_date"])
    diff = once.alias("a").join(twice.alias("b"), ["symbol", "trade_date"]).filter(
        "NOT (a.high <=> b.high) OR NOT (a.low <=> b.low) OR (NOT a.adj_replaced AND NOT (a.adj_close <=> b.adj_close))"
    )
    assert diff.count() == 0


def test_hand_case(spark):
    df = spark.createDataFrame([("X", 1, 10.0, 9.0, 11.0, 12.0, 12.0, 5)], "symbol string, trade_date int, open double, high double, low double, close double, adj_close double, volume long")
    r = A.repair_ohlc(df, 1, ["symbol", "trade_date"]).first()
    assert (r.high, r.low) == (12.0, 9.0)


@pytest.mark.parametrize("method,count", [("noise", 500), ("interpolation", 300), ("bootstrap", 400), ("trend", 350)])
def test_generator_laws(spark, method, count):
    rows = getattr(P, {"noise": "noise_injection", "interpolation": "interpolated_bars", "bootstrap": "bootstrap_bars", "trend": "trend_bars"}[method])(spark, sf_dir())
    per = rows.groupBy("symbol").count().collect()
    assert per and all(r["count"] == count for r in per)
    assert rows.filter("low > open OR low > close OR high < open OR high < close").count() == 0
    if method in ("noise", "bootstrap"):
        assert rows.filter("volume < 1 OR low < 0").count() == 0
    again = getattr(P, {"noise": "noise_injection", "interpolation": "interpolated_bars", "bootstrap": "bootstrap_bars", "trend": "trend_bars"}[method])(spark, sf_dir())
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, again.repartition(5).collect()))


def test_noise_is_standardised(spark):
    rows = P.noise_injection(spark, sf_dir())
    from barflow.plans.bars import bars

    b = A.complete_bars(bars(spark, sf_dir()))
    s = b.groupBy("symbol").agg(F.stddev_samp("close").alias("s"))
    base = b.select("symbol", F.col("trade_date").alias("base_date"), F.col("close").alias("base_close"))
    z = rows.join(base, ["symbol", "base_date"]).join(s, "symbol").select(((F.col("close") - F.col("base_close")) / (0.02 * F.col("s"))).alias("z"))
    m, sd = z.agg(F.avg("z"), F.stddev("z")).first()
    assert abs(m) < 0.1 and abs(sd - 1) < 0.1


def test_interpolation_laws(spark):
    rows = P.interpolated_bars(spark, sf_dir())
    assert rows.filter("base_date_a = base_date_b OR alpha < 0.2 OR alpha > 0.8").count() == 0


def test_augment_sizes_and_origins(spark):
    out = P.bar_augmentation(spark, sf_dir(), target=4000)
    from barflow.plans.bars import bars

    n = dict(A.complete_bars(bars(spark, sf_dir())).groupBy("symbol").count().collect())
    got = {(r.symbol, r.origin): r["count"] for r in out.groupBy("symbol", "origin").count().collect()}
    for sym, k in n.items():
        m = 4000 - k
        if m > 0 and k >= 21:
            assert got[(sym, "noise")] == int(0.3 * m)
            assert got[(sym, "interpolation")] == int(0.25 * m)
            assert got[(sym, "trend")] == m - int(0.3 * m) - 2 * int(0.25 * m)
    assert out.select("row_id").distinct().count() == out.count()


def test_augment_rejects_bad_arguments(spark):
    from barflow.plans.bars import bars

    with pytest.raises(ValueError):
        A.augment(bars(spark, sf_dir()), 10, "magic", 1)
    with pytest.raises(ValueError):
        A.augment(bars(spark, sf_dir()), 10, "mixed", None)


def test_comparison_equals_pandas(spark):
    out = P.augmentation_comparison(spark, sf_dir("sf0.001")).toPandas().set_index(["symbol", "column_name"])
    bars = A.complete_bars(P.bars(spark, sf_dir("sf0.001"))).toPandas()
    enlarged = A.augment(P.bars(spark, sf_dir("sf0.001")), 2000, "mixed", P.DEFAULT_SEED).toPandas()
    for side, rows in ("original", bars), ("augmented", enlarged):
        for (symbol, column), r in out.iterrows():
            x = rows.loc[rows.symbol == symbol, column].astype(float)
            assert r[f"{side}_rows"] == len(x) and math.isclose(r[f"{side}_mean"], x.mean(), rel_tol=1e-9) and math.isclose(r[f"{side}_std"], x.std(), rel_tol=1e-9)
    assert (out.mean_diff == (out.augmented_mean - out.original_mean).abs()).all()
