import datetime

import pytest
from pyspark.sql import functions as F

from barflow.operators.features import with_all_indicators
from barflow.operators.long_series import LOOK_AHEAD, MACD_LOOK_BACK, over_chunks
from barflow.plans import quotes as Q
from tests.conftest import assert_same, sf_dir


def made_up_bars(spark):
    """Bars made up for the test: one series of 5,000 rows, two short ones, and some missing closes and volumes."""
    sizes = spark.createDataFrame([("A", 5000), ("B", 30), (None, 3)], "symbol string, n int")
    bars = sizes.select("symbol", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    draw = F.pmod(F.xxhash64("symbol", "i"), F.lit(1000)) / 1000
    close = 100 + 10 * F.sin(F.col("i") / 50) + draw
    return bars.select(
        "symbol",
        F.date_add(F.lit(datetime.date(2000, 1, 1)), F.col("i")).alias("trade_date"),
        (close - 0.5).alias("open"),
        (close + 1).alias("high"),
        (close - 1).alias("low"),
        close.alias("close"),
        F.when(F.col("i") % 701 != 0, (1000 + 500 * draw).cast("long")).alias("volume"),
    )


def test_chunks_give_what_whole_series_give(spark):
    bars = made_up_bars(spark)
    whole = with_all_indicators(bars, ["symbol"])
    parts = over_chunks(bars, ["symbol"], "trade_date", with_all_indicators, MACD_LOOK_BACK, LOOK_AHEAD, chunk_rows=700)
    assert set(parts.columns) == set(whole.columns)
    assert_same(parts.select(whole.columns), [tuple(r) for r in whole.collect()])


def test_no_task_gets_more_than_a_chunk_and_its_copies(spark):
    def size(rows, keys):
        counts = rows.groupBy("_chunk").agg(F.count("*").alias("held"))
        return rows.join(counts, "_chunk")

    held = over_chunks(made_up_bars(spark), ["symbol"], "trade_date", size, 22, 1, chunk_rows=100)
    assert held.count() == 5033
    assert held.agg(F.max("held")).first()[0] == 100 + 22 + 1


def test_chunks_shorter_than_the_look_back_are_refused(spark):
    with pytest.raises(ValueError):
        over_chunks(made_up_bars(spark), ["symbol"], "trade_date", with_all_indicators, 22, 1, chunk_rows=10)


def test_long_series_features_match_sql(spark, duck):
    assert_same(Q.long_series_features(spark, sf_dir()), duck(Q.NEURAL_FEATURE_SET_SQL), digits=5)
