from barflow.plans import bars as P
from tests.conftest import assert_same, sf_dir


def test_bar_load_matches_sql(spark, duck):
    assert_same(P.bar_load(spark, sf_dir()), duck(P.BAR_LOAD_SQL), digits=6)


def test_latest_bars_matches_sql(spark, duck):
    assert_same(P.latest_bars(spark, sf_dir()), duck(P.LATEST_BARS_SQL))


def test_forward_labels_matches_sql(spark, duck):
    assert_same(P.forward_labels(spark, sf_dir()), duck(P.FORWARD_LABELS_SQL))


def test_direction_class_shares_matches_sql(spark, duck):
    assert_same(P.direction_class_shares(spark, sf_dir()), duck(P.DIRECTION_CLASS_SHARES_SQL))


import pytest


@pytest.mark.parametrize(
    "name,sql",
    [
        ("daily_returns", "DAILY_RETURNS_SQL"),
        ("moving_averages", "MOVING_AVERAGES_SQL"),
        ("volatility_measures", "VOLATILITY_MEASURES_SQL"),
        ("rsi_14", "RSI_14_SQL"),
        ("bollinger_20", "BOLLINGER_20_SQL"),
        ("trend_factor", "TREND_FACTOR_SQL"),
        ("bar_shape_features", "BAR_SHAPE_FEATURES_SQL"),
        ("ema_macd", "EMA_MACD_SQL"),
    ],
)
def test_indicators_match_sql(spark, duck, name, sql):
    assert_same(getattr(P, name)(spark, sf_dir("odd")), duck(getattr(P, sql), "odd"), digits=5)
