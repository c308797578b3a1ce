"""Reports on models, versions of bars and correlations of series."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from barflow.plans import quotes as Q
from barflow.plans import trees as T
from barflow.session import table_path
from barflow.sources.quotes import bar_versions, clean_quotes, read_quotes
from tests.conftest import normalize, sf_dir


def test_versions_show_the_bars_of_any_past_moment(spark):
    raw = read_quotes(spark, table_path(sf_dir("odd"), "quote_history"))
    versions = bar_versions(raw).cache()
    columns = ["symbol", "venue", "trade_date", "open", "high", "low", "close", "volume"]
    moments = [r[0] for r in raw.select("loaded_at").distinct().orderBy(F.xxhash64("loaded_at")).limit(2).collect()] + [datetime.datetime(2100, 1, 1)]
    for t in moments:
        then = versions.filter((F.col("known_from") <= F.lit(t)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(t))))
        assert normalize(then.select(columns).collect()) == normalize(clean_quotes(raw.filter(F.col("loaded_at") <= F.lit(t))).select(columns).collect())


def test_return_correlation_has_every_pair_once(spark):
    out = Q.return_correlation(spark, sf_dir("sf0.001")).collect()
    assert out and all((r.symbol_a, r.venue_a) < (r.symbol_b, r.venue_b) and r.common_days > 1 for r in out)
    assert len({tuple(r)[:4] for r in out}) == len(out)


def test_walk_forward_folds_share_cuts_and_test_no_row_twice(spark):
    out = T.walk_forward_signals(spark, sf_dir("sf0.001")).toPandas()
    assert len(out) and not out.duplicated(["symbol", "venue", "trade_date"]).any()
    spans = out.groupby("fold").trade_date.agg(["min", "max"])
    assert (spans["max"].iloc[:-1].to_numpy() < spans["min"].iloc[1:].to_numpy()).all()


def test_date_cuts_are_the_earliest_with_enough_rows_before(spark):
    rows = spark.createDataFrame([(datetime.date(2024, 1, d),) for d in (1, 1, 1, 2, 3, 4)], "trade_date date")
    day = lambda d: datetime.date(2024, 1, d)
    assert T.date_cuts(rows, 5) == [day(2), day(2), day(2), day(3), day(4)]
