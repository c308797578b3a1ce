"""Jobs over raw quote lines: clean bars per (symbol, venue) series and their features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.columns import safe_div
from barflow.operators.features import feature_set, incomplete_rows
from barflow.operators.long_series import long_feature_set
from barflow.operators.pair_correlation import pair_correlations
from barflow.operators.series import index_series
from barflow.session import staged, table_path
from barflow.sources import quotes as Q
from barflow.sources.date_order import clean_mixed_quotes, date_orders
from barflow.sources.quotes import distinct_bad_lines, ingest_quotes, ingest_report, quarantine, read_quotes, series_health

KEYS = ["symbol", "venue"]
_log = logging.getLogger(__name__)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_quotes(spark, table_path(data_dir, "quote_history"))


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean typed bar per symbol, venue and trading day from the latest delivery; every run writes a table of its own."""
    return staged(clean_bars(spark, data_dir), "clean-bars")


def import_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars from CSV files of venues that write dates month first or day first, with the order found per venue.

    Venues whose order stays unclear are logged; their slash dates give no bars.
    """
    lines = Q.read_quote_csv(spark, folder)
    orders = staged(date_orders(lines), "date-orders")
    for r in orders.filter("date_order is null and slash_dates > 0").toLocalIterator():
        _log.warning("venue %s: %d of %d slash dates are real read month first, and as many day first", r["venue"], r["month_first"], r["slash_dates"])
    return clean_mixed_quotes(lines, orders)


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each clean bar with the time it was current, as a table of its own."""
    versions = Q.bar_versions(read_quotes(spark, table_path(data_dir, "quote_history")))
    return staged(versions, "bar-versions").select(*KEYS, "trade_date", "known_from", "known_to", "open", "high", "low", "close", "volume")


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the daily returns of every two series move together."""
    before = F.lag("close").over(Window.partitionBy(*KEYS).orderBy("trade_date"))
    returns = clean_bars(spark, data_dir).select(*KEYS, "trade_date", (safe_div("close", before) - 1).alias("ret"))
    pairs = pair_correlations(returns, KEYS, "trade_date", "ret")
    sides = [F.col(f"{side}.{key}").alias(f"{key}_{side}") for side in ("a", "b") for key in KEYS]
    return pairs.select(*sides, F.col("common").alias("common_days"), "corr")


def quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad quote line as delivered, with the reasons it was set aside."""
    return quarantine(read_quotes(spark, table_path(data_dir, "quote_history")))


def quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct bad quote line with its bad columns and source file, for the feed to correct and send again."""
    return staged(distinct_bad_lines(read_quotes(spark, table_path(data_dir, "quote_history"))), "bad-lines")


def quote_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many quote lines were read, bad and superseded, and how many bars they left."""
    return ingest_report(read_quotes(spark, table_path(data_dir, "quote_history")))


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every clean bar in its series, and the series length."""
    return index_series(clean_bars(spark, data_dir), KEYS).select("symbol", "venue", "trade_date", "rn", "n")


def series_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: raw lines, bad and superseded lines, bars and bar problems."""
    return series_health(read_quotes(spark, table_path(data_dir, "quote_history")))


def _features(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feature_set(clean_bars(spark, data_dir), name, KEYS)


def basic_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 features and the three-way direction label per clean quote bar."""
    return _features(spark, data_dir, "basic")


def extended_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 features with RSI and Bollinger position, and the direction label."""
    return _features(spark, data_dir, "extended")


def intraday_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six intraday features and the binary next-day up label."""
    return _features(spark, data_dir, "intraday")


def neural_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """26 features with MACD, RSI, volatility and lags, and the up label."""
    return _features(spark, data_dir, "neural")


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``neural_feature_set``, computed so that a single series may outgrow a task."""
    return long_feature_set(clean_bars(spark, data_dir), "neural", KEYS)


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars kept and dropped as incomplete, per feature set and series."""
    return incomplete_rows(clean_bars(spark, data_dir), KEYS)


# Quote ingest in DuckDB: parse, pick the current line per day, keep it if all five numbers read.
QUOTE_LINES_SQL = r"""
WITH raw AS (
  SELECT *, trim(quote_date) AS qd,
    replace(replace(trim(open), '$', ''), ',', '') AS o_t,
    replace(replace(trim(high), '$', ''), ',', '') AS h_t,
    replace(replace(trim(low), '$', ''), ',', '') AS l_t,
    replace(replace(trim(close_last), '$', ''), ',', '') AS c_t,
    replace(replace(trim(volume), '$', ''), ',', '') AS v_t
  FROM quote_history)
SELECT upper(trim(symbol)) AS symbol, venue,
  CASE WHEN regexp_full_match(qd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(qd, '%m/%d/%Y') AS DATE)
       WHEN regexp_full_match(qd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(qd, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(qd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00')
         THEN CAST(try_strptime(substr(qd, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE) END AS trade_date,
  CASE WHEN regexp_full_match(o_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(o_t AS DOUBLE) END AS open,
  CASE WHEN regexp_full_match(h_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(h_t AS DOUBLE) END AS high,
  CASE WHEN regexp_full_match(l_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(l_t AS DOUBLE) END AS low,
  CASE WHEN regexp_full_match(c_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(c_t AS DOUBLE) END AS close,
  CASE WHEN regexp_full_match(v_t, '[+-]?[0-9]+') THEN TRY_CAST(v_t AS BIGINT) END AS volume,
  loaded_at, source_file, close_last, volume AS volume_text, open AS open_text, high AS high_text, low AS low_text
FROM raw
"""

QUOTE_INGEST_SQL = f"""
WITH lines AS ({QUOTE_LINES_SQL}),
cur AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, venue, trade_date
    ORDER BY loaded_at DESC, source_file DESC, close_last DESC NULLS LAST, volume_text DESC NULLS LAST,
             open_text DESC NULLS LAST, high_text DESC NULLS LAST, low_text DESC NULLS LAST) AS pick
  FROM lines WHERE trade_date IS NOT NULL)
SELECT symbol, venue, trade_date, open, high, low, close, volume, loaded_at FROM cur
WHERE pick = 1 AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL
"""

SERIES_INDEX_SQL = f"""
SELECT symbol, venue, trade_date,
  row_number() OVER (PARTITION BY symbol, venue ORDER BY trade_date) - 1 AS rn,
  count(*) OVER (PARTITION BY symbol, venue) AS n
FROM ({QUOTE_INGEST_SQL})
"""

SERIES_HEALTH_REPORT_SQL = f"""
WITH lines AS ({QUOTE_LINES_SQL}),
per_series AS (
  SELECT symbol, venue, count(*) AS lines,
    count(*) FILTER (WHERE trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                     OR volume IS NULL) AS bad_lines,
    count(*) FILTER (WHERE trade_date IS NOT NULL) - count(DISTINCT trade_date) AS superseded_lines
  FROM lines GROUP BY symbol, venue),
b AS ({QUOTE_INGEST_SQL}),
per_bars AS (
  SELECT symbol, venue, count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*) FILTER (WHERE open = high AND high = low AND low = close) AS flat_bars,
    count(*) FILTER (WHERE volume = 0) AS zero_volume_bars,
    count(*) FILTER (WHERE high < greatest(open, close) OR low > least(open, close) OR high < low) AS ohlc_conflicts
  FROM b GROUP BY symbol, venue)
SELECT s.symbol, s.venue, s.lines, s.bad_lines, s.superseded_lines, coalesce(p.bars, 0) AS bars,
  p.first_date, p.last_date, coalesce(p.flat_bars, 0) AS flat_bars,
  coalesce(p.zero_volume_bars, 0) AS zero_volume_bars, coalesce(p.ohlc_conflicts, 0) AS ohlc_conflicts
FROM per_series s LEFT JOIN per_bars p ON s.symbol = p.symbol AND s.venue = p.venue
"""


def _feature_sql(name: str) -> str:
    from barflow.plans.indicator_sql import feature_set_sql

    return feature_set_sql(QUOTE_INGEST_SQL, KEYS, name)


BASIC_FEATURE_SET_SQL = _feature_sql("basic")
EXTENDED_FEATURE_SET_SQL = _feature_sql("extended")
INTRADAY_FEATURE_SET_SQL = _feature_sql("intraday")
NEURAL_FEATURE_SET_SQL = _feature_sql("neural")


def _incomplete_sql() -> str:
    from barflow.plans.indicator_sql import incomplete_rows_sql

    return incomplete_rows_sql(QUOTE_INGEST_SQL, KEYS)


INCOMPLETE_ROWS_REPORT_SQL = _incomplete_sql()
