import pytest
from pyspark.sql import functions as F

from barflow.plans import bars as B
from barflow.plans import quotes as Q
from barflow.session import table_path
from barflow.sources.quotes import parse_trade_date, read_quote_csv
from tests.conftest import sf_dir


def test_quote_load_report_accounts_for_every_line(spark):
    report = Q.quote_load_report(spark, sf_dir("odd")).first()
    assert report["lines_read"] == spark.read.parquet(table_path(sf_dir("odd"), "quote_history")).count()
    assert report["kept_bars"] == Q.quote_ingest(spark, sf_dir("odd")).count()
    bad = Q.quarantined_quotes(spark, sf_dir("odd"))
    assert report["bad_lines"] == bad.count() > 0
    assert bad.filter("reason = ''").count() == 0


def test_bar_load_report(spark):
    raw = spark.read.parquet(table_path(sf_dir("odd"), "daily_bars"))
    report = B.bar_load_report(spark, sf_dir("odd")).first()
    assert report["rows_read"] == raw.count()
    assert report["repeated_rows"] == raw.count() - raw.distinct().count()
    assert report["nan_close"] == raw.filter("isnan(close)").count()


def test_quarantine_explains_every_bad_line(spark):
    bad = Q.quote_quarantine(spark, sf_dir("odd")).cache()
    assert bad.agg(F.sum("copies")).first()[0] == Q.quote_load_report(spark, sf_dir("odd")).first()["bad_lines"]
    assert bad.filter("reasons = ''").count() == 0 and bad.drop("copies").distinct().count() == bad.count()
    day = parse_trade_date(F.col("quote_date"))
    blocked = bad.filter("blocks_bar").select(F.upper(F.trim("symbol")).alias("symbol"), "venue", day.alias("trade_date"))
    assert blocked.count() > 0 and blocked.filter("trade_date is null").count() == 0
    assert blocked.join(Q.quote_ingest(spark, sf_dir("odd")), ["symbol", "venue", "trade_date"]).count() == 0


def test_quote_csv_needs_a_close_column(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text("Date,Open,High,Low,Volume,symbol,venue,loaded_at,source_file\n1,1,1,1,1,a,b,,c\n")
    with pytest.raises(ValueError):
        read_quote_csv(spark, str(tmp_path))
