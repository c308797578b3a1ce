from barflow.plans import quotes as Q
from tests.conftest import assert_same, sf_dir


def test_quote_ingest_matches_sql(spark, duck):
    assert_same(Q.quote_ingest(spark, sf_dir()), duck(Q.QUOTE_INGEST_SQL))


def test_quote_ingest_on_odd_rows(spark, duck):
    assert_same(Q.quote_ingest(spark, sf_dir("odd")), duck(Q.QUOTE_INGEST_SQL, "odd"))


def test_series_index_matches_sql(spark, duck):
    assert_same(Q.series_index(spark, sf_dir()), duck(Q.SERIES_INDEX_SQL))


def test_series_health_matches_sql(spark, duck):
    assert_same(Q.series_health_report(spark, sf_dir("odd")), duck(Q.SERIES_HEALTH_REPORT_SQL, "odd"))


import pytest


@pytest.mark.parametrize(
    "name,sql",
    [
        ("basic_feature_set", "BASIC_FEATURE_SET_SQL"),
        ("extended_feature_set", "EXTENDED_FEATURE_SET_SQL"),
        ("intraday_feature_set", "INTRADAY_FEATURE_SET_SQL"),
        ("neural_feature_set", "NEURAL_FEATURE_SET_SQL"),
        ("incomplete_rows_report", "INCOMPLETE_ROWS_REPORT_SQL"),
    ],
)
def test_feature_sets_match_sql(spark, duck, name, sql):
    assert_same(getattr(Q, name)(spark, sf_dir()), duck(getattr(Q, sql)), digits=5)
