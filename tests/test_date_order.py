from barflow.sources.date_order import clean_mixed_quotes, date_orders
from barflow.sources.quotes import QUOTE_SCHEMA


def lines(spark, dates):
    """Quote lines made up for the test, one for each (venue, date text)."""
    return spark.createDataFrame([("A", venue, day, "1", "1", "1", "1", "1", None, "f") for venue, day in dates], QUOTE_SCHEMA)


DATES = [
    ("M", "01/31/2020"), ("M", " 02/03/2020"), ("M", "2020-05-06"),
    ("D", "31/01/2020"), ("D", "03/02/2020 "), ("D", "2020-05-06"), ("D", "31/31/2020"),
    ("U", "01/02/2020"), ("U", "2020-05-06"), ("U", None),
    (None, "13/01/2020"),
]


def test_order_that_reads_more_dates_wins(spark):
    found = {r["venue"]: tuple(r)[1:] for r in date_orders(lines(spark, DATES)).collect()}
    assert found == {"M": (2, 2, 1, "month_first"), "D": (3, 1, 2, "day_first"), "U": (1, 1, 1, None), None: (1, 0, 1, "day_first")}


def test_bars_of_mixed_venues(spark):
    raw = lines(spark, DATES)
    bars = clean_mixed_quotes(raw, date_orders(raw)).collect()
    assert sorted((str(r["venue"]), str(r["trade_date"]), str(r["date_order"])) for r in bars) == [
        ("D", "2020-01-31", "day_first"), ("D", "2020-02-03", "day_first"), ("D", "2020-05-06", "day_first"),
        ("M", "2020-01-31", "month_first"), ("M", "2020-02-03", "month_first"), ("M", "2020-05-06", "month_first"),
        ("None", "2020-01-13", "day_first"), ("U", "2020-05-06", "None"),
    ]


def test_no_lines(spark):
    raw = spark.createDataFrame([], QUOTE_SCHEMA)
    assert clean_mixed_quotes(raw, date_orders(raw)).count() == 0
