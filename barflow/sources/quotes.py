"""Raw quote lines to clean daily bars.

Feeds deliver one text line per (symbol, venue, trading day), sometimes twice,
sometimes late and sometimes restated by a backfill. The clean bar of a day is
the line with the latest ``loaded_at`` (then the greatest ``source_file``, then
the greatest ``close_last`` text). A bad current line yields no bar; an older
line never replaces it.

The winner per day is a grouped ``max`` over a struct, so Spark aggregates each
map task's lines before the shuffle: repeated copies of a line collapse before
they travel, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from barflow.functions.columns import parse_decimal, parse_whole
from barflow.sources.files import resolve_column, trim_headers

QUOTE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("venue", StringType()),
        StructField("quote_date", StringType()),
        StructField("close_last", StringType()),
        StructField("volume", StringType()),
        StructField("open", StringType()),
        StructField("high", StringType()),
        StructField("low", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

SERIES_KEYS = ["symbol", "venue"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUOTE_SCHEMA).parquet(path)


def _char(s: Column, i: int) -> Column:
    return F.substring(s, i, 1)


def parse_trade_date(c: Column) -> Column:
    """Trading day from MM/dd/yyyy, yyyy-MM-dd or 'yyyy-MM-dd HH:mm:ss+00:00'; null if impossible.

    The layout is chosen by length and separator positions; the strict
    formatter then rejects non-digits and impossible days.
    """
    s = F.trim(c)
    n = F.length(s)
    us = (n == 10) & (_char(s, 3) == "/") & (_char(s, 6) == "/")
    iso = (n == 10) & (_char(s, 5) == "-") & (_char(s, 8) == "-")
    stamp = (n == 25) & (_char(s, 5) == "-") & (_char(s, 8) == "-") & (_char(s, 11) == " ") & s.endswith("+00:00")
    return (
        F.when(us, F.try_to_date(s, "MM/dd/yyyy"))
        .when(iso, F.try_to_date(s, "yyyy-MM-dd"))
        .when(stamp, F.to_date(F.try_to_timestamp(F.substring(s, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))))
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Type every line: clean symbol, trading day and the five numbers, with validity flags."""
    parsed = raw.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        "venue",
        parse_trade_date(F.col("quote_date")).alias("trade_date"),
        parse_decimal("open").alias("open_v"),
        parse_decimal("high").alias("high_v"),
        parse_decimal("low").alias("low_v"),
        parse_decimal("close_last").alias("close_v"),
        parse_whole("volume").alias("volume_v"),
        "close_last",
        "loaded_at",
        "source_file",
        "quote_date",
        F.col("open").alias("open_text"),
        F.col("high").alias("high_text"),
        F.col("low").alias("low_text"),
        F.col("volume").alias("volume_text"),
    )
    numbers_ok = (
        F.col("open_v").isNotNull()
        & F.col("high_v").isNotNull()
        & F.col("low_v").isNotNull()
        & F.col("close_v").isNotNull()
        & F.col("volume_v").isNotNull()
    )
    return parsed.withColumns(
        {"day_ok": F.col("trade_date").isNotNull(), "numbers_ok": numbers_ok}
    ).withColumn("bad", ~(F.col("day_ok") & F.col("numbers_ok")))


def _delivery_order() -> Column:
    """Ordering struct: which line of a day is current (largest wins)."""
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("source_file").alias("source_file"),
        F.col("close_last").isNotNull().alias("has_close_text"),
        F.col("close_last").alias("close_last"),
        F.col("volume_text").alias("volume_text"),
        F.col("open_text").alias("open_text"),
        F.col("high_text").alias("high_text"),
        F.col("low_text").alias("low_text"),
        F.col("numbers_ok").alias("numbers_ok"),
        F.col("open_v").alias("open"),
        F.col("high_v").alias("high"),
        F.col("low_v").alias("low"),
        F.col("close_v").alias("close"),
        F.col("volume_v").alias("volume"),
    )


def day_groups(lines: DataFrame) -> DataFrame:
    """One row per (symbol, venue, trade_date) holding the current line and line counts.

    Lines with a bad day form their own group with a null trade_date so that
    reports can count them in the same pass.
    """
    return lines.groupBy("symbol", "venue", "trade_date").agg(
        F.max(_delivery_order()).alias("cur"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("bad")).alias("n_bad"),
    )


def _text_order() -> Column:
    """The delivery order over the raw line alone (largest wins).

    It ranks lines exactly as ``_delivery_order`` does: the parsed numbers that
    follow the texts there are functions of those texts and never break a tie.
    """
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("source_file").alias("source_file"),
        F.col("close_last").isNotNull().alias("has_close_text"),
        F.col("close_last").alias("close_last"),
        F.col("volume").alias("volume"),
        F.col("open").alias("open"),
        F.col("high").alias("high"),
        F.col("low").alias("low"),
    )


def keyed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their series and trading day parsed, null for a bad day."""
    return raw.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        "venue",
        parse_trade_date(F.col("quote_date")).alias("trade_date"),
        "loaded_at",
        "source_file",
        "close_last",
        "volume",
        "open",
        "high",
        "low",
    )


def current_lines(raw: DataFrame) -> DataFrame:
    """The current raw line of every (symbol, venue, trade_date) whose day parses.

    Only the key is parsed before the shuffle; repeated and superseded lines
    collapse in the map-side partial aggregation, and the numbers of the
    winners alone are parsed afterwards.
    """
    return keyed_lines(raw).filter(F.col("trade_date").isNotNull()).groupBy(*SERIES_KEYS, "trade_date").agg(
        F.max(_text_order()).alias("cur")
    )


def bars_of(current: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The bars of current lines whose five numbers all parse, with the columns ``more``."""
    bars = current.select(
        *SERIES_KEYS,
        "trade_date",
        parse_decimal("cur.open").alias("open"),
        parse_decimal("cur.high").alias("high"),
        parse_decimal("cur.low").alias("low"),
        parse_decimal("cur.close_last").alias("close"),
        parse_whole("cur.volume").alias("volume"),
        F.col("cur.loaded_at").alias("loaded_at"),
        *more,
    )
    return bars.filter(
        F.col("open").isNotNull()
        & F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
        & F.col("volume").isNotNull()
    )


def clean_quotes(raw: DataFrame) -> DataFrame:
    """One clean bar per (symbol, venue, trade_date) from raw quote lines.

    A day keeps its bar only when all five numbers of its current line parse.
    """
    return bars_of(current_lines(raw))


def ingest_quotes(spark: SparkSession, path: str) -> DataFrame:
    return clean_quotes(read_quotes(spark, path))


def bad_line_reason(lines: DataFrame) -> Column:
    checks = [
        (~F.col("day_ok"), "bad_date"),
        (F.col("open_v").isNull(), "bad_open"),
        (F.col("high_v").isNull(), "bad_high"),
        (F.col("low_v").isNull(), "bad_low"),
        (F.col("close_v").isNull(), "bad_close"),
        (F.col("volume_v").isNull(), "bad_volume"),
    ]
    return F.concat_ws(",", *[F.when(c, F.lit(name)) for c, name in checks])


def quarantine(raw: DataFrame) -> DataFrame:
    """Every bad line, as delivered, with the reasons it was set aside."""
    lines = parse_lines(raw)
    return lines.filter("bad").select(
        "symbol",
        "venue",
        "quote_date",
        "close_last",
        F.col("volume_text").alias("volume"),
        F.col("open_text").alias("open"),
        F.col("high_text").alias("high"),
        F.col("low_text").alias("low"),
        "loaded_at",
        "source_file",
        bad_line_reason(lines).alias("reason"),
    )


def ingest_report(raw: DataFrame) -> DataFrame:
    """Lines read, bad, superseded and kept, in one aggregation pass."""
    groups = day_groups(parse_lines(raw))
    has_day = F.col("trade_date").isNotNull()
    return groups.agg(
        F.sum("n_lines").alias("lines_read"),
        F.sum("n_bad").alias("bad_lines"),
        F.sum(F.when(has_day, F.col("n_lines") - 1).otherwise(0)).alias("superseded_lines"),
        F.count_if(has_day & F.col("cur.numbers_ok")).alias("kept_bars"),
    )


def series_health(raw: DataFrame) -> DataFrame:
    """Per series: lines, bad and superseded lines, bars, date range and bar problems."""
    groups = day_groups(parse_lines(raw))
    has_day = F.col("trade_date").isNotNull()
    is_bar = has_day & F.col("cur.numbers_ok")
    o, h, lo, c, v = (F.col(f"cur.{n}") for n in ["open", "high", "low", "close", "volume"])
    conflict = (h < F.greatest(o, c)) | (lo > F.least(o, c)) | (h < lo)
    return groups.groupBy("symbol", "venue").agg(
        F.sum("n_lines").alias("lines"),
        F.sum("n_bad").alias("bad_lines"),
        F.sum(F.when(has_day, F.col("n_lines") - 1).otherwise(0)).alias("superseded_lines"),
        F.count_if(is_bar).alias("bars"),
        F.min(F.when(is_bar, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(is_bar, F.col("trade_date"))).alias("last_date"),
        F.count_if(is_bar & (o == h) & (h == lo) & (lo == c)).alias("flat_bars"),
        F.count_if(is_bar & (v == 0)).alias("zero_volume_bars"),
        F.count_if(is_bar & conflict).alias("ohlc_conflicts"),
    )


def bar_versions(raw: DataFrame) -> DataFrame:
    """Every version of each clean bar, with the time from which and until which it was current.

    At any past moment, the versions current then are the clean bars of the lines
    delivered by then. A bad line ends the version before it and has none of its own.
    """
    days = [*SERIES_KEYS, "trade_date"]
    keyed = keyed_lines(raw).filter(F.col("trade_date").isNotNull())
    winners = keyed.groupBy(*days, F.col("loaded_at").alias("known_from")).agg(F.max(_text_order()).alias("cur"))
    until = F.lead("known_from").over(Window.partitionBy(*days).orderBy("known_from"))
    spans = winners.select(F.col("known_from").alias("loaded_at"), until.alias("known_to"), *days, "cur")
    return bars_of(spans, ["known_to"]).withColumnRenamed("loaded_at", "known_from")


def distinct_bad_lines(raw: DataFrame) -> DataFrame:
    """Every distinct bad line as stored, its copies, its bad columns, and whether it keeps its day from having a bar."""
    columns = raw.columns
    checks = {
        "quote_date": parse_trade_date(F.col("quote_date")),
        "open": parse_decimal("open"),
        "high": parse_decimal("high"),
        "low": parse_decimal("low"),
        "close_last": parse_decimal("close_last"),
        "volume": parse_whole("volume"),
    }
    reasons = F.concat_ws(",", *[F.when(parsed.isNull(), F.lit(name)) for name, parsed in checks.items()])
    bad = raw.withColumn("reasons", reasons).filter("reasons <> ''").groupBy(*columns, "reasons").agg(F.count("*").alias("copies"))
    keyed = bad.withColumns({"_symbol": F.upper(F.trim("symbol")), "_day": checks["quote_date"], "_line": _text_order()})
    now = current_lines(raw).select(F.col("symbol").alias("now_symbol"), F.col("venue").alias("now_venue"), "trade_date", "cur")
    same = F.col("_symbol").eqNullSafe(F.col("now_symbol")) & F.col("venue").eqNullSafe(F.col("now_venue")) & (F.col("_day") == F.col("trade_date"))
    blocks = F.coalesce(F.col("_line").eqNullSafe(F.col("cur")) & F.col("trade_date").isNotNull(), F.lit(False))
    return keyed.join(now, same, "left").select(*columns, "copies", "reasons", blocks.alias("blocks_bar"))


def read_quote_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Quote lines from headered CSV files whose column order, header padding and name of the close column may differ.

    Files are grouped by their header line, which takes a first pass over them,
    and each group is read by column name. A file without a close column is an error.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    numbered = lines.filter("file_block_start = 0").withColumn("line", F.monotonically_increasing_id())
    headers = numbered.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    out = None
    for _, files in headers.groupBy("header").agg(F.collect_list("file_path")).collect():
        reader = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        part = resolve_column(trim_headers(reader.csv(files)), ["Close/Last", "Close", "close"], "close_last")
        part = part.withColumnsRenamed({"Date": "quote_date", "Volume": "volume", "Open": "open", "High": "high", "Low": "low"})
        part = part.select(*[F.col(f.name).cast(f.dataType) for f in QUOTE_SCHEMA])
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], QUOTE_SCHEMA) if out is None else out
