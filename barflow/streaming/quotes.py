"""Clean bars, labels and direction signals that follow quote lines as they arrive.

Structured Streaming keeps the current line of every day in its own state, so
lines may come late, twice or corrected, in any batches, and a stopped stream goes
on from its checkpoint. Clean bars come from a grouped ``max`` per day. Labels and
signals look at neighbouring days, so their state is a whole series, which holds one
line per trading day; a batch derives them anew for the series that it touched.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from barflow.functions.columns import class_name
from barflow.models.tree import score_tree
from barflow.operators.features import BASIC_FEATURES, feature_set
from barflow.operators.indicators import with_indicators
from barflow.plans.trees import load_model, saved_forecast
from barflow.session import scratch_path, staged, streamed_table
from barflow.sources.quotes import QUOTE_SCHEMA, bars_of, current_lines, keyed_lines, quarantine
from barflow.streaming.changes import ChangeTable

SERIES = ["symbol", "venue"]
DAY_KEY = ["symbol", "venue", "trade_date"]
#: A day's lines in order of these columns, nulls first: the last one is current.
DELIVERY = ["loaded_at", "source_file", "close_last", "volume", "open", "high", "low"]
#: Bytes of files that a batch takes together, at least one file; small files then don't cost a batch each.
BATCH_SIZE = 128 << 20
_LINES = "symbol string, venue string, trade_date date, loaded_at timestamp, source_file string, close_last string, volume string, open string, high string, low string"


def labels_of(bars: DataFrame, threshold: float = 0.01) -> DataFrame:
    df = with_indicators(bars, SERIES, threshold=threshold)
    return df.select(*DAY_KEY, "close", "next_close", "fwd_ret", "direction", class_name("direction", 3).alias("direction_name"), "up")


def signals_of(bars: DataFrame, model: PipelineModel) -> DataFrame:
    """The direction that the tree predicts for the latest complete bar of every series."""
    rows = feature_set(bars, "basic", SERIES)
    latest = rows.groupBy(*SERIES).agg(F.max(F.struct("trade_date", *BASIC_FEATURES)).alias("row")).select(*SERIES, "row.*")
    scored = score_tree(model, latest, DAY_KEY)
    return scored.select(*DAY_KEY, "prediction", class_name("prediction", 3).alias("class_name"), "probability")


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """The files under ``source`` as they arrive, so many at a time, or without a number as many as make BATCH_SIZE."""
    size = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_SIZE}
    return spark.readStream.schema(schema).options(**size).parquet(source)


def caught_up(*streams: DataStreamWriter) -> None:
    """Run the streams side by side until they have read all there is; if one fails, so does this."""
    running = [s.trigger(availableNow=True).start() for s in streams]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def bar_table(root: str) -> ChangeTable:
    return ChangeTable(f"{root}/bars", tuple(DAY_KEY))


def run_quote_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = 1) -> None:
    """Read the quote files under ``source`` until caught up, keeping clean bars current and setting bad lines aside.

    ``root`` holds the stream's progress and tables. Calling this again with the
    same folder goes on where the last call stopped, finished or not.
    """
    lines = read_stream(spark, source, QUOTE_SCHEMA, files_per_batch)

    def save(changed: DataFrame, batch_id: int) -> None:
        changed = staged(changed, "batch")
        bar_table(root).append(changed, bars_of(changed), batch_id)

    bars = current_lines(lines).writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/bars-progress")
    bad = quarantine(lines).writeStream.format("parquet").option("path", f"{root}/bad-lines").option("checkpointLocation", f"{root}/bad-lines-progress")
    caught_up(bars, bad)


def latest_lines(lines: pd.DataFrame) -> pd.DataFrame:
    """The current line of every day."""
    return lines.sort_values(["trade_date", *DELIVERY], na_position="first").drop_duplicates("trade_date", keep="last")


def follow_series(key: tuple, lines: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a batch's lines of one series into its state, and return the whole series."""
    held = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else None
    for part in lines:
        held = latest_lines(part if held is None else pd.concat([held, part], ignore_index=True))
    stored = io.BytesIO()
    held.reset_index(drop=True).to_feather(stored)
    state.update((stored.getvalue(),))
    yield held


def run_series_stream(
    spark: SparkSession, source: str, root: str, derive: Callable[[DataFrame], DataFrame], files_per_batch: int | None = 1
) -> None:
    """Keep what ``derive`` makes of the clean bars of whole series current; ``root`` as above."""
    lines = keyed_lines(read_stream(spark, source, QUOTE_SCHEMA, files_per_batch)).where("trade_date is not null")
    series = lines.groupBy(*SERIES).applyInPandasWithState(follow_series, _LINES, "lines binary", "update", GroupStateTimeout.NoTimeout)

    def save(touched: DataFrame, batch_id: int) -> None:
        touched = staged(touched, "batch")
        bars = bars_of(touched.select(*DAY_KEY, F.struct(*DELIVERY).alias("cur")))
        ChangeTable(f"{root}/derived", tuple(SERIES)).append(touched, derive(bars), batch_id)

    caught_up(series.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/derived-progress"))


def streamed_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean bars of the stream in ``root``."""
    return bar_table(root).read(spark)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The bad lines that the stream in ``root`` set aside."""
    schema = quarantine(spark.createDataFrame([], QUOTE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{root}/bad-lines")


def derived_rows(spark: SparkSession, root: str) -> DataFrame:
    """The labels or signals of the stream in ``root``."""
    return ChangeTable(f"{root}/derived", tuple(SERIES)).read(spark)


def quote_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the quote lines into the clean bar table and return its rows once caught up.

    Name the folder ``root`` to resume a stream; without it each call starts a new one.
    """
    root = root or scratch_path(spark, "quote-stream")
    run_quote_stream(spark, streamed_table(data_dir, "quote_history"), root, files_per_batch=None)
    return streamed_bars(spark, root)


def label_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the quote lines, keeping next-day labels of every series current; ``root`` as above."""
    root = root or scratch_path(spark, "label-stream")
    run_series_stream(spark, streamed_table(data_dir, "quote_history"), root, labels_of, files_per_batch=None)
    return derived_rows(spark, root)


def live_direction_signals(spark: SparkSession, data_dir: str, root: str | None = None, model_path: str | None = None) -> DataFrame:
    """Stream the quote lines, keeping the newest direction signal of every series current; ``root`` as above.

    Signals come from the tree saved at ``model_path``; without it, the
    forecast tree is fitted and saved first. The stream never fits a tree.
    """
    root = root or scratch_path(spark, "signal-stream")
    model = load_model(model_path or saved_forecast(spark, data_dir))
    run_series_stream(spark, streamed_table(data_dir, "quote_history"), root, lambda bars: signals_of(bars, model), files_per_batch=None)
    return derived_rows(spark, root)
