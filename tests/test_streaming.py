import datetime
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.plans import bars as B
from barflow.plans import quotes as Q
from barflow.plans import signals as SG
from barflow.plans import trees as TR
from barflow.streaming import quotes as QS
from barflow.streaming import scores as SS
from barflow.session import table_path
from barflow.sources.quotes import QUOTE_SCHEMA, quarantine, read_quotes
from barflow.streaming.changes import ChangeTable
from tests.conftest import normalize, sf_dir


def _split_source(spark, name, order, parts=4):
    """Copy a table into several files in arrival order, so the stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="barflow-src-")
    df = spark.read.parquet(table_path(sf_dir(), name)).orderBy(order)
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stopping_append(monkeypatch, after: bool):
    """Make the second batch's first append fail, before or after it is written."""
    append, calls = ChangeTable.append, []

    def stop(table, touched, rows, batch_id):
        calls.append(batch_id)
        if len(calls) != 2:
            return append(table, touched, rows, batch_id)
        if after:
            append(table, touched, rows, batch_id)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(ChangeTable, "append", stop)
    return calls


@pytest.mark.parametrize("after", [False, True])
def test_quote_stream_stopped_in_a_batch_equals_batch_job(spark, monkeypatch, after):
    src = _split_source(spark, "quote_history", "loaded_at")
    root = tempfile.mkdtemp(prefix="barflow-qs-")
    calls = _stopping_append(monkeypatch, after)
    with pytest.raises(StreamingQueryException):
        QS.run_quote_stream(spark, src + "/*", root)
    QS.run_quote_stream(spark, src + "/*", root)
    assert calls == [0, 1, 1, 2, 3]
    assert normalize(QS.streamed_bars(spark, root).collect()) == normalize(Q.quote_ingest(spark, sf_dir()).collect())
    raw = read_quotes(spark, table_path(sf_dir(), "quote_history"))
    assert QS.quarantined_lines(spark, root).count() == quarantine(raw).count()


def test_labels_and_signals_equal_batch_jobs_in_any_order_of_lines(spark, monkeypatch):
    src = _split_source(spark, "quote_history", F.xxhash64("quote_date", "loaded_at"), parts=3)
    _stopping_append(monkeypatch, after=True)
    root = tempfile.mkdtemp(prefix="barflow-ls-")
    with pytest.raises(StreamingQueryException):
        QS.run_series_stream(spark, src + "/*", root, QS.labels_of)
    QS.run_series_stream(spark, src + "/*", root, QS.labels_of)
    bars = Q.quote_ingest(spark, sf_dir())
    assert normalize(QS.derived_rows(spark, root).collect()) == normalize(QS.labels_of(bars).collect())

    model_path, root = TR.saved_forecast(spark, sf_dir()), tempfile.mkdtemp(prefix="barflow-ss-")
    model = TR.load_model(model_path)
    QS.run_series_stream(spark, src + "/*", root, lambda bars: QS.signals_of(bars, model))
    scored = TR.score_bars(Q.basic_feature_set(spark, sf_dir()), model_path).withColumnRenamed("predicted_name", "class_name")
    newest = Window.partitionBy("symbol", "venue").orderBy(F.desc("trade_date"))
    want = scored.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place")
    assert normalize(QS.derived_rows(spark, root).select(want.columns).collect()) == normalize(want.collect())


def test_correction_that_empties_a_series_removes_its_bars_and_labels(spark):
    # made-up quote lines for the test
    day = datetime.datetime(2024, 1, 3)
    line = ("AB", "X", "01/02/2024", "$2.00", "10", "$2.00", "$2.00", "$2.00", day, "a")
    bad = ("AB", "X", "01/02/2024", "n/a", "10", "$2.00", "$2.00", "$2.00", day + datetime.timedelta(days=1), "b")
    src, root = tempfile.mkdtemp(prefix="barflow-src-"), tempfile.mkdtemp(prefix="barflow-qs-")
    for rows, left in ([line], 1), ([bad], 0):
        spark.createDataFrame(rows, QUOTE_SCHEMA).coalesce(1).write.parquet(f"{src}/part{left}")
        QS.run_quote_stream(spark, src + "/*", root)
        QS.run_series_stream(spark, src + "/*", root, QS.labels_of)
        assert QS.streamed_bars(spark, root).count() == QS.derived_rows(spark, root).count() == left


def test_score_stream_equals_batch(spark):
    src = _split_source(spark, "signal_scores", "scored_at")
    root = tempfile.mkdtemp(prefix="barflow-ss-")
    SS.run_score_stream(spark, src + "/*", B.bars(spark, sf_dir()), root)
    got = normalize(SS.streamed_outcomes(spark, root).collect())
    want = normalize(SG.scored_outcomes(spark, sf_dir()).collect())
    assert got == want


def _in_folders(spark, *names):
    """The tables as folders of several files."""
    folder = tempfile.mkdtemp(prefix="barflow-src-")
    for name in names:
        spark.read.parquet(table_path(sf_dir("sf0.001"), name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


def test_quote_stream_reads_a_table_of_several_files(spark):
    folder = _in_folders(spark, "quote_history")
    want = normalize(Q.quote_ingest(spark, folder).collect())
    assert want and normalize(QS.quote_stream_ingest(spark, folder).collect()) == want


def test_label_stream_reads_a_table_of_several_files(spark):
    folder = _in_folders(spark, "quote_history")
    want = normalize(QS.labels_of(Q.quote_ingest(spark, folder)).collect())
    assert want and normalize(QS.label_stream(spark, folder).collect()) == want


def test_signal_stream_reads_a_table_of_several_files(spark):
    folder = _in_folders(spark, "quote_history")
    series = Q.basic_feature_set(spark, folder).select("symbol", "venue").distinct().count()
    assert 0 < series == QS.live_direction_signals(spark, folder).count()


def test_score_stream_reads_a_table_of_several_files(spark):
    folder = _in_folders(spark, "signal_scores", "daily_bars")
    want = normalize(SG.scored_outcomes(spark, folder).collect())
    assert want and normalize(SS.score_outcome_stream(spark, folder).collect()) == want
