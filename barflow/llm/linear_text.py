"""Reading texts as bytes and rating them in tasks, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learned_from(id_col: Column, folds: int, held_out: int) -> Column:
    """False for the rows whose labels stay unseen: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds != held_out


def rated(docs: DataFrame, id_col: str, text_col: str, rate: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``score`` of every row's whole text; ``rate`` takes UTF-8 texts, a few at a time, null as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [rate([(t or "").encode() for t in batch.column(1).slice(at, 256).to_pylist()]) for at in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores).astype(float) if scores else [], pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)


def accepted(docs: DataFrame, text_col: str, rate: Callable[[list[bytes]], np.ndarray], accept: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose scores ``accept`` finds good; no row moves to another task."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array(accept(rate([(t or "").encode() for t in part.column(place).to_pylist()]))))

    return docs.mapInArrow(run, docs.schema)


def sampled(rows: DataFrame, id_col: str, n: int) -> DataFrame:
    """About ``n`` of the rows, all if there are fewer, chosen by a hash of the id: the same ones at every run."""
    share = min(1.0, n / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def vectors(docs: DataFrame, text_col: str, make: Callable[[bytes], np.ndarray], kind: str) -> DataFrame:
    """The rows with ``vector`` (an array of ``kind``: int or double) in place of their text."""
    others = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([make((t or "").encode()) for t in batch.column(len(others)).to_pylist()], pa.list_(pa.int32() if kind == "int" else pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=[*others, "vector"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, F.col(text_col).cast("string")).mapInArrow(run, f"{schema}, vector array<{kind}>")
