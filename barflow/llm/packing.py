"""Pack token pieces of many documents into few sequences of a fixed capacity.

How many pieces have each length is all that packing needs to know. Patterns of
two to four lengths that fill a sequence are enumerated, and non-negative least
squares fits how often to repeat each so that together they use up the
histogram. The repeats are rounded down, and best fit places what is left. The
resulting plan is as small as the capacity allows however many pieces there
are; every piece finds its place in it by its length and its rank among pieces
of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.tokenizer_files import byte_level_encoding, encode_text
from barflow.session import staged

CAPACITY = 1024
END_ID = 2
#: Rows of one length that are numbered in one task, about.
RANKED_TOGETHER = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of ``capacity`` tokens, the first one shorter if need be.

    Returns one row per piece: the id, ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian unsigned 32-bit). Null and empty texts give the end
    id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(tokenizer)
        encode = partial(encoding.encode, allowed_special="all")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encode_text(encoding, encode, text or ""), END_ID], "<u4")
                    cuts = [0, *range(len(tokens) - (len(tokens) - 1) // capacity * capacity, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(i), piece.append(k), start.append(a), length.append(b - a), ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def full_patterns(histogram: np.ndarray, steps: int = 6) -> np.ndarray:
    """Rows of up to four lengths that fill the capacity; unused places are 0.

    Each length is combined with up to two typical lengths (quantiles of the
    pieces) and the one length that fills the rest.
    """
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram)
    typical = np.unique(np.searchsorted(np.cumsum(histogram), np.linspace(0.02, 0.98, steps) * histogram.sum()))
    sets = [(), *((int(t),) for t in typical), *combinations_with_replacement(typical.tolist(), 2)]
    rows = []
    for more in sets:
        rest = capacity - present - sum(more)
        good = (rest > 0) & (histogram[np.clip(rest, 0, capacity)] > 0)
        row = np.zeros((good.sum(), 4), np.int64)
        row[:, 0], row[:, 1] = present[good], rest[good]
        row[:, 2 : 2 + len(more)] = more
        rows.append(row)
    return np.unique(np.sort(np.concatenate(rows), axis=1), axis=0)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray, passes: int = 400) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats whose lengths add up to the histogram."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    uses = patterns > 0
    goal = (wanted[patterns] * uses).sum(1)
    x = np.full(len(patterns), wanted.sum() / max(1, 4 * len(patterns)))
    for _ in range(passes):
        made = np.bincount(patterns.ravel(), np.repeat(x, 4) * uses.ravel(), minlength=len(wanted))
        x *= goal / np.maximum((made[patterns] * uses).sum(1), 1e-9)
    return x


def best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit of the remaining pieces, longest first; equal sequences are handled as one group with a count."""
    capacity = len(left) - 1
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        for room in sorted(r for r in open_groups if r >= length):
            while count and open_groups.get(room):
                held, n = open_groups[room].pop()
                fits = room // length
                whole = min(n, count // fits)
                if whole:
                    open_groups.setdefault(room - fits * length, []).append((held + (length,) * fits, whole))
                    count -= whole * fits
                if n > whole and 0 < count < fits:
                    open_groups.setdefault(room - count * length, []).append((held + (length,) * count, 1))
                    whole, count = whole + 1, 0
                if n > whole:
                    open_groups[room].append((held, n - whole))
        fits = capacity // length
        if count >= fits:
            open_groups.setdefault(capacity - fits * length, []).append(((length,) * fits, count // fits))
        if count % fits:
            open_groups.setdefault(capacity - count % fits * length, []).append(((length,) * (count % fits), 1))
    return [group for groups in open_groups.values() for group in groups]


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences take each; together they hold every piece of the histogram.

    ``histogram[n]`` is the number of pieces of n tokens, up to the capacity.
    """
    left = np.array(histogram, np.int64)
    left[0] = 0
    done = [((len(left) - 1,), int(left[-1]))] if left[-1] else []
    left[-1] = 0
    if left.any():
        patterns = full_patterns(left)
        repeats = np.floor(fitted_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths, need = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(repeats[i], (left[lengths] // need).min()))
            if n > 0:
                left[lengths] -= n * need
                done.append((tuple(patterns[i][patterns[i] > 0].tolist()), n))
    return done + best_fit(left)


def places(groups: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of (length, first rank, end rank, first sequence, pieces in each sequence, offset of the first)."""
    rows, ranks, sequence = [], {}, 0
    for lengths, n in groups:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each, first = lengths.count(length), ranks.get(length, 0)
            ranks[length] = first + n * each
            rows.append((length, first, ranks[length], sequence, each, offset))
            offset += each * length
        sequence += n
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``; sequences have no gaps and hold ``capacity`` tokens at most.

    ``pieces`` has a column ``length`` between 1 and the capacity, and the
    columns ``order`` tell pieces apart; rows that agree in all of them are
    interchangeable. It is read twice, so it should be a stored table. Pieces
    without a length take no part. An empty table gives an empty result.
    """
    pieces = pieces.where("length > 0")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length
        if length > capacity:
            raise ValueError(f"a piece of {length} tokens is longer than a sequence of {capacity}")
        histogram[length] = n
    shares = int(histogram.max()) // RANKED_TOGETHER + 1
    rows = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    counts = rows.groupBy("length", "share").agg(F.count("*").alias("n"))
    sums = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "share", F.coalesce(F.sum("n").over(sums), F.lit(0)).alias("before"))
    schema = "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long"
    found = pieces.sparkSession.createDataFrame(places(plan(histogram)), schema)
    rank = F.row_number().over(Window.partitionBy("length", "share").orderBy(*order)) - 1
    ranked = rows.withColumn("rank", rank).join(before, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before"))
    # The plan's size is bounded by the capacity, not by the number of pieces.
    placed = ranked.join(F.broadcast(found), ["length"]).where("rank >= first_rank and rank < end_rank")
    return placed.select(
        *[pieces[c] for c in pieces.columns],
        F.expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents: one row per piece with its place and the CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity=capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(staged(pieces, "pieces"), capacity)
