"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that gives all of them the same length; then the
largest inner product with a query is the nearest vector. Each vector is keyed by
its nearest pivot and its distance to it, and the distances around a pivot are
cut into annuli. By the triangle inequality, an annulus is at least as far from a
query as the gap between its edges and the query's own distance to the pivot. Each
query searches the annuli in order of that gap, in waves that widen fourfold. The
k-th best score so far gives a radius that shrinks from wave to wave, and a query
stops at the first annulus whose gap is above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import staged

PIVOTS = 24
RINGS = 12
#: Rows that pivots and annulus edges are taken from; every row is indexed.
SAMPLE = 5_000
BLOCK = 2_048
#: How many times as many annuli a query searches in a wave as in the one before.
WIDER = 4
#: Rows of one annulus that share a part of it, about; parts are searched by different tasks.
PART = 16 * BLOCK


def whole_numbers(vector: Column, scale: float = 256.0) -> Column:
    """floor(scale * component) for every component, as doubles; null if any component is null or not finite."""
    wide = vector.cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(scale * x).cast("double")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(column), dims))
    out[np.repeat(np.arange(len(column)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return out


class Annuli:
    """Pivots, the edges of the annuli around them, and the length that all vectors are brought to."""

    def __init__(self, sample: np.ndarray, longest: float) -> None:
        self.longest = longest
        self.pivots = self.lifted(np.unique(sample, axis=0)[:: max(1, len(sample) // PIVOTS)][:PIVOTS])
        nearest, distance = self.keys(self.lifted(sample))
        cuts = np.linspace(0, 1, RINGS + 1)[1:-1]
        own = [distance[nearest == p] for p in range(len(self.pivots))]
        self.edges = np.array([np.quantile(d if len(d) else distance, cuts) for d in own])

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([rows, np.sqrt(np.maximum(0, self.longest - (rows * rows).sum(1)))[:, None]])

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(0, square))

    def keys(self, lifted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = self.distances(lifted)
        nearest = far.argmin(1)
        return nearest, far[np.arange(len(far)), nearest]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        nearest, distance = self.keys(self.lifted(rows))
        return nearest * RINGS + (distance[:, None] >= self.edges[nearest]).sum(1)

    def outwards(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query, the cells from the smallest gap to the largest, those of nearer pivots first, and their gaps."""
        far = self.distances(np.hstack([queries, np.zeros((len(queries), 1))]))[:, :, None]
        inner = np.concatenate([np.full((len(self.pivots), 1), -np.inf), self.edges], axis=1)
        outer = np.concatenate([self.edges, np.full((len(self.pivots), 1), np.inf)], axis=1)
        gaps = np.maximum(0, np.maximum(far - outer, inner - far))
        order = np.lexsort((np.broadcast_to(far, gaps.shape).reshape(len(queries), -1), gaps.reshape(len(queries), -1)))
        return order, np.take_along_axis(gaps.reshape(len(queries), -1), order, 1)

    def radius(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far from each query a vector may lie that scores ``least`` or more."""
        square = (queries * queries).sum(1)
        return np.sqrt(np.maximum(0, square + self.longest - 2 * least)) + 1e-3  # above any rounding


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Places of each row's k highest scores, ties to the smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        places = [np.flatnonzero(row >= x) for row, x in zip(scores, least)]
    else:
        places = [np.arange(scores.shape[1])] * len(scores)
    return [p[np.lexsort((ids[p], -row[p]))[:k]] for p, row in zip(places, scores)]


def _searched(pairs: DataFrame, dims: int, k: int, kind: type) -> DataFrame:
    """The k best vectors of every block for each query of the query block it is paired with; components are of ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, least, ids, rows in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids, least = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(least)
                asked, held = (np.frombuffer(side, kind).astype(float).reshape(-1, dims) for side in (q_rows, rows))
                scores = asked @ held.T
                scores[q_ids[:, None] == ids] = -np.inf
                found = [p[row[p] >= max(x, -1e300)] for p, row, x in zip(_best(scores, ids, k), scores, least)]
                n = [len(p) for p in found]
                at = np.concatenate(found).astype(np.int64)
                query = np.repeat(np.arange(len(n)), n)
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[query]), pa.array(ids[at]), pa.array(scores[query, at].astype(np.int64))], names=["query_id", "vec_id", "score"])

    columns = pairs.select("q_ids", "q_rows", "least", "ids", "rows")
    return columns.mapInArrow(run, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the k highest inner products of each query row.

    ``queries`` tells which rows are queries; each is compared with all rows but
    itself. Components are turned into floor(scale * x) first; sums below 2**53
    are exact. Ties go to the smaller id. Vectors that are null or hold null,
    NaN or infinite components take no part, nor do rows without an id. Shorter
    vectors count as filled with zeros. Ids should be unique.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"), queries.alias("asked"))
    rows = staged(rows.where("v is not null"), "vectors")
    schema = "query_id long, rank int, vec_id long, score long"
    largest = F.max(F.greatest(F.array_max("v"), -F.array_min("v")))
    n, dims, longest, top = rows.agg(F.count("*"), F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), largest).first()
    if not n or not dims:
        dims, longest = 1, 0.0
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    drawn = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    annuli = Annuli(_matrix(drawn, dims), longest)
    kind = np.int16 if (top or 0) < 2**15 else np.float64  # the components are whole numbers
    parts = n // (len(annuli.pivots) * RINGS * PART) + 1

    def with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = annuli.cells(_matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))], names=["id", "v", "cell"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()], axis=1)
            ids, matrix = batch.column(0).to_numpy(), _matrix(batch.column(1), dims)
            turns = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(keys) else []
            spans = [(x, min(x + BLOCK, b)) for a, b in zip(turns, [*turns[1:], len(keys)]) for x in range(a, b, BLOCK)]
            columns = [[int(keys[a, 0]) for a, _ in spans], [int(keys[a, 1]) for a, _ in spans], [ids[a:b].tobytes() for a, b in spans], [matrix[a:b].astype(kind).tobytes() for a, b in spans]]
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["cell", "part", "ids", "rows"])

    keyed = rows.select("id", "v").mapInArrow(with_cell, "id long, v array<double>, cell int").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    index = staged(keyed.repartition("cell", "part").sortWithinPartitions("cell", "part").mapInArrow(packed, "cell int, part int, ids binary, rows binary"), "annuli")

    def asking(start: int, stop: int):
        """Queries packed for every cell from place ``start`` to ``stop`` of their order that their radius reaches."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(at, BLOCK)
                    ids, matrix, least = block.column(0).to_numpy(), _matrix(block.column(1), dims), block.column(2).to_numpy()
                    order, gaps = (x[:, start:stop] for x in annuli.outwards(matrix))
                    query, place = np.nonzero(gaps <= annuli.radius(matrix, least)[:, None])
                    cells = order[query, place]
                    used = np.unique(cells)
                    own = [query[cells == c] for c in used]
                    arrays = [pa.array([x[q].tobytes() for q in own], pa.binary()) for x in (ids, matrix.astype(kind), least)]
                    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *arrays], names=["cell", "q_ids", "q_rows", "least"])

        return run

    def unfinished(place: int):
        """Queries whose radius reaches the cell at ``place`` of their order."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(at, BLOCK)
                    matrix, least = _matrix(block.column(1), dims), block.column(2).to_numpy()
                    yield block.filter(pa.array(annuli.outwards(matrix)[1][:, place] <= annuli.radius(matrix, least)))

        return run

    cells = len(annuli.pivots) * RINGS
    asked = rows.where("asked").select("id", "v", F.lit(float("-inf")).alias("least"))
    best, start, width = None, 0, 1
    while True:
        stop = min(start + width, cells)
        wave = asked.mapInArrow(asking(start, stop), "cell int, q_ids binary, q_rows binary, least binary")
        wave = wave.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        # Queries grow with the table and go to many cells, so neither side may be broadcast.
        found = _searched(wave.join(index.hint("merge"), ["cell", "part"]), dims, k, kind)
        best = staged(_ranked(found if best is None else best.drop("rank").unionByName(found), k), "best")
        if stop == cells:
            break
        least = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reached"))
        beaten = asked.join(least, "id", "left").select("id", "v", F.coalesce("reached", "least").alias("least"))
        asked = staged(beaten.mapInArrow(unfinished(stop), "id long, v array<double>, least double"), "unfinished")
        if asked.isEmpty():
            break
        start, width = stop, width * WIDER
    return best.select("query_id", "rank", "vec_id", "score")
