"""Many direction trees over one table, grown together.

Trees that differ only in the rows they learn from (folds, growing training
sets) share every pass: one Spark job counts the classes on both sides of every
split that the trees consider on one level, picks the best of each node where
the counts meet, and sends only these to the Spark driver. Trees grow
by the rules of ``models.tree.fit_tree``: same limits, weights, thresholds and number of
features per split. Which features a split considers can differ, since MLlib's draws
depend on rounding.

The thresholds of all trees together cut each feature into fine steps. Rows are
stored once as the numbers of their steps, which place them in every tree.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.models.logistic_sets import summed
from barflow.models.tree import N_CLASSES, TreeSettings
from barflow.operators.splits import Folds
from barflow.session import staged

#: Training rows of a tree, about, whose values give the candidates of its splits.
CANDIDATE_ROWS = 10_000
#: Rows handled at once in a task.
CHUNK_ROWS = 100_000


@dataclass
class GrownTree:
    """Nodes in the order they were made, the root first. A split sends rows up to the step ``upto`` to ``left``, others to the node after it."""

    feature: np.ndarray
    upto: np.ndarray
    left: np.ndarray
    rows: np.ndarray  #: training rows by class
    gain: np.ndarray
    weights: np.ndarray  #: of a training row, by class

    @staticmethod
    def root(rows: np.ndarray) -> GrownTree:
        present = rows > 0
        weights = np.divide(rows.sum(), present.sum() * rows, out=np.zeros(N_CLASSES), where=present)
        return GrownTree(np.array([-1]), np.array([0]), np.array([-1]), rows[None, :], np.zeros(1), weights)

    def split(self, node: int, feature: int, upto: int, gain: float, left: np.ndarray) -> tuple[int, int]:
        """Split a leaf, with the rows by class that go left; returns the new leaves."""
        new = len(self.feature)
        self.feature[node], self.upto[node], self.gain[node], self.left[node] = feature, upto, gain, new
        self.feature, self.left = np.append(self.feature, [-1, -1]), np.append(self.left, [-1, -1])
        self.upto, self.gain = np.append(self.upto, [0, 0]), np.append(self.gain, [0.0, 0.0])
        self.rows = np.vstack([self.rows, left, self.rows[node] - left])
        return new, new + 1

    def reached(self, steps: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The last node on the way of each of these rows (lines of ``steps``)."""
        flat, start = steps.ravel(), rows * steps.shape[1]
        # A leaf sends all its rows to itself.
        leaf, node = self.feature < 0, np.zeros(len(rows), np.int64)
        feature, upto = np.where(leaf, 0, self.feature), np.where(leaf, np.iinfo(np.int64).max, self.upto)
        left = np.where(leaf, np.arange(len(leaf)), self.left)
        for _ in range(self.depth):
            node = left.take(node) + (flat.take(start + feature.take(node)) > upto.take(node))
        return node

    @property
    def depth(self) -> int:
        depth = np.zeros(len(self.feature), int)
        for i in np.flatnonzero(self.feature >= 0):
            depth[self.left[i] : self.left[i] + 2] = depth[i] + 1
        return int(depth.max())

    def predictions(self) -> np.ndarray:
        """The class with most weight in each node."""
        return (self.rows * self.weights).argmax(axis=1)

    def importances(self, features: int) -> np.ndarray:
        """Share of each feature in the weighted decrease of impurity; splits that change no prediction don't count."""
        out, predicted = np.zeros(features), self.predictions()
        plain = self.feature < 0
        for i in reversed(range(len(self.feature))):  # children come after their parents
            if plain[i]:
                continue
            a, b = self.left[i], self.left[i] + 1
            if plain[a] and plain[b] and predicted[a] == predicted[b]:
                plain[i], predicted[i] = True, predicted[a]
            else:
                out[self.feature[i]] += self.gain[i] * (self.rows[i] * self.weights).sum()
        return out / out.sum() if out.sum() > 0 else out


def _feature_draws(spark: SparkSession, features: int, settings: TreeSettings) -> Iterator[list[int]]:
    """The features considered at the first split of a tree, the second and so on, as MLlib draws them."""
    chosen, jvm = max(1, math.isqrt(features)), spark.sparkContext._jvm
    seeds = jvm.java.util.Random(settings.seed)
    while True:
        draw, own = jvm.org.apache.spark.util.random.XORShiftRandom(seeds.nextLong()), list(range(chosen))
        for f in range(chosen, features):
            place = int(draw.nextDouble() * (f + 1))
            if place < chosen:
                own[place] = f
        yield own


def split_candidates(values: np.ndarray, weights: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` thresholds between the values, with about the same weight between neighbours."""
    distinct, place = np.unique(values, return_inverse=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(between) <= most:
        return between
    below = np.cumsum(np.bincount(place, weights))
    middle, stride = (below[:-1] + below[1:]) / 2, below[-1] / (most + 1)
    found, i, target = [], 0, stride
    while (i := max(i, int(np.searchsorted(middle, target, "right")))) < len(between):
        found.append(between[i])
        i, target = i + 1, target + stride
    return np.array(found)


def best_splits(counts: np.ndarray, weights: np.ndarray, candidates: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the place of its best split, that split's gain, and the rows by class on its left.

    ``counts`` has the rows by node, considered feature, bin and class; ``candidates`` the
    number of thresholds by node and feature.
    """
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left

    def impurity(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weighted = rows * weights
        total = weighted.sum(axis=-1)
        shares = weighted / np.maximum(total, 1e-300)[..., None]
        return total, 1 - (shares * shares).sum(axis=-1)

    (n, before), (n_left, on_left), (n_right, on_right) = impurity(left[:, :, -1:]), impurity(left), impurity(right)
    gain = before - n_left / n * on_left - n_right / n * on_right
    few = (left.sum(axis=-1) < min_leaf) | (right.sum(axis=-1) < min_leaf)
    gain[few | (np.arange(counts.shape[2]) >= candidates[:, :, None])] = -np.inf
    flat = gain.reshape(len(gain), -1)
    place = flat.argmax(axis=1)
    own = np.arange(len(gain))
    return place, flat[own, place], left.reshape(len(gain), -1, N_CLASSES)[own, place]


@dataclass
class FoldTree:
    """The tree of one fold, and the fold's test rows by label and predicted class."""

    strategy: str
    fold: int
    tree: GrownTree
    tested: np.ndarray

    @property
    def accuracy(self) -> float | None:
        """Share of test rows predicted right; None without training or test rows."""
        return float(self.tested.trace() / self.tested.sum()) if self.tree.rows[0].any() and self.tested.any() else None


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Many rows at a time."""
    kept, size = [], 0
    for batch in batches:
        kept, size = [*kept, batch], size + batch.num_rows
        if size >= CHUNK_ROWS:
            yield pa.Table.from_batches(kept)
            kept, size = [], 0
    if size:
        yield pa.Table.from_batches(kept)


def _values(table: pa.Table | pa.RecordBatch, features: list[str]) -> np.ndarray:
    """A line per feature."""
    return np.stack([table[c].to_numpy() for c in features])


@dataclass(frozen=True)
class _Layout:
    """What the columns of the table hold."""

    features: list[str]
    folds: list[tuple[int, int]]  #: (number of the strategy, fold)

    def trained(self, table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """The places of each fold's training rows; folds without any are left out."""
        for i, folds in groupby(enumerate(self.folds), key=lambda f: f[1][0]):
            first, last = (table[f"_{side}{i}"].to_numpy() for side in ("first", "last"))
            for k, (_, fold) in folds:
                rows = np.flatnonzero((first <= fold) & (fold <= last))
                if len(rows):
                    yield k, rows

    def tested(self, table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """The places of each fold's test rows; folds without any are left out."""
        for i, folds in groupby(enumerate(self.folds), key=lambda f: f[1][0]):
            test = table[f"_test{i}"].to_numpy()
            for k, (_, fold) in folds:
                rows = np.flatnonzero(test == fold)
                if len(rows):
                    yield k, rows


_PART = "fold int, part binary"


def _part(fold: int, part: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([fold], pa.int32()), pa.array([pickle.dumps(part)], pa.binary())], names=["fold", "part"])


def _by_fold(rows: DataFrame, folds: int, work: Callable, finish: Callable) -> dict:
    """``finish(fold, parts)`` for every fold, from the parts that ``work`` makes of each task's rows as (fold, part)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, part in work(batches):
            yield _part(fold, part)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((fold.as_py(), part) for batch in batches for fold, part in zip(batch["fold"], batch["part"]))
        for fold, parts in groupby(found, key=lambda r: r[0]):
            yield _part(fold, finish(fold, (pickle.loads(part.as_py()) for _, part in parts)))

    tasks = min(folds, rows.sparkSession.sparkContext.defaultParallelism)
    parts = rows.mapInArrow(spread, _PART).repartitionById(tasks, F.col("fold") % tasks).sortWithinPartitions("fold")
    return {r["fold"]: pickle.loads(r["part"]) for r in parts.mapInArrow(gather, _PART).collect()}


def _candidates(rows: DataFrame, layout: _Layout, trees: list[GrownTree], settings: TreeSettings) -> dict[int, list[np.ndarray]]:
    """For each fold, the thresholds of every feature."""
    weights = [tree.weights for tree in trees]
    sizes = [int(tree.rows[0].sum()) for tree in trees]

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for table in _chunks(batches):
            x = _values(table, layout.features)
            draw, label = table["_draw"].to_numpy(), table["label"].to_numpy()
            for k, own in layout.trained(table):
                own = own[draw[own] * sizes[k] < max(CANDIDATE_ROWS, settings.max_bins**2)]
                yield k, (x[:, own], weights[k][label[own]])

    def thresholds(fold: int, parts: Iterator[tuple]) -> list[np.ndarray]:
        values, weight = (np.concatenate(side, axis=-1) for side in zip(*parts))
        return [split_candidates(v, weight, min(settings.max_bins, sizes[fold]) - 1) for v in values]

    return _by_fold(rows, len(trees), picked, thresholds)


def _stepped(rows: DataFrame, features: list[str], grid: list[np.ndarray]) -> DataFrame:
    """A stored table with the numbers of each row's steps between the thresholds of ``grid`` instead of its values."""
    kept = [c for c in rows.columns if c not in features and c != "_draw"]
    kind = _step_type(grid)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.stack([np.searchsorted(g, v) for g, v in zip(grid, _values(batch, features))], axis=1).astype(kind)
            width = steps.shape[1] * steps.itemsize
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(steps), [None, pa.py_buffer(steps.tobytes())])
            yield pa.RecordBatch.from_arrays([packed.cast(pa.binary()), *[batch[c] for c in kept]], names=["steps", *kept])

    return staged(rows.mapInArrow(run, ", ".join(["steps binary", *[f"{c} int" for c in kept]])), "tree-steps")


def _step_type(grid: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(len(g) for g in grid))


def _steps(table: pa.Table | pa.RecordBatch, grid: list[np.ndarray]) -> np.ndarray:
    """A line per row."""
    return np.frombuffer(b"".join(table["steps"].to_pylist()), _step_type(grid)).reshape(-1, len(grid))


def _level(
    rows: DataFrame, layout: _Layout, trees: list[GrownTree], grid: list[np.ndarray], marks: dict[int, list[np.ndarray]], considered: dict[int, dict[int, list[int]]], settings: TreeSettings
) -> dict[int, list[tuple]]:
    """The best splits of the nodes in ``considered``, given with their features, for each fold that has any.

    ``marks`` are the places of a fold's own thresholds in the grid.
    """
    bins, per_node = settings.max_bins, max(1, math.isqrt(len(layout.features)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        counts: dict[int, np.ndarray] = {}
        width = max(len(g) for g in grid) + 1
        bin_of = {k: np.concatenate([np.searchsorted(m, np.arange(width)) for m in marks[k]]).astype(np.int16) for k in considered}
        for table in _chunks(batches):
            steps, label = _steps(table, grid), table["label"].to_numpy().astype(np.int64)
            flat = steps.ravel()
            for k, own in layout.trained(table):
                if k not in considered:
                    continue
                nodes = considered[k]
                place = np.full(len(trees[k].feature), -1)
                place[list(nodes)] = np.arange(len(nodes))
                at = place.take(trees[k].reached(steps, own))
                if (at < 0).any():
                    own, at = own[at >= 0], at[at >= 0]
                start, cell = own * steps.shape[1], at * (per_node * bins * N_CLASSES) + label.take(own)
                cells = np.empty((per_node, len(own)), np.int64)
                for slot, features in enumerate(np.array(list(nodes.values())).T):
                    f = features.take(at)
                    cells[slot] = bin_of[k].take(f * width + flat.take(start + f))
                    cells[slot] += slot * bins
                    cells[slot] *= N_CLASSES
                    cells[slot] += cell
                found = np.bincount(cells.ravel(), minlength=len(nodes) * per_node * bins * N_CLASSES).astype(np.int32)
                counts[k] = counts[k] + found if k in counts else found
        yield from counts.items()

    def chosen(fold: int, parts: Iterator[np.ndarray]) -> list[tuple]:
        total = reduce(np.add, (part.astype(np.int64) for part in parts)).reshape(-1, per_node, bins, N_CLASSES)
        features = np.array(list(considered[fold].values()))
        known = np.array([len(m) for m in marks[fold]])
        best = zip(considered[fold], features, *best_splits(total, trees[fold].weights, known[features], settings.min_leaf))
        return [(node, f := int(own[at // bins]), int(marks[fold][f][at % bins]), float(gain), left) for node, own, at, gain, left in best if gain > 0]

    return _by_fold(rows, len(trees), counted, chosen)


def grow_trees(rows: DataFrame, features: list[str], strategies: dict[str, Folds], draw: Column, settings: TreeSettings = TreeSettings()) -> list[FoldTree]:
    """The tree of every fold that has test rows, in the order of strategies and folds.

    ``rows`` is read a few times, so it should be a stored table. ``label`` is an integer without nulls.
    ``draw``, uniform from 0 to 1, picks the rows whose values give the candidates.
    """
    spark, names = rows.sparkSession, list(strategies)
    spans = {f"_{side}{i}": getattr(strategies[name], side) for i, name in enumerate(names) for side in ("first", "last", "test")}
    spans = [F.coalesce(c.cast("int"), F.lit(-1)).alias(name) for name, c in spans.items()]
    values = [F.col(c).cast("double").alias(c) for c in features]
    # A task passes on its counts for all trees, so a few large tasks send less than many small ones.
    rows = rows.select(*values, F.col("label").cast("int").alias("label"), draw.alias("_draw"), *spans).coalesce(4 * spark.sparkContext.defaultParallelism)
    ends = rows.agg(*[F.max(F.greatest(f"_last{i}", f"_test{i}")) for i in range(len(names))]).first()
    layout = _Layout(features, [(i, fold) for i, last in enumerate(ends) for fold in range(-1 if last is None else last + 1)])
    if not layout.folds:
        return []

    def classes(batch: pa.RecordBatch) -> np.ndarray:
        out, label = np.zeros((len(layout.folds), N_CLASSES)), batch["label"].to_numpy()
        for k, own in layout.trained(batch):
            out[k] = np.bincount(label[own], minlength=N_CLASSES)
        return out.ravel()

    counts = summed(rows, len(layout.folds) * N_CLASSES, classes).reshape(-1, N_CLASSES)
    trees = [GrownTree.root(c) for c in counts.astype(np.int64)]
    candidates = _candidates(rows, layout, trees, settings)
    grid = [np.unique(np.concatenate(own)) for own in zip(*candidates.values())] or [np.zeros(0)] * len(features)
    marks = {k: [np.searchsorted(g, c) for g, c in zip(grid, own)] for k, own in candidates.items()}
    rows = _stepped(rows, features, grid)
    draws, drawn, seen = _feature_draws(spark, len(features), settings), [], [0] * len(trees)
    waiting = {k: [0] for k, tree in enumerate(trees) if tree.rows.any()}
    for depth in range(1, settings.max_depth + 1):
        considered = {}
        for k, nodes in waiting.items():
            drawn += islice(draws, max(0, seen[k] + len(nodes) - len(drawn)))
            considered[k] = dict(zip(nodes, drawn[seen[k] :]))
            seen[k] += len(nodes)
        if not considered:
            break
        waiting = {}
        for k, splits in _level(rows, layout, trees, grid, marks, considered, settings).items():
            new = [leaf for split in splits for leaf in trees[k].split(*split)]
            mixed = [leaf for leaf in new if (trees[k].rows[leaf] > 0).sum() > 1]
            if mixed and depth < settings.max_depth:
                waiting[k] = mixed[::-1]  # the order in which MLlib draws their features

    def outcomes(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((len(trees), N_CLASSES**2))
        steps, label = _steps(batch, grid), batch["label"].to_numpy()
        for k, own in layout.tested(batch):
            out[k] = np.bincount(label[own] * N_CLASSES + trees[k].predictions()[trees[k].reached(steps, own)], minlength=N_CLASSES**2)
        return out.ravel()

    tested = summed(rows, len(trees) * N_CLASSES**2, outcomes).astype(np.int64).reshape(-1, N_CLASSES, N_CLASSES)
    found = [FoldTree(names[i], fold, tree, t) for (i, fold), tree, t in zip(layout.folds, trees, tested)]
    return [f for f in found if f.tested.any()]
