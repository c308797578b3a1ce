"""Many L2 logistic models over one table, fitted together.

Models that differ only in the rows they learn from (folds, growing training
sets) share every pass: one Spark job adds up all their gradients and Hessians,
and a Newton step on the driver, in as many dimensions as there are features,
moves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From a batch of rows, which model (column) each row (line) belongs to.
Members = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class LogisticSet:
    """One line per model: means and deviations of its training rows, and weights of standardised features with the intercept last."""

    features: list[str]
    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def inputs(self, x: np.ndarray, model: int) -> np.ndarray:
        return np.hstack([(x - self.means[model]) / self.spreads[model], np.ones((len(x), 1))])


def _values(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns], axis=1)


def summed(rows: DataFrame, size: int, work: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``work``, a vector of ``size`` numbers for each batch, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += work(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["place", "value"])

    found = rows.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found["place"].to_numpy()] = found["value"].to_numpy()
    return out


def standardised(rows: DataFrame, features: list[str], members: Members, models: int) -> LogisticSet:
    """Models with zero weights that know the scale of their rows."""
    d = len(features)
    centre = np.array([float(v or 0) for v in rows.agg(*[F.avg(F.col(c).cast("double")) for c in features]).first()])

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x, m = _values(batch, features) - centre, members(batch).astype(float)
        return np.hstack([m.sum(0)[:, None], m.T @ x, m.T @ x**2]).ravel()

    sums = summed(rows, models * (1 + 2 * d), moments).reshape(models, -1)
    n = np.maximum(sums[:, :1], 1)
    mean = sums[:, 1 : d + 1] / n
    spread = np.sqrt(np.maximum(sums[:, d + 1 :] / n - mean**2, 0))
    return LogisticSet(features, mean + centre, np.where(spread > 0, spread, 1.0), np.zeros((models, d + 1)))


def fit_logistic_set(rows: DataFrame, features: list[str], label: str, members: Members, models: int, c: float = 1.0, steps: int = 50, tolerance: float = 1e-9) -> LogisticSet:
    """Fit every model on its member rows: summed log loss plus half the squared weights over ``c``, the intercept free.

    ``rows`` is read once a step, so it should be a stored table. A step that
    raises a model's loss is halved until it doesn't.
    """
    fitted, k = standardised(rows, features, members, models), len(features) + 1
    penalty = np.append(np.full(k - 1, 1 / c), 0.0)
    size = 1 + k + k * k
    before, losses = fitted.weights, np.full(models, np.inf)
    moves = np.zeros_like(before)
    for _ in range(steps):

        def slopes(batch: pa.RecordBatch, at: LogisticSet = fitted) -> np.ndarray:
            x, y, member = _values(batch, features), _values(batch, [label])[:, 0], members(batch)
            out = np.zeros((models, size))
            for i in np.flatnonzero(member.any(0)):
                held = member[:, i]
                z, t = at.inputs(x[held], i), y[held]
                margin = z @ at.weights[i]
                p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                out[i, 0] = (np.logaddexp(0, margin) - t * margin).sum()
                out[i, 1 : k + 1] = z.T @ (p - t)
                out[i, k + 1 :] = (z.T @ (z * (p * (1 - p))[:, None])).ravel()
            return out.ravel()

        sums = summed(rows, models * size, slopes).reshape(models, size)
        w = fitted.weights
        now = sums[:, 0] + (penalty * w**2).sum(1) / 2
        worse = now > losses + 1e-9 * np.abs(losses)
        hessians = sums[:, k + 1 :].reshape(models, k, k) + np.diag(penalty + 1e-12)
        newton = np.linalg.solve(hessians, (sums[:, 1 : k + 1] + penalty * w)[:, :, None])[:, :, 0]
        moves = np.where(worse[:, None], moves / 2, -newton)
        before, losses = np.where(worse[:, None], before, w), np.where(worse, losses, now)
        fitted = LogisticSet(features, fitted.means, fitted.spreads, before + moves)
        if np.abs(moves).max() < tolerance:
            break
    return fitted


def accuracies(rows: DataFrame, fitted: LogisticSet, label: str, members: Members) -> np.ndarray:
    """Every model's share of right answers on its member rows; NaN without any."""
    models = len(fitted.weights)

    def right(batch: pa.RecordBatch) -> np.ndarray:
        x, y, member = _values(batch, fitted.features), _values(batch, [label])[:, 0], members(batch)
        out = np.zeros((models, 2))
        for i in np.flatnonzero(member.any(0)):
            held = member[:, i]
            up = fitted.inputs(x[held], i) @ fitted.weights[i] > 0
            out[i] = held.sum(), (up == (y[held] == 1)).sum()
        return out.ravel()

    n, good = summed(rows, models * 2, right).reshape(models, 2).T
    return np.divide(good, n, out=np.full(models, np.nan), where=n > 0)
