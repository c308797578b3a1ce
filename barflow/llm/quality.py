"""Text quality by positive-unlabelled learning.

Texts known to be good are the positives; all other web text is unlabelled,
good and bad mixed. The classifier minimises the non-negative unbiased risk,
which needs no negatives but the share of good texts among the unlabelled ones.
That share is estimated from the scores that a first fit gives to all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.linear_text import accepted, rated, sampled, vectors

#: About how many rows each side of a fit takes at most.
FIT_ROWS = 8_000

# Kinds of bytes: other, lower case, upper case, digit, blank, line end, sentence mark, beyond ASCII, and symbols by their own kind.
_SYMBOLS = "!#$%&*|<>{}[]=_/\\@^~+"
_KIND = np.zeros(256, np.int64)
for _chars, _k in (("abcdefghijklmnopqrstuvwxyz", 1), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), ("0123456789", 3), (" \t\r", 4), ("\n", 5), (".,;:?'\"()-", 6)):
    _KIND[[ord(c) for c in _chars]] = _k
_KIND[128:] = 7
_KIND[[ord(c) for c in _SYMBOLS]] = 8
_KINDS = 9


def features(texts: list[bytes]) -> np.ndarray:
    """Share of every pair of neighbouring byte kinds, of repeated words and of repeated lines, as square roots."""
    out = np.zeros((len(texts), _KINDS * _KINDS + 4))
    for row, text in zip(out, texts):
        if not text:
            continue
        kinds = _KIND[np.frombuffer(text, np.uint8)]
        pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
        row[: _KINDS * _KINDS] = pairs / len(text)
        words = text.split()
        lines = [x for x in text.split(b"\n") if x.strip()]
        row[-4] = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
        row[-3] = 1 - len(set(lines)) / max(1, len(lines))
        row[-2] = min(1.0, len(text) / max(1, len(words)) / 50)
        row[-1] = 1 / (1 + len(words))
    return np.sqrt(out)


@dataclass
class Model:
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    prior: float

    def rate(self, texts: list[bytes]) -> np.ndarray:
        return _sigmoid(_scaled(features(texts), self.centre, self.spread) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _scaled(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.hstack([np.clip((x - centre) / spread, -8, 8), np.ones((len(x), 1))])


def risk(z_good: np.ndarray, z_mixed: np.ndarray, prior: float) -> tuple[float, float]:
    """Risk of the positives, and the unlabelled risk less what the positives among them add."""
    loss = lambda z: np.logaddexp(0, -z)
    return prior * loss(z_good).mean(), loss(-z_mixed).mean() - prior * loss(-z_good).mean()


def descend(good: np.ndarray, mixed: np.ndarray, prior: float, passes: int = 600, rate: float = 0.02, decay: float = 1e-3) -> np.ndarray:
    """Weights of the least non-negative risk, by Adam.

    While the risk of the negatives is below zero, which no true risk can be,
    the step goes the way that raises it again.
    """
    w = np.zeros(good.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, passes + 1):
        zg, zm = good @ w, mixed @ w
        sg, sm = _sigmoid(zg), _sigmoid(zm)
        negative = (mixed * sm[:, None]).mean(0) - prior * (good * sg[:, None]).mean(0)
        if risk(zg, zm, prior)[1] >= 0:
            g = negative - prior * (good * (1 - sg)[:, None]).mean(0)
        else:
            g = -negative
        g = g + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimated_prior(good: np.ndarray, count_above: Callable[[np.ndarray], tuple[np.ndarray, int]]) -> float:
    """Share of good texts among mixed ones, from the good ones' scores and a count of mixed texts at or above given cuts.

    Above any cut, the mixed texts hold at least the good ones' share of their
    own; the cut with the smallest ratio, allowing for chance, bounds it best.
    """
    cuts = np.quantile(good, np.linspace(0.01, 0.9, 60))
    above_good = np.array([(good >= c).mean() for c in cuts])
    above, mixed = count_above(cuts)
    slack = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(good)) + 1 / np.sqrt(mixed))
    best = np.argmin((above / mixed + slack) / above_good)
    return float(np.clip(above[best] / mixed / above_good[best], 0.01, 0.99))


def fit(g: np.ndarray, u: np.ndarray, count_above: Callable[[Model, np.ndarray], tuple[np.ndarray, int]]) -> Model:
    """Fit on features of trusted good texts and of unlabelled ones; half of the good ones are kept for the estimate of the prior.

    ``count_above`` tells how many of all mixed texts a model scores at or above each cut, and how many there are.
    """
    both = np.vstack([g, u])
    centre, spread = both.mean(0), both.std(0) + 1e-3
    g, u = _scaled(g, centre, spread), _scaled(u, centre, spread)
    # A plain classifier of known against unlabelled texts ranks texts well enough for the estimate.
    ranks = Model(descend(g[::2], u, 0.5, passes=300), centre, spread, 0.5)
    prior = estimated_prior(_sigmoid(g[1::2] @ ranks.weights), lambda cuts: count_above(ranks, cuts)) if len(g) > 1 else 0.5
    return Model(descend(g, u, prior), centre, spread, prior)


def train(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = FIT_ROWS) -> Model | None:
    """Fit on about ``rows`` documents whose ids are in ``trusted`` and as many of all documents.

    Only the features of these texts reach the driver. The share of good texts is
    estimated from counts over all documents. None where there is nothing to
    learn from: no trusted document, or no text at all.
    """
    texts = docs.where(F.length(text_col) > 0).select(id_col, text_col)
    ids = sampled(trusted.select(id_col).distinct(), id_col, rows)  # so few that every task can hold them

    def matrix(part: DataFrame) -> np.ndarray:
        return np.array([r.vector for r in vectors(part, text_col, lambda t: features([t])[0], "double").select("vector").collect()])

    def count_above(model: Model, cuts: np.ndarray) -> tuple[np.ndarray, int]:
        scores = rated(texts, id_col, text_col, model.rate)
        found = scores.agg(F.count("*"), *[F.count_if(F.col("score") >= float(c)) for c in cuts]).first()
        return np.array(found[1:], float), found[0]

    good, mixed = matrix(texts.join(F.broadcast(ids), id_col, "left_semi")), matrix(sampled(texts, id_col, rows))
    return fit(good, mixed, count_above) if len(good) and len(mixed) else None


def quality_scores(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every row: the probability that its text is good. Null and empty texts get the score of an empty
    text, and every text gets 0.5 where no model could be fitted. Other columns are ignored."""
    return rated(docs, id_col, text_col, model.rate if model else lambda texts: np.full(len(texts), 0.5))


def good_texts(docs: DataFrame, model: Model | None, least: float, text_col: str = "text") -> DataFrame:
    """The rows whose texts score at least ``least``, unchanged; all rows where no model could be fitted."""
    return accepted(docs, text_col, model.rate, lambda scores: scores >= least) if model else docs
