"""Toxic text by a linear model on character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.linear_text import accepted, rated, sampled, vectors
from barflow.session import staged

#: About how many labelled rows of each class a fit takes at most.
FIT_ROWS = 3_000
SIZES = (3, 4, 5)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: An n-gram must occur in so many of the labelled texts to count.
LEAST_TEXTS = 4
#: N-grams whose log-count ratio is nearer to zero tell nothing and are left out.
LEAST_RATIO = 1.5
_FACTORS = np.random.default_rng(20240301).integers(0, 2**63, max(SIZES) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_buckets(text: bytes) -> np.ndarray:
    """Hash bucket of every character n-gram of the lower-cased text; white space counts as one blank."""
    shown = " " + " ".join(text.decode("utf-8", "replace").lower().split()) + " "
    codes = np.frombuffer(shown.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts, total = [], np.zeros(len(codes), np.uint64)
    for k in range(max(SIZES)):
        if k >= len(codes):
            break
        total = total[: len(codes) - k] + codes[k:] * _FACTORS[k]
        if k + 1 in SIZES:
            parts.append(((total * _FACTORS[-1]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.telling = self.weights != 0

    def rate(self, texts: list[bytes]) -> np.ndarray:
        z = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found = ngram_buckets(text)
            found = np.unique(found[self.telling[found]])  # an n-gram counts once a text
            z[i] += self.weights[found].sum(dtype=float)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def log_count_ratios(in_toxic: np.ndarray, in_clean: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Naive Bayes log-count ratio of every bucket from the numbers of texts that hold it; 0 for those that tell nothing."""
    ratio = np.log((in_toxic + 1) / (toxic + 2) / ((in_clean + 1) / (clean + 2))).astype(np.float32)
    ratio[(np.abs(ratio) < LEAST_RATIO) | (in_toxic + in_clean < LEAST_TEXTS)] = 0
    return ratio


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, stands_for: np.ndarray, passes: int = 100, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Logistic regression on n-gram presence times its log-count ratio; ``rows`` are distinct telling buckets of each text,
    and each text counts as the ``stands_for`` labelled ones it was drawn from."""
    toxic = np.asarray(toxic, float)
    share = stands_for / stands_for.sum()
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])
    used = np.flatnonzero(ratio)
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    flat = place[flat]
    scale = ratio[used][flat]
    w, bias = np.zeros(len(used)), 0.0
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for t in range(1, passes + 1):
        z = np.bincount(owner, w[flat] * scale, minlength=len(rows)) + bias
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * share
        g = np.append(np.bincount(flat, off[owner] * scale, minlength=len(used)) + decay * w, off.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
        w, bias = w - step[:-1], bias - step[-1]
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w * ratio[used]
    return Model(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = FIT_ROWS) -> Model | None:
    """Fit on about ``rows`` labelled documents of each class, weighted so that the classes keep their shares among all labels.

    ``labels`` holds ids and 0 or 1; an id with several labels counts as toxic if
    one says so. Spark counts the texts that hold each n-gram bucket; only these
    counts and the telling buckets of each text reach the driver. None where a
    class has no text.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("toxic_label"))
    chosen = sampled(known.where("toxic_label = 1"), id_col, rows).unionByName(sampled(known.where("toxic_label = 0"), id_col, rows))
    of_all, of_chosen = (dict(ids.groupBy("toxic_label").count().collect()) for ids in (known, chosen))
    texts = docs.where(F.length(text_col) > 0).select(id_col, text_col).join(F.broadcast(chosen), id_col)
    texts = staged(texts.select("toxic_label", text_col), "labelled")
    sizes = dict(texts.groupBy("toxic_label").count().collect())
    if len(sizes) < 2:
        return None
    held = vectors(texts, text_col, lambda t: np.unique(ngram_buckets(t)), "int").select("toxic_label", F.explode("vector").alias("bucket"))
    counts = held.groupBy("bucket").agg(F.sum("toxic_label").alias("toxic"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).toArrow()
    in_toxic, in_clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    in_toxic[counts["bucket"]] = counts["toxic"]
    in_clean[counts["bucket"]] = counts["texts"].to_numpy() - counts["toxic"].to_numpy()
    ratio = log_count_ratios(in_toxic, in_clean, sizes[1], sizes[0])
    telling = ratio != 0
    found = vectors(texts, text_col, lambda t: (lambda b: np.unique(b[telling[b]]))(ngram_buckets(t)), "int").toArrow()
    toxic = found["toxic_label"].to_numpy()
    stands_for = np.where(toxic == 1, of_all[1] / of_chosen[1], of_all[0] / of_chosen[0])
    return fit([v.values.to_numpy() for v in found["vector"]], toxic, ratio, stands_for)


def toxicity_scores(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every row: the probability that its text is toxic. Null and empty texts get the score of an empty
    text, and every text gets 0 where no model could be fitted. Other columns are ignored."""
    return rated(docs, id_col, text_col, model.rate if model else lambda texts: np.zeros(len(texts)))


def clean_texts(docs: DataFrame, model: Model | None, least: float, text_col: str = "text") -> DataFrame:
    """The rows whose texts score less than ``least``, unchanged; all rows where no model could be fitted."""
    return accepted(docs, text_col, model.rate, lambda scores: scores < least) if model else docs
