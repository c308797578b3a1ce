"""Spelling variants: words one edit apart, found by pivotal grams.

Every word's bigrams are put in one order, rare ones first. The first three
(and those that tie with the third) are its prefix, and two of them that don't
overlap are its pivots, chosen by dynamic programming so that they are as rare
as can be. One edit spoils one pivot at most, so of two words one edit apart, the
one whose prefix ends earlier keeps a pivot in the other's prefix.

The place of a pivot limits where to look for it. If the edit comes after the
first pivot, both words agree up to and including that pivot; otherwise they
agree from the second pivot on. On the edit's side, they still agree in the first or
in the last signs. So one join on these common parts finds all pairs, and few others.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import staged

LETTERS = r"A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bigrams are counted in so many classes, whatever the alphabet; a class shared by several only blurs how rare they are.
CLASSES = 1 << 16
#: Three bigrams always hold two that don't overlap, and need a word of four letters.
SHORTEST = 4


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``word`` of every maximal run of letters, A-Z lower-cased. Null and empty texts have none; repeated rows count again."""
    runs = F.explode(F.split(F.col(text_col).cast("string"), f"[^{LETTERS}]+"))
    return docs.select(id_col, runs.alias("word")).where("word <> ''").withColumn("word", F.translate("word", _UPPER, _LOWER))


def gram_class(gram: str) -> int:
    return crc32(gram.encode()) % CLASSES


def prefix_and_pivots(word: str, counts: np.ndarray) -> tuple[list[int], int, int]:
    """Places of the word's prefix bigrams, and of its two pivots from left to right."""
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    rarity = [(int(counts[gram_class(g)]), g) for g in grams]
    last = sorted(rarity)[2]
    prefix = [i for i, r in enumerate(rarity) if r <= last]
    # The rarest pivot that ends before each place, carried from left to right.
    best, first = None, None
    for at, i in enumerate(prefix):
        for j in prefix[max(0, at - 2) : at]:
            if j <= i - 2 and (first is None or rarity[j] < rarity[first]):
                first = j
        if first is not None and (best is None or rarity[first][0] + rarity[i][0] < best[0]):
            best = rarity[first][0] + rarity[i][0], first, i
    return prefix, best[1], best[2]


def common_parts(kept: str, rest: str, signs: int = 2) -> list[str]:
    """What a word has in common with every other one that agrees in ``kept`` and is one edit away in ``rest``: one of these parts at least.

    The edit leaves the first or the last signs of the rest alone. Short rests need not hold both, so they go by ``kept`` alone.
    """
    parts = [kept] if len(rest) <= 2 * signs else []
    return parts + [f"{kept} {rest[:signs]}", f"{kept}  {rest[-signs:]}"] if len(rest) >= 2 * signs else parts


def grams_of(words: DataFrame, counts: np.ndarray) -> DataFrame:
    """Keys of every word: common parts for edits after a bigram ("<") and before it (">"), once for its pivots and once for its prefix."""

    def after(word: str, i: int) -> list[str]:
        return common_parts("<" + word[: i + 2], word[i + 2 :])

    def before(word: str, i: int) -> list[str]:
        return common_parts(">" + word[i:], word[:i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, pivotal = [], [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                prefix, a, b = prefix_and_pivots(word, counts)
                own = after(word, a) + before(word, b)
                others = [key for p in prefix for key in after(word, p) + before(word, p)]
                at += [i] * (len(own) + len(others))
                keys += own + others
                pivotal += [True] * len(own) + [False] * len(others)
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.string()), pa.array(pivotal, pa.bool_())], names=["word", "n", "key", "pivotal"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, key string, pivotal boolean")


def neighbours(words: DataFrame) -> DataFrame:
    """Every ordered pair of distinct words (word, n) that are one inserted, deleted or replaced code point apart: word, n, near, near_n."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    found = grams.groupBy((F.crc32(F.encode("gram", "UTF-8")) % CLASSES).alias("class")).count().toArrow()  # CLASSES rows at most
    counts = np.zeros(CLASSES, np.int64)
    counts[found["class"].to_numpy()] = found["count"].to_numpy()

    keys = staged(grams_of(words, counts).withColumn("length", F.length("word")), "grams")
    pivots = keys.where("pivotal").select("key", "word", "n", "length")
    prefixes = keys.where("not pivotal").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("length").alias("near_length"))
    close = (F.abs(F.col("length") - F.col("near_length")) <= 1) & (F.col("word") != F.col("near"))
    pairs = pivots.join(prefixes, "key").where(close & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: the last word that its forms lead to. Each pass doubles how far every word has got."""
    found = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, word_col: str = "word", shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group the spellings of words, given one row per occurrence.

    Words are the distinct ones of ``shortest`` code points or more with ``least``
    occurrences or more. Returns ``word``, its ``form`` (the near word that occurs
    most often, of equals the first in code-point order, if it occurs at least
    ``times`` as often; else null), ``root`` (where forms lead to, itself without one),
    ``n``, ``n_near`` (how many words are near) and ``form_n``. Nulls are no words,
    an empty table gives an empty result, and other columns are ignored.
    """
    if shortest < SHORTEST or times < 2:
        raise ValueError(f"words need {SHORTEST} code points at least, and a form must occur twice as often at least")
    word = F.col(word_col)
    known = staged(words.where(F.length(word) >= shortest).groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = neighbours(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = staged(near.select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")), "near")
    joined = known.join(near, "word", "left").withColumn("formed", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    formed = staged(joined.select("word", F.when(F.col("formed"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("formed"), F.col("form_n")).alias("form_n")), "forms")
    last = roots(formed.where("form is not null"))
    return formed.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
