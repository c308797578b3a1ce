"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barflow.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, words):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def brute(rows, words):
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random():.6f}"
    return " ".join(words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "É é", "é É"]
    for size, copies in ((120, 150), (60, 40), (400, 20), (12, 30)):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(1 + size // 12)) for _ in range(copies)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [passage + " " + " ".join(f"z{rng.random():.5f}" for _ in range(40)) for _ in range(60)]
    texts += [texts[-1]] * 25 + [texts[20].upper()]
    rng.shuffle(texts)
    rows = [(3 * i + 7, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "a clashing name") for i, t in rows], SCHEMA).repartition(5)
    got = {r[0]: (r[1], r[2], r[3]) for r in nd.near_duplicates(df, words=4).collect()}
    assert got == brute(rows, 4)


def test_chain_of_links_is_one_group(spark):
    words = [f"c{i}" for i in range(100)]
    rows = [(i, " ".join(words[2 * i :] + [f"tail{j}" for j in range(2 * i)])) for i in range(30)]
    got = {r[0]: (r[1], r[2], r[3]) for r in nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows, 5)
    assert {v[1] for v in got.values()} == {0}


def test_pairs_at_the_limit_are_decided_by_whole_sets(spark, monkeypatch):
    # Made-up 32-bit hashes that collide: each set's first ones are all alike, so counts come out too low.
    made = nd._sketch_chunk

    def colliding(*settings):
        batch = made(*settings)
        lists = [[0] * min(2, len(x)) + x[2:] for x in batch.column("shingles").to_pylist()]
        return batch.set_column(6, "shingles", pa.array(lists, pa.list_(pa.int32())))

    monkeypatch.setattr(nd, "_sketch_chunk", colliding)
    same = [f"s{i}" for i in range(83)]
    ends = [[f"{side}{i}" for i in range(n)] for side, n in (("a", 10), ("b", 10), ("c", 11))]
    rows = [(i, " ".join(same + end)) for i, end in enumerate(ends)] + [(None, " ".join(same + [f"d{i}" for i in range(10)]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: r[2] for r in nd.near_duplicates(df, words=4).collect()}
    assert got == {0: 0, 1: 0, 2: 2, None: 0}


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    rows = [(4, text), (4, text), (4, "another text altogether here now"), (None, text), (None, None), (2, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r[0], r[2], r[3]) for r in nd.near_duplicates(df).collect()), key=repr)
    assert got == sorted([(4, 2, False), (4, 2, False), (4, 4, True), (None, 2, False), (None, None, True), (2, 2, True)], key=repr)
    assert nd.near_duplicates(df.where(F.lit(False))).count() == 0


def test_long_text_and_estimates():
    rng = np.random.default_rng(1)
    words = [b"w%d" % i for i in rng.integers(0, 10**9, 60_000)]
    other = words[6_000:]
    hashes, sizes = nd.shingle_hashes([b" ".join(words), b" ".join(other)], 5)
    assert list(sizes) == [59_996, 53_996]
    assert len(np.intersect1d(hashes[: sizes[0]], hashes[sizes[0] :])) == 53_996
    _, bits = nd.signatures(hashes, sizes, nd.rows_per_band(0.8))
    slots = [(int(x) >> (2 * k)) & 3 for x in bits[0] for k in range(32)], [(int(x) >> (2 * k)) & 3 for x in bits[1] for k in range(32)]
    equal = np.mean(np.equal(*slots))
    assert abs((equal - 0.25) / 0.75 - 0.9) < 0.08
