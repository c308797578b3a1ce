"""Merkle manifest against a tree built row by row. Changed texts are made up for the test."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from barflow.llm.manifest import audited, missing


def hashed(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed("".join(found[-1][i : i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, i):
    for level in tree[:-1]:
        start = i - i % 3
        yield "".join(level[start:i]), "".join(level[i + 1 : start + 3])
        i //= 3


def plain_audit(rows):
    """Rows are (doc_id, source, lang, n_chars, text, received)."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(*row[:5]), leaf(*row[:4], row[5]), row[0]))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([x[2] for x in sorted(groups[s])]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    for k, s in enumerate(order):
        for i, row in enumerate(sorted(groups[s])):
            proof, node = [*siblings(trees[s], i), *siblings(top, k)], row[3]
            for left, right in proof:
                node = hashed(left + node + right)
            yield row[4], row[2], trees[s][-1][0], top[-1][0], hashed("".join(a + b for a, b in proof)), node, node == top[-1][0]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def same(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit(3)).withColumn("tree", F.lit("x"))
    assert sorted(map(repr, map(tuple, audited(frame, "received").collect()))) == sorted(map(repr, plain_audit(rows)))


def test_groups_of_many_sizes_equal_the_plain_tree(spark):
    sizes = {None: 1, "": 3, "a": 5000, "é": 10, "z": 28, "Z": 2187, "😀": 2188}
    rows = [(i * 7 % n, s, "en", i, f"text {i}\n", f"text {i}" if i % 3 == 0 else f"text {i}\n") for s, n in sizes.items() for i in range(n)]
    same(spark, rows)


def test_nulls_repeated_rows_and_single_rows(spark):
    same(spark, [(1, None, None, None, None, None)])
    same(spark, [(None, "a", None, 1, "x", "y"), (None, "a", None, 1, "x", "y"), (2, "a", "en", 1, "x" * 3_000_000, "x" * 3_000_000), (2, "a", "en", 1, "", None)])
    assert audited(spark.createDataFrame([], SCHEMA), "received").collect() == []


def test_a_block_asks_only_for_what_its_leaves_do_not_give():
    assert list(missing(0, 27, 27)) == []
    assert list(missing(3, 6, 9)) == [(1, 0), (1, 2)]
    assert list(missing(4, 5, 10)) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1)]
