"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves. Those of one group form a tree, and the roots of the groups
form another, whose root stands for the whole table. A row's proof is the
digests beside its way up; folding the row into them gives the root again only
if the row is unchanged.

Proofs are made many at a time. A block of neighbouring leaves works out which
nodes its proofs need and its own leaves cannot give, fetches these once, derives
all nodes that its leaves share, and writes out every single proof from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barflow.operators.ranking import sorted_positions
from barflow.session import staged

FANOUT = 3
#: Levels of a tree that one block of leaves spans, and the leaves it holds at most.
BLOCK_LEVELS = 7
BLOCK = FANOUT**BLOCK_LEVELS
#: The tree of the groups' roots; the groups' own trees count from 0.
TOP = -1

_NODES = "tree long, level int, place long, size long, digest string"
_PROOF = "subroot string, root string, proof array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values. Each is preceded by its length in bytes, so that no text can slip into the next value; null is a dash."""

    def marked(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, values)), 256)


def parent(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def up(n: int) -> int:
    """How many nodes lie above ``n`` neighbouring ones that start a run."""
    return -(-n // FANOUT)


def missing(first: int, end: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of every node that proofs of the leaves from ``first`` to ``end`` need and these leaves don't give."""
    level = 0
    while size > 1:
        yield from ((level, p) for p in range(first - first % FANOUT, first))
        yield from ((level, p) for p in range(end, min(size, up(end) * FANOUT)))
        first, end, size, level = first // FANOUT, up(end), up(size), level + 1


def climbed(level: int, block: pa.Table) -> pa.Table:
    """The nodes above a block of neighbouring nodes of one level; ``size`` is how many the whole tree has there."""
    block = block.sort_by("place")
    tree, first, size = (block[c][0].as_py() for c in ("tree", "place", "size"))
    digests, rows = block["digest"].to_pylist(), []
    for k in range(1, BLOCK_LEVELS + 1):
        if size == 1:
            break
        digests = [parent(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        first, size = first // FANOUT, up(size)
        rows += [(tree, level + k, first + i, size, d) for i, d in enumerate(digests)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["tree", "level", "place", "size", "digest"])


def climber(level: int) -> Callable[[pa.Table], pa.Table]:
    return lambda block: climbed(level, block)


def nodes_above(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes above the leaves (tree, place, size, digest) of trees with up to ``largest`` leaves."""
    parts, below, level = [], leaves, 0
    while largest > 1:
        blocks = below.select("tree", "place", "size", "digest", F.expr(f"place div {BLOCK}").alias("block")).groupBy("tree", "block")
        parts.append(staged(blocks.applyInArrow(climber(level), _NODES), "nodes"))
        level, largest = level + BLOCK_LEVELS, -(-largest // BLOCK)
        below = parts[-1].where((F.col("level") == level) & (F.col("size") > 1))
    return reduce(DataFrame.unionByName, parts) if parts else leaves.sparkSession.createDataFrame([], _NODES)


def wanted(trees: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes that every block (tree, size, block) has to fetch."""
    for batch in batches:
        rows = []
        for tree, size, block in zip(batch["tree"].tolist(), batch["size"].tolist(), batch["block"].tolist()):
            rows += [(tree, block, tree, *at) for at in missing(block * BLOCK, min(size, (block + 1) * BLOCK), size)]
            rows += [(tree, block, TOP, *at) for at in missing(tree, tree + 1, trees)]
        yield pd.DataFrame(rows, columns=["tree", "block", "of_tree", "level", "place"])


def proven(trees: int, leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """``row``, roots and proof of every leaf of a block, from the leaves and the fetched nodes alone."""
    leaves = leaves.sort_by("place")
    tree, first, size = (leaves[c][0].as_py() for c in ("tree", "place", "size"))
    known = dict(zip(zip(*(fetched[c].to_pylist() for c in ("of_tree", "level", "place"))), fetched["digest"].to_pylist()))
    digests, places = leaves["digest"].to_pylist(), leaves["place"].to_numpy()
    left, right, steps, roots = [], [], [], []
    for owner in tree, TOP:
        if owner == TOP:
            first, size, places = tree, trees, np.full(len(places), tree)
        level = 0
        while size > 1:
            low, end = first - first % FANOUT, first + len(digests)
            nodes = [known[owner, level, p] for p in range(low, first)] + digests
            nodes += [known[owner, level, p] for p in range(end, min(size, up(end) * FANOUT))]
            steps.append(len(left) + places - low)
            runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
            left += ["".join(run[:i]) for run in runs for i in range(len(run))]
            right += ["".join(run[i + 1 :]) for run in runs for i in range(len(run))]
            digests, first, size, places, level = [parent(run) for run in runs], low // FANOUT, up(size), places // FANOUT, level + 1
        roots.append(digests[0])
    at = pa.array(np.stack(steps, axis=1).ravel() if steps else np.zeros(0, np.int64))
    sides = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(at) for side in (left, right)], names=["left", "right"])
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * len(steps), pa.int32()), sides)
    return pa.table([leaves["row"], *(pa.array([r] * len(places), pa.string()) for r in roots), proofs], names=["row", "subroot", "root", "proof"])


def with_proofs(rows: DataFrame, group_col: str, id_col: str, digest_col: str) -> DataFrame:
    """The rows with ``subroot`` (their group's root), ``root`` and ``proof``; columns of these names are replaced.

    Leaves stand in order of group, then id, then digest, nulls first; rows equal
    in all three are interchangeable. A proof lists, level by level, what lies left and
    right of the node on the row's way up, as joined digests. An empty table
    gives an empty result. A group may hold any share of the rows: places come
    from a distributed sort, and no task holds more than a block of leaves.
    """
    added = StructType.fromDDL(_PROOF)
    held = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in added.names]).alias("row")
    leaves = staged(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), held), "leaves")
    placed = sorted_positions(leaves, ["group", "id", "digest"])
    groups = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = staged(sorted_positions(groups, ["first"], "tree"), "groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()

    leaves = placed.join(groups, placed["group"].eqNullSafe(groups["group"])).select("tree", "size", (F.col("position") - F.col("first")).alias("place"), "digest", "row")
    nodes = nodes_above(leaves, largest or 0)
    subroots = leaves.where("size = 1").select("tree", "digest").unionByName(nodes.where("size = 1").select("tree", "digest"))
    subroots = staged(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), "digest"), "subroots")
    nodes = nodes.unionByName(subroots).unionByName(nodes_above(subroots, trees)).select(F.col("tree").alias("of_tree"), "level", "place", "digest")

    blocks = groups.select("tree", "size", F.explode(F.expr(f"sequence(0L, (size - 1) div {BLOCK})")).alias("block"))
    asked = blocks.mapInPandas(partial(wanted, trees), "tree long, block long, of_tree long, level int, place long")
    fetched = asked.join(nodes, ["of_tree", "level", "place"]).groupBy("tree", "block")
    own = leaves.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    schema = StructType([StructField("row", leaves.schema["row"].dataType), *added])
    return own.cogroup(fetched).applyInArrow(lambda leaves, nodes: proven(trees, leaves, nodes), schema).select("row.*", *added.names)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def audited(docs: DataFrame, received_col: str, values: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check received texts against the manifest of the documents.

    ``received_col`` holds each document's text as it arrived. Returns one row
    per row: ``doc_id``, its ``leaf``, ``subroot`` and ``root``, the SHA-256 of its proof's digests,
    the ``folded_root`` that the received row leads to, and whether it is ``verified``. Nulls
    are values of their own; repeated rows are leaves of their own. Columns not in ``values`` are ignored.
    """
    stored, received = [F.col(c) for c in values], [F.col(received_col if c == "text" else c) for c in values]
    leaves = docs.select("doc_id", "source", digest(*stored).alias("leaf"), digest(*received).alias("received"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    checked = with_proofs(leaves, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("received"), F.col("proof")).alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
