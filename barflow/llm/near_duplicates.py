"""Near-duplicate documents by b-bit MinHash over word shingles.

Every document's set of word shingles is reduced to 512 minima. Groups of the
first 256 form band keys; documents that share a band key become candidates. The
two low bits of each minimum are packed into sixteen longs, and the share of
equal slots, corrected for slots that agree by chance, estimates a pair's
similarity by counting bits. Pairs whose estimate may reach the threshold are
confirmed on the full sets: by 32-bit hashes where these leave no doubt, else by
64-bit hashes taken from the texts anew.

Candidate pairs are never all written out. Documents with equal sets collapse
into one node first. Each bucket then compares its members with one hub, the
member that shares most buckets, which joins nearly every group. Only nodes
that are still apart from the rest of a bucket are compared with all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import staged

MINIMA = 512
#: The first minima, which band keys are made of; the others sharpen estimates.
BANDED = 256
SLOTS_PER_LONG = 32
#: Share of similar pairs that may share no band.
MISS = 1e-5
#: Standard errors below the threshold at which an estimate still sends a pair to the exact test.
MARGIN = 4.0

_CHUNK_BYTES = 2 << 20
_random = np.random.default_rng(20240229)
_MULTIPLIERS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15


def rows_per_band(similarity: float) -> int:
    """The most minima a band may join so that a pair at the threshold shares a band with probability 1 - MISS."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (BANDED // r) <= MISS]
    return max(fits, default=1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of every text's shingles, end to end, and how many each text has."""
    text = b" ".join(texts) + b" "
    data = np.frombuffer(text, np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    word = ~_SPACES[data]
    edge = np.flatnonzero(np.diff(word, prepend=False))
    starts, stops = edge[::2], edge[1::2]
    owner = np.searchsorted(ends, starts, side="right")
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    unscale = _powers(pow(_BASE, -1, 2**64), len(data))
    hashed = _mix((sums[stops] - sums[starts]) * unscale[starts])
    counts = np.bincount(owner, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(counts)))
    # Combining a word with those after it; texts with fewer words than a shingle are one shingle.
    length = np.minimum(counts, words)[owner]
    place = np.arange(len(starts)) - first[owner]
    whole = place + length <= counts[owner]
    joined = np.zeros(len(starts), np.uint64)
    for k in range(words):
        more = np.flatnonzero(whole & (k < length))
        joined[more] = _mix(joined[more] * np.uint64(3) + hashed[more + k] + np.uint64(k + 1))
    sets, sizes = [], np.zeros(len(texts), np.int64)
    for i, (a, n) in enumerate(zip(first[:-1], counts)):
        if n:
            sets.append(np.unique(joined[a : a + max(1, n - words + 1)]))
            sizes[i] = len(sets[-1])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), sizes


def signatures(hashes: np.ndarray, sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of consecutive sets, none of them empty."""
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
    minima = np.empty((MINIMA, len(sizes)), np.uint64)
    buffer = np.empty_like(hashes)
    for k, m in enumerate(_MULTIPLIERS):
        np.multiply(hashes, m, out=buffer)
        minima[k] = np.minimum.reduceat(buffer, starts)
    minima >>= np.uint64(24)
    bands = BANDED // rows
    keys = np.zeros((len(sizes), bands), np.uint64)
    for b in range(bands):
        key = np.full(len(sizes), b, np.uint64)
        for k in range(b * rows, (b + 1) * rows):
            key = _mix(key + minima[k])
        keys[:, b] = key
    packed = np.zeros((len(sizes), MINIMA // SLOTS_PER_LONG), np.uint64)
    for k in range(MINIMA):
        packed[:, k // SLOTS_PER_LONG] |= (minima[k] & np.uint64(3)) << np.uint64(2 * (k % SLOTS_PER_LONG))
    return keys, packed


def _lists(flat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), pa.array(flat))


def set_hashes(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of a 128-bit hash of every set; both are 0 for empty sets."""
    full = sizes > 0
    high, low = np.zeros((2, len(sizes)), np.uint64)
    if full.any():
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1])).astype(np.int64)
        high[full] = np.add.reduceat(_mix(hashes), starts)
        low[full] = np.add.reduceat(_mix(hashes ^ np.uint64(_BASE)), starts)
    return high.view(np.int64), low.view(np.int64)


def _sketch_chunk(ids: pa.Array, texts: list[bytes], words: int, rows: int) -> pa.RecordBatch:
    hashes, sizes = shingle_hashes(texts, words)
    full = sizes > 0
    bands, packed = BANDED // rows, MINIMA // SLOTS_PER_LONG
    keys = np.zeros((0, bands), np.uint64)
    bits = np.zeros((0, packed), np.uint64)
    if full.any():
        keys, bits = signatures(hashes, sizes[full], rows)
    high, low = set_hashes(hashes, sizes)
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(sizes),
            pa.array(high),
            pa.array(low),
            _lists(keys.ravel().view(np.int64), np.where(full, bands, 0)),
            _lists(bits.ravel().view(np.int64), np.where(full, packed, 0)),
            _lists((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes),
        ],
        names=["id", "n_shingles", "set_high", "set_low", "bands", "bits", "shingles"],
    )


def _set_chunk(ids: pa.Array, texts: list[bytes], words: int) -> pa.RecordBatch:
    hashes, sizes = shingle_hashes(texts, words)
    columns = [*(pa.array(h) for h in set_hashes(hashes, sizes)), pa.array(sizes), _lists(hashes.view(np.int64), sizes)]
    return pa.RecordBatch.from_arrays(columns, names=["set_high", "set_low", "n_shingles", "shingles"])


def _by_chunk(docs: DataFrame, id_col: str, text_col: str, make: Callable[[pa.Array, list[bytes]], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``make`` returns for the ids and texts of every few megabytes of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            start, size = 0, 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= _CHUNK_BYTES or i == len(texts) - 1:
                    yield make(batch.column(0).slice(start, i + 1 - start), texts[start : i + 1])
                    start, size = i + 1, 0

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def sketches(docs: DataFrame, id_col: str, text_col: str, words: int, similarity: float) -> DataFrame:
    """One row per document: set size, 128-bit set hash, band keys, packed bits and 32-bit shingle hashes."""
    rows = rows_per_band(similarity)
    schema = "id long, n_shingles long, set_high long, set_low long, bands array<long>, bits array<long>, shingles array<int>"
    return _by_chunk(docs, id_col, text_col, lambda ids, texts: _sketch_chunk(ids, texts, words, rows), schema)


def whole_sets(docs: DataFrame, id_col: str, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """``node``, ``n_shingles`` and 64-bit ``shingles`` of the wanted sets (node, set_high, set_low, first_id)."""
    texts = docs.join(wanted.select("first_id").distinct(), F.col(id_col).cast("long").eqNullSafe(F.col("first_id")), "left_semi")
    schema = "set_high long, set_low long, n_shingles long, shingles array<long>"
    found = _by_chunk(texts, id_col, text_col, lambda ids, part: _set_chunk(ids, part, words), schema)
    return found.join(wanted, ["set_high", "set_low"]).select("node", "n_shingles", "shingles").dropDuplicates(["node"])


def estimate(a: str, b: str) -> Column:
    """Similarity from two packed signatures: the share of equal two-bit slots, less those equal by chance."""
    low = "6148914691236517205L"  # 0b0101...01: one bit for each slot
    terms = []
    for i in range(MINIMA // SLOTS_PER_LONG):
        differ = f"({a}[{i}] ^ {b}[{i}])"
        terms.append(f"bit_count(({differ} | shiftrightunsigned({differ}, 1)) & {low})")
    unequal = F.expr(" + ".join(terms)) / F.lit(float(MINIMA))
    return F.lit(1.0) - unequal * F.lit(4.0 / 3.0)


def least_estimate(similarity: float) -> float:
    """The estimate that a pair at the threshold stays above but for MARGIN standard errors."""
    equal = similarity + (1 - similarity) / 4
    return similarity - MARGIN * (equal * (1 - equal) / MINIMA) ** 0.5 * 4 / 3


def _shared(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their sets and the number of hashes that both have."""
    sets = found.select("node", "n_shingles", "shingles")
    one = sets.select(*[F.col(c).alias(f"a_{c}") for c in sets.columns])
    other = sets.select(*[F.col(c).alias(f"b_{c}") for c in sets.columns])
    both = pairs.join(one, F.col("a") == F.col("a_node")).join(other, F.col("b") == F.col("b_node"))
    total = (F.col("a_n_shingles") + F.col("b_n_shingles")).alias("total")
    return both.select("a", "b", total, F.size(F.array_intersect("a_shingles", "b_shingles")).alias("shared"))


def reaches(shared: Column, similarity: float) -> Column:
    """Whether sets of ``total`` shingles together, so many of them shared, reach the similarity."""
    return 100 * shared >= round(100 * similarity) * (F.col("total") - shared)


def doubt() -> Column:
    """By how much colliding 32-bit hashes can change the shared count, but for about one pair in 10**8 near the limit."""
    expected = F.col("total") * F.col("total") / F.lit(2.0**33)
    return 1 + F.ceil(expected + 20 * F.sqrt(expected))


def confirmed(pairs: DataFrame, found: DataFrame, whole: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity.

    ``found`` has 32-bit hashes of every node. Pairs so close to the limit that
    collisions could decide are compared again on the sets that ``whole``
    returns for a table of nodes.
    """
    counted = _shared(pairs, found).where(reaches(F.col("shared") + doubt(), similarity))
    counted = staged(counted.withColumn("sure", reaches(F.col("shared") - doubt(), similarity)), "counted")
    unsure = counted.where("not sure").select("a", "b")
    nodes = unsure.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    again = _shared(unsure, staged(whole(nodes), "whole-sets")).where(reaches(F.col("shared"), similarity))
    return counted.where("sure").select("a", "b").unionByName(again.select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): nodes share a root if links connect them.

    Each pass points every node at the first of itself and its neighbours in a
    fixed random order, then replaces nodes by what they point at, until no
    link between different nodes is left. Passes are written tables, so no plan
    grows with their number and a lost executor repeats one pass at most.
    """
    edges, roots = staged(links.select("a", "b"), "links"), None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b").alias("h"), "b"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        step = staged(both.groupBy("a").agg(first.alias("best")).select(F.col("a").alias("node"), F.least("best", own)["b"].alias("to")), "steps")
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            moved = step.select(F.col("node").alias("root"), "to")
            roots = staged(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        a, b = step.select(F.col("node").alias("a"), F.col("to").alias("x")), step.select(F.col("node").alias("b"), F.col("to").alias("y"))
        left = edges.join(a, "a").join(b, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        edges = staged(left, "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def hub_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member paired with the bucket's hub: the member whose buckets hold most nodes."""
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    pair = members.join(hubs, "key").where("node <> hub")
    return pair.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def apart_pairs(members: DataFrame, roots: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Pairs in one bucket that no link connects yet and whose estimate may reach the similarity, each pair once.

    In every bucket the nodes outside its largest component are compared with
    all others, so the work follows the nodes left apart, not the bucket's square.
    """
    rooted = members.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = rooted.groupBy("key", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    mixed = staged(rooted.join(main.select("key", "main"), "key").join(found.select("node", "bits", "bands"), "node"), "apart")
    x = mixed.where("root <> main").select("key", *[F.col(c).alias(f"x_{c}") for c in ("node", "root", "bits", "bands")])
    y = mixed.select(F.col("key").alias("y_key"), "main", *[F.col(c).alias(f"y_{c}") for c in ("node", "root", "bits", "bands")])
    first = F.expr("coalesce(" + ", ".join(f"if(x_bands[{i}] = y_bands[{i}], x_bands[{i}], null)" for i in range(BANDED // rows_per_band(similarity))) + ")")
    near = estimate("x_bits", "y_bits") >= least_estimate(similarity)
    once = (F.col("y_root") == F.col("main")) | (F.col("x_node") < F.col("y_node"))
    pair = x.join(y, (F.col("key") == F.col("y_key")) & (F.col("x_root") != F.col("y_root")) & once & near & (first == F.col("key")))
    return pair.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents connected by links of at least ``similarity`` (Jaccard, on word shingles).

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether this row has it).
    A-Z are lower-cased; words are split at ASCII white space. A text with
    fewer than ``words`` words is one shingle. Null, empty and blank texts have
    no shingles and stay on their own. Repeated rows are linked like any equal
    texts. A row without an id can be dropped for others but never names a
    group. Other columns are ignored. ``docs`` is read three times, so it should
    be a stored table.
    """
    found = staged(sketches(docs, id_col, text_col, words, similarity).withColumn("node", F.monotonically_increasing_id()), "sketches")
    key = ["set_high", "set_low"]
    sets = staged(found.where("n_shingles > 0").groupBy(*key).agg(F.min("node").alias("node"), F.min("id").alias("first_id")), "sets")

    def whole(nodes: DataFrame) -> DataFrame:
        return whole_sets(docs, id_col, text_col, words, staged(sets.join(nodes, "node", "left_semi"), "wanted"))

    keys = found.join(sets.select("node"), "node", "left_semi").select("node", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(keys.join(sizes, "key"), "members")

    pairs = hub_pairs(members)
    bits = found.select("node", "bits")
    likely = (
        pairs.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("a_bits")), "a")
        .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("b_bits")), "b")
        .where(estimate("a_bits", "b_bits") >= least_estimate(similarity))
        .select("a", "b")
    )
    roots = components(confirmed(likely, found, whole, similarity))
    late = confirmed(apart_pairs(members, roots, found, similarity), found, whole, similarity)
    for end in "a", "b":
        late = late.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    late_roots = components(late.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))

    merged = (
        sets.join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(late_roots.select(F.col("node").alias("root"), F.col("root").alias("last_root")), "root", "left")
        .select(*key, "first_id", F.coalesce("last_root", "root").alias("root"))
    )
    merged = staged(merged, "merged")
    named = merged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = merged.join(named, "root").select(*key, "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return (
        found.select("id", "n_shingles", *key)
        .join(groups, key, "left")
        .select(F.col("id").alias(id_col), "n_shingles", alone.alias("component_id"), F.col("id").eqNullSafe(alone).alias("kept"))
    )
