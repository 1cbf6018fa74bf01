"""Near-duplicate documents by SetSketch registers, exact on the shingle sets.

1. Every text becomes its set of word shingles and a SetSketch: per register
   the smallest of exponentially distributed hashes, truncated to powers of a
   base. Registers of a union are the register-wise extremes, and two
   registers are equal with about the Jaccard similarity of the sets.
2. Registers are banded. Texts that share a band value meet in the family of
   the smallest text with that value, so a pair meets at least once if any
   band agrees (for similarity 0.8 all but about 2 in 100,000 pairs do).
3. Families are compared in blocks of bounded size. The similarity of each
   pair is estimated jointly from both sketches and set sizes by maximum
   likelihood; pairs far below the threshold end here.
4. The rest is confirmed on the full shingle sets. A block returns at most one
   link per text (a spanning forest), never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import bytetext
from staycast.llm.graph import components
from staycast.llm.storage import stored

BANDS, ROWS = 36, 6
REGISTERS = BANDS * ROWS
#: SetSketch base and rate: registers this fine lose almost nothing against exact minima.
BASE, RATE = 1.001, 20.0
#: Texts of a family that are compared with one another at a time.
BLOCK = 512
#: Standard errors below the threshold at which an estimate rules a pair out.
SLACK = 5.0

_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 2**63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    for first, end, data, offsets in bytetext.blocks(texts):
        hashes, firsts = bytetext.words(data, offsets)
        whole = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for place in range(width):
            whole += hashes[place: place + len(whole)] * _PLACES[place]
        whole = bytetext.mix(whole)
        for begin, stop in zip(firsts[:-1], firsts[1:], strict=True):
            if stop - begin >= width:
                yield np.unique(whole[begin: stop - width + 1])
            elif stop > begin:
                part = hashes[begin:stop] * _PLACES[width: width + stop - begin]
                yield bytetext.mix(np.array([part.sum(dtype=np.uint64)]))
            else:
                yield hashes[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    high, low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None], shingles.astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (high[at: at + 512] * _MULTIPLIERS + low[at: at + 512]).min(axis=0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketches(width: int):
    places = _PLACES[:ROWS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, registers, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if not len(shingles):
                    registers.append(None)
                    bands.append(None)
                    continue
                values = sketch(shingles)
                registers.append(values.tobytes())
                keys = (values.reshape(BANDS, ROWS) * places).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                bands.append(bytetext.mix(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "registers", "bands"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of a partition sorted by ``keys``; a group may span Arrow batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        new[0] = last is not None and any(c[0] != v for c, v in zip(columns, last, strict=True))
        cuts = np.flatnonzero(new)
        begin = 0
        for cut in cuts:
            if cut > begin:
                held.append(batch.slice(begin, cut - begin))
            if held:
                yield pa.Table.from_batches(held)
            held, begin = [], cut
        held.append(batch.slice(begin))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches whose set sizes are known.

    With u and v the sizes as shares of their sum, one register is larger with
    probability u - vJ, the other with v - uJ (the limit for fine bases).
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    best, found = np.full(len(u), -np.inf), np.zeros(len(u))
    for share in np.linspace(0, 1, 101):
        j = share * np.minimum(u / v, v / u)
        p, q = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
        fit = above * np.log(p) + below * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-9))
        found, best = np.where(fit > best, j, found), np.maximum(fit, best)
    return found


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The links that join two groups when added in turn, and each item's group."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept, np.array([root(x) for x in range(n)])


def _near_pairs(registers: np.ndarray, size: np.ndarray, threshold: float, cut: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block whose estimated similarity does not rule them out."""
    left, right = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
    for x in range(len(size) - 1):
        rest = slice(x + 1, None)
        near = ((registers[rest] == registers[x]).mean(axis=1) >= cut - 0.1) & (
            np.minimum(size[rest], size[x]) >= threshold * np.maximum(size[rest], size[x]))
        found = x + 1 + np.flatnonzero(near)
        left.append(np.full(len(found), x))
        right.append(found)
    a, b = np.concatenate(left), np.concatenate(right)
    likely = [estimated_similarity(registers[a[at: at + 20_000]], registers[b[at: at + 20_000]],
                                   size[a[at: at + 20_000]], size[b[at: at + 20_000]]) >= cut for at in range(0, len(a), 20_000)]
    keep = np.concatenate([np.zeros(0, dtype=bool), *likely])
    return a[keep], b[keep]


def _plausible(threshold: float):
    cut = threshold - SLACK * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, nodes = [], []
        for group in _groups(batches, ["family", "i", "j"]):
            node = group["node"].to_numpy()
            if len(node) < 2:
                continue
            size = group["n_shingles"].to_numpy().astype(float)
            registers = np.frombuffer(b"".join(group["registers"].to_pylist()), dtype=np.uint16).reshape(len(node), -1)
            left, right = _near_pairs(registers, size, threshold, cut)
            if not len(left):
                continue
            _, root = _forest(len(node), left, right)
            order = np.argsort(root, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
                if len(part) > 1:
                    members = np.sort(node[part])
                    clusters += [xxhash.xxh3_64_intdigest(members.tobytes()) - 2**63] * len(members)
                    nodes += members.tolist()
            if len(nodes) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int64()), pa.array(nodes, pa.int64())], names=["cluster", "node"])
                clusters, nodes = [], []
        yield pa.RecordBatch.from_arrays([pa.array(clusters, pa.int64()), pa.array(nodes, pa.int64())], names=["cluster", "node"])

    return run


def _set_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shingles, pa.binary())], names=["node", "shingles"])

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over the shared elements."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[inverse]
    keep = shared[inverse]
    rows, column = rows[keep], column[keep]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), dtype=np.float64), 4096
    for at in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[rows[low:high], column[low:high] - at] = 1
        total += part @ part.T
    return total


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for group in _groups(batches, ["cluster"]):
            node = group["node"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
            if len(node) == 2:
                common = np.intersect1d(sets[0], sets[1], assume_unique=True).size
                common = np.array([[0, common], [common, 0]])
            else:
                common = common_counts(sets)
            size = np.array([len(s) for s in sets])
            a, b = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
            for x, y in _forest(len(node), a, b)[0]:
                left.append(int(node[x]))
                right.append(int(node[y]))
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns (doc_id, n_shingles, component_id, kept) with one row per input
    row. ``component_id`` is the smallest doc_id that can be reached over
    links, ``kept`` marks the document that has it. Texts that are null or
    have no words link with nothing and are kept. Rows that share a doc_id
    count as one document; a row without doc_id has no component and is kept.
    """
    sketches = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = filled.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    keys = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    heads = keys.groupBy("band").agg(F.min("node").alias("family"), F.max("node").alias("last")).where("family < last")
    families = stored(keys.join(heads.select("band", "family"), "band").select("family", "node").distinct(), "families")

    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    spread = (families.join(sizes, "family")
              .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("family", "node", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    slim = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "registers").dropDuplicates(["node"])
    clusters = stored(
        spread.join(slim, "node").repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
        .mapInArrow(_plausible(percent / 100), "cluster long, node long").distinct(), "clusters")

    wanted = clusters.select(F.col("node").alias("doc_id")).distinct()
    sets = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
            .mapInArrow(_set_rows(width), "node long, shingles binary").dropDuplicates(["node"]))
    links = (clusters.join(sets, "node").repartition("cluster").sortWithinPartitions("cluster")
             .mapInArrow(_confirmed(percent), "a long, b long"))
    found = components(links)

    labels = (classes.join(found, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
