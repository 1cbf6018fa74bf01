"""Log-probability of texts under context-tree weighting, learned from the corpus.

Every byte is eight binary decisions, each with a context tree over the bytes
before it. A node of a tree estimates its bit from its own counts (Krichevsky
and Trofimov) and mixes that with what its children say; the weights follow from
how well either coded the training text, so no depth has to be chosen.

Every context of the training text counts, however rare, so the model grows with
the corpus and stays a Spark table. Contexts that end in the same two bytes form
subtrees that are weighed in one task each; only sums for the contexts of up to
two bytes, of which there are 65,793 at most, meet on the driver. Texts are
scored in blocks: each block asks once for every sequence of bytes it holds.
Word frequencies for the unigram baseline are split: the most frequent words are
broadcast and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import bytetext
from staycast.llm.language_id import held_out
from staycast.llm.storage import stored

DEPTH = 5
#: Contexts of up to so many bytes are weighed on the driver.
TOP = 2
#: Bytes of text that are scored together, and sequences that are weighed together.
BLOCK_BYTES = 1 << 25
BLOCK_GRAMS = 1 << 19
#: Words are broadcast if at least one in ``2 ** WORD_BITS`` training words equals them.
WORD_BITS = 19
SCORED = pa.schema([("doc_id", pa.int64()), ("words", pa.int64()), ("known", pa.int64()), ("gain", pa.float64()),
                    ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with ``DEPTH`` zeros before and after each text.

    Returns them, the positions to code (each text and the zero that ends it)
    and each text's first place in those positions.
    """
    count, lengths = len(offsets) - 1, np.diff(offsets)
    out = np.zeros(len(data) + DEPTH * (count + 1), dtype=np.uint8)
    symbols = np.arange(len(data) + count) + DEPTH + np.repeat(np.arange(count) * (DEPTH - 1), lengths + 1)
    first = offsets[:-1] + np.arange(count)
    inner = np.ones(len(symbols), dtype=bool)
    inner[first + lengths] = False
    out[symbols[inner]] = bytetext.LOWER[data]
    return out, symbols, first


def _gather(held: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge partial counts of values."""
    values, inverse = np.unique(np.concatenate([v for v, _ in held]), return_inverse=True)
    return [(values, np.bincount(inverse, np.concatenate([n for _, n in held])).astype(np.int64))]


def _counts(of_block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, _, data, offsets in bytetext.blocks(batch.column(0)):
                held.append(np.unique(of_block(data, offsets), return_counts=True))
                if len(held) > 7:
                    held = _gather(held)
            if sum(len(v) for v, _ in held) > 3_000_000:
                for values, n in held:
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["value", "n"])
                held = []
        for values, n in _gather(held) if held else []:
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["value", "n"])

    return run


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each coded byte in the low bits with the bytes before it above, the nearest one highest."""
    padded, symbols, _ = _padded(data, offsets)
    padded = padded.astype(np.int64)
    code = padded.copy()
    for back in range(1, DEPTH + 1):
        code[back:] |= padded[:-back] << (8 * (DEPTH + 1 - back))
    return code[symbols]


def _slots(values: np.ndarray, bits: int, turn: int = 0) -> np.ndarray:
    """A place from 0 to ``2 ** bits - 1`` for each value, another one for each turn."""
    return ((values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 0x632BE59BD9B4E01A * turn & 2**64 - 1)) >> np.uint64(64 - bits)).view(np.int64)


class _Lookup:
    """Places of values in an array of distinct ones, faster than a binary search for many values."""

    def __init__(self, values: np.ndarray):
        self.values, self.bits, self.tables = values, max(4, len(values).bit_length() + 1), []
        rest = np.arange(len(values))
        while len(rest) and len(self.tables) < 4:
            table = np.zeros(1 << self.bits, dtype=np.int32)
            slots = _slots(values[rest], self.bits, len(self.tables))
            table[slots] = rest
            self.tables.append(table)
            rest = rest[table[slots] != rest]
        self.order = rest[np.argsort(values[rest])]

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        found, rest = np.zeros(len(wanted), dtype=np.int64), np.arange(len(wanted))
        for turn, table in enumerate(self.tables):
            now = wanted[rest]
            at = table[_slots(now, self.bits, turn)]
            found[rest] = at
            rest = rest[self.values[at] != now]
        if len(rest):
            found[rest] = self.order[np.searchsorted(self.values[self.order], wanted[rest])]
        return found


def count_values(texts: DataFrame, of_block) -> DataFrame:
    """(value, n) over the 64-bit values that ``of_block`` finds in the column text."""
    return texts.select("text").mapInArrow(_counts(of_block), "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to the counted bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _climb(keys: np.ndarray, ones: np.ndarray, total: np.ndarray, coded: np.ndarray | None, steps: int) -> tuple[list, tuple]:
    """Weigh tree nodes and then, level by level, those of shorter contexts.

    ``keys`` are sorted and have the binary node above the context, whose last
    byte is highest, so a shift drops the farthest byte. ``coded`` is the
    log-probability that the longer contexts gave to the training bits. Returns
    each level's weight of its own estimate, that estimate and the place of its
    parents, and the next level, not yet weighed.
    """
    levels = []
    for _ in range(steps):
        own = _estimator(total - ones, ones)
        mixed = own if coded is None else np.logaddexp(own, coded) - np.log(2)
        stop = np.ones(len(own)) if coded is None else np.exp(own - np.log(2) - mixed)
        shorter = keys >> 8
        first = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
        levels.append((stop, (ones + 0.5) / (total + 1), np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))))
        keys, ones, total, coded = shorter[first], *(np.add.reduceat(x, first) for x in (ones, total, mixed))
    return levels, (keys, ones, total, coded)


def _descend(levels: list, said: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of a one as far as contexts down to these levels have said it, and the weight left to longer ones."""
    for stop, one, parent in reversed(levels):
        said, left = said[parent], left[parent]
        said, left = said + left * stop * one, left * (1 - stop)
    return said, left


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list]]:
    """For runs of whole subtrees: the grams and, for each of a byte's bits, the bit, its tree node and what ``_climb`` returns."""
    held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if not held:
        return
    values, n = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(values)
    values, n = values[order], n[order].astype(float)
    tops = values >> 8 * (DEPTH + 1 - TOP)
    ends = np.append(np.flatnonzero(tops[1:] != tops[:-1]) + 1, len(values))
    start = 0
    while start < len(values):
        end = ends[max(np.searchsorted(ends, start + BLOCK_GRAMS, side="right") - 1, np.searchsorted(ends, start, side="right"))]
        gram, count = values[start:end], n[start:end]
        yield gram, [_bit_tree(gram, count, level) for level in range(8)]
        start = end


def _bit_tree(gram: np.ndarray, count: np.ndarray, level: int) -> tuple:
    byte = gram & 255
    bit = (byte >> (7 - level)) & 1
    keys, leaf = np.unique((((1 << level) | (byte >> (8 - level))) << 8 * DEPTH) | (gram >> 8), return_inverse=True)
    return bit, leaf, *_climb(keys, np.bincount(leaf, count * bit), np.bincount(leaf, count), None, DEPTH - TOP)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, trees in _subtrees(batches):
        for _, _, _, top in trees:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in top], names=["key", "ones", "total", "coded"])


def _gram_scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, said, left = shared.value
        for gram, trees in _subtrees(batches):
            score = np.zeros(len(gram))
            for bit, leaf, levels, top in trees:
                at = np.searchsorted(keys, top[0])
                one = _descend(levels, said[at], left[at])[0][leaf]
                score += np.log10(np.where(bit, one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(score)], names=["value", "score"])

    return run


def gram_scores(counts: DataFrame) -> DataFrame:
    """(value, score): log10 probability of each gram's byte after its context.

    ``counts`` has every gram once, with ``n`` its count in the training text; 0 asks for a score only.
    """
    dealt = counts.select("value", "n").repartition(F.shiftright("value", 8 * (DEPTH + 1 - TOP)))
    top = dealt.mapInArrow(_tops, "key long, ones double, total double, coded double").toPandas().sort_values("key")
    keys, said, left = top["key"].to_numpy(), np.zeros(1), np.ones(1)
    if len(keys):
        levels, _ = _climb(keys, *(top[x].to_numpy() for x in ("ones", "total", "coded")), TOP + 1)
        said, left = _descend(levels, said, left)
    shared = counts.sparkSession.sparkContext.broadcast((keys, said, left))
    return dealt.mapInArrow(_gram_scores(shared), "value long, score double")


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is slower than sorting here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _distinct_grams(key: tuple, texts: pa.Table) -> pa.Table:
    """The grams of a block of texts, each once."""
    found = [np.zeros(0, dtype=np.int64)]
    for batch in texts.to_batches():
        for _, _, data, offsets in bytetext.blocks(batch.column("text")):
            found.append(_distinct(_grams(data, offsets)))
            if len(found) > 7:
                found = [_distinct(np.concatenate(found))]
    values = _distinct(np.concatenate(found))
    return pa.table({"block": pa.array(np.full(len(values), key[0].as_py(), dtype=np.int64)), "value": values})


def _score(shared):
    def run(texts: pa.Table, grams: pa.Table) -> pa.Table:
        words, logs = shared.value
        values, scores = grams.column("value").to_numpy(), grams.column("score").to_numpy()
        lookup, out = _Lookup(values), []
        for batch in texts.to_batches():
            for first, end, data, offsets in bytetext.blocks(batch.column("text")):
                hashes, firsts = bytetext.words(data, offsets)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                common = words[at] == hashes
                known = np.concatenate([[0], np.cumsum(common)])
                gain = np.concatenate([[0.0], np.cumsum(np.where(common, logs[at], 0.0))])
                rare = np.concatenate([[0], np.cumsum(~common)])[firsts]
                score = scores[lookup(_grams(data, offsets))]
                out.append(pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), pa.array(np.diff(firsts)),
                    pa.array(np.diff(known[firsts])), pa.array(np.diff(gain[firsts])),
                    pa.array(np.add.reduceat(score, offsets[:-1] + np.arange(end - first))),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(hashes[~common]))],
                    names=["doc_id", "words", "known", "gain", "score", "rare"]))
        return pa.Table.from_batches(out, SCORED)

    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probability of each text, beside that of a unigram word model with add-one smoothing.

    Both learn from the column text of ``training``. Letters A-Z count as lower
    case; a null text is an empty one, of which only the end is coded. Returns,
    for every row, doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(4 * spark.sparkContext.defaultParallelism, size // BLOCK_BYTES)
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = stored(texts.select("block", "text").groupBy("block").applyInArrow(_distinct_grams, "block long, value long"), "block-contexts")
    grams = stored(count_values(training, _grams).unionByName(asked.select("value", F.lit(0).cast("long").alias("n")))
                   .groupBy("value").agg(F.sum("n").alias("n")), "byte-contexts")

    counts = stored(count_values(training, lambda data, offsets: bytetext.words(data, offsets)[0]), "word-counts")
    seen, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    ends = training.count()
    tokens, kinds = seen + ends, distinct + (ends > 0)
    least = max(1, seen >> WORD_BITS)
    common = counts.where(F.col("n") >= least).toPandas().sort_values("value")
    words = np.append(common["value"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max)
    logs = np.append(np.log10(common["n"].to_numpy(dtype=float) + 1), 0.0)
    shared = spark.sparkContext.broadcast((words, logs))
    answers = asked.join(gram_scores(grams), "value").select("block", "value", "score")
    scored = stored(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(shared), "doc_id long, words long, known long, gain double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("value")).join(counts.where(F.col("n") < least), "value")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + F.lit(1.0))).alias("rare_gain")))
    n_tokens = F.col("words") + 1
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) + float(np.log10(ends + 1))
         - n_tokens * float(np.log10(tokens + kinds + 1))).alias("base_score"), "score")


def probability_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by models that have seen six sevenths of them, with the flag held_out."""
    scores = score_texts(docs, docs.where(~held_out(7, 2)))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
