"""Alignment of two tokenizers over the same texts, by the byte ranges of their tokens.

Tokens of a batch lie in flat Arrow arrays. Running sums of token lengths give
the byte at which each token ends, on one axis for all documents of the batch,
and a hash join of these ends finds the cuts that both tokenizers make. Between
two neighbouring ends of either kind lies exactly one link: the pair of tokens
that both cover those bytes.

Texts are tokenized once and the token ids stored. A first pass counts linked
id pairs per task, and Spark adds the counts up. A second pass adds up each
document's links: the most frequent pairs, a bounded number, are looked up in a
broadcast table, and the others are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.bytetext import BLOCK_BYTES
from staycast.llm.storage import stored

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_TOKENS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: At most so many linked pairs are broadcast; all others are joined.
MOST_BROADCAST = 1 << 20
#: Pairs that a task counts before it hands them on.
MOST_HELD = 1 << 20

#: Tokens whose links are worked out at a time, as long as they belong to more than one document.
BLOCK_TOKENS = 1 << 19


class Tokenizers:
    """Both tokenizers, made from their vocabulary files."""

    def __init__(self, ranks: bytes, model: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)

    def token_bytes(self) -> list[list[bytes]]:
        """The bytes of all tokens of both vocabularies, by id."""
        first = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            first[rank] = token
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        return [first, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]]

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Token ids of each text with a space before it, which the second tokenizer adds itself."""
        first = [self.first.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]
        second = self.second.encode(texts, num_threads=1)
        flat = [np.concatenate([*first, np.zeros(0, np.uint32)]), np.fromiter(chain.from_iterable(second), np.uint32)]
        return [pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), values)
                for ids, values in zip((first, second), flat, strict=True)]


def _id_type(vocabulary: np.ndarray) -> type:
    return np.uint32 if len(vocabulary) > 1 << 16 else np.uint16


def _text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of a bounded size; a longer text is a run of its own, and null is empty."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if held and size + len(text) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _covers(texts: list[str], lists: pa.ListArray, tokens: pa.Array) -> list[bool]:
    """Whether each text's tokens join to a space and the text."""
    joined = tokens.take(lists.flatten())
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[: len(joined) + 1][lists.offsets.to_numpy()]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return [data[a:b] == b" " + text.encode() for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]


def _common_ends(ends: list[np.ndarray]) -> list[np.ndarray]:
    """Marks the tokens of both sides that end where one of the other side ends."""
    first, second = (pa.table({"end": e, name: np.arange(len(e))}) for name, e in zip("ab", ends, strict=True))
    common = first.join(second, "end", join_type="inner", use_threads=False)
    marks = [np.zeros(len(e), dtype=bool) for e in ends]
    for mark, name in zip(marks, "ab", strict=True):
        mark[common[name].to_numpy()] = True
    return marks


def _group_digests(ids: list[np.ndarray], closes: list[np.ndarray], starts: list[np.ndarray], written: list[pa.Array]) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    groups = [np.cumsum(c) - c for c in closes]
    before = [np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in groups]
    order = np.zeros(len(ids[0]) + len(ids[1]), dtype=np.int64)
    order[np.arange(len(ids[0])) + before[1][groups[0]]] = 2 * ids[0] + closes[0]
    order[np.arange(len(ids[1])) + before[0][groups[1] + 1]] = 2 * ids[1] + closes[1] + len(written[0])
    joined = pa.concat_arrays(written).take(pa.array(order))
    ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[: len(joined) + 1][starts[0] + starts[1]]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return [hashlib.sha256(data[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _written(size: int, closing: str) -> pa.Array:
    """Every id as a decimal number, followed by a comma or by what closes its side of a group."""
    return pa.array([f"{i}{end}".encode() for i in range(size) for end in (",", closing)], pa.binary())


def _encoded(ranks: bytes, model: bytes, tokens: list[pa.Array], lengths: list[np.ndarray]):
    written = [_written(len(t), end) for t, end in zip(tokens, "|;", strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(ranks, model)
        for batch in batches:
            done = 0
            for texts in _text_blocks(batch.column(1)):
                lists = tokenizers.encode(texts)
                whole = [bool(t) and a and b for t, a, b in zip(
                    texts, *(_covers(texts, x, t) for x, t in zip(lists, tokens, strict=True)), strict=True)]
                kept = [pc.if_else(pa.array(whole), x, pa.scalar([], x.type)) for x in lists]
                ids = [x.flatten().to_numpy().astype(np.int64) for x in kept]
                counts = [pc.list_value_length(x).to_numpy() for x in kept]
                starts = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
                closes = _common_ends([np.cumsum(size[i]) for size, i in zip(lengths, ids, strict=True)])
                groups = np.bincount(pc.list_parent_indices(kept[0]).to_numpy(), weights=closes[0], minlength=len(texts))
                stored_ids = [pa.array([part.tobytes() for part in np.split(i.astype(_id_type(size)), s[1:-1])], pa.binary())
                              for i, s, size in zip(ids, starts, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), *(pa.array(c, pa.int64()) for c in (*counts, groups.astype(np.int64))),
                     pa.array(_group_digests(ids, closes, starts, written)), *stored_ids],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])
                done += len(texts)

    return run


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of documents with a bounded number of tokens; a longer document is a run of its own."""
    for batch in batches:
        ends = np.cumsum(batch.column("n_a").to_numpy())
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(ends, before + BLOCK_TOKENS, side="right")))
            yield batch.slice(first, end - first)
            first = end


def _links(batch: pa.RecordBatch, lengths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, id pair) of every link; a pair is the first id times 2^32 plus the second."""
    ids, ends = [], []
    for name, size in zip("ab", lengths, strict=True):
        data = b"".join(batch.column(name).to_pylist())
        ids.append(np.frombuffer(data, dtype=_id_type(size)).astype(np.int64))
        ends.append(np.cumsum(size[ids[-1]]))
    cut = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 1, dtype=bool)
    for e in ends:
        cut[e] = True
    at = np.flatnonzero(cut)
    places = [np.searchsorted(e, at) for e in ends]
    row = np.repeat(np.arange(batch.num_rows), batch.column("n_a").to_numpy())
    return row[places[0]], (ids[0][places[0]] << 32) + ids[1][places[1]]


def _pair_counts(lengths: list[np.ndarray]):
    def counted(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("times", "sum")])
        return sums.rename_columns(["pair", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in _token_blocks(batches):
            links = pa.table({"pair": _links(batch, lengths)[1]}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            held.append(links.rename_columns(["pair", "times"]))
            if sum(map(len, held)) > MOST_HELD:
                held = [counted(held)]
                if len(held[0]) > MOST_HELD // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from counted(held).to_batches()

    return run


def _document_sums(lengths: list[np.ndarray], frequent):
    """Sums over each document's links of frequent pairs, and its other pairs with how often they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = frequent.value
        for batch in _token_blocks(batches):
            row, pair = _links(batch, lengths)
            place = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
            for total, each in zip(sums, (best, times), strict=True):
                np.add.at(total, row[known], each[place[known]])
            rest = pa.table({"row": row[~known], "pair": pair[~known]}).group_by(["row", "pair"], use_threads=False)
            rest = rest.aggregate([([], "count_all")]).sort_by("row")
            begins = np.searchsorted(rest["row"].to_numpy(), np.arange(batch.num_rows + 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([rest["pair"].combine_chunks(), rest["count_all"].combine_chunks()], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.bincount(row, minlength=batch.num_rows), pa.int64()), *map(pa.array, sums),
                 pa.ListArray.from_arrays(begins, others)], names=["key", "n_links", "n_best", "count_sum", "others"])

    return run


def _frequent(pairs: DataFrame) -> list[np.ndarray]:
    """The most frequent pairs, at most ``MOST_BROADCAST`` of them: sorted pairs, their counts and whether they are best."""
    size = F.floor(8 * F.log2("times")).alias("size")
    limit, total = None, 0
    for step in sorted(pairs.groupBy(size).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        total += step.n
        if total > MOST_BROADCAST:
            break
        limit = step.size
    found = pairs.where(size >= limit if limit is not None else F.lit(False)).toArrow().sort_by("pair")
    return [found["pair"].to_numpy(), found["times"].to_numpy(), found["best"].to_numpy().astype(np.int64)]


def _file(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in each document.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. ``tokenizers``
    is the folder with both vocabularies, by default that of TOKENIZER_DIR; the driver
    reads them and sends them to the tasks. Both encode the text with a space before it.

    Returns one row per input row: n_a and n_b (tokens of each kind), n_groups (stretches
    between ends common to both), groups_sha256 (digest of the groups), n_links (pairs of
    tokens that share bytes), n_best (links whose id pair is the most frequent one of its
    second id in all documents, ties included) and count_sum (the sum over links of how
    often their id pair is linked in all documents). A text that is null or empty, or that
    the tokens of either kind do not give back, has no tokens: zeros and an empty digest.
    """
    ranks, model = (_file(tokenizers, name) for name in (BYTE_TOKENS, PIECES))
    tokens = Tokenizers(ranks, model).token_bytes()
    lengths = [np.array([len(x) for x in t]) for t in tokens]
    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        _encoded(ranks, model, [pa.array(t, pa.binary()) for t in tokens], lengths), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                "groups_sha256 string, a binary, b binary")
        .withColumn("key", F.monotonically_increasing_id()), "tokens")

    counted = encoded.select("n_a", "a", "b").mapInArrow(_pair_counts(lengths), "pair long, times long")
    counts = stored(counted.groupBy("pair").agg(F.sum("times").alias("times")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-counts")
    # One row per id of the second vocabulary, so its size is bounded.
    most = F.broadcast(counts.groupBy("b").agg(F.max("times").alias("most")))
    pairs = stored(counts.join(most, "b").select("pair", "times", (F.col("times") == F.col("most")).alias("best")), "pairs")

    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(pairs))
    sums = stored(encoded.select("key", "n_a", "a", "b").mapInArrow(
        _document_sums(lengths, frequent),
        "key long, n_links long, n_best long, count_sum long, others array<struct<pair:long,times:long>>"), "link-sums")
    rest = (sums.select("key", F.inline("others")).withColumnRenamed("times", "links").join(pairs, "pair").groupBy("key")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("times")).alias("more")))
    return (encoded.drop("a", "b").join(sums.drop("others"), "key").join(rest, "key", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256"))
