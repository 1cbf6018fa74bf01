"""Text quality by votes of the nearest labelled documents.

A text becomes counts of byte trigrams (with case and signs, which tell damaged
text apart), hashed to fixed buckets, damped and weighted by rarity, and the share
of words that only repeat the word before, which trigrams cannot show. A
truncated singular value decomposition of the labelled sample turns these into
short latent vectors. The sample's vectors are broadcast; every text is compared
with all of them in blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import bytetext
from staycast.llm.language_id import held_out

BUCKETS, DIMENSIONS = 2048, 48
COLUMNS = BUCKETS + 1
#: Most labelled documents that are kept as voters, drawn by a hash of their id.
SAMPLE = 4096
NEIGHBOURS = 15


def repeated_share(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each text's words that equal the word before."""
    hashes, firsts = bytetext.words(data, offsets)
    same = np.zeros(len(hashes) + 1, dtype=bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    same[firsts[:-1]] = False
    total = np.concatenate([[0], np.cumsum(same)])[firsts]
    return np.diff(total) / np.maximum(np.diff(firsts), 1)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Damped trigram counts of the texts and, as long as twice all of these, the repeated share; a block of rows at a time."""
    for first, end, data, offsets in bytetext.blocks(texts):
        code = data.astype(np.uint32)
        code[1:] |= data[:-1].astype(np.uint32) << np.uint32(8)
        code[2:] |= data[:-2].astype(np.uint32) << np.uint32(16)
        begin = offsets[:-1][offsets[:-1] < offsets[1:]]
        code[begin] = data[begin]  # nothing of the document before
        second = begin + 1
        second = second[second < np.append(offsets[1:][offsets[:-1] < offsets[1:]], 0)[: len(second)]]
        code[second] = data[second] | (data[second - 1].astype(np.uint32) << np.uint32(8))
        bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(21)
        row = np.repeat(np.arange(end - first), np.diff(offsets))
        repeated = repeated_share(data, offsets)
        for low in range(0, end - first, 2048):
            high = min(end - first, low + 2048)
            part = slice(offsets[low], offsets[high])
            counts = np.bincount((row[part] - low) * BUCKETS + bucket[part], minlength=(high - low) * BUCKETS)
            damped = np.log1p(counts.reshape(-1, BUCKETS)).astype(np.float32)
            yield np.column_stack([damped, 2 * np.linalg.norm(damped, axis=1) * repeated[low:high]]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.astype(np.float16).tobytes() for block in features(batch.column(1)) for row in block]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["quality", "features"])


def train(docs: DataFrame, labels: DataFrame) -> dict:
    """Voters from documents with a quality label.

    At most ``SAMPLE`` labelled documents are used, those whose ids hash lowest;
    only their hashed features reach the driver (16 MB at most).
    """
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = marked.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text").mapInArrow(_feature_rows, "quality int, features binary").toPandas()
    sample = sample.sort_values(["features", "quality"])
    quality = sample["quality"].to_numpy(dtype=np.float32)
    if not len(sample):
        return {"quality": quality}
    rows = np.frombuffer(b"".join(sample["features"]), dtype=np.float16).reshape(-1, COLUMNS).astype(np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    rows = _unit(rows * rarity)
    _, axes = np.linalg.eigh(rows.T @ rows)
    basis = (rarity[:, None] * axes[:, -DIMENSIONS:]).astype(np.float32)
    return {"quality": quality, "rarity": rarity, "basis": basis, "voters": _unit(rows @ axes[:, -DIMENSIONS:]).astype(np.float32)}


def vote(rows: np.ndarray, model: dict) -> np.ndarray:
    """Similarity-weighted share of good neighbours; rows without features get the voters' mean."""
    near = _unit(rows @ model["basis"]) @ model["voters"].T
    k = min(NEIGHBOURS, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6) ** 4
    score = (weight * model["quality"][top]).sum(axis=1) / weight.sum(axis=1)
    return np.where(rows.any(axis=1), score, model["quality"].mean())


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [vote(block[at: at + 256], model.value) for block in features(batch.column(1)) for at in range(0, len(block), 256)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([[], *scores]), pa.float64())], names=["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score) for every row, 0 to 1; a model without labelled documents gives 0.5."""
    if not len(model["quality"]):
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(shared), "doc_id long, score double")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by voters from two thirds of them: doc_id, held_out, score, predicted (1 from 0.5 on)."""
    model = train(docs.where(~held_out(3, 1)), labels)
    return score_quality(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
