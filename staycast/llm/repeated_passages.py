"""Passages that several documents share, by content-defined chunking.

A gear hash rolls over the last 16 bytes and cuts wherever it is the smallest of
some ``REACH`` neighbouring values, so cuts depend only on nearby text, line up
again after an insertion and lie at most ``REACH`` bytes apart. Every cut opens
a chunk that runs to the first cut at least ``MIN_CHUNK`` bytes on. A shared
passage is thus covered but for some 16 bytes and three gaps, however its text
hashes. Chunks are compared by digest; chunks that occur in several documents and
touch or overlap within a document form one repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm import bytetext

#: Greatest distance between cuts (half of it on average), and the least length of a chunk, in bytes.
REACH, MIN_CHUNK = 48, 48
WINDOW = 16
#: Shifts that widen a window of one value to REACH values.
_WIDENINGS = [1, 2, 4, 8, 16, REACH - 32]
_GEAR = np.random.default_rng(11).integers(0, 2**16, 256, dtype=np.uint16)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut positions of all documents of a block; their ends are cuts as well.

    A run of one repeated byte has a cut at its start only.
    """
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
    rolled |= np.uint16(1)
    least = rolled.copy()  # of the REACH values from each position on
    for step in _WIDENINGS:
        np.minimum(least[:-step], least[step:], out=least[:-step])
    for near in [offsets[:-1] + i for i in range(WINDOW - 1)] + [offsets[1:] - i for i in range(1, REACH)]:
        inner = (near >= offsets[:-1]) & (near < offsets[1:])
        least[near[inner]] = 0  # these values also come from a neighbouring document
    for step in _WIDENINGS:  # now the greatest of those that cover each position
        least[step:] = np.maximum(least[step:], least[:-step])
    inside = rolled == least
    inside[1:] &= rolled[1:] != rolled[:-1]
    return np.union1d(np.flatnonzero(inside) + 1, offsets)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in bytetext.blocks(batch.column(1)):
            starts = cuts(data, offsets)
            at = np.searchsorted(starts, starts + MIN_CHUNK)
            ends = np.append(starts, len(data) + 1)[at]
            document = np.searchsorted(offsets, starts, side="right") - 1
            whole = ends <= np.append(offsets, 0)[document + 1]
            starts, ends, document = starts[whole], ends[whole], document[whole]
            begin = offsets[document]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first).take(pa.array(document)),
                 pa.array((starts - begin).astype(np.int32)), pa.array((ends - begin).astype(np.int32)),
                 pa.array(bytetext.span_hashes(data, starts, ends).view(np.int64))],
                names=["doc_id", "start", "end", "digest"])


def repeated_passages(docs: DataFrame, min_bytes: int = 112) -> DataFrame:
    """Passages of at least ``min_bytes`` bytes that also occur in another document.

    Returns one row per passage: doc_id, start and end (byte positions in the
    UTF-8 text), copies (most occurrences of any of its chunks), first_doc, the
    smallest document that holds one of its chunks, and first_here, the spans
    (start, end) of the chunks that no smaller document holds. Dropping all
    passages but for these spans leaves a whole copy of each chunk, in the
    smallest document that holds it. Repeats inside a single document, texts that are null or shorter than a chunk, and rows without a
    doc_id give no rows; rows that share a doc_id count as one document.
    """
    chunks = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(_chunks, "doc_id long, start int, end int, digest long"))
    shared = (chunks.groupBy("digest")
              .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count(F.lit(1)).alias("copies"))
              .where("first_doc < last_doc").drop("last_doc"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (chunks.join(shared, "digest")
            .withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("copies").alias("copies"),
                 F.min("first_doc").alias("first_doc"),
                 F.array_sort(F.collect_list(F.when(F.col("first_doc") == F.col("doc_id"), F.struct("start", "end")))).alias("first_here"))
            .where(F.col("end") - F.col("start") >= min_bytes).drop("passage"))
