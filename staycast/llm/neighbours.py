"""Nearest vectors by cross-polytope hashing with exact distances at the end.

Random sign changes and fast Hadamard transforms turn each unit vector; the
signed axis it then lies nearest to is its bucket. Each of several tables turns
vectors its own way, and a query looks into the buckets of its nearest axes.
Vectors met there are compared by exact Euclidean distance on the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.near_duplicates import _groups
from staycast.llm.storage import stored

TABLES, PROBES = 8, 12
#: Most vectors of a bucket that one task compares at a time.
PART = 4096


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def turned(rows: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of a table: three rounds of random signs and a Hadamard transform."""
    size = 1 << max(0, (rows.shape[1] - 1).bit_length())
    out = np.zeros((len(rows), size))
    out[:, : rows.shape[1]] = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for signs in np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size)):
        out *= signs
        half = 1
        while half < size:
            pairs = out.reshape(len(rows), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _hash(tables: int, probes: int | None, parts: int):
    """Rows (bucket, part, query, id, vector): one bucket per table for ``probes`` None, else the nearest ones in every part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            for length in np.unique(lengths):
                chosen = np.flatnonzero(lengths == length)
                rows = lists.take(pa.array(chosen)).flatten().to_numpy().reshape(len(chosen), length)
                raw = np.array([row.tobytes() for row in rows], dtype=object)
                for table in range(tables):
                    sides = turned(rows, table)
                    sides = np.concatenate([sides, -sides], axis=1)
                    take = 1 if probes is None else min(probes or sides.shape[1], sides.shape[1])
                    near = np.argpartition(-sides, take - 1, axis=1)[:, :take].ravel()
                    bucket = (int(length) << 32) + (table << 24) + near
                    who = np.repeat(np.arange(len(chosen)), take)
                    for part in [None] if probes is None else range(parts):
                        place = ids[chosen][who] % parts if part is None else np.full(len(who), part)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(bucket), pa.array(place.astype(np.int32)), pa.array(np.full(len(who), probes is not None)),
                             pa.array(ids[chosen][who]), pa.array(raw[who], pa.binary())], names=["bucket", "part", "query", "id", "vector"])

    return run


def _nearest(keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["bucket", "part"]):
            asks = group["query"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids = group["id"].to_numpy()
            rows = np.frombuffer(b"".join(group["vector"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
            base, base_ids = rows[~asks], ids[~asks]
            found = []
            for query, row in zip(ids[asks], rows[asks], strict=True):
                away = np.sqrt(((base - row) ** 2).sum(axis=1))
                # all that tie with the last place stay, so ties can be settled by id
                near = np.flatnonzero(away <= np.partition(away, keep - 1)[keep - 1]) if len(away) > keep else np.arange(len(away))
                found.append((np.full(len(near), query), base_ids[near], away[near]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query", "id", "score"])

    return run


def _search(base: DataFrame, queries: DataFrame, tables: int, probes: int, parts: int, keep: int) -> DataFrame:
    schema = "bucket long, part int, query boolean, id long, vector binary"
    rows = base.select("id", "vector").mapInArrow(_hash(tables, None, parts), schema).unionByName(
        queries.select("id", "vector").mapInArrow(_hash(tables, probes, parts), schema))
    return (rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(_nearest(keep), "query long, id long, score double").distinct())


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1, vec_id
    and score (Euclidean distance), ties in order of vec_id. Vectors that are
    null, zero or have null or non-finite components take no part, nor do rows
    without a vec_id; vectors of different lengths never meet. Equal vectors
    are searched once, whatever their number. A query whose buckets hold fewer
    than ``k`` rows is compared with all vectors.
    """
    rows = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                    F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector")).distinct())
    copies = Window.partitionBy("vector").orderBy("vec_id")
    # a query needs its k nearest and perhaps itself, so no more copies than that can matter
    base = stored(rows.select("vector", "vec_id").withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
                  .groupBy("vector").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids")), "vectors")
    asked = rows.where("asks").join(base.select("vector", "id"), "vector").select("vec_id", "id", "vector")
    queries = stored(asked.select("id", "vector").distinct(), "query-vectors")
    parts = 1 + base.count() // (32 * PART)

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy("score", "vec_id")
        return (found.join(base.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
                .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1))

    first = stored(ranked(_search(base, queries, TABLES, PROBES, parts, k + 1)), "neighbours")
    full = first.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).select(F.col("query").alias("id"))
    short = queries.join(full, "id", "left_anti")
    rest = ranked(_search(base, short, 1, 0, parts, k + 1))
    found = first.join(full.withColumnRenamed("id", "query"), "query", "left_semi").unionByName(rest)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(found.drop("n"), "query")
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
