"""Mixing the documents of several sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times. Laid end
to end in order of size, these expectations form a line; one random offset per
source is added, and a document is taken once for each whole number its stretch crosses.
Neighbours on the line have like sizes, so the words taken stay near the target.

Positions on the line come from small cells (source, size class, salt): rows
are numbered inside a cell and the counts of earlier cells are added, so a
source that holds a third of all rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.expressions import originals, packed, split_words, unpacked

GAPS = r"[\x20\x09-\x0D]+"
SALTS = 256
#: Offsets tried for each source.
TRIALS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) for a table of (source, source_size).

    Sources in code-point order, null last, have the repeating ``weights`` and
    share ``share`` times all words. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight. In order of size
    per weight the stopped sources come first, so one running sum finds them: the level is the
    highest at which its own source stays open.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(every) - 1) % len(weights)]
    full = F.col("source_size") * F.lit(most)
    by_fill = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("level", level)
            .withColumn("open", F.when(F.col("level") * F.col("weight") <= full, F.col("level")))
            .withColumn("level", F.max("open").over(everywhere))
            .select("source", "source_size",
                    F.least(full, F.coalesce(F.col("level") * F.col("weight"), full)).alias("target")))


def _copies(rank: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed between the end of the row before and the end of this one."""
    return F.floor(offset + rank * rate) - F.floor(offset + (rank - 1) * rate)


def _offsets(placed: DataFrame, seed: int) -> DataFrame:
    """(source, offset): of ``TRIALS`` evenly spread random offsets, the one whose words come nearest the target."""
    shift = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(TRIALS << 20))
    taken = placed.groupBy("source").agg(F.first("target").alias("target"), F.array(*[
        F.sum(_copies(F.col("rank"), F.col("rate"), shift + trial / TRIALS) * F.col("size")) for trial in range(TRIALS)
    ]).alias("taken"))
    misses = F.transform("taken", lambda words, trial: F.struct(F.abs(words - F.col("target")).alias("miss"), trial.alias("trial")))
    return taken.select("source", (shift + F.array_min(misses)["trial"] / TRIALS).alias("offset"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``docs`` with struct ``mix`` (size, source_size, target, copies): how often the mix takes each document.

    Size is the number of white-space separated words; null texts have none.
    Null sources form a source of their own. The result depends on the rows and
    the seed alone, not on their order or partitioning. A column of ``docs``
    named ``mix`` gives way to the struct.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    size = F.size(split_words(F.col("text"), GAPS)).cast("long")
    rows = packed(docs, "doc_id", "text", "source").select("*", F.struct(
        size.alias("size"), F.col("source").alias("source"), key.alias("key"), F.pmod(key, F.lit(SALTS)).alias("salt")).alias("mix"))
    rows = rows.withColumn("mix", F.col("mix").withField("class", F.floor(4 * F.log2(F.col("mix.size") + F.lit(1.0)))))
    rows = rows.withColumn("mix", F.col("mix").withField(
        "cell", F.xxhash64(F.col("mix.source").isNull(), "mix.source", "mix.class", "mix.salt")))

    cells = (rows.groupBy("mix.cell").agg(
        F.first("mix.source").alias("source"), F.first("mix.class").alias("class"), F.first("mix.salt").alias("salt"),
        F.count(F.lit(1)).alias("n"), F.sum("mix.size").alias("words")))
    earlier = Window.partitionBy("source").orderBy("class", "salt", "cell").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    places = (cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("cell", "source", "before", "source_size", "target", rate.alias("rate")))

    inside = Window.partitionBy("mix.cell").orderBy("mix.size", "mix.key", "doc_id")
    ranked = rows.withColumn("mix", F.col("mix").withField("rank", F.row_number().over(inside)))
    slim = ranked.select("mix.cell", "mix.size", "mix.rank").join(places, "cell")
    offsets = _offsets(slim.withColumn("rank", F.col("rank") + F.col("before")), seed)
    settled = (places.join(offsets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
               .select("cell", F.struct("before", "source_size", "target", "rate", "offset").alias("place")))
    placed = ranked.withColumn("cell_of_mix", F.col("mix.cell")).join(
        settled.withColumnRenamed("cell", "cell_of_place").withColumnRenamed("place", "place_of_mix"),
        F.col("cell_of_mix") == F.col("cell_of_place"))
    return unpacked(placed, docs, F.struct(
        F.col("mix.size").alias("size"), F.col("place_of_mix.source_size").alias("source_size"),
        F.col("place_of_mix.target").alias("target"),
        _copies(F.col("mix.rank") + F.col("place_of_mix.before"), F.col("place_of_mix.rate"),
                F.col("place_of_mix.offset")).alias("copies")), "mix")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with the columns of ``docs``."""
    taken = mix_sources(packed(docs, "doc_id", "text", "source"), **settings).where("mix.copies > 0")
    copies = taken.withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))))
    return copies.select(*originals(copies, docs))


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document; taken counts the words of all its copies."""
    return mix_sources(docs, **settings).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
