"""Records of delimited files that are too large for one task.

A quoted value may hold line breaks, so whether a line begins a record depends
on the lines before it. Lines are therefore stored once in parts of bounded
length, and each part is followed from both possible beginnings, outside and
inside a quoted value. A few numbers per part then tell where its first record
begins; from there on, every part is put together on its own.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.session import new_output_dir
from staycast.sources import sinks

LINES_PER_PART = 100_000
PART = ["file", "block", "part"]


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``; contents are not read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _ends_quoted(line: Column, sep: str) -> tuple[Column, Column]:
    """Whether a line ends inside a quoted value, if it begins outside one and if it begins inside one."""
    sep = re.escape(sep)
    closed = r'[^"]*+(?:""[^"]*+)*+"'
    rest = f"[^{sep}]*+"
    field = rf'(?:"{closed}|(?!")){rest}'
    others = rf"(?:{sep}{field})*+\z"
    quotes = line.contains('"')
    return quotes & ~line.rlike(f"^{field}{others}"), ~quotes | ~line.rlike(f"^{closed}{rest}{others}")


def _followed(lines: DataFrame, keys: list[str], order: list[str], begins: tuple[int, ...]) -> DataFrame:
    """For each way a group of lines can begin (1: inside a quoted value), how each line begins and ends."""
    so_far = Window.partitionBy(*keys).orderBy(*order)
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line may keep the state, turn it, or lead to the same one from both.
    lines = lines.withColumn("turns", F.count_if(F.col("opens") & ~F.col("stays")).over(running))
    settled = F.when(F.col("opens") == F.col("stays"), (F.col("opens").cast("int") + F.col("turns")) % 2)
    lines = lines.withColumn("settled", F.last(settled, ignorenulls=True).over(running))
    lines = lines.withColumns({f"end_{b}": ((F.coalesce("settled", F.lit(b)) + F.col("turns")) % 2).cast("int") for b in begins})
    return lines.withColumns({f"begin_{b}": F.lag(f"end_{b}", 1, b).over(so_far) for b in begins})


def _first_records(lines: DataFrame) -> list[tuple]:
    """Per part: its place, the group that its first lines belong to, where its first record begins, and where the file's header does."""
    followed = _followed(lines.select(*PART, "at", "opens", "stays", (F.col("line") != "").alias("filled")), PART, ["at"], (0, 1))
    parts = followed.groupBy(*PART).agg(
        F.min(F.when(F.col("filled"), F.col("at"))).alias("filled"),
        *[F.max_by(f"end_{b}", "at").alias(f"end_{b}") for b in (0, 1)],
        *[F.min(F.when(F.col(f"begin_{b}") == 0, F.col("at"))).alias(f"first_{b}") for b in (0, 1)]).collect()
    found, group = [], 0
    for _, mine in groupby(sorted(parts, key=lambda p: tuple(p[k] for k in PART)), key=lambda p: p.file):
        inside, header = 0, None
        for p in mine:
            first = p[f"first_{inside}"]
            found.append((*[p[k] for k in PART], len(found), group, first, p.filled if header is None else None))
            header = p.filled if header is None else header
            group += first is not None
            inside = p[f"end_{inside}"]
    return found


def records(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """The records of all files at ``path`` as text in a column ``record``, without headers and empty lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    opens, stays = _ends_quoted(F.col("line"), sep)
    # Stored, as a second reading of the files might number their lines otherwise.
    stored = f"{new_output_dir(spark, 'lines')}/lines"
    sinks.write_table(lines.withColumns({"part": F.floor(F.col("at") / LINES_PER_PART), "opens": opens, "stays": stays}), stored)
    lines = spark.read.parquet(stored)
    parts = spark.createDataFrame(_first_records(lines), "file string, block bigint, part bigint, place int, `group` bigint, first bigint, header bigint")
    dealt = lines.join(F.broadcast(parts), PART).withColumn("group", F.when(F.col("at") >= F.col("first"), F.col("group") + 1).otherwise(F.col("group")))
    followed = _followed(dealt.select("group", "place", "at", "line", "opens", "stays", F.col("at").eqNullSafe(F.col("header")).alias("header")),
                         ["group"], ["place", "at"], (0,))
    running = Window.partitionBy("group").orderBy("place", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = followed.withColumn("nth", F.count_if(F.col("begin_0") == 0).over(running)).groupBy("group", "nth").agg(
        F.array_sort(F.collect_list(F.struct("place", "at", "line"))).alias("lines"), F.bool_or("header").alias("header"))
    return whole.filter(~F.col("header")).select(F.array_join("lines.line", "\n").alias("record")).filter("record <> ''")
