"""Lines that repeat across a corpus: exactly, or within two edits if they are not short.

A line within ``EDITS`` edits of another must hold one of that line's
``EDITS + 1`` equal segments unchanged, shifted by at most the edits made before
it. Each line is therefore indexed by its segments and probes, for each possible
length of a shorter partner, the few substrings where such a segment can lie.
This finds the lines that can have a partner at all, without forming pairs:
most lines have none. For the lines found, bits tell which characters and pairs
of characters occur an odd number of times. An edit changes few of them, so the
join on segments drops lines that share a third of their text but differ in
more bits. Spark's banded edit distance confirms the rest. Everything is a
DataFrame expression, join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.expressions import packed, unpacked
from staycast.llm.graph import components
from staycast.llm.storage import stored

EDITS = 2
#: Two edits can make a different phrase of a shorter line, so those must be equal.
MIN_LINE = 20


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """First character (from 1) and size of segment ``i`` of a line; later segments take the remainder."""
    parts = EDITS + 1
    base, extra = F.floor(length / parts).cast("int"), length % parts
    longer_before = F.greatest(F.lit(0), extra - (parts - i)) if i else F.lit(0)
    return base * i + longer_before + 1, base + (F.lit(i) >= parts - extra).cast("int")


def _key(i: int, length: Column, part: Column) -> Column:
    return F.xxhash64(F.lit(i), length.cast("int"), part)


def _index_keys(line: Column, length: Column) -> list[Column]:
    return [_key(i, length, F.substring(line, *_segment(length, i))) for i in range(EDITS + 1)]


def _probe_keys(line: Column, length: Column) -> list[Column]:
    """Substrings that can equal segment ``i`` of a line that is ``gap`` characters shorter; its own segments for no gap."""
    keys = []
    for gap in range(EDITS + 1):
        for i in range(EDITS + 1):
            first, size = _segment(length - gap, i)
            low, high = max(-i, gap - (EDITS - i)), min(i, gap + EDITS - i)
            keys += [_key(i, length - gap, F.substring(line, first + shift, size)) for shift in range(low, high + 1)]
    return keys


def _odd_counts(items: Column) -> Column:
    """A bit for each item of an array that occurs an odd number of times; some items share a bit."""
    return F.aggregate(items, F.lit(0).cast("long"), lambda bits, item: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(item), F.lit(64)))))


def _with_contents(lines: DataFrame) -> DataFrame:
    """Adds ``content``: the length and the odd counts of characters and of pairs of neighbouring characters."""
    chars = F.split("line", "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.size(chars)), lambda a, b: F.concat(a, b))
    return lines.withColumn("content", F.struct(F.char_length("line").alias("length"), _odd_counts(chars).alias("chars"),
                                                _odd_counts(F.filter(pairs, F.isnotnull)).alias("pairs")))


def _can_be_near(a: Column, b: Column) -> Column:
    """False only for contents of lines more than ``EDITS`` edits apart.

    A replaced character changes two counts of characters and four of pairs; an added or removed one, one and three.
    """
    gap = F.abs(a.length - b.length)
    def differ(name: str) -> Column:
        return F.bit_count(a[name].bitwiseXOR(b[name]))
    return (differ("chars") <= 2 * EDITS - gap) & (differ("pairs") <= 4 * EDITS - gap)


def _with_partners(lines: DataFrame) -> DataFrame:
    """Distinct lines that share a segment with a different line.

    Texts are dealt once, by hash, and keys once: the exchange of texts serves both the keys and the lines found.
    """
    texts = lines.groupBy("hash").agg(F.first("line").alias("line"))
    keyed = texts.select("hash", F.explode(F.array(*_probe_keys(F.col("line"), F.char_length("line")))).alias("key"))
    same = Window.partitionBy("key")
    found = keyed.where("key is not null").withColumn("low", F.min("hash").over(same)).withColumn("high", F.max("hash").over(same)).where("low != high")
    return texts.join(found.select("hash").distinct(), "hash", "left_semi")


def line_links(lines: DataFrame) -> DataFrame:
    """(a, b) for all pairs of different lines within ``EDITS`` edits; ``lines`` has ``hash`` and ``line``, repeats allowed."""
    lines = stored(_with_contents(_with_partners(lines)), "line-partners")
    length = F.char_length("line")
    def keyed(keys: list[Column], end: str) -> DataFrame:
        return lines.select(F.col("hash").alias(end), F.col("content").alias(f"content_{end}"), F.explode(F.array(*keys)).alias("key"))
    near = (F.col("a") != F.col("b")) & _can_be_near(F.col("content_a"), F.col("content_b"))
    index, probes = keyed(_index_keys(F.col("line"), length), "a"), keyed(_probe_keys(F.col("line"), length), "b")
    pairs = (index.join(probes, (index.key == probes.key) & near)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    texts = lines.select("hash", "line")
    return (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
            .where(F.levenshtein("line_a", "line_b", EDITS) >= 0).select("a", "b"))


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line")))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, plus the struct ``lines`` (total, dropped).

    Lines that are equal or linked by chains of at most two edits form a class;
    its first line, by doc_id and position, stays and the others go. Lines under
    20 characters are linked only if they are equal. Blank lines stay. Null texts stay null and have no lines. Rows with
    the same doc_id and text keep the same lines. A column of ``docs`` named ``lines`` gives way to the struct.
    """
    lines = _lines(docs.select("doc_id", "text"))
    place = F.struct("doc_id", "at")
    links = stored(components(line_links(lines.where(F.char_length("line") >= MIN_LINE).select("hash", "line"))), "line-classes")
    kinds = lines.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    named = links.withColumnsRenamed({"node": "hash", "component": "class"})
    kinds = stored(kinds.join(named, "hash", "left").where("class is not null or first != last"), "line-kinds")
    firsts = kinds.where("class is not null").groupBy("class").agg(F.min("first").alias("class_first"))
    repeated = kinds.join(firsts, "class", "left").select("hash", F.coalesce("class_first", "first").alias("first"))
    dropped = (lines.select("row", "doc_id", "at", "hash").join(repeated, "hash").where(~place.eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.collect_set("at").alias("dropped_lines")).withColumnRenamed("row", "dropped_row"))
    rest = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped_lines", at))
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    found = (packed(docs, "doc_id", "text").join(dropped, F.xxhash64("doc_id", "text") == F.col("dropped_row"), "left")
             .withColumn("counts", F.struct(F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("total"),
                                            F.coalesce(F.size("dropped_lines"), F.lit(0)).alias("dropped")))
             .withColumn("text", text))
    return unpacked(found, docs, F.col("counts"), "lines")
