"""Benchmark passages inside training documents, found by winnowing.

Texts become words, words become k-grams, and of every ``w`` neighbouring
k-grams the one with the smallest hash is kept as a fingerprint. Two texts that
share w + k - 1 words in a row share a fingerprint, so joining fingerprints
misses no such passage. Each hit fixes how document and item lie against each
other; the document's own words are then compared with the item's along that
line, which settles every window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.expressions import bind, lower_ascii, packed, split_words, unpacked

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: (shortest item, k, w) with w + k - 1 equal to the shortest item that the scheme serves.
SCHEMES = ((13, 5, 9), (9, 5, 5), (5, 3, 3), (3, 2, 2), (1, 1, 1))
_PLACE = (1 << 31) - 1


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), GAPS)


def _fingerprints(words: Column, k: int, w: int) -> Column:
    """Winnowed k-grams as longs: 33 bits of hash above 31 bits of position.

    The last few windows run past the text and see fewer words; they only add fingerprints.
    """
    def grams(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, k)])
                           .bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))

    def least(gs: Column) -> Column:
        return F.array_distinct(F.transform(gs, lambda g, i: F.least(g, *[F.get(gs, i + j) for j in range(1, w)]) if w > 1 else g))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) >= k + w - 1, bind(hashes, lambda hs: bind(grams(hs), least))).otherwise(F.array().cast("array<long>"))


def _split(df: DataFrame, *kept: str) -> DataFrame:
    return df.select(*kept, F.shiftright("print", 31).alias("hash"), F.col("print").bitwiseAND(F.lit(_PLACE)).cast("int").alias("at"))


def _covered(words: Column, item: Column) -> Column:
    """Positions of ``words`` inside windows of an item laid against them from ``item.shift`` on."""
    n = F.size(item["words"])
    same = F.array_join(F.transform(item["words"], lambda word, j: F.when(
        F.get(words, j + item["shift"]) == word, F.lit("1")).otherwise(F.lit("0"))), "")
    # a 2 marks a word that opens a whole window
    opened = F.when(n >= WINDOW, F.regexp_replace(same, f"1(?=1{{{WINDOW - 1}}})", "2")).when(
        F.instr(same, "0") == 0, F.translate(same, "1", "2")).otherwise(F.lit(""))
    return bind(opened, lambda marks: F.when(F.instr(marks, "2") > 0, F.transform(
        F.filter(F.sequence(F.lit(0), n - 1), lambda j: F.instr(F.substring(
            marks, F.greatest(j - WINDOW + 2, F.lit(1)), F.least(j + 1, F.lit(WINDOW))), "2") > 0),
        lambda j: j + item["shift"])).otherwise(F.array().cast("array<int>")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats windows of 13 words of benchmark items.

    Words are runs of digits, letters a-z (A-Z in lower case) and non-ASCII
    characters. An item with fewer than 13 words is one window; null texts and
    texts without words have none. Returns ``docs`` with the struct ``overlap``:
    n_words, n_hit (words inside any occurrence of a window), items (sorted ids,
    as strings, of the items that occur) and contaminated (at least a twentieth
    of the words are hit). Repeated rows each get their own, equal, result. A
    column of ``docs`` named ``overlap`` gives way to the struct.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    lengths = {row[0] for row in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()}
    schemes = [(low, k, w) for (low, k, w), high in zip(SCHEMES, (WINDOW + 1, *[s[0] for s in SCHEMES]), strict=False)
               if any(low <= n < high for n in lengths)]

    prints = F.lit(None).cast("array<long>")
    for low, k, w in reversed(schemes):
        prints = F.when(F.size("words") >= low, _fingerprints(F.col("words"), k, w)).otherwise(prints)
    wanted = _split(items.select("item_id", "words", F.explode(prints).alias("print")), "item_id", "words")

    row = F.xxhash64("doc_id", "text")
    def of_document(words: Column) -> Column:
        return F.flatten(F.array(*[_fingerprints(words, k, w) for _, k, w in schemes])) if schemes else F.array().cast("array<long>")
    found = _split(docs.select(row.alias("row"), F.explode(bind(_words(F.col("text")), of_document)).alias("print")), "row")
    near = (found.join(wanted.withColumnRenamed("at", "item_at"), "hash")
            .select("row", F.struct("item_id", (F.col("at") - F.col("item_at")).alias("shift"), "words").alias("item"))
            .groupBy("row").agg(F.collect_set("item").alias("near_items")).withColumnRenamed("row", "near_row"))

    def compare(words: Column) -> Column:
        hits = F.filter(F.transform(F.coalesce("near_items", F.array()), lambda item: F.struct(
            item["item_id"].alias("item_id"), _covered(words, item).alias("covered"))), lambda hit: F.size(hit["covered"]) > 0)
        return bind(hits, lambda hs: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(hs["covered"]))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(hs["item_id"])).alias("items")))

    found = (packed(docs, "doc_id", "text").join(near, row == F.col("near_row"), "left")
             .withColumn("overlap", bind(_words(F.col("text")), compare)))
    much = (F.col("overlap.n_hit") > 0) & (20 * F.col("overlap.n_hit") >= F.col("overlap.n_words"))
    return unpacked(found, docs, F.col("overlap").withField("contaminated", much), "overlap")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 (digest of the comma-joined item ids), contaminated."""
    found = contamination(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), "overlap.contaminated")
