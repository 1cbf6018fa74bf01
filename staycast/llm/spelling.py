"""Spelling variants of a vocabulary, found by walking words through a distributed trie.

Two words are near if one edit (a letter added, left out or replaced) turns one
into the other. One half of the longer word is then untouched, so every word is
read from the front and from the back and starts at the trie node of its first
half. From there states (spelling, position, node, edits) move down one level
at a time by a join with that level's nodes: they follow their next letter, or
spend the one edit. Nearly all states with an edit end within a level or two,
and those that use up their letters at the end of a word have found a near one.

Nodes keep their letters in one row, at most one per letter of the alphabet, so
no join multiplies states. Words of more than ``LONGEST`` letters would need a
level per letter; they are rare and are compared with those that share a half.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.llm.expressions import lower_ascii
from staycast.llm.storage import stored

#: Everything between runs of the letters A-Z, a-z and U+00C0 to U+00FF. Java looks single characters
#: up in a table but tries ranges one by one, which takes eight times as long.
GAPS = "[^" + ascii_letters + "".join(map(chr, range(0xC0, 0x100))) + "]+"
#: Words of up to so many letters go through the trie.
LONGEST = 48


def word_counts(docs: DataFrame, mutate_every: int = 97, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of all texts with their number of occurrences: (word, n).

    Words are runs of Latin letters, A-Z in lower case. To have known misspellings
    in the vocabulary, a word loses one letter in about one of ``mutate_every``
    documents, chosen by a checksum of doc_id and word; 0 leaves all words as they are.
    """
    runs = (docs.select("doc_id", F.explode(F.split("text", GAPS)).alias("run"))
            .withColumn("length", F.char_length("run")).where(F.col("length") >= min_length)
            .withColumn("run", lower_ascii(F.col("run"))))
    word = F.col("run")
    if mutate_every:
        check = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "run").cast("binary"))
        place = (F.col("check") % F.col("length")).cast("int")
        shorter = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.col("length")))
        runs = runs.withColumn("check", check)
        word = F.when(F.col("check") % mutate_every == 0, shorter).otherwise(word)
    return (runs.select(word.alias("word")).where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _both_ways(words: DataFrame) -> DataFrame:
    """Every word from the front (marked >) and from the back (<), with its length and half of it."""
    ways = F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word"))))
    return words.select(ways.alias("spelling"), F.char_length("word").alias("length")).withColumn("half", (F.col("length") / 2).cast("int"))


def _read_from_front(spelling: Column) -> Column:
    plain = F.substring(spelling, 2, LONGEST)
    return F.when(F.startswith(spelling, F.lit(">")), plain).otherwise(F.reverse(plain))


def _nodes(spellings: DataFrame) -> DataFrame:
    """The lower halves of all paths: (level, node, letters that follow); an empty letter means that a word ends here."""
    steps = spellings.select("spelling", F.explode(F.sequence("half", "length")).alias("level"))
    parts = steps.select("level", F.substring("spelling", F.lit(1), F.col("level") + 1).alias("node"),
                         F.substring("spelling", F.col("level") + 2, F.lit(1)).alias("letter"))
    return parts.groupBy("level", "node").agg(F.collect_set("letter").alias("letters"))


def _moved(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """All states one level down, and with ``near`` the words that are found at this level.

    A state with its edit follows its next letter. Without one it may take any letter of
    the node, but only larger ones than its own, as the other word finds the way back, or
    leave out its own letter and follow the one after it (marked -).
    """
    own, second = (F.substring("spelling", F.col("position") + ahead, F.lit(1)) for ahead in (2, 3))
    leave_out = (own != second) & (second != "") & F.array_contains("letters", second)
    fresh = F.when(leave_out, F.array_append("letters", F.concat(F.lit("-"), second))).otherwise(F.col("letters"))
    options = F.when(F.col("edits") == 0, F.when(own != "", fresh)).when(F.array_contains("letters", own), F.array(own))
    last = F.char_length("spelling") - 2 == F.col("position")
    taken = states.join(nodes, "node").select("spelling", "position", "node", "edits", F.explode(options).alias("letter"))
    skipped = F.startswith("letter", F.lit("-"))
    return (taken.where((F.col("edits") == 1) | skipped | (F.col("letter") >= own) | (F.col("letter") == "") & last)
            .select("spelling", (F.col("position") + F.when(skipped, 2).otherwise(1)).alias("position"),
                    F.when(F.col("letter") != "", F.concat("node", F.right("letter", F.lit(1)))).alias("node"),
                    F.when(F.col("letter") == own, F.col("edits")).otherwise(1).alias("edits"),
                    F.when(F.col("letter") == "", F.col("node")).alias("near")))


def _near_in_trie(words: DataFrame) -> list[DataFrame]:
    spellings = stored(_both_ways(words), "spellings")
    levels = spellings.agg(F.min("half"), F.max("length")).first()
    if levels[0] is None:
        return []
    nodes = stored(_nodes(spellings), "trie", by="level")
    states, found = None, []
    for level in range(levels[0], levels[1] + 1):
        starting = spellings.where(F.col("half") == level).select(
            "spelling", F.lit(level).alias("position"), F.substring("spelling", 1, level + 1).alias("node"), F.lit(0).alias("edits"))
        states = starting if states is None else starting.unionByName(states)
        moved = stored(_moved(states, nodes.where(F.col("level") == level).select("node", "letters")), "trie-states")
        found.append(moved.where("near is not null").select(_read_from_front(F.col("spelling")).alias("word"),
                                                            _read_from_front(F.col("near")).alias("near")))
        states = moved.where("near is null").drop("near")
    return found


def _near_long_words(words: DataFrame) -> DataFrame:
    """Near words of which one has more than ``LONGEST`` letters: they share the first or the last half of the longer one."""
    length = F.char_length("word")
    long = words.where(length >= LONGEST)
    halves = F.explode(F.array((length / 2).cast("int"), ((length + 1) / 2).cast("int"))).alias("half")
    keys = long.select("word", halves).distinct().select("word", "half", F.explode(F.array(
        F.xxhash64(F.lit(">"), F.expr("left(word, half)")), F.xxhash64(F.lit("<"), F.expr("right(word, half)")))).alias("key"))
    other = keys.select(F.col("word").alias("near"), "half", "key")
    return (keys.join(other, ["half", "key"])
            .where((F.col("word") < F.col("near")) & (F.greatest(length, F.char_length("near")) > LONGEST))
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of ``words`` that one edit of a letter turns into each other.

    Words that are null or empty are near to none; repeated words count once.
    """
    words = words.select("word").where("word != ''").distinct()
    found = _near_in_trie(words.where(F.char_length("word") <= LONGEST)) + [_near_long_words(words)]
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return reduce(DataFrame.unionByName, found).select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, reached in doubling steps."""
    steps, moving = forms.select("word", F.col("form").alias("root")), True
    while moving:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        moving = bool(steps.where("next is not null").limit(1).count())
        steps = steps.drop("next")
    return steps


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """Each word's common form among the words one edit away, and the root that its forms lead to.

    Reads ``word`` and its number of occurrences ``n``; words must be distinct. The form
    is the most frequent near word, ties to the first in code-point order, if it occurs at
    least ``times`` as often; otherwise it is null. Following forms ends at the root, the
    word itself if it has no form. Returns (word, form, root, n, n_near, form_n).
    """
    words = words.select("word", "n")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "forms")
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
