"""Layouts, names and passages that must not get lost."""

import random

import pytest
from pyspark.sql import functions as F

from staycast.llm import chat_format, decontamination, line_dedup, mixing, repeated_passages

MESSAGES = "array<struct<role:string,content:string>>"


def turns(spark, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [[(t.role, t.text) for t in r.turns or []] for r in df.select(chat_format.to_turns(df).alias("turns")).collect()]


def test_every_layout_gives_turns(spark):
    # made-up records
    assert turns(spark, "prompt string, response string, system string", ("p", "r", None), ("p", None, "s")) == [
        [("user", "p"), ("assistant", "r")], [("system", "s"), ("user", "p")]]
    assert turns(spark, "prompt string, completion string", ("p", "c")) == [[("user", "p"), ("assistant", "c")]]
    assert turns(spark, "instruction string, input string, output string", ("do", "this", "ok")) == [[("user", "do\nthis"), ("assistant", "ok")]]
    assert turns(spark, f"messages {MESSAGES}", ([("user", "a"), ("model", None)],), ([("user", None)],), ([],)) == [
        [("user", "a"), ("assistant", "")], [("user", "")], []]
    assert turns(spark, "conversations array<struct<`from`:string,value:string>>", ([("human", "a"), ("gpt", "b")],)) == [[("user", "a"), ("assistant", "b")]]


def test_mixed_layouts_lose_no_text(spark):
    # made-up records that fill fields of several layouts
    assert turns(spark, "role string, text string, system string", ("user", "a", "be brief"), ("user", "a", None), (None, "b", "s")) == [
        [("system", "be brief"), ("user", "a")], [("user", "a")], [("system", "s"), ("", "b")]]
    assert turns(spark, f"prompt string, output string, messages {MESSAGES}", ("p", "o", [("user", "m")]), (None, "o", None)) == [
        [("user", "p"), ("assistant", "o"), ("user", "m")], [("assistant", "o")]]


@pytest.mark.parametrize("names", [("mix", "lines", "overlap"), ("dropped_lines", "near_items", "document"), ("hash", "near_row", "Mix")])
def test_clashing_column_names(spark, names):
    rows = [(i, f"some words of text {i} that stand here\nthe very same line again", "s", 1, 2, 3) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    benchmark = spark.createDataFrame([("q", "some words of text 3")], "item_id string, text string")
    without = docs.columns
    for result, name in ((line_dedup.deduplicate_lines(docs), "lines"), (decontamination.contamination(docs, benchmark), "overlap"),
                         (mixing.mix_sources(docs), "mix")):
        assert result.columns == [c for c in without if c.lower() != name] + [name]
        assert result.count() == 6 and isinstance(result.first()[name], tuple)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == without and {tuple(r)[3:] for r in mixed.collect()} == {(1, 2, 3)}


def test_dropping_repeats_leaves_a_copy_of_each_passage(spark):
    rng = random.Random(8)
    p, q, r = ("".join(rng.choices("abcdefgh ", k=600)) for _ in range(3))
    texts = {1: q + r, 2: p + q + r, 3: p + q}
    left = {i: bytearray(t.encode()) for i, t in texts.items()}
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    for row in found.collect():
        keep = {i for start, end in row.first_here for i in range(start, end)}
        for i in range(row.start, row.end):
            if i not in keep:
                left[row.doc_id][i] = 0
    assert left[1].decode() == texts[1]
    inner = p[100:500]
    assert inner in left[2].decode() and inner not in left[3].decode()
    assert q[100:500] not in left[2].decode() and q[100:500] not in left[3].decode()
