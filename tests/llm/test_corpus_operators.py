"""Corpus operators against brute force, round trips and held-out accuracy on small made-up texts."""

import collections
import functools
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import (chat_format, context_tree, decontamination, language_id, line_dedup, mixing, near_duplicates,
                          neighbours, quality, repeated_passages)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up words: bases, copies with a few changed words, exact copies, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([9, 60, 150]))
        for copy in range(4):
            new = list(words)
            for _ in range(copy * len(words) // 40):
                new[rng.randrange(len(new))] = rng.choice(vocabulary)
            rows.append(" ".join(new))
    rows += [None, "", "  \n\t", "one", "One", "a b c", "$$ 12 --", rows[0], "long " * 30_000]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, ["xx", None][i % 5 == 0], ["s", "t", None][i % 3], 0, "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(links, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t, 4) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(links, range(len(texts)))
    got = near_duplicates.near_duplicates(docs, width=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(sets[i]), want[i], want[i] == i) for i in range(len(texts))]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_are_found_after_insertions(spark):
    rng = random.Random(1)
    def fresh(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    shared = fresh(60)
    rows = [(1, fresh(30) + " " + shared + " " + fresh(10)), (2, shared), (3, fresh(7) + " x " + shared), (4, fresh(200)), (5, None), (6, "")]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {1, 2, 3}
    for r in got:
        assert rows[r.doc_id - 1][1].encode()[r.start: r.end].decode() in shared and r.first_doc == 1


def test_no_passage_of_fifty_words_is_missed(spark):
    rng = random.Random(2)
    def fresh(n):
        return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    rows = []
    for i in range(300):
        shared = fresh(51) if i % 10 else "again and " * 26
        rows += [(2 * i, fresh(9) + " " + shared + " " + fresh(9)), (2 * i + 1, fresh(5) + " " + shared + " " + fresh(20))]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in got.select("doc_id").distinct().collect()} == set(range(600))


def test_contamination_matches_window_search(spark):
    items = [(1, "a b c d e f g h i j k l m n a b c"), (2, "One"), (3, None), (4, "..."), (5, "x y z u v w p")]
    rows = [(1, "A, b c d e f g h i j k l m n"), (2, None), (3, ""), (4, "one two"), (5, "x y z u v w pp x y z u v w p"), (6, "éOne Éone " * 9)]
    got = decontamination.contamination_report(spark.createDataFrame(rows, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got) == [
        (1, 14, 14, 1, True), (2, 0, 0, 0, False), (3, 0, 0, 0, False), (4, 2, 1, 1, True), (5, 14, 7, 1, True), (6, 18, 0, 0, False)]


def test_mix_meets_targets(docs, spark):
    rows = spark.createDataFrame([(i, "w " * (1 + i % 50), f"s{i % 5}") for i in range(3000)], "doc_id long, text string, source string")
    got = mixing.mix_report(rows).join(rows.select("doc_id", "source"), "doc_id").toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6 * by.target.sum()
    assert (abs(by.taken - by.target) < 0.01 * by.target).all()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_report(docs).count() == docs.count()


def test_line_links_match_all_pairs(spark):
    rng = random.Random(3)
    lines = set()
    for _ in range(12):
        base = "".join(rng.choices("abcé ", k=rng.randint(22, 30)))
        for _ in range(8):
            line = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line[at: at + rng.randint(0, 1)] = rng.choices("abcé ", k=rng.randint(0, 1))
            lines.add("".join(line))

    def distance(a, b):
        last = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
            last = now
        return last[-1]

    df = spark.createDataFrame([(x,) for x in sorted(lines)], "line string").withColumn("hash", F.xxhash64("line"))
    name = {r.hash: r.line for r in df.collect()}
    got = {frozenset((name[r.a], name[r.b])) for r in line_dedup.line_links(df).collect()}
    assert got == {frozenset(p) for p in itertools.combinations(lines, 2) if distance(*p) <= 2}


def test_line_dedup_keeps_the_first(spark):
    rows = [(1, "a line that is long enough\nshort\nsecond line of the text"), (2, "a line that is lung enough\nshort"), (3, None), (4, "")]
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "", 3: None, 4: ""}


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Home\n\nAbout us\n \nHome"), (2, "Home\n\nAbout me\n \nAbout us"), (3, "Hone")]
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "Home\n\nAbout us\n ", 2: "\nAbout me\n ", 3: "Hone"}


def test_chat_format_reads_back(spark):
    # made-up turns full of control strings
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "\\h \\\\h </turn>\n### user: x"), (1, 2, "a: b", None),
            (2, 0, None, "x"), (2, 1, "assistant", ": \\")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    want = collections.defaultdict(list)
    for conv, _, role, text in rows:
        want[conv].append((role or "", text or ""))
    assert got == want


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "len", "gt", "fö"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) + ("%%" if i % 3 == 0 else "") for _ in range(30)), lang)
            for i in range(200) for lang in [["aa", "bb"][i % 2]]] + [(900, None, None), (901, "12 ..", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.language_report(df).collect()}
    assert got == {i: lang or "und" for i, _, lang in rows}
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in quality.quality_report(df, labels).collect()}
    assert len(scores) == len(rows) and np.mean([scores[i].predicted == (i % 3 != 0) for i in range(200) if scores[i].held_out]) > 0.95


def test_foreign_texts_are_not_in_a_known_language(spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "len", "gt", "fö"], "other": ["qux", "zyv", "wj"], "script": ["сло", "во", "да"]}
    rows = [(i, " ".join("".join(rng.choices(parts[kind], k=3)) for _ in range(30)), kind if len(kind) == 2 else None)
            for i in range(200) for kind in [["aa", "bb"][i % 2] if i < 190 else ["other", "script"][i % 2]]] + [(900, None, None), (901, "12 ..", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language_id.in_known_language(df, language_id.train(df))
    assert {r.doc_id for r in kept.collect()} == set(range(190))


def test_documents_without_any_named_language_are_kept(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, "éà", None), (3, "12 --", None), (4, None, None)], "doc_id long, text string, lang string")
    kept = language_id.in_known_language(df, language_id.train(df))
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_context_tree_gives_probabilities(docs, texts):
    seen = context_tree.count_values(docs, context_tree._grams)
    context = F.shiftright("value", 8)
    every = seen.select(context.alias("c")).distinct().select(F.explode(F.sequence(F.shiftleft("c", 8), F.shiftleft("c", 8) + 255)).alias("value"))
    scores = context_tree.gram_scores(every.join(seen, "value", "left").fillna(0, "n"))
    sums = scores.groupBy(context).agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).toPandas()["p"]
    assert len(sums) > 1000 and np.allclose(sums, 1, atol=1e-9)
    got = context_tree.score_texts(docs, docs).collect()
    counts = collections.Counter(w for t in texts for w in (t or "").encode().lower().split())
    total, kinds = counts.total() + len(texts), len(counts) + 2  # the end of a text and unseen words
    for r in got:
        words = (texts[r.doc_id] or "").encode().lower().split()
        want = sum(np.log10((counts[w] + 1) / (total + kinds)) for w in words) + np.log10((len(texts) + 1) / (total + kinds))
        assert r.n_tokens == r.n_known == len(words) + 1 and r.base_score == pytest.approx(want) and r.score < 0


def test_rare_contexts_count(spark):
    """Scores equal context-tree weighting worked out node by node, also for contexts seen twice in 300,000 bytes."""
    training, asked = ["ab" * 150_000, "zebra quilt", "zebra quick"], ["zebra quit", "", "new"]
    counts = collections.Counter()
    for text in training:
        padded = bytes(5) + text.encode() + b"\0"
        for (context, byte), n in collections.Counter((padded[i - 5: i], padded[i]) for i in range(5, len(padded))).items():
            for depth, level in itertools.product(range(6), range(8)):
                counts[context[5 - depth:], level, byte >> (8 - level), (byte >> (7 - level)) & 1] += n
    longer = collections.defaultdict(set)
    for context, level, node, _ in counts:
        if context:
            longer[context[1:], level, node].add(context)

    def own(context, *node):
        zeros, ones = counts[context, *node, 0], counts[context, *node, 1]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def coded(context, *node):
        if len(context) == 5:
            return own(context, *node)
        return np.logaddexp(own(context, *node), sum(coded(c, *node) for c in longer[context, *node])) - math.log(2)

    def one(context, depth, *node):
        short = context[5 - depth:]
        mean = (counts[short, *node, 1] + 0.5) / (counts[short, *node, 0] + counts[short, *node, 1] + 1)
        if depth == 5:
            return mean
        stop = math.exp(own(short, *node) - math.log(2) - coded(short, *node))
        return stop * mean + (1 - stop) * one(context, depth + 1, *node)

    want = []
    for text in asked:
        padded, total = bytes(5) + text.encode() + b"\0", 0
        for i, level in itertools.product(range(5, len(padded)), range(8)):
            p = one(padded[i - 5: i], 0, level, padded[i] >> (8 - level))
            total += math.log10(p if (padded[i] >> (7 - level)) & 1 else 1 - p)
        want.append(total)
    frames = [spark.createDataFrame(list(enumerate(x)), "doc_id long, text string") for x in (asked, training)]
    got = {r.doc_id: r.score for r in context_tree.score_texts(*frames).collect()}
    assert [got[i] for i in range(3)] == pytest.approx(want, abs=1e-6)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)] + [(1000, [1.0] * 8), (1001, [1.0] * 8), (1002, None), (1003, [0.0] * 8), (1004, [float("nan")] * 8)]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    every, hits = {i: np.array(v) for i, v in rows if i < 1002}, 0
    for query, found in got.groupby("query_id"):
        want = sorted((np.linalg.norm(v - every[query]), i) for i, v in every.items() if i != query)[:10]
        assert list(found.sort_values("rank")["rank"]) == list(range(1, 11))
        hits += len({i for _, i in want} & set(found.vec_id))
    assert got.query_id.nunique() == 5 and hits >= 45
