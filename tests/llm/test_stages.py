"""The stages from raw documents to a mixed corpus, on small made-up documents."""

import random

import corpus_pipeline


def test_line_stage_drops_blank_documents_and_keeps_all_columns(spark):
    parts = ["the first of three paragraphs", "the second of three paragraphs, longer", "and a third one to close the text"]
    rows = [(1, "\n".join(parts), 0, 7), (2, "\n\n".join(parts), 0, 8), (3, "", 0, 9), (4, None, 0, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, lines int")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.n_chars, r.lines) for r in kept.collect()} == {(1, len(rows[0][1]), 7), (3, 0, 9), (4, None, 10)}


def test_all_stages(spark, tmp_path):
    rng = random.Random(3)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "len", "gt", "fö"]}

    def text(lang, n=60):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    item, copied = text("aa", 20), text("aa")
    rows = [(i, text(lang), lang, f"s{i % 2}") for i in range(60) for lang in [["aa", "bb"][i % 2]]]
    rows += [(100, copied, "aa", "s0"), (101, copied + " katomi", "aa", "s0"), (102, "... 12", None, "s1"), (103, item + " " + text("aa", 10), "aa", "s1")]
    docs = spark.createDataFrame([(i, t, lang, s, len(t)) for i, t, lang, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before_mix = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before_mix = stage(spark, before_mix, str(tmp_path))
        assert before_mix.columns == docs.columns, name
    assert {r.doc_id for r in before_mix.collect()} == {*range(60), 100}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mixed.collect()} <= {*range(60), 100} and mixed.count() > 0
