"""Language of each word and text: script ranges, trigram scores and a Viterbi path.

Training counts byte trigrams of lower-cased words per language, hashed to a
fixed number of buckets, so the model has the same size for any corpus. To label
a text, the scripts of a word rule out languages that do not use them, its
trigrams score the rest, and the best path over the words, with a penalty for
each change of language, labels spans of mixed text. The language with the most
labelled letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import bytetext

BUCKET_BITS = 16
#: Log-probability that a change of language must gain.
SWITCH = 12.0
BLOCK = 1 << 22
UNKNOWN = "und"
#: A text is foreign if its letters score worse on average than training text by the first number, plus the
#: second over the root of their count, since short texts vary more.
FOREIGN = 1.0, 14.0

#: Script of a UTF-8 lead byte: 0 continuation or other, 1 Latin, 2 Greek, 3 Cyrillic, 4 Armenian and Hebrew,
#: 5 Arabic and neighbours, 6 Indic and South-East Asian, 7 Japanese kana and Han, 8 Hangul.
SCRIPT = np.zeros(256, dtype=np.int8)
for _first, _last, _script in ((0x61, 0x7A, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3), (0xD5, 0xD7, 4),
                               (0xD8, 0xDF, 5), (0xE0, 0xE1, 6), (0xE3, 0xE9, 7), (0xEA, 0xED, 8)):
    SCRIPT[_first: _last + 1] = _script
SCRIPTS = 9
_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x61:0x7B] = True
_LETTER[0x80:] = True


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram that ends at each byte (non-letters count as blanks), and the words' starts, ends and documents."""
    data = bytetext.LOWER[data]
    starts, ends, firsts = bytetext.runs(_LETTER[data], offsets)
    plain = np.where(_LETTER[data], data, 32).astype(np.uint32)
    code = plain.copy()
    code[1:] |= plain[:-1] << np.uint32(8)
    code[2:] |= plain[:-2] << np.uint32(16)
    code[starts] = plain[starts] | np.uint32(0x2000)  # a word starts after a blank, whatever stood before
    second = starts + 1
    second = second[second < ends]
    code[second] = plain[second] | (plain[second - 1] << np.uint32(8)) | np.uint32(0x200000)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), starts, ends, firsts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, feature, n): trigram buckets, then letters of each script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for first, end, data, offsets in bytetext.blocks(batch.column(1), BLOCK):
            buckets, starts, ends, _ = _trigrams(data, offsets)
            document = np.repeat(np.arange(end - first), np.diff(offsets))
            letter = _LETTER[bytetext.LOWER[data]]
            names, code = np.unique(langs[first:end].astype(str), return_inverse=True)
            of = code[document]
            for k, name in enumerate(names):
                mine = letter & (of == k)
                total = totals.setdefault(name, np.zeros((1 << BUCKET_BITS) + SCRIPTS, dtype=np.int64))
                total[: 1 << BUCKET_BITS] += np.bincount(buckets[mine], minlength=1 << BUCKET_BITS)
                total[1 << BUCKET_BITS:] += np.bincount(SCRIPT[bytetext.LOWER[data[mine]]], minlength=SCRIPTS)
    for name, total in totals.items():
        feature = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(feature)), pa.array(feature.astype(np.int32)), pa.array(total[feature])],
                                         names=["lang", "feature", "n"])


def train(labelled: DataFrame) -> dict:
    """Model from the columns lang and text; rows without a language are ignored.

    All rows are counted by Spark. What reaches the driver is one count per
    language and bucket, 65,545 per language at most.
    """
    counts = (labelled.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), "text")
              .mapInArrow(_count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    size = 1 << BUCKET_BITS
    table = np.zeros((len(langs), size + SCRIPTS))
    table[counts["lang"].map({lang: k for k, lang in enumerate(langs)}).to_numpy(dtype=int), counts["feature"].to_numpy(dtype=int)] = counts["n"]
    grams, scripts = table[:, :size] + 0.1, table[:, size:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    allowed = scripts >= 0.001 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    allowed[:, 0] = True
    usual = (table[:, :size] * scores).sum(axis=1) / np.maximum(table[:, :size].sum(axis=1), 1)
    return {"langs": langs, "scores": scores, "allowed": allowed, "usual": usual}


def _path(scores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Best language of each word (rows of ``scores``) with ``SWITCH`` lost per change.

    All documents of a block advance together, one word at a time, longest first.
    """
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = firsts[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    came = np.zeros(scores.shape, dtype=bool)  # whether the best way to a language changes to it here
    source = np.zeros(len(scores), dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]), dtype=np.float32)
    for step, n in enumerate(active):
        at, now = begin[:n] + step, total[:n]
        best = now.argmax(axis=1)
        jump = now[np.arange(n), best][:, None] - SWITCH
        came[at], source[at] = now < jump, best
        total[:n] = np.maximum(now, jump) + scores[at]
    label = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = begin[:n] + step, state[:n]
        label[at] = now
        state[:n] = np.where(came[at, now], source[at], now)
    return label


def label_words(data: np.ndarray, offsets: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language index, start and end of each word, each document's first word, and how much worse than usual each word scores.

    The last is infinite for words in a script that no language of the model uses.
    """
    buckets, starts, ends, firsts = _trigrams(data, offsets)
    scores = np.zeros((len(starts), len(model["langs"])), dtype=np.float32)
    if len(starts):
        edges = np.stack([starts, ends], axis=1).ravel()
        script = np.maximum.reduceat(np.append(SCRIPT[bytetext.LOWER[data]], 0), edges)[::2]
        for k in range(len(model["langs"])):
            scores[:, k] = np.add.reduceat(np.append(model["scores"][k][buckets], np.float32(0)), edges)[::2]
        scores -= 1e4 * ~model["allowed"].T[script]
    label = _path(scores, firsts)
    loss = model["usual"][label] * (ends - starts) - scores[np.arange(len(label)), label]
    if len(starts):
        loss[~model["allowed"].any(axis=0)[script]] = np.inf
    return label, starts, ends, firsts, loss


def _labels(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language and share of letters for each text, and whether its letters look like a language of the model."""
    langs = np.array([*model["langs"], UNKNOWN], dtype=object)
    names, shares, familiar = [np.zeros(0, dtype=object)], [np.zeros(0)], [np.zeros(0, dtype=bool)]
    for first, end, data, offsets in bytetext.blocks(texts, BLOCK):
        label, starts, ends, firsts, loss = label_words(data, offsets, model)
        document = np.repeat(np.arange(end - first), np.diff(firsts))
        letters = np.zeros((end - first, len(langs)))
        np.add.at(letters, (document, label), ends - starts)
        total = letters.sum(axis=1)
        usable = np.isfinite(loss)
        size = np.bincount(document[usable], (ends - starts)[usable], end - first)
        lost = np.bincount(document[usable], loss[usable], end - first)
        familiar.append((2 * size >= total) & (lost <= FOREIGN[0] * size + FOREIGN[1] * np.sqrt(size)))
        plain = np.concatenate([[0], np.cumsum(SCRIPT[bytetext.LOWER[data]] * (data < 128))])[offsets]
        for d in np.flatnonzero((total > 0) & (np.diff(plain) == 0)):  # no a-z: other characters may be signs only
            if not any(c.isalpha() for c in data[offsets[d]: offsets[d + 1]].tobytes().decode("utf-8", "replace")):
                letters[d] = total[d] = 0
        names.append(langs[np.where(total > 0, letters.argmax(axis=1), len(langs) - 1)])
        shares.append(letters.max(axis=1) / np.maximum(total, 1))
    return np.concatenate(names), np.concatenate(shares), np.concatenate(familiar)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares, _ = _labels(batch.column(1), model.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(shares)], names=["doc_id", "lang_pred", "score"])

    return run


def _known(model, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, familiar = _labels(batch.column(text), model.value)
            yield batch.filter(pa.array((names != UNKNOWN) & familiar))

    return run


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; score is the share of letters labelled with lang_pred.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts when the model knows no language.
    """
    if not model["langs"]:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: dict) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in a language of the model.

    Texts mostly in other scripts are left out, and those whose letters follow each other as in none of the languages.
    A model without languages, as from documents that name none, can rule out only texts without a letter.
    """
    if not model["langs"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_known(shared, docs.columns.index("text")), docs.schema)


def held_out(modulus: int, remainder: int):
    """Rows set aside from training, by the checksum of their doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Predictions for all documents by a model that has seen two thirds of them: doc_id, held_out, lang_pred, score."""
    model = train(docs.where(~held_out(3, 1)))
    return identify(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
