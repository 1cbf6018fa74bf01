"""Fingerprint groups, spelling variants and tokenizer alignment against plain loops on small made-up texts."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from staycast.llm import fingerprints, spelling, token_alignment

DOCS = "doc_id long, text string, node string, bits string, a long, word string, key int"


def table(spark, texts):
    """Texts beside columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", 2) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up words: long texts with single changed words, so that fingerprints lie close, and odd rows."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghéà", k=rng.randint(3, 8))) for _ in range(200)]
    rows = []
    for _ in range(6):
        words = rng.choices(vocabulary, k=400)
        for _ in range(15):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    return rows + [None, "", " \n\t", "one", "One", "a b c", "12 -- $$", rows[0], "long " * 20_000]


def smallest_reachable(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_all_pairs(spark, texts):
    prints = [simhash(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    label = smallest_reachable(len(texts), links)
    assert any(prints[a] != prints[b] for a, b in links)
    got = fingerprints.fingerprint_groups(table(spark, texts), width=4).collect()
    assert sorted(map(tuple, got)) == [(i, f"{p:016x}", label[i]) for i, p in enumerate(prints)]


def test_fingerprints_of_one_dense_family_are_all_linked(spark):
    """Variants of one bit pattern, made up directly: all links between groups must be found."""
    rng = random.Random(3)
    bits = sorted({sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)} | {2**63, 2**64 - 1})
    links = {(a, b) for a, b in itertools.combinations(range(len(bits)), 2) if (bits[a] ^ bits[b]).bit_count() <= 4}
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    alone = spark.createDataFrame([(b, i, 1) for i, b in enumerate(signed)], "bits long, component long, size long")
    found = {tuple(sorted(map(int, r))) for r in fingerprints._links_between_groups(alone).collect()}
    assert found == links


def near_by_hand(words):
    def edits(w):
        yield from (w[:i] + w[i + 1:] for i in range(len(w)))

    near = {w: set() for w in words}
    for a, b in itertools.combinations(words, 2):
        if a in edits(b) or b in edits(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1:
            near[a].add(b)
            near[b].add(a)
    return near


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(250)}
    long = "".join(rng.choices("abc", k=spelling.LONGEST + 10))
    words |= {long, long[1:], long[:-1], long[:30] + "x" + long[31:], long[:spelling.LONGEST], long[:spelling.LONGEST + 1], "aa", "aaa", "ab" * 3000}
    counts = {w: rng.choice([3, 5, 10, 20, 50, 200]) for w in sorted(words)}
    near = near_by_hand(sorted(words))
    form = {}
    for w in words:
        best = min(near[w], key=lambda u: (-counts[u], u), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    want = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        want.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    rows = spark.createDataFrame([(*x, "clash") for x in counts.items()], "word string, n long, near string")
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect())) == sorted(want)


def test_word_counts_match_plain_loop(spark, texts):
    want = collections.Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{doc}:{run}".encode())
            if check % 97 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            want[run] += 1
    got = spelling.word_counts(table(spark, texts)).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}


def aligned_by_hand(text, first, second):
    """Token ids, links and groups of one text, walking both token lists side by side."""
    ids = [[i for i, _ in side] for side in (first, second)]
    ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (first, second)]
    a = b = 0
    links, groups, group = [], [], [[ids[0][0]], [ids[1][0]]]
    while True:
        links.append((ids[0][a], ids[1][b]))
        left, right = ends[0][a], ends[1][b]
        if left == right:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = [[], []]
        if left == right == len(text):
            return links, groups
        if left <= right:
            a += 1
            group[0].append(ids[0][a])
        if right <= left:
            b += 1
            group[1].append(ids[1][b])


@pytest.mark.parametrize("broadcast", [1 << 20, 20])
def test_token_alignment_matches_side_by_side_walk(spark, texts, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "MOST_BROADCAST", broadcast)
    texts = texts[:20] + texts[-9:] + ["<|endoftext|> a <s> b</s>", "  two  spaces \n\n", "x" * 5000, "日本語 ▁x ﬁ", "\x00 a", " ", "don't DON'T 1234"]
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level vocabulary shows bytes without a printable character as those from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found, counts = {}, collections.Counter()
    for doc, text in enumerate(texts):
        whole = f" {text or ''}".encode()
        first = [(i, bytes(shown[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(f" {text or ''}", add_special_tokens=False).ids]
        second = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
                  for i in pieces.encode(text or "")]
        if text and all(b"".join(t for _, t in side) == whole for side in (first, second)):
            found[doc] = len(first), len(second), *aligned_by_hand(whole, first, second)
            counts.update(found[doc][2])
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for doc in range(len(texts)):
        n_a, n_b, links, groups = found.get(doc, (0, 0, [], []))
        want.append((doc, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    assert 0 < len(found) < len(texts)
    assert sorted(map(tuple, token_alignment.token_alignment(table(spark, texts)).collect())) == want


def test_empty_tables_give_empty_results(spark, texts):
    none = table(spark, texts).limit(0)
    assert fingerprints.fingerprint_groups(none).count() == 0
    assert token_alignment.token_alignment(none).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(none)).count() == 0
