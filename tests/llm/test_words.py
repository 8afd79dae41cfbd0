"""Spelling variants, periodic runs and token ids against plain versions, on small
made-up texts with odd rows: nulls, empty and very long texts, repeated rows, and
extra columns."""

import hashlib
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerloom.llm import periodic_runs, piece_tokens, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts, ratio):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = [forms[word], None, n, len(near), counts[best] if forms[word] else None]
    for word, row in out.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {(word, *row) for word, row in out.items()}


@pytest.mark.parametrize("index_words", [1 << 14, 5])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    rng = random.Random(5)
    counts = {"a" * 7: 3, "a" * 8: 300, "a" * 3000: 2, "a" * 2999 + "b": 90, "ébauche": 40, "ebauche": 2}
    for _ in range(12):
        word = "".join(rng.choices("abcé", k=rng.randint(7, 9)))
        for n in (500, 60, 4, 2, 2):
            counts.setdefault(word, n)
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "x", word[i] + "y"]) + word[i + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("once more", "x"), ("short", "x"), ("short", "x"), ("", "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string"))
    assert {tuple(r) for r in found.collect()} == _variants(counts, 10)


def test_no_words_have_no_variants(spark):
    none = spelling.spelling_variants(spark.createDataFrame([], "word string"))
    assert none.columns == ["word", "form", "root", "n", "n_near", "form_n"] and none.count() == 0


def test_letter_runs_fold_ascii_only(spark):
    rows = spark.createDataFrame([("ÀB1c-Éx", ), (None, ), ("", )], "text string")
    assert [r[0] for r in rows.select(spelling.letter_runs(F.col("text"))).collect()] == [["Àb", "c", "Éx"], [], []]


def _runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "a " * 11, "a " * 12, "x\t" + "a b " * 6 + "a y", "same " * 20000]
    for _ in range(80):
        words = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(10, 150))
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randint(2, 8)
        words = words[:start + period] + [words[start + i % period] for i in range(len(words) - start - period)] + words[:3]
        texts.append("  ".join(words))
    texts.append(texts[-1])
    rows = [(i % 70, t, 1) for i, t in enumerate(texts)]
    found = periodic_runs.collapse_periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, start int").repartition(3))
    want = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found.collect()) == sorted(want)


def test_token_ids_equal_the_whole_encoder(spark, monkeypatch):
    monkeypatch.setattr(piece_tokens, "BLOCK_BYTES", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    texts = [None, "", " ", "   ", "a", " a  b ", "▁a ▁▁b", "<s> hi</s>", "a\n\n b\tc\x00d", "日本語 \U0001F600x é", "word " * 30000, "x" * 5000]
    texts += ["".join(rng.choices([" ", "  ", "the", "ing", "É", "▁", "\n", "7", "ß"], k=40)) for _ in range(60)]
    rows = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)] + [(1, "", "x")], "doc_id int, text string, ids string")
    encoded = piece_tokens.encode_texts(rows, path)
    found = [(r[0], r[1], r[2]) for r in encoded.select("doc_id", "ids", piece_tokens.decoded(encoded, "ids", path)).collect()]
    want = [(i if i % 9 else None, model.encode(t or ""), model.decode(model.encode(t or ""))) for i, t in enumerate(texts)] + [(1, [], "")]
    order = lambda row: hashlib.md5(repr(row).encode()).hexdigest()
    assert sorted(found, key=order) == sorted(want, key=order)


def test_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_periodic_runs(none).count() == piece_tokens.encode_texts(none, path).count() == 0
