"""Subword likelihood: all segmentations, exact word counts, and what the model learns."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from cabline.llm import queries
from cabline.llm.subword_likelihood import END_SHARE, SPACE, piece_weights, score_texts, spelling

UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spelled_ways(text, pieces, byte):
    """Probabilities of all segmentations, one by one."""
    if not text:
        return [1.0]
    ways = [math.exp(pieces[text[:n]]) * rest for n in range(1, len(text) + 1) if text[:n] in pieces
            for rest in spelled_ways(text[n:], pieces, byte)]
    if text[0] not in pieces:
        ways += [math.exp(byte * len(text[0].encode())) * rest for rest in spelled_ways(text[1:], pieces, byte)]
    return ways


@pytest.mark.parametrize("word", ["a", "there", "été", "͸x", "日本語", "12:30", SPACE])
def test_sum_over_all_segmentations(vocabulary, word):
    pieces, byte, longest = piece_weights(vocabulary)
    ways = spelled_ways(SPACE + word, pieces, byte)
    assert spelling(word, pieces, byte, longest) == pytest.approx(math.log(math.fsum(ways)))
    assert sum(map(math.exp, pieces.values())) + 256 * math.exp(byte) == pytest.approx(1)


def test_counts_and_scores_equal_text_by_text(spark, vocabulary):
    # Invented texts; some are null, empty, very long or repeated.
    rng = random.Random(2)
    words = ["The", "the", "Été", "x\x1cy", "n\xa0b", "42", "house", "housing", "w" * 3000]
    docs = [(i, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\r", "\x0b"]).join(rng.choices(words, k=rng.randint(0, 30))))
            for i in range(200)]
    docs += [(300, None), (301, ""), (302, "the " * 50_000), (7, "same row"), (7, "same row"), (None, "no id")]

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)) + [""]

    def held_out(i):
        return zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0

    train = Counter(w for i, t in docs if not held_out(i) for w in tokens(t))
    n, v = train.total(), len(train)
    known = piece_weights(vocabulary)
    want = []
    for i, text in docs:
        found = tokens(text)
        base = sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in found)
        spelled = [math.log(END_SHARE) if w == "" else spelling(w, *known) for w in found]
        model = sum((math.log(train[w] + v * math.exp(s)) if train[w] else math.log(v) + s) - math.log(n + v)
                    for w, s in zip(found, spelled)) / math.log(10)
        want.append([-1 if i is None else i, held_out(i), len(found), sum(train[w] > 0 for w in found), n,
                     round(base, 6), round(model, 6), round(sum(spelled) / math.log(10), 6)])
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, word int").repartition(4)
    got = [[-1 if r.doc_id is None else r.doc_id, *r[1:5], *(round(x, 6) for x in r[5:])]
           for r in score_texts(frame, vocabulary).collect()]
    assert len(got) == len(want)
    for a, b in zip(sorted(got), sorted(want)):
        assert a == pytest.approx(b)


def test_learns_from_the_other_documents(spark, tables):
    rows = queries.text_likelihood(spark, tables).where("held_out").collect()
    tokens = sum(r.n_tokens for r in rows)
    # Counted words make held-out texts far likelier than spelling alone does.
    assert sum(r.score - r.spelling_score for r in rows) / tokens > 2
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)


def test_empty_table(spark, vocabulary):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
