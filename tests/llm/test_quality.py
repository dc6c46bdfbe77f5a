"""Quality model: probabilities that add up, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cabline.llm import quality


def prose(rng, n):
    """Made-up text of a small vocabulary."""
    return " ".join(rng.choice(["the", "rain", "fell", "on", "old", "roofs", "and", "lanes"]) for _ in range(n))


def test_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    texts = spark.createDataFrame([("en", prose(rng, 50)) for _ in range(20)], "lang string, text string")
    model = quality.load_model(quality.train(texts), "en")
    for context in ("the ", " old", "zzzz", "rain"):
        prefix = quality.symbols([context + "x"])[0][-1] >> quality.BITS << quality.BITS
        every = prefix + np.arange(2**quality.BITS)
        assert np.exp(-quality.surprise(model, every).astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_clean_texts_stay_and_junk_goes(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(3, 200)), "en", None) for i in range(400)]
    rows += [(i, "".join(rng.choice("QX#$%&zj9") for _ in range(300)), "en", 1) for i in range(400, 440)]
    odd = [(900, None, "en"), (901, "", None), (902, "tekst", "nl"), (None, "the rain", "en"), (1, rows[1][1], "en")]
    docs = spark.createDataFrame(rows + [(*o, 0) for o in odd], "doc_id long, text string, lang string, kept int")
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 400, 2), None]], "doc_id long")
    got = quality.judge(docs, trusted, trusted.limit(0)).collect()
    assert len(got) == len(rows) + len(odd)
    kept = {r.doc_id: r.kept for r in got}
    assert sum(kept[i] for i in range(1, 400, 2)) >= 197
    assert not any(kept[i] for i in range(400, 440))
    assert kept[900] and kept[901] and kept[902] and kept[None]


def test_without_trusted_texts_or_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long")
    assert quality.judge(docs, none, none).first().kept
    assert quality.judge(docs.where("doc_id > 1"), none, none).count() == 0


def test_harmful_texts_go_by_few_words(spark):
    # Made-up stand-ins for insults, at about one word in 30.
    rng = random.Random(6)

    def harmful():
        words = prose(rng, 120).split()
        for at in rng.sample(range(120), 4):
            words[at] = rng.choice(["grumblox", "snarfle", "vilquat"])
        return " ".join(words)
    rows = [(i, "en", prose(rng, 120)) for i in range(300)] + [(i, "en", harmful()) for i in range(300, 380)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    trusted, flagged = docs.where("doc_id < 200"), docs.where("doc_id between 300 and 339")
    got = {r.doc_id: r for r in quality.judge(docs, trusted.union(docs.where("doc_id = 300")), flagged).collect()}
    assert not any(got[i].kept for i in range(300, 380))
    assert sum(got[i].kept for i in range(200, 300)) >= 99


def test_harm_adds_up_by_word():
    texts = ["a bb", "", "ccc"]
    codes, owner = quality.symbols(texts)
    excess = np.array([1.0, 2, 3, 4, 5, 6, 7])
    share = quality.FLAGGED_SHARE

    def word(total):
        return np.log(1 - share + share * np.exp(total))
    assert quality.harm_evidence(codes, owner, excess, 3) == pytest.approx([word(1) + word(9), 0, word(18)])
