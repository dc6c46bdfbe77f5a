"""Order-sensitive fingerprints: equality, edits, moves and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cabline.llm.fingerprints import as_text, fingerprint, likeness


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    prints = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [(r.s, r.same) for r in prints.select("i", likeness(F.col("a"), F.col("b")).alias("s"), (
        as_text(F.col("a")) == as_text(F.col("b"))).alias("same")).orderBy("i").collect()]


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(900)}" for _ in range(2000)]
    text = " ".join(words)
    few = list(words)
    for i in range(0, 2000, 200):
        few[i] = "edit"
    moved = " ".join(words[1000:] + words[:1000])
    other = " ".join(f"v{rng.randrange(900)}" for _ in range(2000))
    got = compare(spark, [(text, text), (text, " ".join(few)), (text, moved), (text, other),
                          (text, " ".join(words[:1500]) + " " + other[:3000])])
    assert got[0] == (1.0, True)
    assert got[1][0] > 0.8 and got[1][0] > got[2][0] > got[3][0] == 0.0
    assert 0.2 < got[4][0] < 0.9


def test_repetition_counts_and_odd_texts(spark):
    got = compare(spark, [("a b " * 400, "a b " * 200), (None, ""), ("", "x"), ("one", "one"),
                          ("é " * 30000, "é " * 30000), (" \n\t ", "")])
    assert 0.1 < got[0][0] < 0.9
    assert [g[0] for g in got[1:]] == [1.0, 0.0, 1.0, 1.0, 1.0]
