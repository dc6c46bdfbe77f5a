"""Source mixture: targets, exact budgets and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabline.llm import mixture, queries


def reshared(sizes, weights, share=1.5, cap=2.0):
    """Targets by resharing the excess again and again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(cap * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        target = {n: cap * sizes[n] if n in full else left * weight[n] / open_weight for n in names}
        above = {n for n in names if n not in full and target[n] > cap * sizes[n]}
        if not above:
            return target
        full |= above


def test_targets_and_taken_words(spark, tmp_path):
    rows = []
    for i in range(600):
        source = [None, "a", "B", "é", "hot"][min(4, i % 9)]
        rows.append((i, None if i % 50 == 7 else "w " * (i % 23), source, "clash"))
    rows += [(7, "same row twice", "a", None)] * 3 + [(None, "x y z", "tiny", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.source_mixture(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    expected = reshared(sizes, (3, 1, 2))
    by_target = Counter()
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_target[r.source_size, round(r.target, 6)] += r.taken
    assert set(by_target) == {(sizes[s], round(t, 6)) for s, t in expected.items()}
    for (_, target), taken in by_target.items():
        assert taken == pytest.approx(target, abs=3)
    again = queries.source_mixture(spark, str(tmp_path)).repartition(3).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))

    mixed = mixture.mix_documents(docs)
    assert mixed.columns == docs.columns
    total = mixed.agg(F.sum(mixture.word_count(F.col("text")))).first()[0]
    assert total == sum(r.taken for r in got)


@pytest.mark.parametrize("share", [0.4, 1.5, 1.9, 2.5])
def test_targets_equal_repeated_resharing(spark, share):
    rng = random.Random(int(share * 10))
    sizes = {f"s{i}": rng.choice([0, 3, 50, 51, 900]) + rng.randrange(40) for i in range(25)}
    sources = spark.createDataFrame([(s, s, n) for s, n in sizes.items()],
                                    "name string, source string, source_size long")
    got = {r.source: r.target for r in mixture.set_targets(sources, (3, 1, 2), share, 2).collect()}
    expected = reshared(sizes, (3, 1, 2), share) if share < 2 else {s: 2.0 * n for s, n in sizes.items()}
    assert got == pytest.approx(expected)


def test_empty_and_wordless(spark, tmp_path):
    docs = spark.createDataFrame([(1, " \n", "a"), (2, None, None)],
                                 "doc_id long, text string, source string")
    assert mixture.mix_documents(docs).count() == 2
    assert mixture.mix_documents(docs.where("doc_id > 5")).count() == 0
