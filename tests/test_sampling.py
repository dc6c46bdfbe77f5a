"""Seeded hashing: splits and samples independent of partitioning."""

from __future__ import annotations

import hashlib

from cabline.operators.sampling import assign_split, sample_rows, seeded_hash


def py_hash(seed, *keys):
    text = ":".join([str(seed), *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_hash_matches_definition(spark):
    df = spark.createDataFrame([(0, 5), (3, 123456789)], "p int, o bigint")
    got = [r[0] for r in df.select(seeded_hash(42, ["p", "o"])).collect()]
    assert got == [py_hash(42, 0, 5), py_hash(42, 3, 123456789)]


def test_split_is_partition_independent(spark):
    df = spark.range(5000).selectExpr("cast(id % 8 as int) as p", "id as o")
    a = assign_split(df, ["p", "o"]).where("split = 'test'")
    b = assign_split(df.repartition(13), ["p", "o"]).where("split = 'test'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.count() / 5000
    assert 0.17 < share < 0.23


def test_sample_is_exact_against_brute_force(spark):
    df = spark.range(3000).selectExpr("cast(id % 5 as int) as p", "id as o")
    got = sorted((r.p, r.o) for r in sample_rows(df.repartition(7), 500, 42, ["p", "o"]).collect())
    rows = [(py_hash(42, p, o), p, o) for p, o in ((i % 5, i) for i in range(3000))]
    want = sorted((p, o) for _, p, o in sorted(rows)[:500])
    assert got == want
    assert sample_rows(df, 10**6, 42, ["p", "o"]).count() == 3000
