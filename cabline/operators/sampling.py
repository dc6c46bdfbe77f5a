"""Repeatable, partition-independent sampling and train/test splits.

Every row gets a hash of its key and a seed: the first eight hex digits of
MD5("seed:key parts"), read as an unsigned integer.  The same row always gets
the same number, however the data is partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_SPAN = float(2 ** 32)


def seeded_hash(seed: int, keys: Sequence[str | Column]) -> Column:
    """First 8 hex digits of MD5('seed:k1:k2...') as an unsigned 32-bit integer."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string")
                                  for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")


def assign_split(df: DataFrame, keys: Sequence[str], test: float = 0.2, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Adds ``train`` or ``test``: test when hash / 2^32 < ``test``."""
    h = seeded_hash(seed, keys)
    return df.withColumn(name, F.when(h / F.lit(HASH_SPAN) < F.lit(test), "test").otherwise("train"))


def sample_rows(df: DataFrame, n: int, seed: int, keys: Sequence[str],
                slack: float = 1.2) -> DataFrame:
    """Exactly min(n, rows) rows with the smallest seeded hash, ties by ``keys``.

    The hash is uniform, so a threshold keeping about ``slack * n`` rows is
    chosen from the row count and checked; only the rows under it are sorted.
    No single task ever orders more than that small candidate set.
    """
    if n <= 0:
        return df.limit(0)
    hashed = df.withColumn("__h", seeded_hash(seed, keys))
    total = df.count()
    if total <= n:
        return hashed.drop("__h")
    share = min(1.0, slack * n / total + 64.0 / total)
    while True:
        cut = int(share * HASH_SPAN)
        candidates = hashed.where(F.col("__h") <= F.lit(cut))
        if share >= 1.0 or candidates.count() >= n:
            break
        share = min(1.0, share * 2)
    return candidates.orderBy("__h", *keys).limit(n).drop("__h")
