"""Resampling towards a target: exact results on odd rows, and the checksums."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cabline.llm import queries
from cabline.llm.importance_resampling import resample
from cabline.llm.span_checksums import BLOCK, span_crc32

UPPER = {c: c + 32 for c in range(65, 91)}


def test_checksums_of_spans():
    rng = random.Random(3)
    data = np.frombuffer(rng.randbytes(5000), np.uint8)
    spans = [(0, n) for n in (1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 2 * BLOCK + 1, 5000)]
    spans += [(a, a + rng.randint(1, 400)) for a in range(0, 4000, 37)]
    got = span_crc32(data, np.array([a for a, _ in spans]), np.array([b for _, b in spans]))
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def expected(docs, target, percent, lengths, buckets, least, seed=2024):
    """The same draw, text by text."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        runs = [" ".join(words[i:i + n]) for n in lengths for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    own = Counter(b for _, t in docs for b in features(t)[1])
    other = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = own.total(), other.total()
    out = []
    for i, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((other[b] + 1) * (s_all + buckets) / ((own[b] + 1) * (t_all + buckets))))
                     for b in found)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                    n_words])
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for r in out:
        r.append(None)
    for place, r in enumerate(able[:len(able) * percent // 100], 1):
        r[5] = place
    return sorted(map(str, ([*r[:4], r[5]] for r in out)))


def odd_documents():
    # Invented words; some texts are null, empty, very long or repeated.
    rng = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "日本", "gamma-ray", "Z" * 150, "it's", "\x85", "\x7f", "tail\n"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(150)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "beta " * 30_000), (904, "q" * 70_000)]
    docs += [(7, "same " * 25)] * 3 + [(None, "same " * 25)] * 2
    return docs


@pytest.mark.parametrize("lengths, buckets", [((1,), 10_000), ((1, 2, 4), 50)])
def test_equals_text_by_text(spark, lengths, buckets):
    docs, target = odd_documents(), ["beta beta été", None, "", "Alpha x1 alpha"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(frame, wanted, 30, lengths, buckets)
    assert got.columns == ["document", "n_words", "n_features", "weight", "score", "rank"]
    rows = [[r.document.doc_id, r.n_features, r.weight, r.score, r.rank] for r in got.collect()]
    # Repeated rows share all but their ranks, which are taken in turn.
    assert sorted(map(str, rows)) == expected(docs, target, 30, lengths, buckets, 20)


def test_query_and_empty_tables(spark, tmp_path):
    docs = odd_documents()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", "été x1")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(str(list(r)) for r in queries.resampled_documents(spark, str(tmp_path)).collect())
    assert got == expected(docs, ["été x1"], 10, (1,), 10_000, 20)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, 10).count() == 0
