"""Repeated passages against a search of every string in all earlier text."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cabline.llm import queries
from cabline.llm import repeated_passages as rp


def brute(rows, length):
    """(doc_id, bytes, removed, spans, digest) of each row by direct search."""
    out, earlier, same_id, last = [], set(), set(), object()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        if doc_id != last:
            earlier, same_id, last = earlier | same_id, set(), doc_id
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for p in range(len(data) - length + 1):
            s = data[p:p + length]
            if s in earlier or s in own:
                gone[p:p + length] = b"\1" * length
            own.add(s)
        same_id |= own
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        rest = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), runs, sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize("most_stretches", [10_000, 2])
def test_equals_brute_force(spark, tmp_path, monkeypatch, most_stretches):
    monkeypatch.setattr(rp, "INDEX_STRETCHES", most_stretches)
    monkeypatch.setattr(rp, "INDEX_BYTES", 3_000)
    rng = random.Random(8)

    def text(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))
    passages = [text(n) for n in (99, 100, 101, 150, 400)]
    texts = [None, "", "short", "x" * 99, "y" * 1000, "The " * 200, "z" * 100, "z" * 101]
    for _ in range(90):
        parts = [text(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            i = rng.randrange(len(p)) if rng.random() < 0.3 else 0
            parts += [p[i:] if rng.random() < 0.5 else p[:i] + "#" + p[i + 1:], text(rng.randrange(40))]
        texts.append("".join(parts))
    texts += [texts[20], texts[20], texts[30]]
    # Texts that only repeat themselves.
    texts += ["a" * 150, "q" * 101, "One more phrase. " * 13, "-+" * 51 + text(300)]
    ids = [i * 3 - 40 for i in range(len(texts))]
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    # Rows that are equal, or equal in id only, do not start before one another.
    new = text(600)
    rows += [(5000, new)] * 2 + [(5001, new + "!"), (6000, text(300) + passages[4])] * 2
    rows += [(7000, s + text(150) + s) for s in [text(130)] * 3] + [(None, new[:400]), (None, new[:300]), (None, "b" * 120)]
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, name string").repartition(
        5).write.parquet(f"{tmp_path}/documents.parquet")
    def key(row):
        return row[0] is not None, row[0] or 0, row[1:]
    got = sorted(map(tuple, queries.repeated_passages(spark, str(tmp_path)).collect()), key=key)
    assert got == sorted(brute(rows, 100), key=key)


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a" * 150), (None, None), (4, "b" * 120), (4, "b" * 120)],
                                 "doc_id long, text string")
    assert rp.remove_repeats(docs).count() == 4
    assert rp.remove_repeats(docs.where("doc_id > 9")).count() == 0
