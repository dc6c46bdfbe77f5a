"""Fill-in-middle: the boundary set, and exact cuts and round trips on odd texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cabline.llm import queries
from cabline.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from cabline.llm.fill_in_middle import fill_in_middle, restore


@pytest.mark.parametrize("kind, share", [(ArrayContainer, 0.01), (BitmapContainer, 0.4), (RunContainer, 1.0)])
def test_select_in_every_container(kind, share):
    rng = np.random.default_rng(8)
    positions = np.flatnonzero(rng.random(300_000) < share)
    positions = positions[(positions < 70_000) | (positions > 200_000)]  # some chunks are empty
    members = BoundarySet(positions)
    assert type(members.containers[0]) is kind
    assert len(members) == len(positions)
    assert (members.select(np.arange(len(positions))) == positions).all()


def rearranged(i, text):
    """Form, cuts and output of one text, as the module describes them."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return [i, len(units), "plain", None, None, text]
    if h[3] % 100 < 20:
        return [i, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"]
    return [i, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"]


def odd_documents():
    # Invented texts; some hold marks, parts of marks, or characters of several bytes.
    rng = random.Random(4)
    parts = ["word", "É", "日本", "\n", " ", "1", "<", ">", "P>", "<S", "𝄞", "é", "\x00"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "has <P> in it"), (503, "<M>"), (504, "ab" * 90_000), (505, "é!" * 90_000)]
    return docs + [(506, " x" * 90_000), (7, "same"), (7, "same"), (None, "no id here")]


def test_equals_text_by_text(spark, tmp_path):
    docs = odd_documents()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, fim string")
    got = fill_in_middle(frame.repartition(3))
    rows = got.select("doc_id", "fim.*", restore(got["fim.output"], got["fim.form"]).alias("back"), "text").collect()
    assert all(r.back == (r.text or "") for r in rows)
    want = [rearranged(i, t) for i, t in docs]
    assert sorted(str(list(r[:6])) for r in rows) == sorted(map(str, want))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}

    frame.write.parquet(f"{tmp_path}/documents.parquet")
    def sha(text):
        return hashlib.sha256((text or "").encode()).hexdigest()
    digests = [[r.doc_id, r.form, r.output_sha256, r.restored_sha256]
               for r in queries.fill_in_middle(spark, str(tmp_path)).collect()]
    want = [[i, w[2], sha(w[5]), sha(t)] for (i, t), w in zip(docs, want)]
    assert sorted(map(str, digests)) == sorted(map(str, want))


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
