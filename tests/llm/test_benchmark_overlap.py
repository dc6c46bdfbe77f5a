"""Benchmark search against a search that tries every window at every place."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cabline.llm import benchmark_overlap as bo

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text, items, window):
    def words(t):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(item)
    return len(doc), len(hit), sorted(found)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abA é-1", max_size=30), max_size=6), st.text("abA é-1", max_size=80),
       st.integers(1, 5))
def test_search_equals_brute_force(item_texts, text, window):
    items = [(str(i), t) for i, t in enumerate(item_texts)]
    words, hits, found = bo.words_of(text), [], set()
    for s in bo.build_searches(items, window):
        for start, ids in s.find(words):
            hits.append((start, start + s.length))
            found |= ids
    assert (len(words), bo.covered(hits), sorted(found)) == brute(text, items, window)


def test_overlap_on_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Éa", "x1", "and", "zu", "Ofen"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(30)), (2, "Short one"), (3, None), (4, ""), (None, text(12)), (2, text(11))]
    docs = [(1, items[0][1]), (1, items[0][1]), (None, None), (2, ""), (3, "a SHORT, one!"),
            (4, text(5000) + " " + items[5][1].upper().replace("É", "é") + "."), (5, text(40))]
    got = {}
    for per_block in (100, 2):
        monkeypatch.setattr(bo, "ITEMS_PER_BLOCK", per_block)
        rows = bo.overlap(spark.createDataFrame([(*d, 7) for d in docs], "doc_id int, text string, N_Hit int"),
                          spark.createDataFrame(items, "item_id int, text string")).collect()
        assert all(r.document["N_Hit"] == 7 for r in rows)
        got[per_block] = sorted((str(r.document.doc_id), r.n_words, r.n_hit, r.item_ids) for r in rows)
    named = [("" if i is None else str(i), t) for i, t in items]
    assert got[100] == got[2] == sorted((str(d), *brute(t, named, 10)) for d, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert bo.overlap(docs, none).first().n_hit == 0
    assert bo.overlap(docs.where("doc_id < 0"), none).count() == 0
