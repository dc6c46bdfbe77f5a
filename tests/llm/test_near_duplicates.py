"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cabline.llm import near_duplicates as nd
from cabline.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_groups(rows, k, percent):
    """Component (smallest id) of each row by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[max(root(i), root(j))] = min(root(i), root(j))
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    return [(r[0], len(s), min((x for x in ids[root(i)] if x is not None), default=None))
            for i, (r, s) in enumerate(zip(rows, sets))]


def copies(seed, n):
    """Made-up texts: originals, edited copies, shared openings and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["of", "The", "ñ"]
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "ONE  two\tthree"]
    for _ in range(n):
        base = [rng.choice(words) for _ in range(rng.choice([5, 40, 120]))]
        for _ in range(rng.choice([1, 1, 3, 12])):
            edited = list(base)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (None, texts[20]), (3, texts[20]), (3, texts[20])]


@pytest.mark.parametrize("small_node, words, percent", [(400, 3, 85), (400, 5, 80), (16, 3, 85)])
def test_groups_equal_brute_force(spark, monkeypatch, small_node, words, percent):
    monkeypatch.setattr(nd, "SMALL_NODE", small_node)
    rows = copies(words, 80)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, group int")
    got = [(r.doc_id, r.n_shingles, r.component_id)
           for r in nd.near_duplicate_groups(docs, words, percent).collect()]
    assert sorted(got, key=str) == sorted(brute_groups(rows, words, percent), key=str)


def test_group_too_large_for_a_node(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_NODE", 8)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*base[:i], "edited", *base[i + 1:]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in nd.near_duplicate_groups(docs).collect()} == {0}


def test_pages_of_one_template_with_few_copies(spark, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_NODE", 40)
    template, rows = [f"t{i}" for i in range(120)], []
    for i in range(300):
        own = [f"p{i}x{j}" for j in range(11)]
        rows.append((i, " ".join(template + own)))
        if i % 5 == 0:
            # Pages are 0.84 alike; this one also shares two words of its own: 0.87.
            rows.append((1000 + i, " ".join([*template, *own[:2], *(f"q{i}x{j}" for j in range(9))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(docs, 3, 85).collect()]
    assert sorted(got) == sorted(brute_groups(rows, 3, 85))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}}
