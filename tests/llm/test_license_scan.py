"""Licence notices: held-out wordings, unknown notices and odd texts."""

from __future__ import annotations

import random

from cabline.llm.license_scan import find_licenses


def test_held_out_notices(spark):
    rng = random.Random(6)

    def filler():
        return " ".join(rng.choice(["the", "rain", "fell", "on", "version", "free", "work", "of"]) for _ in range(30))
    notices = {"apache": "Code is licensed under the Apache License, Version 2.0, see file.",
               "mit": "This library is released under the MIT license", "cc-by-nc": "licensed under cc by-nc 4.0",
               "gpl": "You can redistribute it and/or modify it under the terms of the GNU General Public License",
               None: "Our licence fees rise in autumn, the ministry said."}
    rows = [(i, filler(), "") for i in range(300)]
    rows += [(1000 + i, f"{filler()}\n{n}\n\n{filler()}", f or "") for i, (f, n) in enumerate(notices.items())]
    odd = [(None, None, ""), (2000, "", ""), (2001, "\n\n", ""), (1000, notices["mit"], "mit"), (3000, "w " * 60000, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, words string")
    got = sorted((str(r.doc_id), ",".join(r.licenses)) for r in find_licenses(docs).collect())
    assert got == sorted((str(i), f) for i, _, f in rows + odd)


def test_unknown_notices_and_ordinary_use_of_their_words(spark):
    unknown = ["The data are distributed under the terms of the Harbour Public License.",
               "No page may be reproduced without permission of the publisher. All rights reserved."]
    ordinary = ["He copied the recipe from his aunt and baked bread.", "The pilot lost the licence after the flight.",
                "With permission of the mayor, they danced in the square.", "Rain fell on the old roofs."]
    docs = spark.createDataFrame(list(enumerate(unknown + ordinary)), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.n_notices, r.n_unknown) for r in find_licenses(docs).collect()}
    assert [got[i] for i in range(6)] == [([], 0, 1)] * 2 + [([], 0, 0)] * 4


def test_notices_without_words_about_licences(spark):
    notices = {"mit": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
               "gpl": "It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."}
    texts = [f"Rain fell on the old roofs.\n{n}" for n in notices.values()] + ["The kind words were of use to us."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.n_notices) for r in find_licenses(docs).collect()}
    assert got == {0: (["mit"], 1), 1: (["gpl"], 1), 2: ([], 0)}


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
