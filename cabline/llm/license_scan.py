"""Finds licence notices in texts, paragraph by paragraph.

A logistic regression on hashed words and word pairs tells ordinary text,
notices of each licence family and notices of other licences (``unknown``) apart.
It learns from passages cut out of known notices and, as ordinary text, from a
bounded sample of paragraphs of the corpus and from sentences that use the words
of notices in other senses.  A quarter of these sentences is held out: they set
the probability of being a notice that a paragraph needs.  The family must also
be confirmed by comparison with its notices.  Notices without a confirmed family
are unknown, if they share some wording with notices.

Every paragraph is classified.  Null and empty texts have no paragraphs.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.llm.frames import materialize
from cabline.session import bounded_broadcast

# Common notices by licence family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
               "except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", "Released under the BSD 3-Clause License."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
            "This program is distributed in the hope that it will be useful, but without any warranty, without even "
            "the implied warranty of merchantability or fitness for a particular purpose."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person "
            "obtaining a copy of this software and associated documentation files, to deal in the Software "
            "without restriction", "The software is provided as is, without warranty of any kind, express or implied, "
            "including but not limited to the warranties of merchantability, fitness for a particular purpose and "
            "noninfringement."],
}
FAMILIES = ["none", "unknown", *NOTICES]
# Notices of other licences: every beginning with every end, and whole sentences.
OTHER_GRANTS = ["Licensed under the terms of", "This file may be used under", "Use of this text is subject to",
                "This document is distributed under", "You may copy this work only under"]
OTHER_LICENSES = ["a commercial license agreement.", "the Open Data Licence, version 2.", "the licence of the publisher.",
                  "the terms agreed with the seller.", "the Artistic License.", "the license of the project."]
OTHER_NOTICES = ["All rights reserved.", "Copyright by the authors.", "Copyright 2020 the contributors, all rights reserved.",
                 "No part may be copied without written permission of the publisher.",
                 "Reproduction without permission is prohibited."]
# Ordinary sentences with words of notices: everyone with everything they did.
PEOPLE = ["He", "She", "They", "The teacher", "Our neighbour", "The ministry", "My aunt", "The company"]
DEEDS = ["copied the letter by hand and posted it.", "lost the driving license in May.", "asked for permission to leave early.",
         "raised the licence fees for taxis in autumn.", "was permitted to enter the hall.", "copied a picture from the book.",
         "gave permission for the march.", "needs a fishing licence for the lake.", "wrote an essay about copyright law.",
         "copied the song from the radio.", "got permission to build a garage.", "renewed the licence of the pub.",
         "watched a gnu at the zoo.", "explained to the class what copyright means."]
# Paragraphs of the corpus with these words are no examples of ordinary text.
CUES = r"(?i)licen[cs]|warrant(?:y|ies)|copyright|copied|permission|permitted|redistribut|gnu|creative commons|\bcc[ -]by|rights reserved"
# Ordinary paragraphs of the corpus used for training.
ORDINARY_PARAGRAPHS = 5_000
# Share of ordinary held-out sentences that may reach the needed probability.
FALSE_SHARE = 0.005
CONFIRMED = 0.6


def words_of(text: Column) -> Column:
    """Lower-cased words of letters, digits and inner dots."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)*"), F.lit(0))


def training_rows(spark: SparkSession, paragraphs: DataFrame) -> DataFrame:
    """Labelled word lists: (words, label, held_out)."""
    known = [(float(FAMILIES.index(f)), n) for f, notices in NOTICES.items() for n in notices]
    unknown = [(1.0, n) for n in OTHER_NOTICES + [" ".join(n) for n in product(OTHER_GRANTS, OTHER_LICENSES)]]
    given = spark.createDataFrame(known + unknown + [(0.0, " ".join(n)) for n in product(PEOPLE, DEEDS)],
                                  "label double, text string")
    # Every passage of a notice that is long enough to tell is an example.
    words = given.select("label", words_of(F.col("text")).alias("all"))
    cut = words.select("label", "all", F.explode(F.sequence(F.lit(0), F.size("all") - 1)).alias("skip"))
    passages = cut.where("skip = 0 or (label > 0 and skip <= size(all) - 8 and size(all) > 12)").select("label", F.explode(
        F.array(F.slice("all", F.col("skip") + 1, F.size("all")), F.slice("all", F.col("skip") + 1, F.lit(12)))).alias("words"),
        ((F.col("label") == 0) & (F.pmod(F.xxhash64("all"), F.lit(4)) == 0)).alias("held_out"))
    ordinary = (paragraphs.where(~F.col("text").rlike(CUES)).orderBy(F.xxhash64("text")).limit(ORDINARY_PARAGRAPHS)
                .select(F.lit(0.0).alias("label"), words_of(F.col("text")).alias("words"), F.lit(False).alias("held_out")))
    return passages.union(ordinary).where("size(words) > 0")


def train(rows: DataFrame) -> tuple[PipelineModel, float]:
    """The fitted classifier and the probability that a notice needs."""
    stages = [HashingTF(inputCol="words", outputCol="single", numFeatures=2**14, binary=True),
              NGram(inputCol="words", outputCol="pairs"),
              HashingTF(inputCol="pairs", outputCol="double", numFeatures=2**15, binary=True),
              VectorAssembler(inputCols=["single", "double"], outputCol="features"),
              LogisticRegression(maxIter=40, regParam=1e-4, family="multinomial")]
    model = Pipeline(stages=stages).fit(rows.where("not held_out"))
    best = model.transform(rows.where("held_out")).select((1 - vector_to_array("probability")[0]).alias("p"))
    limit = best.agg(F.percentile_approx("p", 1 - FALSE_SHARE)).first()[0]
    return model, max(0.5, limit or 0.0)


def pairs(w: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))), lambda x, i: F.concat_ws(
        " ", x, F.get(w, i + 1))))


def worded_as_notice(words: Column) -> Column:
    """Whether three word pairs, or all of a shorter paragraph, occur in notices.

    Scattered common words can look like a notice to the classifier.
    """
    examples = [n for notices in NOTICES.values() for n in notices] + OTHER_NOTICES + OTHER_GRANTS + OTHER_LICENSES
    known = F.array_distinct(F.flatten(F.array(*[pairs(words_of(F.lit(n))) for n in examples])))
    return F.size(F.array_intersect(pairs(words), known)) >= F.least(F.size(pairs(words)), F.lit(3))


def confirmed(words: Column, family: Column) -> Column:
    """Whether most word pairs of a notice or of the paragraph are shared."""
    def share(notice: str) -> Column:
        known = pairs(words_of(F.lit(notice)))
        return F.size(F.array_intersect(pairs(words), known)) / F.least(F.size(pairs(words)), F.size(known))
    return F.coalesce(*[F.when(family == f, F.greatest(*[share(n) for n in notices], F.lit(0.0)) >= CONFIRMED)
                        for f, notices in NOTICES.items()], F.lit(False))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of (doc_id, text) rows.

    Returns one row per document: doc_id, licenses (families found, sorted) and
    n_notices, n_unknown (notices of a family, and of none that is known).
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    paragraphs = rows.select("row_key", F.explode(F.split("text", r"\n+")).alias("text")).where("text <> ''")
    training = materialize(training_rows(docs.sparkSession, paragraphs), "license-examples")
    model, needed = train(training)
    candidates = paragraphs.select("row_key", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    probability = vector_to_array("probability")
    # The likeliest class other than ordinary text.
    notice = F.slice(probability, 2, len(FAMILIES) - 1)
    family = F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position(notice, F.array_max(notice)).cast("int"))
    judged = model.transform(candidates).where(1 - probability[0] >= needed).select("row_key", "words", family.alias("family"))
    named = judged.withColumn("family", F.when(confirmed(F.col("words"), F.col("family")), F.col("family")))
    named = named.where(F.col("family").isNotNull() | worded_as_notice(F.col("words")))
    found = named.groupBy("row_key").agg(F.array_sort(F.collect_set("family")).alias("licenses"),
                                         F.count("family").alias("n_notices"), F.count_if(F.col("family").isNull()).alias("n_unknown"))
    zero = F.lit(0).cast("long")
    return rows.select("doc_id", "row_key").join(bounded_broadcast(materialize(found, "notices")), "row_key", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", zero).alias("n_notices"), F.coalesce("n_unknown", zero).alias("n_unknown"))
