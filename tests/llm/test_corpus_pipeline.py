"""The corpus pipeline on a small table folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary file")


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_stages_keep_columns_and_take_effect(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in cp.STAGES:
        docs = cp.materialize(stage(spark, docs, tables), "stage")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "near duplicates":
            assert docs.where("text is not null").select("text").distinct().count() == docs.where(
                "text is not null").count()
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.7 * counts[0]
    assert docs.agg(F.min("start")).first()[0] == 0, counts
