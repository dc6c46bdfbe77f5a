"""Prepares a training corpus: filters, deduplicates, mixes and tokenizes documents.

``run(spark, tables_dir)`` takes ``documents``, ``labels`` and ``benchmark`` from
a table folder and applies ``STAGES`` in turn.  Each stage gets all documents
that the one before kept, read back from shared storage.  All but the last
return documents with unchanged columns; the last writes token files and
returns their digest per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.llm import benchmark_overlap, mixture, quality, token_files
from cabline.llm.frames import materialize, read_table
from cabline.llm.near_duplicates import near_duplicate_groups, row_key
from cabline.llm.queries import vocabulary_file
from cabline.session import bounded_broadcast, new_run_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drops the documents whose row_key is in ``dropped``."""
    keys = bounded_broadcast(materialize(dropped.select(F.col("row_key").alias("_key")).distinct(), "dropped"))
    return docs.join(keys, row_key() == F.col("_key"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that read unlike good, harmless ones."""
    labels = read_table(spark, tables_dir, "labels")
    trusted, flagged = labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1")
    return without(docs, quality.judge(docs, trusted, flagged).where("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    groups = near_duplicate_groups(docs)
    unique = without(docs, groups.where("not kept"))
    # Rows that repeat both id and text share their key: one of them stays.
    repeated = groups.where("kept").groupBy("row_key").count().where("count > 1")
    if repeated.isEmpty():
        return unique
    once = unique.withColumn("_key", row_key()).dropDuplicates(["_key"])
    return once.drop("_key")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = benchmark_overlap.overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and cuts the sources to their target weights."""
    mixed = mixture.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the documents as token files and returns their digest."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, vocabulary_file())
    return token_files.token_digests(spark, folder)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_documents),
    ("benchmark overlap", without_benchmarks),
    ("mixture", mixed_sources),
    ("tokens", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
