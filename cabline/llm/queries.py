"""The training-data operators applied to a table folder, one job per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.llm import benchmark_overlap as overlaps
from cabline.llm import fill_in_middle as middles
from cabline.llm import mixture, quality, token_files
from cabline.llm import secret_scan as secrets
from cabline.llm import url_filter as urls
from cabline.llm.frames import materialize, read_table
from cabline.llm.importance_resampling import resample
from cabline.llm.license_scan import find_licenses
from cabline.llm.near_duplicates import near_duplicate_groups
from cabline.llm.repeated_passages import remove_repeats
from cabline.llm.subword_likelihood import score_texts
from cabline.session import bounded_broadcast, new_run_dir


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents to flat token files and digests what the files hold."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                  vocabulary_file())
    return token_files.token_digests(spark, folder)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, per document, the words it shares with benchmark items."""
    found = overlaps.overlap(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                             read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = materialize(docs.select(
        "doc_id", "source", mixture.random_key(17, F.col("doc_id"), F.col("text")).alias("key"),
        mixture.word_count(F.col("text")).alias("size")), "sizes")
    plan = bounded_broadcast(mixture.plan_mixture(sized)).drop("source")
    return (sized.withColumn("name", mixture.source_name(F.col("source"))).join(plan, "name")
            .withColumns({"_row": F.struct("key", "size"), "_plan": F.struct(*plan.columns)})
            .select("doc_id", "size", "source_size", "target",
                    mixture.taken_words("_row", "_plan").alias("taken")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose three-word shingle sets are at least 85% alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3,
                                 percent=85).drop("row_key")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    base = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(docs).select(
        "doc_id", *[count(k) for k in secrets.KNOWN_FORMS],
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"), count("random"))


URL_RULES = ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/",
             "block net/fr/")


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by rules and learned path templates."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages, urls.parse_rules(URL_RULES)).drop("url")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and harm of every document, by models of good and of toxic documents."""
    labels = read_table(spark, tables_dir, "labels")
    return quality.judge(read_table(spark, tables_dir, "documents"), labels.where("quality = 1 and toxic = 0"),
                         labels.where("toxic = 1")).drop("row_key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes passages of 100 bytes and more that repeat earlier text."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return rows.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families named in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws a tenth of the longer documents, those most like the benchmark texts first."""
    ranked = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                      percent=10, keep=["doc_id"])
    return ranked.select("document.doc_id", "n_features", "weight", "score", "rank")


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents rearranged for filling in their middle, and of the texts restored."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    output, form = F.col("fim.output"), F.col("fim.form")
    return middles.fill_in_middle(docs).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(middles.restore(output, form), 256).alias("restored_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under the subword spelling model."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(read_table(spark, tables_dir, "documents"), vocabulary)
