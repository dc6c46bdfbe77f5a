"""Rejects low-quality and harmful texts by language models of known texts.

The model is an interpolated modified Kneser-Ney model of character n-grams,
one per language, trained on trusted text.  Tasks count n-grams; the count
tables are then joined with their contexts' and their shorter n-grams' tables
to give every seen n-gram its probability and every context its back-off
weight.  The model lies in shared storage, one part per language, and tasks
read the parts that their texts need.

A text is rejected when its perplexity exceeds that of nearly all trusted texts
in its language.  A fifth of the trusted texts is kept out of the training for
this comparison, since a model knows its own training texts too well; where few
are left, the limit is wider.  Perplexities of short texts are drawn towards the language's
mean, since few characters say little.

Harmful texts mostly read as fluently as others: a few words tell them apart.  So
each language has a second model, trained on texts flagged as harmful.  A text's
harm is the log likelihood ratio of a mixture in which one word in 200 comes from
that model.  The text is rejected when its harm exceeds that of nearly all
trusted texts, and odds of 1,000 to 1.

Texts without a language, or in one without trusted text, are scored by a model
of all languages and kept, as are null and empty texts.  Without flagged texts in
a language, harm is 0.  A text both trusted and flagged counts as flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabline.llm.frames import materialize
from cabline.llm.storage import file_system
from cabline.session import bounded_broadcast, new_run_dir

ORDER = 5
# Characters are numbered below 2**BITS; those of higher code points share numbers.
BITS = 12
PLAIN = 3072
SLICE_CHARS = 500_000
# Characters' worth of weight of a language's mean in a text's perplexity.
PRIOR_CHARS = 60
# One in so many trusted texts sets the limits instead of training the model.
HELD_OUT = 5
ALL_LANGUAGES = ""
# Names a language's model of flagged texts.
FLAGGED = "flagged:"
# The share of words that a harmful text takes from the flagged model.
FLAGGED_SHARE = 0.005
LEAST_HARM = float(np.log(1000))


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-gram codes ending at every character, and which text each belongs to.

    Every text is preceded by line breaks, so that its first characters have
    full contexts.
    """
    gap = "\n" * (ORDER - 1)
    points = np.frombuffer((gap + gap.join(texts)).encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(points < PLAIN, points, PLAIN + points % (2**BITS - PLAIN)).astype(np.int64)
    codes = np.zeros(len(points) - ORDER + 1, np.int64)
    for i in range(ORDER):
        codes = (codes << BITS) | points[i:len(points) - ORDER + 1 + i]
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + ORDER - 1) - lengths - (ORDER - 1)
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return codes[np.repeat(starts, lengths) + inside], owner


def text_slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Cuts the rows of each language into slices of bounded length."""
    for _, rows in batch.groupby("lang", sort=False):
        cut = (rows["text"].str.len().cumsum() // SLICE_CHARS).to_numpy()
        for value in np.unique(cut):
            yield rows[cut == value]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Counts all n-grams of (lang, text) rows per language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_slices(batch):
                grams, n = np.unique(symbols(rows["text"].tolist())[0], return_counts=True)
                yield pd.DataFrame({"lang": rows["lang"].iloc[0], "gram": grams, "n": n})

    return (texts.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def discounts(table: DataFrame) -> DataFrame:
    """Each language's discounts for n-grams seen once, twice and more often."""
    seen = [F.count_if(F.col("n") == i).cast("double") for i in range(1, 5)]
    counts = table.groupBy("lang").agg(*[s.alias(f"n{i}") for i, s in enumerate(seen, 1)])
    y = F.coalesce(F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2")), F.lit(0.5))

    def discount(i: int) -> Column:
        value = i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        return F.greatest(F.lit(0.1), F.least(F.coalesce(value, F.lit(0.5 * i)), F.lit(i - 0.1)))
    return counts.select("lang", *[discount(i).alias(f"d{i}") for i in (1, 2, 3)])


def train(trusted: DataFrame) -> str:
    """Trains on (lang, text) rows and returns the model's folder.

    Languages that start with FLAGGED are left out of the model of all languages.
    """
    by_language = materialize(count_ngrams(trusted), "ngrams")
    every = by_language.where(~F.col("lang").startswith(FLAGGED)).groupBy("gram").agg(F.sum("n").alias("n"))
    tables = {ORDER: materialize(by_language.unionByName(
        every.withColumn("lang", F.lit(ALL_LANGUAGES))), "ngrams")}
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count the different characters seen before them.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
        tables[order] = materialize(tables[order + 1].groupBy("lang", shorter.alias("gram")).agg(
            F.count("*").alias("n")), "ngrams")
    parts, lower = [], None
    for order in range(1, ORDER + 1):
        table = tables[order].join(bounded_broadcast(discounts(tables[order])), "lang")
        discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        table = table.select("lang", "gram", "n", discount.alias("d"),
                             F.shiftright("gram", BITS).alias("context"),
                             F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1)).alias("shorter"))
        contexts = table.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("backoff"))
        joined = table.join(contexts, ["lang", "context"])
        joined = (joined.withColumn("lower", F.lit(1.0 / 2**BITS)) if lower is None else
                  joined.join(lower.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("lower")),
                              ["lang", "shorter"]))
        lower = materialize(joined.select("lang", "gram", (
            (F.col("n") - F.col("d")) / F.col("total") + F.col("backoff") * F.col("lower")).alias("p")), "ngrams")
        parts += [lower.select("lang", F.lit(order).alias("order"), F.lit("seen").alias("kind"), "gram",
                               F.log("p").alias("value")),
                  contexts.select("lang", F.lit(order).alias("order"), F.lit("context").alias("kind"),
                                  F.col("context").alias("gram"), F.log("backoff").alias("value"))]
    folder = new_run_dir(trusted.sparkSession, "language-model")
    reduce(DataFrame.union, parts).withColumn("part", part_name(F.col("lang"))).drop("lang").write.partitionBy(
        "part").parquet(folder)
    return folder


def part_name(lang: Column) -> Column:
    """The name of a language's part of the model."""
    return F.concat(F.lit("x"), F.hex(F.encode(lang, "utf-8")))


def load_model(folder: str, lang: str) -> dict[tuple[int, str], tuple[np.ndarray, np.ndarray]] | None:
    """A language's sorted n-gram codes and values by order and kind, or None."""
    store, root = file_system(folder)
    path = f"{root}/part=x{lang.encode().hex().upper()}"
    if store.get_file_info(path).type == FileType.NotFound:
        return None
    files = [f.path for f in store.get_file_info(FileSelector(path)) if f.path.endswith(".parquet")]
    parts: dict[tuple[int, str], list[tuple[np.ndarray, np.ndarray]]] = {}
    for file in files:
        for batch in pq.ParquetFile(store.open_input_file(file)).iter_batches(columns=["order", "kind", "gram", "value"]):
            order, kind, gram, value = batch.columns
            order, seen = order.to_numpy(), pc.equal(kind, "seen").to_numpy(zero_copy_only=False)
            for key in product(np.unique(order).tolist(), ("seen", "context")):
                here = (order == key[0]) & (seen == (key[1] == "seen"))
                parts.setdefault(key, []).append((gram.to_numpy()[here], value.to_numpy()[here].astype(np.float32)))
    model = {}
    for key in list(parts):
        grams, values = map(np.concatenate, zip(*parts.pop(key)))
        by_gram = np.argsort(grams)
        model[key] = grams[by_gram], values[by_gram]
    return model


def look_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of codes and whether each is in the table."""
    grams, values = table
    at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
    return values[at], grams[at] == codes


def surprise(model: dict, codes: np.ndarray) -> np.ndarray:
    """Negative log probability of the last character of each n-gram."""
    total = np.zeros(len(codes), np.float32)
    open_ = np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        grams = codes[open_] & ((1 << BITS * order) - 1)
        value, seen = look_up(model[order, "seen"], grams)
        total[open_[seen]] -= value[seen]
        open_, grams = open_[~seen], grams[~seen]
        if not len(open_):
            return total
        weight, known = look_up(model[order, "context"], grams >> BITS)
        total[open_[known]] -= weight[known]
    total[open_] += np.float32(np.log(2**BITS))
    return total


def harm_evidence(codes: np.ndarray, owner: np.ndarray, excess: np.ndarray, n_texts: int) -> np.ndarray:
    """Log likelihood ratio of each text with some words from the flagged model.

    ``excess`` is how much less each character surprises that model than the
    trusted one.
    """
    if not len(codes):
        return np.zeros(n_texts)
    last = codes & ((1 << BITS) - 1)
    starts = (last == 32) | ((last >= 9) & (last <= 13))
    starts[1:] |= owner[1:] != owner[:-1]
    word = np.cumsum(starts) - int(starts[0])
    ratio = np.logaddexp(np.log(1 - FLAGGED_SHARE), np.log(FLAGGED_SHARE) + np.bincount(word, excess))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return np.bincount(owner[first], ratio, n_texts)


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Adds to (..., lang, text) rows: surprise (mean per character), harm, n_scored
    and own_model (whether their language has one); drops the text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The tables are dropped with the task: its worker goes on to other jobs.
        load = lru_cache(maxsize=8)(load_model)
        for batch in batches:
            for rows in text_slices(batch):
                lang = rows["lang"].iloc[0]
                own = load(folder, lang)
                model = own or load(folder, ALL_LANGUAGES)
                codes, owner = symbols(rows["text"].tolist())
                n = np.bincount(owner, minlength=len(rows))
                # N-grams repeat: each is looked up once.
                places, distinct = pd.factorize(codes)
                each = surprise(model, distinct) if model else np.ones(len(distinct), np.float32)
                flagged = load(folder, FLAGGED + lang) if own else None
                harm = (harm_evidence(codes, owner, (each - surprise(flagged, distinct))[places], len(rows))
                        if flagged else 0.0)
                each = each[places]
                yield rows.drop(columns="text").assign(
                    surprise=np.bincount(owner, each, len(rows)) / np.maximum(n, 1), harm=harm, n_scored=n,
                    own_model=own is not None and lang != ALL_LANGUAGES)

    schema = ", ".join(f"`{c}` {t}" for c, t in docs.drop("text").dtypes)
    return docs.mapInPandas(run, f"{schema}, surprise double, harm double, n_scored long, own_model boolean")


def judge(docs: DataFrame, trusted_ids: DataFrame, flagged_ids: DataFrame,
          quantile: float = 0.995) -> DataFrame:
    """Perplexity, harm and verdict of each document (doc_id, lang, text).

    The models learn from the documents whose ids are in ``trusted_ids`` and
    ``flagged_ids``.  Returns (row_key, doc_id, lang, perplexity, threshold, harm,
    harm_threshold, kept); thresholds come from the given quantile of trusted
    texts in a language.
    """
    text = F.coalesce("text", F.lit(""))
    labelled = (trusted_ids.select("doc_id", F.lit(False).alias("flagged"))
                .union(flagged_ids.select("doc_id", F.lit(True)))
                .where("doc_id is not null").groupBy("doc_id").agg(F.max("flagged").alias("flagged")))
    rows = (docs.select("doc_id", F.coalesce("lang", F.lit(ALL_LANGUAGES)).alias("lang"), text.alias("text"),
                        F.xxhash64("doc_id", "text").alias("row_key"))
            .join(bounded_broadcast(labelled), "doc_id", "left")
            .withColumn("judge", ~F.col("flagged") & (F.pmod("row_key", F.lit(HELD_OUT)) == 0)))
    model_name = F.when(F.col("flagged"), F.concat(F.lit(FLAGGED), "lang")).otherwise(F.col("lang"))
    folder = train(rows.where("flagged is not null and not coalesce(judge, false) and lang <> '' and text <> ''")
                   .select(model_name.alias("lang"), "text"))
    scored = materialize(score(rows, folder), "scores")
    means = scored.where("judge").groupBy("lang").agg(
        (F.sum(F.col("surprise") * F.col("n_scored")) / F.sum("n_scored")).alias("mean"))
    smooth = (F.col("surprise") * F.col("n_scored") + PRIOR_CHARS * F.col("mean")) / (F.col("n_scored") + PRIOR_CHARS)
    smoothed = scored.join(bounded_broadcast(means), "lang", "left").withColumn(
        "perplexity", F.exp(F.coalesce(smooth, "surprise")))
    margin = 1 + 1 / F.sqrt(F.count("*"))
    limits = smoothed.where("judge and own_model").groupBy("lang").agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold"),
        F.greatest(F.percentile_approx("harm", quantile, 10_000) * margin, F.lit(LEAST_HARM)).alias("harm_threshold"))
    fits = (F.col("perplexity") <= F.col("threshold")) & (F.col("harm") <= F.col("harm_threshold"))
    return smoothed.join(bounded_broadcast(materialize(limits, "thresholds")), "lang", "left").select(
        "row_key", "doc_id", F.nullif("lang", F.lit(ALL_LANGUAGES)).alias("lang"), "perplexity", "threshold",
        "harm", "harm_threshold", F.coalesce(fits, F.lit(True)).alias("kept"))
