"""Mixes document sources to target weights, cut at exact word budgets.

Every source gets a target number of words.  Its documents are put in the
order of a seeded random key.  The source is taken whole as often as its
target allows, and once more from the front of that order until the target is
reached exactly; the document at the cut counts in part.

The position of the cut comes from prefix sums of word counts: first over key
ranges of a source, then over the documents of the one range that holds the
cut.  No task ever orders a whole source, however large it is.

A null text has no words.  Null sources form a source of their own, after all
others.  Rows that are equal in id and text share a place in the order: at a
cut, each gets an equal part.  Results depend only on the rows and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabline.llm.frames import materialize
from cabline.session import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
# A source is cut into this many key ranges (a power of two).
KEY_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_name(source: Column) -> Column:
    """A non-null name for a source, distinct for null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def random_key(seed: int, *columns: Column) -> Column:
    """The seeded place of a row in its source."""
    return F.xxhash64(F.lit(seed), *columns)


def set_targets(sources: DataFrame, weights: Sequence[float], share: float,
                max_epochs: float) -> DataFrame:
    """Adds each source's target to (name, source, source_size).

    Sources take ``weights`` in turn, in code-point order, null last.  They
    share ``share`` times all words by weight.  No target exceeds
    ``max_epochs`` times its source; what is above goes to the others by
    weight.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    capped = (sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in order of cap over weight.  Each has a level, the words
    # per unit of weight, if it and all later ones stay below their caps.
    by_level = W.orderBy("full_at", "name").rowsBetween(W.unboundedPreceding, -1)
    every = W.partitionBy()
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))))
    levels = capped.withColumn("level", level)
    # The first source that stays below its cap sets the level of all later ones.
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "name", "level"))
                    ).over(every)["level"]
    return levels.select("name", "source", "source_size", F.least(
        F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap"))).alias("target"))


def find_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source where its last, partial epoch ends.

    ``sized`` has (name, key, size).  New columns: epochs (whole passes),
    cut_key, cut_taken (words still taken at that key) and cut_size (words at
    that key).  All words of smaller keys are taken once more.
    """
    budget = F.round("target").cast("long")
    planned = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
        budget / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))
    key_range = F.shiftright("key", 64 - KEY_RANGE_BITS)
    rest = bounded_broadcast(planned.select("name", "rest"))
    in_source = W.partitionBy("name")
    ranges = (sized.groupBy("name", key_range.alias("range")).agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(in_source.orderBy("range")))
              .join(rest, "name").where("upto - words <= rest and rest < upto")
              .select("name", "range", "rest", (F.col("upto") - F.col("words")).alias("before")))
    cut_range = bounded_broadcast(materialize(ranges, "cut-ranges"))
    cuts = (sized.withColumn("range", key_range).join(cut_range, ["name", "range"])
            .groupBy("name", "key", "rest", "before").agg(F.sum("size").alias("cut_size"))
            .withColumn("upto", F.col("before") + F.sum("cut_size").over(in_source.orderBy("key")))
            .where("upto - cut_size <= rest and rest < upto")
            .select("name", F.col("key").alias("cut_key"), "cut_size",
                    (F.col("rest") - F.col("upto") + F.col("cut_size")).alias("cut_taken")))
    return planned.drop("rest").join(cuts, "name", "left")


def plan_mixture(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                 max_epochs: float = 2) -> DataFrame:
    """Targets and cuts of every source of (source, key, size) rows."""
    named = sized.withColumn("name", source_name(F.col("source")))
    sources = named.groupBy("name").agg(F.first("source").alias("source"),
                                        F.sum("size").alias("source_size"))
    targets = materialize(set_targets(sources, weights, share, max_epochs), "targets")
    return materialize(find_cuts(named, targets), "mixture")


def taken_words(row: str, plan: str) -> Column:
    """Words taken of a row, repeats counted.

    ``row`` names a struct of its key and size, ``plan`` one of its source's plan.
    """
    key, size, cut = F.col(row)["key"], F.col(row)["size"], F.col(plan)
    part = F.floor(size * cut["cut_taken"] / cut["cut_size"]).cast("long")
    again = F.when(key < cut["cut_key"], size).when(key == cut["cut_key"], part).otherwise(0)
    return cut["epochs"] * size + again


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source, ...) repeated
    as their source's target asks, those at a cut shortened to its last word.
    Rows of which nothing is taken go; documents without words stay once.
    """
    key = random_key(seed, F.col("doc_id"), F.col("text"))
    sized = materialize(docs.select("source", key.alias("key"), word_count(F.col("text")).alias("size")),
                        "sizes")
    plan = bounded_broadcast(plan_mixture(sized, weights, share, max_epochs))
    plan = plan.select(F.struct("name", "epochs", "cut_key", "cut_taken", "cut_size").alias("_plan"))
    size = word_count(F.col("text"))
    row = docs.select(F.struct(*docs.columns).alias("_row"), F.struct(key.alias("key"), size.alias("size"),
                      source_name(F.col("source")).alias("name")).alias("_at"))
    joined = row.join(plan, F.col("_at.name") == F.col("_plan.name"))
    taken = joined.select("_row", "_at.size", taken_words("_at", "_plan").alias("_taken"))
    pieces = F.when(F.col("size") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.concat(
        F.array_repeat(F.col("size"), F.floor(F.col("_taken") / F.col("size")).cast("int")),
        F.when(F.col("_taken") % F.col("size") > 0, F.array(F.col("_taken") % F.col("size")))
        .otherwise(F.array().cast("array<bigint>"))))
    shortened = F.array_join(F.slice(F.regexp_extract_all("_row.text", F.lit(WORD), F.lit(0)),
                                     F.lit(1), F.col("_words").cast("int")), " ")
    return (taken.select("_row", "size", F.explode(pieces).alias("_words"))
            .select(*[(F.when(F.col("_words") == F.col("size"), F.col("_row.text")).otherwise(shortened)
                       if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns]))
