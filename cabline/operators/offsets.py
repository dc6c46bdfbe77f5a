"""Gaps in the offsets of a stored topic.

Brokers number the messages of a topic partition without holes.  What is
missing from Bronze was either lost before the ingest read it, or had no
payload and was left out on purpose.

Offsets are cut into blocks of fixed width, which bounds the rows of a block
whatever the topic's size.  Each block is put in order by itself and learns
the last stored offset before it from a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOPIC_PARTITION = ("topic", "partition")
BLOCK_BITS = 20


def with_previous(rows: DataFrame, keys: Sequence[str], at: str, value: str, levels: int = 2) -> DataFrame:
    """Adds ``previous``: the last non-null ``value`` at an earlier ``at`` of the same keys.

    ``at`` is a whole number, unique among the rows of a key, and ``value``
    grows with it.  Blocks of ``at`` are ordered one by one.  Their last values
    are carried over in the same way, ``levels`` times, before a table of
    blocks is ordered whole.
    """
    def earlier(*group: str):
        window = Window.partitionBy(*group).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(window)

    if not levels:
        return rows.withColumn("previous", earlier(*keys))
    block = f"{at}_block"
    blocked = rows.withColumn(block, F.shiftright(at, BLOCK_BITS))
    lasts = blocked.groupBy(*keys, block).agg(F.max(value).alias(value))
    carried = with_previous(lasts, keys, block, value, levels - 1).select(
        *keys, block, F.col("previous").alias("carried"))
    return (blocked.withColumn("previous", earlier(*keys, block)).join(carried, [*keys, block])
            .withColumn("previous", F.coalesce("previous", "carried")).drop(block, "carried"))


def offset_gaps(envelopes: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per longest run of offsets without a Bronze row.

    Considers each topic partition from the smallest to the largest offset in
    ``envelopes``.  ``empty`` offsets of a gap are there in ``envelopes``, the
    others are ``lost``.  A gap is one row, however many offsets it spans.
    """
    place = [*TOPIC_PARTITION, "offset"]
    seen = (envelopes.select(*place, F.lit(False).alias("kept"))
            .union(bronze.select(*place, F.lit(True)))
            .groupBy(*place).agg(F.max("kept").alias("kept")))
    marks = seen.withColumn("stored", F.when(F.col("kept"), F.col("offset"))).drop("kept")
    placed = with_previous(marks, TOPIC_PARTITION, "offset", "stored")
    # A stored offset right after another one closes no gap.
    edges = placed.where(F.col("stored").isNull() | F.col("previous").isNull()
                         | (F.col("stored") > F.col("previous") + 1))
    gaps = edges.groupBy(*TOPIC_PARTITION, "previous").agg(
        F.coalesce(F.col("previous") + 1, F.min("offset")).alias("first_offset"),
        F.max(F.coalesce(F.col("stored") - 1, F.col("offset"))).alias("last_offset"),
        F.count_if(F.col("stored").isNull()).alias("empty"))
    missing = F.col("last_offset") - F.col("first_offset") + 1
    return gaps.where(missing > 0).select(
        *TOPIC_PARTITION, "first_offset", "last_offset", missing.alias("missing"), "empty",
        (missing - F.col("empty")).alias("lost"))
