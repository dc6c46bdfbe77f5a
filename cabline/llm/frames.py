"""Frame helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.session import bounded_broadcast, new_run_dir

# Spark's row ids hold the partition above so many bits, and the row within it below.
ROW_BITS = 33


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and reads it back.

    This cuts the lineage at a table that survives lost executors, and gives
    the optimizer the table's real size for the joins that follow.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """Sorts by ``order`` and adds each row's ``place`` from 0.

    Tasks sort ranges of the rows.  A row's place is the number of rows in
    earlier ranges, one sum per range, plus its place within its own.  Ties are
    spread over ranges too.
    """
    ties = df.withColumn("_tie", F.monotonically_increasing_id())
    stored = materialize(ties.orderBy(*order, "_tie").drop("_tie").withColumn(
        "_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", ROW_BITS)
    sizes = stored.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    before, total = [], 0
    for row in sizes:
        before.append((row["_part"], total))
        total += row["count"]
    starts = df.sparkSession.createDataFrame(before, "_part long, _before long")
    inside = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (stored.withColumn("_part", part).join(bounded_broadcast(starts), "_part")
            .withColumn("place", F.col("_before") + inside).drop("_id", "_part", "_before"))
