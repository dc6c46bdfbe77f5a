"""Batch scans and writes of the raw file, the zone lookup and stored layers.

Layers default to Parquet.  Any other format name (``delta`` for example) is
passed through to Spark unchanged.  A Parquet overwrite is not atomic and keeps
no history; a table format with a transaction log gives both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.operators.curate import type_zones
from cabline.schema import TRIP_FIELDS

# Column types of a raw trip file, where times are times and not yet text.
RAW_TRIP_TYPES = {name: "timestamp_ntz" if name.endswith("datetime") else kind.simpleString()
                  for name, kind in TRIP_FIELDS}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named table in a folder of single-file Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Scans raw trip records with the file's own schema; a missing file is an error."""
    return spark.read.parquet(path)


def read_monthly_trips(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Several monthly files as one table, whatever their columns' order, types and
    letter case: the trip columns in their own types, and ``file_no`` from 1.

    A column that a file lacks is null.  A value that does not fit its type is
    an error, never a silent null.
    """
    def month(number: int, path: str) -> DataFrame:
        trips = read_trips(spark, path)
        stored = {c.lower(): c for c in trips.columns}
        return trips.select(F.lit(number).alias("file_no"), *[
            (F.col(f"`{stored[name.lower()]}`") if name.lower() in stored else F.lit(None)).cast(kind).alias(name)
            for name, kind in RAW_TRIP_TYPES.items()])

    return reduce(DataFrame.union, [month(i, path) for i, path in enumerate(paths, 1)])


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Reads the zone lookup as text and types it (see ``type_zones``).

    A ``.csv`` path (or ``fmt="csv"``) is read with a header and every cell as
    text; otherwise the table's own format is used.
    """
    if fmt == "csv" or (fmt is None and path.lower().endswith(".csv")):
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        raw = spark.read.format(fmt or "parquet").load(path)
    return type_zones(raw)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of a stored layer by location, in its declared format."""
    return spark.read.format(fmt).load(path)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Replaces a layer in full, data and schema.

    Partitioned writes use static overwrite, so partitions absent from the new
    data disappear.  Rows are written where they are, with no shuffle: each
    task writes at most one file per partition value it holds.
    """
    w = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if fmt == "delta":
        w = w.option("overwriteSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def query_layers(spark: SparkSession, sql: str, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Runs ad-hoc SQL over layers, named in braces: ``SELECT ... FROM {silver}``.

    The session's own temporary views stay as they are.
    """
    return spark.sql(sql, **layers)


def _missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    if code is None:
        code = getattr(err, "getErrorClass", lambda: None)()
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_first_available(spark: SparkSession, tiers: Sequence[tuple[str, object]],
                         fmt: str = "parquet") -> tuple[str, DataFrame]:
    """The most refined layer that exists, and its name.

    ``tiers`` is an ordered list of ``(name, source)``.  A source is a path,
    read in ``fmt``, or a callable returning a DataFrame (such as the cleaned
    raw file).  Only a missing location moves on to the next tier; any other
    read error is raised.  With no layer at all a ``FileNotFoundError`` is raised.
    """
    for name, source in tiers:
        try:
            if callable(source):
                return name, source()
            return name, read_layer(spark, str(source), fmt)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
    raise FileNotFoundError("no layer exists among: " + ", ".join(n for n, _ in tiers))


def dataset_inventory(spark: SparkSession, datasets: Mapping[str, str],
                      fmt: str = "parquet") -> DataFrame:
    """Per dataset: presence, rows, top-level columns, data files and bytes.

    Files and bytes are those under the location, without logs and markers.  A
    Delta table counts only files that it still uses.
    """
    parts = []
    for name, path in datasets.items():
        try:
            df = read_layer(spark, path, fmt)
        except AnalysisException as err:
            if not _missing_path(err):
                raise
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None, None)],
                "dataset string, present boolean, row_count bigint, column_count int, "
                "data_files bigint, bytes bigint"))
            continue
        if fmt == "delta":
            files = df.select(F.col("_metadata.file_path").alias("path"),
                              F.col("_metadata.file_size").alias("length")).distinct()
        else:
            # Only names and sizes are read, also of files without rows.
            files = spark.read.format("binaryFile").load(path).select("path", "length")
        parts.append(files.agg(
            F.lit(name).alias("dataset"),
            F.lit(True).alias("present"),
            F.lit(df.count()).cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.count(F.lit(1)).cast("bigint").alias("data_files"),
            F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_features(df: DataFrame, path: str) -> tuple[int, int]:
    """Writes features as plain Parquet with categories as text, then reads the
    export back and returns its row and column counts."""
    df.write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.count(), len(back.columns)
