"""Stream the trip topic into the append-only Bronze table.

The stream is stateless: each micro-batch decodes envelopes, stamps them and
appends them.  The checkpoint records which input has been committed, so a
restart on the same checkpoint adds only new messages, and a run on
unchanged input adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabline.operators.curate import to_bronze
from cabline.schema import ENVELOPE_SCHEMA
from cabline.session import path_is_file, single_file_pattern

PROGRESS_UPDATES = "spark.sql.streaming.numRecentProgressUpdates"


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  starting_offsets: str = "earliest", max_per_trigger: int | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Subscribes to the trip topic as a stream of envelopes.

    ``fmt="kafka"``: ``source`` is ``"servers/topic"``; lost offsets are
    tolerated and ``max_per_trigger`` caps offsets per micro-batch.  A folder
    topic (any file format, a folder or a single file): every existing file is
    read from the start and ``max_per_trigger`` caps files per micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        servers, topic = source.rsplit("/", 1)
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.options(**opts).load()
    if path_is_file(spark, source):
        # A file stream watches folders or patterns; a topic kept as one file
        # is read through a pattern that matches only that file.
        source = single_file_pattern(source)
    # A new file counts however old its date is next to files already seen.
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt).option("maxFileAge", "36500d")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.options(**opts).load(source)


@dataclass
class IngestResult:
    """What one ingest run did: rows per micro-batch and the Bronze location."""
    path: str
    batch_rows: list[int] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(self.batch_rows)


def ingest(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
           available_now: bool = True, query_name: str | None = None,
           timeout_seconds: float | None = None) -> IngestResult | StreamingQuery:
    """Appends the decoded, stamped stream to Bronze.

    With ``available_now`` the run drains what exists when it starts, in as
    many micro-batches as the source's cap allows, then stops and reports the
    rows of each batch.  Otherwise the running query is returned.
    """
    writer = (to_bronze(stream).writeStream
              .format(fmt)
              .outputMode("append")
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if not available_now:
        return writer.start(path)
    conf = stream.sparkSession.conf
    kept = conf.get(PROGRESS_UPDATES)
    # Keep the progress of every batch, so that all of them are reported.
    conf.set(PROGRESS_UPDATES, 2**31 - 1)
    try:
        query = writer.trigger(availableNow=True).start(path)
        finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    finally:
        conf.set(PROGRESS_UPDATES, kept)
    if finished is False:
        query.stop()
        raise TimeoutError(f"ingest into {path} did not finish in {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
    rows = [int(p["numInputRows"]) for p in query.recentProgress if p.get("numInputRows")]
    return IngestResult(path=path, batch_rows=rows)
