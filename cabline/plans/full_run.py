"""The whole route in one run: raw file, topic, Bronze, Silver, Gold, trained models.

Each stage reads what the one before it stored.  A stage that fails ends the
run, so no later layer is built on incomplete input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cabline.operators.messages import encode_rows
from cabline.plans.layers import LINEAGE_KEYS, LayerPaths, build_gold, curate_silver, ingest_topic
from cabline.plans.modelling import EXPERIMENTS, record_runs, split_gold, train_on
from cabline.session import new_run_dir, spread
from cabline.sources.tables import read_layer, read_trips, table_path
from cabline.sources.topic import as_envelopes, publish_to_directory

log = logging.getLogger("cabline")

TRIP_TOPIC = "taxi_trips"


def run_all(spark: SparkSession, trips_path: str, zones_path: str, paths: LayerPaths) -> DataFrame:
    """Runs all stages into empty locations; returns the rows that each one stored."""
    def publish() -> None:
        messages = encode_rows(spread(read_trips(spark, trips_path)))
        publish_to_directory(as_envelopes(messages, TRIP_TOPIC), paths.topic)

    def train() -> None:
        run = train_on(split_gold(read_layer(spark, paths.gold)), "gold", f"{paths.root}/training")
        try:
            record_runs(spark, run, EXPERIMENTS["gold"], paths.runs)
        finally:
            run.release()

    stages = [
        ("topic", paths.topic, publish),
        ("bronze", paths.bronze, lambda: ingest_topic(spark, paths.topic, paths.bronze, paths.bronze_checkpoint)),
        ("silver", paths.silver, lambda: curate_silver(spark, paths.bronze, zones_path, paths.silver)),
        ("gold", paths.gold, lambda: build_gold(spark, paths.silver, paths.gold, carry=LINEAGE_KEYS)),
        ("runs", paths.runs, train),
    ]
    stored = []
    for position, (stage, path, build) in enumerate(stages, 1):
        build()
        stored.append((position, stage, read_layer(spark, path).count()))
        log.info("%s: %d rows", stage, stored[-1][2])
    return spark.createDataFrame(stored, "position int, stage string, row_count bigint")


def run_from_raw_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs everything once from the raw monthly file, into new locations."""
    return run_all(spark, table_path(tables_dir, "trip_records"), table_path(tables_dir, "taxi_zones"),
                   LayerPaths(new_run_dir(spark, "full-run")))
