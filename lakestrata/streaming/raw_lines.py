"""Streaming raw JSON lines into the clean table as they land.

Each batch decodes its lines once, quarantines malformed lines, and logs
the earliest record per id among its records with a country. The clean
table is, per id, the record with the smallest line_id over the whole log,
with country trimmed of U+0020; it does not depend on how lines were split
into batches, and a replayed batch replaces its own log partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakestrata.operators.clean import deduplicate, require_non_null, trim_columns
from lakestrata.plans.raw_lines import PARSED_COLUMNS, decode_lines, malformed_lines
from lakestrata.sinks.files import write_partitioned
from lakestrata.streaming.changes import StreamPaths, start_foreach_batch
from lakestrata.streaming.logs import read_log, write_batch


def _earliest_with_country(records: DataFrame) -> DataFrame:
    return deduplicate(require_non_null(records, ["country"]), ["id"], [F.col("line_id").asc()])


def raw_lines_to_silver_stream(lines: DataFrame, paths: StreamPaths,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``lines`` has ``line_id, snapshot_date, line``."""
    records_log, quarantine_log = paths.log("records"), paths.log("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch).persist()
        try:
            write_batch(malformed_lines(decoded), quarantine_log, batch_id)
            objects = decoded.where(F.col("kind") == F.lit("object")).select(*PARSED_COLUMNS)
            write_batch(_earliest_with_country(objects), records_log, batch_id)
        finally:
            decoded.unpersist()

    return start_foreach_batch(lines, paths, handle, "raw_lines_to_silver", available_now)


def clean_table(spark: SparkSession, paths: StreamPaths, record_schema: StructType) -> DataFrame:
    """The clean table as of the latest committed batch."""
    log = read_log(spark, paths.log("records"), record_schema).drop("batch_id")
    return trim_columns(_earliest_with_country(log), ["country"]).select(*PARSED_COLUMNS)


def quarantined(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    return read_log(spark, paths.log("quarantine"), schema).drop("batch_id")


def publish_clean_table(spark: SparkSession, paths: StreamPaths, record_schema: StructType,
                        table_path: str) -> None:
    """Write the clean table as of the latest committed batch as a
    country-partitioned table at ``table_path``."""
    write_partitioned(clean_table(spark, paths, record_schema), table_path, key="country",
                      replace_all=True)
