"""Fetch runs as a stream: each run pages through the endpoint and lands its snapshot.

The source is a stream of requested runs (``fetch_id, run_date, try_number,
started_at, per_page, max_pages``). Every micro-batch scans its own runs and lands
those that completed, so no run waits for later ones. What a run returned lies in
folders named after the run and the batch; a batch that is repeated after a restart
writes the same folders again. Failed and empty runs write nothing, so the snapshots
of earlier runs stay as they were.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakestrata.functions.json_text import ARRAY, decode_body
from lakestrata.operators.paging import (ELEMENT_ARRAYS, ELEMENT_COLUMNS, decode_pages, page_elements,
                                         run_scans, valid_pages)
from lakestrata.plans.fetches import land_snapshots
from lakestrata.sources.endpoint import MAX_PAGE_SIZE, Fetch
from lakestrata.streaming.changes import StreamPaths, start_foreach_batch
from lakestrata.streaming.logs import read_log, write_batch

# Executors receive the paging function by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES = ("fetch_id long, page long, per_page int, status string, body string, "
             "fetched_at timestamp, elapsed_ms int")
ELEMENTS = ("fetch_id long, page long, position int, id string, brewery_type string, "
            "country string, record string")
OUTCOMES = "fetch_id long, stop_page long, stop_reason string, outcome string, records long"

#: Gives the page responses of a few runs.
Responses = Callable[[DataFrame], DataFrame]


def from_endpoint(fetch: Fetch) -> Responses:
    """Page through a live endpoint: one task per run asks for page after page
    until one is empty or failed, or the run's cap is reached. Pages are passed on as
    they come, so a task holds one page at a time."""
    def scan(batches):
        schema = pa.schema([("fetch_id", pa.int64()), ("page", pa.int64()), ("per_page", pa.int32()),
                            ("status", pa.string()), ("body", pa.string()),
                            ("fetched_at", pa.timestamp("us", tz="UTC")), ("elapsed_ms", pa.int32())])
        for batch in batches:
            for run in batch.to_pylist():
                size, page, good = min(run["per_page"], MAX_PAGE_SIZE), 0, True
                while good and not (run["max_pages"] and page >= run["max_pages"]):
                    page += 1
                    status, body = fetch(page, size)
                    good = status == "200" and decode_body(body)["kind"] == ARRAY
                    yield pa.RecordBatch.from_pylist(
                        [{"fetch_id": run["fetch_id"], "page": page, "per_page": size, "status": status,
                          "body": body}], schema=schema)

    return lambda runs: (runs.select("fetch_id", "per_page", "max_pages").repartition("fetch_id")
                         .mapInArrow(scan, RESPONSES))


def from_recording(api_pages: DataFrame) -> Responses:
    """Answer from recorded responses instead of a live endpoint."""
    return lambda runs: api_pages.join(runs.select("fetch_id"), "fetch_id", "left_semi")


def fetch_stream(runs: DataFrame, responses: Responses, paths: StreamPaths,
                 available_now: bool = True) -> StreamingQuery:
    """Scan every run of the stream once and land the completed ones.

    Below ``<output>``: ``snapshots`` holds the JSON Lines of each run,
    ``elements`` its records by page and place, and ``runs`` how each scan ended."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        asked = batch.dropDuplicates(["fetch_id"]).persist()
        # A live endpoint is asked once: everything below reads what it returned.
        write_batch(responses(asked).select(*_schema(spark, RESPONSES).fieldNames()), paths.log("responses"), batch_id)
        answered = read_log(spark, paths.log("responses"), _schema(spark, RESPONSES)).where(F.col("batch_id") == batch_id)
        decoded = decode_pages(answered.drop("batch_id"), keep=ELEMENT_ARRAYS).persist()
        scans = run_scans(decoded, asked)
        elements = page_elements(valid_pages(decoded, scans, completed_only=True)).select(*ELEMENT_COLUMNS)
        write_batch(elements, paths.log("elements"), batch_id)
        landed = fetched_records(spark, paths, batch_id)
        land_snapshots(landed, paths.log("snapshots"))
        counts = landed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("records"))
        write_batch(scans.join(counts, "fetch_id", "left").na.fill(0, ["records"])
                    .select(*_schema(spark, OUTCOMES).fieldNames()), paths.log("runs"), batch_id)
        decoded.unpersist()
        asked.unpersist()

    return start_foreach_batch(runs, paths, handle, "fetch_stream", available_now)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def fetched_records(spark: SparkSession, paths: StreamPaths, batch_id: int | None = None) -> DataFrame:
    """Every record of the runs landed so far, or of one batch of runs."""
    log = read_log(spark, paths.log("elements"), _schema(spark, ELEMENTS))
    return (log if batch_id is None else log.where(F.col("batch_id") == batch_id)).drop("batch_id")


def run_outcomes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """How the scan of every run ended."""
    return read_log(spark, paths.log("runs"), _schema(spark, OUTCOMES)).drop("batch_id")
