"""Parallel page scan of a paginated JSON endpoint, run on executors.

Pages are requested in waves of growing size: each wave is a
``spark.range`` of page numbers spread over at most ``concurrency`` tasks,
and each task calls ``fetch(page, per_page)`` for its pages with
``mapInArrow``. Every wave's responses are written once to a staging folder,
so later actions never request a page again. The scan ends at the first
page that is empty or failed; pages after it are discarded. A failed page
(non-'200' status, undecodable body, or a body that is not a JSON array)
raises by default; ``on_error="stop"`` keeps the records before it instead.
Only the stop page number reaches the driver.
"""

from __future__ import annotations

import sys
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions import json_text as J
from lakestrata.operators.paging import ELEMENT_ARRAYS
from lakestrata.session import scratch_path

# Executors receive the fetch functions by value, so they run without the
# package being installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The endpoint serves at most this many records per page.
MAX_PAGE_SIZE = 100
RESPONSE_SCHEMA = "page long, status string, body string"

Fetch = Callable[[int, int], tuple[str, str | None]]


class PageScanError(RuntimeError):
    """A page failed before the end of the data was reached."""


def http_fetcher(url: str, timeout: float = 10.0) -> Fetch:
    """A fetch function issuing ``GET url?page=..&per_page=..``; failures are
    returned as a status ('timeout' or the HTTP code) with no body."""
    def fetch(page: int, per_page: int) -> tuple[str, str | None]:
        query = urllib.parse.urlencode({"page": page, "per_page": per_page})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                return str(resp.status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return str(err.code), None
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return "timeout", None
    return fetch


def fetch_pages(pages: DataFrame, fetch: Fetch, per_page: int) -> DataFrame:
    """Call ``fetch`` for every page number of ``pages`` (column ``page``)."""
    def run(batches):
        for batch in batches:
            numbers = batch.column("page").to_pylist()
            statuses, bodies = [], []
            for number in numbers:
                status, body = fetch(int(number), per_page)
                statuses.append(status)
                bodies.append(body)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(statuses, pa.string()),
                 pa.array(bodies, pa.string())], names=["page", "status", "body"])
    return pages.mapInArrow(run, RESPONSE_SCHEMA)


def _classified(responses: DataFrame) -> DataFrame:
    decoded = responses.withColumn("_b", J.page_body_decoder(ELEMENT_ARRAYS)(F.col("body")))
    good = (F.col("status") == F.lit("200")) & (F.col("_b.kind") == F.lit(J.ARRAY))
    return decoded.select("page", "status", F.col("_b.kind").alias("kind"), good.alias("good"),
                          F.col("_b.records").alias("records"), F.col("_b.ids").alias("ids"),
                          F.col("_b.types").alias("types"), F.col("_b.countries").alias("countries"))


def read_paged(spark: SparkSession, fetch: Fetch, per_page: int = MAX_PAGE_SIZE,
               max_pages: int | None = None, on_error: str = "raise", first_wave: int = 8,
               concurrency: int = 8, staging: str | None = None) -> DataFrame:
    """Scan the endpoint and return one row per record: page, position, id,
    brewery_type, country (JSON strings) and the record's JSON text.

    ``per_page`` is capped at 100; ``max_pages`` of None or 0 means no cap.
    """
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    if on_error not in ("raise", "stop"):
        raise ValueError("on_error must be 'raise' or 'stop'")
    per_page = min(per_page, MAX_PAGE_SIZE)
    cap = max_pages if max_pages else None
    staging = staging or scratch_path(spark, "paged_scan")
    lo, size, stop = 1, max(1, first_wave), None
    wave = 0
    while stop is None:
        hi = lo + size if cap is None else min(lo + size, cap + 1)
        numbers = spark.range(lo, hi, numPartitions=max(1, min(concurrency, hi - lo)))
        fetch_pages(numbers.select(F.col("id").alias("page")), fetch, per_page) \
            .write.mode("errorifexists").parquet(f"{staging}/wave={wave:05d}")
        staged = spark.read.schema(RESPONSE_SCHEMA).parquet(f"{staging}/wave={wave:05d}")
        first_bad = (_classified(staged).where(~F.col("good"))
                     .agg(F.min(F.struct("page", "status", "kind")).alias("b")).first()["b"])
        if first_bad is not None:
            stop = first_bad["page"]
            failed = first_bad["status"] != "200" or first_bad["kind"] != J.EMPTY
            if failed and on_error == "raise":
                raise PageScanError(f"page {stop} failed with status {first_bad['status']} "
                                    f"and a {first_bad['kind']} body")
        elif cap is not None and hi > cap:
            stop = cap + 1
        else:
            lo, size, wave = hi, size * 2, wave + 1
    pages = _classified(spark.read.schema(RESPONSE_SCHEMA).parquet(staging)).where(F.col("page") < stop)
    zipped = F.arrays_zip(F.col("records").alias("record"), F.col("ids").alias("id"),
                          F.col("types").alias("brewery_type"), F.col("countries").alias("country"))
    rows = pages.select("page", F.posexplode(zipped).alias("pos", "e"))
    return rows.select("page", (F.col("pos") + 1).cast("int").alias("position"),
                       F.col("e.id").alias("id"), F.col("e.brewery_type").alias("brewery_type"),
                       F.col("e.country").alias("country"), F.col("e.record").alias("record"))

