"""Page scans over recorded endpoint responses.

A run requests pages 1, 2, ... until a page is missing, fails, or holds an
empty array; a good page has status '200' and a non-empty JSON array body.
The stop page ``n`` of a run is its smallest page number >= 1 that is
missing or not good, and its valid pages are 1 .. n-1, cut to the run's
page cap when it has one. A run completes when its scan ends at an empty
array or at the cap.

Everything is keyed by (fetch_id, page) or aggregated per run with partial
aggregation: the first missing page comes from an anti-join of each page
number + 1 against the pages present, never from ordering a run's pages in
one task, so a run with millions of pages spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.functions import json_text as J

ELEMENT_COLUMNS = ["fetch_id", "page", "position", "id", "brewery_type", "country", "record"]


# Decoded per-element columns a job can ask to keep.
ELEMENT_ARRAYS = ("records", "ids", "types", "countries")
BOUNDARY_KEYS = ("first_key", "last_key")


def decode_pages(api_pages: DataFrame, keep: tuple[str, ...] = ELEMENT_ARRAYS + BOUNDARY_KEYS) -> DataFrame:
    """Decoded pages, copies of a response once.

    Bodies are decoded where they are read, and only the decoded columns named in
    ``keep`` are carried on. A job that needs page counts alone thus moves no
    text over the network. A run and a page number tell copies apart."""
    decoded = api_pages.withColumn("_b", J.page_body_decoder(keep)(F.col("body"))).drop("body")
    return decoded.select(
        "fetch_id", "page", "per_page", "status", "fetched_at", "elapsed_ms",
        F.col("_b.kind").alias("kind"), F.col("_b.n").alias("n"),
        *[F.col(f"_b.{c}").alias(c) for c in keep],
        is_good().alias("good")).dropDuplicates(["fetch_id", "page"])


def is_good() -> Column:
    return ((F.col("status") == F.lit("200")) & (F.col("_b.kind") == F.lit(J.ARRAY)))


def run_scans(decoded: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run: stop page, valid page range, reason and outcome.

    Columns: fetch_id, run_date, try_number, started_at, stop_page (null
    when the cap ended the scan), last_valid, stop_reason ('cap',
    'missing', 'status', 'malformed', 'not_array', 'empty'), outcome
    ('complete' or 'failed').
    """
    present = decoded.where(F.col("page") >= 1).select("fetch_id", "page", "good")
    keys = present.select("fetch_id", "page")
    first_bad = (present.where(~F.col("good")).groupBy("fetch_id")
                 .agg(F.min("page").alias("first_bad")))
    after_present = keys.select("fetch_id", (F.col("page") + 1).alias("page"))
    first_gap = (after_present.join(keys, ["fetch_id", "page"], "left_anti")
                 .groupBy("fetch_id").agg(F.min("page").alias("first_gap")))
    no_first_page = (runs.select("fetch_id", F.lit(1).cast("bigint").alias("page"))
                     .join(keys, ["fetch_id", "page"], "left_anti")
                     .select("fetch_id", F.lit(True).alias("no_first_page")))
    stops = (runs.select("fetch_id", "run_date", "try_number", "started_at", "max_pages")
             .join(first_bad, "fetch_id", "left")
             .join(first_gap, "fetch_id", "left")
             .join(no_first_page, "fetch_id", "left")
             .withColumn("n", F.when(F.col("no_first_page"), F.lit(1).cast("bigint"))
                         .otherwise(F.least("first_bad", "first_gap"))))
    at_stop = decoded.select("fetch_id", F.col("page").alias("n"), F.col("status").alias("stop_status"),
                             F.col("kind").alias("stop_kind"), F.lit(True).alias("stop_present"))
    cap = F.when(F.col("max_pages") > 0, F.col("max_pages").cast("bigint"))
    cap_hit = cap.isNotNull() & (cap <= F.col("n") - 1)
    reason = (F.when(cap_hit, F.lit("cap"))
              .when(F.col("stop_present").isNull(), F.lit("missing"))
              .when(F.col("stop_status") != F.lit("200"), F.lit("status"))
              .when(F.col("stop_kind") == F.lit(J.MALFORMED), F.lit("malformed"))
              .when(F.col("stop_kind") == F.lit(J.NOT_ARRAY), F.lit("not_array"))
              .otherwise(F.lit("empty")))
    return (stops.join(at_stop, ["fetch_id", "n"], "left")
            .select("fetch_id", "run_date", "try_number", "started_at",
                    F.when(cap_hit, F.lit(None).cast("bigint")).otherwise(F.col("n")).alias("stop_page"),
                    F.when(cap_hit, cap).otherwise(F.col("n") - 1).alias("last_valid"),
                    reason.alias("stop_reason"))
            .withColumn("outcome", F.when(F.col("stop_reason").isin("cap", "empty"),
                                          F.lit("complete")).otherwise(F.lit("failed"))))


def valid_pages(decoded: DataFrame, scans: DataFrame, completed_only: bool = False) -> DataFrame:
    """Decoded pages inside their run's valid range, with the run's columns."""
    runs = scans.where(F.col("outcome") == F.lit("complete")) if completed_only else scans
    runs = runs.select("fetch_id", "run_date", "try_number", "started_at", "last_valid", "outcome")
    return (decoded.join(runs, "fetch_id")
            .where((F.col("page") >= 1) & (F.col("page") <= F.col("last_valid"))))


def page_elements(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of each page: 1-based position, string id,
    brewery_type and country, and the element's JSON text."""
    zipped = F.arrays_zip(F.col("records").alias("record"), F.col("ids").alias("id"),
                          F.col("types").alias("brewery_type"), F.col("countries").alias("country"))
    exploded = pages.select(*extra, "fetch_id", "page", F.posexplode(zipped).alias("pos", "e"))
    return exploded.select(*extra, "fetch_id", "page", (F.col("pos") + 1).cast("int").alias("position"),
                           F.col("e.id").alias("id"), F.col("e.brewery_type").alias("brewery_type"),
                           F.col("e.country").alias("country"), F.col("e.record").alias("record"))
