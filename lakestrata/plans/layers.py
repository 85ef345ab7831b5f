"""The three-layer refresh: raw snapshot, clean table, published counts.

``refresh`` runs the layers in order as separate Spark actions. An error in
a layer propagates before the next layer starts, so a failed clean step
never republishes the summary from stale data, and every layer is a pure
function of its input, so a rerun after a stop writes the same outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators.clean import clean
from lakestrata.operators.paging import ELEMENT_COLUMNS, page_elements, valid_pages
from lakestrata.plans.fetches import SCAN_CTES, VALID_ELEMENT_CTES, land_snapshots, load_scans
from lakestrata.plans.stored import summarize_stored
from lakestrata.session import scratch_path
from lakestrata.sinks.files import WriteReport, write_jsonl, write_partitioned
from lakestrata.sources.endpoint import Fetch, read_paged
from lakestrata.sources.files import read_jsonl


@dataclass(frozen=True)
class Layout:
    """Where the three layers live."""
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "Layout":
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def newest_completed_run(scans: DataFrame) -> int | None:
    """The id of the completed run started last (ties: highest fetch_id),
    or None when no run completed."""
    best = (scans.where(F.col("outcome") == F.lit("complete"))
            .agg(F.max(F.struct("started_at", "fetch_id")).alias("best")).first())
    if best is None or best["best"] is None:
        return None
    return int(best["best"]["fetch_id"])


def refresh(spark: SparkSession, source_dir: str, layout: Layout, replace_all: bool = False) -> DataFrame:
    """Land the newest completed fetch, clean it, publish counts; returns
    the published counts as read back from the summary file. Countries that
    the fetch lacks keep their rows from earlier runs unless ``replace_all``."""
    decoded, scans = load_scans(spark, source_dir)
    fetch_id = newest_completed_run(scans)
    chosen = scans.where(F.col("fetch_id") == F.lit(fetch_id)) if fetch_id is not None else scans.limit(0)
    records = page_elements(valid_pages(decoded, chosen, completed_only=True)).select(*ELEMENT_COLUMNS)
    records = records.persist()

    # Raw layer: the run's records as JSON Lines.
    land_snapshots(records, layout.bronze)

    # Clean layer: country required, earliest (page, position) per id, trimmed.
    cleaned = clean(records, key="id", required="country",
                    order_by=[F.col("page").asc(), F.col("position").asc()])
    write_partitioned(cleaned, layout.silver, key="country", replace_all=replace_all)
    records.unpersist()

    # Summary layer, read from the clean layer as written.
    return summarize_stored(spark, layout.silver, layout.gold)


def refresh_all(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run all three layers into ``root`` (a fresh folder by default)."""
    return refresh(spark, source_dir, Layout.under(root or scratch_path(spark, "refresh_all")))


# --------------------------------------------------------------------------- from a live endpoint


def ingest_endpoint(spark: SparkSession, fetch: Fetch, bronze_path: str, **scan_options) -> WriteReport:
    """Raw layer from a live endpoint: page through it on executors and
    replace the raw snapshot with its records, one JSON object per line.
    A scan that yields no records leaves the previous snapshot in place;
    a failed page raises before anything is written."""
    records = read_paged(spark, fetch, **scan_options)
    return write_jsonl(records.select("record"), bronze_path, text_col="record")


def refine_endpoint_snapshot(spark: SparkSession, layout: Layout, replace_all: bool = False) -> None:
    """Clean layer alone, over the raw snapshot as stored. It is read with
    schema inference, so every field the endpoint sends reaches the clean
    table; any one row per id survives. With ``replace_all`` countries that
    the snapshot lacks leave the clean table."""
    cleaned = clean(read_jsonl(spark, layout.bronze), key="id", required="country")
    write_partitioned(cleaned, layout.silver, key="country", replace_all=replace_all)


def refresh_from_endpoint(spark: SparkSession, fetch: Fetch, layout: Layout,
                          replace_all: bool = False, **scan_options) -> DataFrame:
    """All three layers from a live endpoint, each reading what the one before
    it stored."""
    ingest_endpoint(spark, fetch, layout.bronze, **scan_options)
    refine_endpoint_snapshot(spark, layout, replace_all)
    return summarize_stored(spark, layout.silver, layout.gold)


# --------------------------------------------------------------------------- result SQL (DuckDB)
# The counts ``refresh_all`` publishes, stated over the recorded tables.

REFRESH_COUNTS_SQL = f"""{SCAN_CTES}{VALID_ELEMENT_CTES},
    chosen AS (SELECT fetch_id FROM scans WHERE stop_reason IN ('cap', 'empty')
               ORDER BY started_at DESC, fetch_id DESC LIMIT 1),
    kept AS (SELECT * REPLACE (trim(country, ' ') AS country) FROM fields
             WHERE fetch_id = (SELECT fetch_id FROM chosen) AND country IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, position) = 1)
SELECT country, brewery_type, count(*) AS brewery_count FROM kept GROUP BY 1, 2"""
