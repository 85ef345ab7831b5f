"""Jobs over recorded page scans of the catalogue endpoint
(``fetch_runs``: one row per attempt, ``api_pages``: one row per response).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.operators.paging import (BOUNDARY_KEYS, ELEMENT_ARRAYS, ELEMENT_COLUMNS,
                                         decode_pages, page_elements, run_scans, valid_pages)
from lakestrata.session import scratch_path
from lakestrata.sinks.files import WriteReport, write_jsonl
from lakestrata.sources.tables import read_table

log = logging.getLogger(__name__)


def load_scans(spark: SparkSession, source_dir: str,
               keep: tuple[str, ...] = ELEMENT_ARRAYS) -> tuple[DataFrame, DataFrame]:
    """Decoded pages, keeping the decoded columns in ``keep`` (persisted:
    every job below reads them more than once), and the per-run scan
    summary."""
    decoded = decode_pages(read_table(spark, source_dir, "api_pages"), keep=keep).persist()
    scans = run_scans(decoded, read_table(spark, source_dir, "fetch_runs"))
    return decoded, scans


def land_snapshots(elements: DataFrame, bronze_path: str, snapshot_col: str = "fetch_id") -> WriteReport:
    """Write records as raw JSON Lines, one snapshot folder per run; only
    the snapshots present are replaced, so a run without records leaves its
    previous snapshot as it was. Null-valued keys stay in every line."""
    return write_jsonl(elements.select(snapshot_col, "record"), bronze_path, text_col="record",
                       partition_by=snapshot_col)


def fetch_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: pages read, records read, stop page and reason, outcome."""
    decoded, scans = load_scans(spark, source_dir, keep=())
    counts = (valid_pages(decoded, scans).groupBy("fetch_id")
              .agg(F.sum("n").alias("records")))
    return (scans.join(counts, "fetch_id", "left")
            .select("fetch_id", "run_date", "try_number",
                    F.greatest(F.col("last_valid"), F.lit(0)).cast("bigint").alias("pages_read"),
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    "stop_page", "stop_reason", "outcome"))


def ingest_raw_snapshot(spark: SparkSession, source_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Land every record of each completed run as that run's raw snapshot.

    Failed runs are not written; runs with no records leave their previous
    snapshot untouched. Returns one row per landed record."""
    decoded, scans = load_scans(spark, source_dir)
    elements = page_elements(valid_pages(decoded, scans, completed_only=True)).select(*ELEMENT_COLUMNS)
    elements = elements.persist()
    report = land_snapshots(elements, bronze_path or scratch_path(spark, "ingest_raw_snapshot"))
    log.info("%s records landed", report.rows)
    return elements


def scan_stop_at_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient reading: every run contributes the records of its valid
    pages, whatever ended its scan."""
    decoded, scans = load_scans(spark, source_dir)
    return page_elements(valid_pages(decoded, scans)).select(*ELEMENT_COLUMNS)


def explode_page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every '200' page whose body is a JSON array, wherever
    the page lies in its run."""
    decoded = decode_pages(read_table(spark, source_dir, "api_pages"), keep=ELEMENT_ARRAYS)
    return page_elements(decoded.where(F.col("good"))).select(*ELEMENT_COLUMNS)


def latest_good_fetch_per_day(spark: SparkSession, source_dir: str,
                              bronze_path: str | None = None) -> DataFrame:
    """Per run day, the records of the completed attempt with the highest
    try number (ties: highest fetch_id). Each day's snapshot is written
    only when an attempt completed, replacing that day alone."""
    decoded, scans = load_scans(spark, source_dir)
    completed = scans.where(F.col("outcome") == F.lit("complete"))
    picked = (completed.groupBy("run_date")
              .agg(F.max(F.struct("try_number", "fetch_id")).alias("best"))
              .select(F.col("best.fetch_id").alias("fetch_id")))
    chosen = valid_pages(decoded, scans.join(picked, "fetch_id"), completed_only=True)
    elements = page_elements(chosen, extra=("run_date",)).select(
        "run_date", "fetch_id", "page", "position", "id", "brewery_type", "country", "record").persist()
    land_snapshots(elements, bronze_path or scratch_path(spark, "latest_good_fetch_per_day"),
                   snapshot_col="run_date")
    return elements.drop("record")


def page_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: responses, failures, approximate median and 95th percentile
    of request time (relative rank error 1e-4), and the exact maximum."""
    # A response logged twice is an identical copy, so its key tells it apart
    # and the bodies are never read.
    pages = (read_table(spark, source_dir, "api_pages").select("fetch_id", "page", "status", "elapsed_ms")
             .dropDuplicates(["fetch_id", "page"]))
    return pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != F.lit("200")).alias("failures"),
        F.percentile_approx("elapsed_ms", 0.5, 10000).cast("int").alias("p50_ms"),
        F.percentile_approx("elapsed_ms", 0.95, 10000).cast("int").alias("p95_ms"),
        F.max("elapsed_ms").cast("int").alias("max_ms"))


def short_page_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid pages, other than a run's last, holding fewer records than
    their page size."""
    decoded, scans = load_scans(spark, source_dir, keep=())
    pages = valid_pages(decoded, scans)
    return (pages.where((F.col("page") < F.col("last_valid")) & (F.col("n") < F.col("per_page")))
            .select("fetch_id", "page", "per_page", F.col("n").cast("bigint").alias("records")))


def page_boundary_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: how often the last record of a valid page is sent again as
    the first record of the next one, plus records and distinct ids read."""
    decoded, scans = load_scans(spark, source_dir, keep=("ids",) + BOUNDARY_KEYS)
    pages = valid_pages(decoded, scans).select("fetch_id", "page", "n", "ids", "first_key", "last_key")
    nxt = pages.select("fetch_id", (F.col("page") - 1).alias("page"),
                       F.col("first_key").alias("next_first"))
    repeats = (pages.join(nxt, ["fetch_id", "page"])
               .where(F.col("last_key").isNotNull() & (F.col("last_key") == F.col("next_first")))
               .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("repeats")))
    records = pages.groupBy("fetch_id").agg(F.sum("n").alias("records"))
    ids = (pages.select("fetch_id", F.explode("ids").alias("id")).where(F.col("id").isNotNull())
           .groupBy("fetch_id").agg(F.countDistinct("id").alias("distinct_ids")))
    return (scans.select("fetch_id").join(repeats, "fetch_id", "left")
            .join(records, "fetch_id", "left").join(ids, "fetch_id", "left")
            .select("fetch_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("repeats", "records", "distinct_ids")]))


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

SCAN_CTES = """
    WITH p AS (SELECT DISTINCT * FROM api_pages),
    c AS (SELECT fetch_id, page, per_page, status, body,
                 CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
                      WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                      WHEN json_array_length(body) = 0 THEN 'empty'
                      ELSE 'array' END AS kind
          FROM p),
    g AS (SELECT *, status = '200' AND kind = 'array' AS good,
                 CASE WHEN kind IN ('array', 'empty') THEN json_array_length(body) END AS n
          FROM c WHERE page >= 1),
    bad AS (SELECT fetch_id, min(page) AS b FROM g WHERE NOT good GROUP BY fetch_id),
    gap AS (SELECT a.fetch_id, min(a.page + 1) AS m FROM g a
            WHERE NOT EXISTS (SELECT 1 FROM g b WHERE b.fetch_id = a.fetch_id AND b.page = a.page + 1)
            GROUP BY a.fetch_id),
    stops AS (
        SELECT r.*,
               CASE WHEN NOT EXISTS (SELECT 1 FROM g WHERE g.fetch_id = r.fetch_id AND g.page = 1) THEN 1
                    WHEN bad.b IS NULL THEN gap.m WHEN gap.m IS NULL THEN bad.b
                    ELSE least(bad.b, gap.m) END AS n
        FROM fetch_runs r LEFT JOIN bad USING (fetch_id) LEFT JOIN gap USING (fetch_id)),
    scans AS (
        SELECT s.*, s.max_pages > 0 AND s.max_pages <= s.n - 1 AS cap_hit,
               CASE WHEN s.max_pages > 0 AND s.max_pages <= s.n - 1 THEN s.max_pages ELSE s.n - 1 END
                   AS last_valid,
               CASE WHEN s.max_pages > 0 AND s.max_pages <= s.n - 1 THEN 'cap'
                    WHEN g.page IS NULL THEN 'missing'
                    WHEN g.status <> '200' THEN 'status'
                    ELSE g.kind END AS stop_reason
        FROM stops s LEFT JOIN g ON g.fetch_id = s.fetch_id AND g.page = s.n),
    valid AS (SELECT g.*, scans.run_date, scans.try_number, scans.stop_reason
              FROM g JOIN scans USING (fetch_id) WHERE g.page <= scans.last_valid)"""

RUN_REPORT_SQL = f"""{SCAN_CTES}
SELECT fetch_id, run_date, try_number, CAST(greatest(last_valid, 0) AS BIGINT) AS pages_read,
       CAST(coalesce((SELECT sum(n) FROM valid v WHERE v.fetch_id = scans.fetch_id), 0) AS BIGINT) AS records,
       CAST(CASE WHEN cap_hit THEN NULL ELSE n END AS BIGINT) AS stop_page, stop_reason,
       CASE WHEN stop_reason IN ('cap', 'empty') THEN 'complete' ELSE 'failed' END AS outcome
FROM scans"""

SHORT_PAGES_SQL = f"""{SCAN_CTES}
SELECT v.fetch_id, v.page, v.per_page, CAST(v.n AS BIGINT) AS records
FROM valid v JOIN scans s USING (fetch_id)
WHERE v.page < s.last_valid AND v.n < v.per_page"""

LATEST_GOOD_RECORDS_SQL = f"""{SCAN_CTES},
picked AS (SELECT run_date, fetch_id FROM scans WHERE stop_reason IN ('cap', 'empty')
           QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY try_number DESC, fetch_id DESC) = 1),
elements AS (
    SELECT v.run_date, v.fetch_id, v.page, CAST(e.rowid AS INTEGER) AS position, e.value
    FROM valid v JOIN picked USING (fetch_id),
         LATERAL (SELECT generate_subscripts(json_extract(v.body, '$[*]'), 1) AS rowid,
                         unnest(json_extract(v.body, '$[*]')) AS value) e)
SELECT run_date, fetch_id, page, position,
       CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN value->>'$.id' END AS id,
       CASE WHEN json_type(value, '$.brewery_type') = 'VARCHAR' THEN value->>'$.brewery_type' END AS brewery_type,
       CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN value->>'$.country' END AS country
FROM elements"""

VALID_ELEMENT_CTES = """,
    elements AS (
        SELECT v.fetch_id, v.page, CAST(e.rowid AS INTEGER) AS position, e.value
        FROM valid v,
             LATERAL (SELECT generate_subscripts(json_extract(v.body, '$[*]'), 1) AS rowid,
                             unnest(json_extract(v.body, '$[*]')) AS value) e),
    fields AS (
        SELECT fetch_id, page, position, value,
               CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN value->>'$.id' END AS id,
               CASE WHEN json_type(value, '$.brewery_type') = 'VARCHAR'
                    THEN value->>'$.brewery_type' END AS brewery_type,
               CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN value->>'$.country' END AS country
        FROM elements)"""

BOUNDARY_REPEATS_SQL = f"""{SCAN_CTES}{VALID_ELEMENT_CTES},
    last_first AS (
        SELECT a.fetch_id, count(*) AS repeats
        FROM valid a JOIN valid b ON b.fetch_id = a.fetch_id AND b.page = a.page + 1
        WHERE json_extract(a.body, '$[#-1]') = json_extract(b.body, '$[0]')
          AND json_type(json_extract(a.body, '$[#-1]'), '$.id') IS NOT NULL
          AND json_type(json_extract(a.body, '$[#-1]'), '$.id') <> 'NULL'
        GROUP BY a.fetch_id)
SELECT r.fetch_id, CAST(coalesce(l.repeats, 0) AS BIGINT) AS repeats,
       CAST((SELECT count(*) FROM fields f WHERE f.fetch_id = r.fetch_id) AS BIGINT) AS records,
       CAST((SELECT count(DISTINCT id) FROM fields f WHERE f.fetch_id = r.fetch_id) AS BIGINT) AS distinct_ids
FROM fetch_runs r LEFT JOIN last_first l USING (fetch_id)"""

# Record text: DuckDB and the jobs both write minified JSON in the source key
# order with non-ASCII text unescaped, so the texts compare equal.
_ELEMENT_ROWS = """
SELECT fetch_id, page, position, id, brewery_type, country, CAST(value AS VARCHAR) AS record
FROM fields"""

LENIENT_RECORDS_SQL = f"{SCAN_CTES}{VALID_ELEMENT_CTES}{_ELEMENT_ROWS}"

COMPLETED_RUN_RECORDS_SQL = (f"{SCAN_CTES}{VALID_ELEMENT_CTES}{_ELEMENT_ROWS}"
                             " WHERE fetch_id IN (SELECT fetch_id FROM scans"
                             " WHERE stop_reason IN ('cap', 'empty'))")

ALL_ARRAY_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT * FROM api_pages),
arrays AS (SELECT * FROM p WHERE status = '200' AND body IS NOT NULL AND json_valid(body)
           AND json_type(body) = 'ARRAY'),
elements AS (
    SELECT a.fetch_id, a.page, CAST(e.rowid AS INTEGER) AS position, e.value
    FROM arrays a,
         LATERAL (SELECT generate_subscripts(json_extract(a.body, '$[*]'), 1) AS rowid,
                         unnest(json_extract(a.body, '$[*]')) AS value) e)
SELECT fetch_id, page, position,
       CASE WHEN json_type(value, '$.id') = 'VARCHAR' THEN value->>'$.id' END AS id,
       CASE WHEN json_type(value, '$.brewery_type') = 'VARCHAR' THEN value->>'$.brewery_type' END AS brewery_type,
       CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN value->>'$.country' END AS country,
       CAST(value AS VARCHAR) AS record
FROM elements"""

# At these table sizes the quantile sketch is exact: each value is the one at
# rank ceil(q * responses) of the run's request times.
LATENCY_RANKS_SQL = """
WITH p AS (SELECT DISTINCT * FROM api_pages),
r AS (SELECT fetch_id, status, elapsed_ms,
             row_number() OVER (PARTITION BY fetch_id ORDER BY elapsed_ms) AS k,
             count(*) OVER (PARTITION BY fetch_id) AS n
      FROM p)
SELECT fetch_id, count(*) AS responses, count(*) FILTER (WHERE status <> '200') AS failures,
       CAST(min(elapsed_ms) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS INTEGER) AS p50_ms,
       CAST(min(elapsed_ms) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) AS INTEGER) AS p95_ms,
       max(elapsed_ms) AS max_ms
FROM r GROUP BY fetch_id"""
