"""Jobs over the clean table (``brewery_current``): summaries, audits,
partition maintenance and duplicate-listing detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.operators.clean import clean
from lakestrata.operators.graph import connected_components
from lakestrata.operators.summarize import count_by
from lakestrata.functions.text import normalize_url, strip_spaces
from lakestrata.plans.records import load_records, newest_dates
from lakestrata.session import scratch_path
from lakestrata.sinks.files import export_named, write_partitioned, write_single
from lakestrata.sources.files import read_partitioned
from lakestrata.sources.tables import read_table, table_path

# Columns of the clean table as published (its bookkeeping column dropped).
CURRENT_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "city", "state_province", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url",
]


def load_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "brewery_current")


# --------------------------------------------------------------------------- summaries


def summarize_silver(spark: SparkSession, source_dir: str, gold_path: str | None = None,
                     file_name: str = "breweries_by_type_and_country.parquet") -> DataFrame:
    """Publish the summary layer: rows per (country, brewery_type) of the
    clean table, read with merged schemas, written as one file under a
    stable name that replaces the previous one. Returns the published file."""
    silver = spark.read.option("mergeSchema", "true").parquet(table_path(source_dir, "brewery_current"))
    counts = count_by(silver, ["country", "brewery_type"], "brewery_count")
    target = gold_path or scratch_path(spark, "summarize_silver")
    report = write_single(counts, target, file_name=file_name)
    return spark.read.parquet(report.path)


def count_by_country_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean-table rows per (country, state_province)."""
    return count_by(load_current(spark, source_dir), ["country", "state_province"], "breweries")


def country_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brewery type's share of its country's clean-table rows."""
    pairs = count_by(load_current(spark, source_dir), ["country", "brewery_type"], "breweries")
    # The pair table holds one row per (country, type): a small window.
    total = F.sum("breweries").over(Window.partitionBy("country"))
    return pairs.withColumn("share", (F.col("breweries") / total).cast("double"))


def top_countries(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most distinct ids, ranked 1..n; ties go to
    the smaller country name in code-point order."""
    per_country = (load_current(spark, source_dir).groupBy("country")
                   .agg(F.countDistinct("id").alias("breweries")))
    order = [F.col("breweries").desc(), F.col("country").asc()]
    top = per_country.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "breweries")


def countries_in_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct countries of the clean table with row and distinct-id counts."""
    return (load_current(spark, source_dir).groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")))


def coordinate_validity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: rows with missing, zero or out-of-range coordinates,
    each row counted in the first class that applies."""
    cur = load_current(spark, source_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = ~missing & (lat == 0) & (lon == 0)
    out_of_range = ~missing & ~zero & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    return cur.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.count_if(zero).alias("zero"), F.count_if(out_of_range).alias("out_of_range"))


# --------------------------------------------------------------------------- audits against the newest snapshot


def _latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    records = load_records(spark, source_dir)
    days = newest_dates(records, 1)
    if not days:
        return records.limit(0)
    return records.where(F.col("snapshot_date") == F.lit(days[0]))


def stale_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean-table rows whose id the newest raw snapshot no longer sends."""
    sent = _latest_snapshot(spark, source_dir).where(F.col("id").isNotNull()).select("id").distinct()
    cur = load_current(spark, source_dir).where(F.col("id").isNotNull())
    return cur.join(sent, "id", "left_anti").select("id", "country", "brewery_type", "updated_at")


def orphan_silver_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries of the clean table that the newest snapshot no longer
    contains (after U+0020 trimming); partition overwrite leaves them."""
    today = (_latest_snapshot(spark, source_dir).where(F.col("country").isNotNull())
             .select(strip_spaces("country").alias("country")).distinct())
    per_country = (load_current(spark, source_dir).groupBy("country")
                   .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")))
    return per_country.join(today, "country", "left_anti")


# --------------------------------------------------------------------------- partition maintenance


def _clean_today(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(_latest_snapshot(spark, source_dir), key="id", required="country",
                 order_by=[F.col("record_seq").asc()]).select(*CURRENT_COLUMNS)


def publish_clean_table(current: DataFrame, path: str) -> None:
    """Lay a clean table out as country partitions, replacing the table."""
    write_partitioned(current.select(*CURRENT_COLUMNS), path, key="country", replace_all=True)


def overwrite_country_partitions(spark: SparkSession, source_dir: str,
                                 silver_path: str | None = None) -> DataFrame:
    """Refresh the clean table from the newest snapshot: its countries are
    replaced by today's clean rows, every other country keeps its files.

    Without ``silver_path`` the given clean table is first laid out by
    country in a fresh folder. An empty snapshot changes nothing."""
    target = silver_path
    if target is None:
        target = scratch_path(spark, "overwrite_country_partitions")
        publish_clean_table(load_current(spark, source_dir), target)
    # A dynamic partition overwrite with no rows touches no partition, so an
    # empty snapshot leaves the table as it was without a separate check.
    write_partitioned(_clean_today(spark, source_dir), target, key="country")
    schema = load_current(spark, source_dir).select(*CURRENT_COLUMNS).schema
    return read_partitioned(spark, target, key="country", schema=schema).select(*CURRENT_COLUMNS)


def upsert_current_breweries(spark: SparkSession, source_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Merge the newest snapshot into the clean table by id: every row of a
    matched id is replaced by today's row, new ids are inserted, other rows
    (null ids included) are kept.

    Old and new rows are written together, so a stopped run never leaves a
    table without its old rows."""
    today = _clean_today(spark, source_dir)
    cur = load_current(spark, source_dir).select(*CURRENT_COLUMNS)
    target = out_path or scratch_path(spark, "upsert_current_breweries")
    today_ids = today.where(F.col("id").isNotNull()).select("id").distinct()
    merged = today.select(*CURRENT_COLUMNS).unionByName(cur.join(today_ids, "id", "left_anti"))
    write_partitioned(merged, target, key="country", replace_all=True)
    return read_partitioned(spark, target, key="country", schema=cur.schema).select(*CURRENT_COLUMNS)


def read_country(spark: SparkSession, silver_path: str, country: str) -> DataFrame:
    """One country's rows of a country-partitioned clean table; only that
    country's folder is listed and scanned."""
    return read_partitioned(spark, silver_path, key="country", value=country)


def read_country_partition(spark: SparkSession, source_dir: str,
                           country: str = "United States") -> DataFrame:
    """Lay the clean table out by country, then read a single country back
    through partition pruning."""
    target = scratch_path(spark, "read_country_partition")
    current = load_current(spark, source_dir)
    publish_clean_table(current, target)
    schema = current.select(*CURRENT_COLUMNS).schema
    return (read_partitioned(spark, target, key="country", value=country, schema=schema)
            .select(*CURRENT_COLUMNS))


def export_named_country_files(spark: SparkSession, source_dir: str, out_path: str | None = None,
                               file_name: str = "breweries.parquet") -> DataFrame:
    """Publish the clean table as exactly one file per country under a fixed
    file name, through per-run staging; returns the published table."""
    target = out_path or scratch_path(spark, "export_named_country_files")
    current = load_current(spark, source_dir).select(*CURRENT_COLUMNS)
    export_named(current, target, key="country", file_name=file_name)
    return read_partitioned(spark, target, key="country", schema=current.schema).select(*CURRENT_COLUMNS)


# --------------------------------------------------------------------------- duplicate listings


def link_duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group ids that share a website (lower-cased, one trailing '/' dropped)
    or a phone, transitively: one row per id in a group of two or more."""
    cur = load_current(spark, source_dir).where(F.col("id").isNotNull())
    site = cur.where(F.col("website_url").isNotNull()).select(
        "id", F.concat(F.lit("w:"), normalize_url("website_url")).alias("key"))
    phone = cur.where(F.col("phone").isNotNull()).select(
        "id", F.concat(F.lit("p:"), F.col("phone")).alias("key"))
    labels = connected_components(site.unionByName(phone), node="id", via="key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component").where(F.col("group_size") >= 2)
            .select("id", F.col("component").alias("group_id"), "group_size"))


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

_CURRENT_COLUMN_LIST = ", ".join(CURRENT_COLUMNS)

_TODAY_CLEAN = f"""
    SELECT {_CURRENT_COLUMN_LIST} FROM (
        SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_records
        WHERE country IS NOT NULL
          AND snapshot_date = (SELECT max(snapshot_date) FROM brewery_records)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1)"""

SUMMARY_COUNTS_SQL = """
SELECT country, brewery_type, count(*) AS brewery_count FROM brewery_current GROUP BY 1, 2"""

COUNTRY_STATE_COUNTS_SQL = """
SELECT country, state_province, count(*) AS breweries FROM brewery_current GROUP BY 1, 2"""

TYPE_SHARES_SQL = """
SELECT country, brewery_type, count(*) AS breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM brewery_current GROUP BY 1, 2"""

TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY breweries DESC, country) AS INTEGER) AS rank, country, breweries
FROM (SELECT country, count(DISTINCT id) AS breweries FROM brewery_current GROUP BY 1)
QUALIFY rank <= 10"""

COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT id) AS ids FROM brewery_current GROUP BY 1"""

COORDINATE_CLASSES_SQL = """
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero,
       count(*) FILTER (WHERE NOT (latitude = 0 AND longitude = 0)
                        AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180)) AS out_of_range
FROM brewery_current GROUP BY 1"""

STALE_ROWS_SQL = """
SELECT id, country, brewery_type, updated_at FROM brewery_current
WHERE id IS NOT NULL AND id NOT IN (
    SELECT id FROM brewery_records
    WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM brewery_records))"""

ORPHAN_COUNTRIES_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT id) AS ids FROM brewery_current
WHERE country NOT IN (
    SELECT trim(country, ' ') FROM brewery_records
    WHERE country IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM brewery_records))
GROUP BY 1"""

COUNTRY_OVERWRITE_SQL = f"""
WITH today AS ({_TODAY_CLEAN})
SELECT * FROM today
UNION ALL
SELECT {_CURRENT_COLUMN_LIST} FROM brewery_current WHERE country NOT IN (SELECT country FROM today)"""

ID_UPSERT_SQL = f"""
WITH today AS ({_TODAY_CLEAN})
SELECT * FROM today
UNION ALL
SELECT {_CURRENT_COLUMN_LIST} FROM brewery_current
WHERE id IS NULL OR id NOT IN (SELECT id FROM today WHERE id IS NOT NULL)"""

ONE_COUNTRY_ROWS_SQL = f"""
SELECT {_CURRENT_COLUMN_LIST} FROM brewery_current WHERE country = 'United States'"""

ALL_CURRENT_ROWS_SQL = f"SELECT {_CURRENT_COLUMN_LIST} FROM brewery_current"

# Components by label propagation between ids and shared values, as the job
# does it; needs DuckDB's recursive CTE with USING KEY.
LINKED_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT id AS n, key AS k FROM (
        SELECT id, 'w:' || regexp_replace(lower(website_url), '/$', '') AS key
        FROM brewery_current WHERE id IS NOT NULL AND website_url IS NOT NULL
        UNION ALL
        SELECT id, 'p:' || phone FROM brewery_current WHERE id IS NOT NULL AND phone IS NOT NULL)),
lab(name, label) USING KEY (name) AS (
    SELECT 'n:' || n, n FROM (SELECT DISTINCT n FROM links)
    UNION
    SELECT 'k:' || k, min(n) FROM links GROUP BY k
    UNION
    (SELECT name, label FROM (
        SELECT 'n:' || l.n AS name, min(kl.label) AS label
        FROM links l JOIN recurring.lab kl ON kl.name = 'k:' || l.k GROUP BY l.n
        UNION ALL
        SELECT 'k:' || l.k, min(nl.label)
        FROM links l JOIN recurring.lab nl ON nl.name = 'n:' || l.n GROUP BY l.k) s
     WHERE s.label < (SELECT x.label FROM recurring.lab x WHERE x.name = s.name))),
nodes AS (SELECT substr(name, 3) AS id, label FROM lab WHERE name LIKE 'n:%')
SELECT id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size
FROM nodes QUALIFY count(*) OVER (PARTITION BY label) >= 2"""
