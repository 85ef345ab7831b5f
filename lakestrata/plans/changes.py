"""Batch jobs over the change feed (``brewery_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.text import strip_spaces
from lakestrata.functions.time import utc_date
from lakestrata.operators.changes import apply_changes, newest_event_per_id
from lakestrata.plans.current import load_current
from lakestrata.session import scratch_path
from lakestrata.sinks.files import write_partitioned
from lakestrata.sources.files import read_partitioned
from lakestrata.sources.tables import read_table

LATEST_EVENT_COLUMNS = ["id", "change_id", "op", "event_time", "name", "brewery_type", "city",
                        "state_province", "country", "website_url"]


def load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "brewery_changes")


def changes_latest_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brewery's newest event by event time (ties: greatest change id),
    redelivered copies counted once; deletes are kept as rows."""
    return newest_event_per_id(load_changes(spark, source_dir)).select(*LATEST_EVENT_COLUMNS)


def apply_change_feed(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Merge the change feed into the clean table and write the result
    partitioned by country as a new table version; returns it read back."""
    current = load_current(spark, source_dir)
    newest = newest_event_per_id(load_changes(spark, source_dir))
    merged = apply_changes(current, newest).drop("updated_at")
    target = silver_path or scratch_path(spark, "apply_change_feed")
    write_partitioned(merged, target, key="country", replace_all=True)
    return read_partitioned(spark, target, key="country", schema=merged.schema).select(*merged.columns)


def fold_changes(current: DataFrame, log: DataFrame, table_path: str) -> DataFrame:
    """Publish the clean table with a merge log folded in as a new version.

    The new version is partitioned by country and read back; it replaces the
    old one only if it equals the merged view. ``log`` holds every event since
    ``current``, in any order and cut into any batches. Folding it into the
    result once more changes nothing.
    """
    merged = apply_changes(current, newest_event_per_id(log))
    write_partitioned(merged, table_path, key="country", replace_all=True, check=True)
    return (read_partitioned(current.sparkSession, table_path, key="country", schema=merged.schema)
            .select(*merged.columns))


def clean_table_compaction(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the clean table, fold the whole change feed into it as its next
    version, and return that version's rows."""
    target = table_path or scratch_path(spark, "clean_table_compaction")
    current = load_current(spark, source_dir)
    write_partitioned(current, target, key="country", replace_all=True)
    stored = read_partitioned(spark, target, key="country", schema=current.schema)
    return fold_changes(stored, load_changes(spark, source_dir), target)


def change_activity_by_country_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct upsert and delete events per (UTC event day, trimmed country).

    Events are made distinct on the four columns the count needs, so the
    deduplication shuffles only those."""
    events = (load_changes(spark, source_dir)
              .select(utc_date("event_time").alias("event_date"),
                      strip_spaces("country").alias("country"), "op", "change_id")
              .distinct())
    return (events.groupBy("event_date", "country")
            .agg(F.count_if(F.col("op") == "upsert").alias("upserts"),
                 F.count_if(F.col("op") == "delete").alias("deletes")))


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

_NEWEST_EVENTS = """
    SELECT * FROM (SELECT DISTINCT * FROM brewery_changes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, change_id DESC) = 1"""

NEWEST_EVENTS_SQL = f"""
SELECT id, change_id, op, event_time, name, brewery_type, city, state_province, country, website_url
FROM ({_NEWEST_EVENTS})"""

FOLDED_TABLE_SQL = f"""
WITH e AS ({_NEWEST_EVENTS}),
b AS (SELECT * FROM brewery_current WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, country, name NULLS FIRST,
          address_1 NULLS FIRST, postal_code NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
          phone NULLS FIRST) = 1),
applied AS (
    SELECT e.*, b.address_1, b.postal_code, b.longitude, b.latitude, b.phone
    FROM e LEFT JOIN b ON e.id = b.id
    WHERE (b.updated_at IS NULL OR e.event_time > b.updated_at)
      AND (e.op = 'delete' OR e.country IS NOT NULL))
SELECT id, name, brewery_type, address_1, city, state_province, postal_code, country,
       longitude, latitude, phone, website_url, updated_at
FROM brewery_current WHERE id IS NULL OR id NOT IN (SELECT id FROM applied)
UNION ALL
SELECT id, name, brewery_type, address_1, city, state_province, postal_code, trim(country, ' '),
       longitude, latitude, phone, website_url, event_time
FROM applied WHERE op <> 'delete'"""

MERGED_TABLE_SQL = f"SELECT * EXCLUDE (updated_at) FROM ({FOLDED_TABLE_SQL})"

ACTIVITY_BY_DAY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date,
       trim(country, ' ') AS country,
       count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM (SELECT DISTINCT * FROM brewery_changes) GROUP BY 1, 2"""
