"""Jobs over the typed raw records (one row per record per snapshot).

The clean table is built from ``brewery_records`` by dropping rows without
country, keeping one row per id and trimming country; the other jobs
summarise, compare and profile the snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.text import fold_text, strip_spaces
from lakestrata.functions.time import utc_midnight_micros
from lakestrata.operators.clean import clean, require_non_null
from lakestrata.operators.summarize import count_by
from lakestrata.session import scratch_path
from lakestrata.sinks.files import write_partitioned
from lakestrata.sources.files import read_partitioned
from lakestrata.sources.tables import read_table

# Columns of a clean record: the raw record minus its load bookkeeping.
CLEAN_RECORD_COLUMNS = [
    "record_seq", "snapshot_date", "id", "name", "brewery_type", "address_1", "address_2",
    "address_3", "city", "state_province", "postal_code", "country", "longitude", "latitude",
    "phone", "website_url", "state", "street",
]


def load_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "brewery_records")


def clean_records(records: DataFrame, order_by: list[Column | str] | None = None,
                  within: tuple[str, ...] = ()) -> DataFrame:
    """Drop rows without country, keep one row per id, trim country."""
    return clean(records, key="id", required="country", order_by=order_by, within=within)


def earliest_first() -> list[Column]:
    return [F.col("record_seq").asc()]


def newest_dates(df: DataFrame, n: int, col: str = "snapshot_date") -> list[dt.date]:
    """The ``n`` newest distinct dates, newest first (a bounded top-n)."""
    rows = df.select(col).distinct().orderBy(F.col(col).desc()).limit(n).collect()
    return [r[0] for r in rows]


# --------------------------------------------------------------------------- clean table


def refine_breweries(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Clean all snapshots of the typed records into the clean table.

    The earliest-arrived row per id survives, so a retried task keeps the same
    rows and no id lands under two countries. The table is written partitioned by country in one write, replacing only the
    countries present, and the written table is returned as read back.
    """
    cleaned = clean_records(load_records(spark, source_dir), order_by=earliest_first()).select(*CLEAN_RECORD_COLUMNS)
    return _write_and_read(spark, cleaned, silver_path, "refine_breweries")


def refine_breweries_ordered(spark: SparkSession, source_dir: str,
                             silver_path: str | None = None) -> DataFrame:
    """Like :func:`refine_breweries` but the earliest-arrived row (smallest
    ``record_seq``) survives, so reruns give identical rows whatever the
    input partitioning."""
    cleaned = clean_records(load_records(spark, source_dir), order_by=earliest_first())
    return _write_and_read(spark, cleaned.select(*CLEAN_RECORD_COLUMNS), silver_path,
                           "refine_breweries_ordered")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str | None, purpose: str) -> DataFrame:
    target = path or scratch_path(spark, purpose)
    write_partitioned(df, target, key="country")
    return read_partitioned(spark, target, key="country", schema=df.schema).select(*df.columns)


def latest_brewery_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brewery's newest version: the latest snapshot listing it with a
    country, ties to the smallest ``record_seq``. Late loads do not matter."""
    order = [F.col("snapshot_date").desc(), F.col("record_seq").asc()]
    return clean_records(load_records(spark, source_dir), order_by=order).select(*CLEAN_RECORD_COLUMNS)


# --------------------------------------------------------------------------- summaries


def brewery_counts(clean_rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    return count_by(clean_rows, [*within, "country", "brewery_type"], "brewery_count")


def summarize_breweries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breweries per (country, brewery_type) straight from the raw records:
    clean with the earliest row per id, then count."""
    cleaned = clean_records(load_records(spark, source_dir), order_by=earliest_first())
    return brewery_counts(cleaned)


def counts_per_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breweries per (snapshot_date, country, brewery_type), cleaning every
    snapshot on its own."""
    cleaned = clean_records(load_records(spark, source_dir), order_by=earliest_first(),
                            within=("snapshot_date",))
    return brewery_counts(cleaned, within=("snapshot_date",))


# --------------------------------------------------------------------------- snapshot comparisons


def _clean_snapshot(records: DataFrame, day: dt.date) -> DataFrame:
    day_rows = records.where(F.col("snapshot_date") == F.lit(day))
    return clean_records(day_rows, order_by=earliest_first()).where(F.col("id").isNotNull())


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breweries added, removed or changed (name, type or country) between
    the two newest snapshots, each cleaned on its own."""
    records = load_records(spark, source_dir)
    days = newest_dates(records, 2)
    cols = ["id", "name", "brewery_type", "country"]
    if len(days) < 2:
        new = _clean_snapshot(records, days[0]).select(*cols) if days else None
        if new is None:
            return spark.createDataFrame([], _DIFF_SCHEMA)
        old = new.limit(0)
    else:
        new = _clean_snapshot(records, days[0]).select(*cols)
        old = _clean_snapshot(records, days[1]).select(*cols)
    o = old.select("id", *[F.col(c).alias(f"old_{c}") for c in cols[1:]]).withColumn("_in_old", F.lit(True))
    n = new.select("id", *[F.col(c).alias(f"new_{c}") for c in cols[1:]]).withColumn("_in_new", F.lit(True))
    both = o.join(n, "id", "full_outer")
    differs = ~(F.col("old_name").eqNullSafe(F.col("new_name"))
                & F.col("old_brewery_type").eqNullSafe(F.col("new_brewery_type"))
                & F.col("old_country").eqNullSafe(F.col("new_country")))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(differs, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("id", "change", "old_name", "new_name",
                    F.col("old_brewery_type").alias("old_type"),
                    F.col("new_brewery_type").alias("new_type"),
                    "old_country", "new_country"))


_DIFF_SCHEMA = ("id string, change string, old_name string, new_name string, old_type string, "
                "new_type string, old_country string, new_country string")


def first_seen_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot, ids seen for the first time and the running total."""
    records = load_records(spark, source_dir)
    firsts = (records.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.min("snapshot_date").alias("snapshot_date"))
              .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_ids")))
    days = records.select("snapshot_date").distinct()
    per_day = days.join(firsts, "snapshot_date", "left").fillna(0, ["new_ids"])
    # One row per snapshot day: the running total is over a tiny table.
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("snapshot_date", F.col("new_ids").cast("bigint").alias("new_ids"),
                          F.sum("new_ids").over(running).cast("bigint").alias("total_ids"))


def brewery_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned history: one row per run of consecutive snapshots in which
    a brewery kept the same name, type and country (gaps and islands)."""
    records = load_records(spark, source_dir)
    cleaned = (clean_records(records, order_by=earliest_first(), within=("snapshot_date",))
               .where(F.col("id").isNotNull())
               .select("id", "name", "brewery_type", "country", "snapshot_date"))
    # Dense index of the snapshot days: one row per day, joined back by day.
    days = records.select("snapshot_date").distinct()
    day_index = days.select("snapshot_date",
                            F.row_number().over(Window.orderBy("snapshot_date")).alias("day_no"))
    latest = newest_dates(records, 1)
    rows = cleaned.join(day_index, "snapshot_date")
    by_id = Window.partitionBy("id").orderBy("day_no")
    prev = {c: F.lag(c).over(by_id) for c in ("day_no", "name", "brewery_type", "country")}
    starts = ((prev["day_no"].isNull())
              | (prev["day_no"] != F.col("day_no") - 1)
              | ~prev["name"].eqNullSafe(F.col("name"))
              | ~prev["brewery_type"].eqNullSafe(F.col("brewery_type"))
              | ~prev["country"].eqNullSafe(F.col("country")))
    flagged = rows.withColumn("_start", starts.cast("int"))
    numbered = flagged.withColumn(
        "_version", F.sum("_start").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
    versions = (numbered.groupBy("id", "_version")
                .agg(F.first("name").alias("name"), F.first("brewery_type").alias("brewery_type"),
                     F.first("country").alias("country"),
                     F.min("snapshot_date").alias("valid_from"),
                     F.max("snapshot_date").alias("valid_to")))
    latest_day = F.lit(latest[0]) if latest else F.lit(None).cast("date")
    return versions.select("id", "name", "brewery_type", "country", "valid_from", "valid_to",
                           (F.col("valid_to") == latest_day).alias("is_current"))


# --------------------------------------------------------------------------- profiling


def snapshot_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct ids, missing and padded fields, repeats
    within the snapshot, late loads, and the change in ids from the
    previous snapshot."""
    r = load_records(spark, source_dir)
    late = F.unix_micros("ingested_at") >= utc_midnight_micros(F.date_add(F.col("snapshot_date"), 1))
    per_day = r.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(F.col("country").isNull()).alias("null_countries"),
        F.count_if(F.col("country") != strip_spaces("country")).alias("padded_countries"),
        F.count("id").alias("_id_rows"),
        F.count_if(late).alias("late_rows"),
    )
    # One row per snapshot day: the lag runs over a tiny table.
    prev_ids = F.lag("ids").over(Window.orderBy("snapshot_date"))
    return per_day.select(
        "snapshot_date", "rows", "ids", "null_ids", "null_countries", "padded_countries",
        (F.col("_id_rows") - F.col("ids")).alias("repeated_rows"), "late_rows",
        (F.col("ids") / prev_ids - 1).cast("double").alias("id_change"))


def field_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, filled values and distinct values for every column.

    Columns of one type are unpivoted together into (column_name, value)
    so each distinct count is a grouped aggregation keyed by
    (column_name, value) rather than one task per column."""
    r = load_records(spark, source_dir)
    by_type: dict[str, list[str]] = {}
    for field in r.schema.fields:
        by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
    parts = []
    for cols in by_type.values():
        long = r.unpivot([], cols, "column_name", "value")
        parts.append(long.groupBy("column_name").agg(
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count("value").alias("filled"),
            F.countDistinct("value").alias("distinct_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` whose folded form (outer
    Unicode white space stripped, NFC, lower case) is shared by two or more
    distinct values: folded, variant, rows.

    The fold runs once per distinct value, after a map-side combined count,
    so the Python step sees only the distinct spellings."""
    variants = (df.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("folded", fold_text(F.col("variant"))))
    per_fold = Window.partitionBy("folded")
    return (variants.withColumn("_n", F.count(F.lit(1)).over(per_fold))
            .where(F.col("_n") >= 2).select("folded", "variant", "rows"))


def case_variant_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country spellings that differ only by case, outer white space or
    Unicode form: each raw variant whose folded form has two or more
    variants, with its row count."""
    return spelling_variants(load_records(spark, source_dir), "country")


def brewery_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brewery type spellings that differ only by case, outer white space or
    Unicode form (' micro', 'Micro'); the summary counts them apart."""
    return spelling_variants(load_records(spark, source_dir), "brewery_type")


def duplicate_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids sent more than once within a snapshot (rows with country), with
    how many trimmed countries and non-null types their copies carry."""
    r = require_non_null(load_records(spark, source_dir), ["country"])
    return (r.groupBy("snapshot_date", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(strip_spaces("country")).alias("countries"),
        F.countDistinct("brewery_type").alias("types"))
        .where(F.col("copies") > 1))


def approx_distinct_ids_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ids per trimmed country with a HyperLogLog++
    sketch (1% standard error), plus the exact row count."""
    r = load_records(spark, source_dir).where(F.col("country").isNotNull() & F.col("id").isNotNull())
    return (r.groupBy(strip_spaces("country").alias("country"))
            .agg(F.approx_count_distinct("id", rsd=0.01).cast("double").alias("distinct_ids"),
                 F.count(F.lit(1)).alias("rows")))


def fill_missing_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a country for rows without one: the most frequent trimmed
    country among rows of the same state_province, ties to the smallest."""
    r = load_records(spark, source_dir)
    known = (r.where(F.col("country").isNotNull())
             .select("state_province", strip_spaces("country").alias("country"))
             .where(F.col("country") != F.lit("")))
    votes = known.groupBy("state_province", "country").agg(F.count(F.lit(1)).alias("n"))
    best = (votes.groupBy("state_province")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("country"))).alias("best"))
            .select("state_province", F.col("best.country").alias("filled_country")))
    missing = r.where(F.col("country").isNull()).select("record_seq", "id", "state_province")
    return missing.join(best, "state_province", "left").select(
        "record_seq", "id", "state_province", "filled_country")


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

_CLEAN_EARLIEST = """
    SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_records
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_seq) = 1"""

_CLEAN_EARLIEST_PER_SNAPSHOT = """
    SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_records
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY record_seq) = 1"""

_CLEAN_COLUMN_LIST = ", ".join(CLEAN_RECORD_COLUMNS)

BREWERY_COUNTS_SQL = f"""
SELECT country, brewery_type, count(*) AS brewery_count
FROM ({_CLEAN_EARLIEST}) GROUP BY country, brewery_type"""

EARLIEST_CLEAN_ROWS_SQL = f"SELECT {_CLEAN_COLUMN_LIST} FROM ({_CLEAN_EARLIEST})"

NEWEST_VERSION_ROWS_SQL = f"""
SELECT {_CLEAN_COLUMN_LIST} FROM (
    SELECT * REPLACE (trim(country, ' ') AS country) FROM brewery_records
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, record_seq) = 1)"""

BREWERY_COUNTS_PER_SNAPSHOT_SQL = f"""
SELECT snapshot_date, country, brewery_type, count(*) AS brewery_count
FROM ({_CLEAN_EARLIEST_PER_SNAPSHOT}) GROUP BY snapshot_date, country, brewery_type"""

SNAPSHOT_CHANGES_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date FROM brewery_records ORDER BY 1 DESC LIMIT 2),
c AS ({_CLEAN_EARLIEST_PER_SNAPSHOT}),
n AS (SELECT * FROM c WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM days)),
o AS (SELECT * FROM c WHERE id IS NOT NULL AND snapshot_date = (
        SELECT max(snapshot_date) FROM days
        WHERE snapshot_date < (SELECT max(snapshot_date) FROM days)))
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.name AS old_name, n.name AS new_name, o.brewery_type AS old_type, n.brewery_type AS new_type,
       o.country AS old_country, n.country AS new_country
FROM n FULL OUTER JOIN o ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
   OR o.brewery_type IS DISTINCT FROM n.brewery_type OR o.country IS DISTINCT FROM n.country"""

FIRST_SEEN_SQL = """
WITH f AS (SELECT id, min(snapshot_date) AS d FROM brewery_records WHERE id IS NOT NULL GROUP BY id),
days AS (SELECT DISTINCT snapshot_date FROM brewery_records)
SELECT days.snapshot_date,
       (SELECT count(*) FROM f WHERE f.d = days.snapshot_date) AS new_ids,
       (SELECT count(*) FROM f WHERE f.d <= days.snapshot_date) AS total_ids
FROM days"""

HISTORY_VERSIONS_SQL = f"""
WITH days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k
              FROM (SELECT DISTINCT snapshot_date FROM brewery_records)),
c AS ({_CLEAN_EARLIEST_PER_SNAPSHOT}),
r AS (SELECT c.id, c.name, c.brewery_type, c.country, c.snapshot_date, days.k
      FROM c JOIN days USING (snapshot_date) WHERE c.id IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(k) OVER w IS NULL OR lag(k) OVER w <> k - 1
                       OR lag(name) OVER w IS DISTINCT FROM name
                       OR lag(brewery_type) OVER w IS DISTINCT FROM brewery_type
                       OR lag(country) OVER w IS DISTINCT FROM country THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY id ORDER BY k)),
v AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY k ROWS UNBOUNDED PRECEDING) AS ver FROM s)
SELECT id, any_value(name) AS name, any_value(brewery_type) AS brewery_type,
       any_value(country) AS country, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM brewery_records) AS is_current
FROM v GROUP BY id, ver"""

SNAPSHOT_QUALITY_SQL = """
WITH p AS (
  SELECT snapshot_date, count(*) AS rows, count(DISTINCT id) AS ids,
         count(*) FILTER (WHERE id IS NULL) AS null_ids,
         count(*) FILTER (WHERE country IS NULL) AS null_countries,
         count(*) FILTER (WHERE country <> trim(country, ' ')) AS padded_countries,
         count(id) - count(DISTINCT id) AS repeated_rows,
         count(*) FILTER (WHERE epoch(ingested_at) >= epoch(CAST(snapshot_date + 1 AS TIMESTAMP))) AS late_rows
  FROM brewery_records GROUP BY snapshot_date)
SELECT *, ids / lag(ids) OVER (ORDER BY snapshot_date) - 1 AS id_change FROM p"""

FIELD_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count({c}) AS filled, "
    f"count(DISTINCT {c}) AS distinct_values FROM brewery_records"
    for c in ["record_seq", "snapshot_date", "page", "ingested_at", "id", "name", "brewery_type",
              "address_1", "address_2", "address_3", "city", "state_province", "postal_code",
              "country", "longitude", "latitude", "phone", "website_url", "state", "street"])

DUPLICATE_IDS_SQL = """
SELECT snapshot_date, id, count(*) AS copies, count(DISTINCT trim(country, ' ')) AS countries,
       count(DISTINCT brewery_type) AS types
FROM brewery_records WHERE country IS NOT NULL
GROUP BY snapshot_date, id HAVING count(*) > 1"""

FILLED_COUNTRY_SQL = """
WITH ref AS (SELECT state_province, trim(country, ' ') AS country FROM brewery_records
             WHERE country IS NOT NULL AND trim(country, ' ') <> ''),
v AS (SELECT state_province, country, count(*) AS n FROM ref GROUP BY 1, 2),
best AS (SELECT state_province, country FROM v
         QUALIFY row_number() OVER (PARTITION BY state_province ORDER BY n DESC, country) = 1)
SELECT r.record_seq, r.id, r.state_province, best.country AS filled_country
FROM brewery_records r LEFT JOIN best ON r.state_province = best.state_province
WHERE r.country IS NULL"""

# White space as Python's str.strip() sees it: ASCII space and controls,
# Unicode separators, NEL and the information separators U+001C-U+001F.
_OUTER_SPACE_RE = r"^[\s\pZ\x{85}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{1c}-\x{1f}]+$"


def _spelling_variants_sql(column: str) -> str:
    return f"""
WITH v AS (SELECT {column} AS variant, count(*) AS rows FROM brewery_records
           WHERE {column} IS NOT NULL GROUP BY 1),
f AS (SELECT lower(nfc_normalize(regexp_replace(variant, '{_OUTER_SPACE_RE}', '', 'g'))) AS folded,
             variant, rows FROM v)
SELECT folded, variant, rows FROM f QUALIFY count(*) OVER (PARTITION BY folded) >= 2"""


COUNTRY_SPELLINGS_SQL = _spelling_variants_sql("country")
TYPE_SPELLINGS_SQL = _spelling_variants_sql("brewery_type")
