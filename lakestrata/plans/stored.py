"""Layers run alone over what earlier runs stored, and the accounts between them.

The raw layer keeps each snapshot as JSON Lines under its date. The clean layer
reads those files only, so it can be rerun without fetching anything, and passes on
every field of a record as it was sent. The summary layer reads the clean table only.
:func:`refresh_with_accounts` runs all three and stops before the next layer when
records are missing from one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.functions import json_text as J
from lakestrata.operators.clean import clean
from lakestrata.operators.summarize import count_by
from lakestrata.plans.current import (COUNTRY_OVERWRITE_SQL, CURRENT_COLUMNS, load_current,
                                      overwrite_country_partitions, publish_clean_table)
from lakestrata.session import scratch_path
from lakestrata.sinks.files import write_jsonl, write_partitioned, write_single
from lakestrata.sources.files import read_partitioned
from lakestrata.sources.tables import read_table

SUMMARY_FILE = "breweries_by_type_and_country.parquet"
RECORD_COLUMNS = ["snapshot_date", "id", "name", "brewery_type", "country", "record"]


class AccountError(RuntimeError):
    """A layer did not pass on all the records it was given."""


def store_snapshots(lines: DataFrame, bronze_path: str) -> int:
    """Keep raw lines (``snapshot_date, line``) as JSON Lines under their dates,
    replacing only the dates present. Returns the number of lines."""
    return write_jsonl(lines, bronze_path, text_col="line", partition_by="snapshot_date").rows


def read_snapshots(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The stored lines with their snapshot dates. Only line feeds end a line."""
    return (spark.read.schema("value string, snapshot_date date").option("lineSep", "\n").text(bronze_path)
            .select("snapshot_date", F.col("value").alias("line")))


def decode_snapshots(lines: DataFrame) -> DataFrame:
    return lines.select("snapshot_date", J.whole_record("line").alias("_r")).select("snapshot_date", "_r.*")


def clean_snapshots(decoded: DataFrame) -> DataFrame:
    """Clean every snapshot on its own: country required, per id the record whose
    text is smallest, country trimmed. The order of the stored lines does not matter."""
    return clean(decoded.where(F.col("kind") == J.OBJECT), order_by=["text"],
                 within=("snapshot_date",)).select(*RECORD_COLUMNS)


def refine_stored(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Rebuild the clean table from the stored raw snapshots alone."""
    cleaned = clean_snapshots(decode_snapshots(read_snapshots(spark, bronze_path)))
    write_partitioned(cleaned, silver_path, key="country", replace_all=True)
    return read_partitioned(spark, silver_path, key="country", schema=cleaned.schema).select(*RECORD_COLUMNS)


def refine_stored_snapshots(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the raw lines by date and clean every snapshot from storage."""
    root = root or scratch_path(spark, "refine_stored_snapshots")
    store_snapshots(read_table(spark, source_dir, "raw_lines").select("snapshot_date", "line"), f"{root}/bronze")
    return refine_stored(spark, f"{root}/bronze", f"{root}/silver")


def summarize_stored(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Publish the counts per country and type of a stored clean table, which may
    be empty, as one file under a stable name."""
    pair = StructType().add("country", "string").add("brewery_type", "string")
    silver = read_partitioned(spark, silver_path, key="country", schema=pair)
    counts = count_by(silver, pair.fieldNames(), "brewery_count")
    return spark.read.parquet(write_single(counts, gold_path, file_name=SUMMARY_FILE).path)


def summarize_stored_clean_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Summarise the clean table as the last two runs leave it: the newest
    snapshot replaces its own countries, and others keep their rows."""
    root = root or scratch_path(spark, "summarize_stored_clean_table")
    current = load_current(spark, source_dir).select(*CURRENT_COLUMNS)
    publish_clean_table(current, f"{root}/silver")
    overwrite_country_partitions(spark, source_dir, f"{root}/silver")
    return summarize_stored(spark, f"{root}/silver", f"{root}/gold")


# --------------------------------------------------------------------------- accounts


def _require(accounts: DataFrame, law: Column, layer: str) -> None:
    broken = accounts.where(~law).agg(F.count(F.lit(1)), F.min("snapshot_date")).first()
    if broken[0]:
        raise AccountError(f"the {layer} layer does not add up for {broken[0]} snapshots, first {broken[1]}")


def _per_date(df: DataFrame, **counts: Column) -> DataFrame:
    return df.groupBy("snapshot_date").agg(*[c.cast("long").alias(name) for name, c in counts.items()])


def refresh_with_accounts(lines: DataFrame, root: str,
                          refine: Callable[[DataFrame], DataFrame] = clean_snapshots) -> DataFrame:
    """Store, clean and summarise raw lines, and account for each of them.

    Every count is taken from what a layer wrote: the stored lines, the clean table
    and the published counts. A layer starts only after the one before it adds up;
    otherwise an :class:`AccountError` is raised. One row per snapshot date.
    """
    spark = lines.sparkSession
    every = F.count(F.lit(1))
    store_snapshots(lines, f"{root}/bronze")
    decoded = decode_snapshots(read_snapshots(spark, f"{root}/bronze")).persist()
    try:
        is_record = F.col("kind") == J.OBJECT
        raw = _per_date(decoded, blank=F.count_if(F.col("kind") == J.BLANK),
                        malformed=F.count_if(F.col("kind").isin(J.NOT_JSON, J.NOT_OBJECT)),
                        records=F.count_if(is_record), no_country=F.count_if(is_record & F.col("country").isNull()))
        kept_once = (decoded.where(is_record & F.col("country").isNotNull()).groupBy("snapshot_date", "id")
                     .agg((every - 1).alias("more")))
        accounts = (_per_date(lines, lines=every).join(raw, "snapshot_date", "left")
                    .join(_per_date(kept_once, repeated=F.sum("more")), "snapshot_date", "left")
                    .na.fill(0)).persist()
        _require(accounts, F.expr("lines = blank + malformed + records"), "raw")

        cleaned = refine(decoded)
        write_partitioned(cleaned, f"{root}/silver", key="country", replace_all=True)
    finally:
        decoded.unpersist()
    silver = read_partitioned(spark, f"{root}/silver", key="country", schema=cleaned.schema)
    with_clean = accounts.join(_per_date(silver, clean=every), "snapshot_date", "left").na.fill(0).persist()
    _require(with_clean, F.expr("records = no_country + repeated + clean"), "clean")

    counts = count_by(silver, ["snapshot_date", "country", "brewery_type"], "brewery_count")
    published = spark.read.parquet(write_single(counts, f"{root}/gold", file_name=SUMMARY_FILE).path)
    result = with_clean.join(_per_date(published, published=F.sum("brewery_count")), "snapshot_date", "left").na.fill(0)
    _require(result, F.expr("published = clean"), "summary")
    return result


def reconcile_layers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Account for every raw line of each snapshot up to the published counts."""
    lines = read_table(spark, source_dir, "raw_lines").select("snapshot_date", "line")
    return refresh_with_accounts(lines, root or scratch_path(spark, "reconcile_layers"))


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

STORED_TABLE_COUNTS_SQL = f"""
SELECT country, brewery_type, count(*) AS brewery_count FROM ({COUNTRY_OVERWRITE_SQL}) GROUP BY 1, 2"""

_RECORDS = """
    SELECT snapshot_date, trim(line, E' \\t\\r\\n') AS text,
           CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank' WHEN NOT json_valid(line) THEN 'malformed'
                WHEN json_type(line) = 'OBJECT' THEN 'record' ELSE 'malformed' END AS kind,
           CASE WHEN kind = 'record' AND json_type(line, '$.id') = 'VARCHAR' THEN line->>'$.id' END AS id,
           CASE WHEN kind = 'record' AND json_type(line, '$.country') = 'VARCHAR' THEN line->>'$.country' END AS country
    FROM raw_lines"""

LAYER_ACCOUNTS_SQL = f"""
WITH r AS ({_RECORDS}),
kept AS (SELECT snapshot_date, count(*) AS clean FROM (
             SELECT DISTINCT snapshot_date, id FROM r WHERE kind = 'record' AND country IS NOT NULL) GROUP BY 1)
SELECT snapshot_date, count(*) AS lines, count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed, count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'record' AND country IS NULL) AS no_country,
       count(*) FILTER (WHERE country IS NOT NULL) - coalesce(any_value(clean), 0) AS repeated,
       coalesce(any_value(clean), 0) AS clean, coalesce(any_value(clean), 0) AS published
FROM r LEFT JOIN kept USING (snapshot_date) GROUP BY 1"""
