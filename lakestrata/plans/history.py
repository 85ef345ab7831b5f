"""Published summaries kept under their run dates.

Every run of the summary layer stays readable under its date. Publishing a date
again, because records arrived late, replaces that date's summary and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestrata.functions.time import utc_midnight_micros
from lakestrata.plans.records import brewery_counts, clean_records, earliest_first, load_records
from lakestrata.session import scratch_path
from lakestrata.sinks.files import write_partitioned
from lakestrata.sources.files import read_partitioned

SUMMARY = "run_date date, country string, brewery_type string, brewery_count bigint"
PAIR = ["country", "brewery_type"]


def dated_counts(records: DataFrame) -> DataFrame:
    """Breweries per country and type of every snapshot, cleaned on its own."""
    cleaned = clean_records(records, order_by=earliest_first(), within=("snapshot_date",))
    return brewery_counts(cleaned, within=("snapshot_date",)).withColumnRenamed("snapshot_date", "run_date")


def publish_summaries(counts: DataFrame, path: str) -> None:
    """Store summaries under their run dates, replacing only the dates present."""
    write_partitioned(counts, path, key="run_date")


def published_summaries(spark: SparkSession, path: str) -> DataFrame:
    schema = spark.createDataFrame([], SUMMARY).schema
    return read_partitioned(spark, path, key="run_date", schema=schema).select(*schema.fieldNames())


def count_changes(summaries: DataFrame) -> DataFrame:
    """How each pair's count moved from one published run to the next.

    A run's counts are also sent to the run after it, as previous ones. Pairs that
    are new or gone thus meet a 0, without a join of the two summaries.
    """
    # One row per run date: a small window.
    runs = summaries.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("before"),
        F.lead("run_date").over(Window.orderBy("run_date")).alias("after"))
    dated = summaries.join(F.broadcast(runs), "run_date")
    now = dated.select("run_date", *PAIR, "brewery_count", F.lit(0).alias("previous_count"))
    later = dated.where(F.col("after").isNotNull()).select(
        F.col("after").alias("run_date"), *PAIR, F.lit(0).alias("brewery_count"), F.col("brewery_count").alias("previous_count"))
    moved = now.unionByName(later).groupBy("run_date", *PAIR).agg(
        F.sum("brewery_count").alias("brewery_count"), F.sum("previous_count").alias("previous_count"))
    previous = F.when(F.col("before").isNotNull(), F.col("previous_count"))
    return moved.join(F.broadcast(runs), "run_date").select(
        "run_date", *PAIR, "brewery_count", previous.alias("previous_count"),
        (F.col("brewery_count") - previous).alias("change"))


def summary_history(spark: SparkSession, source_dir: str, gold_path: str | None = None) -> DataFrame:
    """Publish the summary of every snapshot under its date and compare
    consecutive runs."""
    target = gold_path or scratch_path(spark, "summary_history")
    publish_summaries(dated_counts(load_records(spark, source_dir)), target)
    return count_changes(published_summaries(spark, target))


def restate_late_summaries(spark: SparkSession, source_dir: str, gold_path: str | None = None) -> DataFrame:
    """Publish every date's summary from the records loaded by its end (UTC), then
    publish the dates again whose counts late records change. Returns the changes."""
    target = gold_path or scratch_path(spark, "restate_late_summaries")
    records = load_records(spark, source_dir)
    on_time = F.unix_micros("ingested_at") < utc_midnight_micros(F.date_add("snapshot_date", 1))
    publish_summaries(dated_counts(records.where(on_time)), target)

    late_dates = records.where(~on_time).select("snapshot_date").distinct()
    restated = dated_counts(records.join(F.broadcast(late_dates), "snapshot_date", "left_semi")).persist()
    first = published_summaries(spark, target).withColumnRenamed("brewery_count", "first_count")
    late = late_dates.withColumnRenamed("snapshot_date", "run_date")
    both = (first.join(F.broadcast(late), "run_date", "left_semi").withColumn("restated_count", F.lit(0))
            .unionByName(restated.select("run_date", *PAIR, F.lit(0).alias("first_count"),
                                         F.col("brewery_count").alias("restated_count"))))
    changes = (both.groupBy("run_date", *PAIR)
               .agg(F.sum("first_count").alias("first_count"), F.sum("restated_count").alias("restated_count"))
               .withColumn("change", F.col("restated_count") - F.col("first_count")).where("change <> 0")
               .withColumnRenamed("run_date", "snapshot_date"))
    # The first summaries are about to be replaced, so the comparison is kept.
    report = f"{scratch_path(spark, 'restated-counts')}"
    changes.write.parquet(report)
    changes = spark.read.schema(changes.schema).parquet(report)
    changed = changes.select(F.col("snapshot_date").alias("run_date")).distinct()
    publish_summaries(restated.join(F.broadcast(changed), "run_date", "left_semi"), target)
    restated.unpersist()
    return changes


# --------------------------------------------------------------------------- result SQL (DuckDB)
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; tests compare the jobs to them.

def _dated_counts_sql(rows: str) -> str:
    return f"""
    SELECT snapshot_date AS run_date, trim(country, ' ') AS country, brewery_type, count(*) AS n FROM (
        SELECT * FROM brewery_records WHERE country IS NOT NULL AND {rows}
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY record_seq) = 1) GROUP BY 1, 2, 3"""


COUNT_CHANGES_SQL = f"""
WITH c AS ({_dated_counts_sql("true")}),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS before FROM (SELECT DISTINCT run_date FROM c)),
pairs AS (SELECT run_date, country, brewery_type FROM c
          UNION SELECT r.run_date, country, brewery_type FROM c JOIN runs r ON c.run_date = r.before)
SELECT p.run_date, p.country, p.brewery_type, coalesce(c.n, 0) AS brewery_count,
       CASE WHEN r.before IS NOT NULL THEN coalesce(o.n, 0) END AS previous_count,
       CASE WHEN r.before IS NOT NULL THEN coalesce(c.n, 0) - coalesce(o.n, 0) END AS change
FROM pairs p JOIN runs r USING (run_date)
LEFT JOIN c ON c.run_date = p.run_date AND c.country = p.country AND c.brewery_type IS NOT DISTINCT FROM p.brewery_type
LEFT JOIN c o ON o.run_date = r.before AND o.country = p.country AND o.brewery_type IS NOT DISTINCT FROM p.brewery_type"""

RESTATED_COUNTS_SQL = f"""
WITH f AS ({_dated_counts_sql("ingested_at < CAST(snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY")}),
r AS ({_dated_counts_sql("true")}),
both_runs AS (SELECT run_date, country, brewery_type, n AS f, 0 AS r FROM f UNION ALL SELECT run_date, country, brewery_type, 0, n FROM r)
SELECT run_date AS snapshot_date, country, brewery_type, CAST(sum(f) AS BIGINT) AS first_count,
       CAST(sum(r) AS BIGINT) AS restated_count, CAST(sum(r) - sum(f) AS BIGINT) AS change
FROM both_runs GROUP BY 1, 2, 3 HAVING sum(r) <> sum(f)"""
