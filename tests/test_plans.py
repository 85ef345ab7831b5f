"""Plan checks: filters reach the scan, only needed columns are read, a
one-country read prunes partitions, hot keys are limited before the
shuffle, and a partitioned write is one job for any number of keys."""

import re
import uuid

from pyspark.sql import functions as F

from lakestrata.plans import current, records
from lakestrata.sinks.files import write_partitioned


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_filter_and_columns_reach_scan(spark, sf001):
    plan = plan_text(records.summarize_breweries(spark, sf001))
    assert "PushedFilters: [IsNotNull(country)]" in plan
    assert "ReadSchema: struct<record_seq:bigint,id:string,brewery_type:string,country:string>" in plan


def test_survivor_is_limited_before_the_shuffle(spark, sf001):
    df = records.summarize_breweries(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    below_shuffle = re.search(
        r"Exchange hashpartitioning\(id#\d+.*\n\s*\+- WindowGroupLimit \[id#\d+\].*Partial", final)
    assert below_shuffle is not None


def test_snapshot_filter_is_pushed(spark, sf001):
    plan = plan_text(records.snapshot_diff(spark, sf001))
    assert "EqualTo(snapshot_date," in plan


def test_country_read_prunes_partitions(spark, sf001):
    df = current.read_country_partition(spark, sf001)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(country_part" in plan
    assert "United States" in plan


def test_projection_reads_two_columns(spark, sf001):
    plan = plan_text(current.count_by_country_state(spark, sf001))
    assert "ReadSchema: struct<state_province:string,country:string>" in plan


def _jobs_for(spark, action):
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "plan check")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_partitioned_write_jobs_do_not_grow_with_keys(spark, workdir):
    few = spark.range(300).select(F.col("id"), (F.col("id") % 3).cast("string").alias("country"))
    many = spark.range(300).select(F.col("id"), (F.col("id") % 60).cast("string").alias("country"))
    jobs_few = _jobs_for(spark, lambda: write_partitioned(few, f"{workdir}/few"))
    jobs_many = _jobs_for(spark, lambda: write_partitioned(many, f"{workdir}/many"))
    assert jobs_few == jobs_many
