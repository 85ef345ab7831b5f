"""Fetch runs as a stream: what lands, and what a restart or a failed run changes."""

import datetime as dt
import glob
import json
import sys

import pandas as pd
from pyspark import cloudpickle

from lakestrata.functions.json_text import page_body_decoder
from lakestrata.plans import fetches
from lakestrata.streaming import fetches as SF
from lakestrata.streaming.changes import StreamPaths
from tests.oracle import duck, rows

# Executors receive the fetch function below by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS = "fetch_id long, run_date date, try_number int, started_at timestamp, per_page int, max_pages int"
T = dt.datetime(2025, 5, 1, 6)


def stream_of(spark, folder, schema=RUNS):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def land(spark, folder, *runs):
    for fetch_id, per_page, cap in runs:
        spark.createDataFrame([(fetch_id, T.date(), 1, T, per_page, cap)], RUNS).coalesce(1).write.parquet(f"{folder}/run-{fetch_id}")


def endpoint(page, per_page):
    """A made-up endpoint: two full pages, then the end; sizes other than 100 fail on page 2."""
    if page == 2 and per_page != 100:
        return "500", None
    return "200", json.dumps([{"id": f"{page}-{n}", "country": None} for n in range(per_page)] if page < 3 else [])


def test_runs_land_once_across_a_restart(spark, workdir):
    paths = StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    land(spark, f"{workdir}/runs", (1, 500, None), (2, 7, None))
    SF.fetch_stream(stream_of(spark, f"{workdir}/runs"), SF.from_endpoint(endpoint), paths).awaitTermination()
    first = glob.glob(f"{workdir}/out/snapshots/*/part-*")
    land(spark, f"{workdir}/runs", (3, 7, 1), (4, 100, 0))
    SF.fetch_stream(stream_of(spark, f"{workdir}/runs"), SF.from_endpoint(endpoint), paths).awaitTermination()
    assert set(first) <= set(glob.glob(f"{workdir}/out/snapshots/*/part-*"))
    outcomes = sorted((r.fetch_id, r.outcome, r.records) for r in SF.run_outcomes(spark, paths).collect())
    assert outcomes == [(1, "complete", 200), (2, "failed", 0), (3, "complete", 7), (4, "complete", 200)]
    assert SF.fetched_records(spark, paths).count() == 407
    lines = spark.read.text(f"{workdir}/out/snapshots/fetch_id=3").collect()
    assert sorted(json.loads(r.value)["id"] for r in lines) == [f"1-{n}" for n in range(7)]
    assert all('"country":null' in r.value for r in lines)


def test_recorded_runs_match_the_batch_job(spark, sf001, workdir):
    runs = spark.read.parquet(f"{sf001}/fetch_runs.parquet")
    runs.repartition(3, "fetch_id").write.parquet(f"{workdir}/runs")
    paths = StreamPaths(f"{workdir}/out", f"{workdir}/checkpoint")
    recorded = SF.from_recording(spark.read.parquet(f"{sf001}/api_pages.parquet"))
    SF.fetch_stream(stream_of(spark, f"{workdir}/runs", runs.schema), recorded, paths).awaitTermination()
    want = duck(sf001).execute(fetches.COMPLETED_RUN_RECORDS_SQL).fetchall()
    assert rows(SF.fetched_records(spark, paths).select(*SF.ELEMENT_COLUMNS).collect()) == rows(want)


def test_page_reports_move_no_bodies(spark, sf001):
    for job in (fetches.fetch_run_report, fetches.short_page_audit):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        exchanged = [line for line in plan.splitlines() if "Exchange" in line]
        assert exchanged and not any("body" in line or "records" in line for line in exchanged)


def test_page_bodies_are_decoded_a_few_at_a_time():
    bodies = pd.Series([json.dumps([{"id": str(n)}]) for n in range(120)])
    parts = list(page_body_decoder(["ids"]).func(iter([bodies])))
    assert [len(part) for part in parts] == [50, 50, 20]
    assert [ids for part in parts for ids in part["ids"]] == [[str(n)] for n in range(120)]
    assert list(parts[0]) == ["kind", "n", "ids"]
