"""Table versions: a write that stops or fails a check leaves the old rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.plans.changes import fold_changes
from lakestrata.sinks.files import write_jsonl, write_partitioned
from lakestrata.sinks.versions import (VersionCheckError, VersionConflict, check_same_rows, current_folder,
                                       fingerprint, publish_version, versions)
from lakestrata.sources.files import read_jsonl, read_partitioned

SCHEMA = "i int, country string"


def rows(df):
    return sorted((r.i, r.country) for r in df.collect())


def failing(df):
    """The rows, with an error in the middle of writing them."""
    return df.withColumn("i", F.when(F.col("i") >= 0, F.col("i")).otherwise(F.raise_error(F.lit("stopped")).cast("int")))


def test_a_failed_write_keeps_the_old_table(spark, workdir):
    write_partitioned(spark.createDataFrame([(1, "A"), (2, "B")], SCHEMA), workdir, replace_all=True)
    bad = failing(spark.createDataFrame([(3, "C"), (-1, "D")], SCHEMA).repartition(2, "i"))
    with pytest.raises(Exception, match="stopped"):
        write_partitioned(bad, workdir, replace_all=True)
    assert rows(read_partitioned(spark, workdir)) == [(1, "A"), (2, "B")]
    write_partitioned(spark.createDataFrame([(4, "B")], SCHEMA), workdir)
    assert rows(read_partitioned(spark, workdir)) == [(1, "A"), (4, "B")]


def test_a_failed_write_keeps_the_old_snapshot(spark, workdir):
    write_jsonl(spark.createDataFrame([(1, "A")], SCHEMA), f"{workdir}/raw")
    with pytest.raises(Exception, match="stopped"):
        write_jsonl(failing(spark.createDataFrame([(3, "C"), (-1, "D")], SCHEMA).repartition(2, "i")), f"{workdir}/raw")
    assert rows(read_jsonl(spark, f"{workdir}/raw")) == [(1, "A")]
    write_jsonl(spark.createDataFrame([(5, "E")], SCHEMA), f"{workdir}/raw")
    assert rows(read_jsonl(spark, f"{workdir}/raw")) == [(5, "E")]
    assert [v.number for v in versions(spark, f"{workdir}/raw")] == [1, 2]


def test_a_refused_version_is_not_published(spark, workdir):
    table = spark.createDataFrame([(1, "A")], SCHEMA)
    write_partitioned(table, workdir, replace_all=True, check=True)
    before = current_folder(spark, workdir)

    def check(folder):
        check_same_rows(table, spark.read.parquet(folder))

    with pytest.raises(VersionCheckError):
        publish_version(spark, workdir, table.union(table).write.parquet, check)
    assert current_folder(spark, workdir) == before


def test_the_slower_of_two_writers_fails(spark, workdir):
    table = spark.createDataFrame([(1, "A")], SCHEMA)

    def write_while_another_publishes(folder):
        table.write.parquet(folder)
        publish_version(spark, workdir, table.union(table).write.parquet)

    with pytest.raises(VersionConflict):
        publish_version(spark, workdir, write_while_another_publishes)
    assert spark.read.parquet(current_folder(spark, workdir)).count() == 2


def test_fingerprints_tell_rows_apart(spark):
    def of(*values):
        return fingerprint(spark.createDataFrame(list(values), "a string, b string"), ["a", "b"])
    assert of(("x", None), ("y", "z")) == of(("y", "z"), ("x", None))
    assert len({of(("x", None)), of((None, "x")), of(("x", "x")), of(("x", None), ("x", None)), of()}) == 5


def test_folding_a_log_again_or_in_another_order_changes_nothing(spark, workdir):
    start = dt.datetime(2025, 6, 1)
    base = spark.createDataFrame(
        [("a", "old", "1 Main", "Chile", start), ("a", "old", None, "Chile", start), ("b", "b", None, "Peru", start),
         (None, "no id", None, "Peru", start)],
        "id string, name string, address_1 string, country string, updated_at timestamp")
    for column in ("brewery_type", "city", "state_province", "postal_code", "phone", "website_url"):
        base = base.withColumn(column, F.lit(None).cast("string"))
    base = base.withColumns({c: F.lit(None).cast("double") for c in ("longitude", "latitude")})
    # Made-up events: a late one, a repeated one, a delete and one without a country.
    hours = [(1, "a", "upsert", 5, " Peru "), (2, "a", "upsert", 3, "Chile"), (1, "a", "upsert", 5, " Peru "),
             (3, "b", "delete", 1, None), (4, "c", "upsert", 1, "Chile"), (5, "c", "upsert", 2, None)]
    log = spark.createDataFrame([(n, i, op, start + dt.timedelta(hours=h), "new", "micro", None, None, c, None)
                                 for n, i, op, h, c in hours],
                                "change_id long, id string, op string, event_time timestamp, name string, "
                                "brewery_type string, city string, state_province string, country string, website_url string")
    first = fold_changes(base, log, workdir)
    found = sorted(((r.id, r.name, r.address_1, r.country, r.updated_at) for r in first.collect()), key=repr)
    assert found == sorted([("a", "new", None, "Peru", start + dt.timedelta(hours=5)), (None, "no id", None, "Peru", start)], key=repr)
    again = fold_changes(first, log.orderBy(F.desc("change_id")), workdir)
    assert sorted(again.collect(), key=repr) == sorted(first.collect(), key=repr)
    assert len(versions(spark, workdir)) == 2
