"""Sinks and reruns: partition replacement, key values that must read back
unchanged, schema merging, empty writes, stable file names and staging."""

import glob
import os

from pyspark.sql import functions as F

from lakestrata.sinks.files import export_named, write_jsonl, write_partitioned, write_single
from lakestrata.sinks.versions import current_folder
from lakestrata.sources.files import read_partitioned

SCHEMA = "i int, country string"


def rows(df):
    return sorted((r.i, r.country) for r in df.collect())


def test_dynamic_overwrite_keeps_other_keys(spark, workdir):
    write_partitioned(spark.createDataFrame([(1, "A"), (2, "B")], SCHEMA), workdir)
    write_partitioned(spark.createDataFrame([(3, "A")], SCHEMA), workdir)
    assert rows(read_partitioned(spark, workdir)) == [(2, "B"), (3, "A")]
    write_partitioned(spark.createDataFrame([(3, "A")], SCHEMA), workdir, replace_all=True)
    assert rows(read_partitioned(spark, workdir)) == [(3, "A")]


def test_key_values_read_back_unchanged(spark, workdir):
    keys = ["", "a/b", "x=y", "50%", "a*b", "_hid", "Österreich", "South Korea", "001", "1",
            " padded ", "\tTab"]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(keys)], SCHEMA)
    report = write_partitioned(df, workdir)
    assert report.rows == len(keys)
    back = read_partitioned(spark, workdir, schema=df.schema)
    assert rows(back) == sorted(enumerate(keys))
    for key in keys:
        one = read_partitioned(spark, workdir, value=key, schema=df.schema).collect()
        assert [r.country for r in one] == [key]


def test_single_country_read_prunes_partitions(spark, workdir):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], SCHEMA)
    write_partitioned(df, workdir)
    one = read_partitioned(spark, workdir, value="A", schema=df.schema)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "country_part" in plan
    assert rows(one) == [(1, "A"), (3, "A")]


def test_merge_schema_keeps_added_column(spark, workdir):
    write_partitioned(spark.createDataFrame([(1, "A")], SCHEMA), workdir)
    write_partitioned(spark.createDataFrame([(2, "B", "x")], SCHEMA + ", extra string"), workdir)
    back = read_partitioned(spark, workdir, merge_schema=True)
    assert "extra" in back.columns
    assert sorted((r.i, r.extra) for r in back.collect()) == [(1, None), (2, "x")]


def test_empty_jsonl_write_keeps_previous_snapshot(spark, workdir):
    target = f"{workdir}/bronze"
    df = spark.createDataFrame([(1, "A", None)], SCHEMA + ", note string")
    assert write_jsonl(df, target).rows == 1
    assert write_jsonl(df.limit(0), target).rows == 0
    lines = spark.read.text(current_folder(spark, target)).collect()
    assert [r.value for r in lines] == ['{"i":1,"country":"A","note":null}']


def test_named_single_file_replaced_on_rerun(spark, workdir):
    write_single(spark.createDataFrame([(1, "A")], SCHEMA), workdir, file_name="summary.parquet")
    write_single(spark.createDataFrame([(2, "B"), (3, "C")], SCHEMA), workdir,
                 file_name="summary.parquet")
    files = [f for f in os.listdir(workdir) if not f.startswith(".")]
    assert files == ["summary.parquet"]
    assert rows(spark.read.parquet(f"{workdir}/summary.parquet")) == [(2, "B"), (3, "C")]


def test_named_export_one_file_per_key(spark, workdir):
    other_staging = f"{workdir}/_staging-other-run"
    os.makedirs(other_staging)
    open(f"{other_staging}/leftover.parquet", "w").close()
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, "a/b")], SCHEMA)
    export_named(df.repartition(4), workdir, file_name="breweries.parquet")
    export_named(df.where(F.col("i") > 1), workdir, file_name="breweries.parquet")
    for key_dir in glob.glob(f"{workdir}/country_part=*"):
        assert os.listdir(key_dir) == ["breweries.parquet"] or \
            sorted(os.listdir(key_dir)) == [".breweries.parquet.crc", "breweries.parquet"]
    back = read_partitioned(spark, workdir, schema=df.schema)
    assert rows(back) == [(2, "B"), (3, "A"), (4, "a/b")]
    assert os.path.exists(f"{other_staging}/leftover.parquet")


def test_jsonl_round_trip_keeps_all_null_column(spark, workdir):
    from lakestrata.sources.files import read_jsonl
    df = spark.createDataFrame([(1, "A", None), (2, None, None)], SCHEMA + ", nothing string")
    write_jsonl(df, f"{workdir}/raw")
    back = read_jsonl(spark, f"{workdir}/raw")
    assert sorted(back.columns) == ["country", "i", "nothing"]
    assert sorted((r.i, r.country, r.nothing) for r in back.collect())[0] == (1, "A", None)


def test_empty_partition_overwrite_changes_nothing(spark, workdir):
    df = spark.createDataFrame([(1, "A"), (2, "B")], SCHEMA)
    write_partitioned(df, workdir)
    assert write_partitioned(df.limit(0), workdir).rows == 0
    assert rows(read_partitioned(spark, workdir, schema=df.schema)) == [(1, "A"), (2, "B")]
