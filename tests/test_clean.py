"""Cleaning rules on hand-written edge rows: required field before
survivor choice, global deduplication with null ids as one group, U+0020
trimming only, and exact-text grouping."""

from pyspark.sql import functions as F

from lakestrata.operators.clean import clean, deduplicate
from lakestrata.operators.summarize import count_by

EDGE_ROWS = [
    (1, "a", "micro", "Ireland"), (2, "a", "micro", "Ireland"), (3, "b", "micro", "  Ireland "),
    (4, "c", "brewpub", None), (5, "c", "brewpub", "Poland"), (6, "d", "large", None),
    (7, "e", None, "Poland"), (8, None, "nano", "Poland"), (9, None, "nano", "Poland"),
    (10, "f", "micro", "ireland"), (11, "g", "micro", "\tIreland"), (12, "h", "micro", "   "),
    (13, "i", "micro", "South Korea"), (14, "i", "closed", "Poland"), (15, "j", " micro", "Ireland"),
    (16, " a", "micro", "Ireland"),
]
SCHEMA = "seq long, id string, brewery_type string, country string"


def edge_rows(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_ordered_clean_keeps_earliest_rows(spark):
    out = clean(edge_rows(spark), order_by=[F.col("seq")])
    assert sorted(r.seq for r in out.collect()) == [1, 3, 5, 7, 8, 10, 11, 12, 13, 15, 16]


def test_summary_of_edge_rows(spark):
    counts = count_by(clean(edge_rows(spark), order_by=[F.col("seq")]),
                      ["country", "brewery_type"], "brewery_count")
    got = sorted(((r.country, r.brewery_type, r.brewery_count) for r in counts.collect()), key=repr)
    assert got == sorted([
        ("", "micro", 1), ("\tIreland", "micro", 1), ("Ireland", " micro", 1),
        ("Ireland", "micro", 3), ("Poland", "brewpub", 1), ("Poland", "nano", 1),
        ("Poland", None, 1), ("South Korea", "micro", 1), ("ireland", "micro", 1)],
        key=repr)


def test_unordered_clean_keeps_one_row_per_id(spark):
    out = clean(edge_rows(spark)).collect()
    assert len(out) == 11
    assert len({r.id for r in out}) == 11
    originals = {(s, i, t, c.strip(" ") if c else c) for s, i, t, c in EDGE_ROWS}
    for r in out:
        assert (r.seq, r.id, r.brewery_type, r.country) in originals
        assert r.country is not None


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    # Made-up country spellings with assorted white space.
    df = spark.createDataFrame([(1, "x", "t", "  Chile\t "), (2, "y", "t", "\nPeru  ")], SCHEMA)
    got = sorted(r.country for r in clean(df, order_by=[F.col("seq")]).collect())
    assert got == ["\nPeru", " Chile\t"]


def test_cleaning_is_idempotent(spark):
    once = clean(edge_rows(spark), order_by=[F.col("seq")])
    twice = clean(once, order_by=[F.col("seq")])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_ordered_deduplicate_ignores_partitioning(spark):
    df = edge_rows(spark)
    a = deduplicate(df.repartition(1), ["id"], [F.col("seq")]).collect()
    b = deduplicate(df.repartition(7, "seq"), ["id"], [F.col("seq")]).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_unordered_clean_through_partitioned_sink_keeps_each_id_once(spark, workdir):
    from lakestrata.sinks.files import write_partitioned
    from lakestrata.sources.files import read_partitioned
    cleaned = clean(edge_rows(spark))
    write_partitioned(cleaned, workdir)
    back = read_partitioned(spark, workdir, schema=cleaned.schema).collect()
    assert [r.id for r in back].count("i") == 1
    assert len(back) == 11


def test_hot_key_and_null_ids_keep_one_row_each(spark):
    n = 3000
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
         .when(F.col("id") % 5 == 1, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("id"),
        F.lit("micro").alias("brewery_type"),
        F.when(F.col("id") == 0, F.lit(None).cast("string")).otherwise(F.lit(" Chile")).alias("country"))
    out = {r.id: r.seq for r in clean(df.repartition(16), order_by=[F.col("seq")]).collect()}
    assert out["hot"] == 3 and out[None] == 1
    distinct_ids = {r.id for r in df.where(F.col("country").isNotNull()).collect()}
    assert set(out) == distinct_ids
    assert clean(df.repartition(16)).where(F.col("id") == "hot").count() == 1
