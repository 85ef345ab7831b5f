"""Summaries kept under their run dates."""

import datetime as dt

import pytest

from lakestrata.plans import history
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(history.summary_history(spark, source), history.COUNT_CHANGES_SQL, source)
    assert_matches_sql(history.restate_late_summaries(spark, source), history.RESTATED_COUNTS_SQL, source)


def day(n):
    return dt.date(2025, 5, n)


def test_pairs_that_vanish_or_return_are_reported(spark):
    counts = spark.createDataFrame([(day(1), "A", None, 2), (day(3), "B", "micro", 1), (day(4), "A", None, 5)], history.SUMMARY)
    assert sorted(map(tuple, history.count_changes(counts).collect()), key=str) == sorted([
        (day(1), "A", None, 2, None, None), (day(3), "A", None, 0, 2, -2), (day(3), "B", "micro", 1, 0, 1),
        (day(4), "A", None, 5, 0, 5), (day(4), "B", "micro", 0, 1, -1)], key=str)


def test_publishing_a_date_again_replaces_that_date_only(spark, workdir):
    first = spark.createDataFrame([(day(1), "A", "micro", 2), (day(1), "B", "micro", 1), (day(2), "A", "micro", 3)], history.SUMMARY)
    history.publish_summaries(first, workdir)
    history.publish_summaries(spark.createDataFrame([(day(1), "A", "micro", 9)], history.SUMMARY), workdir)
    assert sorted(map(tuple, history.published_summaries(spark, workdir).collect())) == [
        (day(1), "A", "micro", 9), (day(2), "A", "micro", 3)]


def test_only_dates_with_changed_counts_are_restated(spark, table_dir, workdir):
    # Made-up records: the second day's late one repeats an id with the same values.
    rows = [(1, 1, 1, "a", "A", "micro"), (2, 1, 5, "b", "A", "micro"), (3, 2, 2, "a", "A", "micro"), (4, 2, 6, "a", "A", "micro")]
    source = table_dir(brewery_records=spark.createDataFrame(
        [(seq, day(d), dt.datetime(2025, 5, loaded, 12), i, c, t) for seq, d, loaded, i, c, t in rows],
        "record_seq long, snapshot_date date, ingested_at timestamp, id string, country string, brewery_type string"))
    gold = f"{workdir}/gold"
    changes = history.restate_late_summaries(spark, source, gold)
    assert list(map(tuple, changes.collect())) == [(day(1), "A", "micro", 1, 2, 1)]
    assert sorted(map(tuple, history.published_summaries(spark, gold).collect())) == [
        (day(1), "A", "micro", 2), (day(2), "A", "micro", 1)]
