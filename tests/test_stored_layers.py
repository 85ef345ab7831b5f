"""Layers run alone over stored snapshots, and the accounts between them."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakestrata.functions.json_text import change_member, classify_line, decode_body, member_spans
from lakestrata.plans import stored
from tests.oracle import assert_matches_sql


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_snapshots_keep_whole_records(spark, request, folder):
    source = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{source}/raw_lines.parquet").collect():
        kind, obj = classify_line(r.line)
        if kind == "object" and isinstance(obj.get("country"), str):
            key = obj.get("id") if isinstance(obj.get("id"), str) else None
            groups[r.snapshot_date, key].append(r.line.strip())
    found = stored.refine_stored_snapshots(spark, source)
    assert found.columns == stored.RECORD_COLUMNS
    rows = found.collect()
    assert len(rows) == len(groups)
    for r in rows:
        want = json.loads(min(groups[r.snapshot_date, r.id], key=str.encode))
        want["country"] = want["country"].strip(" ")
        assert r.country == want["country"] and without_nulls(json.loads(r.record)) == without_nulls(want)


def test_only_the_named_member_changes():
    text = '{ "a" : {"country": " x "}, "n":1e999, "long":' + "7" * 6000 + ', "country" :" \\u00c9ire ", "l":[ 1.0 ] }'
    changed = change_member(text, "country", lambda v: v.strip(" "))
    assert changed == text.replace('" \\u00c9ire "', '"\\u00c9ire"')
    assert change_member('{"country":null}', "country", str.strip) == '{"country":null}'
    assert list(member_spans("[]")) == [] and [k for k, _, _ in member_spans('{"a":1,"b":[2]}')] == ["a", "b"]


def test_numbers_beyond_the_range_of_python_keep_their_text():
    long = "9" * 5000
    body = f'[ {{"id":"a","n":1e999}},\n {{"id":"b",\n"n":{long}}} ]'
    assert decode_body(body)["records"] == ['{"id":"a","n":1e999}', f'{{"id":"b", "n":{long}}}']
    assert decode_body(body)["ids"] == ["a", "b"] and decode_body(body)["last_key"]
    assert classify_line(f'{{"n":{long}}}')[0] == "object"
    assert decode_body("[" * 100_000 + "]" * 100_000)["kind"] in ("malformed", "array")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_accounts_and_stored_counts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(stored.reconcile_layers(spark, source), stored.LAYER_ACCOUNTS_SQL, source)
    assert_matches_sql(stored.summarize_stored_clean_table(spark, source), stored.STORED_TABLE_COUNTS_SQL, source)


def test_a_lost_record_stops_the_next_layer(spark, workdir):
    lines = spark.createDataFrame([(json.dumps({"id": i, "country": "A"}),) for i in "abc"], "line string").select(
        F.lit("2025-05-01").cast("date").alias("snapshot_date"), "line")

    def forgetful(decoded):
        return stored.clean_snapshots(decoded).where("id <> 'b'")

    with pytest.raises(stored.AccountError, match="clean layer"):
        stored.refresh_with_accounts(lines, workdir, refine=forgetful)
    assert os.path.exists(f"{workdir}/silver") and not os.path.exists(f"{workdir}/gold")
    assert [r.published for r in stored.refresh_with_accounts(lines, workdir).collect()] == [3]
