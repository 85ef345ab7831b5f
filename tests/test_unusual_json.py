"""One unusual line must not stop the lines beside it."""

import json

from lakestrata.functions.json_text import canonical_json, classify_line
from lakestrata.plans import fetches, raw_lines


def test_surrogates_and_deep_nesting_pass_beside_good_lines(spark, table_dir):
    # Made-up lines with deliberately broken text.
    lines = ['{"id":"a","name":"x\\ud83d","country":"A"}', "[" * 100_000, '{"id":"b","name":"good","country":"B"}']
    source = table_dir(raw_lines=spark.createDataFrame(
        [(i, line) for i, line in enumerate(lines)], "line_id long, line string")
        .selectExpr("line_id", "date'2025-05-01' AS snapshot_date", "line"))
    names = {r["name"] for r in raw_lines.parse_raw_lines(spark, source).collect()}
    assert {"x�", "good"} <= names


def test_canonical_text_parses_back():
    value = {"a": "\ud83d", "b": "é"}
    assert json.loads(canonical_json(value)) == value and canonical_json(value).encode()
    assert classify_line("[" * 100_000)[1] is None


def test_latency_does_not_read_bodies(spark, sf001):
    plan = fetches.page_latency_quantiles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan
