"""Raw JSON line jobs, checked against a brute-force reading of the lines
and against hand-written edge lines."""

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakestrata.plans import raw_lines as RL

DAY = dt.date(2025, 5, 1)

# Made-up raw lines covering every kind of line the decoder tells apart.
EDGE_LINES = [
    '{"id": "a", "name": "A", "country": "Chile", "longitude": "-12.5", "latitude": 3}',
    '  {"id": "b", "country": " Peru ", "longitude": "1e3", "latitude": "abc"}\r',
    "",
    "   \t",
    "[]",
    "null",
    "42",
    '"text"',
    '{"id": "c", "country": "Chile"',
    '{"id": "d"} trailing',
    '{"id": 7, "name": null, "country": ["x"], "phone": "\\u00e9t\\u00e9", "longitude": "NaN"}',
    '{"id": "e", "country": "Chile", "brewery_type": true, "latitude": 1.0}',
    '{"id": "a", "name": "A", "country": "Chile", "longitude": "-12.5", "latitude": 3}',
    '{"id": "n", "longitude": NaN}',
]


def lines_table(spark, table_dir, lines, day=DAY):
    df = spark.createDataFrame([(i + 1, day, line) for i, line in enumerate(lines)],
                               "line_id long, snapshot_date date, line string")
    return table_dir(raw_lines=df)


def brute_kind(line):
    if not line.strip():
        return "blank", None
    try:
        value = json.loads(line.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    return ("object", value) if isinstance(value, dict) else ("not_object", None)


def brute_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
        return float(v)
    return None


def brute_parse(rows):
    out = []
    for line_id, day, line in rows:
        kind, obj = brute_kind(line)
        if kind == "blank":
            continue
        obj = obj or {}
        text = {f: obj.get(f) if isinstance(obj.get(f), str) else None for f in RL.RECORD_TEXT_FIELDS}
        nums = {f: brute_number(obj.get(f)) for f in RL.RECORD_NUMBER_FIELDS}
        out.append((line_id, day, *(text[c] if c in text else nums[c] for c in RL.PARSED_COLUMNS[2:]),
                    kind != "object"))
    return sorted(out, key=repr)


def test_edge_lines_parse(spark, table_dir):
    got = RL.parse_raw_lines(spark, lines_table(spark, table_dir, EDGE_LINES)).collect()
    by_id = {r.line_id: r for r in got}
    assert 3 not in by_id and 4 not in by_id
    assert by_id[1].longitude == -12.5 and by_id[1].latitude == 3.0 and not by_id[1].is_corrupt
    assert by_id[2].country == " Peru " and by_id[2].longitude == 1000.0 and by_id[2].latitude is None
    assert all(by_id[i].is_corrupt for i in (5, 6, 7, 8, 9, 10, 14))
    assert by_id[11].id is None and by_id[11].phone == "\u00e9t\u00e9" and by_id[11].longitude is None
    assert by_id[12].brewery_type is None and by_id[12].latitude == 1.0
    assert by_id[1][2:] == by_id[13][2:]


def test_edge_lines_quarantine(spark, table_dir):
    got = RL.quarantine_malformed_lines(spark, lines_table(spark, table_dir, EDGE_LINES)).collect()
    reasons = {r.line_id: r.reason for r in got}
    assert reasons == {5: "not_object", 6: "not_object", 7: "not_object", 8: "not_object",
                       9: "not_json", 10: "not_json", 14: "not_json"}
    assert {r.line_id: r.line for r in got}[10] == EDGE_LINES[9]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_matches_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = pq.read_table(f"{source}/raw_lines.parquet").to_pylist()
    want = brute_parse([(r["line_id"], r["snapshot_date"], r["line"]) for r in rows])
    got = sorted((tuple(r) for r in RL.parse_raw_lines(spark, source).collect()), key=repr)
    assert got == want


def test_type_drift_counts(spark, table_dir):
    got = {(r.field, r.kind): r.lines
           for r in RL.type_drift_report(spark, lines_table(spark, table_dir, EDGE_LINES)).collect()}
    assert got[("id", "string")] == 4
    assert got[("id", "integer")] == 1
    assert got[("latitude", "integer")] == 2
    assert got[("latitude", "fraction")] == 1
    assert got[("brewery_type", "boolean")] == 1
    assert got[("country", "array")] == 1
    assert got[("name", "null")] == 1
    assert ("longitude", "null") not in got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_type_drift_matches_brute_force(spark, request, folder):
    source = request.getfixturevalue(folder)
    want = Counter()
    for r in pq.read_table(f"{source}/raw_lines.parquet").to_pylist():
        kind, obj = brute_kind(r["line"])
        if kind != "object":
            continue
        for k, v in obj.items():
            name = ("null" if v is None else "boolean" if isinstance(v, bool)
                    else "integer" if isinstance(v, int) else "fraction" if isinstance(v, float)
                    else "string" if isinstance(v, str) else "object" if isinstance(v, dict)
                    else "array")
            want[(r["snapshot_date"], k, name)] += 1
    got = {(r.snapshot_date, r.field, r.kind): r.lines
           for r in RL.type_drift_report(spark, source).collect()}
    assert got == dict(want)


def test_infer_schema_of_fixture_lines(spark, table_dir):
    lines = [
        '{"id":"a","whole":1,"widen":1,"mixed":1,"nothing":null,"flag":true,"tags":["x"],'
        '"geo":{"lat":1.5},"day":"2025-04-28","big":123456789012345678901234}',
        '{"id":"b","widen":2.5,"mixed":"x"}',
        '{"id":"c",',
    ]
    got = {r.field: r.spark_type
           for r in RL.infer_raw_schema(spark, lines_table(spark, table_dir, lines)).collect()}
    assert got == {"_corrupt_record": "string", "big": "decimal(24,0)", "day": "string",
                   "flag": "boolean", "geo": "struct<lat:double>", "id": "string",
                   "mixed": "string", "nothing": "string", "tags": "array<string>",
                   "whole": "bigint", "widen": "double"}


def test_infer_schema_keeps_key_case(spark, table_dir):
    lines = ['{"Country": "x", "country": "y"}', '{"country": 1}']
    got = {r.field: r.spark_type
           for r in RL.infer_raw_schema(spark, lines_table(spark, table_dir, lines)).collect()}
    assert got == {"Country": "string", "country": "string"}


def test_refine_newest_snapshot(spark, table_dir):
    older = [(1, dt.date(2025, 4, 1), '{"id": "z", "country": "Old"}')]
    newer = ['{"id": "a", "country": " Chile "}', '{"id": "a", "country": "Peru"}',
             '{"id": "b"}', '{"id": null, "country": "/"}', '{"id": null, "country": "%"}',
             '{"id": "c", "country": ""}', "not json"]
    rows = older + [(10 + i, DAY, line) for i, line in enumerate(newer)]
    df = spark.createDataFrame(rows, "line_id long, snapshot_date date, line string")
    out = RL.refine_raw_snapshot(spark, table_dir(raw_lines=df)).collect()
    assert sorted((r.line_id, r.id, r.country) for r in out) == sorted(
        [(10, "a", "Chile"), (13, None, "/"), (15, "c", "")], key=repr)


def test_infer_schema_without_object_lines(spark, table_dir):
    got = RL.infer_raw_schema(spark, lines_table(spark, table_dir, ["", "[]", "oops"])).collect()
    assert [(r.field, r.spark_type) for r in got] == [("_corrupt_record", "string")]


def test_infer_schema_of_blank_lines_only(spark, table_dir):
    assert RL.infer_raw_schema(spark, lines_table(spark, table_dir, [" ", ""])).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inferred_fields_match_keys_of_real_lines(spark, request, folder):
    source = request.getfixturevalue(folder)
    keys, malformed, kinds = set(), False, {}
    for r in pq.read_table(f"{source}/raw_lines.parquet").to_pylist():
        kind, obj = brute_kind(r["line"])
        if kind == "object":
            keys |= set(obj)
            for k, v in obj.items():
                if v is not None:
                    kinds.setdefault(k, set()).add(type(v).__name__)
        elif kind != "blank":
            malformed = True
    got = {r.field: r.spark_type for r in RL.infer_raw_schema(spark, source).collect()}
    assert set(got) == keys | ({"_corrupt_record"} if malformed else set())
    for k, types in kinds.items():
        if types == {"str"}:
            assert got[k] == "string"
        if types == {"list"}:
            assert got[k].startswith("array<")
        if types == {"dict"}:
            assert got[k].startswith("struct<")
        if types == {"int"}:
            assert got[k] == "bigint" or got[k].startswith("decimal(")
