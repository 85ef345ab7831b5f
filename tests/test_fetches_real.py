"""Page-scan jobs on the real tables, checked against a plain Python scan
of the same responses."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lakestrata.plans import fetches as FE


def load(folder):
    runs = pq.read_table(f"{folder}/fetch_runs.parquet").to_pylist()
    rows = pq.read_table(f"{folder}/api_pages.parquet").to_pylist()
    distinct = {tuple(sorted(r.items())) for r in rows}
    pages = defaultdict(dict)
    for items in distinct:
        r = dict(items)
        pages[r["fetch_id"]][r["page"]] = r
    return runs, pages, [dict(i) for i in distinct]


def decode(body):
    if body is None:
        return "malformed", None
    try:
        value = json.loads(body.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return "malformed", None
    if not isinstance(value, list):
        return "not_array", None
    return ("array" if value else "empty"), value


def brute_scan(runs, pages):
    out = {}
    for run in runs:
        fid, cap = run["fetch_id"], run["max_pages"] if run["max_pages"] else None
        got, n = pages.get(fid, {}), 1
        while n in got and got[n]["status"] == "200" and decode(got[n]["body"])[0] == "array":
            n += 1
        if cap is not None and cap <= n - 1:
            last, stop, reason = cap, None, "cap"
        else:
            last, stop = n - 1, n
            if n not in got:
                reason = "missing"
            elif got[n]["status"] != "200":
                reason = "status"
            else:
                reason = decode(got[n]["body"])[0]
        elements = []
        for p in range(1, last + 1):
            for k, e in enumerate(decode(got[p]["body"])[1], start=1):
                f = e if isinstance(e, dict) else {}
                pick = [f.get(c) if isinstance(f.get(c), str) else None
                        for c in ("id", "brewery_type", "country")]
                elements.append((fid, p, k, *pick, e))
        out[fid] = dict(run=run, last=last, stop=stop, reason=reason,
                        outcome="complete" if reason in ("cap", "empty") else "failed",
                        elements=elements)
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def real(request, data_root):
    folder = f"{data_root}/{request.param}"
    runs, pages, rows = load(folder)
    return folder, brute_scan(runs, pages), rows


def test_run_report(spark, real):
    folder, scan, _ = real
    got = {r.fetch_id: (r.pages_read, r.records, r.stop_page, r.stop_reason, r.outcome)
           for r in FE.fetch_run_report(spark, folder).collect()}
    want = {f: (s["last"], len(s["elements"]), s["stop"], s["reason"], s["outcome"])
            for f, s in scan.items()}
    assert got == want


def _rows(df):
    return sorted((r.fetch_id, r.page, r.position, r.id, r.brewery_type, r.country, json.loads(r.record))
                  for r in df.collect())


def test_ingest_and_lenient_scan(spark, real, workdir):
    folder, scan, _ = real
    strict = FE.ingest_raw_snapshot(spark, folder, bronze_path=f"{workdir}/bronze")
    want = sorted(e for s in scan.values() if s["outcome"] == "complete" for e in s["elements"])
    assert _rows(strict) == want
    lenient = sorted(e for s in scan.values() for e in s["elements"])
    assert _rows(FE.scan_stop_at_error(spark, folder)) == lenient


def test_latest_good_fetch_per_day(spark, real, workdir):
    folder, scan, _ = real
    best = {}
    for s in scan.values():
        run = s["run"]
        if s["outcome"] == "complete":
            key = (run["try_number"], run["fetch_id"])
            if run["run_date"] not in best or key > best[run["run_date"]][0]:
                best[run["run_date"]] = (key, run["fetch_id"])
    want = sorted((day, *e[:6]) for day, (_, fid) in best.items() for e in scan[fid]["elements"])
    got = sorted((r.run_date, r.fetch_id, r.page, r.position, r.id, r.brewery_type, r.country)
                 for r in FE.latest_good_fetch_per_day(spark, folder, bronze_path=f"{workdir}/d").collect())
    assert got == want


def test_explode_every_good_page(spark, real):
    folder, _, rows = real
    want = []
    for r in rows:
        kind, value = decode(r["body"])
        if r["status"] == "200" and kind == "array":
            for k, e in enumerate(value, start=1):
                f = e if isinstance(e, dict) else {}
                want.append((r["fetch_id"], r["page"], k,
                             *[f.get(c) if isinstance(f.get(c), str) else None
                               for c in ("id", "brewery_type", "country")], e))
    assert _rows(FE.explode_page_records(spark, folder)) == sorted(want)


def test_short_pages_and_repeats(spark, real):
    folder, scan, _ = real
    short, repeats = [], {}
    for fid, s in scan.items():
        by_page = defaultdict(list)
        for e in s["elements"]:
            by_page[e[1]].append(e)
        per_page = {p: len(v) for p, v in by_page.items()}
        size = s["run"]["per_page"]
        for p in range(1, s["last"]):
            if per_page.get(p, 0) < size:
                short.append((fid, p))
        count = 0
        for p in range(1, s["last"]):
            a, b = by_page[p][-1][6], by_page[p + 1][0][6]
            if isinstance(a, dict) and a.get("id") is not None and a == b:
                count += 1
        ids = {e[3] for e in s["elements"] if e[3] is not None}
        repeats[fid] = (count, len(s["elements"]), len(ids))
    got_short = sorted((r.fetch_id, r.page) for r in FE.short_page_audit(spark, folder).collect())
    assert got_short == sorted(short)
    got = {r.fetch_id: (r.repeats, r.records, r.distinct_ids)
           for r in FE.page_boundary_repeats(spark, folder).collect()}
    assert got == repeats


def test_latency_ranks(spark, real):
    folder, _, rows = real
    per_run = defaultdict(list)
    for r in rows:
        per_run[r["fetch_id"]].append(r)
    got = {r.fetch_id: r for r in FE.page_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(per_run)
    for fid, rs in per_run.items():
        times = sorted(r["elapsed_ms"] for r in rs)
        row = got[fid]
        assert (row.responses, row.failures, row.max_ms) == (
            len(rs), sum(r["status"] != "200" for r in rs), times[-1])
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            rank = math.ceil(q * len(times))
            ranks = [i + 1 for i, t in enumerate(times) if t == value]
            assert ranks and min(abs(x - rank) for x in ranks) <= max(1, math.ceil(0.01 * len(times)))
