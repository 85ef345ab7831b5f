"""Page-scan jobs over hand-built runs: where each scan stops and why,
which records it keeps, and the audits over its pages."""

import datetime as dt
import json
import math
import os

import pytest

from lakestrata.plans import fetches as FE
from lakestrata.plans import layers
from tests.oracle import assert_matches_sql

PER_PAGE = 3
T0 = dt.datetime(2025, 5, 1, 8, 0, 0)


def rec(run, i, country="Chile", brewery_type="micro"):
    # Made-up records with a null-valued key, as the endpoint sends them.
    return {"id": f"r{run}-{i}", "name": f"Brewery {i}", "brewery_type": brewery_type,
            "address_2": None, "country": country}


def full(run, start, n=PER_PAGE):
    return json.dumps([rec(run, start + k) for k in range(n)])


# run -> (run_date, try_number, max_pages, [(page, status, body), ...])
RUNS = {
    1: (dt.date(2025, 5, 1), 1, None, [(1, "200", full(1, 0)), (2, "200", full(1, 3)),
                                        (3, "200", full(1, 6, 2)), (4, "200", "[]")]),
    2: (dt.date(2025, 5, 2), 1, 2, [(1, "200", full(2, 0)), (2, "200", full(2, 3)),
                                     (3, "200", full(2, 6, 2)), (4, "200", "[]")]),
    3: (dt.date(2025, 5, 3), 1, 0, [(1, "200", full(3, 0)), (2, "200", full(3, 3)),
                                     (3, "200", "[]")]),
    4: (dt.date(2025, 5, 4), 1, None, [(1, "200", full(4, 0)), (2, "200", full(4, 3, 1)),
                                        (3, "200", full(4, 4)), (4, "200", "[]")]),
    5: (dt.date(2025, 5, 5), 2, None, [(1, "200", full(5, 0)), (2, "200", "[]"),
                                        (3, "200", full(5, 3))]),
    6: (dt.date(2025, 5, 4), 3, None, [(1, "200", full(6, 0)), (2, "200", "[]"),
                                        (3, "500", "<html>oops</html>")]),
    7: (dt.date(2025, 5, 5), 1, None, [(1, "200", full(7, 0)), (2, "500", "<html>down</html>"),
                                        (3, "200", full(7, 3))]),
    8: (dt.date(2025, 5, 8), 1, None, [(1, "200", full(8, 0)), (2, "200", '{"id": "x"}')]),
    9: (dt.date(2025, 5, 9), 1, None, []),
    10: (dt.date(2025, 5, 10), 1, None, [(1, "200", full(10, 0)), (3, "200", full(10, 3))]),
    11: (dt.date(2025, 5, 11), 1, None, [(1, "200", full(11, 0)), (2, "200", '[{"id": "r1')]),
    12: (dt.date(2025, 5, 12), 1, None, [(1, "200", full(12, 0)), (1, "200", full(12, 0)),
                                          (2, "timeout", None)]),
    13: (dt.date(2025, 5, 13), 1, None, [(1, "200", full(13, 0)), (2, "200", full(13, 2)),
                                          (3, "200", "[]")]),
}

EXPECTED_REPORT = {
    1: (3, 8, 4, "empty", "complete"), 2: (2, 6, None, "cap", "complete"),
    3: (2, 6, 3, "empty", "complete"), 4: (3, 7, 4, "empty", "complete"),
    5: (1, 3, 2, "empty", "complete"), 6: (1, 3, 2, "empty", "complete"),
    7: (1, 3, 2, "status", "failed"), 8: (1, 3, 2, "not_array", "failed"),
    9: (0, 0, 1, "missing", "failed"), 10: (1, 3, 2, "missing", "failed"),
    11: (1, 3, 2, "malformed", "failed"), 12: (1, 3, 2, "status", "failed"),
    13: (2, 6, 3, "empty", "complete"),
}


@pytest.fixture(scope="module")
def scans_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("scans"))
    runs, pages = [], []
    for fid, (day, attempt, cap, resp) in RUNS.items():
        runs.append((fid, day, attempt, T0 + dt.timedelta(days=fid), PER_PAGE, cap))
        for k, (page, status, body) in enumerate(resp):
            pages.append((fid, page, PER_PAGE, status, body, T0 + dt.timedelta(days=fid, seconds=page),
                          100 * page + fid))
    spark.createDataFrame(runs, "fetch_id long, run_date date, try_number int, started_at timestamp, "
                                "per_page int, max_pages int").write.parquet(f"{root}/fetch_runs.parquet")
    spark.createDataFrame(pages, "fetch_id long, page long, per_page int, status string, body string, "
                                 "fetched_at timestamp, elapsed_ms int").write.parquet(f"{root}/api_pages.parquet")
    return root


def test_fetch_run_report(spark, scans_dir):
    got = {r.fetch_id: (r.pages_read, r.records, r.stop_page, r.stop_reason, r.outcome)
           for r in FE.fetch_run_report(spark, scans_dir).collect()}
    assert got == EXPECTED_REPORT


def _elements(df):
    return sorted((r.fetch_id, r.page, r.position, r.id, r.brewery_type, r.country) for r in df.collect())


def brute_elements(run_ids):
    out = []
    for fid in run_ids:
        pages_read = EXPECTED_REPORT[fid][0]
        seen = {}
        for page, status, body in RUNS[fid][3]:
            seen[page] = body
        for page in range(1, pages_read + 1):
            for pos, e in enumerate(json.loads(seen[page]), start=1):
                out.append((fid, page, pos, e["id"], e["brewery_type"], e["country"]))
    return sorted(out)


def test_ingest_keeps_completed_runs_only(spark, scans_dir, workdir):
    df = FE.ingest_raw_snapshot(spark, scans_dir, bronze_path=f"{workdir}/bronze")
    completed = [f for f, v in EXPECTED_REPORT.items() if v[4] == "complete"]
    assert _elements(df) == brute_elements(completed)
    record = json.loads(df.where("fetch_id = 1 AND page = 1 AND position = 1").first().record)
    assert record == rec(1, 0)
    lines = spark.read.text(f"{workdir}/bronze/fetch_id=1").collect()
    assert len(lines) == 8 and all('"address_2":null' in r.value for r in lines)
    assert spark.read.text(f"{workdir}/bronze").where("fetch_id = 7").count() == 0


def test_ingest_rerun_keeps_other_snapshots(spark, scans_dir, workdir):
    FE.ingest_raw_snapshot(spark, scans_dir, bronze_path=f"{workdir}/bronze").count()
    marker = f"{workdir}/bronze/fetch_id=99"
    spark.createDataFrame([("old",)], "value string").write.text(marker)
    FE.ingest_raw_snapshot(spark, scans_dir, bronze_path=f"{workdir}/bronze").count()
    assert spark.read.text(marker).first().value == "old"


def test_lenient_scan_equals_ingest_on_completed_runs(spark, scans_dir, workdir):
    lenient = FE.scan_stop_at_error(spark, scans_dir)
    assert _elements(lenient) == brute_elements(EXPECTED_REPORT)
    completed = [f for f, v in EXPECTED_REPORT.items() if v[4] == "complete"]
    strict = FE.ingest_raw_snapshot(spark, scans_dir, bronze_path=f"{workdir}/b")
    assert _elements(lenient.where(lenient.fetch_id.isin(completed))) == _elements(strict)


def test_explode_every_array_page(spark, scans_dir):
    got = _elements(FE.explode_page_records(spark, scans_dir))
    want = []
    for fid, (_, _, _, resp) in RUNS.items():
        for page, status, body in dict(((p, (p, s, b)) for p, s, b in resp)).values():
            try:
                value = json.loads(body) if body else None
            except ValueError:
                continue
            if status == "200" and isinstance(value, list):
                want += [(fid, page, k, e["id"], e["brewery_type"], e["country"])
                         for k, e in enumerate(value, start=1)]
    assert got == sorted(want)


def test_latest_good_fetch_per_day(spark, scans_dir, workdir):
    got = FE.latest_good_fetch_per_day(spark, scans_dir, bronze_path=f"{workdir}/days").collect()
    picked = {(r.run_date, r.fetch_id) for r in got}
    assert (dt.date(2025, 5, 4), 6) in picked and (dt.date(2025, 5, 4), 4) not in picked
    assert (dt.date(2025, 5, 5), 5) in picked
    assert {f for _, f in picked} == {1, 2, 3, 5, 6, 13}


def test_short_pages(spark, scans_dir):
    got = sorted((r.fetch_id, r.page, r.per_page, r.records)
                 for r in FE.short_page_audit(spark, scans_dir).collect())
    assert got == [(4, 2, PER_PAGE, 1)]


def test_boundary_repeats(spark, scans_dir):
    got = {r.fetch_id: (r.repeats, r.records, r.distinct_ids)
           for r in FE.page_boundary_repeats(spark, scans_dir).collect()}
    assert got[13] == (1, 6, 5)
    assert got[1] == (0, 8, 8)
    assert got[9] == (0, 0, 0)
    assert set(got) == set(RUNS)


def test_latency_quantiles(spark, scans_dir):
    got = {r.fetch_id: r for r in FE.page_latency_quantiles(spark, scans_dir).collect()}
    for fid, (_, _, _, resp) in RUNS.items():
        distinct = {(p, s, b) for p, s, b in resp}
        if not distinct:
            assert fid not in got
            continue
        times = sorted(100 * p + fid for p, _, _ in distinct)
        row = got[fid]
        assert row.responses == len(distinct)
        assert row.failures == sum(1 for _, s, _ in distinct if s != "200")
        assert row.max_ms == times[-1]
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            rank = math.ceil(q * len(times))
            tolerance = max(1, math.ceil(0.01 * len(times)))
            ranks = [i + 1 for i, t in enumerate(times) if t == value]
            assert ranks and min(abs(r - rank) for r in ranks) <= tolerance


def test_refresh_all_counts_newest_completed_run(spark, scans_dir, workdir):
    counts = layers.refresh_all(spark, scans_dir, root=f"{workdir}/layers")
    got = {(r.country, r.brewery_type): r.brewery_count for r in counts.collect()}
    # Run 13 started last among completed runs; its 6 records hold 5 ids.
    assert got == {("Chile", "micro"): 5}
    again = layers.refresh_all(spark, scans_dir, root=f"{workdir}/layers")
    assert sorted(again.collect()) == sorted(counts.collect())
    assert spark.read.text(f"{workdir}/layers/bronze").count() == 6


@pytest.mark.parametrize("job,sql", [(FE.fetch_run_report, FE.RUN_REPORT_SQL),
                                     (FE.short_page_audit, FE.SHORT_PAGES_SQL),
                                     (FE.latest_good_fetch_per_day, FE.LATEST_GOOD_RECORDS_SQL),
                                     (FE.page_boundary_repeats, FE.BOUNDARY_REPEATS_SQL),
                                     (FE.scan_stop_at_error, FE.LENIENT_RECORDS_SQL),
                                     (FE.page_latency_quantiles, FE.LATENCY_RANKS_SQL),
                                     (FE.explode_page_records, FE.ALL_ARRAY_RECORDS_SQL),
                                     (layers.refresh_all, layers.REFRESH_COUNTS_SQL)])
def test_scan_jobs_match_sql(spark, scans_dir, job, sql):
    assert_matches_sql(job(spark, scans_dir), sql, scans_dir)


def test_failing_clean_layer_stops_the_refresh(spark, scans_dir, workdir):
    root = f"{workdir}/layers"
    os.makedirs(root)
    open(f"{root}/silver", "w").close()
    with pytest.raises(Exception):
        layers.refresh_all(spark, scans_dir, root=root)
    assert not os.path.exists(f"{root}/gold")
