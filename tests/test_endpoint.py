"""Parallel page scan of an endpoint, served by an in-process fetch
function (no server): where it stops, caps, and how errors surface."""

import json
import sys

import pytest
from pyspark import cloudpickle

from lakestrata.sources.endpoint import PageScanError, read_paged
from lakestrata.sources.files import read_jsonl

# Executors receive the fetch functions below by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Pages:
    """A made-up endpoint: page n answers ``plan[n-1]``; pages past the plan
    are empty. An int is that many records, "error" a 500, "object" a JSON
    object body. Every requested page size is recorded in the body."""

    def __init__(self, plan):
        self.plan = plan

    def __call__(self, page, per_page):
        if page > len(self.plan):
            return "200", "[]"
        item = self.plan[page - 1]
        if item == "error":
            return "500", None
        if item == "object":
            return "200", json.dumps({"id": "x"})
        body = [{"id": f"p{page}-{k}", "per_page": per_page, "brewery_type": "micro", "country": None}
                for k in range(item)]
        return "200", json.dumps(body)


def scan(spark, plan, **kw):
    return read_paged(spark, Pages(plan), first_wave=2, **kw)


@pytest.mark.parametrize("plan,options,expected", [
    ([100, 100, 50, 0], {}, 250),
    ([100, 100, 50, 0], {"max_pages": 2}, 200),
    ([100, 100, 50, 0], {"max_pages": 0}, 250),
    ([100, 30, 100, 0], {}, 230),
    ([100, 0, 100], {}, 100),
    ([100, 0, "error"], {}, 100),
    ([100, "error", 100], {"on_error": "stop"}, 100),
    ([0], {}, 0),
])
def test_scan_record_counts(spark, plan, options, expected):
    assert scan(spark, plan, **options).count() == expected


def test_failed_page_raises_by_default(spark):
    with pytest.raises(PageScanError):
        scan(spark, [100, "error", 100])


def test_object_body_is_a_page_error(spark):
    with pytest.raises(PageScanError):
        scan(spark, [100, "object"])


def test_page_size_is_capped(spark):
    rows = scan(spark, [3, 0], per_page=500).collect()
    assert {json.loads(r.record)["per_page"] for r in rows} == {100}
    with pytest.raises(ValueError):
        scan(spark, [3], per_page=0)


def test_positions_and_null_keys(spark):
    rows = sorted(scan(spark, [2, 1, 0]).collect(), key=lambda r: (r.page, r.position))
    assert [(r.page, r.position, r.id) for r in rows] == [(1, 1, "p1-0"), (1, 2, "p1-1"), (2, 1, "p2-0")]
    assert all(json.loads(r.record)["country"] is None and r.country is None for r in rows)


def test_refresh_from_endpoint_and_empty_rerun(spark, workdir):
    from lakestrata.plans.layers import Layout, ingest_endpoint, refresh_from_endpoint
    layout = Layout.under(workdir)
    counts = refresh_from_endpoint(spark, Pages([3, 2, 0]), layout, first_wave=2)
    assert sum(r.brewery_count for r in counts.collect()) == 0
    raw = read_jsonl(spark, layout.bronze)
    assert raw.count() == 5 and "country" in raw.columns
    assert ingest_endpoint(spark, Pages([0]), layout.bronze, first_wave=2).rows == 0
    assert read_jsonl(spark, layout.bronze).count() == 5


def test_refresh_from_endpoint_counts(spark, workdir):
    from lakestrata.plans.layers import Layout, refresh_from_endpoint

    class WithCountries(Pages):
        def __call__(self, page, per_page):
            status, body = super().__call__(page, per_page)
            if body and body.startswith("["):
                rows = json.loads(body)
                for k, r in enumerate(rows):
                    r["country"] = " Chile " if k % 2 == 0 else None
                body = json.dumps(rows)
            return status, body

    counts = refresh_from_endpoint(spark, WithCountries([3, 3, 0]), Layout.under(workdir), first_wave=2)
    assert [(r.country, r.brewery_count) for r in counts.collect()] == [("Chile", 4)]


def test_http_fetcher_reports_unreachable_endpoint(spark):
    from lakestrata.sources.endpoint import http_fetcher
    # Nothing listens on this port; the request fails without any server.
    fetch = http_fetcher("http://127.0.0.1:9/breweries", timeout=2)
    assert fetch(1, 100) == ("timeout", None)
    with pytest.raises(PageScanError):
        read_paged(spark, fetch, first_wave=1)
    assert read_paged(spark, fetch, first_wave=1, on_error="stop").count() == 0
