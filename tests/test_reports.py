"""Jobs without a SQL statement of their result, checked against brute
force over the same rows, error bounds, or laws the result must obey."""

import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lakestrata.plans import current, records


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def brute_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(list)
    for r in rows:
        if r["id"] is None:
            continue
        find(r["id"])
        url = r["website_url"]
        if url is not None:
            url = url.lower()
            owners["w:" + (url[:-1] if url.endswith("/") else url)].append(r["id"])
        if r["phone"] is not None:
            owners["p:" + r["phone"]].append(r["id"])
    for ids in owners.values():
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    out = {}
    for root, ids in members.items():
        if len(ids) >= 2:
            for i in ids:
                out[i] = (min(ids), len(ids))
    return out


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_duplicate_listing_groups(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r.id: (r.group_id, r.group_size)
           for r in current.link_duplicate_listings(spark, source).collect()}
    assert got == brute_groups(table(source, "brewery_current"))


def test_duplicate_listing_chain(spark, table_dir):
    # Made-up listings linked in a chain a-b (site), b-c (phone), c-d (site).
    rows = [("d", "http://Four.example/", "1"), ("c", "http://four.example", "2"),
            ("b", None, "2"), ("a", "https://one.example", None), ("b", "https://one.example", None),
            ("e", "https://alone.example", None), (None, "https://one.example", "2")]
    df = spark.createDataFrame(
        [(i, "n", "t", None, "c", "s", None, "X", None, None, p, w, None) for i, w, p in rows],
        "id string, name string, brewery_type string, address_1 string, city string, "
        "state_province string, postal_code string, country string, longitude double, "
        "latitude double, phone string, website_url string, updated_at timestamp")
    got = {r.id: (r.group_id, r.group_size)
           for r in current.link_duplicate_listings(spark, table_dir(brewery_current=df)).collect()}
    assert got == {k: ("a", 4) for k in "abcd"}


@pytest.mark.parametrize("job,column", [(records.case_variant_countries, "country"),
                                        (records.brewery_type_variants, "brewery_type")])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spelling_variants(spark, request, folder, job, column):
    source = request.getfixturevalue(folder)
    counts = Counter(r[column] for r in table(source, "brewery_records") if r[column] is not None)
    folded = defaultdict(set)
    for value in counts:
        folded[unicodedata.normalize("NFC", value.strip()).lower()].add(value)
    want = sorted((f, v, counts[v]) for f, vs in folded.items() if len(vs) >= 2 for v in vs)
    got = sorted((r.folded, r.variant, r.rows)
                 for r in job(spark, source).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact, rows = defaultdict(set), Counter()
    for r in table(source, "brewery_records"):
        if r["country"] is not None and r["id"] is not None:
            key = r["country"].strip(" ")
            exact[key].add(r["id"])
            rows[key] += 1
    got = {r.country: r for r in records.approx_distinct_ids_per_country(spark, source).collect()}
    assert set(got) == set(exact)
    for country, ids in exact.items():
        assert abs(got[country].distinct_ids - len(ids)) <= 0.05 * len(ids)
        assert got[country].rows == rows[country]


def test_unordered_refine_laws(spark, odd):
    out = records.refine_breweries(spark, odd).collect()
    ids = [r.id for r in out]
    assert len(ids) == len(set(ids))
    source = table(odd, "brewery_records")
    by_seq = {r["record_seq"]: r for r in source}
    for r in out:
        original = by_seq[r.record_seq]
        assert original["country"] is not None
        assert r.country == original["country"].strip(" ")
        assert (r.id, r.name, r.brewery_type) == (original["id"], original["name"],
                                                   original["brewery_type"])
    ordered = {r.id for r in records.refine_breweries_ordered(spark, odd).collect()}
    assert set(ids) == ordered
    assert ordered == {r["id"] for r in source if r["country"] is not None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_count_laws(spark, request, folder):
    source = request.getfixturevalue(folder)
    raw = table(source, "brewery_records")
    ids = {r["id"] for r in raw if r["country"] is not None}
    assert sum(r.brewery_count for r in records.summarize_breweries(spark, source).collect()) == len(ids)
    current_rows = len(table(source, "brewery_current"))
    assert sum(r.brewery_count for r in current.summarize_silver(spark, source).collect()) == current_rows
    shares = defaultdict(float)
    for r in current.country_type_share(spark, source).collect():
        shares[r.country] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_refining_again_changes_nothing(spark, odd):
    from lakestrata.operators.clean import clean
    from pyspark.sql import functions as F
    once = records.refine_breweries_ordered(spark, odd)
    twice = clean(once, order_by=[F.col("record_seq")])
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
