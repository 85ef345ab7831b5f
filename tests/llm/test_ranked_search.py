import math
import random
import re
from collections import Counter

from lakestrata.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def by_hand(docs, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    held = Counter(t for _, c in counts for t in c)
    documents, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found = []
    for query, text in queries:
        scores = []
        for key, c in counts:
            damping = 25 + 75 * sum(c.values()) * documents // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, key))
        found += [(query, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_matches_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 9)
    rng = random.Random(7)
    common = [f"W{n}" for n in range(400)]
    docs = [(i, " ".join(rng.choices(common, [1 / (n + 1) for n in range(400)], k=rng.choice([1, 5, 60, 900]))))
            for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "-- !"), (1003, "straße ÉA日本 x_y"), (1004, docs[3][1]), (1005, docs[3][1])]
    queries = [(i, " ".join(rng.choices(common, k=rng.choice([1, 3, 30])))) for i in range(25)]
    queries += [(50, docs[3][1]), (51, "Straße, éa日本 ÉA日本 Y"), (52, None), (53, "?"), (54, "nowhere"), (54, "nowhere")]
    table = spark.createDataFrame([(*d, 3, "q") for d in docs], "doc_id long, text string, rank int, key string")
    found = ranked_search.search(table.repartition(5), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == by_hand(docs, queries, 10)


def test_repeated_documents_and_missing_keys(spark):
    docs = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a"), (2, "a a a")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([("q", "a")], "item_id string, text string"))
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


def test_benchmark_items(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, ranked_search.rank_documents(spark, odd).collect())) == by_hand(docs, queries, 10)
