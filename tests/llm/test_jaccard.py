import random
import tracemalloc

import numpy as np
import pyarrow as pa

from lakestrata.llm import jaccard
from lakestrata.llm.jaccard import join_alike, keep_one_of_each
from lakestrata.llm.tables import materialize
from lakestrata.llm.words import shingle_sets


def shingles(text):
    w = text.lower().split() if text else []
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a b", "A  b", "a b c"]
    for group in range(12):
        text = [f"g{group}w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 150))] + "one very common line that stands in all of them".split()
        for _ in range(rng.randint(1, 14)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = f"n{rng.random()}"
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    best = list(range(len(texts)))
    for _ in range(20):
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    best[i] = best[j] = min(best[i], best[j])
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    assert sorted(map(tuple, join_alike(docs).collect())) == [(i, len(s), best[i]) for i, s in enumerate(sets)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(best)
    assert join_alike(docs.limit(0)).count() == 0


def test_texts_of_unlike_pairs_are_not_moved(spark, monkeypatch):
    # Made-up documents: each shares half of its words with the next, too few to be alike.
    docs = [(i, " ".join([f"s{i // 2}w{j}" for j in range(50)] + [f"d{i}w{j}" for j in range(50)])) for i in range(40)]
    docs += [(100, docs[0][1] + " end"), (101, None)]
    written = {}

    def keep(df, purpose):
        written.setdefault(purpose, []).append(materialize(df, purpose))
        return written[purpose][-1]

    monkeypatch.setattr(jaccard, "materialize", keep)
    found = join_alike(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {**{i: i for i, _ in docs}, 100: 0}
    assert {tuple(sorted(r)) for df in written["candidates"] for r in df.collect()} == {(0, 100)}


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(1)
    for size in (0, 1, 40, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.union1d(a[size // 10:], rng.integers(0, 1 << 63, size // 20).astype(np.uint64))
        x, y = sorted([jaccard._sketch(a), jaccard._sketch(b)], key=len)
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)))
        assert np.unpackbits((x ^ y).view(np.uint8)).sum() <= len(np.setxor1d(a, b))


def test_long_sketches_fold_to_any_shorter_length(spark):
    rows = spark.createDataFrame([([1, 2, 4, 8], [0]), ([1, 2, 4, 9], [0, 0]), ([5], [0, 0])], "x array<long>, y array<long>")
    assert [r[0] for r in rows.select(jaccard._folded("x", "y")).collect()] == [[15], [5, 11], [5]]


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"t{i}w{j}" for j in range(500)) for i in range(1000)])
    tracemalloc.start()
    try:
        sets = shingle_sets(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [len(s) for s in sets] == [496] * 1000
    assert peak < 8 * texts.nbytes


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = spark.range(24).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 100000) AS text").coalesce(1)
    seen = []

    def keep(df, purpose):
        if purpose == "shingle-counts":
            seen.extend(r.size for r in docs.mapInArrow(sizes, "size long").collect())
        return materialize(df, purpose)

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    monkeypatch.setattr(jaccard, "materialize", keep)
    assert join_alike(docs).count() == 24
    assert len(seen) > 1 and max(seen) < 10 << 20
    assert spark.conf.get(setting) == before
