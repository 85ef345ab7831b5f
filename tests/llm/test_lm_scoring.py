import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakestrata.llm import lm_scoring, words as W
from lakestrata.llm.lm_scoring import byte_costs, byte_runs, score

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(*texts):
    data, offsets = W.text_buffer(pa.array(texts))
    return byte_runs(data, offsets)[0].tolist()


def test_next_byte_probabilities_sum_to_one(spark):
    counts = collections.Counter(runs_of(*["the then"] * 5, "this at the", "at é", "", None))
    # every byte that may follow a context, whether training met it or not
    contexts = {run >> 8 for run in runs_of("th", "zz", "the", "at é", "this zebra", "")}
    asked = {context << 8 | byte for context in contexts for byte in range(256)}
    runs = spark.createDataFrame([(k, counts[k]) for k in asked | set(counts)], "key long, n_train long")
    costs = {r.key: r.cost for r in byte_costs(runs).collect()}
    assert costs.keys() == asked | set(counts)
    for context in contexts:
        assert abs(sum(10 ** costs[context << 8 | byte] for byte in range(256)) - 1) < 1e-9, context


def test_rare_entries_count_as_much_whether_tasks_hold_them_or_not(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(30)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = []
    for most in (lm_scoring.MOST_HELD, 100, 0):
        monkeypatch.setattr(lm_scoring, "MOST_HELD", most)
        scores.append([round(r.score, 6) for r in score(docs, F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()])
    assert scores[0] == scores[1] == scores[2]


def test_the_order_of_words_counts(spark):
    rows = [(i, "red fox ran to big oak " * 5) for i in range(20)] + [(100, "red fox ran to big oak"), (101, "oak to fox big red ran")]
    found = {r.doc_id: r for r in score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert round(found[100].base_score, 9) == round(found[101].base_score, 9)
    assert found[100].score > found[101].score + 1


def test_counts_and_base_score_match_a_plain_loop_and_contexts_help(spark):
    rng = random.Random(3)
    parts = ["ka", "lo", "mi", "ter", "Un", "so"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    rows = [*enumerate(texts), (3, texts[3]), (2000, None), (2001, ""), (2002, "É \tÉ x\n")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    counts = collections.Counter(w for i, t in rows if not held(i) for w in lower(t))
    total = sum(counts.values())
    expected = sorted((i, held(i), len(lower(t)), sum(counts[w] > 0 for w in lower(t)), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in lower(t)), 6)) for i, t in rows)
    found = score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in found) == expected
    plain = collections.Counter("".join(" " + w for i, t in rows if not held(i) for w in lower(t) if w).encode())
    cost = {b: math.log10(n / sum(plain.values())) for b, n in plain.items()}
    assert sum(r.score for r in found if r.held_out and r.doc_id < 1500) > 0.7 * sum(
        cost[b] for i, t in rows if held(i) and i < 1500 for w in lower(t) if w for b in (" " + w).encode())
    assert np.isfinite([r.score for r in found]).all()
    assert score(docs.limit(0), F.lit(False)).count() == 0
