import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakestrata.llm.sharding import shard, shard_documents


def check_places(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("groups, shards", [
    ([], 4), ([1] * 3, 4), ([1] * 203, 4), ([2] * 100 + [1] * 50, 4), ([400] + [3] * 50 + [1] * 650, 8), ([60], 7)])
def test_counts_are_even_and_groups_stay_together(spark, groups, shards):
    rows = [(number, f"g{number}", "x", 5) for number, size in enumerate(groups) for _ in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, link string, row string, shard int")
    found = shard(docs, F.col("link"), shards).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    check_places(found, shards)
    spread = defaultdict(set)
    for r in found:
        spread[r.doc_id].add(r.shard)
    room = len(rows) // shards
    cut = [n for n, where in spread.items() if len(where) > -(-groups[n] // max(room, 1)) + (groups[n] > room)]
    assert len(cut) <= len(groups) // 50


def test_null_links_are_no_neighbours(spark):
    docs = spark.createDataFrame([(i, None) for i in range(50)], "doc_id long, link string")
    check_places(shard(docs, F.col("link"), 3).collect(), 3)


def test_documents(spark, odd):
    texts = {}
    for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, []).append((r.text or "").encode())
    found = shard_documents(spark, odd).collect()
    check_places(found, 16)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len(t) + 1, zlib.crc32(t)) for i, group in texts.items() for t in group)
    where = defaultdict(set)
    for r in found:
        where[r.text_crc32].add(r.shard)
    assert max(map(len, where.values())) == 1
