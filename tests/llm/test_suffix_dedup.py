import hashlib
import random
import re
import time

import pytest

from lakestrata.llm import suffix_dedup
from lakestrata.llm.suffix_dedup import keep_first_passages, remove_repeats


@pytest.mark.parametrize("most_variants", [2000, 1])
def test_bytes_left_match_brute_force(spark, monkeypatch, most_variants):
    monkeypatch.setattr(suffix_dedup, "MOST_VARIANTS", most_variants)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, long = text(99), text(400)
    texts = [None, "", text(99), long, "x" * 350, long, text(50) + long[10:300] + text(20) + long[200:], text(70) + passage, passage + text(60),
             "x" * 130 + text(40), long[:90], "ab" * 200, text(300), long[100:230] + "é" + long[100:230]]
    seen, expected = set(), []
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = [True] * 100
            seen.add(data[a:a + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((i, sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(4)
    found = remove_repeats(docs).select("row.doc_id", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == expected
    assert keep_first_passages(docs).columns == docs.columns
    assert remove_repeats(docs.limit(0)).count() == 0


def test_used_up_tables_and_shuffles_leave_the_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("lakestrata.llm.tables.scratch_path", lambda _, purpose: str(tmp_path / purpose))
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {m for m in re.findall(r"shuffle_\d+", blocks.getAllBlocks().mkString(" "))}
    before = shuffled()
    text = "A passage made up for this test. " * 5
    docs = spark.createDataFrame([(i, f"{i} {text}{i * 7}") for i in range(20)], "doc_id long, text string")
    found = remove_repeats(docs)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["repeated-passages", "texts"]
    until = time.monotonic() + 5  # files are deleted in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffled() <= before
    assert found.where("n_removed > 0").count() == 20
