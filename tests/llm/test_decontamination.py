import numpy as np

from lakestrata.llm.decontamination import drop_leaks, find_leaks, tiles


def test_tiles_take_the_longest_first():
    doc, item = np.array([9, 1, 2, 3, 4, 9, 5, 6, 7, 8, 9, 3, 4, 5], np.uint64), np.arange(1, 9, dtype=np.uint64)
    assert sorted(tiles(doc, item, 2)) == [(1, 0, 4), (6, 4, 4)]


def test_reordered_passages_are_found_and_clean_documents_stay(spark):
    item = " ".join(f"b{i}" for i in range(40))
    halves = " ".join(f"B{i}" for i in [*range(20, 40)]) + "\nfiller text " + " ".join(f"b{i}" for i in range(20))
    texts = [item, halves, "some " * 500, None, "", " ".join(f"b{i}" for i in range(12)) + " only a little of it", item]
    docs = spark.createDataFrame([(min(i, 5), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "a b c d e f g")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.n_covered) for r in find_leaks(docs, bench).collect()) == [(0, 7, 40), (1, 7, 40), (5, 7, 40)]
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert drop_leaks(docs, bench.limit(0)).count() == 7 and find_leaks(docs.limit(0), bench).count() == 0
