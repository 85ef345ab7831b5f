"""Finds documents that hold passages of benchmark items, reordered ones too.

A document and an item become a pair when they share a run of five words. Each
pair is then tiled greedily: the longest match of words neither side has used
yet is marked, again and again, with matches found by Karp-Rabin hashes of five
words. An item counts as leaked when tiles cover enough of its words, in
whatever order they stand in the document.

A bitmap of fixed size (2 MB) of the items' runs keeps other runs from leaving
the scan. It only saves work: every run it lets through is joined exactly.

Defined results: null or empty texts match nothing, nor do items of fewer than
five words. Repeated documents are judged each for itself; repeated items are
reported each with its own id.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lakestrata.llm import words as W
from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

RUN = 5
SLOTS = 1 << 18  # of 64 bits each


def tiles(doc: np.ndarray, item: np.ndarray, least: int = RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in doc, start in item, words), longest first."""
    places = defaultdict(list)
    for j, run in enumerate(W.hash_runs(item, least).tolist()):
        places[run].append(j)
    runs = W.hash_runs(doc, least)
    heap, seen = [], set()
    for i in np.flatnonzero(np.isin(runs, np.array(list(places), dtype=np.uint64))).tolist():
        for j in places[int(runs[i])]:
            seen.add((i, j))
            if (i - 1, j - 1) not in seen:
                most = min(len(doc) - i, len(item) - j)
                unequal = np.flatnonzero(doc[i:i + most] != item[j:j + most])
                heap.append((-int(unequal[0]) if len(unequal) else -most, i, j))
    heapq.heapify(heap)
    used_doc, used_item, found = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    while heap:
        size, i, j = heapq.heappop(heap)
        taken = used_doc[i:i - size] | used_item[j:j - size]
        if not taken.any():
            used_doc[i:i - size] = used_item[j:j - size] = True
            found.append((i, j, -size))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True].astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():  # what is left of the match competes anew
            if b - a >= least:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return found


def _word_hashes(column: pa.Array) -> list[np.ndarray]:
    data, offsets = W.text_buffer(column)
    data = W.LOWER[data]
    starts, ends, rows = W.find_words(data, offsets)
    return np.split(W.hash_words(data, starts, ends), rows[1:-1])


def _with_runs(table: DataFrame, bitmap: np.ndarray | None = None) -> DataFrame:
    """Add the hashes of the text's runs that the bitmap knows (or all)."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                found = [np.unique(W.hash_runs(words, RUN)) for words in _word_hashes(part["text"])]
                if bitmap is not None:
                    found = [r[(bitmap[r & np.uint64(SLOTS - 1)] >> (r >> np.uint64(58))) & np.uint64(1) > 0] for r in found]
                lists = pa.array([r.view(np.int64) for r in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "runs"])

    return table.mapInArrow(runs, StructType([*table.schema, StructField("runs", ArrayType(LongType()))]))


def _leaks(docs: DataFrame, items: DataFrame, least_share: float) -> DataFrame:
    """Pairs (id, item_id, words covered, share) among documents with runs."""
    index = items.select("item_id", F.col("text").alias("item"), F.explode("runs").alias("run"))
    pairs = (docs.select("id", F.explode("runs").alias("run")).join(index.select("item_id", "item", "run"), "run")
             .select("id", "item_id", "item").distinct().join(docs.select("id", "text"), "id"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                covered, share = [], []
                for doc, item in zip(_word_hashes(part["text"]), _word_hashes(part["item"])):
                    covered.append(sum(t[2] for t in tiles(doc, item)))
                    share.append(covered[-1] / len(item))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["item_id"], pa.array(covered, pa.int64()), pa.array(share, pa.float64())],
                    names=["id", "item_id", "n_covered", "share"])

    return (pairs.select("id", "item_id", "text", "item")
            .mapInArrow(cover, "id long, item_id long, n_covered long, share double").where(F.col("share") >= least_share))


def _prepare(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    items = materialize(_with_runs(benchmark.select(F.col("item_id").cast("long"), "text")), "benchmark-runs")
    slots = (items.select(F.explode("runs").alias("r"))
             .groupBy(F.expr(f"r & {SLOTS - 1}L").alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(r, 58) as int))")).alias("bits")).collect())
    bitmap = np.zeros(SLOTS, dtype=np.int64)
    for slot, bits in slots:
        bitmap[slot] = bits
    return _with_runs(docs, bitmap.view(np.uint64)), items


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """One row per document and item that leaked into it."""
    found, items = _prepare(docs.select(F.col("doc_id").cast("long"), "text"), benchmark)
    found = materialize(found.where(F.size("runs") > 0).withColumn("id", F.monotonically_increasing_id()), "benchmark-hits")
    return (_leaks(found, items, least_share).join(found.select("id", "doc_id"), "id")
            .select("doc_id", "item_id", "n_covered", "share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents into which no item leaked, with their own columns only."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    found, items = _prepare(docs.select("text", own), benchmark)
    found = materialize(found.withColumn("id", F.monotonically_increasing_id()), "benchmark-hits")
    leaked = materialize(_leaks(found.where(F.size("runs") > 0), items, least_share).select("id").distinct(), "leaked")
    return found.join(leaked, "id", "left_anti").select("text", "row.*").select(*[f"`{c}`" for c in docs.columns])


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
