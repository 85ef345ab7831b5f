"""Packs tokenised documents into sequences of bounded length.

Only the number of pieces of each length matters for a packing, so it is planned
on the histogram of lengths: at most ``capacity`` numbers, however large the
corpus. The plan first matches large items, those above a third of the capacity,
of which two at most share a sequence: the largest left takes the largest that
still fits beside it. Smaller lengths follow in falling order, each into the
tightest gap that holds it. Every step places a whole run of equal pieces into a
run of equal sequences, and a piece finds its place from its rank among the
pieces of its length.

Defined results: a null text counts as empty and still has its closing id.
Repeated documents are packed each for itself. Of equal lengths, order of
reading decides.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.llm.tables import materialize
from lakestrata.llm.tokens import tokenizer_file, word_tokenizer
from lakestrata.sources.tables import read_table

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long")


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece. ``nth`` is its rank among the pieces of its length
    in its ``block``, the task that wrote it."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block, seen = word_tokenizer(vocabulary).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), block, seen[length]))
                    seen[length] += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces in each sequence, first sequence, offset).

    A row places consecutive ranks of one length: so many into each of a run of
    sequences, from the offset on.
    """
    left, plan, gaps, used = dict(counts), [], {}, 0
    rank: Counter[int] = Counter()
    order: list[int] = []  # the gap sizes there are, ascending

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                bisect.insort(order, gap)
            gaps.setdefault(gap, []).append((first, number))

    def place(length: int, each: int, first: int, number: int, gap: int) -> None:
        plan.append((length, rank[length], each, first, capacity - gap))
        rank[length] += each * number

    large = sorted(n for n in left if 3 * n > capacity and left[n])
    while large:
        a = large[-1]
        at = bisect.bisect_right(large, capacity - a) - 1
        b = large[at] if at >= 0 else None
        number = left[a] if b is None else max(left[a] // 2, 1) if a == b else min(left[a], left[b])
        if a == b and left[a] == 1:  # the last of its length looks for a smaller partner
            b = large[at - 1] if at else None
        place(a, 1, used, number, capacity)
        left[a] -= number
        if b is not None:
            place(b, 1, used, number, capacity - a)
            left[b] -= number
        leave(capacity - a - (b or 0), used, number)
        used += number
        large = [n for n in large if left[n]] if not (left[a] and (b is None or left[b])) else large

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(order, length)
            if at == len(order):
                number = -(-left[length] // (capacity // length))
                leave(capacity, used, number)
                used += number
                continue
            gap = order[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            place(length, each, first, filled, gap)
            left[length] -= each * filled
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, number - filled)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut and pack all documents; one row per piece with its place."""
    pieces = materialize(cut_pieces(docs, vocabulary or tokenizer_file(), capacity, end_id), "token-pieces")
    counts = materialize(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-lengths")
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    keys = plan[:, 0] << 44 | plan[:, 1]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, start, each, first, offset = plan[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first + (rank - start) // each), pa.array(offset + (rank - start) % each * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return (pieces.join(firsts, ["length", "block"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"))
            .mapInArrow(settle, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                "sequence_id long, offset long"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack(read_table(spark, source_dir, "documents"))
