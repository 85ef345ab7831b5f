"""Ranked full-text search that rescores only documents it cannot rule out.

The index keeps a Bloom signature for every document, stored in slices: row r of a
block holds bit r of all its documents. A term sets three bits for each level of its
frequency that it reaches (once, twice, three times ...). ANDing a term's rows yields a
bitmap of the documents that may hold it that often, never one too few. Summing the term
weights at these frequencies gives an upper bound of every document's score.

A search first rescores the documents with the highest bounds. The k-th best exact
score is a threshold: documents whose bounds stay below it cannot be among the k
best. All others are read again and scored exactly, so the result is that of a full scan.

Queries are searched in blocks of about a thousand. The driver and the tasks hold the terms
of one block; the tasks return no more than k documents per query and slice of text.

Defined results: null texts and texts without terms are found by no query, and queries
without terms find nothing. Repeated documents are ranked each for itself. Repeated
queries are answered once. Two terms whose 64-bit hashes are equal count as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from lakestrata.llm import words as W
from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

#: Bytes of terms, lower-cased; all others separate them.
TERM_BYTES = np.full(256, 32, dtype=np.uint8)
TERM_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
TERM_BYTES[65:91] = range(97, 123)
#: Frequencies from which a term sets further bits, up to 2**30.
LEVELS = np.array([1, 2, 3, *(step << power for power in range(28) for step in (4, 6))])
PROBES = 3
#: Rows of a block for each bit that its fullest document sets; a fifth of its column is then set.
ROWS_PER_BIT = 4.5
#: Documents whose scores are worked out side by side.
WIDTH = 64
#: Terms whose document counts a task merges at a time.
MOST_TERMS = 2_000_000
QUERIES_PER_BLOCK = 1000

INDEX_SCHEMA = ("keys array<bigint>, lengths array<bigint>, height int, signature binary, "
                "terms array<bigint>, holders array<bigint>")


def find_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all terms, the text each stands in, and terms per text."""
    data, offsets = W.text_buffer(column)
    data = TERM_BYTES[data]
    starts, ends, rows = W.find_words(data, offsets)
    lengths = np.diff(rows)
    return W.hash_words(data, starts, ends), np.repeat(np.arange(len(lengths)), lengths), lengths


def count_terms(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, and how often each occurs."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])][:len(hashes)])
    return hashes[first], texts[first], np.diff(np.r_[first, len(hashes)])


def probe_rows(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """The rows in which each term sets its bits for a level."""
    mixed = W.mix(terms + np.uint64(level * 2 + 1))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(mixed + np.uint64(probe) * step) % np.uint64(height) for probe in range(PROBES)], axis=1).astype(np.int64)


def sign_texts(terms: np.ndarray, texts: np.ndarray, times: np.ndarray, count: int) -> tuple[int, bytes]:
    """Height and bytes of the bit slices of ``count`` texts."""
    reached = np.searchsorted(LEVELS, times, side="right")
    height = int(np.bincount(texts, reached).max() * PROBES * ROWS_PER_BIT) + 8
    bits = np.zeros((height, count), dtype=bool)
    for level in range(int(reached.max())):
        at = reached > level
        bits[probe_rows(terms[at], level, height), texts[at][:, None]] = True
    return height, np.packbits(bits, axis=1).tobytes()


def _merge(terms: list[np.ndarray], holders: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not terms:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(terms), return_inverse=True)
    return found, np.bincount(place, np.concatenate(holders), len(found)).astype(np.int64)


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("height", pa.int32()),
                        ("signature", pa.binary()), ("terms", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])

    def row(**values):
        return pa.RecordBatch.from_pylist([values], schema=schema)

    def counted(terms, holders):
        for first in range(0, len(terms), 100_000):
            yield row(terms=terms[first:first + 100_000].view(np.int64), holders=holders[first:first + 100_000])

    seen, held = [], []
    for batch in batches:
        for part in W.slices(batch, "text"):
            hashes, texts, lengths = find_terms(part.column("text"))
            if not len(hashes):
                continue
            terms, texts, times = count_terms(hashes, texts)
            found, holders = np.unique(terms, return_counts=True)
            seen.append(found)
            held.append(holders)
            if sum(map(len, seen)) > MOST_TERMS:
                seen, held = map(list, zip(_merge(seen, held)))
                if len(seen[0]) > MOST_TERMS // 2:
                    yield from counted(seen[0], held[0])
                    seen, held = [], []
            # Texts with about as many terms share a block, so that its rows are evenly filled.
            keys = part.column("key")
            size = np.log2(np.maximum(np.bincount(texts, minlength=len(lengths)), 1)) * 2
            for group in np.unique(size[lengths > 0].astype(int)):
                chosen = np.flatnonzero((size.astype(int) == group) & (lengths > 0))
                inside = np.isin(texts, chosen)
                height, signature = sign_texts(
                    terms[inside], np.searchsorted(chosen, texts[inside]), times[inside], len(chosen))
                yield row(keys=keys.take(pa.array(chosen)).to_pylist(), lengths=lengths[chosen],
                          height=height, signature=signature)
    yield from counted(*_merge(seen, held))


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Signatures of all documents and document counts of all terms, written once."""
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return materialize(narrow.mapInArrow(_index_batches, INDEX_SCHEMA), "search-index")


@dataclass
class QueryBlock:
    """The terms of a block of queries, their weights, and the corpus figures."""
    documents: int
    total_terms: int
    terms: np.ndarray  # sorted hashes
    places: np.ndarray  # of each query's terms in ``terms``, query after query
    factors: np.ndarray  # weight times repeats, alike
    starts: np.ndarray  # of each query in ``places``
    least: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """A thousandth of what long texts need more of to score as high."""
        return 25 + (75 * lengths * self.documents) // self.total_terms

    def scores(self, gains: np.ndarray) -> np.ndarray:
        """Per query and document the weighted sum of gains (term x document)."""
        return np.add.reduceat(gains[self.places] * self.factors[:, None], self.starts, axis=0)


def gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 8 * damping)


def upper_bounds(block: QueryBlock, signature: bytes, height: int, lengths: np.ndarray) -> np.ndarray:
    """Per query and document a score that the exact one does not exceed."""
    slices = np.frombuffer(signature, np.uint8).reshape(height, -1)
    reached = np.zeros((len(block.terms), len(lengths)), dtype=np.int8)
    open_terms = np.arange(len(block.terms))
    maybe = np.full((len(open_terms), slices.shape[1]), 255, dtype=np.uint8)
    for level in range(int(np.searchsorted(LEVELS, lengths.max(), side="right"))):
        rows = probe_rows(block.terms[open_terms], level, height)
        for probe in range(PROBES):
            maybe &= slices[rows[:, probe]]
        left = maybe.any(axis=1)
        open_terms, maybe = open_terms[left], maybe[left]
        if not len(open_terms):
            break
        reached[open_terms] += np.unpackbits(maybe, axis=1, count=len(lengths)).view(np.int8)
    most = np.minimum(np.r_[0, LEVELS[1:] - 1][:, None], lengths)
    gains = gain(most, block.damping(lengths))
    out = np.empty((len(block.starts), len(lengths)), dtype=np.int64)
    for first in range(0, len(lengths), WIDTH):
        at = np.arange(first, min(first + WIDTH, len(lengths)))
        out[:, at] = block.scores(gains[reached[:, at], at])
    return out


def _best(scores: np.ndarray, keys: pa.Array, k: int) -> Iterator[pa.RecordBatch]:
    """The k highest positive scores of every query, ties by the smallest key."""
    order = np.argsort(keys.to_numpy(zero_copy_only=False), kind="stable")
    ranked = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
    values = np.take_along_axis(scores, ranked, axis=1)
    queries, places = np.nonzero(values > 0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(queries, pa.int32()), keys.take(pa.array(ranked[queries, places])),
         pa.array(values[queries, places], pa.int64())], names=["query", "key", "score"])


def highest_bounds(index: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """The k documents with the highest bounds for each query and block."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = upper_bounds(block, row["signature"], row["height"], np.array(row["lengths"]))
                yield from _best(bounds, pa.array(row["keys"], pa.int64()), k)
    return index.mapInArrow(run, "query int, key bigint, score bigint")


def not_excluded(index: DataFrame, block: QueryBlock) -> DataFrame:
    """Keys of documents whose bound reaches the threshold of some query."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = upper_bounds(block, row["signature"], row["height"], np.array(row["lengths"]))
                open_docs = np.flatnonzero((bounds >= block.least[:, None]).any(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()).take(pa.array(open_docs))], names=["key"])
    return index.mapInArrow(run, "key bigint")


def exact_scores(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """The k best documents per query and slice of text, with exact scores."""
    def run(batches):
        for batch in batches:
            for part in W.slices(batch, "text"):
                hashes, texts, lengths = find_terms(part.column("text"))
                place = np.minimum(np.searchsorted(block.terms, hashes), len(block.terms) - 1)
                known = block.terms[place] == hashes
                place, texts = place[known], texts[known]
                damping = block.damping(lengths)
                scores = np.empty((len(block.starts), len(lengths)), dtype=np.int64)
                for first in range(0, len(lengths), WIDTH):
                    last = min(first + WIDTH, len(lengths))
                    near = slice(*np.searchsorted(texts, [first, last]))
                    times = np.bincount(place[near] * (last - first) + texts[near] - first,
                                        minlength=len(block.terms) * (last - first)).reshape(-1, last - first)
                    scores[:, first:last] = block.scores(gain(times, damping[first:last]))
                yield from _best(scores, part.column("key"), k)
    return docs.mapInArrow(run, "query int, key bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_block(index: DataFrame, texts: list[str], documents: int, total_terms: int) -> QueryBlock | None:
    terms, owners, times = count_terms(*find_terms(pa.array(texts, pa.string()))[:2])
    known = np.unique(terms)
    asked = index.sparkSession.createDataFrame([(t,) for t in known.view(np.int64).tolist()], "term long")
    holders = dict(index.where("terms IS NOT NULL").select(F.inline(F.arrays_zip("terms", "holders")))
                   .withColumnRenamed("terms", "term").join(asked, "term").groupBy("term").agg(F.sum("holders")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in known.view(np.int64).tolist()], dtype=np.int64)
    places = np.searchsorted(known, terms)
    return QueryBlock(documents, total_terms, known, places, weights[places] * times,
                      np.searchsorted(owners, np.arange(len(texts))))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", index: DataFrame | None = None) -> DataFrame:
    """The ``k`` best documents of every query: query key, rank, document key, score."""
    spark = docs.sparkSession
    index = build_index(docs, key, text) if index is None else index
    signatures = index.where("signature IS NOT NULL").select("keys", "lengths", "height", "signature")
    documents, total_terms = signatures.agg(
        F.sum(F.size("keys")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    asked = materialize(queries.select(F.col(query_key).alias("id"), F.col(query_text).alias("text")).distinct(), "queries")
    blocks = -(-asked.count() // QUERIES_PER_BLOCK)
    results = []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        rows = [r for r, n in zip(rows, find_terms(pa.array([r.text for r in rows], pa.string()))[2]) if n]
        if not rows or not documents:
            continue
        block = _query_block(index, [r.text for r in rows], documents, total_terms)

        first = materialize(_ranked(highest_bounds(signatures, block, 2 * k), 2 * k).select("key").distinct(), "first-documents")
        sample = narrow.join(first, narrow["key"].eqNullSafe(first["key"]), "left_semi")
        block.least = np.ones(len(rows), dtype=np.int64)
        for query, score in _ranked(exact_scores(sample, block, k), k).where(F.col("rank") == k).select("query", "score").collect():
            block.least[query] = score
        open_docs = materialize(not_excluded(signatures, block), "open-documents")
        rest = narrow.join(open_docs, narrow["key"].eqNullSafe(open_docs["key"]), "left_semi")
        names = spark.createDataFrame([(n, r.id) for n, r in enumerate(rows)], f"query int, id {asked.schema['id'].dataType.simpleString()}")
        results.append(materialize(_ranked(exact_scores(rest, block, k), k).join(names, "query")
                                   .select("id", "rank", "key", "score"), "search-results"))
    if not results:
        return spark.createDataFrame([], f"{query_key} {asked.schema['id'].dataType.simpleString()}, rank int, {key} long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out.toDF(query_key, "rank", key, "score")


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")).select(
        "item_id", "rank", "doc_id", "score")
