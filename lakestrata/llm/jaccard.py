"""Joins documents whose sets of five-word shingles are alike, exactly.

Shingles are put in one order for all documents, frequent ones last. Two sets
that are alike enough must then share a shingle near the front of both; if both
fronts are ``l`` longer than that, they must share ``l + 1``. A document whose
front holds frequent shingles would meet many candidates, so it gets a longer
front and asks for more shared shingles before two whole sets are compared.

Equal sets are folded into one first. In a shingle's list of documents all are
compared with one of them, and what that links needs no more pairs; only
documents still in different components are then paired with each other. In long
lists a pair must also be possible without the shingles that no other document of
such lists holds. A large group of near copies thus costs little more than its size.

Whole texts are moved only for pairs that may still be alike by their sketches. A
sketch holds, for each of its bits, whether an odd number of the set's shingles fall
there. Two sketches never differ in more bits than their sets differ in shingles.
A sketch has at least as many bits as its set has shingles; of two the longer one is
folded to the other's length.

Defined results: documents without words are linked with nothing. Documents
without an id take part but cannot name a component while another has an id.
Repeated rows are returned each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm import words as W
from lakestrata.llm.tables import materialize, small_batches
from lakestrata.operators.graph import link_pairs
from lakestrata.sources.tables import read_table

#: Shingles whose frequency is known to the order; all others count as rare.
MOST_FREQUENT = 300_000
LONGEST = 4
#: Documents in a shingle's list from which counting their own shingles saves pairs.
LONG_LIST = 100
#: Bits of the filter that finds the texts to be moved: 2 MB at any size of the input.
FILTER_BITS = 1 << 24


def _sketch(shingles: np.ndarray) -> np.ndarray:
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    places = (W.mix(shingles) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).view(np.int64)


def _folded(sketch: str, other: str) -> Column:
    """A sketch at another one's length, if that is shorter."""
    length = F.size(other)
    return F.when(F.size(sketch) > length, F.transform(F.sequence(F.lit(1), length), lambda i: F.aggregate(
        F.sequence(i, F.size(sketch), length), F.lit(0).cast("long"), lambda word, at: word.bitwiseXOR(F.element_at(sketch, at))))
                  ).otherwise(F.col(sketch))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the size, two hashes and the sketch of its set; per slice the
    shingles that several of its texts hold, in the first row."""
    for batch in batches:
        for part in W.slices(batch, "text", 4 << 20):
            sets = W.shingle_sets(part["text"])
            seen, n = np.unique(np.concatenate(sets), return_counts=True)
            common = [{"shingle": int(s), "n": int(c)} for s, c in zip(seen[n > 2].view(np.int64), n[n > 2])]
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array(np.array([W.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                 pa.array([_sketch(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([common] + [[]] * (len(sets) - 1), kind)],
                names=["id", "n_shingles", "h1", "h2", "sketch", "common"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            sets = W.shingle_sets(part["text"])
            ids = part["id"].take(pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(sets).view(np.int64))], names=["id", "shingle"])


def _picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of these ``ids`` and a few others, found without moving any text."""
    def marked(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
        return df.withColumn("word", F.floor(place / 64)).withColumn("bit", F.expr("shiftleft(1L, CAST(pmod(xxhash64(id), 64) AS INT))"))

    words = marked(ids).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return (marked(texts).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
            .select(*texts.columns))


def _links(texts: DataFrame, described: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Components among the first documents of all sets: (node, component)."""
    frequent = (described.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.n").alias("n"))
                .orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toArrow().sort_by("shingle"))
    known, counts = frequent["shingle"].to_numpy(), frequent["n"].to_numpy()

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", 4 << 20):
                rows = []
                for shingles in W.shingle_sets(part["text"]):
                    shingles = shingles.view(np.int64)
                    often = np.zeros(len(shingles), np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                        often = np.where(known[at] == shingles, counts[at], 0)
                    count = len(shingles)
                    size = count - -(-count * percent // 100) + 1
                    order = np.lexsort((shingles, often))
                    cost = often[order[:size]].sum() / max(size, 1)
                    ask = int(min(1 + np.log2(1 + cost) // 2, LONGEST, count - size + 1))
                    # Beside a set that is no smaller, more must be shared, so less of the front is needed.
                    inner = count - -(-2 * percent * count // (100 + percent)) + ask
                    rows.append((ask, count, inner, shingles[order[:size + ask - 1]]))
                asks, sizes, inners, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *[pa.array(c, pa.int64()) for c in (asks, sizes, inners)], pa.array(tokens, pa.list_(pa.int64()))],
                    names=["id", "ask", "size", "inner", "tokens"])

    # Counting a shingle's documents reads the same shuffle as the join after it, as both need every column.
    front = (texts.mapInArrow(fronts, "id long, ask long, size long, inner long, tokens array<long>")
             .join(firsts, "id", "left_semi").dropDuplicates(["id"])
             .select("id", "ask", "size", "inner", F.posexplode("tokens").alias("place", "token"))
             .select("token", "id", "ask", "size", (F.col("place") < F.col("inner")).alias("inner")).repartition("token"))
    several = front.groupBy("token").agg(
        F.count("*").alias("n"), F.bool_or("inner").alias("open"),
        F.max(F.hash("id", "ask", "size", "inner")).alias("any")).where("n > 1 AND open OR any IS NULL")
    lists = materialize(front.join(several.select("token"), "token"), "shingle-lists")
    heads = lists.groupBy("token").agg(F.min_by(F.struct("id", "ask", "size"), F.struct(-F.col("size"), "id")).alias("head"))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "y"):
                x, y = (part[side].dictionary_encode() for side in "xy")
                sets_x, sets_y = W.shingle_sets(x.dictionary), W.shingle_sets(y.dictionary)
                keep = []
                for i, j in zip(x.indices.to_pylist(), y.indices.to_pylist()):
                    both = len(np.intersect1d(sets_x[i], sets_y[j], assume_unique=True))
                    keep.append(100 * both >= percent * (len(sets_x[i]) + len(sets_y[j]) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        """Those pairs of rows (a smaller set ``a``, a larger ``b``, per shared
        shingle) that share enough of their fronts and then of their sets."""
        near = (pairs.where(100 * F.col("a.size") >= percent * F.col("b.size"))
                .groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
                .agg(F.count("*").alias("n"), F.min(F.least("a.ask", "b.ask")).alias("ask")).where("n >= ask").select("a", "b"))
        s, t = (described.where("n_shingles > 0").select(F.col("id").alias(i), F.col("n_shingles").alias(f"n_{i}"), F.col("sketch").alias(f"sketch_{i}"))
                for i in "ab")
        differ = F.aggregate(F.zip_with(_folded("sketch_a", "sketch_b"), _folded("sketch_b", "sketch_a"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda n, m: n + m)
        near = materialize(near.join(s, "a").join(t, "b").where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                           .select("a", "b").distinct(), "candidates")
        needed = _picked(texts.where("text IS NOT NULL"), near.select(F.explode(F.array("a", "b")).alias("id")))
        x, y = (needed.select(F.col("id").alias(i), F.col("text").alias(t)) for i, t in ("ax", "by"))
        return materialize(near.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(alike, "a long, b long").distinct(), "links")

    item = F.struct("id", "ask", "size")
    with_head = lists.join(heads, "token").where("inner AND id != head.id").select(item.alias("a"), F.col("head").alias("b"))
    first = verified(with_head)
    merged = materialize(link_pairs(first), "first-components")
    rest = materialize(lists.join(merged.withColumnRenamed("node", "id"), "id", "left")
                       .withColumn("part", F.coalesce("component", "id")).drop("component"), "open-lists")
    # Each list's largest component needs no pairs within itself, only with the others.
    largest = (rest.groupBy("token", "part").agg(F.count("*").alias("n")).groupBy("token")
               .agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"), F.sum("n").alias("length"))
               .where("parts > 1").select("token", "top.part", "length"))
    others = rest.join(largest.withColumnRenamed("part", "top"), "token").withColumn("minor", F.col("part") != F.col("top"))
    others = materialize(others.select("token", item.alias("item"), "inner", "part", "minor", "length"), "other-components")
    # What only one document of the long lists holds, it cannot share with another there.
    crowd = others.where(F.col("length") > LONG_LIST).select("item.id").distinct()
    own = (_picked(texts, crowd).mapInArrow(_each_shingle, "id long, shingle long")
           .groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
           .groupBy("id").agg(F.count("*").alias("own")))
    others = materialize(others.join(own, F.col("item.id") == own["id"], "left").drop("id").withColumn(
        "common", F.col("item.size") - F.when(F.col("length") > LONG_LIST, F.coalesce("own", F.lit(0))).otherwise(0)), "open-documents")
    x = others.where("minor").select("token", F.col("item").alias("x"), F.col("inner").alias("inner_x"), F.col("part").alias("part_x"),
                                         F.col("common").alias("common_x"))
    y = others.select("token", F.col("item").alias("y"), F.col("inner").alias("inner_y"), F.col("part").alias("part_y"),
                      F.col("common").alias("common_y"), "minor")
    smaller = F.struct("x.size", "x.id") < F.struct("y.size", "y.id")
    pairs = (x.join(y, "token").where("part_x != part_y AND (NOT minor OR x.id < y.id)")
             .where(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
             .where(f"{100 + percent} * least(common_x, common_y) >= {percent} * (x.size + y.size)")
             .where(F.when(smaller, F.col("inner_x")).otherwise(F.col("inner_y")))
             .select(F.when(smaller, F.col("x")).otherwise(F.col("y")).alias("a"), F.when(smaller, F.col("y")).otherwise(F.col("x")).alias("b")))
    return link_pairs(first.unionByName(verified(pairs)))


def join_alike(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document."""
    docs = docs.drop("n_shingles", "component_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    with small_batches(docs.sparkSession):
        described = materialize(texts.mapInArrow(
            _describe, "id long, n_shingles long, h1 long, h2 long, sketch array<long>, common array<struct<shingle: long, n: long>>"), "shingle-counts")
        keys = ["n_shingles", "h1", "h2"]
        same = materialize(described.groupBy(*keys).agg(F.min("id").alias("first")), "equal-sets")
        firsts = materialize(same.where("n_shingles > 0 AND first IS NOT NULL").select(F.col("first").alias("id")).distinct(), "first-documents")
        links = _links(texts, described, firsts, percent)
    classes = (same.join(links.withColumnRenamed("node", "first"), "first", "left")
               .select(*keys, F.coalesce("component", "first").alias("component_id")))
    return (described.drop("common", "sketch").join(classes, keys)
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component its smallest id."""
    found = join_alike(docs, percent)
    copies = materialize(found.where("component_id != doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def component_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and component of every document."""
    return join_alike(read_table(spark, source_dir, "documents"))
