"""Removes every passage of 100 bytes or more that stands earlier in the corpus.

Equal passages hold equal anchors: byte runs picked by their hash alone, of which
every passage has at least one. Anchors found once are dropped. Where the text
around an anchor is a copy as a whole, all but the earliest goes at once; this
leaves the places where a shared passage begins, ends or differs. Their text is
dealt to shards by anchor, so equal passages always meet in one shard and no pair
of shards needs merging. A shard ranks its suffixes by their first 8, 16, 32 and 64
bytes, each time only where ranks still tie, and two ranks of 64 bytes, 36 apart,
tell which suffixes agree in 100 bytes. All but the earliest of those are removed.
An anchor with too many different surroundings for a shard is taken together with
the bytes on one side of it, more of them each time, and the surroundings are cut to
fit: soon they are copies as a whole, stand alone or are few enough for a shard.

Whole surroundings are compared by 128 bits of hashes. Defined results: a null text is
empty. Order is by id, then by reading order for repeated ids; documents without
an id come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from lakestrata.llm import words as W
from lakestrata.llm.tables import materialize, short_lived_shuffles, small_batches, temporary_table
from lakestrata.sources.tables import read_table

LENGTH, ANCHOR = 100, 40
REACH = LENGTH - ANCHOR  # how far a passage goes beyond its anchor on either side
SLICE = 1 << 18  # bytes of text that are worked on at once, so that a processor's cache holds them
SHARD_ANCHORS = 100_000
MOST_VARIANTS = 2_000  # different surroundings of one anchor that a shard takes


def _slide(values: np.ndarray, size: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over every ``size`` values in a row."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out, width = pick(out[:-step], out[step:]), width + step
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts in a buffer."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    run, width = data.astype(np.uint64) + np.uint64(1), 1
    base = np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2, 4, 8, 16, 8):  # runs of 2, 4, 8, 16, 32 and 40 bytes
        power = np.uint64(pow(int(base), step, 1 << 64))
        run = run[:-step] * power + run[step:] if step == width else W.mix(run[:-step]) * power + run[step:]
        width += step
    run = W.mix(run)
    never = np.iinfo(np.uint32).max
    weight = (run >> np.uint64(32)).astype(np.uint32) >> np.uint32(1)
    for edge in offsets[1:-1].tolist():  # runs over two texts are never chosen
        weight[max(edge - ANCHOR + 1, 0):edge] = never
    low = _slide(weight, REACH + 1, np.minimum)
    padded = np.r_[np.zeros(REACH, np.uint32), low, np.zeros(REACH, np.uint32)]
    at = np.flatnonzero((_slide(padded, REACH + 1, np.maximum) == weight) & (weight < never))
    return at, run[at].view(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text", SLICE):
            data, offsets = W.text_buffer(part["text"])
            at, hashes = anchors(data, offsets)
            row = np.searchsorted(offsets, at, side="right") - 1
            first, last = np.maximum(at - REACH, offsets[row]), np.minimum(at + LENGTH, offsets[row + 1])
            long = last - first >= LENGTH
            row, first, last = row[long], first[long], last[long]
            # A hash of any stretch follows from the running sums of weighted bytes.
            base = 0xD6E8FEB86659FD93
            weight, inverse = (W.powers(np.uint64(b), len(data)) for b in (base, pow(base, -1, 1 << 64)))
            sums = np.r_[np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weight, dtype=np.uint64)]
            at = at[long]
            whole = W.mix((sums[last] - sums[first]) * inverse[first] + (last - first << 8 | at - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[long]), pa.array(whole.view(np.int64)), part["doc"].take(pa.array(row)), part["id"].take(pa.array(row)),
                 pa.array(at - offsets[row]), pa.array(last - offsets[row])], names=["anchor", "whole", "doc", "id", "at", "stop"])


def _read_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            rows = []
            for doc, id_, text, places in zip(part["doc"].to_pylist(), part["id"].to_pylist(), part["text"], part["places"].to_pylist()):
                data = text.as_py().encode()
                for p in places:
                    start = max(p["at"] - REACH, 0)
                    rows.append((p["anchor"], p["n"], doc, id_, start, p["at"] - start, data[start:p["stop"]]))
            kinds = {"anchor": pa.int64(), "n": pa.int64(), "doc": pa.int64(), "id": pa.int64(), "start": pa.int64(), "before": pa.int64(), "around": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def refine(text: np.ndarray, room: np.ndarray | None = None) -> np.ndarray:
    """A number for every suffix, equal where the first 100 bytes are equal.
    Where ``room`` tells how far a suffix may be read, those with less than 100
    bytes get any number."""
    size = len(text) - LENGTH + 1
    room = np.arange(len(text), 0, -1) if room is None else room
    padded = np.r_[text, np.zeros(8, np.uint8)]
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(text)]
    rank = _ranks(key)
    for depth in (8, 16, 32):
        rank = _deepen(rank, depth, room >= 2 * depth)
    return _deepen(rank, LENGTH - 64, room >= LENGTH)[:size]


def _ranks(key: np.ndarray) -> np.ndarray:
    """Place of each key in sorted order; equal keys share the first place."""
    order = np.argsort(key)
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return rank


def _deepen(rank: np.ndarray, step: int, open_: np.ndarray) -> np.ndarray:
    """Split tied ranks of open suffixes by the rank of the suffix ``step`` bytes on."""
    tied = np.flatnonzero(open_)
    tied = tied[np.bincount(rank[tied], minlength=len(rank))[rank[tied]] > 1]
    later = rank[tied + step]
    key = rank[tied] << 32 | later
    order = np.argsort(key)
    place = np.arange(len(tied))
    group = rank[tied][order]
    first = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], place, 0)) if len(tied) else place
    new = np.maximum.accumulate(np.where(np.r_[True, key[order][1:] != key[order][:-1]], place, 0)) if len(tied) else place
    out = rank.copy()
    out[tied[order]] = group + new - first
    return out


def _search_shard(shard: pa.Table) -> pa.Table:
    """Spans (doc, start, stop) that stand earlier, among texts of a shard.
    Equal passages have an anchor in common, so a few anchors are taken at a time."""
    shard = shard.sort_by("anchor")
    anchor = shard["anchor"].to_numpy()
    ends = np.r_[np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor)]
    part = np.cumsum(pc.binary_length(shard["around"]).to_numpy().astype(np.int64))[ends - 1] // SLICE
    cuts = np.r_[0, ends[np.flatnonzero(np.diff(part))], len(anchor)].tolist()
    return pa.concat_tables(_find_copies(shard.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)


def _find_copies(shard: pa.Table) -> pa.Table:
    """Those spans among texts of some anchors."""
    shard = shard.sort_by([("id", "ascending"), ("doc", "ascending"), ("start", "ascending")])
    docs, starts = shard["doc"].to_numpy(), shard["start"].to_numpy()
    seen, fresh, spans = {}, [], []
    texts = shard["around"].to_pylist()
    for i, text in enumerate(texts):
        if text not in seen:
            seen[text] = i
            fresh.append(i)
        elif (docs[i], starts[i]) != (docs[seen[text]], starts[seen[text]]):  # two anchors can have one place around them
            spans.append((i, 0, len(text)))
    lengths = np.array([len(texts[i]) for i in fresh])
    data = np.frombuffer(b"".join(texts[i] for i in fresh), np.uint8)
    number = np.repeat(np.arange(len(fresh)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    room = lengths[number] - place
    rank = refine(data, room)
    inside = np.flatnonzero(room[:len(rank)] >= LENGTH)  # suffixes of one text only
    # The texts are in order, and one place of a document can lie in two of them.
    rows = np.array(fresh)[number[inside]]
    origin = np.stack([docs[rows], starts[rows] + place[inside]])
    order = np.lexsort((inside, rank[inside]))
    head = np.maximum.accumulate(np.where(np.r_[True, np.diff(rank[inside][order]) != 0], np.arange(len(order)), 0))
    sorted_origin = origin[:, order]
    copy = (sorted_origin != sorted_origin[:, head]).any(axis=0)
    at = np.sort(inside[order[copy]])
    if len(at):
        cut = np.flatnonzero((np.diff(at) > 1) | (np.diff(number[at]) > 0))
        for a, b in zip(at[np.r_[0, cut + 1]].tolist(), at[np.r_[cut, len(at) - 1]].tolist()):
            spans.append((fresh[number[a]], int(place[a]), int(place[b]) + LENGTH))
    row, first, last = np.array(spans, np.int64).reshape(-1, 3).T
    return pa.table({"doc": docs[row], "start": starts[row] + first, "stop": starts[row] + last})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text"):
            kept, removed, runs = [], [], []
            for text, spans in zip(part["text"], part["spans"].to_pylist()):
                data = (text.as_py() or "").encode()
                parts, end, count = [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in spans or []):
                    if span[0] > end or not count:
                        parts.append(data[end:span[0]])
                        count += 1
                    end = max(end, span[1])
                kept.append(b"".join([*parts, data[end:]]))
                removed.append(len(data) - len(kept[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())], names=["row", "kept", "n_removed", "n_spans", "kept_sha256"])


def _halve(pieces: DataFrame) -> DataFrame:
    """Deal pieces of text, each around an anchor, by more than that anchor.

    A passage of 100 bytes has from ``low`` to ``high`` bytes before its anchor. Each
    half of that range gets the part of the piece that its passages cover. They all
    hold some bytes next to the anchor as well, so equal passages agree in these."""
    middle = F.expr("(low + high) div 2")
    halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))).alias("half")
    return (pieces.select("doc", "id", "start", "before", "around", halves).select("doc", "id", "start", "before", "around", "half.*")
            .where(f"low <= before AND {REACH} - high <= octet_length(around) - before - {ANCHOR}")
            .withColumn("skip", F.expr("greatest(before - high, 0)"))
            .withColumn("core", F.expr(f"substring(around, int(before - low) + 1, int(low + {LENGTH} - high))"))
            .select(F.xxhash64("low", "high", "core").alias("anchor"), "doc", "id", (F.col("start") + F.col("skip")).alias("start"),
                    (F.col("before") - F.col("skip")).alias("before"), "low", "high",
                    F.expr(f"substring(around, int(skip) + 1, int(before - skip + {LENGTH} - low))").alias("around"))
            .where(f"octet_length(around) >= {LENGTH}").withColumn("whole", F.xxhash64("before", "around")))


def _spans(texts: DataFrame) -> DataFrame:
    """What to remove, by document. Each step's table goes once it is used up."""
    with ExitStack() as used:
        keep = lambda df, purpose: used.enter_context(temporary_table(df, purpose))
        # Most anchors occur once. All are dealt out by anchor a single time, and counting reads the
        # same shuffle as the join that drops those: it only does so if both need every column.
        found = texts.select("doc", "id", "text").mapInArrow(
            _find_anchors, "anchor long, whole long, doc long, id long, at long, stop long").repartition("anchor")
        counts = found.groupBy("anchor").agg(F.count("*").alias("n"), F.max(F.hash("whole", "doc", "id", "at", "stop")).alias("any"))
        with temporary_table(found.join(counts.where("n > 1 OR any IS NULL").select("anchor"), "anchor"), "repeated-anchors") as repeated:
            firsts = keep(repeated.groupBy("anchor", "whole").agg(F.min(F.struct("id", "doc", "at", "stop")).alias("first")), "surroundings")
            copies = keep(repeated.join(firsts, ["anchor", "whole"]).where("doc != first.doc OR at != first.at")
                          .select("doc", F.expr(f"greatest(at - {REACH}, 0)").alias("start"), "stop"), "copied-surroundings")

        variants = keep(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "differing-anchors")
        places = (firsts.join(variants, "anchor").groupBy(F.col("first.doc").alias("doc"))
                  .agg(F.collect_list(F.struct("anchor", "n", "first.at", "first.stop")).alias("places")))
        around = keep(texts.select("doc", "id", "text").join(places, "doc").mapInArrow(
            _read_surroundings, "anchor long, n long, doc long, id long, start long, before long, around binary"), "shards")

        shard_columns = ["anchor", "doc", "id", "start", "around"]
        few = around.where(F.col("n") <= MOST_VARIANTS).select(shard_columns)
        many = around.where(F.col("n") > MOST_VARIANTS).withColumns({"low": F.lit(0), "high": F.lit(REACH)})
        while not many.isEmpty():  # ends when a range is down to one length: all that agree are then copies
            pieces = keep(_halve(many), "pieces")
            firsts = keep(pieces.groupBy("anchor", "whole").agg(F.min(F.struct("id", "doc", "start")).alias("first")), "first-pieces")
            variants = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
            again = pieces.join(firsts, ["anchor", "whole"])
            is_first = F.expr("doc = first.doc AND start = first.start")
            copies = copies.unionByName(again.where(~is_first).select("doc", "start", (F.col("start") + F.octet_length("around")).alias("stop")))
            around = keep(again.where(is_first).drop("first", "whole").join(variants, "anchor"), "differing-pieces")
            few = few.unionByName(around.where(F.col("n") <= MOST_VARIANTS).select(shard_columns))
            many = around.where(F.col("n") > MOST_VARIANTS)

        shards = few.count() // SHARD_ANCHORS + 1
        ranked = (few.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards * 4)))
                  .select("shard", *shard_columns).groupBy("shard")
                  .applyInArrow(_search_shard, "doc long, start long, stop long"))
        return materialize(copies.unionByName(ranked)
                           .groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated-passages")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_removed``, ``n_spans`` and
    ``kept_sha256`` to every document, beside its columns in ``row``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    texts = materialize(docs.select(row, "text", F.col("doc_id").cast("long").alias("id"))
                        .withColumn("doc", F.monotonically_increasing_id()), "texts", codec="zstd")
    result = StructType([texts.schema["row"], StructField("kept", BinaryType()), StructField("n_removed", LongType()),
                         StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])
    with small_batches(docs.sparkSession), short_lived_shuffles(docs.sparkSession):
        spans = _spans(texts)
    return texts.select("doc", "row", "text").join(spans, "doc", "left").mapInArrow(_cut, result)


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; those left empty go. A
    character cut in two leaves the replacement character U+FFFD."""
    return (remove_repeats(docs).where("octet_length(kept) > 0 OR n_removed = 0")
            .select(F.expr("try_validate_utf8(make_valid_utf8(cast(kept AS string)))").alias("text"), "row.*")
            .select(*[f"`{c}`" for c in docs.columns]))


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    found = remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
