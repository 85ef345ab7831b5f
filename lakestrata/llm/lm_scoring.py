"""Scores texts with prediction by partial matching over bytes.

A byte is predicted from the longest context that has been seen in training; a
context that never met the byte escapes to the next shorter one with the
probability of a new byte (a discount from each distinct follower, estimated from
the counts), and followers of the longer context are excluded there. Contexts
are the ``ORDER`` bytes before, over the borders of words, so that a word costs less
after one that it often follows. A text is its words with A-Z lower-cased, a space
after each, and an end mark. Its score is the sum over its bytes.

A byte and its context make a run of ``ORDER + 1`` bytes, held in one integer. The
counts of all runs, and of all words for the base score, are one distributed table,
and a run's cost is worked out there by joins. Tasks that add up texts hold the most
frequent entries, which make up most of any text, and the others are joined. This
bound leaves no entry out of the model or of a score.

Defined results: a null text holds only its end. A document without an id is
trained on. Repeated documents count and are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.llm import words as W
from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

ORDER = 6
MOST_HELD = 2_000_000  # entries that a task holds to spare them the join
MOST_COUNTED = 12_000_000  # entries that a task gathers before it passes their counts on
MOST_ADDED = 4_000_000  # counts that a task adds up at once
LEAST_RANGES = 255  # ranges of keys that counts are dealt by; more where there are more shuffle partitions
SCRAMBLE = 0x9E3779B97F4A7C15  # an odd factor, so that scrambled keys can be told back
SLICE = 1 << 20  # bytes of text that are worked on at once
END, GAP = 255, 254  # the end of a text and what stands before one; no UTF-8 text holds these bytes
WORD = np.int64(-1 << 63)  # marks the hash of a word, so that it is no run


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of the texts, and the byte's text."""
    count = len(offsets) - 1
    close = np.array([32, END] + [GAP] * ORDER, np.uint8)
    text = np.r_[close[2:], np.insert(data, np.repeat(offsets[1:], len(close)), np.tile(close, count))]
    space = W.SPACE[text]
    text[space] = 32
    text = text[~(space & np.r_[True, space[:-1] | (text[:-1] == GAP)])]
    runs, width = text, 1
    while width <= ORDER:  # two runs make a longer one, and may overlap in it
        step = min(width, ORDER + 1 - width)
        kind = np.dtype(f"u{min(1 << (width + step - 1).bit_length(), 8)}")
        runs = (runs[:-step].astype(kind) << kind.type(8 * step)) | (runs[step:] & runs.dtype.type((1 << 8 * step) - 1))
        width += step
    runs = runs.view(np.int64)
    real = text[ORDER:] != GAP
    ends = np.flatnonzero(text[ORDER:][real] == END)
    return runs[real], np.repeat(np.arange(count), np.diff(np.r_[-1, ends]))


def _entries(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and runs of the texts, each with the text's number. The end counts
    as a word."""
    data, offsets = W.text_buffer(part["text"])
    data, count = W.LOWER[data], part.num_rows
    starts, ends, rows = W.find_words(data, offsets)
    words = np.r_[W.hash_words(data, starts, ends).view(np.int64) | WORD, np.full(count, WORD)]
    return words, np.r_[np.repeat(np.arange(count), np.diff(rows)), np.arange(count)], *byte_runs(data, offsets)


def _count_entries(texts: DataFrame) -> DataFrame:
    """``n`` and ``n_train``, how often each word and run occurs in all texts
    and in those trained on.

    Tasks count what they read and deal the counts out by ranges of scrambled keys,
    each range a single row, so that few rows are shuffled. What a task cannot hold
    at once it passes on in parts, which the last grouping adds up."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(partitions, LEAST_RANGES).bit_length()
    odd, back = np.uint64(SCRAMBLE), np.uint64(pow(SCRAMBLE, -1, 1 << 64))

    def counted(entries: list[np.ndarray], train: bool) -> pa.RecordBatch:
        keys = np.concatenate(entries)
        entries.clear()
        keys.sort()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        n = np.diff(np.r_[first, len(keys)]).astype(np.int32)
        keys = keys[first]
        used, at = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        cuts = np.r_[at, len(keys)]
        columns = [pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer((cuts * c.itemsize).astype(np.int32)), pa.py_buffer(c)])
                   for c in (keys, n)]
        return pa.RecordBatch.from_arrays([pa.array(used.view(np.int64)), pa.array(np.full(len(used), train)), *columns],
                                          names=["range", "train", "keys", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[bool, list] = {True: [], False: []}
        for batch in batches:
            for part in W.slices(batch, "text", SLICE):
                words, word_row, runs, run_row = _entries(part)
                trained = ~part["held_out"].to_numpy(zero_copy_only=False)
                for train, entries in gathered.items():
                    chosen = trained == train
                    if chosen.any():
                        entries.append(np.r_[words[chosen[word_row]], runs[chosen[run_row]]].view(np.uint64) * odd)
                    if sum(map(len, entries)) > MOST_COUNTED:
                        yield counted(entries, train)
        for train, entries in gathered.items():
            if entries:
                yield counted(entries, train)

    def added(rows: list[tuple]) -> pa.RecordBatch:
        keys = np.frombuffer(b"".join(keys for keys, _, _ in rows), np.uint64)
        n = np.frombuffer(b"".join(n for _, n, _ in rows), np.int32).astype(np.int64)
        n_train = n * np.repeat([train for _, _, train in rows], [len(keys) // 8 for keys, _, _ in rows])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return pa.RecordBatch.from_arrays(
            [pa.array((keys[first] * back).view(np.int64)), *[pa.array(np.add.reduceat(c[order], first)) for c in (n, n_train)]],
            names=["key", "n", "n_train"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("keys", "n", "train"))):
                rows.append(tuple(value.as_py() for value in row))
                size += len(rows[-1][0]) // 8
                if size > MOST_ADDED:
                    yield added(rows)
                    rows, size = [], 0
        if rows:
            yield added(rows)

    dealt = texts.select("text", "held_out").mapInArrow(count, "range long, train boolean, keys binary, n binary").repartition("range")
    return (dealt.mapInArrow(add_up, "key long, n long, n_train long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train")))


def byte_costs(runs: DataFrame) -> DataFrame:
    """``key`` and ``cost``, the log10 probability of the last byte after the
    others, of every run. ``n_train`` says how often training met it."""
    last = lambda size: f"(shiftleft(1L, 8 * ({size})) - 1)"
    followers = materialize(
        runs.where("n_train > 0").select("key", "n_train", F.explode(F.expr(f"sequence(0, {ORDER})")).alias("length"))
        .groupBy("length", F.expr(f"key & {last('length + 1')}").alias("key")).agg(F.sum("n_train").alias("n")), "followers")
    # Share of a count that new followers take, by length of context: the
    # discount that followers seen once and twice point to.
    seen = {r.length: (r.once, r.twice) for r in followers.groupBy("length").agg(
        F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()}
    # What the followers of a context weigh in the next shorter one is excluded there.
    shorter = F.sum("n").over(Window.partitionBy("length", F.expr(f"key & {last('length')}")))
    contexts = materialize(
        followers.withColumn("shorter", shorter).groupBy("length", F.expr("shiftright(key, 8)").alias("context"))
        .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("shorter").alias("excluded"),
             F.map_from_entries(F.collect_list(F.struct(F.expr("key & 255"), "n"))).alias("followers")), "contexts")
    open_ = runs.select("key", F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("out"), F.lit(0).cast("long").alias("out_kinds"))
    done = []
    for length in range(ORDER, -1, -1):
        once, twice = seen.get(length, (0, 0))
        discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        here = contexts.where(F.col("length") == length).drop("length")
        share = F.when(F.col("n").isNotNull(), F.col("n") - discount).otherwise((F.col("kinds") - F.col("out_kinds")) * discount)
        step = materialize(
            open_.withColumn("context", F.expr(f"shiftright(key, 8) & {last(length)}")).join(here, "context", "left")
            .withColumn("n", F.expr("try_element_at(followers, key & 255)"))
            .select("key", F.col("n").isNotNull().alias("hit"),
                    (F.col("cost") + F.when(F.col("total") > F.col("out"), F.log10(share / (F.col("total") - F.col("out"))))
                     .otherwise(0.0)).alias("cost"),
                    F.coalesce("excluded", "out").alias("out"), F.coalesce("kinds", "out_kinds").alias("out_kinds")), "run-costs")
        done.append(step.where("hit").select("key", "cost"))
        open_ = step.where("NOT hit").drop("hit")
    # A byte that training never met shares the rest with all others of its kind.
    done.append(open_.select("key", (F.col("cost") - F.log10(F.greatest(256 - F.col("out_kinds"), F.lit(1)))).alias("cost")))
    return reduce(DataFrame.unionByName, done)


def _least_held(entries: DataFrame) -> float:
    """A count that at most ``MOST_HELD`` entries reach."""
    level = F.floor(F.log2("n") * 8)
    held, least = 0, float("inf")
    for row in sorted(entries.groupBy(level.alias("level")).agg(F.count("*").alias("size"), F.min("n").alias("least")).collect(), reverse=True):
        held += row["size"]
        if held > MOST_HELD:
            break
        least = row.least
    return least


class HeldEntries:
    """Entries found by hash. Of those that share a slot the last is held there,
    the others in a further, smaller table; so the most frequent should come last."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        self.tables = []
        while len(keys) or not self.tables:
            bits = max(len(keys), 8).bit_length()
            slots = self._slots(keys, len(self.tables), bits)
            held = np.full(1 << bits, np.iinfo(np.int64).max)  # neither a word nor a run
            held[slots] = keys
            lie = held[slots] == keys
            columns = [np.zeros(1 << bits, v.dtype) for v in values]
            for column, v in zip(columns, values):
                column[slots[lie]] = v[lie]
            self.tables.append((bits, held, columns))
            keys, values = keys[~lie], [v[~lie] for v in values]

    @staticmethod
    def _slots(keys: np.ndarray, table: int, bits: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 + 0x632BE59BD9B4E01A * table) % (1 << 64) | 1)
        return ((keys.view(np.uint64) * odd) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Places of the keys not held, and every key's values (0 for those)."""
        missing, found = None, []
        for number, (bits, held, columns) in enumerate(self.tables):
            sought = keys if missing is None else keys[missing]
            slots = self._slots(sought, number, bits)
            lie = held[slots] == sought
            if missing is None:
                found = [np.where(lie, c[slots], c.dtype.type(0)) for c in columns]
                missing = np.flatnonzero(~lie)
            else:
                for values, column in zip(found, columns):
                    values[missing[lie]] = column[slots[lie]]
                missing = missing[~lie]
        return missing, found


def score(docs: DataFrame, held_out) -> DataFrame:
    """Train on the documents where ``held_out`` is false, score all."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(_count_entries(texts), "entry-counts")
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0)).first()
    base = F.log10((F.col("n_train") + 0.5) / (total + 0.5 * (kinds + 1)))
    runs = counts.where("key >= 0")
    costs = materialize(words.select("key", "n", (F.col("n_train") > 0).alias("known"), base.alias("cost")).unionByName(
        runs.select("key", "n", F.lit(False).alias("known")).join(byte_costs(runs), "key")), "entry-costs")
    least = _least_held(costs)
    held = costs.where(F.col("n") >= least).toArrow().sort_by("n")
    keys, known, cost = (held[c].to_numpy() for c in ("key", "known", "cost"))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries_held = HeldEntries(keys, known, cost)
        for batch in batches:
            for part in W.slices(batch, "text", SLICE):
                count, sums, rest, rest_row = part.num_rows, [], [], []
                words, word_row, runs, run_row = _entries(part)
                for entries, row, columns in ((words, word_row, 2), (runs, run_row, 1)):
                    missing, values = entries_held.find(entries)
                    sums += [np.bincount(row, v, minlength=count) for v in values[-columns:]]
                    rest.append(entries[missing])
                    rest_row.append(row[missing])
                rest, rest_row = np.concatenate(rest), np.concatenate(rest_row)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(np.bincount(rest_row, minlength=count))].astype(np.int32)),
                    pa.array(rest[np.argsort(rest_row, kind="stable")]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(np.bincount(word_row, minlength=count)),
                     pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), lists],
                    names=["doc_id", "held_out", "n_tokens", "known", "base", "score", "rest"])

    parts = materialize(texts.mapInArrow(
        score_texts, "doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rest array<long>")
        .withColumn("id", F.monotonically_increasing_id()), "text-scores")
    rare = (parts.select("id", F.explode("rest").alias("key")).join(costs.where(F.col("n") < least), "key").groupBy("id")
            .agg(F.count_if("known").alias("more_known"), F.sum(F.when(F.col("key") < 0, F.col("cost"))).alias("more_base"),
                 F.sum(F.when(F.col("key") >= 0, F.col("cost"))).alias("more_score")))
    both = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    return parts.drop("rest").join(rare, "id", "left").select(
        "doc_id", "held_out", "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("score").alias("score"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; one in five is held out of the training."""
    docs = read_table(spark, source_dir, "documents")
    return score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
