"""Deals documents into shards of equal counts and keeps linked ones together.

Documents with the same link value are neighbours, for example all copies of a
text. Each document starts in a random shard. Then labels propagate in rounds: the
members of a link move to the shard that already holds most of their neighbours,
as far as that shard has room. Documents without neighbours fill up what is left,
so every shard ends with the same count, give or take one.

Only DataFrame functions are used. The members of a link move in up to 256 portions,
drawn at random. A portion is one row, whatever it counts, so a link that holds a third
of all documents is no more work than others; it spreads over as few shards as can take
it. The driver sees a few numbers for each shard.

Defined results: a null link value means no neighbours. Repeated rows are placed each
for itself. Input columns named like a result are replaced by it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

PORTIONS = 256
#: Steps in which moves into a shard are admitted until it is full.
STEPS = 1024
#: Ranges in which the places of a shard are numbered side by side.
RANGES = 4096
RESULTS = ["shard", "slot"]


def _pick(values: list[int], at: Column) -> Column:
    """The entry of a short list that a column asks for."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at.cast("int") + 1)


def _bucket(count: int, *parts: str | Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(count)).cast("int")


def _running(counts: DataFrame, key: str, order: str, upto: int) -> Column:
    return F.coalesce(F.sum("n").over(
        Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, upto)), F.lit(0))


def admitted_moves(placed: DataFrame, room: list[int], seed: int) -> DataFrame:
    """Portions that move, with their ``target``, within the room of each shard.

    A link prefers the shard with most of its members among those with room; a hash
    settles ties alike for all of its portions. A portion moves only to a shard that its
    link prefers to the present one, so no two swap for ever. Small links are admitted as
    one, large ones by portion.
    """
    held = placed.groupBy("link", "shard").agg(F.sum("n").alias("held")).select(
        "link", "shard", F.struct("held", F.xxhash64("link", "shard").alias("tie"), "shard").alias("pull"))
    best = held.where(_pick(room, F.col("shard")) > 0).groupBy("link").agg(F.max("pull").alias("best"))
    wanted = (placed.join(held, ["link", "shard"]).join(best, "link").where(F.col("pull") < F.col("best"))
              .select("link", "portion", "n", F.col("best.shard").alias("target"),
                      F.when(F.col("members") * 100 > _pick(room, F.col("best.shard")),
                             _bucket(STEPS, "link", "portion", F.lit(seed)))
                      .otherwise(_bucket(STEPS, "link", F.lit(seed))).alias("step")))
    steps = wanted.groupBy("target", "step").agg(F.sum("n").alias("n"))
    open_steps = (steps.withColumn("upto", _running(steps, "target", "step", 0))
                  .where(F.col("upto") <= _pick(room, F.col("target"))).select("target", "step"))
    return wanted.join(F.broadcast(open_steps), ["target", "step"]).select("link", "portion", "target")


def propagate(portions: DataFrame, capacity: list[int], rounds: int) -> DataFrame:
    """Move portions (``link, portion, members, n, shard``) until none gains by it."""
    placed = materialize(portions, "shard-labels")
    for seed in range(rounds):
        counts = dict(placed.groupBy("shard").agg(F.sum("n")).collect())
        room = [max(most - counts.get(shard, 0), 0) for shard, most in enumerate(capacity)]
        moves = materialize(admitted_moves(placed, room, seed), "shard-moves")
        if moves.isEmpty():
            break
        placed = materialize(
            placed.join(moves, ["link", "portion"], "left")
            .withColumn("shard", F.coalesce("target", "shard")).drop("target"), "shard-labels")
    return placed


def number_places(seats: DataFrame, capacity: list[int]) -> DataFrame:
    """Give every row a ``slot`` in its shard, and rows without one both.

    ``seats`` has a unique ``row`` and a ``shard`` that is null for rows that may go
    anywhere. They take the places left in order of shards, as do rows of a shard
    that holds more than its capacity.
    """
    free = len(capacity)
    seats = seats.withColumns({"shard": F.coalesce("shard", F.lit(free)), "range": _bucket(RANGES, "row", F.lit(1))})
    ranges = materialize(seats.groupBy("shard", "range").agg(F.count("*").alias("n")), "shard-ranges")
    counts = dict(ranges.groupBy("shard").agg(F.sum("n")).collect())
    held = [min(counts.get(shard, 0), most) for shard, most in enumerate(capacity)]
    spare = [counts.get(shard, 0) - taken for shard, taken in enumerate(held)]
    queue = list(accumulate(spare, initial=counts.get(free, 0)))[:free]
    starts = list(accumulate((most - taken for most, taken in zip(capacity, held)), initial=0))[:free]

    before = F.broadcast(ranges.withColumn("before", _running(ranges, "shard", "range", -1)).drop("n"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("shard", "range").orderBy("row")) - 1
    ranked = seats.join(before, ["shard", "range"]).withColumn("rank", rank)
    waits = F.when(F.col("shard") == free, F.col("rank")).when(
        F.col("rank") >= _pick([*held, 0], F.col("shard")),
        _pick([*queue, 0], F.col("shard")) + F.col("rank") - _pick([*held, 0], F.col("shard")))
    target = sum((F.col("waits") >= start).cast("int") for start in starts) - 1
    return (ranked.withColumn("waits", waits)
            .withColumn("target", F.coalesce(target, "shard"))
            .withColumn("slot", F.when(F.col("waits").isNull(), F.col("rank")).otherwise(
                _pick(held, F.col("target")) + F.col("waits") - _pick(starts, F.col("target"))))
            .withColumn("shard", F.col("target")).drop("range", "before", "rank", "waits", "target"))


def shard(docs: DataFrame, link: Column, shards: int = 16, rounds: int = 40) -> DataFrame:
    """Add ``shard`` and ``slot``, counted from 0 without gaps, to every row.

    All given columns are written once to shared storage; leave out long texts.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in RESULTS]).alias("own")
    rows = materialize(docs.select(own, link.alias("link"), F.monotonically_increasing_id().alias("row")), "rows-to-shard")
    rows = rows.withColumn("portion", _bucket(PORTIONS, "row"))
    total = rows.count()
    capacity = [total // shards + (number < total % shards) for number in range(shards)]
    portions = rows.where("link IS NOT NULL").groupBy("link", "portion").agg(F.count("*").alias("n"))
    links = portions.groupBy("link").agg(F.sum("n").alias("members")).where("members > 1")
    placed = propagate(portions.join(links, "link").withColumn("shard", F.col("portion") % shards), capacity, rounds)
    seats = materialize(rows.join(placed.select("link", "portion", "shard"), ["link", "portion"], "left")
                        .select("own", "row", "shard"), "shard-seats")
    return number_places(seats, capacity).select("own.*", *RESULTS)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal counts; equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"))
    return shard(docs, F.col("link")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
