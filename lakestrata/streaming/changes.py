"""Streaming jobs over the change feed.

The source is any streaming DataFrame with the change-event columns
(``change_id, id, op, event_time, arrival_time`` and the event fields),
delivered in arrival order. Each job keeps its state in batch logs
(:mod:`lakestrata.streaming.logs`) and a Structured Streaming checkpoint,
so a restart after a stop resumes from the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType, TimestampType)

from lakestrata.functions.text import strip_spaces
from lakestrata.operators.changes import apply_changes, newest_event_per_id
from lakestrata.plans.changes import fold_changes
from lakestrata.sinks.files import write_partitioned
from lakestrata.streaming.logs import read_log, write_batch


@dataclass(frozen=True)
class StreamPaths:
    """Output folder of a streaming job and its checkpoint."""
    output: str
    checkpoint: str

    def log(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def start_foreach_batch(stream: DataFrame, paths: StreamPaths, handler, name: str,
                        available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch with a
    checkpoint; ``available_now`` processes what has landed, then stops."""
    writer = (stream.writeStream.queryName(name).foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --------------------------------------------------------------------------- first sighting counts

SIGHTING = StructType([StructField("arrival_time", TimestampType()), StructField("change_id", LongType()),
                       StructField("country", StringType()), StructField("brewery_type", StringType())])
FIRST_SIGHTING = StructType([StructField("id", StringType()), *SIGHTING.fields,
                             StructField("replaces", BooleanType())])
COUNT_DELTA = StructType([StructField("country", StringType()),
                          StructField("brewery_type", StringType()),
                          StructField("delta", LongType())])


def _first_sightings(upserts: DataFrame) -> DataFrame:
    """Per id of a batch: its earliest upsert so far, kept in the state store.

    ``current_timestamp`` is one fixed time per micro-batch, also when the batch is
    repeated. It marks the events of a batch, so ``is_new`` tells whether the batch
    brought the id's earliest upsert, and ``replaces`` whether the id was known."""
    first = F.min(F.struct(*SIGHTING.names, "batch_time"))
    return (upserts.withColumn("batch_time", F.current_timestamp())
            .groupBy("id").agg(first.alias("first"), F.min("batch_time").alias("known_since"))
            .select("id", *[F.col(f"first.{c}").alias(c) for c in SIGHTING.names],
                    (F.col("known_since") != F.current_timestamp()).alias("replaces"),
                    (F.col("first.batch_time") == F.current_timestamp()).alias("is_new")))


def _count_deltas(firsts: DataFrame, batch_id: int) -> DataFrame:
    """What a batch changes: a new id adds one to its (country, type); an earlier
    upsert arriving late moves the id, subtracting one from the old group."""
    new = firsts.where(F.col("batch_id") == batch_id)
    changes = new.select("country", "brewery_type", F.lit(1).alias("delta"))
    moved = new.where("replaces").select(F.col("id").alias("moved_id"))
    if not moved.isEmpty():
        old = (firsts.where(F.col("batch_id") < batch_id)
               .join(moved, F.col("id").eqNullSafe(F.col("moved_id")), "left_semi")
               .groupBy("id").agg(F.min(F.struct(*SIGHTING.names)).alias("first")))
        changes = changes.unionByName(old.select("first.country", "first.brewery_type", F.lit(-1).alias("delta")))
    return changes.groupBy("country", "brewery_type").agg(F.sum("delta").alias("delta"))


def sighting_counts(deltas: DataFrame) -> DataFrame:
    """Counts per (trimmed country, brewery_type) from summed deltas."""
    return (deltas.groupBy(strip_spaces("country").alias("country"), "brewery_type")
            .agg(F.sum("delta").cast("bigint").alias("brewery_count"))
            .where(F.col("brewery_count") > 0))


def refine_count_stream(events: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Keep each brewery's first upsert with a country (by arrival_time,
    then change_id) and maintain counts per (trimmed country, type).

    Each id's first sighting lives in the state store, so a batch costs in
    proportion to its own size; only a batch with events that arrived before
    known ones looks up what they replace. Batches log new first sightings under
    ``<output>/firsts``, their count deltas under ``<output>/deltas`` and the full
    counts under ``<output>/counts``."""
    spark = events.sparkSession
    firsts_log, deltas_log, counts_log = paths.log("firsts"), paths.log("deltas"), paths.log("counts")
    upserts = events.where((F.col("op") == F.lit("upsert")) & F.col("country").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("is_new").drop("is_new"), firsts_log, batch_id)
        firsts = read_log(spark, firsts_log, FIRST_SIGHTING, up_to=batch_id)
        write_batch(_count_deltas(firsts, batch_id), deltas_log, batch_id)
        all_deltas = read_log(spark, deltas_log, COUNT_DELTA, up_to=batch_id)
        write_batch(sighting_counts(all_deltas), counts_log, batch_id)

    return start_foreach_batch(_first_sightings(upserts), paths, handle, "refine_count", available_now, "update")


def refine_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The counts as of the latest committed batch."""
    return sighting_counts(read_log(spark, paths.log("deltas"), COUNT_DELTA))


# --------------------------------------------------------------------------- clean table from changes


def apply_changes_stream(events: DataFrame, paths: StreamPaths, available_now: bool = True,
                         base: DataFrame | None = None, table_path: str | None = None) -> StreamingQuery:
    """Log each batch's newest event per id. The clean table is the base
    table merged with the newest event per id over the whole log
    (:func:`current_table`), so replaying a batch changes nothing and a
    late, older event never overrides a newer one.

    With ``base`` and ``table_path`` every batch also publishes the merged
    table as a new version there; a batch that stops half-way leaves the
    version before it."""
    newest_log = paths.log("events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(newest_event_per_id(batch), newest_log, batch_id)
        if table_path is not None:
            log = read_log(batch.sparkSession, newest_log, batch.schema, up_to=batch_id).drop("batch_id")
            fold_changes(base, log, table_path)

    return start_foreach_batch(events, paths, handle, "apply_changes", available_now)


def current_table(spark: SparkSession, base: DataFrame, paths: StreamPaths,
                  event_schema: StructType) -> DataFrame:
    """The clean table as of the latest committed batch."""
    log = read_log(spark, paths.log("events"), event_schema).drop("batch_id")
    return apply_changes(base, newest_event_per_id(log))


# --------------------------------------------------------------------------- hourly activity


HOURLY_COUNT = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("op", StringType()), StructField("events", LongType()),
])


def windowed_activity_stream(events: DataFrame, paths: StreamPaths, lateness: str = "2 hours",
                             window: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Count on-time events per hour of event time and op.

    An event is on time when it arrives at most ``lateness`` after its event
    time; later ones go to ``<output>/late``. Events may be delivered in any
    order and redelivered at any time: the state store keeps every change id,
    spread over the cluster, so each event is counted or logged as late exactly
    once. A watermark would bound that state but drop events far out of order.
    Each batch logs its per-window counts; :func:`hourly_activity` sums them.
    """
    on_time = (F.col("arrival_time") - F.col("event_time")) <= F.expr(f"INTERVAL {lateness}")
    deduped = events.dropDuplicates(["change_id"])
    counts_log, late_log = paths.log("counts"), paths.log("late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~on_time), late_log, batch_id)
        w = F.window("event_time", window)
        counts = (batch.where(on_time).groupBy(w.alias("w"), "op")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "op", "events"))
        write_batch(counts, counts_log, batch_id)

    return start_foreach_batch(deduped, paths, handle, "windowed_activity", available_now)


def hourly_activity(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    log = read_log(spark, paths.log("counts"), HOURLY_COUNT)
    return (log.groupBy("window_start", "window_end", "op")
            .agg(F.sum("events").cast("bigint").alias("events")))


def late_events(spark: SparkSession, paths: StreamPaths, event_schema: StructType) -> DataFrame:
    return read_log(spark, paths.log("late"), event_schema).drop("batch_id")


def publish_current_table(spark: SparkSession, base: DataFrame, paths: StreamPaths,
                          event_schema: StructType, table_path: str) -> None:
    """Write the clean table as of the latest committed batch as a
    country-partitioned table at ``table_path`` (a new version; the logs
    stay the source of truth)."""
    write_partitioned(current_table(spark, base, paths, event_schema), table_path,
                      key="country", replace_all=True)
