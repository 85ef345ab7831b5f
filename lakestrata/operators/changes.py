"""Change-feed operators: redelivery removal, newest event per key, and the
merge of events into a clean table.

An id's newest event is the one with the greatest ``event_time``, ties to
the greatest ``change_id``; arrival order never matters, so a late event
cannot override a newer one. The merge is a pure function of the base table
and the newest event per id, which makes it idempotent: merging the same
events again, or in another batching, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.text import strip_spaces
from lakestrata.session import checkpoint_root

# Fields an upsert event carries; the rest of a row comes from the base table.
EVENT_FIELDS = ["name", "brewery_type", "city", "state_province", "country", "website_url"]
BASE_FIELDS = ["address_1", "postal_code", "longitude", "latitude", "phone"]
MERGED_COLUMNS = ["id", "name", "brewery_type", "address_1", "city", "state_province",
                  "postal_code", "country", "longitude", "latitude", "phone", "website_url", "updated_at"]


def newest_event_per_id(changes: DataFrame) -> DataFrame:
    """The newest event of each id (greatest event_time, then change_id).

    Redelivered copies are identical rows, so picking one row per id needs
    no separate deduplication."""
    w = Window.partitionBy("id").orderBy(F.col("event_time").desc(), F.col("change_id").desc())
    return (changes.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def apply_changes(current: DataFrame, newest: DataFrame) -> DataFrame:
    """Apply each id's newest event to the clean table.

    The event applies when it is later than the id's latest ``updated_at``
    (or the id is absent) and, for an upsert, carries a country. A delete
    removes every row of the id; an upsert replaces them with one row whose
    event fields come from the event (country trimmed of U+0020) and whose
    other fields come from the id's latest base row (ties: smallest country,
    name, then those fields in order). Its ``updated_at`` is the event's time,
    so merging the same events into the result changes nothing. Rows of other
    ids, null ids included, are unchanged.
    """
    # Events are few beside the table; only rows they may touch are ranked.
    checkpoint_root(current.sparkSession)
    newest = newest.checkpoint()
    latest_base = (current.join(newest.select("id"), "id", "left_semi")
                   .withColumn("_rank", F.row_number().over(
                       Window.partitionBy("id").orderBy(
                           F.col("updated_at").desc(),
                           *[F.col(c).asc_nulls_first() for c in ("country", "name", *BASE_FIELDS)])))
                   .where(F.col("_rank") == 1)
                   .select("id", F.col("updated_at").alias("_base_updated_at"),
                           *[F.col(c).alias(f"_base_{c}") for c in BASE_FIELDS]))
    candidates = newest.join(latest_base, "id", "left")
    applies = ((F.col("_base_updated_at").isNull() | (F.col("event_time") > F.col("_base_updated_at")))
               & ((F.col("op") == F.lit("delete")) | F.col("country").isNotNull()))
    # Both the removal of old rows and the new rows read the applied events;
    # checkpointing them computes the event side once and cuts its lineage.
    applied = candidates.where(applies).checkpoint()
    upserts = applied.where(F.col("op") != F.lit("delete")).select(
        "id", "name", "brewery_type", *[F.col(f"_base_{c}").alias(c) for c in BASE_FIELDS],
        "city", "state_province", strip_spaces("country").alias("country"), "website_url",
        F.col("event_time").alias("updated_at"))
    touched = applied.select("id")
    untouched = current.join(touched, "id", "left_anti")
    return untouched.select(*MERGED_COLUMNS).unionByName(upserts.select(*MERGED_COLUMNS))
