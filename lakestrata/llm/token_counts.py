"""Counts the tokens of every document in flat token files without an index.

The files hold ids of two bytes, documents one after the other, each closed by an
end id. Read in order of their paths, they form one stream, and a document may
run over any number of files. Each file is searched for the end id at once and
reports what it found and what it left open. A prefix scan over those reports,
one short row per file, gives every file its place in the stream and the length
of the document that reaches into it.

Files are read whole, so cut them to at most a few hundred megabytes; where the
cuts fall does not matter as long as ids stay whole. Defined results: documents
without tokens count 0, and a last document without an end id has ``closed``
false. No files give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lakestrata.llm.tables import materialize


def _search(end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), dtype="<u2") if content.is_valid else np.zeros(0, "<u2")
                ends = np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["path", "n_ids", "ends"])
    return run


def count_tokens(spark: SparkSession, folder: str, end_id: int, pattern: str = "*") -> DataFrame:
    """One row per document: its number in the stream, the position of its
    first id, its tokens without the end id, and whether it was closed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    found = materialize(files.mapInArrow(_search(end_id), "path string, n_ids long, ends array<long>"), "token-ends")
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    reports = found.select("path", "n_ids", F.size("ends").cast("long").alias("n_ends"), F.element_at(
        F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    placed = (reports.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
              .withColumn("number", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)))
              .withColumn("after", F.col("start") + F.col("last") + 1)
              .withColumn("open", F.coalesce(F.max("after").over(earlier), F.lit(0)))
              .select("path", "start", "number", "open"))
    closed = (found.join(placed, "path")
              .select("number", "open", "start", "ends", F.posexplode("ends").alias("nth", "end"))
              .withColumn("first", F.when(F.col("nth") == 0, F.col("open"))
                          .otherwise(F.col("start") + F.expr("get(ends, nth - 1)") + 1))
              .select((F.col("number") + F.col("nth")).alias("document"), "first",
                      (F.col("start") + F.col("end") - F.col("first")).alias("n_tokens"), F.lit(True).alias("closed")))
    total = (reports.agg(F.sum("n_ids").alias("n"), F.sum("n_ends").alias("document")))
    last = (placed.join(reports, "path").agg(F.max(F.coalesce(F.col("start") + F.col("last") + 1, F.lit(0))).alias("first")))
    n, documents = total.first()
    begun = last.first().first or 0
    rest = [(documents, begun, n - begun, False)] if n and n > begun else []
    return closed.unionByName(spark.createDataFrame(rest, closed.schema))
