"""Batch logs: the storage behind the streaming jobs.

Each micro-batch writes its contribution under ``<log>/batch_id=<n>`` with
dynamic partition overwrite. Structured Streaming replays a batch with the
same id and the same data after a restart, so a replayed batch replaces its
own partition and nothing is lost or counted twice. The current state of a
job is a grouped read over its log (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Replace batch ``batch_id`` of the log with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast(LongType()))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(log_path))


def log_exists(spark: SparkSession, log_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(log_path)
    return path.getFileSystem(conf).exists(path)


def read_log(spark: SparkSession, log_path: str, schema: StructType,
             up_to: int | None = None) -> DataFrame:
    """All batches of a log (optionally up to a batch id), with ``batch_id``."""
    full = StructType(list(schema.fields)).add("batch_id", LongType())
    if not log_exists(spark, log_path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", log_path).parquet(log_path)
    return df if up_to is None else df.where(F.col("batch_id") <= F.lit(up_to))
