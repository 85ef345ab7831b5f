"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakestrata.session import scratch_path
from lakestrata.sinks.files import remove_own_folder


def materialize(df: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Write a result once to shared storage and read it back. Later steps
    start from the files, so a lost executor costs no recomputation, and the
    optimizer knows the table's true size when it picks a join."""
    return _write_and_read(df, scratch_path(df.sparkSession, purpose), codec)


def _write_and_read(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """A materialized result whose files go when the block ends. What is derived
    from it must be written by then."""
    path = scratch_path(df.sparkSession, purpose)
    try:
        yield _write_and_read(df, path)
    finally:
        remove_own_folder(df.sparkSession, path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if previous is None else spark.conf.set(name, previous)


def small_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> AbstractContextManager[None]:
    """Hand Python functions about ``most_bytes`` at once in the jobs that run inside.
    Each running task holds its batch several times, in the JVM and in Python."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each job inside as soon as it ends. Otherwise they
    stay on disk until the driver happens to collect its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
