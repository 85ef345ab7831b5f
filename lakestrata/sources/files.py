"""File sources: JSON Lines snapshots and key-partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.sinks.files import partition_column
from lakestrata.sinks.versions import current_folder


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a JSON Lines snapshot, of a versioned one the newest version. Without a schema Spark infers one from all
    lines (an extra job); with one the scan is a single pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(current_folder(spark, path))


def read_partitioned(spark: SparkSession, path: str, key: str = "country",
                     value: str | None = None, schema: StructType | None = None,
                     merge_schema: bool = False) -> DataFrame:
    """Read a table written by :func:`lakestrata.sinks.write_partitioned`.

    The partition directory column is only used for pruning; the key's exact
    value is the copy stored inside the files, so values such as ``''`` or
    ``'001'`` come back unchanged. With ``value`` only that key's directory
    is listed and read. Of a versioned table the newest version is read.
    """
    path = current_folder(spark, path)
    part = partition_column(key)
    reader = spark.read.option("basePath", path)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is not None:
        full = StructType(list(schema.fields))
        if part not in full.fieldNames():
            full = full.add(part, "string")
        reader = reader.schema(full)
    df = reader.parquet(path)
    if value is not None:
        df = df.where(partition_filter(part, value)).where(F.col(key) == F.lit(value))
    return df.drop(part)


def partition_filter(part: str, value: str) -> Column:
    # Spark stores an empty partition value as its null directory.
    if value == "":
        return F.col(part).isNull()
    return F.col(part) == F.lit(value)
