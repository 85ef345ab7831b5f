"""File sinks for the raw, clean and summary layers.

* :func:`write_jsonl` lands raw records as JSON Lines, one partition per
  snapshot, and leaves a previous snapshot untouched when there is nothing
  new to write or the write fails.
* :func:`write_partitioned` writes a table partitioned by a key in one write
  for any number of keys, replacing only the keys present, or the whole table
  as a new version (:mod:`lakestrata.sinks.versions`).
* :func:`write_single` replaces a small result table with one file,
  optionally under a stable file name.
* :func:`export_named` publishes exactly one file per key under a fixed
  name through a per-run staging folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestrata.sinks.versions import check_same_rows, current_folder, publish_version


def partition_column(key: str) -> str:
    """Name of the directory column that mirrors ``key``.

    The key itself stays inside the files: Spark reads an empty directory
    value back as null and may retype values such as ``'001'``, so the
    directory copy serves only for pruning."""
    return f"{key}_part"


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows: int


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_jsonl(df: DataFrame, path: str, text_col: str | None = None,
                partition_by: str | None = None) -> WriteReport:
    """Write rows as JSON Lines and report the row count.

    With ``text_col`` each line is that column's text unchanged (records that
    are already JSON); otherwise every row is encoded with null-valued
    fields kept. With ``partition_by`` only the snapshots present are
    replaced, so a run with no rows writes nothing and leaves its previous
    snapshot in place. Without it, an empty input is detected first and the
    target is not touched; other rows become the snapshot's new version, so a
    write that fails leaves the previous one. :func:`lakestrata.sources.read_jsonl`
    reads either layout.
    """
    if partition_by is None and df.isEmpty():
        return WriteReport(path, 0)
    observed, obs = _observed(df, "jsonl")
    lines = observed if text_col is None else observed.select(text_col, *([partition_by] if partition_by else []))

    def write(folder: str) -> None:
        writer = lines.write.mode("overwrite" if partition_by else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
        if text_col is not None:
            writer.text(folder)
        else:
            writer.option("ignoreNullFields", "false").json(folder)

    if partition_by:
        write(path)
    else:
        publish_version(df.sparkSession, path, write)
    return WriteReport(path, int(obs.get.get("rows", 0)))


def write_partitioned(df: DataFrame, path: str, key: str = "country",
                      replace_all: bool = False, append: bool = False, check: bool = False) -> WriteReport:
    """Write ``df`` partitioned by ``key`` in a single write.

    Only the key values present are replaced (dynamic partition overwrite);
    ``replace_all=True`` publishes a new version of the whole table, which
    leaves the old one readable, and ``append=True`` adds files next to the
    existing ones. With ``check`` a new version is read back and compared with
    ``df`` before it replaces the old one. Rows are rebalanced on the key so most
    keys get one file while adaptive execution splits a hot key over several
    writer tasks instead of serialising it.
    """
    part = partition_column(key)
    staged = df.withColumn(part, F.col(key)).hint("rebalance", part)
    observed, obs = _observed(staged, "partitioned")
    writer = observed.write.partitionBy(part)
    spark = df.sparkSession
    if replace_all:
        def compare(folder: str) -> None:
            check_same_rows(df, spark.read.schema(df.schema).parquet(folder))

        publish_version(spark, path, writer.mode("errorifexists").parquet, compare if check else None)
    elif append:
        writer.mode("append").parquet(current_folder(spark, path))
    else:
        (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(current_folder(spark, path)))
    return WriteReport(path, int(obs.get.get("rows", 0)))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath, jpath.getFileSystem(conf)


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    jvm, conf, jpath, fs = _jvm_fs(spark, folder)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return names


def _publish(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each ``src`` to its ``dst``, replacing a previous ``dst`` in one
    rename. A plain rename is tried first (it refuses to replace a file);
    only when the target exists does the replacing rename of a file context
    run."""
    if not moves:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    first = jvm.org.apache.hadoop.fs.Path(moves[0][1])
    fs = first.getFileSystem(conf)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(first).toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    made = set()
    for src, dst in moves:
        jdst = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(dst))
        parent = jdst.getParent().toString()
        if parent not in made:
            fs.mkdirs(jdst.getParent())
            made.add(parent)
        jsrc = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(src))
        if not fs.rename(jsrc, jdst):
            fc.rename(jsrc, jdst, opts)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder the calling job created in this run; never
    call it on a path that came from an argument or a setting."""
    _, _, jpath, fs = _jvm_fs(spark, folder)
    fs.delete(jpath, True)


def write_single(df: DataFrame, path: str, file_name: str | None = None) -> WriteReport:
    """Replace a small result with a single Parquet file.

    ``repartition(1)`` keeps the stages before it parallel; only the final
    write is one task. With ``file_name`` the file is written to a per-run
    staging folder inside ``path`` and renamed to ``path/file_name``,
    replacing the previous file of that name and nothing else.
    """
    spark = df.sparkSession
    observed, obs = _observed(df.repartition(1), "single")
    if file_name is None:
        observed.write.mode("overwrite").parquet(path)
        return WriteReport(path, int(obs.get.get("rows", 0)))
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    observed.write.mode("errorifexists").parquet(staging)
    files = _data_files(spark, staging)
    if len(files) != 1:
        raise RuntimeError(f"expected one staged file in {staging}, found {len(files)}")
    target = f"{path.rstrip('/')}/{file_name}"
    _publish(spark, [(files[0], target)])
    remove_own_folder(spark, staging)
    return WriteReport(target, int(obs.get.get("rows", 0)))


def export_named(df: DataFrame, path: str, key: str = "country",
                 file_name: str = "part.parquet") -> WriteReport:
    """Publish exactly one file per key value as ``<key dir>/<file_name>``.

    The rows go to a per-run staging folder with one writer task per key,
    each staged key folder must hold exactly one file, and each file is then
    renamed into place, replacing only the file of the same name. Other
    runs' staging folders are neither published nor removed. One file per
    key means a hot key is written by one task.
    """
    spark = df.sparkSession
    part = partition_column(key)
    staging = f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    staged = df.withColumn(part, F.col(key)).repartition(part)
    observed, obs = _observed(staged, "named")
    observed.write.mode("errorifexists").partitionBy(part).parquet(staging)
    jvm, conf, jstaging, fs = _jvm_fs(spark, staging)
    per_key: dict[str, list[str]] = {}
    files = fs.listFiles(jstaging, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        per_key.setdefault(status.getPath().getParent().getName(), []).append(
            status.getPath().toString())
    moves = []
    for key_dir, found in sorted(per_key.items()):
        if len(found) != 1:
            raise RuntimeError(f"expected one file for {key_dir}, found {len(found)}")
        moves.append((found[0], f"{path.rstrip('/')}/{key_dir}/{file_name}"))
    _publish(spark, moves)
    remove_own_folder(spark, staging)
    return WriteReport(path, int(obs.get.get("rows", 0)))
