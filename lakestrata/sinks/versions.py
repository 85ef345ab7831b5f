"""Stored tables that are replaced as a whole, without a moment in which they are gone.

A new version is written to a folder of its own beside the old one and checked.
Only then a small numbered pointer file names it as the current one. Readers follow
the pointer with the highest number, so a write that stops at any point leaves them
with the old version. Old versions stay readable until their owner removes them.

Two writers that start from the same version cannot both publish: the second one's
pointer exists already, and it fails instead of hiding the first one's rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_versions"


class VersionConflict(RuntimeError):
    """Another writer published a version first."""


class VersionCheckError(RuntimeError):
    """A written version does not hold what it should; the old one stays."""


@dataclass(frozen=True)
class Version:
    number: int
    folder: str


def _hadoop(spark: SparkSession, path: str):
    fs_package = spark.sparkContext._jvm.org.apache.hadoop.fs
    jpath = fs_package.Path(path)
    return fs_package, jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All published versions, oldest first; empty for an unversioned folder."""
    fs_package, pointers, fs = _hadoop(spark, f"{root.rstrip('/')}/{POINTERS}")
    if not fs.exists(pointers):
        return []
    found = []
    for status in fs.listStatus(pointers):
        name = status.getPath().getName()
        if name.isdigit():
            stream = fs.open(status.getPath())
            found.append(Version(int(name), f"{root.rstrip('/')}/{stream.readUTF()}"))
            stream.close()
    return sorted(found, key=lambda v: v.number)


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds a table's rows now: its newest version, or the
    table's own folder when it has none."""
    published = versions(spark, root)
    return published[-1].folder if published else root.rstrip("/")


def _point_to(spark: SparkSession, root: str, version: Version) -> None:
    base = f"{root.rstrip('/')}/{POINTERS}"
    fs_package, target, fs = _hadoop(spark, f"{base}/{version.number:010d}")
    draft = fs_package.Path(f"{base}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeUTF(version.folder.rsplit("/", 1)[1])
    stream.close()
    target = fs.makeQualified(target)
    context = fs_package.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), target, no_options)
    except Exception as error:
        if fs.exists(target):
            raise VersionConflict(f"version {version.number} of {root} was published by another writer") from error
        raise


def publish_version(spark: SparkSession, root: str, write: Callable[[str], None],
                    check: Callable[[str], None] | None = None) -> Version:
    """Let ``write(folder)`` fill a new version and make it the current one.

    ``check(folder)`` runs in between and raises to refuse it.
    """
    published = versions(spark, root)
    number = published[-1].number + 1 if published else 1
    version = Version(number, f"{root.rstrip('/')}/version-{number:010d}-{uuid.uuid4().hex}")
    write(version.folder)
    if check is not None:
        check(version.folder)
    _point_to(spark, root, version)
    return version


def fingerprint(df: DataFrame, columns: list[str]) -> tuple:
    """Row count and two sums of row hashes. Tables with the same rows, in any
    order, have the same fingerprint; others differ but for a chance of 2**-100."""
    values = [part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def check_same_rows(expected: DataFrame, written: DataFrame) -> None:
    """Raise unless both tables hold the same rows."""
    wanted, found = (fingerprint(df, expected.columns) for df in (expected, written))
    if wanted != found:
        raise VersionCheckError(f"{found[0]} rows were written and {wanted[0]} expected, or their values differ")
