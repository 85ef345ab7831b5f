"""Whitens embeddings with a covariance in which repeated vectors can count once.

Entries are rounded to steps of 1/64, and rows with the same rounded vector
are grouped. The covariance is fitted to the distinct vectors, each weighing 1 or
as much as it has rows: every task centres its vectors and multiplies them into
one small matrix, and the matrices are summed. The driver holds that sum only, a
square of the number of dimensions. Each distinct vector is then projected on
the leading eigenvectors once, and its rows look the result up.

A vector that many rows share is sent to all tasks instead of sending its rows to
one; no more than a thousand vectors can each have a thousandth of the rows.

Defined results: rows whose vector is null, empty, or holds null, NaN or infinite
entries are left out. Repeated rows stay. Directions in which the vectors do not
differ cannot be scaled and have no component, so ``whitened`` may be shorter than
asked for. Vectors of different lengths raise a ValueError. Input columns named
like a result are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakestrata.llm.tables import materialize
from lakestrata.sources.tables import read_table

STEPS = 64
OFFSET = 1_000_000
RESULTS = ["deviation", "whitened"]
#: Vectors with more than this share of the rows are looked up in every task.
COMMON_SHARE = 1000


@dataclass(frozen=True)
class Whitening:
    """Rows with their whitened vectors, and the fit behind them."""
    rows: DataFrame
    weight: int
    explained: list[float]
    identity_error: float


def rounded(vector: str) -> Column:
    """The vector in whole steps of 1/64, moved into the positive numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)


def is_whole(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added(partials: DataFrame, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """The sum of the tasks' partial results, one row each of a small matrix."""
    total = np.zeros(shape, dtype)
    cells = partials.select("row", F.posexplode("entries").alias("place", "entry"))
    for row, place, entry in cells.groupBy("row", "place").agg(F.sum("entry")).collect():
        total[row, place] = entry
    return total


def covariance(vectors: DataFrame, column: str, weight: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Sum of the weights, weighted sums by dimension, and the covariance.

    Sums of whole numbers are exact. Vectors are centred before they are
    multiplied, so no digits are lost to a large common mean.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()
    dtype = np.int64 if kind == "bigint" else np.float64
    bounds = vectors.agg(F.sum(weight), F.min(F.size(column)), F.max(F.size(column))).first()
    n, size = bounds[0] or 0, bounds[2] or 0
    if bounds[1] != bounds[2]:
        raise ValueError(f"vectors have between {bounds[1]} and {bounds[2]} entries")

    def add_up(batches):
        total = np.zeros(size, dtype)
        for batch in batches:
            total += batch.column("weight").to_numpy() @ _matrix(batch.column("vector"))
        yield pa.RecordBatch.from_pydict({"row": pa.array([0], pa.int32()), "entries": [total]})

    narrow = vectors.select(F.col(column).alias("vector"), F.col(weight).alias("weight"))
    sums = _added(narrow.mapInArrow(add_up, f"row int, entries array<{kind}>"), (1, size), dtype)[0]

    def multiply(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = (n * _matrix(batch.column("vector")) - sums) / n
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(size), pa.int32()), "entries": list(total)})

    products = _added(narrow.mapInArrow(multiply, "row int, entries array<double>"), (size, size), np.float64)
    return n, sums, products / max(n, 1)


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16,
           by_rows: bool = False) -> Whitening:
    """Add ``whitened``, the leading components by falling variance, and
    ``deviation``, the squared distance from the mean times the squared weight.

    The fit weighs each distinct vector once, or with ``by_rows`` by its rows.
    """
    own = [c for c in vectors.columns if c not in RESULTS or c == vector]
    rows = (vectors.where(is_whole(vector))
            .select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("own"), rounded(vector).alias("x")))
    distinct = materialize(
        rows.groupBy("x").agg(F.count("*").alias("copies"))
        .withColumn("weight", F.col("copies") if by_rows else F.lit(1).cast("long")), "distinct-vectors")
    n, sums, spread = covariance(distinct, "x", "weight")
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1], directions[:, ::-1]
    real = values > len(values) * np.finfo(float).eps * max(values.max(initial=0.0), 0.0)
    count = min(components, int(real.sum()))
    scaled = directions[:, :count] / np.sqrt(values[:count])

    def project(batches):
        for batch in batches:
            centred = n * _matrix(batch.column("x")) - sums
            if len(centred) and float(np.abs(centred).max()) ** 2 * len(sums) >= 2 ** 63:
                squares = [sum(y * y for y in row) for row in centred.tolist()]
            else:
                squares = (centred * centred).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), batch.column("weight"),
                 pa.array(squares, pa.decimal128(38, 0)),
                 pa.array(list(centred / n @ scaled), pa.list_(pa.float64()))],
                names=["x", "copies", "weight", *RESULTS])

    done = materialize(distinct.mapInArrow(
        project, "x array<bigint>, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>"),
        "whitened-vectors")
    error = np.abs(covariance(done, "whitened", "weight")[2] - np.eye(count)).max(initial=0.0)

    total = done.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") * COMMON_SHARE > total
    common = F.broadcast(done.where(is_common).select("x", *RESULTS))
    rare = done.where(~is_common).select("x", *RESULTS)
    found = rows.join(common, "x").unionByName(
        rows.join(common.select("x"), "x", "left_anti").join(rare, "x"))
    share = values[:count] / max(np.trace(spread), np.finfo(float).tiny)
    return Whitening(found.select("own.*", *RESULTS), n, share.tolist(), float(error))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per embedding and component, with the fit's quality."""
    fit = whiten(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    shares = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return (fit.rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                            F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.weight).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("place")].alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))
