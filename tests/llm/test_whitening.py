import random

import numpy as np
import pytest

from lakestrata.llm.whitening import whiten, whitened_embeddings


def by_hand(rows, by_rows):
    """Whitened vectors without Spark, in fractions where the job is exact."""
    x = np.array([[int(np.floor(64 * c)) + 1000000 for c in v] for v in rows], dtype=object)
    fit = x if by_rows else np.array(sorted({tuple(r) for r in x}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((n * fit - sums) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    white = ((n * x - sums) / n).astype(float) @ directions / np.sqrt(values)
    return n, [int(((n * r - sums) ** 2).sum()) for r in x], white, values / values.sum()


@pytest.mark.parametrize("by_rows", [False, True])
def test_matches_a_fit_without_spark(spark, by_rows):
    rng = random.Random(4)
    rows = [[rng.gauss(0, 1 + d) for d in range(5)] for _ in range(60)]
    rows += [rows[0]] * 40 + [[c + 1e-6 for c in rows[1]]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(rows + odd)],
                                  "vec_id long, embedding array<double>, x string, deviation int")
    fit = whiten(table, components=3, by_rows=by_rows)
    n, deviations, white, shares = by_hand(rows, by_rows)
    assert fit.weight == n and fit.identity_error < 1e-9 and np.allclose(fit.explained, shares[:3])
    assert fit.rows.columns == ["vec_id", "embedding", "x", "deviation", "whitened"]
    found = {r.vec_id: r for r in fit.rows.collect()}
    assert sorted(found) == list(range(len(rows)))
    assert [int(found[i].deviation) for i in range(len(rows))] == deviations
    got = np.array([found[i].whitened for i in range(len(rows))])
    signs = np.sign((got * white[:, :3]).sum(axis=0))
    assert np.allclose(got * signs, white[:, :3])


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.deviation, r.whitened) for r in whiten(table).rows.orderBy("vec_id").collect()] == [
        (1, 0, []), (2, 0, [])]
    flat = spark.createDataFrame([(1, [0.0, 0.5]), (2, [1.0, 0.5])], "vec_id long, embedding array<float>")
    assert sorted(abs(r.whitened[0]) for r in whiten(flat).rows.collect()) == pytest.approx([1, 1])
    assert whiten(table.limit(0)).rows.count() == 0
    assert whiten(table.where("vec_id = 3")).rows.count() == 0


def test_sums_beyond_64_bits_stay_exact(spark):
    table = spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (3, [0.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: int(r.deviation) for r in whiten(table).rows.collect()} == {
        1: (3 * 64 * 10 ** 9) ** 2, 2: (3 * 64 * 10 ** 9) ** 2, 3: 0}


def test_mixed_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        whiten(table)


def test_every_embedding_has_sixteen_components(spark, odd):
    kept = whitened_embeddings(spark, odd)
    assert kept.groupBy("vec_id").count().where("count <> 16").count() == 0
    assert kept.select("vec_id").distinct().count() == spark.read.parquet(f"{odd}/embeddings.parquet").where(
        "embedding is not null and forall(embedding, c -> c is not null and not isnan(c))").count()
