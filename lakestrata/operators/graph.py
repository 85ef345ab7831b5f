"""Connected components of nodes linked in pairs or through shared values.

Edges are rewired towards the smallest node around them, alternately from the
larger and the smaller end, until every component is a star around its smallest
node. A chain of n nodes takes about log(n) rounds. No pairs are built from a
value shared by many nodes: each of them is linked to the smallest one only.
Every round is written to the shared scratch folder, which cuts the lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import scratch_path

log = logging.getLogger(__name__)


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_pairs(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` of all nodes in the pairs (``a``, ``b``) of two
    different nodes each; ``component`` is the smallest node reachable."""
    edges = _written(pairs.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct())
    state, rounds = None, 0
    while True:
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, m))"), F.expr("bit_xor(xxhash64(m, v, 1))")).first()
        if found == state:
            break
        state, rounds = found, rounds + 1
        both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
        least = both.groupBy("v").agg(F.min("m").alias("near")).select("v", F.least("v", "near").alias("near"))
        outer = both.join(least, "v").where("m > v").select(F.col("m").alias("v"), F.col("near").alias("m")).distinct()
        least = outer.groupBy("v").agg(F.min("m").alias("near"))
        inner = outer.join(least, "v").where("m > near").select(F.col("m").alias("v"), F.col("near").alias("m"))
        edges = _written(inner.unionByName(least.select("v", F.col("near").alias("m"))).distinct())
    log.info("connected components settled after %d rounds", rounds)
    return (edges.select(F.col("v").alias("node"), F.col("m").alias("component"))
            .unionByName(edges.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()))


def connected_components(edges: DataFrame, node: str = "id", via: str = "key") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``, where
    ``component`` is the smallest node of its component (code-point order
    for strings)."""
    links = (edges.where(F.col(node).isNotNull() & F.col(via).isNotNull())
             .select(F.col(node).alias("b"), F.col(via).alias("k")).distinct())
    first = links.groupBy("k").agg(F.min("b").alias("a"))
    linked = link_pairs(links.join(first, "k").where("a < b").select("a", "b"))
    nodes = links.select(F.col("b").alias("node")).distinct()
    return nodes.join(linked, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
