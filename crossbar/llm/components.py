"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossbar.config import checkpoint_root


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest of u and all its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(smallest, "u").select("u", "v", F.least("u", "least").alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Give every node that has an edge the smallest node it can reach.

    ``edges`` holds two columns of longs. Each turn hangs larger neighbours, then
    smaller ones, under the smallest node in sight; the edge table never grows and
    ends as one star per component. Rows with a null end and loops are ignored;
    no edges give an empty result. Every half of a turn is checkpointed, so plans stay short
    and a lost executor repeats little. Returns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        small = _with_smallest(large)
        current = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
