"""Connected components of a link table, found with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_path


def written(rows: DataFrame, label: str = "links") -> DataFrame:
    """Store a step's rows below the checkpoint folder and read them back.

    A checkpoint would take more room, and it would keep the filters of all
    earlier steps as known facts, so that planning slows down with each step.
    """
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node ``u`` with every neighbour ``v`` and the least of all of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked id: columns ``id`` and ``component``, its least id.

    ``links`` has the columns ``a`` and ``b``; repeated, reversed and self links
    do no harm.  Alternating star steps point every node at ever smaller ones:
    larger neighbours move to the least neighbour, then so do smaller ones.  The
    number of steps grows with the logarithm of a component's size, and each
    step is written below the checkpoint folder.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large)
        edges = written(small.select("u", F.col("least").alias("v")).unionByName(
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))).filter("u <> v").distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
