"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node id that each linked node can reach, as (node, component).

    ``links`` has two columns of the same integer type, in either direction;
    rows with a null and links of a node to itself are ignored, and nodes that
    occur in no other link are not listed.

    Alternates two steps until the links stop changing: every node passes its
    larger neighbours, then its smaller ones, to the smallest node around it.
    The links then form one star per component. Chains halve in each round, so
    the number of rounds grows with the logarithm of the longest path. Each
    round is written to the shared folder and reread, which keeps the plan of
    every round the same size and survives a lost executor.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    state = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    before = None
    turn = 0
    while True:
        path = f"{folder}/round-{turn}"
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        now = state.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return state
        before = now
        state = _to_smaller(_to_smallest_around(state))
        turn += 1


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among itself and its neighbours."""
    lowest = links.groupBy("node").agg(F.min("component").alias("_low"))
    return (
        links.join(lowest.withColumnRenamed("node", "_hub"), F.col("component") == F.col("_hub"), "left")
        .select("node", F.coalesce("_low", "component").alias("component"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("component").alias("_low"))
    moved = links.join(lowest, "node").where(F.col("component") != F.col("_low"))
    return (
        lowest.select("node", F.col("_low").alias("component"))
        .union(moved.select(F.col("component").alias("node"), F.col("_low").alias("component")))
        .distinct()
    )
