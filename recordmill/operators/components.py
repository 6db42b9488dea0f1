"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import job_folder


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    spark = edges.sparkSession
    path = job_folder(spark, "recordmill", f"edges-{uuid.uuid4().hex}")
    edges.write.parquet(path)
    out = spark.read.schema(edges.schema).parquet(path)
    mark = out.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    return out, tuple(mark)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that an edge names.

    ``edges`` has two columns of one type that can be ordered; direction,
    repeated edges and loops do not matter, and edges with a null end are
    ignored. Large-star and small-star steps alternate until nothing changes:
    the number of rounds grows with the logarithm of the longest chain. No step
    gathers a node's neighbours in one place, so a node may have any number.
    """
    a, b = edges.columns
    links = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, mark = _stored(links)
    while True:
        # Large star: every larger neighbour of a node points to the node's smallest neighbour.
        both = links.union(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = both.join(lowest, "node").where(F.col("component") > F.col("node")).select(
            F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct()
        loops = links.where(F.col("node") == F.col("component"))
        # Small star: a node and its smaller neighbours point to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        joined = large.join(lowest, "node")
        small = joined.select("node", F.col("low").alias("component")).union(
            joined.where(F.col("component") > F.col("low")).select(F.col("component").alias("node"),
                                                                   F.col("low").alias("component")))
        before = mark
        links, mark = _stored(small.union(loops).distinct())
        if mark == before:
            break
    roots = links.select(F.col("component").alias("node"), "component")
    return links.union(roots).groupBy("node").agg(F.min("component").alias("component"))
