"""Connected components over an edge table, and tables saved between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_path


def saved(df: DataFrame) -> DataFrame:
    """Compute df once and keep it as a table in the shared checkpoint folder.

    Lost executors then cost no rerun, and Spark knows the table's size when it plans a join.
    """
    place = scratch_path(df.sparkSession, "saved")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge table; component is the component's smallest node.

    Alternates two steps until the edges stop changing: each node's larger neighbours are linked to the
    smallest node it knows, then its smaller ones are. Both are a partial minimum and a join, so a node
    with very many neighbours is spread over tasks. Self-links, repeated links and null ends are ignored.
    """
    now = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u is not null and v is not null and u != v").distinct())
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        now = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        now = now.distinct()
        least = now.groupBy("u").agg(F.min("v").alias("m"))
        linked = now.join(least, "u")
        now = saved(linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .union(least).distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
