"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgercast.plans.common import write_table


def _toward_lowest(links: DataFrame) -> DataFrame:
    """``(a, b, lowest)``: each link with the smallest node next to ``a``, itself included."""
    lowest = links.groupBy("a").agg(F.min("b").alias("lowest"))
    return links.join(lowest, "a").withColumn("lowest", F.least("lowest", "a"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_toward_lowest(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    pairs = _toward_lowest(links)
    return (pairs.select(F.col("b").alias("a"), F.col("lowest").alias("b"))
            .unionByName(pairs.select("a", F.col("lowest").alias("b")))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a long, b long)``.

    ``component`` is the smallest node reachable.  Alternates large-star and
    small-star steps, which turn every component into one star around its
    smallest node in logarithmically many steps; each step's links are written
    to the shared folder, so the plan stays short and survives lost executors.
    Self-links and null ends are ignored; an empty table gives an empty result.
    """
    spark = links.sparkSession
    links = write_table(spark, links.where("a != b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        links = write_table(spark, _small_star(_large_star(links)), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
