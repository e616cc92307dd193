"""Reachability over directed links held as rows (source, target).

Every step is a join with one row for each link or found pair, and is checkpointed, so a long search
neither grows its plan nor starts over when an executor is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _between(links: DataFrame) -> DataFrame:
    """The links that lead from a target to a source of other links; only those can be part of a ring."""
    count = links.count()
    while count:
        sources = links.select(F.col("source").alias("target")).distinct()
        targets = links.select(F.col("target").alias("source")).distinct()
        links = links.join(targets, "source", "left_semi").join(sources, "target", "left_semi").select("source", "target").checkpoint()
        count, before = links.count(), count
        if count == before:
            break
    return links


def _least_reaching(links: DataFrame) -> DataFrame:
    """(node, least) for every node of `links`: the smallest node that leads to it, itself included."""
    nodes = links.select(F.col("source").alias("node")).union(links.select("target")).distinct()
    least, moved = nodes.withColumn("least", F.col("node")).checkpoint(), 1
    while moved:
        passed = links.join(least, F.col("source") == F.col("node")).groupBy("target").agg(F.min("least").alias("passed"))
        joined = least.join(passed, F.col("node") == F.col("target"), "left")
        after = joined.select("node", F.least("least", "passed").alias("least"), (F.col("passed") < F.col("least")).alias("moved")).checkpoint()
        moved, least = after.where("moved").count(), after.select("node", "least")
    return least


def find_rings(links: DataFrame) -> DataFrame:
    """(node, ring) for every node on a ring of `links`: nodes that lead to each other share a ring, named by the smallest.

    The smallest node leading to some node is led to by no smaller one. The nodes that it leads to
    and that lead back to it are its ring, even if that is the node alone. These go, and the search repeats on what is left.
    """
    rings = []
    left = _between(links.where("source != target").distinct().checkpoint())
    while left.count():
        least = _least_reaching(left)
        inside = (
            left.join(least.select(F.col("node").alias("source"), F.col("least").alias("ring")), "source")
            .join(least.select(F.col("node").alias("target"), F.col("least").alias("other")), "target")
            .where("ring = other")
            .select("source", "target", "ring")
            .checkpoint()
        )
        found = least.where("node = least").select("node", F.col("least").alias("ring"))
        reached = newest = found
        while newest.count():
            back = inside.join(newest.select(F.col("node").alias("target"), "ring"), ["target", "ring"]).select(F.col("source").alias("node"), "ring").distinct()
            newest = back.join(reached, ["node", "ring"], "left_anti").checkpoint()
            reached = reached.union(newest).checkpoint()
        rings.append(reached)
        gone = reached.select("node")
        left = _between(left.join(gone, F.col("source") == F.col("node"), "left_anti").join(gone, F.col("target") == F.col("node"), "left_anti").checkpoint())
    if not rings:
        return links.select(F.col("source").alias("node"), F.col("source").alias("ring")).limit(0)
    every = reduce(DataFrame.union, rings)
    return every.join(every.groupBy("ring").count().where("count > 1").select("ring"), "ring", "left_semi").select("node", "ring")


def reachable_pairs(links: DataFrame) -> DataFrame:
    """Every (source, target) joined by one link or more; `links` must hold no ring.

    Each round extends only the pairs that the round before found.
    """
    links = links.distinct().checkpoint()
    pairs = newest = links
    while newest.count():
        steps = newest.withColumnRenamed("target", "middle").join(links.withColumnRenamed("source", "middle"), "middle")
        newest = steps.select("source", "target").distinct().join(pairs, ["source", "target"], "left_anti").checkpoint()
        pairs = pairs.union(newest)
    return pairs
