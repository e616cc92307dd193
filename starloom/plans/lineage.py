"""Which foundations are adopted: models made from a base model, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.graph import find_rings, reachable_pairs

BASE_TAG = "base_model:"


def base_links(tagged: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct (source, target) for each model and a base that its tags or its card names.

    Empty names and the model itself are no bases.
    """
    tags = tagged.select(F.col("model_id").alias("source"), F.explode("tags_raw").alias("tag")).where(F.startswith("tag", F.lit(BASE_TAG)))
    named = tags.select("source", F.substring("tag", len(BASE_TAG) + 1, 1 << 30).alias("target"))
    listed = cards.select(F.col("model_id").alias("source"), F.explode("base_models").alias("target"))
    return named.union(listed).where("target != '' and target != source").distinct()


def base_model_lineage(tagged: DataFrame, cards: DataFrame) -> DataFrame:
    """One row for each base that a staged model derives from, with its direct and all derived models and their downloads.

    Models that derive from each other form a ring. It counts as one node while links are followed, so
    a ring of any size costs one pair for each model outside. Its members then derive from each other, but not from themselves.
    """
    links = base_links(tagged, cards).checkpoint()
    rings = find_rings(links).checkpoint()

    def merged(rows: DataFrame, column: str) -> DataFrame:
        """`rows` with the ring's name in place of its members'."""
        return rows.join(rings.select(F.col("node").alias(column), "ring"), column, "left").withColumn(column, F.coalesce("ring", column)).drop("ring")

    between = merged(merged(links, "source"), "target").where("source != target").select("source", "target")
    models = tagged.select("model_id", F.col("downloads_count").alias("own_downloads"))
    weights = merged(models.withColumnRenamed("model_id", "source"), "source").groupBy("source").agg(
        F.count("*").alias("models"), F.sum("own_downloads").alias("downloads")
    )
    outside = reachable_pairs(between).join(weights, "source").groupBy("target").agg(F.sum("models").alias("models"), F.sum("downloads").alias("downloads"))

    bases = links.select(F.col("target").alias("base_model")).distinct()
    direct = links.join(models, F.col("source") == F.col("model_id"), "left_semi").groupBy(F.col("target").alias("base_model")).agg(F.count("*").alias("direct_models"))
    derived_bases = links.select(F.col("source").alias("base_model")).distinct().withColumn("has_bases", F.lit(True))
    ring_weights = rings.select("ring").distinct().join(weights, F.col("ring") == F.col("source")).select("ring", F.col("models").alias("ring_models"), F.col("downloads").alias("ring_downloads"))
    described = (
        bases.join(rings.withColumnRenamed("node", "base_model"), "base_model", "left")
        .withColumn("target", F.coalesce("ring", "base_model"))
        .join(outside, "target", "left")
        .join(ring_weights, "ring", "left")
        .join(models.withColumnRenamed("model_id", "base_model"), "base_model", "left")
        .join(direct, "base_model", "left")
        .join(derived_bases, "base_model", "left")
    )

    def number(column: str):
        return F.coalesce(F.col(column), F.lit(0))

    in_ring = F.when(F.col("ring").isNotNull(), number("ring_models") - F.col("own_downloads").isNotNull().cast("int")).otherwise(0)
    ring_downloads = F.when(F.col("ring").isNotNull(), number("ring_downloads") - number("own_downloads")).otherwise(0)
    return described.select(
        "base_model",
        number("direct_models").alias("direct_models"),
        (number("models") + in_ring).alias("derived_models"),
        (number("downloads") + ring_downloads).alias("derived_downloads"),
        F.col("has_bases").isNull().alias("is_foundation"),
    ).where("derived_models > 0")
