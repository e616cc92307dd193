"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, sorted by key, the running sum of sizes
shows where the source's budget is spent: documents before that point are taken, one is cut there,
and a source smaller than its target repeats in whole epochs first. Everything is a DataFrame
aggregate or window; the keys do not depend on partitioning, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
# Each source's keys are cut into this many equal ranges, so a hot source is summed by many tasks.
KEY_RANGES = 4096


def count_words(text: Column | str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the sum of `source_size` over sources by weight, none above `most_epochs` times its size.

    `sizes` has one row per source (source, source_size). What capped sources leave is reshared by
    weight among the others: ordered by size per weight, the capped ones come first, and the level
    (words per unit of weight) of the rest follows from running sums. The order of sources is a
    single-task window over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = sizes.withColumn("position", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    levels = (
        weighted.withColumn("cap", F.lit(most_epochs) * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped_before")) / F.col("weight_left"))
        # The first source whose room reaches the level, and all after it, share by weight.
        .withColumn("shared_level", F.max(F.when(F.col("room") >= F.col("level"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.coalesce("shared_level", F.lit(0.0)))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, weight: Column, seed: int = 0) -> DataFrame:
    """Add to (doc_id, source) rows: size, source_size, target, epochs and last_words.

    A document is taken whole `epochs` times; `last_words` of it fill the source's budget in the
    last, partial epoch (its size, less for the one document at the cut, or 0). `weight` may use
    `position`, the place of the source in name order with null last. Documents without words are
    taken 0 words. Rows of one doc_id share a key and are ordered by size. The texts are read once:
    their sizes are kept in the shared checkpoint folder.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select("doc_id", "source", size.cast("long").alias("size"), key.alias("key")).withColumn(
        "key_range", F.shiftrightunsigned("key", 52).cast("int")
    ).checkpoint()
    ranges = rows.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weight)
    earlier = Window.unboundedPreceding, -1
    range_starts = ranges.withColumn(
        "range_start",
        F.coalesce(F.sum("range_size").over(Window.partitionBy("source").orderBy("key_range").rowsBetween(*earlier)), F.lit(0)),
    )
    budgets = (
        range_starts.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "key_range", "range_start", "source_size", "target")
    )
    in_range = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size").rowsBetween(*earlier)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    joined = (
        placed.alias("d")
        .join(budgets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.key_range") == F.col("b.key_range")))
        .select("doc_id", "d.source", "size", "source_size", "target", (F.col("before") + F.col("range_start")).alias("before"))
    )
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    left = words - F.col("epochs") * F.col("source_size") - F.col("before")
    return (
        joined.withColumn("epochs", epochs)
        .withColumn("last_words", F.greatest(F.lit(0), F.least("size", left)))
        .drop("before")
    )


def taken_words(docs: DataFrame) -> DataFrame:
    """Words the mix takes of each document when sources weigh 1, 2, 3, 1, 2, 3 … in name order."""
    mixed = mix_sources(docs, count_words("text"), F.col("position") % 3 + 1)
    taken = F.col("epochs") * F.col("size") + F.col("last_words")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """`docs` as the mix takes them: one row per epoch, and one more where the last epoch takes any words.

    Texts stay whole, also that of the one document per source at the cut. A row without doc_id
    cannot be looked up in the mix and is taken once.
    """
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(F.col("epochs") + F.signum("last_words")).cast("int").alias("mixed_copies"))
    joined = docs.alias("d").join(copies, F.col("d.doc_id") == F.col("mixed_id"), "left")
    times = F.coalesce("mixed_copies", F.lit(1))
    repeated = joined.where(times > 0).withColumn("mixed_copies", F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.select("d.*")
