"""Removal of boilerplate lines that spread across sites.

A line is boilerplate when it stands on at least `least_sites` distinct sites and has surroundings
of its own on as many. Surroundings are the nearest lines before and after that do not spread
themselves, so a shared passage goes whole. They are counted, not weighed against occurrences, so
copies of one document cannot save a line.

A document that was copied whole has no such lines around any of its own: all its copies count as
one site, and are left for document deduplication. Copies with small edits would seem to differ, so
a line that shares a few words at either end with a spread line is taken for an edited copy of it.

Sites and surroundings are counted with HyperLogLog sketches, which merge before and after the
shuffle, so a line that a third of all documents carry costs no more than another. Lines whose
estimate is too near the threshold get an exact distinct count. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_SITES = 5
# Relative distance from the threshold within which a sketch (standard error 1.6%) isn't trusted.
DOUBTFUL = 0.1
SKETCH_BITS = 12
# Words in each of the pieces, two at either end of a line, by which an edited copy is known.
PIECE_WORDS = 3


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank one."""
    bare = _bare(line)
    return F.when(bare != "", F.xxhash64(bare))


def _pieces(line: Column) -> Column:
    """Hashes of the first, second, last and last but one few words; a short line is a piece itself."""

    def first(text: Column, words: int) -> Column:
        return F.substring_index(text, " ", words)

    ends = [first(line, PIECE_WORDS), first(first(line, 2 * PIECE_WORDS), -PIECE_WORDS)]
    ends += [first(line, -PIECE_WORDS), first(first(line, -2 * PIECE_WORDS), PIECE_WORDS)]
    return F.array_distinct(F.array(*[F.xxhash64(end) for end in ends]))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line that isn't blank: doc_id, site, a number for the row of `docs`, place, hash and pieces."""
    numbered = docs.select("doc_id", F.xxhash64(site).alias("site"), F.monotonically_increasing_id().alias("row"), "text")
    placed = numbered.select("doc_id", "site", "row", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    hashed = placed.select("doc_id", "site", "row", "at", line_hash(F.col("text")).alias("line"), _pieces(_bare(F.col("text"))).alias("pieces"))
    return hashed.where("line is not null")


def _reaching(rows: DataFrame, counted: list[str], least: int) -> DataFrame:
    """Every `line` of `rows` with at least `least` distinct values in each of the `counted` columns."""
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(SKETCH_BITS))) for name in counted]
    estimates = rows.groupBy("line").agg(F.array_min(F.array(*sketches)).alias("estimate"))
    estimates = estimates.where(F.col("estimate") >= (1 - DOUBTFUL) * least).checkpoint()
    clear = F.col("estimate") > (1 + DOUBTFUL) * least
    near = rows.join(estimates.where(~clear), "line", "left_semi")
    exact = [near.select("line", name).distinct().groupBy("line").count().where(F.col("count") >= least).select("line") for name in counted]
    both = exact[0]
    for other in exact[1:]:
        both = both.join(other, "line", "left_semi")
    return estimates.where(clear).select("line").union(both)


def _surroundings(lines: DataFrame, spread: DataFrame) -> DataFrame:
    """(line, site, surroundings) of every place of a `spread` line; copied documents share one site and surroundings."""
    pieces = lines.join(spread, "line", "left_semi").select(F.explode("pieces").alias("piece")).distinct()
    alike = lines.select("line", F.explode("pieces").alias("piece")).join(pieces, "piece", "left_semi").select("line").distinct()
    kinds = alike.join(spread.withColumn("spread", F.lit(True)), "line", "left").select("line", F.coalesce("spread", F.lit(False)).alias("spread"))
    # `spread` is null for lines that are like no spread line.
    marked = lines.select("row", "site", "at", "line").join(kinds, "line", "left").withColumn("own", F.when(F.col("spread").isNull(), F.col("line")))
    row = Window.partitionBy("row")
    around = marked.select(
        "line", "site", "spread",
        F.last("own", ignorenulls=True).over(row.orderBy("at")).alias("before"),
        F.last("own", ignorenulls=True).over(row.orderBy(F.desc("at"))).alias("after"),
    )
    copied = F.col("before").isNull() & F.col("after").isNull()
    return around.where("spread").select(
        "line", F.when(copied, 0).otherwise(F.col("site")).alias("site"), F.xxhash64("before", "after").alias("surroundings")
    )


def find_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """(doc_id, line hash) of every boilerplate line in `docs`. Documents without a site share one unnamed site."""
    lines = _lines(docs, site).checkpoint()
    # Most lines stand on one site; a cheap aggregate drops them before any sketch is built.
    shared = lines.groupBy("line").agg(F.min("site").alias("low"), F.max("site").alias("high")).where("low != high").select("line")
    spread = _reaching(lines.join(shared, "line", "left_semi" if least_sites > 1 else "left_outer"), ["site"], least_sites).checkpoint()
    found = _reaching(_surroundings(lines, spread).checkpoint(), ["site", "surroundings"], least_sites)
    return lines.join(found, "line", "left_semi").select("doc_id", "line").distinct()


def remove_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """All documents, with boilerplate lines taken out of `text`; their number is in `removed_lines`.

    Other lines keep their order and bytes. A text made of boilerplate only becomes empty; a null
    text stays null. Rows that share a doc_id lose each other's boilerplate lines, too.
    """
    found = find_boilerplate(docs, site, least_sites).groupBy("doc_id").agg(F.collect_set("line").alias("boilerplate"))
    joined = docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"), "left")
    lines = F.split("d.text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("f.boilerplate", line_hash(line)), F.lit(False)))
    text = F.when(F.col("f.boilerplate").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("f.boilerplate").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    others = [F.col(f"d.`{name}`") for name in docs.columns if name not in ("text", "removed_lines")]
    return joined.select(*others, text.alias("text"), removed.cast("long").alias("removed_lines"))
