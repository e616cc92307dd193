"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every five-word shingle is hashed once; its top bits choose one of BINS bins and each bin keeps its
smallest hash. An empty bin borrows from a full one, chosen by a fixed random order of its own
(optimal densification), so short texts fill all bins, too. Only the low byte of each bin is
stored; the likeness of two fingerprints corrects for bytes that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.expressions import bind, shingle_hashes, words_of

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
CHANCE = 1 / 256
PROBES = 8


def fingerprint(text: Column | str) -> Column:
    """Fingerprint as two hex digits per bin. Null, empty and blank texts share one fingerprint.

    One marker per bin, larger than any hash in it, joins the shingles before they are sorted. Then
    the first value of every bin is its smallest hash, or the marker of an empty bin.
    """
    text = F.col(text) if isinstance(text, str) else text
    low_bits = (1 << (64 - BIN_BITS)) - 1
    markers = F.lit([(number << (64 - BIN_BITS)) | low_bits for number in range(-BINS // 2, BINS // 2)]).cast("array<long>")
    values = F.sort_array(F.concat(shingle_hashes(words_of(text), SHINGLE_WORDS), markers))
    firsts = bind(
        values,
        lambda hashes: F.filter(
            hashes,
            lambda value, at: (at == 0) | (F.shiftright(value, 64 - BIN_BITS) != F.shiftright(F.get(hashes, at - 1), 64 - BIN_BITS)),
        ),
    )
    smallest = F.transform(firsts, lambda value: F.when(value.bitwiseAND(F.lit(low_bits)) != low_bits, value))

    def densify(bins: Column) -> Column:
        def fill(full: Column) -> Column:
            def borrowed(empty: Column) -> list[Column]:
                # Random bins, tried in turn; texts of a few words choose among their full bins instead.
                tried = [F.get(bins, F.pmod(F.xxhash64(empty, F.lit(turn)), F.lit(BINS)).cast("int")) for turn in range(PROBES)]
                order = F.transform(full, lambda value, at: F.struct(F.xxhash64(empty, value), value.alias("value")))
                return [*tried, F.array_min(order)["value"], F.lit(0).cast("long")]

            packed = F.transform(
                bins, lambda value, at: F.lpad(F.hex(F.coalesce(value, *borrowed(at)).bitwiseAND(F.lit(255).cast("long"))), 2, "0")
            )
            return F.lower(F.array_join(packed, ""))

        return bind(F.filter(bins, lambda value: value.isNotNull()), fill)

    return bind(smallest, densify)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1."""
    left, right = (F.col(side) if isinstance(side, str) else side for side in (left, right))
    every = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    equal = F.size(F.filter(every, lambda at: F.substr(left, at, F.lit(2)) == F.substr(right, at, F.lit(2)))) / BINS
    return F.greatest(F.lit(0.0), (equal - CHANCE) / (1 - CHANCE))


def with_next(docs: DataFrame, following: list[str]) -> DataFrame:
    """Each document with `next`, the `following` columns of the next one in descending doc_id; after the last: the first.

    Documents are cut into ranges of doc_id, as many as there are shuffle partitions, and shuffled
    once. The first document of each range also visits the range before it, so that a window inside
    each range finds every successor. Only the ranges' bounds reach the driver. Of rows that share
    a doc_id, any may come first.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.lit([step / ranges for step in range(1, ranges)] or [0.5])
    bounds = docs.agg(F.percentile_approx("doc_id", steps)).first()[0] or []
    number = F.size(F.filter(F.lit(sorted(set(bounds))).cast("array<long>"), lambda bound: bound > F.col("doc_id")))
    firsts = sorted(docs.groupBy(number.alias("number")).agg(F.max("doc_id")).collect())
    first_of, range_before = [None] * (len(bounds) + 1), [0] * (len(bounds) + 1)
    for at, (own, doc_id) in enumerate(firsts):
        first_of[own], range_before[own] = doc_id, firsts[at - 1][0]

    def looked_up(values: list, number: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast("array<long>"), number)

    home = F.struct(F.col("number").cast("long").alias("range"), F.lit(False).alias("visits"))
    visit = F.struct(looked_up(range_before, F.col("number")).alias("range"), F.lit(True).alias("visits"))
    is_first = F.col("doc_id") == looked_up(first_of, F.col("number"))
    placed = docs.withColumn("number", number).withColumn(
        "place", F.explode(F.when(is_first, F.array(home, visit)).otherwise(F.array(home)))
    )
    order = Window.partitionBy("place.range").orderBy("place.visits", F.col("doc_id").desc())
    return placed.withColumn("next", F.lead(F.struct(*following)).over(order)).where("not place.visits").drop("number", "place")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How like each document's fingerprint is to that of an edited copy and to the next document's.

    The edit replaces the last third of the text by as many leading characters of the next text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = texts.withColumn("fingerprint", fingerprint("text"))
    paired = with_next(printed, ["text", "fingerprint"])
    length = F.char_length("text")
    tail = F.floor(length / 3).cast("int")
    edited = paired.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), length - tail), F.substr("next.text", F.lit(1), tail)).alias("edited"),
        "fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"),
    ).withColumn("edited_fingerprint", fingerprint("edited"))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
