"""Groups of near-duplicate documents: SuperMinHash signatures, banding, exact checks, grouping.

Texts with equal shingle sets collapse into one class first, so thousands of copies cost one
signature. Classes that share a band meet one class of their group, the band's pivot. That settles most other
pairs of the band: members linked to the pivot are in one group already. A member that is not
linked to it can still be linked to others. Those that carry the same passage besides the pivot's text meet
one of them first. For pairs that are still apart, an index of the shingles that the pivot lacks tells
how many the two share at most. Only pairs that share enough are compared in full. Every link is confirmed on full shingle sets.

The least similar linked pairs share a band with probability 1 - (1 - 0.8^5)^25 = 0.99995, others
more. Signatures of tiny sets vary more, and would miss about one such pair in 3,000. Two linked sets
of fewer than ten shingles between them differ by one shingle only, so an exact join finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import work_dir

SLOTS = 128
BAND_ROWS = 5
BANDS = SLOTS // BAND_ROWS
LEAST_PERCENT = 80
# Sizes of sets that are linked to the same set with one member more, and may lack a common band.
TINY = range(4, 10)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """64-bit finalizer: every input bit affects every output bit."""
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `length` words; fewer words count as one run, none give an empty set.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(length, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for offset in range(width):
        shingles = _mixed(shingles * np.uint64(0x100000001B3) + hashed[offset : len(words) - width + 1 + offset], offset + 1)
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each non-empty set, one row of SLOTS values each.

    Every element visits all slots in an order of its own, and its value grows with each step. A
    slot keeps the smallest value. Once all slots of a set hold values of past steps, no later step
    can change them, and the set is finished: after two or three steps for most texts.
    """
    owner = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = _mixed(elements, 1)
    start, stride = order & np.uint64(SLOTS - 1), order >> np.uint64(32) | np.uint64(1)
    best = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max)
    for step in range(SLOTS):
        slots = (start + np.uint64(step) * stride & np.uint64(SLOTS - 1)).astype(np.int64)
        values = _mixed(elements, step + 2) >> np.uint64(8) | np.uint64(step << 56)
        np.minimum.at(best, owner * SLOTS + slots, values)
        unfinished = (best.reshape(-1, SLOTS).max(axis=1) >> np.uint64(56) > step)[owner]
        if not unfinished.any():
            break
        owner, elements, start, stride = owner[unfinished], elements[unfinished], start[unfinished], stride[unfinished]
    return best.reshape(-1, SLOTS)


def tiny_keys(members: np.ndarray) -> np.ndarray:
    """Keys of a tiny set: of the whole set, then of the set without each of its members. Others have none."""
    if len(members) not in TINY:
        return np.empty(0, np.int64)
    parts = _mixed(members, SLOTS + 2)
    return np.append(parts.sum(), parts.sum() - parts).view(np.int64)


def _described(text: Column | str, length: int) -> Column:
    """Struct of set size, 128-bit identity of the set in two halves, one hash per band, and keys of a tiny set."""

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_intdigest

        for batch in batches:
            sets = [shingle_set(value, length) for value in batch]
            rows = signatures(sets)[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for at in range(BAND_ROWS):
                bands = _mixed(bands * np.uint64(0x100000001B3) + rows[:, :, at], at + 1)
            identity = [xxh3_128_intdigest(found.tobytes()) for found in sets]
            halves = np.array([divmod(value, 1 << 64) for value in identity], np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame(
                {"n_shingles": [len(found) for found in sets], "high": halves[:, 0], "low": halves[:, 1], "bands": list(bands.view(np.int64)), "tiny": [tiny_keys(found) for found in sets]}
            )

    return F.pandas_udf(describe, "n_shingles long, high long, low long, bands array<long>, tiny array<long>")(text)


def _shingles(text: Column | str, length: int) -> Column:
    def collect_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(value, length).view(np.int64) for value in batch], dtype=object)

    return F.pandas_udf(collect_sets, "array<long>")(text)


def _reaches(common: Column, sizes: Column) -> Column:
    """Whether two sets, whose sizes add up to `sizes`, reach the least similarity with so many common members."""
    return 100 * common >= LEAST_PERCENT * (sizes - common)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the number of `common` shingles, `extra` ones that only a has, and whether they are `linked`."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    parted = both.select("a", "b", F.size("left").alias("n_a"), F.size("right").alias("n_b"), F.array_except("left", "right").alias("extra"))
    counted = parted.withColumn("common", F.col("n_a") - F.size("extra"))
    return counted.select("a", "b", "common", "extra", _reaches(F.col("common"), F.col("n_a") + F.col("n_b")).alias("linked"))


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over each batch of links: what stays is one link from every node to its smallest."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = parent[above]
                node = above
            return node

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        links = [(node, root(node)) for node in list(parent) if root(node) != node]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id reachable, the id itself included.

    Tasks first reduce their links to forests by union-find. Then two steps alternate until nothing
    changes: each node passes its smallest neighbour to its larger ones, then to its smaller ones.
    Hubs are joins on a key that adaptive execution can split, and each round is checkpointed.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select("a", "b").mapInPandas(_forests, "a long, b long").distinct().checkpoint()
    before = state(edges)
    while True:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        lower = large.join(lowest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = lower.union(lowest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _with_pivots(banded: DataFrame) -> DataFrame:
    """Rows (id, n_shingles, band) of bands with several members, with a `pivot` for the band to be compared with.

    The candidate of a band is its member with most company in all its bands: an original rather
    than a copy with edits of its own. Bands without the original propose a copy instead, and then
    take the pivot that this copy has in most of its bands, which need not be a member. So one
    original serves nearly all bands of its group.
    """
    sized = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
    members = banded.join(sized.where("low < high").select("band", "n"), "band")
    ranked = members.join(members.groupBy("id").agg(F.sum("n").alias("company")), "id")
    best = ranked.groupBy("band").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("best"))
    candidates = best.select("band", (-F.col("best.id")).alias("candidate"))
    met = members.join(candidates, "band").groupBy("id", "candidate").agg(F.count("*").alias("times"))
    usual = met.groupBy("id").agg(F.max(F.struct("times", (-F.col("candidate")).alias("id"))).alias("usual"))
    pivots = candidates.join(usual.select(F.col("id").alias("candidate"), (-F.col("usual.id")).alias("pivot")), "candidate")
    return members.join(pivots.select("band", "pivot"), "band").select("id", "n_shingles", "band", "pivot")


def _with_consensus(to_pivot: DataFrame) -> DataFrame:
    """`to_pivot` with `extra` shingles that most texts around a pivot hold counted as `common` ones.

    A pivot may have edits of its own. Nearly all others then hold the shingles that it lost there, and would
    meet each other on them. What two texts share of the pivot and these shingles together is
    still at most what the one with fewer of them has.
    """
    texts = to_pivot.groupBy("b").agg(F.count("*").alias("texts"))
    held = to_pivot.select("b", F.explode("extra").alias("shingle")).groupBy("b", "shingle").agg(F.count("*").alias("holders"))
    usual = held.join(texts, "b").where("texts > 2 and 2 * holders > texts").groupBy("b").agg(F.collect_list("shingle").alias("usual"))
    rare = F.when(F.col("usual").isNull(), F.col("extra")).otherwise(F.array_except("extra", "usual"))
    parted = to_pivot.join(usual, "b", "left").withColumn("rare", rare)
    return parted.select("a", "b", (F.col("common") + F.size("extra") - F.size("rare")).alias("common"), F.col("rare").alias("extra"), "linked")


def _rarest_extras(around: DataFrame, to_pivot: DataFrame) -> DataFrame:
    """Rows of `around` (id, pivot, n_shingles, central) for each `shingle` to be indexed, how many are `needed` and how many `shared`.

    A text that shares `central` shingles with its pivot needs some number of others in common with
    any text it is linked to. Two texts that share so many share one of their rarest, so all but
    the last needed - 1 are indexed, rarest first. Passages that many texts carry come last. Shingles of
    the text's own are not `shared` and can't link it to any other.
    """
    extras = to_pivot.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.explode("extra").alias("shingle"))
    needed = F.greatest(F.lit(1), F.ceil(LEAST_PERCENT * F.col("n_shingles") / 100) - F.col("central"))
    held = around.withColumn("needed", needed).join(extras, ["id", "pivot"])
    shared = held.groupBy("pivot", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    text = Window.partitionBy("pivot", "id")
    placed = held.join(shared, ["pivot", "shingle"]).select(
        *held.columns, F.row_number().over(text.orderBy("holders", "shingle")).alias("place"), F.count("*").over(text).alias("shared")
    )
    return placed.where("place <= shared - needed + 1").drop("place")


def _second_links(indexed: DataFrame, sets: DataFrame) -> DataFrame:
    """Texts around one pivot that share a shingle that it lacks, compared with one of them: (a, b, linked).

    Many copies may carry the same passage besides the original's text. The one with fewest shingles
    of its own stands for all that hold a shingle of the passage, so their number of comparisons grows with theirs.
    """
    central = F.min(F.struct("others", "id"))["id"].alias("second")
    seconds = indexed.groupBy("pivot", "shingle").agg(central, F.max("stray").alias("open")).where("open")
    pairs = indexed.join(seconds, ["pivot", "shingle"]).where("id != second")
    return _compared(pairs.select(F.col("id").alias("a"), F.col("second").alias("b")).distinct(), sets).select("a", "b", "linked").where("linked").checkpoint()


def _regrouped(indexed: DataFrame, seconds: DataFrame) -> DataFrame:
    """`indexed` with strays in the group of a text that `seconds` links them to. A group never spans unlinked texts."""
    groups = indexed.groupBy("id").agg(F.min(F.struct("stray", "component")).alias("own"))
    links = seconds.join(groups.withColumnRenamed("id", "a"), "a").groupBy("b").agg(F.min("own").alias("theirs"))
    led = links.join(groups.withColumnRenamed("id", "b"), "b").select("b", F.least("own", "theirs")["component"].alias("joined"))
    moved = seconds.join(led, "b").select(F.col("a").alias("id"), "joined").union(led.select("b", "joined")).groupBy("id").agg(F.min("joined").alias("joined"))
    return indexed.join(moved, "id", "left").withColumn("component", F.when(F.col("stray"), F.coalesce("joined", "component")).otherwise(F.col("component"))).drop("joined")


def _sharing_pairs(indexed: DataFrame, apart: Column) -> DataFrame:
    """Rows of `indexed` for a stray (s) and another text (m) that are `apart` and share an indexed shingle, if they can be linked at all.

    Carriers of one passage all share it. Most that are still apart have too many edits of their own to be linked to each
    other, which counts tell: they share at most the lesser number of central and of shared shingles.
    """
    most = F.least("s.central", "m.central") + F.least("s.shared", "m.shared")
    return indexed.where("stray").alias("s").join(
        indexed.alias("m"),
        (F.col("s.pivot") == F.col("m.pivot")) & (F.col("s.shingle") == F.col("m.shingle")) & apart & _reaches(most, F.col("s.n_shingles") + F.col("m.n_shingles")),
    )


def _other_links(members: DataFrame, to_pivot: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) around one pivot between texts that links to pivots leave apart; enough of them to join their groups.

    One of the two is a stray: it isn't linked to the pivot. Of the shingles of the pivot and of most texts around it,
    two texts share at most as many as the one that has fewer of them. Of other shingles they share what an
    index by pivot and shingle finds: nothing for most pairs, as copies are edited independently.
    """
    to_pivot = _with_consensus(to_pivot).checkpoint()
    # Groups are named by one linked pivot: all that matters is that texts of one group are linked.
    first = to_pivot.where("linked").groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    marked = (
        members.where("id != pivot")
        .join(to_pivot.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.col("common").alias("central"), F.size("extra").alias("others"), (~F.col("linked")).alias("stray")), ["id", "pivot"])
        .join(first, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    # A band needs a stray and another member besides the pivot.
    open_bands = marked.groupBy("band").agg(F.max("stray").alias("open"), F.count("*").alias("n")).where("open and n > 1").select("band")
    candidates = marked.join(open_bands, "band").drop("band").distinct().checkpoint()

    apart = (F.col("s.component") != F.col("m.component")) & (~F.col("m.stray") | (F.col("s.id") < F.col("m.id")))
    central = F.least("s.central", "m.central")
    pair = [F.greatest("s.id", "m.id").alias("a"), F.least("s.id", "m.id").alias("b")]
    # No text with less than LEAST_PERCENT of its shingles in common with the others can reach it by these alone.
    covered = candidates.where(100 * F.col("central") >= LEAST_PERCENT * F.col("n_shingles"))
    by_central = covered.where("stray").alias("s").join(covered.alias("m"), F.col("s.pivot") == F.col("m.pivot")).where(
        apart & _reaches(central, F.col("s.n_shingles") + F.col("m.n_shingles"))
    )
    held = _rarest_extras(candidates, to_pivot).checkpoint()
    seconds = _second_links(held, sets)
    indexed = _regrouped(held, seconds).checkpoint()
    sharing = (
        _sharing_pairs(indexed, apart)
        .groupBy("s.pivot", *pair, central.alias("central"), F.greatest("s.needed", "m.needed").alias("needed"), (F.col("s.n_shingles") + F.col("m.n_shingles")).alias("sizes"))
        .agg(F.count("*").alias("found"))
    )
    # Beyond the indexed shingles of both, fewer than the needed number can be shared.
    by_others = sharing.where(_reaches(F.col("central") + F.col("found") + F.col("needed") - 1, F.col("sizes")))
    rest = by_central.select(*pair).union(by_others.select("a", "b")).distinct()
    return seconds.select("a", "b").union(_compared(rest, sets).where("linked").select("a", "b"))


def _tiny_pairs(unique: DataFrame) -> DataFrame:
    """Pairs (a, b) of tiny sets of which a has all members of b and one more. A key belongs to one whole set only."""
    tiny = unique.where(F.size("tiny") > 0)
    larger = tiny.select(F.col("doc_id").alias("a"), F.posexplode("tiny").alias("place", "key")).where("place > 0")
    return larger.join(tiny.select(F.col("doc_id").alias("b"), F.get("tiny", F.lit(0)).alias("key")), "key").select("a", "b").distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked at a Jaccard similarity of at least LEAST_PERCENT / 100 of their shingle
    sets; component_id is the smallest doc_id reachable over links, and that document is kept.
    Texts without words are linked with nothing. A row without doc_id takes the group of an equal
    text, or none and is kept.
    """
    described = docs.select("doc_id", _described("text", shingle_words).alias("found")).select("doc_id", "found.*").checkpoint()
    classes = described.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("class"))
    unique = described.where("n_shingles > 0").join(classes, ["high", "low"]).where("doc_id = class")
    members = _with_pivots(unique.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("band"))).checkpoint()
    tiny = _tiny_pairs(unique).checkpoint()
    # Stored, so that Spark knows how few these are and can pick their texts without shuffling all others.
    wanted_path = work_dir(docs.sparkSession, "compared-documents")
    members.select(F.col("id").alias("doc_id")).union(tiny.select("a")).union(tiny.select("b")).distinct().write.parquet(wanted_path)
    sets = docs.join(docs.sparkSession.read.schema("doc_id long").parquet(wanted_path), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), _shingles("text", shingle_words).alias("shingles")).checkpoint()

    to_pivot = _compared(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), sets).checkpoint()
    links = to_pivot.where("linked").select("a", "b").union(_other_links(members, to_pivot, sets))
    components = smallest_reachable(links.union(_compared(tiny, sets).where("linked").select("a", "b")))

    grouped = described.join(classes, ["high", "low"], "left").join(components, F.col("class") == F.col("id"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )
