"""Document quality by hierarchical empirical Bayes.

A document's own evidence is a log likelihood ratio learned from labelled documents: how its
words, capitals, symbols and repeats fall into bins, for good and for bad texts. Words speak through
how much more often good texts hold them than bad ones. Its site and
the section of the site add a prior: the share of good documents there, judged over all documents,
labelled or not. Each site's share is shrunk towards the whole table's and each section's towards
its site's, the more the fewer documents it has and the less such shares differ at all.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import words_of
from starloom.llm.outliers import text_statistics

# What the evidence looks at, as shares. All but the first are near 0 for ordinary prose.
EVIDENCE = {
    "words": "word_share",
    "capitals": "n_capitals / nullif(word_chars, 0)",
    "symbols": "n_symbols / nullif(n_words, 0)",
    "repeats": "n_repeat_words / nullif(n_words, 0)",
    "repeated_lines": "n_dup_lines / nullif(n_words, 0) * 20",
}
BINS = 8
# Words are counted by hash, in this many groups.
WORD_GROUPS = 4096
# Added to the labelled count of each bin and class, so that a bin no label reaches is neutral.
SMOOTHING = 1.0
# Limits on the weight of a prior, in documents.
LEAST_PRIOR, MOST_PRIOR = 2.0, 10_000.0
# No site's record outweighs plain evidence from the text itself.
PRIOR_BOUND = 0.05


def _bin(formula: str) -> Column:
    """Bin of a share; null for a text without words. `least` alone would skip the null and give the last bin."""
    share = F.expr(formula)
    return F.when(share.isNotNull(), F.least(F.lit(BINS - 1), F.floor(share * BINS))).cast("int")


def _word_groups(text: Column) -> Column:
    return F.transform(words_of(text), lambda word: F.pmod(F.xxhash64(F.lower(word)), F.lit(WORD_GROUPS)).cast("int"))


def _teaches_words(doc_id: Column | str) -> Column:
    """Half of the labelled documents teach words; the others tell what words are worth, as on unseen texts."""
    return F.pmod(F.xxhash64(doc_id, F.lit("words")), F.lit(2)) == 0


def groups_of_teachers(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(quality, group) for each group of words that a document which teaches words holds, and for group -1, which all hold.

    Texts become short lists of groups before labels are joined to them, so that no text is shuffled.
    """
    teachers = labels.where("quality in (0, 1)").where(_teaches_words("doc_id")).select("doc_id", "quality")
    groups = F.array_append(F.array_distinct(_word_groups(F.col("text"))), -1).cast("array<smallint>")
    held = docs.where(_teaches_words("doc_id")).select("doc_id", groups.alias("groups"))
    return held.join(teachers, "doc_id").select("quality", F.explode("groups").alias("group"))


def learn_words(docs: DataFrame, labels: DataFrame) -> list[float]:
    """For each group of words, the log ratio of the shares of good and of bad documents that hold one of them.

    One number per group and class reaches the driver.
    """
    counts = {(row.group, row.quality): row.n for row in groups_of_teachers(docs, labels).groupBy("group", "quality").agg(F.count("*").alias("n")).collect()}

    def share(group: int, quality: int) -> float:  # group -1 stands for every document
        return (counts.get((group, quality), 0) + SMOOTHING) / (counts.get((-1, quality), 0) + 2 * SMOOTHING)

    return [log(share(group, 1) / share(group, 0)) for group in range(WORD_GROUPS)]


def word_share(text: Column, ratios: list[float]) -> Column:
    """Above 0.5 where a text's words are more common in good documents; null without words.

    Ratios add up over words and are set against the root of their number, by which chance alone grows.
    """
    known = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    score = F.aggregate(
        _word_groups(text), F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")),
        lambda all_, group: F.struct((all_["sum"] + F.get(known, group)).alias("sum"), (all_["n"] + 1).alias("n")),
        lambda all_: all_["sum"] / F.sqrt(F.nullif(all_["n"], F.lit(0))))
    return _probability(score)


def learn_evidence(binned: DataFrame, labels: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """Log odds of a good document, and per feature the log likelihood ratio of each bin.

    `labels` has doc_id and quality (1 good, 0 bad, null ignored). Counts are aggregates over all
    labelled documents; one number per class, feature and bin reaches the driver.
    """
    unseen = binned.withColumn("words", F.when(~_teaches_words("doc_id"), F.col("words")))
    labelled = unseen.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("bin")) for name in EVIDENCE]))
    counted = labelled.select("quality", pairs.alias("at")).where("at.bin is not null").groupBy("at.feature", "at.bin", "quality").agg(F.count("*").alias("n"))
    return _log_ratios({(row.feature, row.bin, row.quality): row.n for row in counted.collect()})


def _log_ratios(counts: dict[tuple[str, int, int], int]) -> tuple[float, dict[str, list[float]]]:
    def total(name: str, quality: int) -> float:
        return sum(counts.get((name, at, quality), 0) for at in range(BINS)) + SMOOTHING

    def likelihood(name: str, at: int, quality: int) -> float:
        return (counts.get((name, at, quality), 0) + SMOOTHING) / (total(name, quality) + BINS * SMOOTHING)

    ratios = {name: [log(likelihood(name, at, 1) / likelihood(name, at, 0)) for at in range(BINS)] for name in EVIDENCE}
    return log(total("symbols", 1) / total("symbols", 0)), ratios


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _shrunk(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Posterior share `name` of each row of `groups` (n, good, and the share `parent` it leans on).

    The prior's weight in documents comes from how far shares differ beyond chance (method of
    moments): alike sites lean on their parent strongly, unlike ones hardly.
    """
    share, chance = F.col("good") / F.col("n"), F.col(parent) * (1 - F.col(parent))
    moments = groups.agg(
        F.sum(F.col("n") * (share - F.col(parent)) ** 2).alias("spread"),
        F.sum(chance).alias("by_chance"),
        F.sum("n").alias("documents"),
        (F.sum(F.col("n") * chance) / F.sum("n")).alias("chance"),
    )
    beyond = F.greatest((F.col("spread") - F.col("by_chance")) / F.col("documents"), F.lit(1e-9))
    weight = moments.select(F.greatest(F.lit(LEAST_PRIOR), F.least(F.lit(MOST_PRIOR), F.col("chance") / beyond - 1)).alias("weight"))
    posterior = (F.col("good") + F.col("weight") * F.col(parent)) / (F.col("n") + F.col("weight"))
    return groups.join(F.broadcast(weight)).withColumn(name, posterior).drop("weight")


def classify_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """(doc_id, evidence, site_quality, section_quality, quality, kept) for every row of `docs`.

    `quality` is the probability of a good document; at 0.5 or more it is kept. Null sites and
    sections are groups of their own. A text without words has no evidence of its own and follows
    its section. Without labels every document is as likely good as bad, and kept.
    """
    share = word_share(F.col("text"), learn_words(docs, labels))
    read = docs.select("doc_id", "text", F.col(section).alias("lang"), F.col(site).alias("source"), share.alias("word_share"))
    statistics = text_statistics(read, "word_share")
    binned = statistics.select("doc_id", "source", "lang", *[_bin(formula).alias(name) for name, formula in EVIDENCE.items()]).checkpoint()
    prior, ratios = learn_evidence(binned, labels)
    evidence = sum((F.coalesce(F.get(F.array(*map(F.lit, ratios[name])), F.col(name)), F.lit(0.0)) for name in EVIDENCE), F.lit(0.0))
    judged = binned.select("doc_id", "source", "lang", evidence.alias("evidence"))
    sections = judged.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum(_probability(F.col("evidence") + prior)).alias("good")).checkpoint()
    overall = sections.agg((F.sum("good") / F.sum("n")).alias("overall"))
    sites = _shrunk(sections.groupBy("source").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(F.broadcast(overall)), "overall", "site_quality")
    inside = sections.alias("c").join(sites.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select("c.*", "site_quality")
    priors = _shrunk(inside, "site_quality", "section_quality")
    same = F.col("d.source").eqNullSafe(F.col("p.source")) & F.col("d.lang").eqNullSafe(F.col("p.lang"))
    bounded = F.greatest(F.lit(PRIOR_BOUND), F.least(F.lit(1 - PRIOR_BOUND), F.col("section_quality")))
    return (
        judged.alias("d").join(priors.alias("p"), same)
        .select("doc_id", "evidence", "site_quality", "section_quality", _probability(F.col("evidence") + F.ln(bounded / (1 - bounded))).alias("quality"))
        .withColumn("kept", F.col("quality") >= 0.5)
    )
