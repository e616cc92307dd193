"""Quality rules: documents whose text statistics lie far from those of their language and source.

Per language and source, the minimum covariance determinant method finds the centre and spread of
the half of the documents that lie closest together, so that junk cannot widen the spread which is
to expose it. A document is rejected by its Mahalanobis distance from that centre. Everything is
aggregates and expressions over one small row of statistics per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.expressions import SPACES, bind, words_of

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
# Transformed statistics, and for each the smallest standard deviation that a group is credited with:
# most texts have no symbols or repeats at all, and a few must not make an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "capitals": ("n_capitals / word_chars", 0.06),
    "symbols": ("sqrt(n_symbols / n_words)", 0.12),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.12),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.06),
}
# Chi-square quantiles for five features: the median, and one that one in ten thousand normal rows exceeds.
CHI_SQUARE_MEDIAN = 4.351
CHI_SQUARE_LIMIT = 25.74
CONCENTRATION_STEPS = 3
# Rows of the whole table that are mixed into each group's estimate, so that small groups lean on it.
PRIOR_ROWS = 20


def _words_in_repeated_windows(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Windows are sorted with their places; equal neighbours are repeats, and each covers three words
    less what the next repeat covers again.
    """

    def windows(hashed: Column) -> Column:
        return F.transform(
            F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - 2, F.lit(0))),
            lambda first, at: F.struct(F.xxhash64(first, F.get(hashed, at + 1), F.get(hashed, at + 2)).alias("hash"), at.alias("at")),
        )

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, at: (window["hash"] == F.get(ordered, at + 1)["hash"])
            | ((at > 0) & (window["hash"] == F.get(ordered, F.greatest(at - 1, F.lit(0)))["hash"])),
        )

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda start, at: F.least(F.lit(3), F.coalesce(F.get(starts, at + 1) - start, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    placed = bind(F.transform(words, lambda word: F.xxhash64(word)), windows)
    return bind(F.sort_array(F.transform(bind(F.sort_array(placed), repeated), lambda window: window["at"])), covered)


def text_statistics(docs: DataFrame, *also: str) -> DataFrame:
    """Counts over each whole text, a null one counting as empty, beside its lang, source and the columns `also`."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACES, "") != "")
    return (
        docs.select("doc_id", "lang", "source", *also, text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            "lang",
            "source",
            *also,
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _words_in_repeated_windows(F.col("words")).alias("n_repeat_words"),
            (F.char_length("text") - F.char_length(F.regexp_replace("text", r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
        )
    )


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance: `whitener` holds the rows of the inverse Cholesky factor, `centre` the means."""
    total = F.lit(0.0)
    for row in range(len(features)):
        whitened = F.lit(0.0)
        for column in range(row + 1):
            whitened += F.get("whitener", F.lit(row * len(features) + column)) * (F.col(features[column]) - F.get("centre", F.lit(column)))
        total += whitened * whitened
    return total


def _estimates(rows: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """Centre and whitener of each (lang, source) over `rows`, leaning on all rows where the group is small."""
    pairs = [(a, b) for a in range(len(features)) for b in range(a + 1)]
    sums = [F.count("*").alias("n")]
    sums += [F.sum(name).alias(f"s{at}") for at, name in enumerate(features)]
    sums += [F.sum(F.col(features[a]) * F.col(features[b])).alias(f"p{a}_{b}") for a, b in pairs]
    groups = rows.groupBy("lang", "source").agg(*sums)
    names = [f"s{at}" for at in range(len(features))] + [f"p{a}_{b}" for a, b in pairs]
    overall = groups.agg(F.sum("n").alias("all_n"), *[F.sum(name).alias(f"all_{name}") for name in names])
    weight = F.col("n") + PRIOR_ROWS
    means = groups.join(F.broadcast(overall)).select(
        "lang", "source", *[((F.col(name) + PRIOR_ROWS * F.col(f"all_{name}") / F.col("all_n")) / weight).alias(name) for name in names]
    )
    # Cholesky factor l of the covariance, then the inverse w of l, both lower triangular.
    step = means
    for a, b in pairs:
        rest = F.col(f"p{a}_{b}") - F.col(f"s{a}") * F.col(f"s{b}")
        for c in range(b):
            rest -= F.col(f"l{a}_{c}") * F.col(f"l{b}_{c}")
        step = step.withColumn(f"l{a}_{b}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[a] ** 2) if a == b else rest / F.col(f"l{b}_{b}"))
    for a in range(len(features)):
        step = step.withColumn(f"w{a}_{a}", 1 / F.col(f"l{a}_{a}"))
        for b in range(a - 1, -1, -1):
            rest = F.lit(0.0)
            for c in range(b, a):
                rest -= F.col(f"l{a}_{c}") * F.col(f"w{c}_{b}")
            step = step.withColumn(f"w{a}_{b}", rest / F.col(f"l{a}_{a}"))
    cells = [F.col(f"w{a}_{b}") if b <= a else F.lit(0.0) for a in range(len(features)) for b in range(len(features))]
    return step.select(
        "lang", "source", F.array(*[f"s{at}" for at in range(len(features))]).alias("centre"), F.array(*cells).alias("whitener")
    )


def _beside_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """`rows` with the columns of their group; null languages and sources are groups, too."""
    same = F.col("r.lang").eqNullSafe(F.col("g.lang")) & F.col("r.source").eqNullSafe(F.col("g.source"))
    return rows.alias("r").join(groups.alias("g"), same).select("r.*", *[f"g.{name}" for name in groups.columns if name not in ("lang", "source")])


def outlier_distances(rows: DataFrame, features: list[str], floors: list[float]) -> DataFrame:
    """`rows` (lang, source and features) with `distance`, squared and robust, comparable to a chi-square value.

    Starts from the half of each group nearest to its medians, then repeats the concentration step:
    estimate from the half, measure all rows, keep the nearest half. Estimates and cuts are one small
    row per group. The half's spread is widened to the group's where it is too narrow for normal rows.
    """
    medians = rows.groupBy("lang", "source").agg(*[F.percentile_approx(name, 0.5).alias(f"m_{name}") for name in features])
    nearness = sum((((F.col(name) - F.col(f"m_{name}")) / floor) ** 2 for name, floor in zip(features, floors)), F.lit(0.0))
    measured = _beside_group(rows, medians).withColumn("distance", nearness).select(*rows.columns, "distance")
    for _ in range(CONCENTRATION_STEPS):
        cuts = measured.groupBy("lang", "source").agg(F.percentile_approx("distance", 0.5).alias("cut"))
        half = _beside_group(measured, cuts).where("distance <= cut")
        estimates = _estimates(half, features, floors).checkpoint()
        measured = _beside_group(rows, estimates).withColumn("distance", _distance(features)).select(*rows.columns, "distance")
    middle = measured.groupBy("lang", "source").agg(F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / CHI_SQUARE_MEDIAN).alias("widen"))
    return _beside_group(measured, middle).withColumn("distance", F.col("distance") / F.col("widen")).drop("widen")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics of each document, whether it fails the base rules, and whether it is kept.

    Base rules: at least LEAST_WORDS words, at most half of them in repeated three-word windows.
    Documents that pass are the population in which outliers are sought.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = text_statistics(docs).withColumn("base_failed", failed)
    rows = judged.select("*", *[F.when(~F.col("base_failed"), F.expr(formula)).alias(name) for name, (formula, _) in FEATURES.items()]).checkpoint()
    measured = outlier_distances(rows.where("not base_failed"), list(FEATURES), [floor for _, floor in FEATURES.values()])
    every = measured.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return every.select(*columns, F.coalesce(F.col("distance") <= CHI_SQUARE_LIMIT, F.lit(False)).alias("kept"), "distance")
