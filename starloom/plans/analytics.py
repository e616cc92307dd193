"""Adoption analyses over the staged models and the fact's observations.

Download counts are levels observed at load time, so every analysis picks
one observation per model (per period) before summing; summing raw rows
across loads would double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import month_start, week_start
from starloom.operators.dedupe import latest_per_key
from starloom.operators.topn import ranked_top, top_n_per_group
from starloom.plans.tagging import author_type, domain_group


def _binary_asc(col: str):
    return F.col(col).asc_nulls_last()


def leaderboard(tagged: DataFrame, by: str, n: int, extra_aggs: list | None = None) -> DataFrame:
    """Top ``n`` values of ``by`` (NULL excluded) by summed downloads, with share of all downloads.

    The share's denominator includes rows whose ``by`` is NULL.  It is a
    scalar subquery evaluated once, so the grouped result is never pulled
    into a single partition to compute a grand total.
    """
    total = tagged.select(F.sum("downloads_count")).scalar()
    grouped = (tagged.where(F.col(by).isNotNull()).groupBy(by)
               .agg(F.count(F.lit(1)).alias("models"), F.sum("downloads_count").alias("downloads"),
                    *(extra_aggs or [])))
    with_share = grouped.withColumn("share", F.col("downloads").cast("double") / total.cast("double"))
    return ranked_top(with_share, n, [F.col("downloads").desc_nulls_last(), _binary_asc(by)])


def task_leaderboard(tagged: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(tagged, "pipeline_tag", n).select("rank", "pipeline_tag", "models", "downloads", "share")


def library_leaderboard(tagged: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(tagged, "library_name", n).select("rank", "library_name", "models", "downloads", "share")


def creator_leaderboard(tagged: DataFrame, n: int = 20) -> DataFrame:
    board = leaderboard(tagged, "author", n, [F.first("author_type").alias("author_type")])
    return board.select("rank", "author", "author_type", "models", "downloads", "share")


def domain_share(tagged: DataFrame) -> DataFrame:
    all_models = tagged.select(F.count(F.lit(1))).scalar()
    all_downloads = tagged.select(F.sum("downloads_count")).scalar()
    grouped = tagged.groupBy("domain_group").agg(F.count(F.lit(1)).alias("models"),
                                                 F.sum("downloads_count").alias("downloads"))
    return grouped.select(
        "domain_group", "models", "downloads",
        (F.col("models").cast("double") / all_models.cast("double")).alias("model_share"),
        (F.col("downloads").cast("double") / all_downloads.cast("double")).alias("download_share"))


def engagement_ranking(tagged: DataFrame, min_downloads: int = 10_000, n: int = 5) -> DataFrame:
    eligible = tagged.where(F.col("downloads_count") >= min_downloads)
    ranked = top_n_per_group(eligible, "domain_group", n,
                             [F.col("likes_per_1k_downloads").desc_nulls_last(), _binary_asc("model_id")])
    return ranked.select("domain_group", "rank", "model_id", "downloads_count", "likes_count", "likes_per_1k_downloads")


def new_models_by_month(tagged: DataFrame) -> DataFrame:
    return (tagged.where(F.col("created_at").isNotNull())
            .groupBy("domain_group", month_start("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("models"), F.sum("downloads_count").alias("downloads")))


def stale_popular_models(tagged: DataFrame, as_of, days: int = 365) -> DataFrame:
    age = F.datediff(F.to_date(as_of), F.to_date("updated_at")).cast("int")
    return (tagged.where(F.col("popularity_tier").isin("Mega", "Popular") & F.col("updated_at").isNotNull())
            .withColumn("days_since_update", age)
            .where(F.col("days_since_update") > days)
            .select("model_id", "author", "popularity_tier", "updated_at", "days_since_update"))


def tag_frequency(tagged: DataFrame) -> DataFrame:
    """Models and summed downloads per tag; a tag repeated within one model counts once."""
    per_model = tagged.select("model_id", "downloads_count", F.explode(F.array_distinct("tags_raw")).alias("tag"))
    return (per_model.where(F.col("tag").isNotNull())
            .groupBy("tag").agg(F.count(F.lit(1)).alias("models"), F.sum("downloads_count").alias("downloads")))


def tasks_missing_from_seed(tagged: DataFrame, categories: DataFrame) -> DataFrame:
    grouped = (tagged.where(F.col("pipeline_tag").isNotNull())
               .groupBy("pipeline_tag")
               .agg(F.first("domain_group").alias("domain_group"), F.count(F.lit(1)).alias("models"),
                    F.sum("downloads_count").alias("downloads")))
    lookup = categories.select("pipeline_tag")
    return grouped.join(lookup, "pipeline_tag", "left_anti").select("pipeline_tag", "domain_group", "models", "downloads")


def approx_download_quantiles(tagged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per task: exact model count and approximate 50th, 90th and 99th percentiles of downloads.

    ``percentile_approx`` keeps a bounded-size summary per task and merges
    summaries across tasks; each result is an actual value whose rank is
    within ``1/accuracy`` of the exact one.
    """
    q = F.percentile_approx("downloads_count", [0.5, 0.9, 0.99], accuracy)
    return (tagged.where(F.col("pipeline_tag").isNotNull())
            .groupBy("pipeline_tag")
            .agg(F.count(F.lit(1)).alias("models"), q.alias("q"))
            .select("pipeline_tag", "models", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


# ----- analyses over the fact's observations (one row per model and load time) -----

def last_in_period(obs: DataFrame, period_col: str) -> DataFrame:
    """Each model's last observation (latest ``ingested_at``) within each period."""
    return latest_per_key(obs, ["model_id", period_col], ["ingested_at"])


def _with_previous(df: DataFrame, group: str, period: str, step_expr) -> DataFrame:
    """Attach the same group's downloads in the previous calendar period (NULL if no row).

    A self-join on (group, period - 1) rather than ``lag``, so a missing
    previous period gives NULL instead of an older period's value.
    """
    prev = df.select(F.col(group).alias("__g"), step_expr.alias("__p"), F.col("downloads").alias("prev_downloads"))
    joined = df.join(prev, (df[group].eqNullSafe(prev["__g"])) & (df[period] == prev["__p"]), "left")
    return joined.drop("__g", "__p").withColumn("change", F.col("downloads") - F.col("prev_downloads"))


def adoption_trend(obs: DataFrame, by: str, period: str = "week", keep_null: bool = False) -> DataFrame:
    """Models and downloads per ``by`` value and calendar period, with the change from the previous period.

    Each model counts once per period, at its last observation there, so
    download levels are not summed across loads.  ``period`` is ``"week"``
    (starting Monday) or ``"month"``.  Rows whose ``by`` is NULL are dropped
    unless ``keep_null``.
    """
    if period == "week":
        start, step = week_start("activity_date"), (lambda c: F.date_add(c, 7))
    elif period == "month":
        start, step = month_start("activity_date"), (lambda c: F.add_months(c, 1))
    else:
        raise ValueError(f"unknown period {period!r}")
    kept = last_in_period(obs.withColumn(period, start), period)
    if not keep_null:
        kept = kept.where(F.col(by).isNotNull())
    grouped = kept.groupBy(by, period).agg(F.count(F.lit(1)).alias("models"), F.sum("downloads_count").alias("downloads"))
    out = _with_previous(grouped, by, period, step(F.col(period)))
    return out.select(by, period, "models", "downloads", "prev_downloads", "change")


def adoption_trend_weekly(obs: DataFrame) -> DataFrame:
    """Per task tag and week."""
    return adoption_trend(obs, "pipeline_tag", "week")


def adoption_trend_monthly_by_domain(obs: DataFrame) -> DataFrame:
    """Per domain group and month."""
    from starloom.plans.tagging import domain_group
    return adoption_trend(obs.withColumn("domain_group", domain_group("pipeline_tag")), "domain_group", "month")


def library_trend_monthly(obs: DataFrame) -> DataFrame:
    monthly = last_in_period(obs.withColumn("month", month_start("activity_date")), "month")
    grouped = (monthly.groupBy("library_name", "month")
               .agg(F.count(F.lit(1)).alias("models"), F.sum("downloads_count").alias("downloads")))
    month_total = F.sum("downloads").over(Window.partitionBy("month"))
    return grouped.select("library_name", "month", "models", "downloads",
                          (F.col("downloads").cast("double") / month_total.cast("double")).alias("share"))


def model_download_deltas(obs: DataFrame) -> DataFrame:
    w = Window.partitionBy("model_id").orderBy("ingested_at")
    return (obs.select("model_id", "ingested_at", "downloads_count")
            .withColumn("prev_ingested_at", F.lag("ingested_at").over(w))
            .withColumn("prev_downloads", F.lag("downloads_count").over(w))
            .withColumn("delta", F.col("downloads_count") - F.col("prev_downloads")))


def tier_transitions(obs: DataFrame) -> DataFrame:
    w = Window.partitionBy("model_id").orderBy("ingested_at")
    pairs = (obs.select("model_id", "ingested_at", F.col("popularity_tier").alias("to_tier"))
             .withColumn("from_tier", F.lag("to_tier").over(w))
             .where(F.col("from_tier").isNotNull() & (F.col("from_tier") != F.col("to_tier"))))
    return (pairs.groupBy("from_tier", "to_tier")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("model_id").alias("models")))


def top_movers(obs: DataFrame, start: str, end: str, n: int = 20) -> DataFrame:
    """Models with the largest growth between their first and last observation in a date range.

    First and last are found with ``min_by``/``max_by`` in one aggregation
    per model, so no per-model sort is needed.
    """
    window = obs.where((F.col("activity_date") >= F.lit(start).cast("date")) &
                       (F.col("activity_date") <= F.lit(end).cast("date")))
    per_model = (window.groupBy("model_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min_by("downloads_count", "ingested_at").alias("first_downloads"),
                      F.max_by("downloads_count", "ingested_at").alias("last_downloads"),
                      F.max_by("author", "ingested_at").alias("author"))
                 .where(F.col("n") >= 2)
                 .withColumn("growth", F.col("last_downloads") - F.col("first_downloads")))
    ranked = ranked_top(per_model, n, [F.col("growth").desc_nulls_last(), _binary_asc("model_id")])
    return ranked.select("rank", "model_id", "author", "first_downloads", "last_downloads", "growth")


def author_concentration(obs: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the share of downloads held by the ``top`` authors with most downloads.

    Per (day, author) sums are computed first (one shuffle with partial
    aggregation), then each day's authors are ranked over those sums only;
    no day's raw rows are gathered in one place.
    """
    daily = latest_per_key(obs, ["model_id", "activity_date"], ["ingested_at"])
    per_author = daily.groupBy("activity_date", "author").agg(F.sum("downloads_count").alias("d"))
    w = (Window.partitionBy("activity_date", F.col("author").isNull())
         .orderBy(F.col("d").desc_nulls_last(), _binary_asc("author")))
    ranked = per_author.withColumn("r", F.row_number().over(w))
    in_top = F.col("author").isNotNull() & (F.col("r") <= top)
    out = (ranked.groupBy("activity_date")
           .agg(F.count("author").alias("authors"),
                F.sum("d").alias("total_downloads"),
                F.coalesce(F.sum(F.when(in_top, F.col("d"))), F.lit(0).cast("bigint")).alias("top10_downloads")))
    return out.select("activity_date", "authors", "total_downloads", "top10_downloads",
                      (F.col("top10_downloads").cast("double") / F.col("total_downloads").cast("double")).alias("top10_share"))


def author_tier_mix(authors: DataFrame) -> DataFrame:
    return (authors.groupBy("author_tier", "author_type")
            .agg(F.count(F.lit(1)).alias("authors"), F.sum("total_models").alias("models"),
                 F.sum("total_downloads").alias("downloads")))


# ----- datasets -----

def dataset_leaderboard(latest: DataFrame, n: int = 20) -> DataFrame:
    grouped = (latest.where(F.col("author").isNotNull())
               .groupBy("author")
               .agg(F.count(F.lit(1)).alias("datasets"), F.sum("downloads_count").alias("downloads"),
                    F.count("paper_id").alias("with_paper")))
    ranked = ranked_top(grouped, n, [F.col("downloads").desc_nulls_last(), _binary_asc("author")])
    return ranked.select("rank", "author", "datasets", "downloads", "with_paper")


def dataset_adoption_monthly(staged: DataFrame) -> DataFrame:
    monthly = staged.withColumn("month", month_start("ingested_at"))
    kept = latest_per_key(monthly, ["dataset_id", "month"], ["ingested_at", "downloads_count"])
    return (kept.groupBy("month")
            .agg(F.count_distinct("dataset_id").alias("datasets"), F.sum("downloads_count").alias("downloads"),
                 F.count("paper_id").alias("with_paper")))


LICENSE_TAG = "license:"


def license_mix(tagged: DataFrame) -> DataFrame:
    """Models and downloads per license tag, with shares of all; a model with several licenses counts under each."""
    named = F.transform(F.filter("tags_raw", lambda tag: F.startswith(tag, F.lit(LICENSE_TAG))), lambda tag: F.substring(tag, len(LICENSE_TAG) + 1, 1 << 30))
    licensed = tagged.select("downloads_count", F.explode_outer(F.array_distinct(named)).alias("license"))
    all_models = tagged.select(F.count("*")).scalar()
    all_downloads = tagged.select(F.sum("downloads_count")).scalar()
    grouped = licensed.groupBy("license").agg(F.count("*").alias("models"), F.sum("downloads_count").alias("downloads"))
    return grouped.select("license", "models", "downloads", (F.col("models") / all_models).alias("model_share"), (F.col("downloads") / all_downloads).alias("download_share"))


def last_of_month(observations: DataFrame) -> DataFrame:
    """Each model's last observation in every month of ``activity_date``, with the ``month``'s first day."""
    return latest_per_key(observations.withColumn("month", month_start("activity_date")), ["model_id", "month"], ["ingested_at"])


def adoption_cohorts(observed: DataFrame) -> DataFrame:
    """Models still observed, and their downloads, per creation month and months since.

    ``observed`` holds model_id, ingested_at, created_at and downloads_count of
    every observation.  A model belongs to the month of its earliest known
    creation time; models without one are left out.
    """
    monthly = observed.groupBy("model_id", month_start("ingested_at").alias("month")).agg(
        F.min("created_at").alias("created"), F.max(F.struct("ingested_at", "downloads_count")).alias("last"))
    # A model has one row per month here, so the window stays small.
    created = F.min("created").over(Window.partitionBy("model_id"))
    placed = monthly.withColumn("cohort_month", month_start(created)).where("cohort_month is not null").checkpoint()
    sizes = placed.groupBy("cohort_month").agg(F.count_distinct("model_id").alias("cohort_models"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    grouped = placed.groupBy("cohort_month", since).agg(F.count("*").alias("models"), F.sum("last.downloads_count").alias("downloads"))
    return grouped.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "models", "downloads", "cohort_models", (F.col("models") / F.col("cohort_models")).alias("active_share"))


def explain_adoption_change(observations: DataFrame) -> DataFrame:
    """Per task and month, the change in downloads by models that joined the task, left it, and stayed."""
    monthly = last_of_month(observations).select("model_id", "month", "pipeline_tag", "downloads_count").checkpoint()
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    now = monthly.select("model_id", "month", F.struct("pipeline_tag", "downloads_count").alias("now"))
    before = monthly.select("model_id", F.add_months("month", 1).alias("month"), F.struct("pipeline_tag", "downloads_count").alias("before"))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("model_id", "month").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    tasks = F.array_distinct(F.array("now.pipeline_tag", "before.pipeline_tag"))
    placed = both.where(F.col("month").between(F.add_months(F.lit(first), 1), F.lit(last))).select("*", F.explode(tasks).alias("pipeline_tag")).where("pipeline_tag is not null")
    is_in, was_in = (F.coalesce(F.col(f"{side}.pipeline_tag") == F.col("pipeline_tag"), F.lit(False)) for side in ("now", "before"))
    zero = F.lit(0).cast("long")

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(zero))

    now_count, count_before = F.col("now.downloads_count"), F.col("before.downloads_count")
    return placed.groupBy("pipeline_tag", "month").agg(
        total(is_in, now_count).alias("downloads"), total(was_in, count_before).alias("prev_downloads"),
        F.count_if(is_in & ~was_in).alias("joined_models"), total(is_in & ~was_in, now_count).alias("joined_downloads"),
        F.count_if(was_in & ~is_in).alias("left_models"), total(was_in & ~is_in, count_before).alias("left_downloads"),
        total(is_in & was_in, now_count - count_before).alias("growth"))


CUBE_COLUMNS = ["domain_group", "library_name", "author_type", "popularity_tier"]


def dashboard_cube(observations: DataFrame) -> DataFrame:
    """Models, authors, downloads and likes per month for every mix of CUBE_COLUMNS, subtotals included.

    ``grouped_by`` names the columns that a row is grouped by; the others are NULL.
    """
    kept = last_of_month(observations).select(
        "month", domain_group().alias("domain_group"), "library_name", author_type().alias("author_type"), "popularity_tier", "author", "downloads_count", "likes_count")
    subsets = [[c for bit, c in enumerate(CUBE_COLUMNS) if chosen >> bit & 1] for chosen in range(1 << len(CUBE_COLUMNS))]
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE_COLUMNS])
    sets = [[F.col("month"), *map(F.col, subset)] for subset in subsets]
    cube = kept.groupingSets(sets, "month", *CUBE_COLUMNS).agg(
        grouped_by.alias("grouped_by"), F.count("*").alias("models"), F.count_distinct("author").alias("authors"),
        F.sum("downloads_count").alias("downloads"), F.sum("likes_count").alias("likes"))
    months = kept.groupBy("month").agg(F.sum("downloads_count").alias("all_downloads"))
    return cube.join(months, "month").select(
        "month", "grouped_by", *CUBE_COLUMNS, "models", "authors", "downloads", "likes", (F.col("downloads") / F.col("all_downloads")).alias("download_share"))
