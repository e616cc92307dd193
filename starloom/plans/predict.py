"""Suggesting a task tag for models that lack one (multinomial naive Bayes on Spark).

Features of a model are its distinct tags, its library (``lib:<name>``) and
its author (``author:<name>``).  Training is two aggregations over the
tagged models: class counts and (task, feature) counts.  Scoring joins each
untagged model's features with the (task, feature) counts, so only tasks
that share at least one feature with the model are scored; nothing pairs
every model with every task.  With Laplace smoothing ``alpha`` and
vocabulary size ``V``:

    log P(task | features) = log prior(task)
                             + |features| * log(alpha / (n_task + alpha * V))
                             + sum over shared features of log((c + alpha) / alpha)

where ``n_task`` is the number of feature occurrences of the task and
``c`` the count of one feature with the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.tagging import domain_group


def model_features(models: DataFrame, task_names: DataFrame | None = None) -> DataFrame:
    """(model_id, feature) pairs, each feature once per model.

    Tags equal to a task name are left out (``task_names`` has one column,
    ``feature``): a tagged model lists its own task among its tags, which
    an untagged model never does, so that tag would teach nothing usable.
    """
    tags = F.coalesce(F.col("tags_raw"), F.array().cast("array<string>"))
    extra = F.array(F.concat(F.lit("lib:"), F.col("library_name")), F.concat(F.lit("author:"), F.col("author")))
    feats = F.array_distinct(F.filter(F.concat(tags, extra), lambda x: x.isNotNull()))
    pairs = models.select("model_id", F.explode(feats).alias("feature"))
    if task_names is not None:
        # a handful of task names: adaptive execution broadcasts them from their measured size
        pairs = pairs.join(task_names, "feature", "left_anti")
    return pairs


def task_names(labelled: DataFrame) -> DataFrame:
    """Distinct task tags of the labelled models, as a one-column ``feature`` table."""
    return labelled.select(F.col("pipeline_tag").alias("feature")).distinct()


def train(labelled: DataFrame, alpha: float = 1.0, names: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-task terms and per-(task, feature) bonuses from models that have a task tag.

    Returns ``(tasks, bonuses)``: ``tasks`` has ``pipeline_tag``,
    ``log_prior`` and ``log_unseen`` (the smoothed log-probability of a
    feature never seen with the task); ``bonuses`` has ``pipeline_tag``,
    ``feature`` and ``bonus`` = log((count + alpha) / alpha).
    """
    names = task_names(labelled) if names is None else names
    feats = model_features(labelled, names).join(labelled.select("model_id", "pipeline_tag"), "model_id")
    pair_counts = feats.groupBy("pipeline_tag", "feature").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = feats.select(F.count_distinct("feature")).scalar()
    models_total = labelled.select(F.count(F.lit(1))).scalar()
    per_task = (labelled.groupBy("pipeline_tag").agg(F.count(F.lit(1)).alias("models"))
                .join(feats.groupBy("pipeline_tag").agg(F.count(F.lit(1)).alias("n")), "pipeline_tag", "left")
                .fillna(0, ["n"]))
    tasks = per_task.select(
        "pipeline_tag",
        F.log(F.col("models") / models_total.cast("double")).alias("log_prior"),
        F.log(F.lit(alpha) / (F.col("n") + F.lit(alpha) * vocabulary)).alias("log_unseen"))
    bonuses = pair_counts.select("pipeline_tag", "feature", F.log((F.col("c") + alpha) / F.lit(alpha)).alias("bonus"))
    return tasks, bonuses


def suggest(unlabelled: DataFrame, tasks: DataFrame, bonuses: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Best-scoring task per model among tasks sharing a feature with it, with a confidence.

    ``confidence`` is the posterior normalised over the scored tasks;
    ``evidence`` counts the model's features seen with the suggested task.
    """
    feats = model_features(unlabelled, names)
    n_feats = feats.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_features"))
    shared = (feats.join(bonuses, "feature")
              .groupBy("model_id", "pipeline_tag")
              .agg(F.sum("bonus").alias("bonus"), F.count(F.lit(1)).alias("evidence")))
    scored = (shared.join(tasks, "pipeline_tag").join(n_feats, "model_id")
              .withColumn("score", F.col("log_prior") + F.col("n_features") * F.col("log_unseen") + F.col("bonus")))
    w = Window.partitionBy("model_id")
    ranked = (scored
              .withColumn("z", F.max("score").over(w))
              .withColumn("p", F.exp(F.col("score") - F.col("z")))
              .withColumn("confidence", F.col("p") / F.sum("p").over(w))
              .withColumn("r", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("pipeline_tag")))))
    best = ranked.where(F.col("r") == 1)
    return best.select("model_id", F.col("pipeline_tag").alias("suggested_task"),
                       domain_group("pipeline_tag").alias("suggested_domain"), "confidence", "evidence")


def predict_missing_task(tagged: DataFrame, alpha: float = 1.0) -> DataFrame:
    """A suggestion for every tagged model with no pipeline tag, learned from those that have one."""
    labelled = tagged.where(F.col("pipeline_tag").isNotNull())
    unlabelled = tagged.where(F.col("pipeline_tag").isNull())
    names = task_names(labelled)
    tasks, bonuses = train(labelled, alpha, names)
    informed = suggest(unlabelled, tasks, bonuses, names)
    # A model that shares nothing with a labelled one gets the most common task, with its share as confidence.
    common = tasks.orderBy(F.col("log_prior").desc(), "pipeline_tag").limit(1).select(
        F.col("pipeline_tag").alias("suggested_task"), domain_group("pipeline_tag").alias("suggested_domain"),
        F.exp("log_prior").alias("confidence"), F.lit(0).cast("long").alias("evidence"))
    rest = unlabelled.select("model_id").join(informed, "model_id", "left_anti").join(F.broadcast(common))
    return informed.unionByName(rest)
