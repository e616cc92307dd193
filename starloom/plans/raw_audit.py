"""Audits of the raw feed: copies, reloads, late deliveries, unparsable fields, bad counts, churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.json import ABSENT, INTEGER, JSON_NULL, field, field_kind, field_text, parse
from starloom.functions.time import hours_between, parse_naive_utc, parse_timestamp
from starloom.operators.ordered import with_previous
from starloom.plans.staging import RAW_ORDER, keyed_model_rows, latest_model_rows


def find_repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows equal in all three columns that occur more than once, with their copy counts."""
    return (raw.groupBy("source_file", "ingested_at", "raw_data").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def find_reloaded_files(*raws: DataFrame) -> DataFrame:
    """Files loaded at more than one time: restamped old records that mislead a high-water mark."""
    deliveries = None
    for raw in raws:
        part = raw.select("source_file", "ingested_at")
        deliveries = part if deliveries is None else deliveries.unionByName(part)
    return (deliveries.groupBy("source_file")
            .agg(F.count_distinct("ingested_at").alias("loads"), F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("loads") > 1))


def late_loaded_files(*raws: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Deliveries (file and load time) loaded more than ``max_hours`` after their extract stamp."""
    rows = None
    for raw in raws:
        part = raw.select("source_file", "ingested_at",
                          parse_naive_utc(field(parse("raw_data"), "_ingested_at")).alias("extracted"))
        rows = part if rows is None else rows.unionByName(part)
    per = (rows.groupBy("source_file", "ingested_at")
           .agg(F.max("extracted").alias("extracted_at"), F.count(F.lit(1)).alias("rows")))
    lag = hours_between(F.col("ingested_at"), F.col("extracted_at"))
    return (per.withColumn("lag_hours", lag).where(F.col("lag_hours") > max_hours)
            .select("source_file", "ingested_at", "extracted_at", "lag_hours", "rows"))


def timestamp_parse_failures(raw: DataFrame, fields: tuple[str, ...] = ("createdAt", "lastModified")) -> DataFrame:
    """Present, non-null date-time texts that staging cannot parse, per field, with occurrences."""
    v = parse("raw_data")
    per_field = raw.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), field_text(v, f).alias("value")) for f in fields])).alias("x"))
    vals = per_field.select("x.field", "x.value").where(F.col("value").isNotNull())
    return (vals.where(parse_timestamp("value").isNull())
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences")))


def validate_raw_counts(raw: DataFrame, fields: tuple[str, ...] = ("downloads", "likes")) -> DataFrame:
    """One row per raw row and count field that is missing, null, not an integer or negative."""
    v = parse("raw_data")
    checks = []
    for f in fields:
        kind = field_kind(v, f)
        value = F.try_variant_get(v, f"$.{f}", "bigint")
        problem = (F.when(kind == ABSENT, F.lit("missing"))
                   .when(kind == JSON_NULL, F.lit("null"))
                   .when(kind != INTEGER, F.lit("not_integer"))
                   .when(value < 0, F.lit("negative")))
        checks.append(F.struct(F.lit(f).alias("field"), problem.alias("problem")))
    flagged = raw.select("source_file", "ingested_at", field(v, "modelId").alias("model_id"),
                         F.explode(F.array(*checks)).alias("c"))
    return (flagged.select("source_file", "ingested_at", "model_id", "c.field", "c.problem")
            .where(F.col("problem").isNotNull()))


def quarantine_model_records(raw: DataFrame, min_downloads: int) -> DataFrame:
    """Raw rows staging rejects: no model id, or the kept row of a model below the download floor."""
    v = parse("raw_data")
    missing = (raw.select("source_file", "ingested_at", field(v, "modelId").alias("model_id"), v.alias("__v"))
               .where(F.col("model_id").isNull())
               .select("source_file", "ingested_at", F.col("model_id"),
                       F.coalesce(field("__v", "downloads", "bigint"), F.lit(0).cast("bigint")).alias("downloads_count"),
                       F.lit("missing_model_id").alias("reason")))
    winners = latest_model_rows(raw)
    below = (winners.select("source_file", "ingested_at", "model_id",
                            F.coalesce(field(parse("raw_data"), "downloads", "bigint"), F.lit(0).cast("bigint"))
                            .alias("downloads_count"))
             .where(F.col("downloads_count") < min_downloads)
             .withColumn("reason", F.lit("below_floor")))
    return missing.unionByName(below)


def model_lifecycle(raw: DataFrame) -> DataFrame:
    """Per model: first and last load seen, number of loads, peak downloads and the kept row's downloads."""
    keyed = keyed_model_rows(raw).withColumn("downloads", field(parse("raw_data"), "downloads", "bigint"))
    order = F.struct(*[F.col(c) for c in RAW_ORDER])
    return (keyed.groupBy("model_id")
            .agg(F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
                 F.count_distinct("ingested_at").alias("loads"), F.max("downloads").alias("peak_downloads"),
                 F.max_by(F.struct(F.coalesce("downloads", F.lit(0).cast("bigint")).alias("d")), order).alias("w"))
            .select("model_id", "first_seen", "last_seen", "loads", "peak_downloads",
                    F.col("w.d").alias("last_downloads")))


def extract_churn(raw: DataFrame) -> DataFrame:
    """Per load: models in it, and how many are new, gone or kept versus the previous load.

    Each load learns the time of the load before it.  A model is kept when
    that is also the model's own previous appearance, found with a window
    partitioned by model, so no load's set is ever gathered in one place.
    """
    pairs = keyed_model_rows(raw).select("model_id", "ingested_at").distinct()
    loads = with_previous(raw.select("ingested_at").distinct(), "ingested_at", "previous")
    appeared = F.lag("ingested_at").over(Window.partitionBy("model_id").orderBy("ingested_at"))
    kept = pairs.join(loads, "ingested_at").withColumn("kept", appeared == F.col("previous"))
    counts = kept.groupBy("ingested_at").agg(F.count("*").alias("models"), F.count_if("kept").alias("kept_models"))
    full = loads.join(counts, "ingested_at", "left").fillna(0, ["models", "kept_models"])
    earlier = counts.select(F.col("ingested_at").alias("previous"), F.col("models").alias("previous_models"))
    return full.join(earlier, "previous", "left").select(
        "ingested_at", "models", (F.col("models") - F.col("kept_models")).alias("new_models"),
        (F.coalesce("previous_models", F.lit(0)) - F.col("kept_models")).alias("gone_models"), "kept_models")


def clean_author_names(raw: DataFrame) -> DataFrame:
    """Each distinct raw author value with its cleaned form (missing and null together as NULL)."""
    from starloom.functions.text import clean_string
    authors = raw.select(field(parse("raw_data"), "author").alias("author_raw")).distinct()
    return authors.select("author_raw", clean_string("author_raw").alias("author_clean"))


# Top-level JSON types by the start of the type that Spark names for a value.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def profile_fields(raw: DataFrame) -> DataFrame:
    """(field, json_type, rows, first_seen, last_seen) for every top-level field of the records, listed or not.

    Each record is parsed once and taken apart into its fields.  Text that is
    no JSON object counts as field '' of type 'malformed', and so does an
    object that repeats a name.
    """
    record = F.when(F.col("raw_data").rlike(r"^\s*\{"), F.try_parse_json("raw_data"))
    fields = raw.select(record.alias("record"), "ingested_at").lateralJoin(raw.sparkSession.tvf.variant_explode_outer(F.col("record").outer()))
    named = F.schema_of_variant("value")
    kind = F.lit("number")
    for start, json_type in JSON_TYPES.items():
        kind = F.when(F.startswith(named, F.lit(start)), json_type).otherwise(kind)
    malformed = F.col("record").isNull()
    typed = fields.where(F.col("key").isNotNull() | malformed).select(
        F.when(malformed, "").otherwise(F.col("key")).alias("field"), F.when(malformed, "malformed").otherwise(kind).alias("json_type"), "ingested_at")
    return typed.groupBy("field", "json_type").agg(
        F.count("*").alias("rows"), F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"))
