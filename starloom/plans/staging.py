"""Staging: typed, deduplicated and audited records from the raw tables.

The raw tables hold one JSON record per row (``raw_data``) with its load
time (``ingested_at``) and landed file (``source_file``).  Each record is
parsed once into a variant and its fields are read with explicit types; no
schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.json import field, parse
from starloom.functions.time import parse_naive_utc, parse_timestamp
from starloom.operators.columns import keep_valid, once
from starloom.operators.dedupe import latest_per_key
from starloom.rules import MIN_DOWNLOADS

# Tie rules for "the newest raw row": latest load, then greatest file path, then greatest record text.
RAW_ORDER = ["ingested_at", "source_file", "raw_data"]

STG_MODELS_COLUMNS = [
    "model_id", "model_name", "author", "pipeline_tag", "library_name", "downloads_count", "likes_count",
    "tags_raw", "created_at", "updated_at", "ingested_at", "source_file", "_loaded_at", "_model_name",
]
STG_DATASETS_COLUMNS = [
    "dataset_id", "author", "tags_raw", "downloads_count", "likes_count", "paper_id", "created_at",
    "updated_at", "ingested_at", "_loaded_at", "_model_name",
]


def add_audit_columns(df: DataFrame, model_name: str, at: Column | None = None) -> DataFrame:
    """Append the build time (``_loaded_at``) and the producing table's name (``_model_name``)."""
    return df.withColumns({
        "_loaded_at": at if at is not None else F.current_timestamp(),
        "_model_name": F.lit(model_name),
    })


def _model_fields(v: Column, lenient: bool) -> list[Column]:
    return [
        field(v, "modelId").alias("model_id"),
        field(v, "id").alias("model_name"),
        field(v, "author").alias("author"),
        field(v, "pipeline_tag").alias("pipeline_tag"),
        field(v, "library_name").alias("library_name"),
        field(v, "downloads", "bigint", lenient).alias("downloads"),
        field(v, "likes", "bigint", lenient).alias("likes"),
        field(v, "tags", "array<string>", lenient).alias("tags"),
        parse_timestamp(field(v, "createdAt")).alias("created_at"),
        parse_timestamp(field(v, "lastModified")).alias("updated_at"),
    ]


def parse_model_records(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Every raw model row as typed columns, no row dropped and no default applied.

    ``extracted_at`` is the extract stamp ``_ingested_at`` read as UTC.
    """
    v = parse("raw_data", lenient)
    return (raw.select(v.alias("__v"), "ingested_at", "source_file")
            .select(*_model_fields(F.col("__v"), lenient),
                    parse_naive_utc(field("__v", "_ingested_at")).alias("extracted_at"),
                    "ingested_at", "source_file"))


def keyed_model_rows(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Raw model rows with their ``model_id`` (the ``modelId`` field); rows without one are dropped.

    Only the key is needed from every row, so it is read with a streaming
    path lookup instead of building the whole record; rows that are later
    kept are parsed in full (and strictly) by :func:`type_model_rows`.  A
    row with no key that is not valid JSON raises unless ``lenient``.
    """
    mid = F.get_json_object("raw_data", "$.modelId")
    if not lenient:
        error = F.raise_error(F.concat(F.lit("malformed JSON record in "), F.col("source_file")))
        mid = F.coalesce(mid, F.when(F.try_parse_json("raw_data").isNull(), error).cast("string"))
    return raw.select(once(mid).alias("model_id"), "raw_data", "ingested_at", "source_file").where(F.col("model_id").isNotNull())


def latest_model_rows(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """The one raw row per model that staging keeps, before the download floor.

    The key is read first and only the winning rows are parsed in full, so
    the wide parse runs once per model rather than once per load.
    """
    return latest_per_key(keyed_model_rows(raw, lenient), ["model_id"], RAW_ORDER)


def model_observations(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """One raw row per model and load time (tie rules as in staging), before any floor."""
    return latest_per_key(keyed_model_rows(raw, lenient), ["model_id", "ingested_at"], ["source_file", "raw_data"])


def type_model_rows(rows: DataFrame, lenient: bool = False, extra: dict | None = None) -> DataFrame:
    """Typed staging columns of keyed raw rows; counts default to 0; keeps ``raw_data`` for lineage.

    ``extra`` maps further output names to functions of the parsed record
    (a variant column), for fields staging does not carry by default.
    """
    v = parse("raw_data", lenient)
    zero = F.lit(0).cast("bigint")
    named = _model_fields(F.col("__v"), lenient)
    renamed = {"downloads": "downloads_count", "likes": "likes_count", "tags": "tags_raw"}
    out = []
    for col, name in zip(named, ["model_id", "model_name", "author", "pipeline_tag", "library_name", "downloads",
                                 "likes", "tags", "created_at", "updated_at"]):
        if name in ("downloads", "likes"):
            out.append(F.coalesce(col, zero).alias(renamed[name]))
        elif name in renamed:
            out.append(col.alias(renamed[name]))
        else:
            out.append(col)
    out += [fn(F.col("__v")).alias(name) for name, fn in (extra or {}).items()]
    return rows.select(once(v).alias("__v"), "raw_data", "ingested_at", "source_file").select(
        *out, "ingested_at", "source_file", "raw_data")


def stage_models(raw: DataFrame, as_of: Column, min_downloads: int = MIN_DOWNLOADS, lenient: bool = False,
                 extra: dict | None = None) -> DataFrame:
    """Newest raw row per model id, typed and audited, then the download floor.

    Deduplication comes first: a model whose newest row is below the floor
    disappears, an older row never stands in for it.  ``extra`` adds
    columns computed from the kept record (see :func:`type_model_rows`).
    """
    typed = type_model_rows(latest_model_rows(raw, lenient), lenient, extra)
    staged = add_audit_columns(typed, "stg_models", as_of)
    return keep_valid(staged, ["model_id"], {"downloads_count": min_downloads}).select(
        *STG_MODELS_COLUMNS, *(extra or {}))


def _dataset_fields(v: Column, lenient: bool) -> list[Column]:
    return [
        field(v, "id").alias("dataset_id"),
        field(v, "author").alias("author"),
        field(v, "tags", "array<string>", lenient).alias("tags_raw"),
        F.coalesce(field(v, "downloads", "bigint", lenient), F.lit(0).cast("bigint")).alias("downloads_count"),
        F.coalesce(field(v, "likes", "bigint", lenient), F.lit(0).cast("bigint")).alias("likes_count"),
        field(v, "paperswithcode_id").alias("paper_id"),
        parse_timestamp(field(v, "createdAt")).alias("created_at"),
        parse_timestamp(field(v, "lastModified")).alias("updated_at"),
    ]


def stage_datasets_with_lineage(raw: DataFrame, as_of: Column, lenient: bool = False) -> DataFrame:
    """Staged dataset rows plus ``source_file`` and ``raw_data`` for tie-breaking."""
    v = parse("raw_data", lenient)
    typed = raw.select(v.alias("__v"), "raw_data", "ingested_at", "source_file").select(
        *_dataset_fields(F.col("__v"), lenient), "ingested_at", "source_file", "raw_data")
    return add_audit_columns(typed, "stg_datasets", as_of).where(F.col("dataset_id").isNotNull())


def stage_datasets(raw: DataFrame, as_of: Column, lenient: bool = False) -> DataFrame:
    """Typed, audited dataset rows with a non-NULL id; every raw row kept (no dedupe, no floor)."""
    return stage_datasets_with_lineage(raw, as_of, lenient).select(*STG_DATASETS_COLUMNS)


def latest_datasets(raw: DataFrame, as_of: Column, lenient: bool = False) -> DataFrame:
    """Newest staged row per dataset id, so counts are levels rather than sums over loads."""
    staged = stage_datasets_with_lineage(raw, as_of, lenient)
    return latest_per_key(staged.select(*STG_DATASETS_COLUMNS, "source_file", "raw_data"),
                          ["dataset_id"], RAW_ORDER).select(*STG_DATASETS_COLUMNS)
