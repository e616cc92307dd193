"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns the documents it passes on, with the columns
of `documents`; the last adds token ids. `run` writes every stage's result as Parquet in the shared
folder before the next one reads it, so a lost executor never costs more than the stage it hits.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, line_dedup, mixing, near_duplicates, quality
from starloom.llm.jobs import keep_batches_small
from starloom.session import work_dir
from starloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = quality.classify_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take boilerplate lines out of every text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keep_batches_small(spark)
    grouped = near_duplicates.group_near_duplicates(docs)
    return docs.join(grouped.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix sources by the square root of their size, which tempers large ones; small ones repeat up to three times."""
    mixed = mixing.mix_sources(docs, mixing.count_words("text"), F.sqrt(F.greatest("source_size", F.lit(1))))
    return mixing.repeat_documents(docs, mixed)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's BPE ids, packed as 32-bit integers, and their number."""
    keep_batches_small(spark)
    ranks = bpe.read_ranks(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    return bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole `documents` table of `tables_dir`."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
