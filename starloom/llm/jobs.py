"""Runnable text jobs: each takes (spark, tables_dir) and returns one row per document or page.

`documents` has doc_id, text, lang and source; `labels` has doc_id and quality; `pages` has
page_id, url and html. Tokenizer files come from `tokenizer_dir`, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import (
    alignment,
    bpe,
    fingerprints,
    html_text,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    outliers,
    quality,
    token_files,
    vector_codes,
)
from starloom.session import work_dir
from starloom.sources.tables import read_table


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def keep_batches_small(spark: SparkSession) -> None:
    """Rows handed to Python at a time: single texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep_batches_small(spark)
    return read_table(spark, tables_dir, "documents")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's BPE ids and of the text decoded from them."""
    ranks = bpe.read_ranks(str(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)))
    return bpe.token_digests(_documents(spark, tables_dir), ranks)


def write_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to ORC files and report, from the files, where each document stands."""
    tokenizer = _tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text(encoding="utf-8")
    path = work_dir(spark, "token-ids")
    token_files.write_token_files(_documents(spark, tables_dir), path, tokenizer, end_id=2)
    return token_files.token_positions(spark, path)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how like it is to an edited copy's and to the next document's."""
    return fingerprints.edited_likeness(_documents(spark, tables_dir))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that spread across sources, and how many it lost."""
    cleaned = line_dedup.remove_boilerplate(_documents(spark, tables_dir))
    return cleaned.select("doc_id", "source", "removed_lines", "text")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighted 1, 2, 3 in turn, takes of each document."""
    return mixing.taken_words(_documents(spark, tables_dir))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept or an outlier of its language and source."""
    return outliers.judge_documents(_documents(spark, tables_dir))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of each document, by shingles of two words, and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(_documents(spark, tables_dir), shingle_words=2)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    return language.predict_held_out(_documents(spark, tables_dir))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each web page."""
    keep_batches_small(spark)
    return read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its source's record, and whether it is kept."""
    return quality.classify_quality(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = neighbours.usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding").checkpoint()
    return neighbours.nearest_neighbours(vectors, vectors.where("id % 20 = 0"), k=20)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte code of each vector, by codebooks learned from all of them, and what it loses."""
    return vector_codes.code_report(read_table(spark, tables_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of a byte-level and a SentencePiece tokenizer line up in each document, against the whole corpus."""
    first = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text(encoding="utf-8")
    second = _tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    return alignment.align_tokenizers(_documents(spark, tables_dir), first, second)
