"""Token ids as ORC files, ordered by document id.

ORC run-length encodes the integers, keeps row indexes and Bloom filters on the document id, and
lets readers take stripes in parallel and skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}
REMEMBERED_PIECES = 600_000
# How the tokenizer splits text into words, after lower-casing it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for texts of Latin-1 characters only, whose letters and numbers can be listed.
LATIN_SPLIT = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\\sa-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")
LATIN = re.compile("[\x21-\x7e¡-ÿ]+")


class PieceIds(dict):
    """Packed ids of pieces of text, found out when first asked for.

    Most new pieces are known words with other punctuation around them. So a piece is split as the
    tokenizer would, and only new words go through its merges. Pieces of other than Latin-1 characters,
    whose normal forms need more care, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # Visible ASCII characters stand for their own bytes, other Latin-1 characters are spelled as two.
        self.spelling = {code: as_bytes(chr(code))[0][0] for code in range(0xA1, 0x100)}
        self.splits_alike = json.dumps(SPLIT) in tokenizer_json
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if self.splits_alike and piece.isascii() and piece.isalpha():
            word = piece.lower()
            found = self.words.get(word) or self._merge(word)
        elif self.splits_alike and LATIN.fullmatch(piece):
            found = b"".join([self.words.get(word) or self._merge(word) for word in LATIN_SPLIT.findall(piece.lower())])
        else:
            found = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = found
        return found

    def _merge(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.translate(self.spelling)
        found = array("i", [token.id for token in self.merges.tokenize(spelled)]).tobytes()
        self.words[word] = found
        return found

    def forget(self) -> None:
        """Start anew once many pieces or words are held."""
        for held in (self, self.words):
            if len(held) > REMEMBERED_PIECES:
                held.clear()


@lru_cache(maxsize=1)
def _piece_ids(tokenizer_json: str) -> PieceIds:
    """A Python worker keeps the ids of pieces from task to task."""
    return PieceIds(tokenizer_json)


def encode_with_tokenizer(text: Column | str, tokenizer_json: str, end_id: int) -> Column:
    """Ids of each text (null: empty) by a tokenizer definition, then `end_id`, as array<int>.

    The tokenizer must drop white space and never look across it. Then the text between two
    spaces or line ends encodes on its own.
    """

    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        known = _piece_ids(tokenizer_json)
        end = array("i", [end_id]).tobytes()
        for batch in batches:
            known.forget()
            pieces = [(value or "").replace("\n", " ").split(" ") for value in batch]
            rows = [np.frombuffer(b"".join(map(known.__getitem__, own)) + end, np.int32) for own in pieces]
            yield pd.Series(rows, index=batch.index, dtype=object)

    return F.pandas_udf(encode_batches, "array<int>")(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) into ORC files below `path`, rows ascending by doc_id across and within files."""
    # Ranges come first: finding their bounds runs all steps before them once more.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", encode_with_tokenizer("text", tokenizer_json, end_id).alias("token_ids"))
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, token_ids) of token files; filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, token_ids array<int>").orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the files' one long sequence, with a checksum of them.

    Files hold disjoint ranges of document ids, so a document starts after the ids of all earlier
    files and those before it in its own. Only counts are shuffled, and one row per file is ordered
    in a single task. Repeated document ids share files and are told apart by their ids' checksum.
    """

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        import zlib

        return pd.Series([zlib.crc32(np.asarray(value, "<u4").tobytes()) for value in ids], index=ids.index)

    rows = read_token_files(spark, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"),
        F.col("_metadata.file_path").alias("file"),
    )
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(starts, "file")
    return placed.select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
