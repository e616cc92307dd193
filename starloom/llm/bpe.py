"""Byte-level BPE encoding and decoding of a text column.

Words repeat across a corpus, so merges run once per distinct word: the new words of a block of
documents are laid out end to end as bytes, an inverted index keeps the places of every mergeable
pair, and the merges are replayed in rank order, updating only the neighbours a merge touches.

Ids are stored as a binary column of little-endian unsigned 32-bit integers, which
`numpy.frombuffer(ids, "<u4")` reads without copying.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How text is cut into words before merging; fixed by the published vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_BYTES = [bytes([value]) for value in range(256)]
BLOCK_CHARS = 1 << 19
REMEMBERED_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of `base64-token rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def replay_merges(words: Sequence[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Packed ids of each word, by replaying the merges over all words at once.

    Lowest rank first and leftmost first within a word. A merge can open a pair of lower rank than
    its own; the rest of its places then go back to the index until that pair is done.
    """
    parts: list[bytes | None] = []
    for word in words:
        parts += [word] if word in ranks else [SINGLE_BYTES[value] for value in word]
        parts.append(None)
    following = list(range(1, len(parts) + 1))
    preceding = list(range(-1, len(parts) - 1))
    places: defaultdict[int, list[int]] = defaultdict(list)
    rank_of = ranks.get
    for at, (left, right) in enumerate(zip(parts, parts[1:])):
        if left is not None and right is not None and (rank := rank_of(left + right)) is not None:
            places[rank].append(at)
    waiting = list(places)
    heapq.heapify(waiting)
    while waiting:
        rank = heapq.heappop(waiting)
        found = sorted(places.pop(rank, ()))
        for done, at in enumerate(found, 1):
            left, after = parts[at], following[at]
            if not left or not (right := parts[after]) or rank_of(merged := left + right) != rank:
                continue
            parts[at], parts[after] = merged, b""
            following[at] = end = following[after]
            preceding[end] = at
            lower = False
            before = preceding[at]
            for start, joined in (
                (before, parts[before] + merged if before >= 0 and parts[before] else None),
                (at, merged + parts[end] if parts[end] else None),
            ):
                if joined is not None and (new := rank_of(joined)) is not None:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(start)
                    lower |= new < rank
            if lower and done < len(found):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank] += found[done:]
                break
    packed, ids = [], []
    for part in parts:
        if part is None:
            packed.append(pack(f"<{len(ids)}I", *ids))
            ids = []
        elif part:
            ids.append(ranks[part])
    return packed


@lru_cache(maxsize=1)
def _remembered(vocabulary: frozenset[tuple[bytes, int]]) -> dict[str, bytes]:
    """Ids of words that this Python process has met: a worker keeps them from task to task."""
    return {}


def forget_unused(known: dict[str, bytes], used: set[str], most: int) -> None:
    """Once `known` holds over `most` words, drop those that the texts at hand don't use."""
    if len(known) > most:
        kept = {word: known[word] for word in used if word in known}
        known.clear()
        known.update(kept)


def _encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], list[bytes]]:
    """Encodes lists of texts, remembering the ids of words seen before."""
    import regex

    words_of = regex.compile(WORD_PATTERN).findall
    known = _remembered(frozenset(ranks.items()))

    def encode_texts(texts: list[str]) -> list[bytes]:
        cut = [words_of(text) for text in texts]
        used = set().union(*cut)
        forget_unused(known, used, REMEMBERED_WORDS)
        new = [word for word in used if word not in known]
        known.update(zip(new, replay_merges([word.encode() for word in new], ranks)))
        return [b"".join([known[word] for word in words]) for words in cut]

    return encode_texts


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts, about BLOCK_CHARS characters at a time; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _decoded(ids: bytes, token_of: dict[int, bytes]) -> bytes:
    return b"".join([token_of[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Ids of each text as packed little-endian 32-bit integers; null and empty texts give no ids.

    Special tokens are never produced: their names in a text are ordinary text.
    """

    def encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_texts = _encoder(ranks)
        for batch in batches:
            yield pd.Series([ids for block in _blocks(batch.fillna("")) for ids in encode_texts(block)], dtype=object)

    return F.pandas_udf(encode_batches, "binary")(text)


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Bytes of each packed id sequence; null gives null, an id outside the vocabulary fails."""

    def decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token_of = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            yield pd.Series([None if value is None else _decoded(value, token_of) for value in batch], dtype=object)

    return F.pandas_udf(decode_batches, "binary")(ids)


def round_trip(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Struct of `token_ids`, as by encode, and `decoded`, the bytes those ids decode to, in one Python pass."""

    def convert_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_texts = _encoder(ranks)
        token_of = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            ids = [ids for block in _blocks(batch.fillna("")) for ids in encode_texts(block)]
            yield pd.DataFrame({"token_ids": ids, "decoded": [_decoded(value, token_of) for value in ids]}, dtype=object)

    return F.pandas_udf(convert_batches, "token_ids binary, decoded binary")(text)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Documents with `token_ids` (packed ids) and `n_tokens`; a column of either name is replaced."""
    encoded = docs.withColumn("token_ids", encode("text", ranks))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of ids and SHA-256 of the ids and of the text decoded from them."""
    return docs.select("doc_id", round_trip("text", ranks).alias("both")).select(
        "doc_id",
        (F.octet_length("both.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )
