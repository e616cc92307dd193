"""How two tokenizers' ids line up over a corpus: inverted bitmaps of documents for each linked pair of ids.

Tokens of the two vocabularies are linked where their byte ranges overlap. Documents are numbered within
blocks. For every linked pair of ids a block keeps a posting: the compressed bitmap of the documents that
hold the link, and planes for documents that hold it more than once. Bitmaps of different blocks never
overlap, so their population counts add up to a pair's documents. The sums go back to the postings, and
these give each document its scores. Texts are read and encoded once.

A posting list of a common pair has one row for each block, not for each document, and a block is bounded
in documents and links, so neither common pairs nor long texts gather in one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 4096
BLOCK_LINKS = 4_000_000
REMEMBERED_WORDS = 200_000
# Words encoded as one text.
RUN_WORDS = 256
# From a space that follows no white space up to the next such space. Neither tokenizer looks across these marks.
WORDS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*")
POSTING = {"a": pa.int32(), "b": pa.int32(), "documents": pa.int32(), "holders": pa.binary(), "planes": pa.list_(pa.binary())}
COUNTS = dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64())
DOCUMENT = {"place": pa.int32(), "doc_id": pa.int64(), **COUNTS, "groups_sha256": pa.string()}
INDEX = "block long, a int, b int, documents int, holders binary, planes array<binary>, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Aligner:
    """Encodes words with both tokenizers and links their tokens; remembers words."""

    def __init__(self, tokenizer_json: str, sentencepiece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=sentencepiece_model)
        # In byte-level vocabularies one character stands for each byte.
        self.first_length = np.zeros(self.first.get_vocab_size() + 1, np.int64)
        for piece, number in self.first.get_vocab(with_added_tokens=False).items():
            self.first_length[number] = len(piece)
        pieces = map(self.second.id_to_piece, range(self.second.vocab_size()))
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.second_length = np.array(list(map(len, self.second_bytes)))
        numbers = range(max(len(self.first_length), len(self.second_length)))
        self.written = {mark: np.array([f"{number}{mark}" for number in numbers], object) for mark in ",|;"}
        if any(b" " in piece.lstrip(b" ") for piece in self.second_bytes):
            raise ValueError("pieces of the second tokenizer may hold spaces at their start only")
        self.known: dict[str, tuple | None] = {}

    def learn(self, words: set[str]) -> None:
        """Align the new ones of `words`; None stands for those that the second tokenizer changes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {word: self.known[word] for word in words if word in self.known}
        new = words.difference(self.known)
        # Encoding many words as one text saves time. Behind white space the first tokenizer may not start a token at the next word.
        joined = [word for word in new if not word[-1].isspace()]
        runs = [joined[at : at + RUN_WORDS] for at in range(0, len(joined), RUN_WORDS)] + [[word] for word in new if word[-1].isspace()]
        # The second tokenizer adds a space of its own, but not to an empty text: words of spaces only stand behind a letter.
        behind = self.second.encode("x")
        while runs:
            texts = list(map("".join, runs))
            firsts = self.first.encode_batch_fast(texts, add_special_tokens=False)
            seconds = self.second.encode([text[1:] if text.strip(" ") else "x" + text for text in texts], num_threads=1)
            kept, changed = [], []
            for run, text, first, second in zip(runs, texts, firsts, seconds):
                second = second if text.strip(" ") else second[len(behind) :]
                if b"".join(map(self.second_bytes.__getitem__, second)) == text.encode():
                    kept.append((run, first.ids, second))
                elif len(run) == 1:
                    self.known[run[0]] = None
                else:
                    changed += [run[: len(run) // 2], run[len(run) // 2 :]]
            if kept:
                found, firsts, seconds = (list(chain.from_iterable(column)) for column in zip(*kept))
                self.known.update(zip(found, self._align(found, firsts, seconds)))
            runs = changed

    def _align(self, words: list[str], first: list[int], second: list[int]) -> Iterator[tuple]:
        """For each of `words`, whose ids follow one another: token counts, groups as text and number, and linked pairs.

        Between two neighbouring token ends lies one token of each tokenizer, so each such stretch is
        a link; where both end, a group ends.
        """
        a, b = np.array(first), np.array(second)
        ends_a, ends_b = self.first_length[a].cumsum(), self.second_length[b].cumsum()
        marks = np.zeros(ends_a[-1] + 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        marks = marks[ends]
        done_a, done_b = (marks & 1).cumsum(), (marks >> 1).cumsum()
        pairs = (a[done_a - (marks & 1)] << 32 | b[done_b - (marks >> 1)]).tobytes()

        # A group is written as its first tokens, then its second ones.
        closed = marks == 3
        last_a, last_b = done_a[closed], done_b[closed]
        size_a, size_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        place_a = np.arange(len(a)) + np.repeat(last_b - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(last_a, size_b)
        parts = np.empty(len(a) + len(b), object)
        parts[place_a], parts[place_b] = self.written[","][a], self.written[","][b]
        parts[place_a[last_a - 1]], parts[place_b[last_b - 1]] = self.written["|"][a[last_a - 1]], self.written[";"][b[last_b - 1]]
        parts = parts.tolist()

        word_ends = np.cumsum([len(word.encode()) for word in words])
        counts = [np.diff(np.searchsorted(of, word_ends, "right"), prepend=0).tolist() for of in (ends_a, ends_b, ends[closed], ends)]
        part = link = 0
        for in_a, in_b, groups, links in zip(*counts):
            yield in_a, in_b, "".join(parts[part : part + in_a + in_b]), groups, pairs[8 * link : 8 * (link + links)]
            part, link = part + in_a + in_b, link + links

    def document(self, words: list[str]) -> tuple[tuple, np.ndarray]:
        """(n_a, n_b, n_groups, n_links, digest of the groups) of a text's words, and its linked pairs, repeats included."""
        found = [self.known[word] for word in words]
        if not found or None in found:
            return (0, 0, 0, 0, ""), np.empty(0, np.int64)
        n_a, n_b, groups, n_groups, pairs = zip(*found)
        linked = np.frombuffer(b"".join(pairs), np.int64)
        return (sum(n_a), sum(n_b), sum(n_groups), len(linked), sha256("".join(groups)[:-1].encode()).hexdigest()), linked


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, sentencepiece_model: bytes) -> Aligner:
    """A Python worker keeps its aligner, and the words it has learned, from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
    return Aligner(tokenizer_json, sentencepiece_model)


def pack_places(places: np.ndarray) -> bytes:
    """Ascending places of documents as a compressed bitmap: 16-bit places while they take less room than a bit for each document."""
    if 16 * len(places) < BLOCK_DOCUMENTS:
        return places.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def places_of(bitmap: bytes) -> np.ndarray:
    """The places that `pack_places` was given."""
    if 8 * len(bitmap) < BLOCK_DOCUMENTS:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _postings(linked: list[np.ndarray]) -> dict[str, list | np.ndarray]:
    """Columns of one posting for each distinct pair in a block's documents."""
    counted = [np.unique(pairs, return_counts=True) for pairs in linked]
    pairs, times = (np.concatenate(column) for column in zip(*counted))
    places = np.repeat(np.arange(len(linked)), [len(distinct) for distinct, _ in counted])
    order = np.argsort(pairs, kind="stable")
    pairs, times, places = pairs[order], times[order], places[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(starts[1:], len(pairs))
    holders, planes = [], []
    for start, end, most in zip(starts.tolist(), ends.tolist(), np.maximum.reduceat(times, starts).tolist() if len(starts) else []):
        holders.append(pack_places(places[start:end]))
        planes.append([pack_places(places[start:end][(times[start:end] - 1) >> bit & 1 == 1]) for bit in range((most - 1).bit_length())])
    keys = pairs[starts]
    return {"a": keys >> 32, "b": keys & 0xFFFFFFFF, "documents": ends - starts, "holders": holders, "planes": planes}


def index_links(docs: DataFrame, tokenizer_json: str, sentencepiece_model: bytes) -> DataFrame:
    """Rows of two kinds for `docs` (doc_id, text): a posting for each block and linked pair, and a row for each document.

    The columns of the other kind are null.
    """
    types = {"block": pa.int64(), **POSTING, **DOCUMENT}

    def as_batch(block: int, columns: dict) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        columns["block"] = np.full(length, block)
        filled = [pa.array(columns[name], kind) if name in columns else pa.nulls(length, kind) for name, kind in types.items()]
        return pa.RecordBatch.from_arrays(filled, list(types))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, sentencepiece_model)
        block, links = TaskContext.get().partitionId() << 32, 0
        rows, linked = [], []
        for batch in batches:
            texts = [WORDS.findall(" " + text) if text else [] for text in batch["text"].to_pylist()]
            aligner.learn(set().union(*texts))
            for doc_id, words in zip(batch["doc_id"].to_pylist(), texts):
                counts, pairs = aligner.document(words)
                rows.append((len(rows), doc_id, *counts))
                linked.append(pairs)
                links += len(pairs)
                if len(rows) == BLOCK_DOCUMENTS or links > BLOCK_LINKS:
                    yield as_batch(block, dict(zip(DOCUMENT, zip(*rows))))
                    yield as_batch(block, _postings(linked))
                    block, links, rows, linked = block + 1, 0, [], []
        if rows:
            yield as_batch(block, dict(zip(DOCUMENT, zip(*rows))))
            yield as_batch(block, _postings(linked))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def _document_scores(rows: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one block with the scores of their links summed up."""
    count_sum, n_best = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for holders, planes, count, best in zip(*(postings[name].to_pylist() for name in ["holders", "planes", "count", "is_best"])):
        for times, bitmap in [(1, holders), *((1 << bit, plane) for bit, plane in enumerate(planes))]:
            places = places_of(bitmap)
            count_sum[places] += times * count
            if best:
                n_best[places] += times
    places = rows["place"].to_numpy()
    scores = {"n_best": pa.array(n_best[places]), "count_sum": pa.array(count_sum[places])}
    return pa.table({name: rows[name] for name in ["doc_id", *COUNTS]} | scores | {"groups_sha256": rows["groups_sha256"]})


def align_tokenizers(docs: DataFrame, tokenizer_json: str, sentencepiece_model: bytes) -> DataFrame:
    """Token, group and link counts of each of `docs` (doc_id, text), and how common its links are in the corpus.

    Texts are encoded with a space before them. n_best counts a document's links whose pair of ids is held by
    as many documents as any pair of the same first id; count_sum adds up those numbers of documents. Null and empty texts, and
    texts that the second tokenizer doesn't give back unchanged, have no tokens. Every row is a document of
    its own, with or without an id. The first tokenizer must be a byte-level one that starts a token at any space behind
    a letter; the second must be a SentencePiece model that keeps spaces.
    """
    indexed = index_links(docs, tokenizer_json, sentencepiece_model).checkpoint()
    postings = indexed.where("place is null").select("block", "a", "b", "documents", "holders", "planes")
    counts = postings.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    scored = postings.join(scores, ["a", "b"]).select(F.col("block").alias("home"), "holders", "planes", "count", "is_best")
    rows = indexed.where("place is not null").select("block", *DOCUMENT)
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(scored.groupBy("home")).applyInArrow(_document_scores, result)
