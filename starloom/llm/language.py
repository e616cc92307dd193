"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of a sample of labelled text. A text is
parsed greedily into the longest phrases that the automaton knows, across words. A phrase costs as
many bits as it takes to point into the sample, so that a larger sample has no advantage by its
size; the language in which the whole text costs least is the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Bounds of the labelled sample of a language: characters in all, texts, and characters of one text.
SAMPLE_CHARS = 30_000
SAMPLE_TEXTS = 500
PASSAGE_CHARS = 500
# Bytes after which a text starts a new phrase in every language, so that its parts are parsed side by side.
PART_BYTES = 1_024


def suffix_automaton(text: Sequence) -> list[dict]:
    """Transitions by state; the paths from state 0 spell exactly the substrings of `text`."""
    following: list[dict] = [{}]
    link, length = [-1], [0]
    last = 0
    for letter in text:
        state = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = state
            at = link[at]
        if at >= 0:
            known = following[at][letter]
            if length[known] == length[at] + 1:
                link[state] = known
            else:
                copy = len(following)
                following.append(dict(following[known]))
                link.append(link[known])
                length.append(length[at] + 1)
                while at >= 0 and following[at].get(letter) == known:
                    following[at][letter] = copy
                    at = link[at]
                link[known] = link[state] = copy
        last = state
    return following


def count_phrases(text: Sequence, automaton: list[dict]) -> int:
    """Phrases of a greedy parse into longest known substrings; an unknown letter is a phrase of its own."""
    phrases, state = 0, 0
    for letter in text:
        after = automaton[state].get(letter)
        if after is None or state == 0:
            phrases += 1
            after = automaton[0].get(letter, 0)
        state = after
    return phrases


class Parser:
    """Counts phrases of many texts at once, in all languages, by stepping through them side by side.

    The automata of all languages stand in one table of states by letters, which are UTF-8 bytes.
    Entries point at the start of the next state's row; 0 means that no phrase goes on.
    """

    def __init__(self, samples: list[bytes]):
        used = sorted(set(b"".join(samples)))
        self.code = np.zeros(256, np.int64)  # code 0: a byte that no sample holds
        self.code[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        automata = [suffix_automaton(sample) for sample in samples]
        starts = np.cumsum([1, *map(len, automata)])
        self.following = np.zeros(int(starts[-1]) * width, np.int32)
        for first, states in zip(starts, automata):
            for at, after in enumerate(states, int(first)):
                for letter, state in after.items():
                    self.following[at * width + self.code[letter]] = (first + state) * width
        self.roots = starts[:-1, None] * width

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        letters = self.code[np.frombuffer(b"".join(texts), np.uint8)].astype(np.int16)
        sizes = np.array([len(text) for text in texts], np.int64)
        parts = -(-sizes // PART_BYTES)
        owner = np.repeat(np.arange(len(texts)), parts)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_BYTES
        length = np.minimum(sizes[owner] - place, PART_BYTES)
        longest_first = np.argsort(-length, kind="stable")
        owner, length = owner[longest_first], length[longest_first]
        start = (np.cumsum(sizes) - sizes)[owner] + place[longest_first]
        phrases = np.zeros((len(self.roots), len(owner)), np.int64)
        state = np.zeros_like(phrases)
        for step in range(int(length[0]) if len(length) else 0):
            going = int(np.searchsorted(-length, -step))  # parts longer than `step`
            letter = letters[start[:going] + step]
            after = self.following[state[:, :going] + letter]
            ended = after == 0
            phrases[:, :going] += ended
            state[:, :going] = np.where(ended, self.following[self.roots + letter], after)
        return np.stack([np.bincount(owner, own, len(texts)) for own in phrases], axis=1)


def labelled_sample(docs: DataFrame) -> dict[str, str]:
    """Sample text by language: passages from random places of labelled documents, in random order.

    Each language is filled up to SAMPLE_CHARS. The sample's size is bounded by the number of
    languages, so it may reach the driver.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.lit(1), F.char_length("text") - PASSAGE_CHARS + 1))
    passages = docs.where("lang is not null and text is not null").select(
        "lang", F.xxhash64("doc_id").alias("turn"), F.substr("text", place.cast("int") + 1, F.lit(PASSAGE_CHARS)).alias("passage"))
    order = Window.partitionBy("lang").orderBy("turn", "passage")
    chosen = passages.withColumn("number", F.row_number().over(order)).where(F.col("number") <= SAMPLE_TEXTS)
    filled = F.sum(F.char_length("passage")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = chosen.withColumn("filled", F.coalesce(filled, F.lit(0))).where(F.col("filled") < SAMPLE_CHARS).select("lang", "number", "passage").collect()
    sample: dict[str, str] = {}
    for row in sorted(rows):
        sample[row.lang] = sample.get(row.lang, "") + " " + row.passage
    return sample


def _letters(text: str) -> bytes:
    """The text's words in lower case, each between two spaces; nothing if it has no letter."""
    # Signs such as ½ are word characters, but no letters.
    if not any(map(str.isalpha, text)):
        return b""
    return f" {re.sub(r'[\W\d_]+', ' ', text.lower()).strip()} ".encode()


def identify(text: Column | str, sample: dict[str, str]) -> Column:
    """Struct of `lang_pred` and `score` for each text.

    A text that is null or has no letters, or an empty sample, gives UNKNOWN with score 0. The score
    is the share of bits saved against the runner-up, 1 where there is only one language.
    """
    learned = {name: letters for name in sorted(sample) if (letters := _letters(sample[name]))}
    languages = np.array([*learned, UNKNOWN], dtype=object)
    bits = np.array([log2(len(letters)) for letters in learned.values()])

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = Parser(list(learned.values())) if learned else None
        for batch in batches:
            texts = [_letters(value) if parser and value else b"" for value in batch]
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if any(texts):
                cost = parser.count(texts) * bits
                known = np.array([len(text) > 0 for text in texts])
                ranked = np.sort(cost[known], axis=1)
                best[known] = cost[known].argmin(axis=1)
                score[known] = 1 - ranked[:, 0] / ranked[:, 1] if len(bits) > 1 else 1.0
            yield pd.DataFrame({"lang_pred": languages[best], "score": score})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of doc_id, is held out of the sample.

    Null and repeated doc_ids are predicted like any other; null ones are never held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    marked = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sample = labelled_sample(marked.where("not held_out"))
    return marked.select("doc_id", "held_out", identify("text", sample).alias("found")).select("doc_id", "held_out", "found.*")
