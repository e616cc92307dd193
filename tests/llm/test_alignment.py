"""Alignment of two tokenizers, against a plain count over whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from starloom.llm import alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def _plain(rows, tokenizer_json, model):
    """Each text encoded whole, and every link counted one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    found = {}
    for doc_id, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        pieces = [second.id_to_piece(token) for token in b]
        bytes_b = [bytes([int(p[1:-1], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, pieces)]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            found[doc_id] = None
            continue
        ends_a = np.cumsum([len(first.id_to_token(token)) for token in a]).tolist()
        ends_b = np.cumsum([len(piece) for piece in bytes_b]).tolist()
        assert ByteLevel().decode([first.id_to_token(token) for token in a]).encode() == (" " + text).encode()
        links = [
            (x, y)
            for x, end_x, start_x in zip(a, ends_a, [0, *ends_a])
            for y, end_y, start_y in zip(b, ends_b, [0, *ends_b])
            if start_x < end_y and start_y < end_x
        ]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ",".join(str(t) for t, end in zip(a, ends_a) if low < end <= high) + "|" + ",".join(str(t) for t, end in zip(b, ends_b) if low < end <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        found[doc_id] = len(a), len(b), groups, links
    counts = Counter(link for value in found.values() if value for link in set(value[3]))
    highest = {}
    for (a, _), count in counts.items():
        highest[a] = max(highest.get(a, 0), count)
    out = {}
    for doc_id, value in found.items():
        if value is None:
            out[doc_id] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = value
        best = sum(counts[link] == highest[link[0]] for link in links)
        out[doc_id] = n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), sha256(";".join(groups).encode()).hexdigest()
    return out


ODD_TEXTS = [None, "", " ", "   ", "a", " a  b ", "tail \n", "\n\n  x\t y", "½ é ﬁ 漢字 🙂🙂", "▁literal mark", "<s> </s> <|endoftext|>", "it's   we'll  so　 on",
             "antidisestablishmentarianism", "x" * 700, "a\x1c b\x85 c", "word " * 600]


def test_equals_plain_count(spark, tokenizers, documents, monkeypatch):
    rng = random.Random(3)
    letters = "aeiou rstln  é\nß.,'1"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(80)] + ["the same text twice, the same"] * 9
    rows = list(enumerate(texts))
    expected = _plain(rows, *tokenizers)
    found = {row[0]: tuple(row[1:]) for row in alignment.align_tokenizers(documents(rows), *tokenizers).collect()}
    assert found == expected


def test_new_words_are_encoded_many_at_once(tokenizers):
    words = {f" w{number}" for number in range(1000)} | {" ▁mark", " tail\n", "  ", " \t end"}
    together, alone, texts = alignment.Aligner(*tokenizers), alignment.Aligner(*tokenizers), []
    encode = together.first.encode_batch_fast
    together.first = SimpleNamespace(encode_batch_fast=lambda given, **named: texts.extend(given) or encode(given, **named))
    together.learn(words)
    for word in words:
        alone.learn({word})
    assert together.known == alone.known and together.known[" ▁mark"] is None
    assert len(texts) < 50


@pytest.mark.parametrize("places", [[], [0], [5, 9, 4095], list(range(0, 4096, 3))])
def test_bitmaps_give_their_places_back(places):
    packed = alignment.pack_places(np.array(places, int))
    assert alignment.places_of(packed).tolist() == places
    assert len(packed) <= min(2 * len(places), 512)


def test_rows_without_id_and_empty_table(spark, tokenizers):
    rows = [(None, "one two", 1), (None, "one two", 1), (7, None, 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block long")
    found = alignment.align_tokenizers(table, *tokenizers).collect()
    assert sorted((row.doc_id or 0, row.n_links, row.n_best, row.count_sum) for row in found) == [(0, 2, 2, 4), (0, 2, 2, 4), (7, 0, 0, 0)]
    assert alignment.align_tokenizers(table.limit(0), *tokenizers).collect() == []
