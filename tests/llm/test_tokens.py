import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starloom.llm import bpe, token_files

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\n  \t x", "a" * 50_000, "don't  stop<|endoftext|> now", "Größe 漢字 🙂🙂", "x\x00y​", "The end. " * 3_000]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(RANKS_FILE)


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(words=st.lists(st.one_of(st.text(min_size=1, max_size=30), st.text("abthein ", min_size=1, max_size=40)), min_size=1, max_size=8))
def test_merges_equal_the_library_on_any_words(ranks, expected, words):
    packed = bpe.replay_merges([word.encode() for word in words], ranks)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [expected._encode_single_piece(word.encode()) for word in words]


def test_documents_round_trip_and_equal_the_library(documents, ranks, expected):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "repeated id")]
    docs = documents(rows).withColumnRenamed("lang", "token_ids")
    got = bpe.encode_documents(docs, ranks).withColumn("decoded", bpe.decode("token_ids", ranks)).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == expected.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (row.text or "").encode()


def test_digests(documents, ranks, expected):
    text = "Größe und don't"
    row = bpe.token_digests(documents([(7, text)]), ranks).first()
    ids = np.array(expected.encode_ordinary(text), "<u4").tobytes()
    assert (row.ids_sha256, row.decoded_sha256) == (hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bpe.token_digests(documents([]), ranks).count() == 0


def test_token_files_hold_the_library_ids_in_document_order(spark, documents, tmp_path):
    tokenizer = Tokenizer.from_file(WORDS_FILE)
    tokenizer.encode_special_tokens = True
    rows = [(10 - i, text) for i, text in enumerate(ODD_TEXTS)]
    path = f"file://{tmp_path}/ids"
    with open(WORDS_FILE, encoding="utf-8") as definition:
        token_files.write_token_files(documents(rows), path, definition.read(), end_id=2)
    start = 0
    for row, (doc_id, text) in zip(token_files.token_positions(spark, path).orderBy("doc_id").collect(), sorted(rows)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_an_empty_table(spark, documents, tmp_path):
    with open(WORDS_FILE, encoding="utf-8") as definition:
        token_files.write_token_files(documents([]), f"file://{tmp_path}/ids", definition.read(), end_id=2)
    assert token_files.token_positions(spark, f"file://{tmp_path}/ids").count() == 0


def test_pieces_encode_as_the_tokenizer_does():
    """Every single character below U+0250 and random mixtures, each as a text of its own."""
    with open(WORDS_FILE, encoding="utf-8") as file:
        definition = file.read()
    whole, known = Tokenizer.from_str(definition), token_files.PieceIds(definition)
    whole.encode_special_tokens = True
    assert known.splits_alike
    rng = random.Random(1)
    letters = [chr(code) for code in range(1, 0x250)] + list("'''stdmrevl0123  eé́<|>") * 9
    texts = [f"a{letter}b" for letter in letters] + ["".join(rng.choices(letters, k=9)) for _ in range(4000)] + ["<|endoftext|>", "IT'S", "we'Ll''s"]
    for text in texts:
        found = b"".join(known[piece] for piece in text.replace("\n", " ").split(" "))
        assert np.frombuffer(found, np.int32).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_latin_letters_are_spelled_as_the_tokenizer_spells_their_bytes():
    with open(WORDS_FILE, encoding="utf-8") as file:
        known = token_files.PieceIds(file.read())
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for word in ("café", "straße", "½µ"):
        assert word.translate(known.spelling) == byte_level.pre_tokenize_str(word)[0][0]
