"""Token counts, ids and decoded texts against the libraries that own the vocabularies."""

from __future__ import annotations

import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from memberflow.llm import bpe, token_counts
from memberflow.llm.pair_merging import PairMerging

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts with odd spaces, scripts, special strings and long words.
TEXTS = [
    None, "", " ", "   ", "a", "The cat's here; it'll SIT.", "  two  spaces\n\n\tand a tab ", "<s> </s> <unk> <0x41> ▁x ▁▁y", "<|endoftext|>x<|startoftext|>",
    "naïve Ünïcode ΑΣ Σ İ ß ﬁ ²Ⅷ", "日本語のテキスト 한국어 😀👍🏽", "é \x00 \x1c \x85   ﻿", "ab" * 30_000, "x " * 5000, " " * 40 + "end", "1234567890" * 3, "The cat's here; it'll SIT.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "clash") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_token_counts_equal_the_library(docs):
    model = SentencePieceProcessor(model_file=PIECES)
    found = {row.doc_id: row for row in token_counts.count_tokens(docs, PIECES).collect()}
    for n, text in enumerate(TEXTS):
        expected = len(model.encode(text or ""))
        assert (found[n].n_bytes, found[n].n_tokens, found[n].over_limit) == (len((text or "").encode()), expected, expected > 4096), text


def test_ids_and_decoded_text_equal_the_library(docs):
    library = Tokenizer.from_file(WORDS)
    found = {row.doc_id: row for row in bpe.round_trip(docs, WORDS).collect()}
    ids = {row.doc_id: row.token_ids for row in bpe.encode_documents(docs, WORDS).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for n, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[n] == expected
        assert found[n].n_tokens == len(expected)
        assert found[n].ids_sha256 == digest(" ".join(map(str, expected)))
        assert found[n].decoded_sha256 == digest(library.decode(expected, skip_special_tokens=False))


def test_empty_tables(docs):
    assert token_counts.count_tokens(docs.limit(0), PIECES).count() == 0
    assert bpe.round_trip(docs.limit(0), WORDS).count() == 0


def test_merging_takes_the_leftmost_of_equal_pairs():
    codec = PairMerging(open(WORDS, encoding="utf-8").read())
    library = Tokenizer.from_file(WORDS)
    for word in ("aaaaaaa", "ababababab", "nananananananananananananananananananananananananananana"):
        assert codec.encode(word) == library.encode(word, add_special_tokens=False).ids
