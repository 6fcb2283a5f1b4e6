"""Encoding, decoding and token counts against the tokenizer library."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridledger.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = bpe.Encoder(open(PATH, encoding="utf-8").read())


def _ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


# characters assigned only lately are letters to one library and not yet to the other
ASSIGNED = st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(ASSIGNED, st.sampled_from(["'s", "aaaa", " ", "Σ", "<|endoftext|>", "ing"])), max_size=8).map("".join))
def test_ids_equal_the_library(text):
    assert ENCODER.encode([text.encode()])[0].tolist() == _ids(text)


def test_encode_and_decode(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    want = Counter((i, tuple(_ids(t)), LIBRARY.decode(_ids(t), skip_special_tokens=False)) for i, t in odd_rows)
    for found in (bpe.decode(bpe.encode(docs)), bpe.encode_and_decode(docs)):
        assert Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in found.collect()) == want


def test_words_are_forgotten_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 2000)
    encoder = bpe.Encoder(open(PATH, encoding="utf-8").read())
    texts = [f"word{n} <|endoftext|>{n % 7} word{n % 3}" for n in range(60)]
    assert [ids.tolist() for n in range(0, 60, 6) for ids in encoder.encode([t.encode() for t in texts[n:n + 6]])] == list(map(_ids, texts))
    assert encoder.kept <= 2000


@pytest.mark.parametrize("frequent", [0, 50, 1 << 19])
def test_counts(make_docs, odd_rows, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT_WORDS", frequent)
    found = token_counts.token_counts(make_docs(odd_rows)).collect()
    assert Counter(map(tuple, found)) == Counter((i, len((t or "").encode()), len(_ids(t))) for i, t in odd_rows)


def test_empty_table(make_docs):
    docs = make_docs([(1, "a")]).limit(0)
    assert bpe.decode(bpe.encode(docs)).count() == token_counts.token_counts(docs).count() == 0
