"""Byte-pair encoding and decoding with a tokenizer file, cut at forced boundaries.

Two neighbouring bytes that stand together inside no vocabulary entry can never
be merged, so a cut between them is certain.  Every piece of text is cut there,
the fragments are encoded independently, and their ids are concatenated.  White
space is such a boundary everywhere; a task keeps the ids of the words it has met.

Reads tokenizer files with word ends (``</w>``), the lower-casing word pattern
and byte-level symbols.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from gridledger.llm.texts import extended, map_slices, utf8

KEPT_BYTES = 48 << 20  # of words and their ids, in each task
_ENTRY_BYTES = 150  # what a kept word takes besides its bytes and ids
_BITS = 24
_NEVER = 1 << 60
_MULTIPLIER, _ALL_BITS = 0x9E3779B97F4A7C15, (1 << 64) - 1


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it can be printed, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def _plain(text: str) -> str:
    """Composed and in lower case, letter by letter: a sigma at a word's end is no exception."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


class _PairTable:
    """Places of known pairs by hash, in a first table and, for those that collide there, in a second."""

    def __init__(self, pairs: np.ndarray) -> None:
        self.pairs, every = np.append(pairs, -1), np.arange(len(pairs))
        self.first = self._fill(every, _MULTIPLIER)
        rest = every[self.first[self._slots(pairs, _MULTIPLIER)] != every]
        self.other = _MULTIPLIER
        while True:
            self.other = self.other * _MULTIPLIER & _ALL_BITS | 1
            self.second = self._fill(rest, self.other)
            if (self.second[self._slots(pairs[rest], self.other)] == rest).all():
                break

    @staticmethod
    def _slots(pairs: np.ndarray, multiplier: int) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(multiplier)) >> np.uint64(44)

    def _fill(self, places: np.ndarray, multiplier: int) -> np.ndarray:
        table = np.full(1 << 20, len(self.pairs) - 1, np.int32)
        table[self._slots(self.pairs[places], multiplier)] = places
        return table

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair; for an unknown one, their number."""
        at = self.first[self._slots(pairs, _MULTIPLIER)]
        missed = np.flatnonzero(self.pairs[at] != pairs)
        again = self.second[self._slots(pairs[missed], self.other)]
        at[missed] = np.where(self.pairs[again] == pairs[missed], again, len(self.pairs) - 1)
        return at


class Encoder:
    """Encodes words with the vocabulary, merges and special tokens of a tokenizer file (its JSON text)."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        self.vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(f"{pattern}|\n")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        symbols = byte_symbols()
        self.inner = np.array([self.vocabulary[s] for s in symbols])
        self.last = np.array([self.vocabulary[s + end] for s in symbols])
        ranks: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            ranks.setdefault(self.vocabulary[a] << _BITS | self.vocabulary[b], (rank, self.vocabulary[a + b]))
        self.pairs = _PairTable(np.array(list(ranks)))
        self.ranks, self.merged = np.array([*ranks.values(), (_NEVER, 0)]).T
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.joined = np.zeros((256, 256), bool)
        for token in self.vocabulary.keys() - self.special.keys():
            inside = [byte_of[c] for c in token.removesuffix(end)]
            self.joined[inside[:-1], inside[1:]] = True
        self.words: dict[bytes, bytes] = {}
        self.kept = 0

    def tokens(self) -> list[str | None]:
        """The vocabulary's strings by id."""
        found: list[str | None] = [None] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for text, n in (self.vocabulary | self.special).items():
            found[n] = text
        return found

    def merge(self, ids: np.ndarray, fragment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge neighbours within each fragment in the order of the merge list until none is left.

        ``fragment`` numbers the fragment of each id, in rising order.  All
        fragments take a step together; those that can go no further drop out.
        """
        done = []
        while len(ids):
            pair = ids[:-1] << _BITS | ids[1:]
            at = self.pairs.find(pair)
            rank = np.append(np.where(fragment[:-1] == fragment[1:], self.ranks[at], _NEVER), _NEVER)
            start = np.flatnonzero(np.diff(fragment, prepend=-1))
            size = np.diff(start, append=len(ids))
            least = np.repeat(np.minimum.reduceat(rank, start), size)
            over = least == _NEVER
            done.append((ids[over], fragment[over]))
            # of equal letters in a row, every second neighbourhood merges, from the left
            here = (rank == least) & ~over
            place = np.arange(len(ids))
            here &= (place - np.maximum.accumulate(np.where(here, -1, place))) % 2 == 1
            ids = np.where(here, np.append(self.merged[at], 0), ids)
            stay = ~over & ~np.concatenate([[False], here[:-1]])
            ids, fragment = ids[stay], fragment[stay]
        found, order = (np.concatenate(x) for x in zip(*done)) if done else (ids, fragment)
        by_fragment = np.argsort(order, kind="stable")
        return found[by_fragment], order[by_fragment]

    def plain(self, words: list[str]) -> list[bytes]:
        """The packed ids of words without white space or special tokens."""
        parts = self.pieces.findall(_plain("\n".join([*words, ""])))
        text = np.frombuffer(" ".join(parts).encode() + b" ", np.uint8)
        inside, ends = (text != 32) & (text != 10), np.append(text[1:] == 32, True)
        word = np.cumsum(text == 10)
        ids = np.where(ends, self.last[text], self.inner[text])[inside]
        cut = np.append(True, ends[:-1] | ~self.joined[text[:-1], text[1:]])
        found, order = self.merge(ids, np.cumsum(cut)[inside])
        # back from fragments to words
        first = np.flatnonzero(np.diff(np.cumsum(cut)[inside], prepend=-1))
        fragments, owner = np.cumsum(cut)[inside][first], word[inside][first]
        ends_at = np.searchsorted(owner[np.searchsorted(fragments, order)], np.arange(len(words)), "right").tolist()
        packed = found.astype(np.int32).tobytes()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends_at], ends_at)]

    def learn(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of new words, which are kept."""
        texts = b"\n".join(words).decode().split("\n")
        odd = [n for n, w in enumerate(texts) if self.special_pattern.search(w)] if self.special_pattern.search("\n".join(texts)) else []
        found = self.plain(texts)
        for n in odd:
            parts = self.special_pattern.split(texts[n])
            ids = self.plain(parts[::2])
            for k, token in enumerate(parts[1::2]):
                ids[k] += np.int32(self.special[token]).tobytes()
            found[n] = b"".join(ids)
        size = sum(map(len, words)) + sum(map(len, found)) + _ENTRY_BYTES * len(words)
        if self.kept + size > KEPT_BYTES:
            self.words.clear()
            self.kept = 0
        self.words.update(zip(words, found))
        self.kept += size
        return found

    def count(self, words: list[bytes]) -> list[int]:
        """How many tokens each word has; nothing is kept."""
        texts = [w.decode() for w in words]
        if not self.special_pattern.search(" ".join(texts)):
            return [len(ids) // 4 for ids in self.plain(texts)]
        return [len(ids) for ids in self.encode(words)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Each text's ids.  Words met before are looked up; the others are encoded together."""
        split = [t.split() for t in texts]
        words = list(chain.from_iterable(split))
        found = list(map(self.words.get, words))
        if None in found:
            missing = [n for n, ids in enumerate(found) if ids is None]
            new = list({words[n] for n in missing})
            ids = dict(zip(new, self.learn(new)))
            for n in missing:
                found[n] = ids[words[n]]
        ends = list(accumulate(map(len, split), initial=0))
        return [np.frombuffer(b"".join(found[a:b]), np.int32) for a, b in zip(ends, ends[1:])]


def _content(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def read_encoder(docs: DataFrame, path: str | None = None):
    """The tokenizer file's encoder as a broadcast; the file is a few MB whatever the corpus holds."""
    return docs.sparkSession.sparkContext.broadcast(Encoder(_content(path)))


def _ids(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    ids = encoder.encode(utf8(texts))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32)), pa.array(np.concatenate(ids)))


def _strings(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), " ")


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """docs with token_ids (array of int), the ids of the whole text; a column of that name is replaced.

    A null or empty text has no ids.  Special tokens are recognised inside texts;
    none are added.
    """
    encoder = read_encoder(docs, path)
    rows = docs.drop("token_ids")

    def prepare():
        return lambda batch: dict(zip(batch.schema.names, batch.columns)) | {"token_ids": _ids(encoder.value, batch.column("text"))}

    return map_slices(rows, prepare, extended(rows, "token_ids array<int>"))


def decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """docs with decoded, the token strings of token_ids joined by spaces, word ends and special tokens included."""
    tokens = docs.sparkSession.sparkContext.broadcast(pa.array(Encoder(_content(path)).tokens()))
    rows = docs.drop("decoded")

    def prepare():
        return lambda batch: dict(zip(batch.schema.names, batch.columns)) | {"decoded": _strings(tokens.value, batch.column("token_ids"))}

    return map_slices(rows, prepare, extended(rows, "decoded string"))


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """docs with token_ids as by ``encode`` and decoded as by ``decode``, in one pass over the texts."""
    encoder = read_encoder(docs, path)
    rows = docs.drop("token_ids", "decoded")

    def prepare():
        tokens = pa.array(encoder.value.tokens())

        def work(batch):
            ids = _ids(encoder.value, batch.column("text"))
            return dict(zip(batch.schema.names, batch.columns)) | {"token_ids": ids, "decoded": _strings(tokens, ids)}
        return work

    return map_slices(rows, prepare, extended(rows, "token_ids array<int>, decoded string"))
