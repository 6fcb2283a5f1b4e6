"""Documents that hold benchmark items, found by greedy string tiling.

A document and an item are compared only where they share a run of ``least``
words (the seeds).  Tiling then repeatedly marks the longest common runs of
unmarked words, found by running Karp-Rabin hashes of falling lengths, so an
item counts as present also where its sentences stand in another order.  An item
leaks into a document if tiles cover at least ``coverage`` of its words.

The items are read in blocks of about ``BLOCK_BYTES`` of text, each broadcast in
turn and held against all documents, so neither side's size is limited and the
documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.rolling import RollingHash, word_hashes
from gridledger.llm.texts import map_slices, utf8

BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Tiles:
    covered: int
    count: int
    longest: int


def tile(item: np.ndarray, text: np.ndarray, least: int, rolling: RollingHash) -> Tiles:
    """Cover ``item`` with non-overlapping runs of at least ``least`` words that it shares with ``text``."""
    free, open_ = np.ones(len(item), bool), np.ones(len(text), bool)
    lengths: list[int] = []
    size = max(least, len(item) // 2)
    while True:
        runs = _common_runs(item, text, free, open_, size, rolling)
        if runs and runs[0][0] > 2 * size:
            size = runs[0][0]
            continue
        marked = False
        for length, i, j in runs:
            if free[i:i + length].all() and open_[j:j + length].all():
                free[i:i + length] = open_[j:j + length] = False
                lengths.append(length)
                marked = True
        if not marked:  # what overlapped a longer run is looked for again before the length falls
            if size == least:
                return Tiles(int((~free).sum()), len(lengths), max(lengths, default=0))
            size = max(least, size // 2)


def _common_runs(item, text, free, open_, size, rolling) -> list[tuple[int, int, int]]:
    """(length, start in item, start in text) of maximal common runs of ``size`` or more unmarked words, longest first."""
    def windows(values, unmarked):
        sums = np.concatenate([[0], np.cumsum(unmarked)])
        whole = np.flatnonzero(sums[size:] - sums[:-size] == size) if len(values) >= size else np.empty(0, int)
        return whole, rolling.hashes(values, size)[whole]

    at_item, of_item = windows(item, free)
    at_text, of_text = windows(text, open_)
    hit = np.isin(of_text, of_item)
    places: dict[int, list[int]] = {}
    for i, h in zip(at_item.tolist(), of_item.tolist()):
        places.setdefault(h, []).append(i)
    runs, reached = [], {}
    for j, h in zip(at_text[hit].tolist(), of_text[hit].tolist()):
        for i in places[h]:
            if j < reached.get(j - i, 0):
                continue  # inside a run that an earlier window began
            length = size
            while (i + length < len(item) and j + length < len(text) and free[i + length] and open_[j + length]
                   and item[i + length] == text[j + length]):
                length += 1
            reached[j - i] = j + length
            runs.append((length, i, j))
    return sorted(runs, key=lambda r: (-r[0], r[1], r[2]))


class BenchmarkBlock:
    """Some benchmark items, indexed by the hashes of their runs of ``least`` words."""

    def __init__(self, items: list[tuple], least: int) -> None:
        self.least, self.rolling = least, RollingHash()
        words = [(t or "").encode().lower().split() for _, t in items]
        kept = [k for k, w in enumerate(words) if len(w) >= least]
        self.ids = [items[k][0] for k in kept]
        self.words = {w: int(h) for k in kept for w, h in zip(words[k], word_hashes(words[k]))}
        self.items = [word_hashes(words[k]) for k in kept]
        seeds = [np.unique(self.rolling.hashes(v, least)) for v in self.items]
        seed, owner = (np.concatenate(x) if seeds else np.empty(0, np.uint64) for x in (
            seeds, [np.full(len(s), k) for k, s in enumerate(seeds)]))
        order = np.argsort(seed, kind="stable")
        self.seed, self.owner = seed[order], owner[order]

    def leaks(self, text: bytes, coverage: float) -> list[tuple[int, Tiles]]:
        """The items that tiles cover to at least ``coverage``, as positions in ``ids``."""
        words = text.lower().split()
        values = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        if len(values) < self.least or not len(self.seed):
            return []
        sums = np.concatenate([[0], np.cumsum(values != 0)])
        known = np.flatnonzero(sums[self.least:] - sums[:-self.least] == self.least)
        if not len(known):
            return []
        runs = np.unique(self.rolling.hashes(values, self.least)[known])
        first, last = np.searchsorted(self.seed, runs, "left"), np.searchsorted(self.seed, runs, "right")
        shared = {int(k) for a, b in zip(first, last) if a < b for k in self.owner[a:b]}
        found = [(k, tile(self.items[k], values, self.least, self.rolling)) for k in sorted(shared)]
        return [(k, t) for k, t in found if t.covered >= coverage * len(self.items[k])]


def _blocks(benchmark: DataFrame, least: int):
    """Broadcast blocks of the benchmark's distinct items."""
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkBlock([tuple(r) for r in rows], least))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """One row for each document row and item that leaks into it.

    Columns: doc_id, item_id, coverage (share of the item's words under tiles),
    n_tiles, longest_tile (words).  Texts are compared without regard to the case
    of A-Z.  Null and empty texts hold nothing; items of fewer than ``least``
    words are too short to tell and never leak.
    """
    ids = docs.select("doc_id", "text")
    doc_type, item_type = ids.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, coverage double, n_tiles long, longest_tile long")
    found = None
    for block in _blocks(benchmark, least):
        def prepare(block=block):
            def work(batch):
                held = block.value
                rows = [(n, k, t) for n, text in enumerate(utf8(batch.column("text"))) for k, t in held.leaks(text, coverage)]
                return {"doc_id": batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                        "item_id": [held.ids[r[1]] for r in rows],
                        "coverage": [r[2].covered / len(held.items[r[1]]) for r in rows],
                        "n_tiles": [r[2].count for r in rows], "longest_tile": [r[2].longest for r in rows]}
            return work

        part = map_slices(ids, prepare, schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.5) -> DataFrame:
    """The rows of docs into which no item leaks, with their columns unchanged."""
    for block in _blocks(benchmark, least):
        def clean(batches, block=block):
            for batch in batches:
                yield batch.filter(pa.array([not block.value.leaks(t, coverage) for t in utf8(batch.column("text"))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
