"""Passages that repeat across a corpus, found by Rabin-Karp hashes of every fixed-length word window.

A word goes if it lies in a window of ``size`` words whose word sequence also
starts anywhere else.  Overlapping repeated windows merge into maximal removal
intervals.

A window can only repeat if its anchor does: the least hash among the runs of
``ANCHOR_WORDS`` words inside it, which equal windows share.  So anchors are
counted first, and only windows whose anchor repeats are counted themselves.
Both counts look for what occurs once.  A group of one names its only document
with plain partial aggregates, so nothing is joined back to the windows and a
passage that a third of all documents share never meets in one task.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.llm.rolling import RollingHash, sliding_min, word_hashes
from gridledger.llm.texts import map_slices, row_key, utf8

ANCHOR_WORDS = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class Windows:
    """Hashes and anchors of all windows of ``size`` words of one text after another."""

    def __init__(self, size: int) -> None:
        self.size, self.part, self.rolling = size, min(size, ANCHOR_WORDS), RollingHash()

    def anchors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each window, and the hashes of all runs from which anchors are taken."""
        runs = self.rolling.hashes(values, self.part)
        return (sliding_min(runs, self.size - self.part + 1) if len(values) >= self.size else runs[:0]), runs

    def hashes(self, values: np.ndarray) -> np.ndarray:
        return self.rolling.hashes(values, self.size)


def _lists(values: pa.Array) -> list[np.ndarray]:
    """Each row's longs as unsigned numbers; none for a null."""
    ends, flat = values.offsets.to_numpy(), values.values.to_numpy()
    return [flat[a:b].view(np.uint64) if flat.dtype == np.int64 else flat[a:b] for a, b in zip(ends, ends[1:])]


def _count_anchors(size: int):
    windows = Windows(size)

    def work(batch):
        found, times, owner = [], [], []
        for n, text in enumerate(utf8(batch.column("text"))):
            anchors, runs = windows.anchors(word_hashes(text.split()))
            if len(anchors):
                distinct, counts = np.unique(runs, return_counts=True)
                used = np.isin(distinct, anchors)
                found.append(distinct[used])
                times.append(counts[used])
                owner.append(np.full(int(used.sum()), n))
        rows = np.concatenate(owner) if owner else np.empty(0, int)
        return {"key": batch.column("key").take(pa.array(rows)), "times": np.concatenate(times) if times else [],
                "anchor": np.concatenate(found).view(np.int64) if found else []}
    return work


def _emit_windows(size: int):
    windows = Windows(size)

    def work(batch):
        found, starts, owner = [], [], []
        for n, (text, lone) in enumerate(zip(utf8(batch.column("row").field("text")), _lists(batch.column("lone_anchors")))):
            values = word_hashes(text.split())
            open_ = np.flatnonzero(~np.isin(windows.anchors(values)[0], lone))
            if len(open_):
                found.append(windows.hashes(values)[open_])
                starts.append(open_)
                owner.append(np.full(len(open_), n))
        rows = np.concatenate(owner) if owner else np.empty(0, int)
        return {"key": batch.column("key").take(pa.array(rows)), "start": np.concatenate(starts) if starts else [],
                "window": np.concatenate(found).view(np.int64) if found else []}
    return work


def cut(text: bytes, covered: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without its covered words and the space after them, and the intervals of words that went."""
    steps = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    if not len(steps):
        return text, []
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in zip(steps[::2].tolist(), steps[1::2].tolist()):
        kept.append(text[at:spans[first][0]])
        at = spans[end][0] if end < len(spans) else len(text)
    return b"".join(kept) + text[at:], [{"first": int(a), "end": int(b)} for a, b in zip(steps[::2], steps[1::2])]


def _remove(size: int):
    windows = Windows(size)

    def work(batch):
        row = batch.column("row")
        texts, counts, gone = [], [], []
        valid = row.field("text").is_valid().to_pylist()
        for text, there, lone, single in zip(utf8(row.field("text")), valid, _lists(batch.column("lone_anchors")),
                                             _lists(batch.column("single_starts"))):
            words = text.split()
            covered = np.zeros(len(words), bool)
            if len(words) >= size:
                repeated = ~np.isin(windows.anchors(word_hashes(words))[0], lone)
                repeated[single] = False
                change = np.zeros(len(words) + 1, np.int64)
                change[:len(repeated)] += repeated
                change[size:size + len(repeated)] -= repeated
                covered = np.cumsum(change)[:-1] > 0
            text, intervals = cut(text, covered)
            texts.append(text if there else None)
            counts.append(len(words))
            gone.append(intervals)
        return {"row": row, "kept_text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": counts, "removed": gone}
    return work


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """docs with the repeated passages cut out of ``text``.

    Adds n_words (words before cutting) and removed (array of word intervals,
    first included, end not); columns of these names are replaced.  A null text
    stays null and has no words.  Texts shorter than a window stay as they are.
    Rows that are equal in doc_id and text repeat each other and lose all windows.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    anchors = map_slices(docs.select(row_key().alias("key"), "text"), lambda: _count_anchors(size),
                         "key long, anchor long, times long")
    lone = anchors.groupBy("anchor").agg(F.sum("times").alias("times"), F.min("key").alias("key")).where("times = 1")
    lone = lone.groupBy("key").agg(F.collect_list("anchor").alias("lone_anchors"))
    known = rows.join(lone, "key", "left").select("row", "key", F.coalesce("lone_anchors", F.array().cast("array<long>")).alias("lone_anchors"))
    windows = map_slices(known, lambda: _emit_windows(size), "key long, window long, start int")
    single = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times"), F.min("key").alias("key"), F.min("start").alias("start"))
    single = single.where("times = 1").groupBy("key").agg(F.collect_list("start").alias("single_starts"))
    ready = known.join(single, "key", "left").select(
        "row", "lone_anchors", F.coalesce("single_starts", F.array().cast("array<int>")).alias("single_starts"))
    added = StructType.fromDDL("kept_text string, n_words long, removed array<struct<first: int, end: int>>")
    kept = map_slices(ready, lambda: _remove(size), StructType([ready.schema["row"], *added]))
    own = ("n_words", "removed")
    return kept.select(*[F.col("kept_text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c not in own], *own)
