"""Byte strings that stand earlier in a corpus, found by sorting suffixes.

A byte goes if it lies in a string of ``size`` bytes that also starts earlier: in
a row of smaller doc_id, or before it in the same text.

Most suffixes need no sorting.  Equal strings have the same anchor, the ``GRAM``
bytes of least hash inside them, so the suffixes that share an anchor form one
span, and a corpus has one span for some 35 bytes:

1. A span whose anchor stands nowhere else is new.
2. Of equal spans, only the first can be new.  If its anchor has no other
   surroundings either, it is.
3. The suffixes of the remaining spans are sorted.  Sampled splitters
   range-partition the spans by the leading bytes of their anchors, so all that
   can be equal meets in one range.  There a multikey quicksort orders the
   suffixes, and the first of each run of equal ones is new.

An anchor with more than ``CROWD`` surroundings, such as a line that a third of
all texts hold, would overfill its range.  Its suffixes are dealt out one by one,
by all their bytes and then by document, so that even equal ones are divided; what
is equal on both sides of a boundary is compared across it.

Steps 1 and 2 only name what is new, by partial aggregates, so no group of copies
meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.llm.rolling import RollingHash, mixed, sliding_min
from gridledger.llm.texts import map_slices, row_key

GRAM = 32
CROWD = 1 << 13
_PIECE_BITS = 20  # texts are read in pieces of at most so many bytes
_SORTED_ROWS = 1 << 12
_ALONE = 0xFFFF  # the anchor's place in a piece that is a single suffix
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins; a null counts as empty."""
    column = texts.cast(pa.binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def _words(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((max(len(data) - 7, 0),), kind, np.ascontiguousarray(data).data if len(data) > 7 else None, 0, (1,))


def _whole(bounds: np.ndarray, count: int, size: int) -> np.ndarray:
    """Which of the first ``count`` suffixes have ``size`` bytes before their text ends."""
    whole = np.ones(count, bool)
    for end in bounds[(bounds > 0) & (bounds < count + size - 1)].tolist():
        whole[max(end - size + 1, 0):end] = False
    return whole


class Spans:
    """The spans of one slice of texts after another, packed as start << 32 | place of the anchor << 16 | suffixes."""

    def __init__(self, size: int) -> None:
        self.size, self.gram, self.rolling = size, max(8, min(GRAM, size // 2)), RollingHash()

    def find(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each span's row, packed form, anchor and content."""
        step = (1 << _PIECE_BITS) - self.size
        parts = [self._piece(data, bounds, at, step) for at in range(0, max(len(data) - self.size + 1, 0), step)]
        if not parts:
            return np.empty(0, np.int64), *[np.empty(0, kind) for kind in (np.int64, np.uint64, np.uint64)]
        row, start, place, count, anchor, content = map(np.concatenate, zip(*parts))
        return row, (start - bounds[row]) << 32 | place << 16 | count, anchor, content

    def _piece(self, data: np.ndarray, bounds: np.ndarray, at: int, step: int) -> tuple[np.ndarray, ...]:
        data = data[at:at + step + self.size - 1]
        words = _words(data)
        values = mixed((words ^ (words >> np.uint64(32))) * _MULTIPLIER)
        last = len(data) - self.gram + 1
        grams = values[:last].copy()
        for k in range(8, self.gram, 8):
            k = min(k, self.gram - 8)
            grams *= _MULTIPLIER
            grams += values[k:k + last]
        grams = mixed(grams)
        # the low bits hold the place, so of equal grams the first is the least
        low = np.uint64((1 << _PIECE_BITS) - 1)
        least = sliding_min(grams & ~low | np.arange(last, dtype=np.uint64), self.size - self.gram + 1)
        whole = _whole(bounds - at, len(least), self.size)
        cut = np.flatnonzero((least[1:] != least[:-1]) | (whole[1:] != whole[:-1])) + 1
        first, end = np.append(0, cut), np.append(cut, len(least))
        first, end = first[whole[first]], end[whole[first]]
        anchor = (least[first] & low).astype(np.int64)
        content = self.rolling.between(values, first, end + self.size - 8)
        row = np.searchsorted(bounds, first + at, "right") - 1
        return row, first + at, anchor - first, end - first, grams[anchor], content


def _marked(column: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which suffixes of the joined texts lie in the spans that each row lists."""
    spans = column.flatten().to_numpy()
    start = np.repeat(bounds[:-1], np.diff(column.offsets.to_numpy())) + (spans >> 32)
    change = np.bincount(start, minlength=bounds[-1] + 1) - np.bincount(start + (spans & 0xFFFF), minlength=bounds[-1] + 1)
    return np.cumsum(change)[:-1] > 0


def _count_anchors(size: int):
    spans = Spans(size)

    def work(batch):
        row, span, anchor, _ = spans.find(*_joined(batch.column("text")))
        anchor, first, times = np.unique(anchor, return_index=True, return_counts=True)
        return {"anchor": anchor.view(np.int64), "times": times, "key": batch.column("key").take(pa.array(row[first])), "span": span[first]}
    return work


def _emit_spans(size: int):
    spans = Spans(size)

    def work(batch):
        data, bounds = _joined(batch.column("row").field("text"))
        row, span, anchor, content = spans.find(data, bounds)
        lone, start = _marked(batch.column("lone"), bounds), bounds[row] + (span >> 32)
        left = ~(lone[start] & lone[start + (span & 0xFFFF) - 1])
        row, span, anchor, content = row[left], span[left], anchor[left], content[left]
        # within a text, only the first of equal spans
        once = np.unique(content + row.astype(np.uint64) * _MULTIPLIER, return_index=True)[1]
        at = pa.array(row[once])
        return {"anchor": anchor[once].view(np.int64), "content": content[once].view(np.int64), "span": span[once],
                "doc_id": batch.column("row").field("doc_id").take(at), "key": batch.column("key").take(at)}
    return work


def _cut_spans(size: int):
    def work(batch):
        data, bounds = _joined(batch.column("row").field("text"))
        text, rows, spans = data.tobytes(), [], []
        for name in ("shared", "crowded"):
            column = batch.column(name)
            row, span = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy())), column.flatten().to_numpy()
            if name == "crowded":  # every suffix on its own, without an anchor
                count = span & 0xFFFF
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, span = np.repeat(row, count), (np.repeat(span >> 32, count) + within) << 32 | _ALONE << 16 | 1
            rows.append(row)
            spans.append(span)
        row, span = np.concatenate(rows), np.concatenate(spans)
        first = bounds[row] + (span >> 32)
        end, at = first + (span & 0xFFFF) + size - 1, pa.array(row)
        return {"doc_id": batch.column("row").field("doc_id").take(at), "key": batch.column("key").take(at), "start": span >> 32,
                "place": span >> 16 & 0xFFFF, "piece": [text[a:b] for a, b in zip(first.tolist(), end.tolist())]}
    return work


def first_of_equals(data: np.ndarray, starts: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Which suffixes equal none before them in their group over ``size`` bytes.

    A multikey quicksort, eight bytes at a time: each run of suffixes that are
    equal so far is divided by its next bytes, and those left alone drop out.
    """
    words, first = _words(data, ">u8"), np.zeros(len(starts), bool)
    order = np.argsort(group, kind="stable")
    run = group[order]
    for depth in [*range(0, size - 8, 8), size - 8]:
        word = words[starts[order] + depth].astype(np.uint64)
        by = np.lexsort((word, run))
        order, run, word = order[by], run[by], word[by]
        new = np.append(True, (run[1:] != run[:-1]) | (word[1:] != word[:-1]))[:len(order)]
        alone = new & np.append(new[1:], True)[:len(order)]
        first[order[alone]] = True
        order, run, new = order[~alone], np.cumsum(new)[~alone], new[~alone]
    first[order[new]] = True
    return first


def _sort_ranges(size: int):
    """A function over batches of pieces sorted by leading bytes and document, giving the spans of new suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            if held.num_rows >= _SORTED_ROWS:
                change = np.flatnonzero(_changes(held.column("lead")))
                if change[-1]:
                    yield found(held.slice(0, change[-1]))
                    held = held.slice(change[-1])
                if held.column("place")[0].as_py() == _ALONE:
                    held = held.slice(0, 1)  # the others equal it
        if held is not None:
            yield found(held)

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = _joined(rows.column("piece"))
        count, place = np.diff(bounds) - size + 1, rows.column("place").to_numpy()
        row = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        lead = np.cumsum(_changes(rows.column("lead")))
        # equal suffixes have their anchor at the same distance
        new = first_of_equals(data, bounds[row] + within, (lead[row] << 16) + place[row] - within, size)
        begins = new & ~np.append(False, new[:-1] & (within[1:] > 0))[:len(new)]
        row, first = row[begins], within[begins]
        length = np.bincount(np.cumsum(begins)[new] - 1, minlength=len(row)).astype(np.int64)
        at = pa.array(row)
        alone = pa.array(place[row] == _ALONE)
        return pa.RecordBatch.from_arrays([
            rows.column("doc_id").take(at), rows.column("key").take(at), pa.array((rows.column("start").to_numpy()[row] + first) << 32 | length),
            pc.if_else(alone, rows.column("piece").take(at), pa.scalar(None, pa.binary()))], ["doc_id", "key", "span", "suffix"])

    return run


def _changes(lead: pa.Array) -> np.ndarray:
    """Where a value differs from the one before; the first does."""
    return np.append(True, pc.not_equal(lead[1:], lead[:-1]).to_numpy(zero_copy_only=False))[:len(lead)]


def _remove(size: int):
    def work(batch):
        row = batch.column("row")
        data, bounds = _joined(row.field("text"))
        new = np.logical_or.reduce([_marked(batch.column(name), bounds) for name in ("lone", "settled", "sorted")])
        count = max(len(data) - size + 1, 0)
        old = (~new[:count] & _whole(bounds, count, size)).astype(np.int64)
        change = np.zeros(len(data) + size, np.int64)
        change[:count] += old
        change[size:size + count] -= old
        gone = np.cumsum(change)[:len(data)] > 0
        begins, ends = (np.flatnonzero(gone & ~np.append(a, b)[:len(data)]) for a, b in (([False], gone[:-1]), (gone[1:], [False])))
        # a run that goes on into the next text is two
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        inner = np.unique(inner[gone[inner] & gone[inner - 1]])
        begins, ends = np.sort(np.append(begins, inner)), np.sort(np.append(ends + 1, inner))
        owner = np.searchsorted(bounds, begins, "right") - 1
        removed = pa.StructArray.from_arrays([pa.array(begins - bounds[owner]), pa.array(ends - bounds[owner])], ["first", "end"])
        kept = np.append(0, np.cumsum(~gone))[bounds].astype(np.int32)
        return {"row": row, "n_bytes": np.diff(bounds), "removed": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32)), removed),
            "kept": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])}
    return work


def _with_lists(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """rows with the lists of their key, empty where there are none."""
    names = [c for c in lists.columns if c != "key"]
    return rows.join(lists.hint("shuffle_hash"), "key", "left").select(
        *rows.columns, *[F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in names])


def remove_earlier_copies(docs: DataFrame, size: int = 100) -> DataFrame:
    """docs with kept (binary), the text's UTF-8 bytes without every string of ``size`` bytes that also starts earlier.

    Adds n_bytes (before cutting) and removed (array of maximal byte intervals,
    first included, end not); columns of these three names are replaced.  ``size``
    is at least 16.  A null text counts as empty, and shorter texts stay whole.  A
    null doc_id is the smallest; texts with one doc_id are ordered by their hash,
    and rows that are equal in doc_id and text count as one.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    anchors = map_slices(docs.select(row_key().alias("key"), "text"), lambda: _count_anchors(size), "key long, anchor long, times long, span long")
    lone = anchors.groupBy("anchor").agg(F.sum("times").alias("times"), F.min("key").alias("key"), F.min("span").alias("span"))
    known = _with_lists(rows, lone.where("times = 1").groupBy("key").agg(F.collect_list("span").alias("lone")))

    spans = map_slices(known, lambda: _emit_spans(size), f"anchor long, content long, doc_id {kind}, key long, span long")
    first = spans.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "key", "span")).alias("first"))
    first = first.select("first.key", "first.span", F.count(F.lit(1)).over(Window.partitionBy("anchor")).alias("around"))
    chosen = {"settled": F.col("around") == 1, "shared": F.col("around").between(2, CROWD), "crowded": F.col("around") > CROWD}
    known = _with_lists(known, first.groupBy("key").agg(*[F.collect_list(F.when(c, F.col("span"))).alias(name) for name, c in chosen.items()]))

    pieces = map_slices(known, lambda: _cut_spans(size), f"doc_id {kind}, key long, start long, place long, piece binary")
    alone = F.col("place") == _ALONE
    gram = Spans(size).gram
    pieces = pieces.withColumn("lead", F.when(alone, F.col("piece")).otherwise(F.substring("piece", F.col("place").cast("int") + 1, F.lit(gram))))
    divided = [F.when(alone, F.col(c)) for c in ("doc_id", "key", "start")]
    ranges = pieces.repartitionByRange("lead", *divided).sortWithinPartitions("lead", "doc_id", "key", "start")
    new = ranges.mapInArrow(_sort_ranges(size), f"doc_id {kind}, key long, span long, suffix binary")
    # a suffix that was dealt out alone can have equals across the boundary of its range
    itself = F.coalesce("suffix", F.concat(F.hex("key"), F.hex("span")).cast("binary"))
    new = new.groupBy(itself).agg(F.min(F.struct("doc_id", "key", "span")).alias("first")).select("first.key", "first.span")
    known = _with_lists(known, new.groupBy("key").agg(F.collect_list("span").alias("sorted")))

    own = StructType.fromDDL("n_bytes long, removed array<struct<first: long, end: long>>, kept binary")
    found = map_slices(known, lambda: _remove(size), StructType([known.schema["row"], *own]))
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in own.names], *own.names)
