"""Near-duplicate documents by 64-bit SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles.  Fingerprints that differ in at most ``radius`` bits are linked.

Two such fingerprints agree in at least two of ``radius + 2`` blocks of bits, so
distinct fingerprints are dealt into shards that share two blocks.  Each shard
becomes a BK-tree, in which a child hangs under its parent by their integer
Hamming distance, and a search follows only edges within the radius.  A tree
goes to the task that holds the fingerprints which can match it: sending every
tree to every task would make the broadcast data grow with the corpus.  A shard
of over ``SHARD_ROWS`` fingerprints is cut into chunks that are searched in
pairs, so no task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridledger.llm.texts import map_slices, row_key, utf8
from gridledger.operators.components import linked_labels
from gridledger.session import materialize

SHARD_ROWS = 4096
_ONES = 255  # rows whose bits fit in one byte when summed


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """Space-joined runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if len(words) < size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: bytes, size: int = 3) -> int:
    """Majority of the shingles' hash bits; 0 for a text without words."""
    parts = shingles(text.lower().split(), size)
    if not parts:
        return 0
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(42)), np.uint64, len(parts))
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ONES * 64):
        part = hashes[at:at + _ONES * 64]
        padded = np.zeros(-(-len(part) // _ONES) * _ONES, np.uint64)
        padded[:len(part)] = part
        bits = np.unpackbits(padded.view(np.uint8).reshape(-1, _ONES, 8), axis=2, bitorder="little")
        total += bits.sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint long) for every row of docs; a null text counts as empty."""
    def prepare():
        def work(batch):
            prints = np.array([fingerprint(t, size) for t in utf8(batch.column("text"))], np.uint64)
            return {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "fingerprint": pa.array(prints.view(np.int64))}
        return work

    rows = docs.select("doc_id", "text", row_key().alias("row_key"))
    return map_slices(rows, prepare, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row_key long, fingerprint long")


def search_tree(prints: np.ndarray, radius: int) -> np.ndarray:
    """Grow a BK-tree over distinct fingerprints and search it with each of them.

    Returns, for each fingerprint, the index of one that it reaches through
    links within these; all of a linked group get the same index.  The searches
    go down the tree together, each only along edges within the radius.
    """
    group, every = np.arange(len(prints)), np.arange(len(prints))
    todo = [(every, every)]
    while todo:
        subtree, asking = todo.pop()
        root, below = subtree[0], subtree[1:]
        away = np.bitwise_count(prints[asking] ^ prints[root]).astype(np.int8)
        met = np.unique(group[asking[away <= radius]])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
        if len(below):
            edges = np.bitwise_count(prints[below] ^ prints[root]).astype(np.int8)
            for edge in np.unique(edges):
                todo.append((below[edges == edge], asking[np.abs(away - edge) <= radius]))
    return group


def _search_shards(radius: int):
    """A function over batches of (shard, fingerprint) sorted by shard, giving links that connect each linked group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            starts = np.flatnonzero(np.diff(shard)) + 1
            if len(starts):
                yield found(np.split(prints[:starts[-1]], starts[:-1]))
                shard, prints = shard[starts[-1]:], prints[starts[-1]:]
        yield found([prints])

    def found(shards: list[np.ndarray]) -> pa.RecordBatch:
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for prints in shards:
            if len(prints) > 1:
                group = search_tree(prints.view(np.uint64), radius)
                linked = group != np.arange(len(prints))
                a.append(prints[linked])
                b.append(prints[group[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all of ``prints`` (distinct longs) within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [(1 << int(hi)) - (1 << int(lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    shard = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    dealt = prints.select("fingerprint", shard.alias("shard"))
    sizes = dealt.groupBy("shard").count().where("count > 1")
    chunks = F.ceil(F.col("count") / SHARD_ROWS)
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    paired = dealt.join(sizes, "shard").select(
        "shard", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
    parts = paired.select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "fingerprint")
    return parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search_shards(radius), "a long, b long")


def _grouped(docs: DataFrame, size: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """The rows' fingerprints, and (fingerprint, label) for each distinct one; linked ones share a label."""
    prints = materialize(fingerprints(docs, size), "fingerprints")  # several joins read them; the texts are hashed once
    distinct = prints.select("fingerprint").distinct()
    labels = linked_labels(links(distinct, radius))
    return prints, distinct.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("label", "fingerprint").alias("label"))


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of docs.

    component_id is the least doc_id that the row reaches through links, its own
    included; it is null only where none of them has a doc_id.  Texts without
    words have fingerprint 0 and are linked like any other.  Repeated rows come
    back as often as they went in; other columns are ignored.
    """
    prints, groups = _grouped(docs, size, radius)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    least = first.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(least, "label"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """One row of each linked group, with its columns unchanged: that with the least doc_id, a null counting last."""
    prints, groups = _grouped(docs, size, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
    kept = first.groupBy("label").agg(F.min("first").alias("first"))
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    rows = rows.join(kept.select(F.col("first.row_key").alias("key")), "key", "left_semi")
    repeats = Window.partitionBy("key").orderBy("key")
    return rows.withColumn("place", F.row_number().over(repeats)).where("place = 1").select("row.*")
