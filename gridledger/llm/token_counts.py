"""Tokens of each document, counted without encoding any document.

Pieces are counted once for each distinct pre-token of the corpus (here a word
between white space, across which the tokenizer never merges).  Documents then
only contribute how often each pre-token stands in them, and a document's tokens
are the sum of frequency times pieces.

The most frequent pre-tokens, at most ``FREQUENT_WORDS``, make up most of these
frequencies; their piece counts are broadcast and summed while the text is read.
The rest are joined on a 64-bit hash of the pre-token (of ten billion distinct
ones, about three pairs would share a hash).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridledger.llm.bpe import read_encoder
from gridledger.llm.texts import map_slices, row_key, utf8
from gridledger.session import Scratch

FREQUENT_WORDS = 1 << 19
_FLUSH = 400_000


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, documents): in how many of the rows each word stands, summed as far as memory allows."""
    found: Counter[bytes] = Counter()

    def rows():
        words, counts = list(found), list(found.values())
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "documents"])

    for batch in batches:
        for text in batch.column(0):
            found.update(set((text.as_py() or b"").split()))
            if len(found) > _FLUSH:
                yield rows()
    yield rows()


def _hashes(words: list[bytes]) -> pa.Array:
    return pa.array(list(map(xxh64_intdigest, words, repeat(0))), pa.uint64()).view(pa.int64())


def vocabulary(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(word, documents, hash, pieces) for each distinct word of the texts."""
    encoder = read_encoder(docs, path)
    words = docs.select(F.col("text").cast("binary")).mapInArrow(_document_frequencies, "word binary, documents long")
    words = words.groupBy("word").agg(F.sum("documents").alias("documents"))

    def prepare():
        def work(batch):
            texts = batch.column("word").to_pylist()
            return {"word": batch.column("word"), "documents": batch.column("documents"), "hash": _hashes(texts),
                    "pieces": encoder.value.count(texts)}
        return work

    return map_slices(words, prepare, "word binary, documents long, hash long, pieces int", rows=20_000)


def _frequent(words: DataFrame) -> dict[bytes, int]:
    """Pieces of the words in most documents: as many eighths of a power of two of documents as fit FREQUENT_WORDS."""
    level = F.floor(F.log2("documents") * 8)
    sizes = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    total, lowest = 0, None
    for at, count in sizes:
        total += count
        if total > FREQUENT_WORDS:
            break
        lowest = at
    return {} if lowest is None else {bytes(w): n for w, n in words.where(level >= lowest).select("word", "pieces").collect()}


def token_counts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of docs, repeated rows as often as they occur.

    A null or empty text has no bytes and no tokens.  Special tokens are
    recognised inside texts; none are added.  Other columns are ignored.
    """
    words = Scratch(vocabulary(docs, path), "vocabulary").rows
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(words))

    def prepare():
        known = frequent.value

        def work(batch):
            owner, hashes, times = [], [], []
            texts = utf8(batch.column("text"))
            for n, text in enumerate(texts):
                counts = Counter(text.split())
                rest = [w for w in counts if w not in known]
                owner += [n] * (1 + len(rest))
                hashes += [None, *_hashes(rest).to_pylist()]
                times += [sum([known[w] * c for w, c in counts.items() if w in known]), *map(counts.__getitem__, rest)]
            first = pa.array([h is None for h in hashes])
            at = pa.array(owner, pa.int64())
            ids, none = batch.column("doc_id").take(at), pa.nulls(len(owner))
            return {"key": batch.column("key").take(at), "hash": hashes, "times": times,
                    "doc_id": pc.if_else(first, ids, none.cast(ids.type)),
                    "n_bytes": pc.if_else(first, pa.array(list(map(len, texts)), pa.int64()).take(at), none.cast(pa.int64()))}
        return work

    rows = docs.select("doc_id", "text", row_key().alias("key"))
    parts = map_slices(rows, prepare, f"key long, hash long, times long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long")
    # a document's own row has no hash; its key keeps these rows from meeting in one task
    parts = parts.withColumn("at", F.coalesce("hash", "key"))
    pieces = parts.join(words.select(F.col("hash").alias("at"), "pieces"), "at", "left")
    own = F.col("hash").isNull()
    found = pieces.groupBy("key").agg(
        F.count_if(own).alias("rows"), F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
        F.sum(F.when(own, F.col("times")).otherwise(F.col("times") * F.col("pieces"))).alias("n_tokens"))
    # rows that share a key are equal, so each has an equal part of the sum
    return found.select(F.explode(F.array_repeat(F.struct("doc_id", "n_bytes", F.expr("n_tokens div rows").alias("n_tokens")),
                                                 F.col("rows").cast("int"))).alias("row")).select("row.*")
