"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over whole words, every word
of the examples included.  A word's weight is its inverse document frequency
times how surely the examples tell that it goes with one label (the root of its
log-likelihood ratio), so a few telling words are not drowned in a long text.  A
word that no example holds tells nothing and weighs nothing.

Examples lie in an inverted index whose posting lists are cut into blocks of
examples, with each word's greatest weight per block.  A search takes the blocks
that can hold the greatest cosines first and then only those that can still beat
what it has found, which leaves the result exact.  The lists of common words name
most examples, so they are kept as full rows and read for many texts at once.  The
nearest examples vote, the nearer the heavier, and are returned as evidence.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.labelled import labelled_sample
from gridledger.llm.texts import extended, map_slices, utf8

EXAMPLES = 4000  # labelled rows to learn from, at most
NEIGHBOURS = 15
EVIDENCE = 3
_BLOCK = 128
_FIRST_BLOCKS = 2
_COMMON = 1 / 16  # share of the examples from which a word's list is a full row
# ASCII letters in lower case, anything else in ASCII a space
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def words(text: bytes) -> Counter[bytes]:
    return Counter(text.translate(_LETTERS).split())


def relevance(there: np.ndarray, toxic: np.ndarray, examples: int, toxic_examples: int) -> np.ndarray:
    """Root of the log-likelihood ratio between a word's presence and the label, per word.

    there and toxic count the examples, and the toxic ones, that hold the word.
    """
    share = toxic_examples / max(examples, 1)
    seen = [toxic, there - toxic, toxic_examples - toxic, examples - toxic_examples - there + toxic]
    expected = [there * share, there * (1 - share), (examples - there) * share, (examples - there) * (1 - share)]
    ratio = sum(s * np.log(np.maximum(s, 1) / np.where(s > 0, e, 1)) for s, e in zip(seen, expected))
    return np.sqrt(np.maximum(2 * ratio, 0))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from starts to ends, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """Posting lists of the labelled examples, by word and block.

    ``weights`` maps each word to its weight; an example is (doc_id, counts by
    word, label).
    """

    def __init__(self, weights: dict[bytes, float], examples: list[tuple]) -> None:
        self.place = {w: n for n, w in enumerate(weights)}
        self.weights = np.array(list(weights.values()), float)
        vectors = [self.vector(counts) for _, counts, _ in examples]
        # examples with the same heaviest word share a block, which keeps the blocks' greatest weights telling
        heaviest = [(int(at[value.argmax()]), float(value.max())) if len(at) else (-1, 0.0) for at, value in vectors]
        order = sorted(range(len(examples)), key=heaviest.__getitem__)
        self.ids = [examples[n][0] for n in order]
        self.labels = np.array([examples[n][2] for n in order], float)

        empty = [np.empty(0, int)]
        word = np.concatenate([vectors[n][0] for n in order] or empty)
        value = np.concatenate([vectors[n][1] for n in order] or empty)
        example = np.repeat(np.arange(len(order)), [len(vectors[n][0]) for n in order])

        common = np.flatnonzero(np.bincount(word, minlength=len(weights)) > _COMMON * len(order))
        self.row = np.full(len(weights), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(order)))
        full = self.row[word] >= 0
        self.rows[self.row[word[full]], example[full]] = value[full]

        word, value, example = word[~full], value[~full], example[~full]
        by_word = np.argsort(word, kind="stable")
        word, self.value, self.example = word[by_word], value[by_word], example[by_word]
        block = self.example // _BLOCK
        begins = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(block, prepend=-1))
        self.part_start = np.append(begins, len(word))
        self.part_block = block[begins]
        self.part_greatest = np.maximum.reduceat(self.value, begins) if len(begins) else self.value
        self.word_start = np.searchsorted(word[begins], np.arange(len(weights) + 1))

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's known words, and their weights scaled to length one."""
        known = [w for w in counts if w in self.place]
        at, count = np.array([self.place[w] for w in known], int), np.array([counts[w] for w in known], float)
        value = (1 + np.log(count)) * self.weights[at]
        return at, value / (np.sqrt(value @ value) or 1)

    def _cosines(self, parts: np.ndarray, weight: np.ndarray) -> np.ndarray:
        start, end = self.part_start[parts], self.part_start[parts + 1]
        postings = _spans(start, end)
        return np.bincount(self.example[postings], np.repeat(weight, end - start) * self.value[postings], len(self.ids))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the NEIGHBOURS examples of greatest cosine and any that tie with the last, and their cosines."""
        common = np.zeros((len(vectors), len(self.rows)))
        for n, (at, value) in enumerate(vectors):
            full = self.row[at] >= 0
            common[n, self.row[at[full]]] = value[full]
        return [self._nearest(cosines, at[self.row[at] < 0], value[self.row[at] < 0]) for cosines, (at, value) in zip(common @ self.rows, vectors)]

    def _nearest(self, cosines: np.ndarray, at: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what common words add to each cosine, and the other words."""
        start, end = self.word_start[at], self.word_start[at + 1]
        parts, weight = _spans(start, end), np.repeat(value, end - start)
        block = self.part_block[parts]
        bounds = np.maximum.reduceat(cosines, np.arange(0, len(cosines), _BLOCK))
        bounds += np.bincount(block, weight * self.part_greatest[parts], len(bounds))
        chosen = np.zeros(len(bounds), bool)
        chosen[np.argsort(-bounds, kind="stable")[:_FIRST_BLOCKS]] = True
        cosines = cosines + self._cosines(parts[chosen[block]], weight[chosen[block]])

        def candidates() -> tuple[np.ndarray, float]:
            held = np.flatnonzero(np.repeat(chosen, _BLOCK)[:len(cosines)])
            return held, np.partition(cosines[held], -NEIGHBOURS)[-NEIGHBOURS] - 1e-9 if len(held) > NEIGHBOURS else -1.0

        more = ~chosen & (bounds >= candidates()[1])
        cosines += self._cosines(parts[more[block]], weight[more[block]])
        chosen |= more
        held, least = candidates()
        found = held[cosines[held] >= least]
        found = found[np.lexsort([found, -cosines[found]])]
        return found, cosines[found]

    def score(self, texts: list[bytes]) -> list[tuple[float, list[dict]]]:
        """For each text the toxic share of its neighbours' votes, one counting by 1 / distance, and the first as evidence."""
        if not self.ids:
            return [(0.5, [])] * len(texts)
        scores = []
        for at, cosines in self.nearest([self.vector(words(t)) for t in texts]):
            votes = 1 / (1.0001 - np.minimum(cosines, 1))
            evidence = [{"doc_id": self.ids[n], "similarity": float(c), "toxic": int(self.labels[n])} for n, c in zip(at[:EVIDENCE].tolist(), cosines)]
            scores.append((min(float(votes @ self.labels[at] / votes.sum()), 1.0), evidence))
        return scores


def _document_frequencies(docs: DataFrame, place: dict[bytes, int]) -> np.ndarray:
    """How many texts of docs hold each of the given words."""
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def count(batches):
        known, found = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for text in batch.column("text"):
                there = [known[w] for w in set((text.as_py() or "").encode().translate(_LETTERS).split()) if w in known]
                found[there] += 1
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], ["word", "documents"])

    counts = docs.select("text").mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    found = np.zeros(len(place), np.int64)
    found[counts["word"].to_numpy()] = counts["documents"].to_numpy()
    shared.unpersist()
    return found


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index at most ``examples`` documents with a label in ``labels`` (doc_id, toxic).

    The words and what they tell come from these examples, their document
    frequencies from all of docs.
    """
    sample = labelled_sample(docs, labels, "toxic", examples)

    def count(batches):
        for batch in batches:
            found = [list(words(t).items()) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.map_(pa.binary(), pa.int64())), batch.column("label")],
                                             ["doc_id", "words", "label"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(count, f"doc_id {kind}, words map<binary, bigint>, label int").toArrow().to_pylist()
    rows = sorted(((r["doc_id"], dict(r["words"]), r["label"]) for r in rows), key=lambda r: (r[0], r[2]))
    there, toxic = Counter(), Counter()
    for _, counts, label in rows:
        there.update(counts.keys())
        toxic.update(counts.keys() if label else ())
    known = sorted(there)
    frequencies = _document_frequencies(docs, {w: n for n, w in enumerate(known)})
    telling = relevance(np.array([there[w] for w in known], float), np.array([toxic[w] for w in known], float),
                        len(rows), sum(label for _, _, label in rows))
    weights = (1 + np.log((1 + docs.count()) / (1 + frequencies))) * telling
    return ExampleIndex(dict(zip(known, weights.tolist())), rows)


def score(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """docs with score (0 to 1) and evidence (nearest examples), replacing columns of these names.

    A null or empty text is compared like any other.  Without examples every
    score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    rows = docs.drop("score", "evidence")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    added = f"score double, evidence array<struct<doc_id: {id_type}, similarity: double, toxic: int>>"

    def prepare():
        def work(batch):
            found = shared.value.score(utf8(batch.column("text")))
            return dict(zip(batch.schema.names, batch.columns)) | {"score": [f[0] for f in found], "evidence": [f[1] for f in found]}
        return work

    return map_slices(rows, prepare, extended(rows, added))
