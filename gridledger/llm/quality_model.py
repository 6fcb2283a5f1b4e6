"""Quality of texts from a byte-level convolutional network in numpy.

Learned filters of ``WIDTH`` bytes slide over the whole document.  Their
responses are max-pooled over overlapping chunks, and the chunks' maxima and
means are combined into one probability.  A repetitive chunk lacks the responses
that prose gives, and junk gives responses of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from gridledger.llm.labelled import labelled_sample
from gridledger.llm.texts import extended, map_slices, utf8

SAMPLE_ROWS = 1500  # labelled rows to learn from, at most
WIDTH = 6
FILTERS = 24
BLOCK = 256  # a chunk is two blocks and shares one with the next
EPOCHS = 8
_AT_ONCE = 1 << 15


def _pad(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another, each filled with zeros to whole blocks, and each one's first block."""
    sizes = [-(-(len(t) + WIDTH) // BLOCK) for t in texts]
    joined = b"".join([t.ljust(n * BLOCK, b"\0") for t, n in zip(texts, sizes)])
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(int)


class ConvolutionalNetwork:
    """Filters as one response for each offset and byte, and a linear combination of what is pooled."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.combine = np.zeros(2 * FILTERS, np.float32)
        self.bias = np.float32(0)
        self._pairs: list[np.ndarray] = []

    def _blocks(self, data: np.ndarray, first: np.ndarray, where: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Each block's greatest response to each filter and, if asked for, its place."""
        if not self._pairs:
            a = self.filters
            self._pairs = [(a[k][:, None] + a[k + 1][None]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]
        padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)]).astype(np.int32)
        pair = padded[:-1] << 8 | padded[1:]
        # the last places of a text would look into the next one; they count as zeros
        ends = np.append(first[1:] * BLOCK, len(data))
        edge = (ends[:, None] - np.arange(1, WIDTH)).ravel()
        silence = sum(table[0] for table in self._pairs)
        best, place = [], []
        for at in range(0, len(data), _AT_ONCE):
            end = min(at + _AT_ONCE, len(data))
            found = self._pairs[0][pair[at:end]]
            for k, table in enumerate(self._pairs[1:], 1):
                found += table[pair[at + 2 * k:end + 2 * k]]
            found[edge[(edge >= at) & (edge < end)] - at] = silence
            found = found.reshape(-1, BLOCK, FILTERS)
            if where:
                place.append(found.argmax(1))
            best.append(found.max(1))
        return np.concatenate(best), np.concatenate(place) if where else None

    @staticmethod
    def _chunks(best: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which block holds each chunk's greatest response; a text's last block stands alone only if it is the only one."""
        after = np.minimum(np.arange(len(best)) + 1, len(best) - 1)
        last = np.append(first[1:], len(best)) - 1
        after[last] = np.where(last > first, last - 1, last)
        return np.where(best >= best[after], np.arange(len(best))[:, None], after[:, None])

    def _pool(self, best: np.ndarray, first: np.ndarray):
        source = self._chunks(best, first)
        chunks = np.take_along_axis(best, source, 0)
        sizes = np.diff(np.append(first, len(best)))
        means = np.add.reduceat(chunks, first, axis=0) / sizes[:, None]
        return source, sizes, np.concatenate([np.maximum.reduceat(chunks, first, axis=0), means], axis=1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        data, first = _pad(texts)
        pooled = self._pool(self._blocks(data, first, False)[0], first)[2]
        return 1 / (1 + np.exp(-(pooled @ self.combine + self.bias).astype(float)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 24, rate: float = 0.01) -> None:
        """Minimise the log loss by Adam, over the texts in a fixed random order."""
        draw, step = np.random.default_rng(1), 0
        held = [self.filters, self.combine]
        moments = [(np.zeros_like(h), np.zeros_like(h)) for h in held]
        self.bias = np.float32(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                step += 1
                for h, (mean, square), slope in zip(held, moments, self._slopes([texts[n] for n in chosen], labels[chosen])):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    h -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-6)
                self._pairs = []

    def _slopes(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        data, first = _pad(texts)
        best, place = self._blocks(data, first, True)
        source, sizes, pooled = self._pool(best, first)
        error = (1 / (1 + np.exp(-(pooled @ self.combine + self.bias))) - labels) / len(labels)
        # only the places of the greatest responses pass a slope on to the filters
        greatest, means = error[:, None] * self.combine[:FILTERS], error[:, None] * self.combine[FILTERS:] / sizes[:, None]
        slope = np.repeat(means, sizes, axis=0)
        chunks = np.take_along_axis(best, source, 0)
        for n, (a, size) in enumerate(zip(first, sizes)):
            slope[a + chunks[a:a + size].argmax(0), np.arange(FILTERS)] += greatest[n]
        byte = source * BLOCK + np.take_along_axis(place, source, 0)
        padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)])
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (padded[byte + k], np.broadcast_to(np.arange(FILTERS), byte.shape)), slope)
        return [filters, pooled.T @ error.astype(np.float32)]


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ConvolutionalNetwork:
    """Learn from at most ``rows`` documents with a label in ``labels`` (doc_id, quality); without any, every score is 0.5."""
    sample = sorted(labelled_sample(docs, labels, "quality", rows).collect(), key=lambda r: (r.doc_id, r.label, r.text))
    network = ConvolutionalNetwork()
    if sample:
        network.fit([r.text.encode() for r in sample], np.array([r.label for r in sample], np.float32))
    return network


def score(docs: DataFrame, network: ConvolutionalNetwork) -> DataFrame:
    """docs with score (0 to 1) from the whole text, replacing a column of that name; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.drop("score")

    def prepare():
        def work(batch):
            return dict(zip(batch.schema.names, batch.columns)) | {"score": shared.value.score(utf8(batch.column("text")))}
        return work

    return map_slices(rows, prepare, extended(rows, "score double"))
