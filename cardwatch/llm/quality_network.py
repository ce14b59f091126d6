"""A byte-level convolutional network that tells well-written documents from junk.

Filters look at overlapping chunks of CHUNK bytes, one every STRIDE bytes, over the
whole document. Each filter's response is max-pooled over stretches of the text, and
the stretches' maxima are pooled again, by their maximum and their mean: the first
finds a telling string anywhere, the second finds text that says little over long
stretches. A small layer combines both into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

CHANNELS = 8  # numbers that describe a byte
STRIDE = 4
CHUNK = 2 * STRIDE
FILTERS = 32
STRETCH = 64  # chunks pooled together
HIDDEN = 16
TOGETHER = 1 << 18  # bytes scored at once


def _byte_channels() -> np.ndarray:
    """What a byte is (letter, capital, space, digit, mark, part of a longer character), and two numbers to tell letters apart."""
    b = np.arange(256)
    lower, upper = (b >= 97) & (b <= 122), (b >= 65) & (b <= 90)
    space, digit = (b == 32) | (b == 10), (b >= 48) & (b <= 57)
    mark = (b > 32) & (b < 127) & ~lower & ~upper & ~digit
    kinds = np.stack([lower | upper, upper, space, digit, mark, b >= 128], 1).astype(np.float32)
    telling = np.stack([np.cos(2.4 * b), np.sin(2.4 * b)], 1).astype(np.float32)
    telling[0] = 0  # padding
    return np.concatenate([kinds, telling], 1)


BYTES = _byte_channels()


@dataclass
class Network:
    """Weights: ``filters`` (CHUNK * CHANNELS, FILTERS), then a hidden layer and the output."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        zeros = lambda n: np.zeros(n, np.float32)
        return cls(draw(CHUNK * CHANNELS, FILTERS), zeros(FILTERS), draw(2 * FILTERS, HIDDEN), zeros(HIDDEN), draw(HIDDEN, 1), zeros(1))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        blocks, behind, first = _blocks(texts)
        maxima = self._respond(blocks, behind).reshape(-1, STRETCH, FILTERS).max(1)
        return self._combine(_pooled(np.maximum(maxima + self.bias, 0), first))[1]

    def _respond(self, blocks: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Responses of all filters to all chunks; a chunk is a block and the one behind it."""
        half = STRIDE * CHANNELS
        return blocks @ self.filters[:half] + behind @ self.filters[half:]

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return hidden, 1 / (1 + np.exp(-(hidden @ self.out + self.out_bias)[:, 0]))

    def gradients(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss, through the chunks that gave the maxima."""
        blocks, behind, first = _blocks(texts)
        responses = self._respond(blocks, behind).reshape(-1, STRETCH, FILTERS)
        at = responses.argmax(1)
        raw = np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.bias
        maxima = np.maximum(raw, 0)
        pooled = _pooled(maxima, first)
        hidden, score = self._combine(pooled)
        d_out = ((score - labels) * weights / len(labels)).astype(np.float32)[:, None]
        d_hidden = d_out @ self.out.T * (1 - hidden**2)
        d_pooled = d_hidden @ self.hidden.T
        counts = np.diff([*first, len(maxima)])
        of = np.repeat(np.arange(len(texts)), counts)
        d_maxima = d_pooled[of, FILTERS:] / counts[of, None]
        d_maxima += d_pooled[of, :FILTERS] * (maxima == pooled[of, :FILTERS])
        d_maxima *= raw > 0
        chunk = at + STRETCH * np.arange(len(at))[:, None]
        inputs = np.concatenate([blocks[chunk], behind[chunk]], 2)
        return [
            np.einsum("sf,sfc->cf", d_maxima, inputs), d_maxima.sum(0), pooled.T @ d_hidden, d_hidden.sum(0),
            hidden.T @ d_out, d_out.sum(0),
        ]


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes as blocks of STRIDE bytes, each text padded to whole stretches; the block behind each; each text's first stretch.

    Behind a text's last block is padding, so no chunk sees two texts.
    """
    size = STRIDE * STRETCH
    lengths = [(len(t) + STRIDE) // size + 1 for t in texts]
    data = b"".join([t.ljust(n * size, b"\0") for t, n in zip(texts, lengths)])
    blocks = BYTES[np.frombuffer(data, np.uint8)].reshape(-1, STRIDE * CHANNELS)
    ends = np.cumsum(lengths)
    behind = np.roll(blocks, -1, axis=0)
    behind[ends * STRETCH - 1] = 0
    return blocks, behind, np.concatenate(([0], ends[:-1]))


def _pooled(maxima: np.ndarray, first: np.ndarray) -> np.ndarray:
    counts = np.diff([*first, len(maxima)])
    return np.concatenate([np.maximum.reduceat(maxima, first), np.add.reduceat(maxima, first) / counts[:, None]], 1)


def train(
    texts: list[bytes], labels: list[int], steps: int = 900, batch: int = 48, seed: int = 7, excerpt_bytes: int = 4096
) -> Network:
    """Fit a network with Adam on excerpts of the texts of at most ``excerpt_bytes``; good and bad ones are drawn equally often."""
    network, rng = Network.untrained(seed), np.random.default_rng(seed)
    groups = [[t for t, label in zip(texts, labels) if label == kind] for kind in (0, 1)]
    if not all(groups):  # one kind only: its share is all that can be learned
        network.out[:] = 0
        network.out_bias[:] = 5.0 if groups[1] or not groups[0] else -5.0
        return network
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    for step in range(1, steps + 1):
        chosen = [(groups[kind][i], kind) for kind in (0, 1) for i in rng.integers(len(groups[kind]), size=batch // 2)]
        drawn = [_excerpt(t, rng, excerpt_bytes) for t, _ in chosen]
        kinds = np.array([kind for _, kind in chosen], np.float32)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(network.weights(), network.gradients(drawn, kinds, np.ones(len(kinds))), moments):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return network


def _excerpt(text: bytes, rng: np.random.Generator, most: int) -> bytes:
    """A random part of a training text, from anywhere in it, so that lengths vary and long texts don't dominate."""
    size = int(min(len(text), 2 ** rng.uniform(3, np.log2(most))))
    start = int(rng.integers(len(text) - size + 1))
    return text[start : start + size]


def learn(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_chars: int = 50_000) -> Network:
    """Train on at most ``max_rows`` labelled documents, the ones with the smallest hashed ids.

    Of a text longer than ``max_chars``, a part of that length is learned from, taken from a
    place that its id decides. So what the driver gathers has a bound.
    Documents whose ``crc32(doc_id) % 5`` is 0 are held out and never learned from.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL AND crc32(string(doc_id)) % 5 != 0")
    chosen = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length(text) - max_chars, F.lit(0)) + 1).cast("int") + 1
    rows = texts.select("doc_id", F.substring(text, start, max_chars).alias("text"), "quality").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text, r.quality))
    return train([r.text.encode() for r in rows], [int(r.quality) for r in rows])


def score_documents(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, from the whole text alone.

    NULL texts count as empty; an empty text gets the score of a document without content.
    Repeated rows are scored alike, each on its own: a score depends on nothing but the text.
    """

    def run(rows: Rows) -> Rows:
        for group in _grouped(rows):
            scores = network.score([text for _, text in group])
            for (doc_id, _), score in zip(group, scores.tolist()):
                yield doc_id, score, int(score >= threshold)

    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")))
    scored = map_rows(own, run, "doc_id long, score double, predicted int")
    return scored.select("doc_id", F.expr("crc32(string(doc_id)) % 5 = 0").alias("held_out"), "score", "predicted")


def keep_good(docs: DataFrame, network: Network, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ((None, text or "") for text in batch.column(at).to_pylist())
            good = [score >= threshold for group in _grouped(texts) for score in network.score([t for _, t in group])]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _grouped(rows: Rows) -> Iterator[list[tuple[int, bytes]]]:
    group, size = [], 0
    for doc_id, text in rows:
        data = text.encode()
        group.append((doc_id, data))
        size += len(data)
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group
