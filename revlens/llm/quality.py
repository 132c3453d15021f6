"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector, a few +1 and -1 in ``DIMS`` places. A
word's meaning vector is the sum of the index vectors of its neighbours over the
whole corpus, so words used alike get vectors alike without any training. A document
is the mean and the spread of its words' vectors. A two-layer network learns the
labels from that, and a temperature fitted on rows it did not train on turns its
output into calibrated probabilities.

Words are hashed into ``ROWS`` rows. The vector table has the same few megabytes for
every corpus, and new words need no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

ROWS, DIMS, BLOCK = 1 << 15, 64, 512
#: Bytes of text turned into words at a time; a longer text is a piece of its own.
PIECE = 1 << 17

_rng = np.random.default_rng(11)
_PLACE = _rng.integers(0, DIMS, (2, ROWS))
_SIGN = _rng.choice(np.array([-1, 1], np.float32), (2, ROWS))
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_TURNS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
#: Character kinds: white space, letters (all non-ASCII bytes too), digits; every other character is a kind of its own.
_KIND = np.arange(256) + 3
_KIND[[9, 10, 11, 12, 13, 32, 0]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= PIECE:
            yield held
            held, size = [], 0
    if held:
        yield held


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table row and text index of every word; a word is a run of one kind of character."""
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    kind = _KIND[data]
    start = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    length = np.diff(np.append(start, len(data)))
    within = np.arange(len(data)) - np.repeat(start, length)
    hashed = np.add.reduceat(_CODES[data] * _TURNS[within & 63], start)
    hashed = (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    real = kind[start] != 0
    ends = np.cumsum([len(t) + 1 for t in texts])
    return (hashed[real] >> np.uint64(49)).astype(np.int64), np.searchsorted(ends, start[real], "right")


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The meaning vectors, summed over every word of every text: ``ROWS`` x ``DIMS``, unit length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * DIMS, np.float32)
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                word, text = words(piece)
                for apart in (1, 2):
                    same = text[apart:] == text[:-apart]
                    left, right = word[:-apart][same], word[apart:][same]
                    for place, sign in zip(_PLACE, _SIGN):
                        np.add.at(total, left * DIMS + place[right], sign[right])
                        np.add.at(total, right * DIMS + place[left], sign[left])
        yield from _blocks(total.reshape(-1, BLOCK * DIMS), np.arange(ROWS // BLOCK))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_py(), np.float32).astype(np.float64)
        if sums:
            yield from _blocks(np.stack(list(sums.values())), np.array(list(sums)))

    schema = "block int, sums binary"
    parts = docs.select("text").mapInArrow(gather, schema).repartition(ROWS // BLOCK, "block").mapInArrow(add, schema)
    table = np.zeros((ROWS // BLOCK, BLOCK * DIMS), np.float32)
    for row in parts.collect():  # ROWS x DIMS numbers, whatever the corpus
        table[row.block] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(ROWS, DIMS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _blocks(values: np.ndarray, block: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = [v.astype(np.float32).tobytes() for v in values]
    yield pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(rows, pa.binary())], ["block", "sums"])


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    out = [np.zeros((0, 2 * DIMS), np.float32)]
    for piece in _pieces(texts):
        word, text = words(piece)
        found = np.zeros((len(piece), 2 * DIMS), np.float32)
        if len(word):
            start = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            n = np.diff(np.append(start, len(text)))[:, None]
            rows = vectors[word]
            mean = np.add.reduceat(rows, start, axis=0) / n
            spread = np.sqrt(np.maximum(np.add.reduceat(rows * rows, start, axis=0) / n - mean**2, 0))
            found[text[start]] = np.hstack((mean, spread))
        out.append(found)
    return np.concatenate(out)


@dataclass
class Network:
    """Two dense layers and a temperature, over standardised inputs."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner = np.tanh((x - self.centre) / self.scale @ self.hidden + self.hidden_bias)
        return inner @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, units: int = 32, passes: int = 60, seed: int = 3) -> Network:
    """Train on most rows with Adam, then fit the temperature on the remaining fifth.

    With labels of one kind only, every score is that label's value, pulled a little towards 1/2.
    """
    rng = np.random.default_rng(seed)
    if len(y) < 10 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        width = 2 * DIMS
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
    mixed = rng.permutation(len(y))
    held, used = mixed[: len(y) // 5], mixed[len(y) // 5 :]
    x = x.astype(np.float64)
    net = Network(
        x[used].mean(0), x[used].std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), np.zeros(units), 0.0
    )
    params = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(passes):
        rng.shuffle(used)
        for at in range(0, len(used), 128):
            rows = used[at : at + 128]
            z = (x[rows] - net.centre) / net.scale
            inner = np.tanh(z @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, params[2]) * (1 - inner**2)
            step += 1
            for i, grad in enumerate((z.T @ back + 1e-3 * params[0], back.sum(0), inner.T @ error + 1e-3 * params[2], error.sum(keepdims=True))):
                first[i] += 0.1 * (grad - first[i])
                second[i] += 0.001 * (grad**2 - second[i])
                params[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net.out_bias = float(params[3][0])
    logits, truth = net.logits(x[held]), y[held]
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in grid]
    net.temperature = float(grid[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, into: str = "score") -> DataFrame:
    """Probability that each document is good, as ``labels`` mark it.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad; null labels are left out). The network trains on at most ``max_labels`` labelled
    documents, chosen by a hash of their ids; the word vectors use every text. Only the text
    enters a score. Returns the rows and columns of ``docs`` with the score in column ``into``,
    which replaces one of that name; null and empty texts are scored as texts without words.
    """
    vectors = word_vectors(docs)
    chosen = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("labelled_id"), "quality")
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labels)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in pooled(batch.column(1), vectors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["quality", "x"])

    # max_labels rows of two numbers: small enough to send to every task.
    sample = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["labelled_id"])
    known = sample.select(F.col("quality").cast("int"), "text", "labelled_id").mapInArrow(features, "quality int, x binary").collect()
    known.sort(key=lambda r: (r.x, r.quality))
    x = np.frombuffer(b"".join(r.x for r in known), np.float32).reshape(len(known), 2 * DIMS)
    network = fit(x, np.array([r.quality for r in known], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.score(pooled(batch.column("text"), vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, into])

    rest = docs.drop(into)
    return rest.mapInArrow(score, StructType([*rest.schema.fields, StructField(into, DoubleType())]))
