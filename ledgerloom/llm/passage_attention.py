"""Scores a text's quality by its passages, with labels for whole texts only.

Good and bad texts differ in some of their passages, and no label says in which. So a text is a bag
of passages of ``PASSAGE_WORDS`` words. Each passage becomes a vector: its words and its runs of four bytes,
hashed to places and signs, and a few measures of its form. A gate of two small layers weighs the
passages, and the weighted mean of their vectors gives the probability that the text is good. The gate
and the weights of that mean are learned together from the labels of whole texts.

Learning takes at most ``TRAINING_ROWS`` labelled texts and, of each, ``TRAINING_PASSAGES`` passages
spread evenly over it. Scoring reads every text whole, a stretch of about ``STRETCH`` bytes at a time.

Null and empty texts are one passage without words. Where several texts share a labelled doc_id, one is
learned from. Labels other than 0 and 1 don't count. Without labels of both kinds each text
scores 0.5. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words
from ledgerloom.llm.workers import tidy

PASSAGE_WORDS = 64
TRAINING_ROWS = 2_000
TRAINING_PASSAGES = 32
STRETCH = 2**20

#: Places for hashed words and as many for hashed runs of bytes.
PLACES = 128
MEASURES = 7
WIDTH = 2 * PLACES + MEASURES
#: Values in each layer of the gate.
GATE = 16
STEPS = 250
#: How much the weights of hashed things, and all others, are held to zero.
SHRINKING = (0.03, 1e-4)
#: Standard deviations beyond which a value counts as no farther from the mean.
FARTHEST = 4

UPPER = words.byte_set(bytes(range(65, 91)))
DIGITS = words.byte_set(b"0123456789")
MARKS = ~words.LETTERS & words.NOT_SPACE


def stretches(text: bytes) -> Iterator[bytes]:
    """The text in pieces that end where a word does, without white space at its end if it has several."""
    start = 0
    while start < len(text) - STRETCH:
        ends = [at for at in (text.find(space, start + STRETCH) for space in (b" ", b"\n")) if at >= 0]
        end = min(ends, default=len(text))
        yield text[start:end]
        start = end
    if not start or text[start:].strip():
        yield text[start:]


def _spread(passage: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """For each passage the sum of its hashed things, each of which is 1 or -1 at one place, by the root of their number:
    what is there by chance comes to about the same in short and long passages."""
    sign = np.where(hashes & np.uint64(PLACES), 1.0, -1.0)
    cells = passage * PLACES + (hashes & np.uint64(PLACES - 1)).astype(np.int64)
    n = np.maximum(np.bincount(passage, minlength=count), 1)
    return np.bincount(cells, sign, count * PLACES).reshape(count, PLACES) / np.sqrt(n)[:, None]


def encode(text: bytes) -> np.ndarray:
    """A vector for each passage."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = words.spans(data)
    if not len(starts):
        return np.zeros((1, WIDTH), np.float32)
    count = -(-len(starts) // PASSAGE_WORDS)
    found = words.span_hashes(data, starts, ends)
    word_passage = np.arange(len(starts)) // PASSAGE_WORDS
    bounds = np.append(starts[::PASSAGE_WORDS], len(data))
    data, byte_passage = data[starts[0] :], np.repeat(np.arange(count), np.diff(bounds))
    quads = np.zeros(max(len(data) - 3, 0), np.uint64)
    for k in range(4 if len(quads) else 0):
        quads |= data[k : len(data) - 3 + k].astype(np.uint64) << np.uint64(8 * k)
    quads = (quads * np.uint64(words.BASE)) >> np.uint64(40)
    size, n_words = np.bincount(byte_passage, minlength=count), np.bincount(word_passage)
    distinct = np.bincount(np.unique(np.stack([word_passage.astype(np.uint64), found]), axis=1)[0].astype(np.int64), minlength=count)
    shares = [np.bincount(byte_passage, of[data], count) / size for of in (UPPER, DIGITS, MARKS)]
    measures = [distinct / n_words, np.log1p(n_words), size / n_words / 10, *shares, np.ones(count)]
    return np.hstack([_spread(word_passage, found, count), _spread(byte_passage[: len(quads)], quads, count), np.stack(measures, axis=1)]).astype(np.float32)


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _standard(passages: np.ndarray, middle: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Values by their usual spread. One far outside it says no more than one well outside."""
    return np.clip((passages - middle) * scale, -FARTHEST, FARTHEST)


@dataclass
class Model:
    """``tanh`` and ``gate`` are the gate's layers, ``pick`` weighs their product, ``good`` a passage's vector."""

    middle: np.ndarray
    scale: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    pick: np.ndarray
    good: np.ndarray
    offset: float

    def score(self, text: bytes) -> float:
        total = weight = 0.0
        for part in stretches(text):
            passages = _standard(encode(part), self.middle, self.scale)
            attention = np.exp((np.tanh(passages @ self.tanh) * _logistic(passages @ self.gate)) @ self.pick)
            total += float(attention @ (passages @ self.good))
            weight += float(attention.sum())
        return float(_logistic(total / weight + self.offset))


def fit(bags: list[np.ndarray], good: np.ndarray) -> Model:
    """Learns from the passages of each text and its label, 0 or 1, by gradient descent (Adam)."""
    draw = np.random.default_rng(0)
    tanh, gate = (draw.normal(0, WIDTH**-0.5, (WIDTH, GATE)).astype(np.float32) for _ in range(2))
    pick, weights, offset = draw.normal(0, 0.1, GATE).astype(np.float32), np.zeros(WIDTH, np.float32), np.zeros(1, np.float32)
    if len(set(good.tolist())) < 2:
        return Model(np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), tanh, gate, pick, weights, 0.0)
    passages = np.concatenate(bags)
    middle, scale = passages.mean(axis=0), 1 / np.maximum(passages.std(axis=0), 1e-3)
    passages = _standard(passages, middle, scale)
    sizes = np.array([len(bag) for bag in bags])
    first, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
    parts = [tanh, gate, pick, weights, offset]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    hold = np.where(np.arange(WIDTH) < 2 * PLACES, *SHRINKING).astype(np.float32)
    for step in range(1, STEPS + 1):
        t, g = np.tanh(passages @ tanh), _logistic(passages @ gate)
        attention = np.exp((t * g) @ pick)
        attention /= np.add.reduceat(attention, first)[owner]
        own = passages @ weights
        scores = np.add.reduceat(attention * own, first)
        error = ((_logistic(scores + offset) - good) / len(bags)).astype(np.float32)
        # How the loss changes with each passage's attention, before it is made to sum to one.
        pull = attention * error[owner] * (own - scores[owner])
        through = pull[:, None] * pick
        slopes = [passages.T @ (through * g * (1 - t * t)) + hold[:, None] * tanh, passages.T @ (through * t * g * (1 - g)) + hold[:, None] * gate,
                  (t * g).T @ pull, passages.T @ (attention * error[owner]) + hold * weights, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.001 * (slope**2 - square[k])
            parts[k] -= (0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Model(middle, scale, tanh, gate, pick, weights, float(offset[0]))


def _sample(text: bytes) -> bytes:
    """The vectors of passages spread evenly over the text."""
    passages = np.concatenate([encode(part) for part in stretches(text)])
    return passages[np.unique(np.linspace(0, len(passages) - 1, TRAINING_PASSAGES).astype(int))].tobytes()


def _texts(column: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in column.cast(pa.large_binary())]


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from ``labels`` (doc_id, quality) that have a text in ``docs`` (doc_id, text)."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    @tidy
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(map(_sample, _texts(batch["text"])), pa.binary())], ["doc_id", "quality", "passages"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(prepare, "doc_id long, quality int, passages binary")
            .groupBy("doc_id").agg(F.max(F.struct("quality", "passages")).alias("row")).select("doc_id", "row.*").toArrow().sort_by("doc_id"))
    return fit([np.frombuffer(p, np.float32).reshape(-1, WIDTH) for p in rows["passages"].to_pylist()], rows["quality"].to_numpy())


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: the probability that its text is good."""

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(model.score, _texts(batch["text"])), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, learned from labels that aren't held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = score_texts(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
