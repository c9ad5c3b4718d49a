"""Quality rules: a trained classifier behind a few fixed limits.

The classifier is a logistic regression over hashed words, word pairs and runs of
four bytes, as shares of a text. It learns from rows labelled good or bad, is
calibrated on labelled rows that it has not seen, and gives the probability that a
text is good. Documents are scored where they lie, in Arrow batches.

Fixed limits come first: a text fails with under 20 words, or when over 30% of its
words lie in eight-word runs that the text repeats. Words end at ASCII white space.
Nulls count as texts without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import words
from ledgerloom.llm.workers import tidy

LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
#: A text is kept when it is good with at least this probability.
LEAST_GOOD = 0.5
#: Labelled rows to learn from, drawn at random but the same in each run.
TRAINING_ROWS = 2_000

#: Features of one kind; there are three kinds.
BUCKETS = 2**15
SYMBOLS = words.byte_set(b"#*$%&|<>")
#: Bytes that are in words and begin a character.
WORD_CHARS = words.NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(found: np.ndarray) -> int:
    """Words inside eight-word runs that occur at least twice."""
    if len(found) <= WINDOW:
        return 0
    _, which, copies = np.unique(words.runs(found, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(copies[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=len(found)), WINDOW).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def features(data: np.ndarray, found: np.ndarray) -> list[np.ndarray]:
    """Buckets of the text's features, kind by kind."""
    bits, shift = np.uint64(64 - 15), np.uint32(32 - 15)
    quads = data[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        quads |= data[k : len(data) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    return [(found >> bits).astype(np.int32), (words.runs(found, 2) >> bits).astype(np.int32) + BUCKETS,
            ((quads * np.uint32(0x9E3779B1)) >> shift).astype(np.int32) + 2 * BUCKETS]


@dataclass
class Classifier:
    """Weights by feature; the probability is the logistic function of slope * score + offset."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def score(self, kinds: list[np.ndarray]) -> float:
        return float(sum(self.weights[kind].mean() for kind in kinds if len(kind)))

    def probability(self, score: float) -> float:
        return float(_logistic(self.slope * score + self.offset))


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[list[np.ndarray], int]], steps: int = 150) -> Classifier:
    """Learns from four fifths of the rows (features, 0 or 1) and calibrates on the rest.
    Without rows of both classes every text is good."""
    learn = [row for k, row in enumerate(rows) if k % 5]
    if len({good for _, good in learn}) < 2:
        return Classifier(np.zeros(3 * BUCKETS, np.float32), offset=30.0)
    where, share, owner = [], [], []
    for k, (kinds, _) in enumerate(learn):
        for kind in kinds:
            buckets, n = np.unique(kind, return_counts=True)
            where.append(buckets)
            share.append(n / max(1, len(kind)))
            owner.append(np.full(len(buckets), k))
    column, value, row = np.concatenate(where), np.concatenate(share), np.concatenate(owner)
    good = np.array([g for _, g in learn], float)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    weights, squares = np.zeros(3 * BUCKETS), np.full(3 * BUCKETS, 1e-12)
    for _ in range(steps):
        error = (_logistic(np.bincount(row, value * weights[column], len(good))) - good) * weight
        slope = np.bincount(column, value * error[row], 3 * BUCKETS) + 1e-6 * weights
        squares += slope**2
        weights -= slope / np.sqrt(squares)
    model = Classifier(weights.astype(np.float32))
    held = [row for k, row in enumerate(rows) if not k % 5]
    return _calibrated(model, np.array([model.score(kinds) for kinds, _ in held]), np.array([g for _, g in held], float))


def _calibrated(model: Classifier, score: np.ndarray, good: np.ndarray) -> Classifier:
    """Platt scaling: the slope and offset that make the held-out labels likeliest, with smoothed labels."""
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    at = np.stack([score, np.ones(len(score))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(line @ at)
        curve = (at * (p * (1 - p) + 1e-9)) @ at.T + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, at @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return Classifier(model.weights, max(float(line[0]), 1e-3), float(line[1]))


def _parts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    return data, words.span_hashes(data, *words.spans(data))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fits to at most ``TRAINING_ROWS`` of ``labels`` (doc_id, quality 0 or 1) that have a text in ``docs``."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    @tidy
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [b"".join(np.concatenate(([len(kind)], kind)).astype(np.int32).tobytes() for kind in features(*_parts(t.as_buffer())))
                     for t in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(kinds, pa.binary())], ["doc_id", "quality", "kinds"])

    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(prepare, "doc_id long, quality int, kinds binary").toArrow().sort_by("doc_id"))
    return fit([(_unpacked(kinds), good) for kinds, good in zip(rows["kinds"].to_pylist(), rows["quality"].to_pylist(), strict=True)])


def _unpacked(packed: bytes) -> list[np.ndarray]:
    values, out = np.frombuffer(packed, np.int32), []
    while len(values):
        out.append(values[1 : values[0] + 1])
        values = values[values[0] + 1 :]
    return out


def judge(text: bytes, model: Classifier) -> tuple[int, int, int, int, int, bool, float, bool]:
    """The text's counts, whether it fails the limits, its probability of being good, and whether it is kept."""
    data, found = _parts(text)
    repeated = repeated_words(found)
    failed = len(found) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(found)
    good = model.probability(model.score(features(data, found)))
    return (len(found), int(np.count_nonzero(WORD_CHARS[data])), int(np.count_nonzero(SYMBOLS[data])), repeated_lines(text),
            repeated, failed, good, not failed and good >= LEAST_GOOD)


def _judged(column: pa.Array, model: Classifier) -> list[tuple]:
    return [judge(t.as_buffer().to_pybytes() if t.is_valid else b"", model) for t in column.cast(pa.large_binary())]


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A verdict for each row of ``docs`` (doc_id, text), with the counts behind it."""
    model = train(docs, labels)

    @tidy
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _judged(batch["text"], model)
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                                             ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_good", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, {COUNTS}, base_failed boolean, p_good double, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept."""
    model = train(docs, labels)

    @tidy
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([row[-1] for row in _judged(batch["text"], model)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
