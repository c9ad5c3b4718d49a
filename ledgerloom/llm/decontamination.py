"""Finds benchmark items inside training documents, copied or edited.

An item leaks when at most a fifth of its words are edited: changed, left out or put in
between. Smith-Waterman alignment decides it: a match scores four points, a changed or
missing word costs one and an added word five, so a copy with that many edits scores three points for
each word of the item, and every passage with such a score counts. At least three quarters of the item's words
are then in it.

Seeds lead to the passages. Each item has one more seed than a leak has edits, all apart from each
other, so that one stays whole whatever the edits. They are runs of three or four words, chosen
where the item's words are rare among all items.

Short items turn up in ordinary text by chance. Those of five to nine words only leak when copied
without an edit, and shorter ones only where the whole text is nothing else.

Words are letters and digits in lower case, so punctuation does not hide a copy.
The items are taken in blocks of a bounded number of words, each sent to all tasks
and held against all documents; documents are never shuffled. Nulls and texts or
items without a word leak nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import words

SEED_WORDS = 4
#: Words of an item for each edit that a leak may have.
WORDS_PER_EDIT = 5
#: Shorter items leak only without an edit.
EDITED_FROM = 10
#: Shorter items leak only as the whole text.
INSIDE_FROM = 5
MATCH, CHANGED, MISSING, ADDED = 4, -1, -1, -5
#: Words of benchmark items in a block, about 40 bytes each in every task.
BLOCK_WORDS = 1_000_000


def normal_words(text: str | None) -> np.ndarray:
    return words.word_hashes((text or "").lower().encode(), words.LETTERS)


def edits_allowed(length: int) -> int:
    return length // WORDS_PER_EDIT if length >= EDITED_FROM else 0


def score_needed(length: int) -> int:
    """The score of an item's copy with a fifth of its words changed, or of an unedited copy."""
    return (MATCH - 1 if length >= EDITED_FROM else MATCH) * length


def seed_places(common: np.ndarray) -> tuple[int, np.ndarray]:
    """Length and places of an item's seeds: the rarest that are apart. ``common`` is the share of each of its words."""
    count = edits_allowed(len(common)) + 1
    length = min(SEED_WORDS, len(common) // count)
    cost = np.lib.stride_tricks.sliding_window_view(common, length).prod(axis=1)
    # Least cost of the first seeds when the last of them ends at a word, and at that word or before.
    ending, upto = [], np.zeros(len(common) + 1)
    for _ in range(count):
        ending.append(np.full(len(common) + 1, np.inf))
        ending[-1][length:] = upto[:-length] + cost
        upto = np.minimum.accumulate(ending[-1])
    end, places = len(common), []
    for costs in reversed(ending):
        end = int(costs[: end + 1].argmin()) - length
        places.append(end)
    return length, np.array(places[::-1])


@dataclass
class Items:
    """A block of benchmark items: their words, and their seeds sorted by hash."""

    ids: list
    texts: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    lengths: list[int]
    whole: dict[int, list[int]]

    @classmethod
    def of(cls, rows: list[tuple[object, np.ndarray]]) -> Items:
        _, kind, copies = np.unique(np.concatenate([text for _, text in rows]), return_inverse=True, return_counts=True)
        shares = np.split(copies[kind] / len(kind), np.cumsum([len(text) for _, text in rows])[:-1])
        seeds, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        lengths, whole = set(), {}
        for k, ((_, text), common) in enumerate(zip(rows, shares, strict=True)):
            if len(text) < INSIDE_FROM:
                whole.setdefault(int(words.runs(text, len(text))[0]), []).append(k)
                continue
            length, at = seed_places(common)
            lengths.add(length)
            seeds.append(words.runs(text, length)[at])
            owners.append(np.full(len(at), k))
            places.append(at)
        order = np.argsort(np.concatenate(seeds), kind="stable")
        return cls([item for item, _ in rows], [text for _, text in rows], np.concatenate(seeds)[order], np.concatenate(owners)[order],
                   np.concatenate(places)[order], sorted(lengths), whole)

    def marks(self) -> np.ndarray:
        """Whether some seed starts with these 22 bits."""
        marks = np.zeros(2**22, bool)
        marks[self.seeds >> np.uint64(42)] = True
        return marks

    def hits(self, text: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the text where a seed starts, and that seed's first row in ``seeds``."""
        places, rows = [], []
        for length in self.lengths:
            if len(text) < length:
                continue
            runs = words.runs(text, length)
            at = np.flatnonzero(marks[runs >> np.uint64(42)])
            row = np.minimum(np.searchsorted(self.seeds, runs[at]), len(self.seeds) - 1)
            found = self.seeds[row] == runs[at] if len(self.seeds) else np.zeros(0, bool)
            places.append(at[found])
            rows.append(row[found])
        return np.concatenate([*places, np.zeros(0, int)]).astype(int), np.concatenate([*rows, np.zeros(0, int)]).astype(int)


def best_score(item: np.ndarray, passage: np.ndarray) -> int:
    """The score of the best local alignment of ``item`` with ``passage``."""
    best, above = 0, np.zeros(len(passage) + 1, np.int64)
    steps = np.arange(len(passage) + 1) * ADDED
    for word in item:
        row = np.maximum(above + MISSING, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, CHANGED))
        above = np.maximum.accumulate(row - steps) + steps
        best = max(best, int(above.max()))
    return best


def leaks(text: str | None, items: Items, marks: np.ndarray) -> list[tuple[int, float]]:
    """(item, similarity) of each item that the text leaks. The similarity is 1 less the share of changed words."""
    found = normal_words(text)
    if 0 < len(found) < INSIDE_FROM:
        return [(item, 1.0) for item in items.whole.get(int(words.runs(found, len(found))[0]), ())]
    places, rows = items.hits(found, marks)
    starts: dict[int, set[int]] = {}
    for place, row in zip(places.tolist(), rows.tolist(), strict=True):
        last = np.searchsorted(items.seeds, items.seeds[row], side="right")
        for k in range(row, last):
            starts.setdefault(int(items.owners[k]), set()).add(place - int(items.places[k]))
    out = []
    for item, begins in starts.items():
        own = items.texts[item]
        slack = edits_allowed(len(own))
        needed = score_needed(len(own))
        best, last = 0, -len(own) - 1
        for start in sorted(begins):
            if start > last:  # one passage for all starts up to the last
                last = start + slack
                passage = found[max(0, start - slack) : last + len(own) + slack]
                if MATCH * np.isin(own, passage).sum() >= needed:
                    best = max(best, best_score(own, passage))
        if best >= needed:
            out.append((item, (best / len(own) + 1) / (MATCH + 1)))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    rows: list[tuple[object, np.ndarray]] = []
    size = 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if len(found := normal_words(text)):
            rows.append((item, found))
            size += len(found)
        if size >= BLOCK_WORDS:
            yield Items.of(rows)
            rows, size = [], 0
    if rows:
        yield Items.of(rows)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity): a row for each document of ``docs`` (doc_id, text) and item of
    ``benchmark`` (item_id, text) that it leaks. Repeated rows count each for itself."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            marks = items.marks()
            for batch in batches:
                rows = [(doc, items.ids[item], near) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                        for item, near in leaks(text.as_py(), items, marks)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "similarity"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, found.schema))
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak an item."""
    for items in _blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            marks = items.marks()
            for batch in batches:
                yield batch.filter(pa.array([not leaks(text.as_py(), items, marks) for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
