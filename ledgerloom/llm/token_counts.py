"""Token counts by byte-pair merging, without making the tokens.

For vocabularies that compose characters (NFC), fold white space, lower the case, cut
text by a pattern and mark a word's last byte. A word starts as one symbol for each
byte. A heap gives the pair of neighbours with the lowest rank, a linked list joins
it, and the count is the symbols at the start less the merges. Each task merges a
word once and remembers the count.

Nulls count as empty texts. Strings of the vocabulary's special tokens count as one
token each, as its library has it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

#: Words and pieces between white space that a task remembers, each.
REMEMBERED = 1_000_000
#: Separators that Python counts as white space and the vocabularies' patterns do not.
INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class _Memo(dict):
    """Remembers what ``make`` gives for each key, up to a number of keys."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.make(key)
        return value


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: the byte's own if it is printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """The ranked pairs of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        model = vocabulary["model"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.end = model["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        self.pattern = regex.compile(next(step["pattern"]["Regex"] for step in vocabulary["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"))
        self.special = [token["content"] for token in vocabulary["added_tokens"]]
        self.words = _Memo(self.count_word)
        self.pieces = _Memo(lambda piece: sum(map(self.words.__getitem__, self.pattern.findall(self.normal(piece)))))

    @staticmethod
    def normal(piece: str) -> str:
        """Composed and in lower case, each character by itself: a sigma that ends a word is like any other."""
        return unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()

    def count_word(self, word: str) -> int:
        """Symbols of a word that are left when no ranked pair is."""
        symbols = [self.symbols[byte] for byte in word.encode()]
        symbols[-1] += self.end
        last, left = len(symbols), len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        ranks = self.ranks
        heap = [(ranks[pair], k) for k, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            rank, k = heappop(heap)
            other = after[k]
            if other == last or symbols[k] is None or ranks.get((symbols[k], symbols[other])) != rank:
                continue
            symbols[k] += symbols[other]
            symbols[other] = None
            left -= 1
            after[k] = after[other]
            if after[k] != last:
                before[after[k]] = k
                if (rank := ranks.get((symbols[k], symbols[after[k]]))) is not None:
                    heappush(heap, (rank, k))
            if before[k] >= 0 and (rank := ranks.get((symbols[before[k]], symbols[k]))) is not None:
                heappush(heap, (rank, before[k]))
        return left

    def count(self, text: str) -> int:
        total = 0
        for special in self.special:
            if special in text:
                total += text.count(special)
                text = text.replace(special, " ")
        pieces = SPACES.split(text) if INFORMATION_SEPARATORS.search(text) else text.split()
        return total + sum(map(self.pieces.__getitem__, pieces))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text). ``vocabulary`` is
    the path of a file that every executor has; ``over_limit`` marks texts of more than ``limit`` tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(vocabulary)
        for batch in batches:
            tokens = pa.array([merges.count(text.as_py() or "") for text in batch["text"]], pa.int64())
            size = pc.fill_null(pc.binary_length(batch["text"]).cast(pa.int64()), 0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, tokens, pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The token count of every document, by default with a vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048)
