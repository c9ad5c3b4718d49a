"""Token ids of documents in binary files for training.

Documents are sorted by doc_id and dealt out in ranges; each range becomes one file, and
file names sort as the ranges do. A file is a row of chunks of whole documents. All
numbers are little-endian and eight bytes long, so a chunk can be mapped into memory:

- mark, documents D, ids N, blocks B, words W
- D doc_ids (the least 64-bit number for null), then the D counts of ids
- for each block of 65,536 ids, where its packed words and its escaped values end
- W words of Simple-8b, then the closing mark

Nulls count as empty texts and get the end id alone. Rows with the same doc_id
follow each other, each as a document of its own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import simple8b
from ledgerloom.llm.binary_files import FILE_CHUNKS, new_folder, read_files, write_chunks
from ledgerloom.llm.token_counts import byte_symbols
from ledgerloom.llm.workers import tidy
from ledgerloom.session import cut_lineage

MARK = b"ids-s8b1"
CLOSE = b"chunk-s\n"
NO_ID = -(2**63)
#: Ids after which a chunk is closed.
CHUNK_IDS = 2**20
#: Pieces of text that a task remembers.
REMEMBERED = 500_000
#: White space and the word after it. No token reaches from a word into the white space behind it.
PIECES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]*"
                    "[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+|.+", re.DOTALL)


#: A word at the start of a piece; what follows begins a new token.
WORD = regex.compile(r"( ?\p{L}++)(.*)", regex.DOTALL)


class Encoder(dict):
    """Ids of each piece of text as bytes, from the tokenizer at first and then from memory.

    For byte-level vocabularies that cut words from what surrounds them. A word goes straight to
    the tokenizer's model, whose symbols stand for bytes; other pieces go through all its steps.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if not (found := WORD.fullmatch(piece)):
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif found[2]:
            ids = self[found[1]] + self[found[2]]
        else:
            ids = array("I", [token.id for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.symbols))]).tobytes()
        self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


def chunk(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """A chunk without its last byte, which the writer adds."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    words, ends = simple8b.pack(ids)
    head = np.array([len(texts), len(ids), len(ends), len(words), *(NO_ID if d is None else d for d in doc_ids),
                     *(len(t) // 4 for t in texts), *ends.ravel()], "<i8")
    return MARK + head.tobytes() + words.astype("<u8").tobytes() + CLOSE[:-1]


def chunks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The doc_ids, counts and ids of each chunk of a file."""
    numbers, at = np.frombuffer(content, "<i8"), 0
    while at < len(numbers):
        if numbers[at : at + 1].tobytes() != MARK:
            raise ValueError("not a file of token ids")
        n_docs, n_ids, n_blocks, n_words = numbers[at + 1 : at + 5].tolist()
        at += 5
        docs, counts = numbers[at : at + n_docs], numbers[at + n_docs : at + 2 * n_docs]
        at += 2 * n_docs
        ends = numbers[at : at + 2 * n_blocks].reshape(-1, 2)
        at += 2 * n_blocks
        yield docs, counts, simple8b.unpack(numbers[at : at + n_words].view("<u8"), ends, n_ids).astype("<u4")
        at += n_words + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, chunk_ids: int = CHUNK_IDS, file_chunks: int = FILE_CHUNKS) -> None:
    """Writes the ids of ``docs`` (doc_id, text), each with ``end_id`` behind it. ``tokenizer`` is the
    path of a file that every executor has."""

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.ids(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= chunk_ids:
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk(doc_ids, texts)], pa.binary())})
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk(doc_ids, texts)], pa.binary())})

    order = ["doc_id", "place"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("place")).repartitionByRange(*order).sortWithinPartitions(*order)
    write_chunks(rows.select("doc_id", "text").mapInArrow(encode, "chunk binary"), folder, file_chunks)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, before, doc_id, ids): the ids of each document as unsigned 32-bit numbers, and how many its file has before it."""

    @tidy
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"].cast(pa.large_binary()), strict=True):
                done = 0
                for docs, counts, ids in chunks(memoryview(content.as_buffer())):
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(path, len(docs)), pa.array(done + ends[:-1]), pa.array(docs, mask=docs == NO_ID), texts.cast(pa.binary())],
                        ["path", "before", "doc_id", "ids"])
                    done += len(ids)

    return read_files(spark, folder).mapInArrow(decode, "path string, before long, doc_id long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files: the ids of all documents before it, and its own."""
    rows = cut_lineage(read_token_files(spark, folder).select(
        "path", "before", "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    begin = files.select("path", (F.sum("size").over(Window.orderBy("path")) - F.col("size")).alias("begin"))
    return rows.join(begin, "path").select("doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the token files of ``docs`` into a new shared folder and returns their index. The default
    tokenizer lies in the folder that TOKENIZER_DIR names."""
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id)
    return token_index(docs.sparkSession, folder)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the token files of all documents."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
