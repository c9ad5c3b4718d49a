"""Token counts, token files, archives and chats, against their libraries or read back."""
import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import binary_files, chat, simple8b, token_counts, token_files, web_archive

from .conftest import ODD, invented

#: Made up for the tests: special tokens inside texts, repeated white space, contractions.
TEXTS = [*ODD, "a<|endoftext|>b  <|endoftext|> it's we'll", " lead\n\n\ttail ", "ΟΔΟΣ ΣΑΣ", "½ don't-stop...123", invented(3, 500)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(documents):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(enumerate(TEXTS)), path, 100).collect()}
    for k, text in enumerate(TEXTS):
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[k].n_tokens, found[k].n_bytes, found[k].over_limit) == (count, len((text or "").encode()), count > 100)
    assert token_counts.count_tokens(documents([]), path, 1).count() == 0


def test_token_files_read_back(documents):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = [(len(TEXTS) - k, text) for k, text in enumerate(TEXTS)]
    found = {r.doc_id: r for r in token_files.encode_documents(documents(rows + [(None, "no id")])).collect()}
    start = found[None].n_tokens
    for doc_id, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        r = found[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_documents(documents([])).count() == 0


def test_a_partition_fills_several_token_files(spark, documents):
    docs = documents((k, invented(k, 30)) for k in range(300)).repartition(1)
    whole, parts = binary_files.new_folder(spark, "tokens"), binary_files.new_folder(spark, "tokens")
    token_files.write_token_files(docs, whole, tokenizer("byte_bpe_50k.json"), 2)
    token_files.write_token_files(docs, parts, tokenizer("byte_bpe_50k.json"), 2, chunk_ids=100, file_chunks=3)
    assert binary_files.read_files(spark, parts).count() > 10 * binary_files.read_files(spark, whole).count()
    assert sorted(token_files.token_index(spark, parts).collect()) == sorted(token_files.token_index(spark, whole).collect())


@pytest.mark.parametrize("length", [0, 1, 59, 60, 61, 70_000])
@pytest.mark.parametrize("bits", [0, 1, 5, 16, 31, 62])
def test_packing_round_trip(length, bits):
    draw = np.random.default_rng(length + bits)
    values = draw.integers(0, 2**bits, length, dtype=np.uint64) >> draw.integers(0, bits + 1, length).astype(np.uint64)
    assert (simple8b.unpack(*simple8b.pack(values), length) == values).all()


def test_archives_read_back(spark):
    texts = [*ODD, "same" * 50, "same" * 50, "\r\n\r\nContent-Length: 3\r\n\r\n", *(f"<p>{invented(k, 50)}</p>" for k in range(200))]
    pages = spark.createDataFrame([(k, None if k % 7 == 0 else f"http://a.example/{k}\n", t, "x") for k, t in enumerate(texts)],
                                  "page_id long, url string, html string, digest string")
    folder = binary_files.new_folder(spark, "archives")
    web_archive.write_archives(pages, folder)
    found = {r.page_id: r for r in web_archive.read_archives(spark, folder).collect()}
    first = {}
    for k, text in enumerate(texts):
        payload, r = (text or "").encode(), found[k]
        of = first.setdefault(payload, k)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, payload) if of == k else ("revisit", of, None))
    many = binary_files.new_folder(spark, "archives")
    web_archive.write_archives(pages, many, chunk_bytes=500, file_chunks=3)
    assert binary_files.read_files(spark, many).count() > 2 * binary_files.read_files(spark, folder).count()
    assert {r.page_id: r for r in web_archive.read_archives(spark, many).collect()} == found
    empty = binary_files.new_folder(spark, "archives")
    web_archive.write_archives(pages.limit(0), empty)
    assert web_archive.read_archives(spark, empty).count() == 0


#: Made up for the test: roles and texts with the marks of chat templates, whole and escaped.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s>x</s>"), (1, 2, "a\nb\\n\\", "<\\s> <\\\\/s>[\\INST]"), (2, 1, "assistant", None),
         (2, 1, "assistant", "b"), (2, None, None, "<<SYS>><|im_end|>\\"), (None, 0, "assistant", "alone"), (3, 0, "</s>", "é😀" * 1000)]


def test_chats_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, written string")
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(turns)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, r in found.items():
        own = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in TURNS if c == conv_id))
        said = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(said)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.chat_digests(chat.format_chats(turns.limit(0))).count() == 0
