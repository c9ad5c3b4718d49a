import numpy as np

from ledgerloom.llm import passage_attention as attention

from .conftest import ODD, invented


def text(k, bad):
    """Invented text; in a bad one a few of many passages are full of marks."""
    words = invented(k, 700).split()
    if bad:
        words[200:300] = [f"{w}$$$" for w in words[200:300]]
    return " ".join(words)


def test_held_out_texts_with_a_few_bad_passages(spark, documents):
    docs = documents([(k, text(k, k % 3 == 0)) for k in range(240)] + [(1000 + k, odd) for k, odd in enumerate(ODD)] + [(5, None), (None, "word")])
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(160)] + [(None, 1), (170, None), (171, 5), (1000, 0)], "doc_id long, quality int")
    rows = attention.score_texts(docs, attention.train(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in rows if r.doc_id is not None and 160 <= r.doc_id < 240]
    assert sum(right) >= 0.95 * len(right) == 76
    again = attention.score_texts(docs.repartition(3), attention.train(docs.repartition(7), labels)).collect()
    assert np.allclose(sorted(r.score for r in rows), sorted(r.score for r in again))


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    docs = documents([(1, "a text"), (2, None)])
    assert [r.score for r in attention.score_texts(docs, attention.train(docs, labels)).collect()] == [0.5, 0.5]
    model = attention.train(documents([]), labels.limit(0))
    assert attention.score_texts(documents([]), model).count() == 0


def test_long_texts_are_read_in_stretches(monkeypatch):
    long = (invented(3, 5000) + " end\n").encode()
    monkeypatch.setattr(attention, "STRETCH", 1000)
    parts = list(attention.stretches(long))
    assert b"".join(parts).rstrip() == long.rstrip() and len(parts) > 20 and max(map(len, parts)) < 1100
    assert list(attention.stretches(b"x" * 5000)) == [b"x" * 5000]
