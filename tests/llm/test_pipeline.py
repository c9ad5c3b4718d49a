"""All stages one after another, on invented documents and on empty tables."""
import corpus_pipeline

from .conftest import invented

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder(spark, path, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, tmp_path):
    good = [(k, invented(k, 80)) for k in range(60)]
    bad = [(100 + k, " ".join(f"{w}$$$" for w in invented(100 + k, 80).split())) for k in range(30)]
    copies = [(200 + k, f"{text} more") for k, text in good[:10]]
    item = invented(900, 40)
    leaks = [(300, f"{invented(901, 60)} {item} {invented(902, 60)}")]
    docs = [(k, text, "en", f"s{k % 2}", len(text or "")) for k, text in [*good, *bad, *copies, *leaks, (400, None), (401, "")]]
    labels = [(k, 1, 0) for k, _ in good[:40]] + [(k, 0, 0) for k, _ in bad[:20]]
    found = corpus_pipeline.run(spark, folder(spark, tmp_path, docs, labels, [(1, item), (2, None)])).collect()
    assert found and {r.doc_id for r in found} <= {k for k, _ in good} and all(r.n_tokens > 80 for r in found)
    starts = sorted((r.start, r.n_tokens) for r in found)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [], [], [])).count() == 0
