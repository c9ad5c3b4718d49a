"""Manifests against a plain version that builds whole trees."""
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import manifest

from .conftest import ODD, invented


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes, fanout):
    """Each level of a tree, from its leaves to its top."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][k : k + fanout])) for k in range(0, len(found[-1]), fanout)])
    return found


def way_up(found, place, fanout):
    """What stands before and after a node and the nodes above it."""
    steps = []
    for nodes in found[:-1]:
        first = place - place % fanout
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + fanout])))
        place //= fanout
    return steps


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_whole_trees(spark, fanout):
    langs = [None, "", "de", "en", "é", "日"]
    texts = [*ODD, *(invented(k, 5) for k in range(140))]
    rows = [(None if k % 50 == 0 else k // 2, None if k % 7 == 0 else f"s{k % 3}", langs[3 if k % 2 else k % 6], None if k % 5 == 0 else k, text) for k, text in enumerate(texts)]
    rows += [rows[9], (999, "s", "alone", 1, "x")]
    docs = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], "doc_id long, source string, lang string, n_chars int, text string, tree string, place int, size int")
    proved = manifest.prove(docs.repartition(5), keep=("size",), fanout=fanout)
    checked = proved.select("*", manifest.folded_root(F.col("leaf"), F.col("steps")), manifest.proof_digest(F.col("steps")))
    found = [(*r[:4], [tuple(s) for s in r[4]], *r[5:]) for r in checked.collect()]
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, sha("".join(map(written, row))), row[0]))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    below = {name: levels([leaf[2] for leaf in sorted(trees[name], key=lambda leaf: leaf[:3])], fanout) for name in names}
    top = levels([below[name][-1][0] for name in names], fanout)
    expected = []
    for k, name in enumerate(names):
        for place, (_, _, leaf, doc_id) in enumerate(sorted(trees[name], key=lambda leaf: leaf[:3])):
            steps = way_up(below[name], place, fanout) + way_up(top, k, fanout)
            expected.append((doc_id, leaf, below[name][-1][0], top[-1][0], steps, 2, top[-1][0], sha("".join(b + a for b, a in steps))))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_changed_document_does_not_lead_to_the_root(spark, documents):
    docs = documents([(k, f"text {k}") for k in range(20)]).select(F.col("doc_id"), "source", F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), "text")
    other = manifest.leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.lit(2), F.col("text")])
    proved = manifest.prove(docs.withColumn("other", other), keep=("other",))
    assert proved.where(manifest.folded_root(F.col("other"), F.col("steps")) == F.col("root")).count() == 0
    assert manifest.prove(docs.limit(0)).count() == 0
