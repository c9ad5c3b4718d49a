import numpy as np

from ledgerloom.llm import near_duplicates as nd

from .conftest import ODD, invented


def edited(text, *places):
    words = text.split(" ")
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def groups(rows):
    found = {}
    for row in rows:
        found.setdefault(row.group_id, set()).add(row.doc_id)
    return {frozenset(v) for v in found.values()}


def test_groups_equal_brute_force(spark, documents):
    base = [invented(k, 200) for k in range(12)]
    rows = [(k, text) for k, text in enumerate(base)]
    rows += [(100 + k, edited(text, 50)) for k, text in enumerate(base[:6])]
    rows += [(200 + k, edited(base[0], 3 * k)) for k in range(40)]  # one large group
    rows += [(300, base[1]), (301, base[1]), (400, " ".join(base[2].split(" ")[100:] + base[2].split(" ")[:100]))]
    runs = {i: nd.sequence(text.encode()) for i, text in rows}
    parent = {i: i for i in runs}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in runs:
        for b in runs:
            if a < b:
                shared = len(np.intersect1d(runs[a], runs[b]))
                if shared / (len(runs[a]) + len(runs[b]) - shared) >= 0.8 and nd.similarity(runs[a], runs[b]):
                    parent[root(b)] = root(a)
    expected = {}
    for i in runs:
        expected.setdefault(root(i), set()).add(i)
    assert groups(nd.near_duplicate_groups(documents(rows)).collect()) == {frozenset(v) for v in expected.values()}


def test_copies_linked_only_through_their_original(spark, documents):
    import random

    original = invented(7, 600)
    copies = [edited(original, *random.Random(k).sample(range(600), 12)) for k in range(60)]
    runs = [nd.sequence(text.encode()) for text in (original, *copies)]
    assert all(nd.similarity(runs[0], copy) for copy in runs[1:])
    assert not any(nd.similarity(a, b) for a in runs[1:] for b in runs[1:] if a is not b)
    found = nd.near_duplicate_groups(documents(list(enumerate([*copies, original])))).collect()
    assert groups(found) == {frozenset(range(61))}


def test_edited_copies_without_their_original(spark, documents, monkeypatch):
    import random

    original, draw = invented(8, 200), random.Random(3)
    rows = [(k, edited(original, *draw.sample(range(200), draw.randint(2, 10)))) for k in range(150)]
    runs = [nd.sequence(text.encode()) for _, text in rows]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if group[a] != group[b] and nd.similarity(runs[a], runs[b]):
                group = [group[b] if g == group[a] else g for g in group]
    expected = {frozenset(k for k in range(150) if group[k] == g) for g in group}
    assert len(expected) > 20
    for block in (nd.BLOCK, 20):
        monkeypatch.setattr(nd, "BLOCK", block)
        assert groups(nd.near_duplicate_groups(documents(rows)).collect()) == expected


def test_short_texts(spark, documents):
    rows = []
    for k in range(40):
        text = invented(500 + k, 8 + k % 8)
        rows += [(2 * k, text), (2 * k + 1, f"{text} more")]
    found = nd.near_duplicate_groups(documents(rows)).collect()
    assert groups(found) == {frozenset([2 * k, 2 * k + 1]) for k in range(40)}


def test_similarity_depends_on_order():
    runs = np.arange(1, 101, dtype=np.uint64)
    assert nd.similarity(runs, runs) == 1
    assert nd.similarity(runs, np.roll(runs, 50)) == 0
    assert nd.similarity(runs, np.delete(runs, [10, 50, 51])) == 0.97


def test_one_document_of_each_group_stays(spark, documents):
    text = invented(5, 80)
    docs = documents([(3, text), (1, text), (1, text), (2, edited(text, 79)), (9, invented(6, 80)), (None, text), *((20 + k, t) for k, t in enumerate(ODD))])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id if row.doc_id is not None else -1 for row in kept.collect()) in ([-1, 9, *range(20, 28)], [1, 9, *range(20, 28)])
    assert nd.near_duplicate_groups(docs).count() == docs.count()


def test_different_texts_with_one_id_or_none_stay(documents):
    texts = [invented(k, 80) for k in range(20, 26)]
    docs = documents([(None, texts[0]), (None, texts[1]), (None, edited(texts[1], 79)), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])])
    kept = [row.text for row in nd.drop_near_duplicates(docs).collect()]
    assert len(kept) == 6 and {*texts} - {*kept} <= {texts[1]}


def test_empty_table(documents):
    assert nd.near_duplicate_groups(documents([])).count() == 0
    assert nd.drop_near_duplicates(documents([])).count() == 0
