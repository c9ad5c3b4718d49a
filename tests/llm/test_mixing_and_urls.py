from ledgerloom.llm import mixing, url_filter

from .conftest import ODD, invented


def plain_targets(sizes):
    """Hands out the mix round by round, as long as a source is over its cap."""
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        over = {s for s in open_sources if share[s] >= 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    return target


def test_mix_equals_rounds_of_sharing(spark):
    rows = [(k, f"s{k % 7 if k % 2 else 0}" if k % 11 else None, invented(k, 5 + k % 40)) for k in range(2000)]
    rows += [(9000 + k, "odd", text) for k, text in enumerate(ODD[:4])] + [(9100, "empty", None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, size int, place int")
    plan = mixing.mixing_plan(docs).collect()
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 2 * r.size
    expected = plain_targets(sizes)
    for r in plan:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 45 for s in sizes)
    assert sorted(plan, key=str) == sorted(mixing.mixing_plan(docs.repartition(5)).collect(), key=str)
    mixed = mixing.mix(docs)
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns and all(r.taken == r.size * copies.get(r.doc_id, 0) for r in plan)
    assert mixing.mixing_plan(docs.limit(0)).count() == 0 and mixing.mix(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None if k % 2 else 7, "a", invented(k, 10)) for k in range(300)] + [(k, "b", invented(400 + k, 10)) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.mixing_plan(docs).where("source = 'a'").collect()
    assert len(plan) == 300
    assert abs(sum(r.taken for r in plan) - plan[0].target) <= 10
    docs = docs.where("source = 'a'")
    plan = mixing.mixing_plan(docs).collect()
    assert abs(sum(r.taken for r in plan) - 1.5 * 3000) <= 10


def test_small_sections_and_deep_paths_have_templates_of_their_own(spark):
    rows = [(f"http://wide.org/s{k % 150}/{k}", int(k % 150 != 7)) for k in range(150 * 20)]
    rows += [(f"http://deep.org/a/b/c/d/e/f/g/{'bad' if k % 4 == 0 else 'good'}/{k}", int(k % 4 != 0)) for k in range(160)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, good int")
    found = url_filter.judge_urls(pages, ()).collect()
    assert {r.template for r in found if r.verdict == "block"} == {"/s7/*", "/a/b/c/d/e/f/g/bad/*"}
    assert all((r.verdict == "allow") == rows[r.page_id][1] for r in found)


def test_rules_and_templates(spark):
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x=/de/", "http://example.com", "http://a.b.net/es/", "x://net/fr/q#t", "http://notexample.com/en/"]
    rows = [(k, url, None) for k, url in enumerate(odd)]
    rows += [(100 + k, f"http://h.org/spam/{k}/view", 0) for k in range(40)] + [(200 + k, f"http://h.org/news/{k}/view", 1) for k in range(80)]
    rows += [(300 + k, f"http://deep.org/{'/'.join(str(k + n) for n in range(30))}", None) for k in range(5)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, good int, template string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in range(len(odd))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "", None, "allow"),
        ("a.b.net", "/es/", "net/es/", "block"), ("net", "/fr/q", "net/fr/", "block"), ("notexample.com", "/en/", "com/", "allow")]
    assert {found[k].verdict for k in range(100, 140)} == {"block"} and {found[k].verdict for k in range(200, 280)} == {"allow"}
    assert found[100].template == "/spam/*/view" and len(found) == len(rows)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
