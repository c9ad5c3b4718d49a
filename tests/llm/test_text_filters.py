"""Benchmark leaks, quality rules and page extraction."""
import random
import re
import tracemalloc
from collections import Counter

from ledgerloom.llm import decontamination, extraction, quality

from .conftest import ODD, invented


def test_leaks_are_found_and_fragments_are_not(spark, documents):
    item, other = invented(101, 40), invented(2, 30)
    words = item.split()
    edited = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(words))
    docs = documents([
        (1, f"{invented(3, 90)} {item} {invented(4, 90)}"), (2, f"{invented(5, 20)}. {edited.upper()}!"),
        (3, f"{invented(6, 50)} {' '.join(words[:8])} {invented(7, 50)}"), (4, " ".join(f"{w}***" for w in other.split())),
        (5, "two words"), *((10 + k, t) for k, t in enumerate(ODD))])
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (5, 5)}
    clean = decontamination.drop_leaking(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {3, *range(10, 10 + len(ODD))} and clean.columns == docs.columns
    assert decontamination.benchmark_leaks(documents([]), benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_an_edited_item_in_many_documents(spark, documents):
    words = invented(102, 40).split()
    edited = " ".join("new" if k in (4, 9, 14, 19, 24, 29) else w for k, w in enumerate(words))
    docs = documents([(k, f"{invented(600 + k, 50)} {edited} {invented(700 + k, 50)}") for k in range(30)] + [(30, " ".join(words))])
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == set(range(31))
    assert decontamination.drop_leaking(docs, benchmark).count() == 0


def plain_score(item, text):
    """Smith-Waterman over the whole text, cell by cell."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, above[k] + (4 if word == other else -1), above[k + 1] - 1, row[k] - 5))
        best, above = max(best, *row), row
    return best


def test_leaks_equal_brute_force(spark, documents):
    """Edits at random places, of exactly a fifth of the words and of up to twice as many."""
    draw = random.Random(8)
    items = [invented(800 + k, length).split() for k, length in enumerate([10, 10, 11, 14, 15, 16, 20, 24, 25, 40, 40, 60])]
    texts, fifths = [], set()
    for k, item in enumerate(items * 12):
        exact = k % 2 == 0
        edits = len(item) // 5 if exact else draw.randint(0, 2 * len(item) // 5)
        copy = list(item)
        for place in sorted(draw.sample(range(len(item)), edits), reverse=True):
            kind = "change" if exact else draw.choice(["change", "drop", "add"])
            copy[place : place + (kind != "add")] = [] if kind == "drop" else [f"new{draw.randint(0, 9)}"]
        if exact:
            fifths.add((k, k % len(items)))
        texts.append(invented(900 + k, 15).split() + copy + invented(1100 + k, 15).split())
    expected = {(k, n): score / len(item) for k, text in enumerate(texts) for n, item in enumerate(items)
                for score in [plain_score(item, text)] if score >= 3 * len(item)}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents([(k, " ".join(text)) for k, text in enumerate(texts)]), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(5 * r.similarity - 1, 6) for r in found} == {pair: round(score, 6) for pair, score in expected.items()}
    assert fifths <= set(expected) and len(expected) < len(texts)


def test_short_items_are_not_found_by_chance(spark, documents):
    seven = "which of these is not a planet"
    docs = documents([(1, "Yes, it is."), (2, "yes"), (3, f"I ask: {seven}?"), (4, "which of those is not a planet"), (5, "YES!"), (5, "YES!")])
    benchmark = spark.createDataFrame([(1, "Yes"), (2, seven)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()) == [(2, 1), (3, 2), (5, 1), (5, 1)]


def plain_counts(text):
    """The counts of a text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    copies = Counter(windows)
    repeated = {k + n for k, w in enumerate(windows) if copies[w] > 1 for n in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_held_out_labels(spark, documents):
    good = [(k, invented(k, 60)) for k in range(120)]
    bad = [(200 + k, " ".join(f"{w}$$$" for w in invented(200 + k, 60).split())) for k in range(60)]
    repeats = [(400, " ".join(invented(9, 10).split() * 5)), (401, "a line\nb\na line\n\n\na line \na line")]
    odd = [(500 + k, text) for k, text in enumerate(ODD)]
    docs = documents(good + bad + repeats + odd)
    labels = spark.createDataFrame([(k, int(k < 200)) for k, _ in good[:80] + bad[:40]] + [(None, 1), (7, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    for doc_id, text in good + bad + repeats + odd:
        r = rows[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), doc_id
    assert all(rows[k].kept for k, _ in good[80:]) and not any(rows[k].kept for k, _ in bad[40:])
    assert rows[400].base_failed and rows[500].base_failed
    kept = quality.keep_good(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {k for k, r in rows.items() if r.kept} and kept.columns == docs.columns
    assert quality.keep_good(documents([]), labels.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href="/">menu</a>
    <div class="cookie-notice">We use cookies</div><div id="content"><h2>A  title</h2><p>The first paragraph of the article is long
    enough&nbsp;&amp; has <b>bold<br>words.<p>Ok.</p><script>if (a < b) "</p>"</script><ul><li>x<li>y</ul></div>
    <section class="comments"><p>A reader wrote this rather long comment below the article, and more.</p></section>
    <form>name</form><aside>side</aside><footer>foot</footer>"""
    assert extraction.main_text(page.replace('menu</a>', 'menu</a></nav>')) == (
        "A title The first paragraph of the article is long enough & has bold words. Ok. x y")
    assert extraction.main_text("<nav>menu<article><h1>Title</h1><p>Short.") == "Title Short."
    assert extraction.main_text("plain text") == "plain text"


def test_text_beside_the_longest_region_stays():
    body = invented(31, 300)
    assert extraction.main_text(f"<div><h1>Title</h1><p>Intro</p><div>{body}</div></div>") == f"Title Intro {body}"
    assert extraction.main_text(f"<div><div><a>Home</a> | <a>News</a></div><div><h1><a>Title</a></h1><p>{body}</p></div></div>") == f"Title {body}"
    page = f"""<article><p>{body}</p><h2 id="related-work">Related work</h2><p>Others.</p><section id="search-algorithms">Trees.</section>
    <section id="comments">A reader wrote this.</section></article>"""
    assert extraction.main_text(page) == f"{body} Related work Others. Trees."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(k, None, text, "x") for k, text in enumerate([*ODD, "<", "<p", "</p></div>", "<nav>only a menu</nav>"])],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extraction.extract_text(pages).collect()}
    assert [found[k].text for k in (0, 1, 2, 3, len(ODD) + 3)] == ["", "", "", "word", ""]
    assert found[5].text == ODD[5] and found[5].n_chars == len(ODD[5])
    assert extraction.extract_text(pages.limit(0)).count() == 0


def test_unclosed_tags_take_memory_once():
    tracemalloc.start()
    text = extraction.main_text("<div>word " * 50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text == " ".join(["word"] * 50_000) and peak < 50_000_000
