"""Benchmark overlap, toxicity, licences and page text on small made-up inputs."""

import re

import pytest

from ratiolab.llm import decontamination, license_scan, page_text, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_benchmark_overlap_is_exact(docs, rows, spark, block_bytes):
    items = [(i, " ".join((rows[i][1] or "").split()[2 : 2 + n])) for i, n in enumerate([40, 13, 12, 5, 2, 1, 30, 14])]
    items += [(90, None), (91, ""), (92, rows[64][1]), (92, items[0][1]), (None, items[1][1]), (93, "Two, WORDS!")]
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add("" if item is None else str(item))
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        expected.append((str(doc_id), len(words), len(hit), sorted(found)))
    found = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), into="n_hit", block_bytes=block_bytes)
    found = found.select("doc_id", "n_hit.*", decontamination.hit_words("n_hit").alias("hits")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.hits, r.item_ids) for r in found) == sorted(expected)


def test_no_benchmark_finds_nothing(docs, spark):
    found = decontamination.find_benchmark(docs, spark.createDataFrame([], "item_id long, text string"))
    assert found.where("size(found.spans) > 0").count() == 0


def test_toxicity_learns_that_two_terms_are_worse_together(spark):
    filler = [f"plain{i}" for i in range(40)]
    texts = []
    for i in range(1200):  # made-up labels: only both terms together are marked
        terms = [t for t, keep in (("slur", i % 2), ("group", i // 2 % 2)) if keep]
        texts.append((" ".join([filler[(i * 7 + k) % 40] for k in range(6)] + terms), int(len(terms) == 2)))
    machine = toxicity.train(spark.createDataFrame(texts, "text string, label int"))
    tests = spark.createDataFrame([("plain1 slur",), ("plain1 group",), ("plain1 slur group",), ("",), (None,)], "text string")
    alone, group, both, empty, null = (r[0] for r in tests.coalesce(1).select(toxicity.toxicity(machine, spark)).collect())
    assert both > 0.7 > 0.5 > max(alone, group, empty) and empty == null


def test_toxicity_without_labels(no_docs, docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    machine = toxicity.train_on_labels(docs, labels)
    assert docs.where(toxicity.toxicity(machine, spark).between(0, 1)).count() == docs.count()
    assert no_docs.select(toxicity.toxicity(machine, spark)).count() == 0


def test_license_notices(spark):
    mit = license_scan.NOTICES["MIT-permission"]
    texts = {
        1: f"word {mit.upper()} word",
        2: mit.replace("charge", "cost"),  # 5 of 21 shingles differ
        3: "Released under the MIT License. Some text. Released under the MIT license!",
        4: "Released under the BSD License. All rights were reserved.",
        5: None,
        6: "all rights",
    }
    found = license_scan.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    places = sorted((r.doc_id, r.license, r.first_word) for r in found)
    assert [p for p in places if p[0] != 2] == [(1, "MIT-permission", 1), (3, "MIT", 0), (3, "MIT", 7)]
    assert all(r.containment >= 0.8 for r in found)


def test_license_versions_and_full_texts(spark):
    texts = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LGPL-2.1": "See the GNU Lesser General Public License, version 2.1, for details.",
        "MIT": "Licensed under the MIT License",
        "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC0-1.0": "Marked as CC0 1.0 Universal",
        "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0.",
        "ISC": "SPDX-License-Identifier: ISC",
    }
    full = ["BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-2.0", "MIT", "ISC"]
    bodies = [next(t for t in license_scan.NOTICES[n][::-1]) for n in full]
    rows = [*enumerate([*texts.values(), *(f"Some words. {b} More words." for b in bodies), "GNU General Public License, version 7"])]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    longest = {r.doc_id: r.license for r in sorted(found, key=lambda r: r.n_words)}
    assert longest == dict(enumerate([*texts, *full]))


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>Title</title><script>var a = "<p>no</p>";</script></head><body class="home"><nav><a href="/">Menu</a></nav>
    <div class="ad top">Buy</div><article><h1>Head&amp;line</h1><p>One <b>bo</b>ld<br>line{0}<p>Two &lt;x&gt; 1 < 2</p><aside>Aside</aside>
    <div id="comments"><p>A reader</p></div></article><footer>&copy; us</footer></body></html>"""
    urls = ["https://a.example/1", "https://a.example/2", None, "https://b.example/"]
    rows = [(i, u, page.format(i)) for i, u in enumerate(urls)] + [(8, urls[0], None), (9, urls[0], ""), (10, urls[0], "just text &am"), (3, urls[3], page.format(3))]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == {i: f"Head&line One bold line{i} Two <x> 1 < 2" for i in range(4)} | {8: "", 9: "", 10: "just text &am"}


def test_names_never_hide_the_article():
    # Made-up pages whose outer elements have names that also stand for what surrounds an article.
    story, menu = "<h1>Head</h1><p>A long enough story</p>", '<div class="sidebar">Menu</div>'
    pages = [
        f'<body class="has-sidebar">{menu}<article>{story}</article></body>',
        f'<div class="content-sidebar-wrap">{menu}{story}</div>',
        f'<div class="sidebar widget"><article class="post category-social">{story}</article></div>',
        f'<body>{menu}<article class="social">{story}</article></body>',
        f"<form>{menu}{story}</form>",
        f'<form><main role="search">{story}</main></form>',
    ]
    assert [page_text.main_text(page) for page in pages] == ["Head A long enough story"] * len(pages)


def test_slots_that_a_host_repeats_are_left_out(spark):
    # Made-up pages without an article tag, whose notice and menu have names that say nothing.
    page = """<html><body class="page-{0}"><div class="x1"><p>We use your data</p></div><div class="x2"><a href="/{0}">See story {0}</a> <a href="/">more</a></div>
    <div class="x3"><h1><a href="/{0}">Head {0}</a></h1>{1}</div></body></html>"""
    rows = [(i, f"https://c.example/{i}", page.format(i, f"<p>Story {i} goes on</p>" * (i + 1))) for i in range(5)]
    rows += [(9, "https://d.example/", page.format(9, "<p>Alone</p>"))] * 4
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert [texts[i] for i in range(5)] == [" ".join([f"Head {i}"] + [f"Story {i} goes on"] * (i + 1)) for i in range(5)]
    assert len(found) == 9 and texts[9].endswith("Head 9 Alone")


ARTICLE = """<html><body><nav><a href="/">Menu</a></nav><article><h1>Dish {0}</h1><p>Story {0} of a dish</p><h2>Ingredients</h2><ul><li><a href="/salt">Salt</a></li>
<li><a href="/rice">Rice</a></li></ul><h2>Method</h2><p>Cook it {0} times</p><div class="comments"><p>Reader {0} liked it</p></div><div class="newsletter">Write to us</div>
</article><footer>Us</footer></body></html>"""
PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("template", [ARTICLE, ARTICLE.replace("article", "div")])
def test_articles_keep_what_they_share_and_lose_comments(spark, template):
    # Made-up recipes whose subheadings and ingredients are the same on all pages.
    texts = []
    for n in (1, 2, 4, 9):
        rows = [(i, f"https://e.example/{i}", template.format(i)) for i in range(n)]
        texts.append({r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows + rows[:1], PAGES)).collect()}[0])
    assert set(texts) == {"Dish 0 Story 0 of a dish Ingredients Salt Rice Method Cook it 0 times"}


def test_classes_are_those_of_equal_counts_in_one_order(spark):
    # Made-up pages: a and b always come in turn, c and d equally often but in any order, e alone.
    pages = ["<a><b></b></a>" * n + ("<c></c><d></d>" if n % 2 else "<d></d><c></c>") + "<e></e>" * (n % 3) for n in range(1, 6)]
    df = spark.createDataFrame([("h", i, p) for i, p in enumerate(pages)] + [("h", 0, pages[0])], "host string, page_key long, html string")
    assert sorted(sorted(r.tags) for r in page_text.element_classes(df).collect()) == [["a", "b"], ["c", "d"]]
    assert [sorted(r.tags) for r in page_text.host_tags(df).collect()] == [["a", "b"]]
