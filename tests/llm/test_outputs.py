"""Token files, URL rules, mixing, main text and shards on small made-up rows."""

import os
import random
import tempfile
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import main_text, mixing, sharding, token_files, url_filter


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_token_files_round_trip(spark, definition, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    rng = random.Random(5)
    odd = [None, "", " ", "  a  b ", "\n a", "a \u00a0 b\u2003c", "it's <|endoftext|> 12 34", "a<|endoftext|>b <|endoftext|>",  "日本語 \x1c x", "a" * 5000, "tab\tend "]
    rows = [(i, t, 1) for i, t in enumerate(odd)] + [(None, "no id", 1), (3, "twice", 1)]
    rows += [(i, " ".join(rng.choices(["word", "other", "thing,", "end.\nNew"], k=200)), 1) for i in range(20, 60)]
    path = tempfile.mkdtemp() + "/files"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3), path, definition, 2)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_str(definition)
    expected = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2])
                for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    line = [i for _, ids in expected for i in ids]
    assert [r.start for r in found] == np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1].tolist()
    for start, stop in ((0, 5), (700, 2300), (len(line) - 3, len(line)), (4, 4)):
        assert token_files.read_range(spark, path, start, stop) == line[start:stop]


def test_grammar_shortens_and_restores():
    ids = np.array([1, 2, 3, 1, 2, 3, 3, 3] * 300 + [7], dtype=np.uint32)
    rules, spans, body = token_files.compress(ids, 10)
    row = {"first_rule": 10, "rules": rules.tobytes(), "spans": spans.tobytes(), "body": body.tobytes()}
    assert len(body) < len(ids) / 4
    assert all((token_files.Shard(row).ids(a, b) == ids[a:b]).all() for a, b in ((0, len(ids)), (5, 6), (100, 1999)))


def test_no_documents_in_token_files(spark, definition):
    path = tempfile.mkdtemp() + "/files"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, definition, 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("A.org", "/x", "block"), ("b.org", "/x/y", "allow"), ("com", "", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://q.org/x": ("q.org", "/x", "org/", "allow"), "HTTP://U.a.ORG/xx?c": ("u.a.org", "/xx", "a.org/x", "block"),
             "s://a.org/X": ("a.org", "/X", "org/", "allow"), "s://ba.org/x": ("ba.org", "/x", "org/", "allow"),
             "s://b.org/x/y#z": ("b.org", "/x/y", "b.org/x/y", "allow"), "s://com": ("com", "", "com", "block"),
             "s://xcom/": ("xcom", "/", None, "allow"), "s://org?u=v://a.org/x": ("org", "", None, "allow"),
             "a.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "h", "p") for u in cases for _ in range(2)], "url string, host string, judged string")
    found = url_filter.apply_url_rules(pages, rules).select("url", "judged.*").collect()
    assert len(found) == 2 * len(cases)
    assert {r.url: tuple(r)[1:] for r in found} == cases
    assert {r.judged.verdict for r in url_filter.apply_url_rules(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_targets_share_what_is_above_the_limit():
    assert mixing.targets([10, 10, 100], [5, 2, 1], 120) == [30, 30, 60]
    assert mixing.targets([100, 100], [3, 1], 200) == [150, 50]
    assert mixing.targets([0, 5], [5, 1], 5) == [0, 5]


def test_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice("aaaaaabbc"), 1) for i in range(3000)] + [(9000, None, None, 1), (None, "a b", None, 1), (None, "a b", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs)
    found = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(found) == len(rows) and mixed.columns == [*docs.columns, "mix"]
    total = sum(r.size for r in found)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
        assert sum(0 < r.taken % r.size for r in own if r.size) <= 2
    assert all(r.taken <= 3 * r.size and abs(r.taken - r.copies * r.size) <= r.size / 2 for r in found)
    assert total - 8 <= sum(r.taken for r in found) <= total
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Head</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/a">Many</a><li><a href="/b">menu words here</a></ul></nav><div class="ad">Buy this now and save money today</div>
<article><h1>Title</h1><p><b>First  line<br>goes
on &amp; on<p>A</p><script>var t="</p>";</script><form>Name <input></form><div class="comments"><p>Great post!</p></div>
<p>Last &lt;word&gt;</article><footer>&copy; us</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "just text", "x"), (5, "<nav>menu</nav>", "x"),
                                   (6, "<body><div>a</div><div id=c><p>one two three four<p>five six seven eight</div><a>b</a>", "x"),
                                   *((i, f"<div>x {i}</div><article><p>in {i}</article><a>y</a>", "x") for i in range(7, 30))],
                                  "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == pages.columns
    assert {r.page_id: r.text for r in found.collect()} == {
        1: "Title\nFirst line goes on & on\nA\nLast <word>", 2: "", 3: "", 4: "just text", 5: "", 6: "one two three four\nfive six seven eight"} | {
            i: f"in {i}" for i in range(7, 30)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_main_text_beside_marked_teasers(spark):
    """Made-up pages: most mark their main text, one marks only its teasers."""
    teaser = "<article><h3>More</h3><p>see this too</p></article>"
    body = "<p>one two three four five six</p><p>seven eight nine ten eleven twelve</p>"
    rows = [(0, f"<body>{teaser}<div>{body}</div>{teaser}{teaser}</body>")]
    rows += [(i, f"<body><div>menu {i}</div><article><h1>Title</h1><p>text of page {i}</p></article></body>") for i in range(1, 40)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "one two three four five six\nseven eight nine ten eleven twelve"} | {
        i: f"Title\ntext of page {i}" for i in range(1, 40)}


@pytest.mark.parametrize("page, text", [
    ('<div class="layout no-sidebar"><article><p>one two</article></div>', "one two"),
    ('<div class="site menu"><ul class="nav"><li>Home</ul><article><p>one two</article></div>', "one two"),
    ('<form id="page"><div class="sidebar"><main><p>one two</main></div></form>', "one two"),
    ('<article><p class="notice">Closed today<p>one two<p>three</article>', "one two\nthree"),
    ('<article><p class="notice"><b>Closed today<h2>one two</h2>three</article>', "one two\nthree"),
    ('<article><ul><li class="ad">Buy<li>one two</ul></article>', "one two"),
    ('<article><p>one two</p><div class="comments"><article>Great post!</article></div></article>', "one two"),
    ('<head><title>Head</title><body><p>one two', "one two"),
    ('<div class="menu"><div>Home</div></div><p>one two</p><aside>More', "one two")])
def test_what_is_aside(page, text):
    """Made-up pages; all tags cost next to nothing, so only what is aside is missing."""
    kinds = {main_text.kind(x) for x in main_text.parse(page)}
    assert main_text.main_text(page, {k: -0.01 for k in kinds if not k.endswith(" words")}) == text


# Made-up articles with elements that no other page has, and with asides under names of their own.
@pytest.mark.parametrize("middle, text", [
    ("<ul><li>one<li>two</ul>", "one\ntwo"), ("<table>" + "<tr><td>a<td>b" * 20 + "</table>", "\n".join("ab" * 20)),
    ("<blockquote><div><p>said so</p></div></blockquote>", "said so"), ("<div><div><div>deep</div></div></div>", "deep"),
    ("<div class='comment-list'><p>Great post, thank you all so much!</div>", None), ("<div id=cookie_banner>We use cookies here</div>", None),
    ("<div class='category-social no-sidebar'>kept</div>", "kept")])
def test_articles_stay_whole(spark, middle, text):
    words = " ".join(f"w{i}" for i in range(25))
    rows = [(i, f"<body><div>menu {i}</div><article><h1>Title</h1><p>{words}</p></article><div>end</div></body>") for i in range(30)]
    rows += [(99, f"<body><div>menu</div><article><p>{words}</p>{middle}<p>{words}</p></article><div>end</div></body>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert found.filter("page_id = 99").first().text.split("\n") == [words, *(text.split("\n") if text else []), words]
    assert found.filter("page_id < 99").select("text").distinct().collect() == [(f"Title\n{words}",)]


def test_rare_tags_share_a_weight(spark, monkeypatch):
    """Made-up pages with elements of their own within the article, more than get a weight of their own."""
    monkeypatch.setattr(main_text, "MOST_KINDS", 8)
    rows = [(i, f"<body><div>x</div><article><p>one</p><p>two</p><x-{i}>three</x-{i}></article></body>") for i in range(40)]
    rows += [(99, "<body><div>x</div><x-1>one two</x-1><x-2>three four</x-2><x-new>five six</x-new></body>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert found.filter("page_id = 99").first().text == "one two\nthree four\nfive six"


def test_best_stretch_against_all_stretches():
    rng = random.Random(7)
    for _ in range(200):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        start, end = main_text.best_stretch(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1))])


def test_shards_are_even_and_stay_when_one_leaves(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert np.ptp(np.bincount(table)) <= 1
    assert (table == fewer).mean() > 0.75
    docs = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (None, "a", "old"), (None, None, "old"), (2, "", "old")],
                                 "doc_id long, text string, shard string")
    found = sharding.assign_shards(docs, names, slots=1009).collect()
    assert len(found) == 5 and {r.shard for r in found} <= set(names)
    assert len({r.shard for r in found if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)
    path = tempfile.mkdtemp() + "/shards"
    sharding.write_shards(docs, path, names)
    assert spark.read.parquet(path).count() == 5
