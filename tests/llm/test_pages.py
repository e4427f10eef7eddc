"""Main text of invented pages, and the fixity audit."""

import itertools
import random

from shelfscope.llm import fixity, page_text

TEMPLATE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav>
<div>Welcome to the site</div><div>%s</div><div class="ad">Buy</div><form>Name</form>
<script>var a = "<p>no</p>";</script><div>All rights reserved</div></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows],
                                 "page_id long, url string, html string, lines string")


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_template_lines_go_and_own_lines_stay(spark):
    rows = [(i, f"http://s{i % 3}.org/news/{i:03d}", TEMPLATE % f"<p>Story &amp;\n {i}</p><p>Its&nbsp;end {i}</p>")
            for i in range(31)]
    assert texts(page_text.extract_text(pages(spark, rows))) == {i: f"Story & {i}\nIts end {i}" for i in range(31)}


def test_a_declared_article_is_kept_whole(spark):
    body = "<article><h1>Same</h1><p>One<br>two<p>Three<div class='comments'>Me too</div></article><div>More</div>"
    rows = [(1, "http://a.org/1", TEMPLATE % body), (2, "http://a.org/2", TEMPLATE % body)]
    assert set(texts(page_text.extract_text(pages(spark, rows))).values()) == {"Same\nOne two\nThree"}


def test_teasers_and_comments_do_not_replace_the_text(spark):
    """Made-up pages whose text stands in a div, beside smaller articles."""
    body = ("<div><p>%s is what this long story tells its readers</p></div><article>See %s</article>"
            "<div class='comments'><article>Me too %s</article></div>"
            "<div class='related-posts'><article>More %s</article></div>")
    rows = [(i, f"http://a.org/{i}", TEMPLATE % body.replace("%s", str(i))) for i in range(4)]
    assert texts(page_text.extract_text(pages(spark, rows))) == {
        i: f"{i} is what this long story tells its readers\nSee {i}" for i in range(4)}


def test_a_notice_on_every_page_is_not_the_text(spark):
    """Made-up pages with a notice marked up as an article, longer than their text."""
    notice = "<article>Our shop is closed on all public holidays and the days between them</article>"
    rows = [(i, f"http://a.org/{i}", TEMPLATE % f"{notice}<div>Story {i} of a man who went to sea at dawn</div>") for i in range(5)]
    assert texts(page_text.extract_text(pages(spark, rows))) == {i: f"Story {i} of a man who went to sea at dawn" for i in range(5)}


def test_no_page_is_cut_off_from_its_neighbour(spark):
    """Hosts of two to four pages, on more pages than one part holds."""
    rows, k = [], 0
    for host in range(60):
        for page in range(2 + host % 3):
            rows.append((k, f"http://h{host:02d}.org/{page}", TEMPLATE % f"<p>Story {k}"))
            k += 1
    assert texts(page_text.extract_text(pages(spark, rows))) == {i: f"Story {i}" for i in range(k)}


def test_only_whole_names_set_text_apart():
    page = "<article><h2 id='social-history'>One</h2><section id='related-work'>Two</section><p class='x related'>No</p></article>"
    assert page_text.page_lines(page)[0] == ["One", "Two"]


def test_left_out_end_tags_lose_no_text():
    cases = {
        "<article><p class='ad'>Buy<p>Real text one<p>More</article>": ["Real text one", "More"],
        "<article><ul><li>a<li class='share'>Share<li>b<ul><li class=ad>x</ul>c</ul><p>d</article>": ["a", "b", "c", "d"],
        "<article><table><tr><td class=ad>x<td>a<tr><td>b<table><tr><td class=ad>x</table>c</table>d</article>": ["a", "b", "c", "d"],
        "<article><dl><dt class=ad>x<dd>a<dt>b</dl><div><span class='share'>x</div>c</article>": ["a", "b", "c"],
        "<article><div class='related'><p>x<div>x</div></b></div>a<b>b<i>c</b>d</article>": ["abcd"],
        "<nav><ul><li>x</nav><main>a<p>b</div>c</main>": ["a", "b", "c"],
    }
    for page, want in cases.items():
        assert page_text.page_lines(page)[0] == want, page


def test_odd_pages_have_defined_text(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "<p>alone"), (4, "http://c.org/", "a < b &am"),
            (5, "http://d.org/", "<div class=ad>x<article>in"), (5, "http://d.org/", "<div class=ad>x<article>in"),
            (None, "http://e.org/", "<!-- c --><p>" + "long " * 50_000)]
    got = page_text.extract_text(pages(spark, rows)).collect()
    assert len(got) == 7
    assert {r.page_id: r.text[:9] for r in got} == {1: "", 2: "", 3: "alone", 4: "a < b &am", 5: "in", None: "long long"}
    assert page_text.extract_text(pages(spark, [])).collect() == []


def test_shared_lines_are_a_longest_common_subsequence():
    rnd = random.Random(6)
    for _ in range(200):
        a, b = ([k for k, _ in itertools.groupby(rnd.choices("abcd", k=rnd.randint(0, 9)))] for _ in range(2))
        best = max(len(c) for n in range(len(a) + 1) for c in itertools.combinations(a, n)
                   if all(x in rest for rest in [iter(b)] for x in c))
        found = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == best and all(a[k] in rest for k in sorted(found))


def archive(spark, rows):
    return spark.createDataFrame(rows, "file string, offset long, record string")


def test_damage_is_located(spark):
    rows = [(f"f{k % 7}", k * 700_001, f"record {k}") for k in range(300)]
    other = [(f, o, r + "!" if o // 700_001 in (5, 205) else r) for f, o, r in rows if o != 700_001 * 9]
    found = fixity.audit_replicas(archive(spark, rows), archive(spark, other + [("new", 0, "x")])).collect()
    assert {tuple(r) for r in found} == {("f5", 5 * 700_001, "damaged"), ("f2", 205 * 700_001, "damaged"),
                                         ("f2", 9 * 700_001, "missing"), ("new", 0, "added")}


def test_equal_and_empty_replicas_have_no_damage(spark):
    rows = [("a", 0, None), ("a", 5, ""), ("a", 5, "x"), (None, 1, "lost"), ("b", None, "lost")]
    one, none = archive(spark, rows), archive(spark, [])
    assert fixity.audit_replicas(one, archive(spark, rows[::-1])).collect() == []
    assert fixity.audit_replicas(none, none).collect() == []
    assert {r.status for r in fixity.audit_replicas(one, none).collect()} == {"missing"}
