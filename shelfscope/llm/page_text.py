"""The main text of web pages, by comparing each page with its neighbour.

Pages of one site whose URLs are close together are made from one template.
Lines that such a page shares with its neighbour, in the same order, belong to
the template; what is left is the page's own text.

Markup that declares its purpose helps where the comparison alone would err.
Menus, footers, forms and the like never give lines, since their words may
change from page to page. An ``article`` or ``main`` element is taken as a
whole, since passages that two articles share are still part of both. But
teasers, comments and site notices are marked up as articles too, so it must
hold more text than the page has of its own elsewhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from shelfscope.operators.numbering import number_keys
from shelfscope.session import shuffle_partitions

#: Pages that one task compares at most, give or take one.
PART_PAGES = 5000

_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section "
                    "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_APART = frozenset("aside button canvas footer form head iframe menu nav noscript object script select style svg "
                   "template textarea title".split())
_MAIN = frozenset(("article", "main"))
_ADVERTS = r"ads?|advert\w*|banner|promo|sponsor\w*"
# Whole names only: "related-posts" is a list of links, "related-work" a chapter.
_NAME = (r"(?:^|\s)(?:(?:bottom|footer|header|left|main|page|post|right|site|top|cookie)[_-])?(?:%s)"
         r"(?:[_-](?:area|articles|banner|bar|block|box|buttons|container|content|form|inner|items?|left|links|list|menu|"
         r"notice|posts|right|section|signup|slot|stories|top|unit|wrap|wrapper|\d+))*(?=$|\s)")
_ADVERT_NAMES = re.compile(_NAME % _ADVERTS, re.I)
_APART_NAMES = re.compile(_NAME % (
    _ADVERTS + r"|breadcrumbs?|comments?|consent|cookies?|disqus|menu|nav|navbar|navigation|newsletter|notice|popup|"
    r"related|share|sidebar|social|subscribe|widget"), re.I)
_ROLES = frozenset(("banner", "complementary", "contentinfo", "dialog", "navigation", "search"))


#: Open elements that a start tag ends, since their end tags may be left out,
#: and the elements that shield those around them.
_CELL = frozenset(("table", "td", "th", "caption", "button", "object"))
_TABLE = frozenset(("table",))
_ENDS = {
    "li": (("li",), frozenset(("ul", "ol", "menu"))),
    "dt": (("dt", "dd"), frozenset(("dl",))), "dd": (("dt", "dd"), frozenset(("dl",))),
    "td": (("td", "th"), _TABLE), "th": (("td", "th"), _TABLE), "tr": (("tr",), _TABLE),
    "thead": (("thead", "tbody", "tfoot"), _TABLE), "tbody": (("thead", "tbody", "tfoot"), _TABLE),
    "tfoot": (("thead", "tbody", "tfoot"), _TABLE), "option": (("option",), frozenset(("select",))),
}
_PARAGRAPH = (("p",), _CELL)
_IN_PARAGRAPHS = frozenset("body html li dd dt td th tr tbody thead tfoot caption figcaption summary".split())


class _Lines(HTMLParser):
    """Collects (text, is it in an article) for every block of a page.

    ``open`` holds the open elements: tag, whether it stands apart from the
    text, whether it is an advert, whether it is an article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.words: list[str] = []
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.tags: Counter = Counter()
        self.apart = self.inside = 0

    def handle_starttag(self, tag, attrs):
        if tag in _ENDS:
            self.end_element(*_ENDS[tag])
        if tag in _BLOCKS and tag not in _IN_PARAGRAPHS:
            self.end_element(*_PARAGRAPH)
        if tag in _MAIN:
            # An unclosed advert ends where the article begins, any other part where the main text does.
            for at, (name, apart, advert, _) in enumerate(self.open):
                if apart and name not in _APART and (advert or tag == "main"):
                    self.close_from(at)
                    break
        if tag in _BLOCKS and not self.apart:
            self.end_line()
        if tag in _VOID:
            self.words.append(" " if tag == "br" and not self.apart else "")
            return
        names = dict(attrs)
        labels = f"{names.get('class') or ''} {names.get('id') or ''}"
        apart = bool(tag in _APART or (tag == "header" and not self.inside) or names.get("role") in _ROLES
                     or (tag not in _MAIN and tag not in ("html", "body") and _APART_NAMES.search(labels)))
        self.open.append((tag, apart, apart and bool(_ADVERT_NAMES.search(labels)), tag in _MAIN))
        self.tags[tag] += 1
        self.apart += apart
        self.inside += tag in _MAIN

    def handle_endtag(self, tag):
        if tag in _BLOCKS and not self.apart:
            self.end_line()
        # An inline element does not end the blocks in it, nor a block the table around it.
        shield = _BLOCKS if tag not in _BLOCKS else _ENDS[tag][1] if tag in _ENDS else frozenset() if tag == "table" else _CELL
        self.end_element((tag,), shield)

    def end_element(self, tags, shield):
        """End the innermost open element of ``tags`` and all within it."""
        if not any(self.tags[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                self.close_from(at)
                return
            if tag in shield:
                return

    def close_from(self, at):
        if not self.apart and any(tag in _BLOCKS for tag, *_ in self.open[at:]):
            self.end_line()
        for tag, apart, _, main in self.open[at:]:
            self.tags[tag] -= 1
            self.apart -= apart
            self.inside -= main
        del self.open[at:]

    def handle_data(self, data):
        if not self.apart:
            self.words.append(data)

    def end_line(self):
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            self.lines.append((text, self.inside > 0))


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """The text lines of a page, one per block, and which of them stand in a
    declared article. White space within a line is one space."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return [text for text, _ in parser.lines], [inside for _, inside in parser.lines]


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Positions in ``page`` of a longest common subsequence with ``other``.

    Neighbouring equal lines count as one line.
    """
    runs = [(text, [at for at, _ in group]) for text, group in groupby(enumerate(page), key=lambda x: x[1])]
    places: dict[str, list[int]] = {}
    for at, (text, _) in enumerate(groupby(other)):
        places.setdefault(text, []).append(at)
    # ends[k]: the earliest place in ``other`` where a common subsequence of
    # k + 1 lines can end; chains[k] leads back through its lines.
    ends: list[int] = []
    chains: list[tuple] = []
    for at, (text, _) in enumerate(runs):
        for place in reversed(places.get(text, ())):
            k = bisect_left(ends, place)
            link = (at, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(place)
                chains.append(link)
            else:
                ends[k], chains[k] = place, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.update(runs[link[0]][1])
        link = link[1]
    return found


def own_lines(lines: list[str], declared: list[bool], other: list[str]) -> list[str]:
    """The lines of a page that are its text and not the template's, given the
    lines of its neighbour.

    A page whose every line is on its neighbour too is a copy and keeps them.
    """
    shared = shared_lines(lines, other)
    own = [k not in shared for k in range(len(lines))]
    article = [line for line, inside in zip(lines, declared) if inside]
    elsewhere = sum(len(line) for line, new, inside in zip(lines, own, declared) if new and not inside)
    # An article that the neighbour holds word for word may be a notice of the site; it counts half.
    weight = 2 if any(new and inside for new, inside in zip(own, declared)) else 1
    if weight * sum(map(len, article)) > 2 * elsewhere:
        return article
    return [line for line, new in zip(lines, own) if new] or lines


def _host(place: str) -> str:
    return place.split("\n", 1)[0]


def _part_starts(places: DataFrame) -> list[str]:
    """The places where parts of about equal size start, in ascending order.

    No part cuts a single page off from the others of its host, so each has
    its neighbour at hand.
    """
    ranks = number_keys(places.distinct(), "place", "n")
    total = ranks.count()
    size = max(8, min(PART_PAGES, -(-total // shuffle_partitions(places.sparkSession))))
    near = {r.n: r.place for r in ranks.where((F.col("n") + 2) % size < 4).collect()}
    starts = []
    for n in range(size, total, size):
        hosts = [_host(near[k]) if k in near else None for k in range(n - 2, n + 2)]
        if hosts[1] == hosts[2]:
            n += -1 if hosts[0] != hosts[1] else 1 if hosts[3] != hosts[2] else 0
        if n in near:
            starts.append(near[n])
    return starts


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by line breaks in page order. A page without text, or
    with NULL html, has an empty text. Each page is compared with the one
    before it in the order of URLs, the first of a host with the second.
    Repeated rows stay repeated; other columns are ignored.
    """
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    rows = pages.select("page_id", "url", "html", F.concat_ws(
        "\n", F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
        F.hex(F.xxhash64("page_id", "url", "html"))).alias("place"))
    id_type = pages.schema["page_id"].dataType
    starts = _part_starts(rows.select("place"))
    shared = pages.sparkSession.sparkContext.broadcast(starts)

    @F.pandas_udf("int")
    def part(place: pd.Series) -> pd.Series:
        return place.map(lambda p: bisect_right(shared.value, p)).astype("int32")

    def read(batches):
        before = page = arrow_type = None

        def texts(found):
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in found], arrow_type), pa.array([row[1] for row in found], pa.string()),
                 pa.array([row[2] for row in found], pa.string())], names=["page_id", "url", "text"])

        def finished(after):
            other = next((p for p in (before, after) if p and p[2] == page[2]), None)
            return page[0], page[1], "\n".join(own_lines(page[3], page[4], other[3] if other else []))

        for batch in batches:
            arrow_type, found = batch.schema.field(0).type, []
            for page_id, url, html, place in zip(*(column.to_pylist() for column in batch.columns)):
                after = (page_id, url, _host(place), *page_lines(html))
                if page:
                    found.append(finished(after))
                before, page = page, after
            yield texts(found)
        if page:
            yield texts([finished(None)])

    schema = T.StructType([T.StructField("page_id", id_type), T.StructField("url", T.StringType()),
                           T.StructField("text", T.StringType())])
    return (rows.withColumn("part", part("place")).repartitionById(len(starts) + 1, F.col("part"))
            .sortWithinPartitions("place").select("page_id", "url", "html", "place").mapInArrow(read, schema))
