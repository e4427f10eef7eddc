"""Randomized checks of the cleaning rules against plain Python versions of
the same rules, on generated text with the characters that matter."""

import datetime
import re
import string

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfscope import functions as fx

TOKENS = ["Mix", "Mixed", "mixed", "user reviews", "user review", "Very Positive", "very positive",
          "Overwhelmingly Positive", "Mostly Positive", "Positive", "Negative", "19,99€", "1.234", ",", ".", "$", "₫", "Free", " ", "5", "12", "0", "Mar", "mar", "Feb",
          "March", ", ", "2020", "0000", "30", "31", "29", "(", ")", "or", "Core", "i7", "i9", "Ryzen 7",
          "ryzen 9", "GB", "MB", "RAM", "\t", "\n", "é", "™", "株", "https://", "HTTPS://", "Store.Example.com",
          "/app/1/", "?", "#", "&", "=", "a", "Z"]
PIECE = st.one_of(st.sampled_from(TOKENS), st.text(alphabet=string.ascii_letters + string.digits + " ,.-", max_size=4))
TEXT = st.one_of(st.none(), st.lists(PIECE, max_size=8).map("".join))
BATCH = st.lists(TEXT, min_size=1, max_size=60)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def py_parse_price(t):
    if t is None:
        return None
    kept = "".join(ch for ch in t if ch in "0123456789,").replace(".", "")
    if not kept or kept.count(",") > 1:
        return None
    try:
        return float(kept.replace(",", "."))
    except ValueError:
        return None


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_release(t):
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]+), ([0-9]{4})", t or "")
    if m and m.group(2).lower() in MONTHS:
        try:
            d = datetime.date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
            return d.strftime("%d/%m/") + f"{d.year:04d}"
        except ValueError:
            pass
    return "01/01/2025"


def py_cpu(t):
    s = re.sub(r"\(.*?\)|or.*|,", "", t or "").lower()
    if "i9" in s or "ryzen 9" in s:
        return "Intel Core i9"
    if "i7" in s or "ryzen 7" in s:
        return "Intel Core i7"
    return "Intel Core i5"


def py_quantity(t):
    if t is None:
        return None
    m = re.search(r"[0-9]+(?:\.[0-9]+)?", t.strip(" "))
    return float(m.group()) if m else None


def py_strip(t):
    if t is None:
        return None
    keep = string.ascii_letters + string.digits + " \t\n\x0b\x0c\r"
    return "".join(ch for ch in t if ch in keep)


def py_link_key(t):
    if t is None:
        return None
    base = re.match(r"[^?#]*", t).group()
    head = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", base)
    head = head.group() if head else ""
    return head.lower() + base[len(head):]


def py_canonical_link(t):
    if t is None:
        return None
    base = re.match(r"[^?#]*", t).group()
    head = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*", base)
    head = head.group() if head else ""
    q = re.match(r"[^?#]*\?([^#]*)", t)
    query = q.group(1) if q else ""
    tail = "?" + "&".join(sorted(query.split("&"), key=lambda x: x.encode())) if query else ""
    return head.lower() + base[len(head):] + tail


def py_review(t):
    if t is None or "user reviews" in t or "Mix" in t:
        return "Mixed"
    return t


def py_score(t):
    low = (t or "").lower()
    for text, score in (("overwhelmingly positive", 5), ("very positive", 4), ("mostly positive", 3),
                        ("mixed", 2)):
        if text in low:
            return score
    return 1


CASES = [
    (fx.normalize_review, py_review),
    (lambda c: fx.review_score(fx.normalize_review(c)), lambda t: py_score(py_review(t))),
    (fx.parse_price, py_parse_price),
    (fx.normalize_release_date, py_release),
    (fx.cpu_tier, py_cpu),
    (fx.extract_quantity, py_quantity),
    (fx.strip_symbols, py_strip),
    (fx.link_key, py_link_key),
    (fx.canonical_link, py_canonical_link),
]


@settings(max_examples=8, deadline=None)
@given(values=BATCH)
def test_rules_match_python(spark, values):
    for expr, ref in CASES:
        assert run(spark, values, expr) == [ref(v) for v in values], ref.__name__
