"""URL keys: store links recur with tracking queries, fragments and mixed-case
hosts, so links are compared through these normalized forms."""

from pyspark.sql import Column, functions as F

_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"


def _split_base(c: Column):
    base = F.regexp_extract(c, r"^[^?#]*", 0)
    head = F.regexp_extract(base, _SCHEME_AUTHORITY, 0)
    rest = F.substring(base, F.length(head) + 1, F.lit(1 << 30))
    return head, rest


def link_key(c: Column) -> Column:
    """The link without query and fragment, scheme and host lower-cased.

    Identifies one game page whatever tracking query or fragment the link
    carries. NULL stays NULL.
    """
    head, rest = _split_base(c)
    return F.when(c.isNotNull(), F.concat(F.lower(head), rest))


def canonical_link(c: Column) -> Column:
    """The link without fragment, with its query parameters sorted as text.

    An empty query is dropped and scheme and host are lower-cased. Links
    differing only by fragment or parameter order share a canonical form.
    """
    head, rest = _split_base(c)
    query = F.regexp_extract(c, r"^[^?#]*\?([^#]*)", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.when(
        c.isNotNull(),
        F.concat(F.lower(head), rest,
                 F.when(F.length(query) > 0, F.concat(F.lit("?"), sorted_query))
                 .otherwise(F.lit(""))))


def url_host(c: Column) -> Column:
    """Lower-cased host of an absolute URL, without user info or port;
    NULL when the text is not an absolute URL."""
    authority = F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_extract(authority, r"^(?:[^@]*@)?([^:]*)", 1)
    return F.when(F.length(authority) > 0, F.lower(host))


def url_path(c: Column) -> Column:
    """Path of an absolute URL (``""`` when it has none)."""
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def on_domain(c: Column, domain: str) -> Column:
    """The URL's host is ``domain`` or one of its subdomains (any case)."""
    host = url_host(c)
    d = domain.lower()
    return F.coalesce((host == d) | host.endswith("." + d), F.lit(False))
