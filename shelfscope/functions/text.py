"""Text cleaning rules."""

from pyspark.sql import Column, functions as F

# Characters kept by the symbol strip: ASCII letters, digits and the six
# ASCII white-space characters (space, tab, LF, VT, FF, CR).
ASCII_KEEP = r"[^A-Za-z0-9 \t\n\x0B\f\r]"
UNICODE_KEEP = r"(?U)[^\p{L}\p{N}\s]"


def strip_symbols(c: Column, unicode: bool = False) -> Column:
    """Delete every character that is not a letter, digit or white space.

    By default only ASCII letters survive, so accented and non-Latin letters
    are deleted (``Café`` becomes ``Caf``). ``unicode=True`` keeps letters and
    digits of every script. Nothing is trimmed and NULL stays NULL.
    """
    return F.regexp_replace(c, UNICODE_KEEP if unicode else ASCII_KEEP, "")


def is_blank(c: Column) -> Column:
    """NULL, empty or made only of spaces (tabs are not blank)."""
    return c.isNull() | (F.length(F.trim(c)) == 0)


def is_unicode_blank(c: Column) -> Column:
    """Empty or only Unicode white space; NULL for NULL input."""
    return c.rlike(r"^(?U)\s*$")
