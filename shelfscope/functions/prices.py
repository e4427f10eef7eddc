"""Price rules."""

from pyspark.sql import Column, functions as F


def parse_price(c: Column, decimal_mark: str = ",", keep_free: bool = False) -> Column:
    """Read a listed price text as a number.

    Keeps only digits and the two marks. With the store's decimal comma every
    ``.`` is a thousands mark and a single remaining ``,`` is the decimal
    point: ``19,99€`` is 19.99, ``1.234,56€`` 1234.56, ``250.000₫`` 250000 and
    ``$19.99`` 1999. NULL when nothing is left or the decimal mark appears
    more than once. ``decimal_mark="."`` reads ``$19.99`` as 19.99 instead.
    ``keep_free=True`` reads ``Free`` as 0 before parsing.
    """
    mark = "," if decimal_mark == "," else "."
    kept = F.regexp_replace(c, r"[^0-9\Q" + mark + r"\E]", "")
    marks = F.length(kept) - F.length(F.regexp_replace(kept, r"\Q" + mark + r"\E", ""))
    number = F.when(
        (F.length(kept) > 0) & (marks <= 1),
        F.regexp_replace(kept, r"\Q" + mark + r"\E", ".").try_cast("double"))
    if keep_free:
        return F.when(F.trim(c) == "Free", F.lit(0.0)).otherwise(number)
    return number


def clean_number_text(c: Column) -> Column:
    """A price written as text: keep only digits and ``.``, then read it;
    NULL when that is not a number (``1.2.3``)."""
    return F.regexp_replace(c, r"[^0-9.]", "").try_cast("double")


def clean_number(c: Column) -> Column:
    """A numeric price as a non-negative double."""
    return F.abs(c.cast("double"))


def discount_ratio(original: Column, final: Column) -> Column:
    """(original - final) / original; 0 when the final price is NULL and NULL
    when the original is 0 or NULL. A fraction, not a percentage."""
    return F.when(final.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(original - final, original))


def clamp(c: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Limit to [low, high]; NULL stays NULL."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
