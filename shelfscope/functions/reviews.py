"""Review rules."""

from pyspark.sql import Column, functions as F

# Review score scale: case-insensitive substrings, first hit wins; all else 1.
REVIEW_SCALE = [
    ("overwhelmingly positive", 5),
    ("very positive", 4),
    ("mostly positive", 3),
    ("mixed", 2),
]


def normalize_review(c: Column) -> Column:
    """NULL, or text containing ``user reviews`` or ``Mix`` (case-sensitive),
    becomes ``Mixed``; other text is unchanged, white space included."""
    return F.when(c.isNull() | c.contains("user reviews") | c.contains("Mix"),
                  F.lit("Mixed")).otherwise(c)


def review_score(c: Column, scale=None) -> Column:
    """Score a review text 1..5 by case-insensitive substring, first hit wins.

    Plain ``Positive`` and all negative texts score 1, as does NULL.
    """
    low = F.lower(c)
    expr = None
    for text, score in (scale or REVIEW_SCALE):
        cond = F.coalesce(low.contains(text), F.lit(False))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1)).cast("int")
