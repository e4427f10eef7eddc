"""Hardware requirement rules."""

from pyspark.sql import Column, functions as F

# What the processor scrub deletes: parenthesized spans up to the nearest
# closing parenthesis, everything from a lower-case "or" to the line end
# (even inside a word such as "Core"), and commas.
CPU_SCRUB = r"\(.*?\)|or.*|,"
CPU_SCRUB_WHOLE_WORD = r"\(.*?\)|\bor\b.*|,"

# Processor tiers: substrings of the scrubbed, lower-cased line; first hit
# wins and anything else is the lowest tier.
CPU_TIERS = [
    (("i9", "ryzen 9"), "Intel Core i9"),
    (("i7", "ryzen 7"), "Intel Core i7"),
]
CPU_DEFAULT_TIER = "Intel Core i5"


def scrub_cpu(c: Column, whole_word: bool = False) -> Column:
    return F.regexp_replace(c, CPU_SCRUB_WHOLE_WORD if whole_word else CPU_SCRUB, "")


def cpu_tier(c: Column, whole_word: bool = False) -> Column:
    """One of three processor tiers for a requirement line.

    Keeps the store's rule, quirks included: because ``or`` is cut inside
    ``Core``, ``Intel Core i7-8700K`` rates as i5, while
    ``AMD Ryzen 7 2700 or Intel Core i5`` rates as i7. NULL and blank rate i5.
    """
    low = F.lower(scrub_cpu(c, whole_word))
    expr = None
    for needles, tier in CPU_TIERS:
        cond = F.lit(False)
        for n in needles:
            cond = cond | F.coalesce(low.contains(n), F.lit(False))
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(CPU_DEFAULT_TIER))


_UNIT_FACTORS = {"MB": 1.0 / 1024, "GB": 1.0, "TB": 1024.0}


def extract_quantity(c: Column, units: bool = False) -> Column:
    """First number in a requirement line, as a double.

    The unit is ignored by default, so ``512 MB RAM`` reads as 512 and
    ``1,5 GB`` as 1; ``units=True`` converts MB and TB to GB. NULL when the
    text is NULL or has no digit.
    """
    text = F.trim(c)
    number = F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")
    if not units:
        return number
    unit = F.upper(F.regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?\s*([A-Za-z]{2})", 1))
    factor = F.when(unit == "MB", F.lit(_UNIT_FACTORS["MB"])).when(
        unit == "TB", F.lit(_UNIT_FACTORS["TB"])).otherwise(F.lit(1.0))
    return number * factor
