"""Release-date rules."""

from pyspark.sql import Column, functions as F

# English three-letter month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

_STORE_DATE = r"^([0-9]{1,2}) ([A-Za-z]+), ([0-9]{4})\z"


def store_date(c: Column) -> Column:
    """Parse ``d Mon, yyyy`` (month abbreviation in any case) as a date.

    NULL for every other shape (``Aug 21, 2012``, full month names, outer
    spaces) and for days that do not exist (``30 Feb, 2019``).
    """
    day = F.regexp_extract(c, _STORE_DATE, 1)
    month_text = F.lower(F.regexp_extract(c, _STORE_DATE, 2))
    year = F.regexp_extract(c, _STORE_DATE, 3)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_text)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(_STORE_DATE) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def normalize_release_date(c: Column, default: str | None = "01/01/2025",
                           formats=()) -> Column:
    """Rewrite a store release text as ``dd/MM/yyyy``.

    ``5 Mar, 2020`` becomes ``05/03/2020``; anything unknown, including
    NULL, ``Coming soon`` and impossible days, becomes ``default``.
    ``formats`` adds Spark datetime patterns tried in order on texts the
    store shape does not match, e.g. ``["MMM d, yyyy", "d MMMM, yyyy"]`` to
    read ``Aug 21, 2012`` and full month names instead of defaulting them.
    """
    parsed = store_date(c)
    for fmt in formats:
        parsed = F.coalesce(parsed, F.try_to_date(c, fmt))
    formatted = F.date_format(parsed, "dd/MM/yyyy")
    return formatted if default is None else F.coalesce(formatted, F.lit(default))


def release_year(c: Column) -> Column:
    """Year of a ``dd/MM/yyyy`` text; NULL when it is not a valid date."""
    return F.year(F.try_to_date(c, "dd/MM/yyyy")).cast("int")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
