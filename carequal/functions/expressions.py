"""Column expressions shared by the measures.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_US_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: Column | str) -> Column:
    """Key used to compare codes, account numbers and clinic names: upper case, no trailing spaces."""
    return F.upper(F.rtrim(col(c)))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty once trailing spaces are removed."""
    c = col(c)
    return c.isNull() | (F.rtrim(c) == "")


def parse_int(c: Column | str) -> Column:
    """Text read as a base-10 integer after trimming surrounding spaces, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def score_prefix(value: Column | str) -> Column:
    """First two characters of a score answer, as the measures read it."""
    return F.substring(col(value), 1, 2)


def parse_score(value: Column | str) -> Column:
    """Score answer as an integer: the two-character prefix parsed, else NULL.

    ``12/27`` reads as 12, ``120`` as 12, `` 12`` as 1; ``9.5`` and ``N/A`` give NULL.
    """
    return parse_int(score_prefix(value))


def is_remission(score_text: Column | str, below: int = 5) -> Column:
    """A non-empty score text that reads as an integer below ``below``; never NULL."""
    s = col(score_text)
    return F.coalesce((s != "") & (parse_int(s) < below), F.lit(False))


def _canonical(t: Column, pattern: str, y: int, m: int, d: int) -> Column:
    return F.concat_ws(
        "-",
        F.regexp_extract(t, pattern, y),
        F.lpad(F.regexp_extract(t, pattern, m), 2, "0"),
        F.lpad(F.regexp_extract(t, pattern, d), 2, "0"),
    )


def text_date_form(c: Column | str) -> Column:
    """Which accepted form a text date is written in: iso, us_slash, us_dash or NULL."""
    t = F.trim(col(c))
    return (
        F.when(t.rlike(_ISO), F.lit("iso"))
        .when(t.rlike(_US_SLASH), F.lit("us_slash"))
        .when(t.rlike(_US_DASH), F.lit("us_dash"))
    )


def parse_text_date(c: Column | str) -> Column:
    """Parse a text date written as yyyy-MM-dd, M/d/yyyy or M-d-yyyy, after trimming spaces.

    Only real calendar dates parse; blank, ``unknown`` or ``2019-02-30`` give NULL.
    """
    t = F.trim(col(c))
    canonical = (
        F.when(t.rlike(_ISO), t)
        .when(t.rlike(_US_SLASH), _canonical(t, _US_SLASH, 3, 1, 2))
        .when(t.rlike(_US_DASH), _canonical(t, _US_DASH, 3, 1, 2))
    )
    return F.try_to_date(canonical, "yyyy-MM-dd")


def us_date_text(d: Column | str) -> Column:
    """Date as MM/dd/yyyy text; NULL stays NULL."""
    return F.date_format(col(d), "MM/dd/yyyy")


def display_name(last: Column | str, first: Column | str) -> Column:
    """``last, first``; NULL when either part is NULL."""
    return F.concat(col(last), F.lit(", "), col(first))


def rounded_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded to two decimals with halves going up, as decimal(5,2).

    Computed in exact integer arithmetic: floor((200 n + d) / (2 d)) hundredths.
    NULL when the denominator is zero.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    a = n * 200 + d
    b = d * 2
    hundredths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, (hundredths.cast("decimal(9,2)") / 100).cast("decimal(5,2)"))


def rate_per_thousand(count: Column | str, population: Column | str) -> Column:
    """count per 1,000 of population, rounded to two decimals with halves going up, as decimal(9,2).

    Exact integer arithmetic, as in ``rounded_rate``; NULL when the population is zero.
    """
    n = col(count).cast("long")
    d = col(population).cast("long")
    a = n * 200000 + d
    b = d * 2
    hundredths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d > 0, (hundredths.cast("decimal(11,2)") / 100).cast("decimal(9,2)"))


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Whole years from ``born`` to ``on``: the age reached on that date."""
    b, o = col(born), col(on)
    before_birthday = (F.month(o) < F.month(b)) | (
        (F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b))
    )
    return (F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_reached(born: Column | str, on: Column | str) -> Column:
    """Whole years from ``born`` to ``on``; those born on 29 February turn older on 28 February in common years."""
    b, o = col(born), col(on)
    years = F.year(o) - F.year(b)
    return years - F.when(F.add_months(b, years * 12) > o, 1).otherwise(0)


def keyed_code(value: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of the value's text under ``secret``, as hex."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, col(value).cast("string").cast("binary")), 256))), 256)
