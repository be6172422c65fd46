"""Parsing of the text measures and dates that the report forms write.

All parsing is done with built-in expressions (regular-expression guards and
``try_*`` casts) so it stays inside whole-stage code generation and never
raises under ANSI mode: text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, at most one decimal
# point with a digit on at least one side.  Exponents, thousands separators,
# NaN, infinity and non-ASCII digits are rejected on purpose: Spark's own cast
# would accept "3d", "1e2", "NaN" and "inf".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# yyyy-MM-dd at the start of the text, ending the text or followed by a space
# or "T" (a time part).  \z anchors at the true end of the text.
ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(" \t"))


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain decimal number (``DECIMAL_PATTERN``)
    once ASCII spaces and tabs around it are ignored; NULL text is False.

    The shape is checked without a regular expression, which measured about
    a third faster: deleting the ASCII digits must leave nothing but an
    optional leading sign and at most one decimal point, and at least one
    digit must have been deleted.
    """
    t = _trimmed(c)
    rest = F.translate(t, "0123456789", "")
    signed = rest.isin("+", "-", "+.", "-.") & (F.substring(t, 1, 1) == F.substring(rest, 1, 1))
    shaped = (F.length(t) > F.length(rest)) & (rest.isin("", ".") | signed)
    return F.coalesce(shaped, F.lit(False))


def plain_number_value(c: Column | str) -> Column:
    """The DOUBLE value of text already known to pass ``is_plain_number``.

    Used after a filter on ``is_plain_number`` so the shape is checked once
    per row: the optimizer copies a filter's condition below a projection,
    so a guarded parse in both places would check every row twice.
    """
    return _trimmed(c).try_cast("double")


def parse_measure(c: Column | str) -> Column:
    """Text measure -> DOUBLE, NULL unless it is a plain decimal number
    (``DECIMAL_PATTERN``); ASCII spaces and tabs around it are ignored."""
    return F.when(is_plain_number(c), plain_number_value(c))


def parse_iso_date(c: Column | str) -> Column:
    """Date text -> DATE when it starts with a valid calendar yyyy-MM-dd.

    The pattern guard fixes the shape, so the first ten characters are
    exactly ``yyyy-MM-dd`` and a plain cast (which rejects impossible dates
    such as 2025-02-31) reads them; this is about twice as fast as parsing
    with a format string.
    """
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(ISO_DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def parse_dmy_date(c: Column | str) -> Column:
    """Date text -> DATE when the whole text is a valid dd/MM/yyyy."""
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(DMY_DATE), F.try_to_date(t, "dd/MM/yyyy"))


def parse_report_date(c: Column | str, formats: tuple[str, ...] = ("iso",)) -> Column:
    """Parse a report date with the listed formats, first match wins.

    The clean logs use ISO only; ``("iso", "dmy")`` also reads day-first
    dates as typed on some phones.  Junk and impossible dates give NULL.
    """
    parsers = {"iso": parse_iso_date, "dmy": parse_dmy_date}
    return F.coalesce(*[parsers[f](c) for f in formats]) if len(formats) > 1 else parsers[formats[0]](c)


def report_date_format(c: Column | str) -> Column:
    """Name of the first format that reads the date text: iso, dmy or none."""
    return (F.when(parse_iso_date(c).isNotNull(), F.lit("iso"))
            .when(parse_dmy_date(c).isNotNull(), F.lit("dmy"))
            .otherwise(F.lit("none")))
