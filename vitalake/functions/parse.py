"""Parsers for text exported by spreadsheets and legacy systems.

Every parser maps a string column to a typed column. ``on_error='null'``
turns text that breaks the rule into null; ``on_error='raise'`` fails the
job when such a value is evaluated. Null input always stays null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^-?[0-9]+$"
DAYFIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finish(raw: Column, parsed: Column, on_error: str, what: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"not {what}: "), raw))).otherwise(
        parsed
    )


def sentinel_to_null(c: str | Column, sentinels: Sequence[str]) -> Column:
    """Replace each listed value by null."""
    c = _col(c)
    if not sentinels:
        return c
    return F.when(c.isin(list(sentinels)), F.lit(None)).otherwise(c)


def locale_number_text(c: str | Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Normalise a locale number to plain decimal text: trim, drop thousands marks, point decimals."""
    s = F.trim(_col(c).cast("string"))
    if thousands:
        s = F.replace(s, F.lit(thousands), F.lit(""))
    if decimal and decimal != ".":
        s = F.replace(s, F.lit(decimal), F.lit("."))
    return s


def parse_locale_number(
    c: str | Column,
    thousands: str = ".",
    decimal: str = ",",
    precision: int = 18,
    scale: int = 2,
    on_error: str = "raise",
) -> Column:
    """Parse text such as ``' 43.452 '`` or ``'1.234,5'`` to ``decimal(precision, scale)``.

    Blanks are trimmed, every thousands mark is deleted and the decimal mark
    becomes a point; the rest must be a decimal number with an optional
    leading minus. Extra decimal places are rounded half up.
    """
    raw = _col(c)
    s = locale_number_text(raw, thousands, decimal)
    parsed = F.when(s.rlike(DECIMAL_TEXT), s.try_cast(f"decimal({precision},{scale})"))
    return _finish(raw, parsed, on_error, "a number")


def parse_integer(c: str | Column, type_name: str = "bigint", on_error: str = "raise") -> Column:
    """Parse trimmed integer text (optional leading minus) to ``type_name``."""
    raw = _col(c)
    s = F.trim(raw)
    parsed = F.when(s.rlike(INTEGER_TEXT), s.try_cast(type_name))
    return _finish(raw, parsed, on_error, "an integer")


def parse_dayfirst_date(
    c: str | Column, sentinels: Sequence[str] = (), on_error: str = "raise"
) -> Column:
    """Parse ``d/M/yyyy`` text (leading zeros optional, four-digit year) naming a real date.

    Values in ``sentinels`` (such as a spreadsheet serial number that stands
    for a lost date) become null before parsing and are never errors.
    """
    raw = _col(c)
    s = sentinel_to_null(raw, sentinels)
    parsed = F.when(s.rlike(DAYFIRST_TEXT), F.try_to_date(s, "d/M/yyyy"))
    return _finish(s, parsed, on_error, "a day-first date")


def parse_iso_date(c: str | Column, on_error: str = "raise") -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real date."""
    raw = _col(c)
    parsed = F.when(raw.rlike(ISO_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    return _finish(raw, parsed, on_error, "an ISO date")


def parse_failed(raw: str | Column, parsed: Column, exempt: Sequence[str] = ()) -> Column:
    """True when non-null text ``raw`` parsed to null and is not an exempt value."""
    raw = _col(raw)
    failed = raw.isNotNull() & parsed.isNull()
    if exempt:
        failed = failed & ~raw.isin(list(exempt))
    return failed
