"""Parsing of landed text into typed columns, all as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal amount as the sources send it: optional minus, digits, optional point and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Whole number made of digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# ISO-8601 instant: date, 'T' or one space, time with seconds, optional fraction, Z or +hh:mm.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# The same without a fractional part, as production timestamps are written.
INSTANT_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"

MONEY = "decimal(18,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Trim spaces (only the space character) at both ends."""
    return F.trim(col_(c))


def is_amount(c) -> Column:
    """True when the text is a valid amount after trimming spaces; null stays null."""
    return trimmed(c).rlike(AMOUNT_PATTERN)


def to_money(c, scale: int = 2) -> Column:
    """Valid amount text as decimal(18, scale), rounded half-up; anything else null."""
    text = trimmed(c)
    wide = text.try_cast("decimal(38,18)")
    rounded = F.round(wide, scale)
    return F.when(text.rlike(AMOUNT_PATTERN), rounded.try_cast(f"decimal(18,{scale})"))


def to_count(c) -> Column:
    """Digits-only text as bigint; anything else null."""
    text = trimmed(c)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def to_instant(c, allow_fraction: bool = True) -> Column:
    """ISO-8601 text with an offset as a timestamp (an instant); anything else null."""
    pattern = INSTANT_PATTERN if allow_fraction else INSTANT_SECONDS_PATTERN
    text = col_(c)
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def written_date(c) -> Column:
    """The date as written: the first ten characters when they are a whole date, else null."""
    text = F.substring(col_(c), 1, 10)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def checked_json(c) -> Column:
    """The text's one JSON value as a variant; null when the text is null, not valid JSON or holds anything more.

    The parser stops at the end of the first value. The text is therefore parsed as the
    first of two array elements, and counts only if its own digest follows as the second.
    """
    text = col_(c)
    digest = F.md5(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == digest) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def is_json(c) -> Column:
    """Whether the text is one JSON value with nothing after it."""
    return checked_json(c).isNotNull()


def strip_ws(c) -> Column:
    """Strip white space (Unicode aware) from both ends."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def nonempty(c) -> Column:
    """Null for null or '' text, else the text unchanged."""
    c = col_(c)
    return F.when(c != "", c)


def day_at_offset(ts, offset_seconds: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset, independent of the session zone."""
    seconds = F.unix_seconds(col_(ts)) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def month_start(day) -> Column:
    return F.trunc(col_(day), "month")


def half_up(value: Column, scale: int, type_: str | None = None) -> Column:
    """Round half-up to ``scale`` places and cast to ``decimal(18, scale)``."""
    return F.round(value, scale).cast(type_ or f"decimal(18,{scale})")


def ratio(numerator: Column, denominator: Column, scale: int = 2, times: int = 1,
          numerator_scale: int = 2, denominator_scale: int = 2) -> Column:
    """numerator ÷ denominator × times, rounded half-up to ``scale`` places; 0 unless the denominator is > 0.

    Both sides are exact decimals with the given scales (0 for counts). The
    quotient is taken on whole numbers, so no intermediate rounding occurs.
    """
    a = (numerator * F.lit(10 ** numerator_scale)).cast("decimal(38,0)") \
        * F.lit(10 ** (denominator_scale + scale) * times).cast("decimal(38,0)")
    b = (denominator * F.lit(10 ** denominator_scale)).cast("decimal(38,0)") \
        * F.lit(10 ** numerator_scale).cast("decimal(38,0)")
    q = exact_half_up(a, b)
    value = (q.cast(f"decimal(38,{scale})") / F.lit(10 ** scale)).cast(f"decimal(18,{scale})")
    return F.when(denominator > 0, value).otherwise(F.lit(0).cast(f"decimal(18,{scale})"))


def exact_half_up(a: Column, b: Column) -> Column:
    """Whole-number a ÷ b (b > 0) rounded half away from zero, computed exactly."""
    twice = F.abs(a) * 2 + b
    quotient = _int_div(twice, b * 2)
    return F.signum(a).cast("decimal(38,0)") * quotient


def _int_div(x: Column, y: Column) -> Column:
    """Exact integral division of non-negative whole decimals."""
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def money_sum(c) -> Column:
    """Σ of a decimal(18,2) column as decimal(18,2), 0 when there are no values."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(MONEY)
