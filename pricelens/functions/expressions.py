"""Column expressions shared by the jobs.

Everything here is a native Catalyst expression, so it stays inside
whole-stage code generation.  Times are ``TIMESTAMP_NTZ`` throughout and no
expression depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours between UTC and Seoul wall clock (no daylight saving).
SEOUL_OFFSET_HOURS = 9

# Regular expression of an HTML tag as the search service marks matches.
TAG_PATTERN = r"<[^>]+>"

# A title term: a run of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

DIGITS_PATTERN = r"^[0-9]+$"

# Unicode white space.
WHITE_SPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    """Remove markup tags; entities such as ``&amp;`` stay as they are."""
    return F.regexp_replace(col(c), TAG_PATTERN, "")


def trimmed(c: Column | str) -> Column:
    """Text without white space at both ends."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def is_digits(c: Column | str) -> Column:
    """True when the trimmed text is one or more ASCII digits."""
    return F.coalesce(trimmed(c).rlike(DIGITS_PATTERN), F.lit(False))


def is_blank(c: Column | str) -> Column:
    c = col(c)
    return c.isNull() | (trimmed(c) == "")


def is_amount(c: Column | str) -> Column:
    """A price field that loads: null, blank after trimming, or digits."""
    return is_blank(c) | is_digits(c)


def to_amount(c: Column | str) -> Column:
    """Trimmed text as a whole amount; null or blank is 0; other text is null."""
    c = col(c)
    return F.when(is_blank(c), F.lit(0).cast("bigint")).otherwise(trimmed(c).try_cast("bigint"))


def truncate_time(c: Column | str, unit: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour, minute or second, keeping NTZ."""
    c = col(c)
    zero = F.lit(0)
    minute = F.minute(c) if unit in ("minute", "second") else zero
    second = F.second(c) if unit == "second" else zero
    if unit not in ("hour", "minute", "second"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, second)


def shift_hours(c: Column | str, hours: int) -> Column:
    return col(c) + F.make_dt_interval(hours=F.lit(hours))


def to_local_time(c: Column | str, offset_hours: int = SEOUL_OFFSET_HOURS) -> Column:
    """UTC wall clock to the zone-less local wall clock (Seoul by default)."""
    return shift_hours(c, offset_hours)


ID_FORMATS = {"hour": "yyyy-MM-dd_HH", "minute": "yyyy-MM-dd_HH-mm"}


def snapshot_id(product_id: Column | str, dt: Column | str, grain: str = "hour") -> Column:
    """``<product_id>_yyyy-MM-dd_HH`` (or ``_HH-mm`` at minute grain)."""
    return F.concat(col(product_id).cast("string"), F.lit("_"), F.date_format(col(dt), ID_FORMATS[grain]))


def snapshot_period(snapshot: Column | str) -> Column:
    """The ``yyyy-MM-dd_HH`` hour a snapshot id names (null when it names none)."""
    hour = F.regexp_extract(col(snapshot), r"_(\d{4}-\d{2}-\d{2}_\d{2})(-\d{2})?$", 1)
    return F.when(hour != "", hour)


# RFC 2822 date as the service writes it: weekday, day, month, year, time, offset.
_RFC2822 = r"^[A-Za-z]{3}, +(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}:\d{2}:\d{2}) [+-]\d{4}$"
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def response_time(c: Column | str) -> Column:
    """Wall clock written in an RFC 2822 date, offset dropped, cut to the minute.

    Null when the text has another form or names no real date.
    """
    day, month, year, time = (F.regexp_extract(col(c), _RFC2822, i) for i in range(1, 5))
    at = F.instr(F.lit(_MONTHS), month)
    number = F.when((month != "") & (at % 3 == 1), int_div(at + 2, F.lit(3)))
    text = F.format_string("%s-%02d-%s %s", year, number, F.lpad(day, 2, "0"), time)
    return truncate_time(text.try_cast("timestamp_ntz"), "minute")


def wall_clock(time: datetime) -> Column:
    """A zone-less time as a column, whatever the time zones of Python and the session."""
    return F.lit(time.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def time_label(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(col(c), pattern)


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", col(a), col(b))


def truncated_mean(total: Column | str, n: Column | str) -> Column:
    """Mean of whole amounts cut toward zero, computed exactly."""
    return int_div(total, n)


def rounded_mean(total: Column | str, n: Column | str) -> Column:
    """Mean of whole amounts rounded half away from zero, computed exactly."""
    total, n = col(total), col(n)
    up = int_div(total * 2 + n, n * 2)
    down = -int_div(-total * 2 + n, n * 2)
    return F.when(total >= 0, up).otherwise(down)


def pct_change(first: Column | str, last: Column | str, digits: int | None = None,
               zero_as: float | None = None) -> Column:
    """``(last - first) / first * 100``.

    ``digits`` rounds half to even on the scaled double; ``zero_as`` is the
    value when ``first`` is 0 (null otherwise).
    """
    first, last = col(first), col(last)
    pct = F.try_divide((last - first).cast("double"), first.cast("double")) * 100
    if digits is not None:
        scale = float(10 ** digits)
        pct = F.rint(pct * scale) / scale
    if zero_as is not None:
        pct = F.when(first == 0, F.lit(float(zero_as))).otherwise(pct)
    return pct


def ratio_pct(amount: Column | str, base: Column | str) -> Column:
    """``amount / base * 100`` as a double; null when ``base`` is 0."""
    return F.try_divide(col(amount).cast("double"), col(base).cast("double")) * 100


def drop_metrics(last: Column | str, base: Column | str, style: str) -> tuple[Column, Column]:
    """Fall of ``last`` from a base price (peak or first), as (amount, percent).

    ``both_negative``: amount and percent are ``last - base`` (drop alerts).
    ``negative_amount``: amount negative, percent positive (buy digest).
    ``both_positive``: ``base - last`` for both (signal alerts).
    """
    last, base = col(last), col(base)
    fall = base - last
    if style == "both_negative":
        return -fall, ratio_pct(-fall, base)
    if style == "negative_amount":
        return -fall, ratio_pct(fall, base)
    if style == "both_positive":
        return fall, ratio_pct(fall, base)
    raise ValueError(f"unknown style {style!r}")


def format_amount(c: Column | str, digits: int = 0) -> Column:
    """Thousands separators and a fixed number of decimals."""
    return F.format_number(col(c).cast("double") if digits else col(c), digits)


def format_pct(c: Column | str, digits: int = 2) -> Column:
    """Percent with fixed decimals, no thousands separators, ``n/a`` for null."""
    return F.coalesce(F.regexp_replace(F.format_number(col(c), digits), ",", ""), F.lit("n/a"))


def title_terms(title: Column | str) -> Column:
    """Lower-cased terms of a title; a null title has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(col(title), F.lit(""))), F.lit(TERM_PATTERN), 0)
