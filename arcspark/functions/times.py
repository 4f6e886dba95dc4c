"""Time text used by archives: ISO-8601 targets, WARC dates and compact stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
COMPACT = "yyyyMMddHHmmss"

# ISO-8601 date (calendar or week), time, fraction and UTC offset, each in extended or basic form.
_DATE = r"(\d{4}-\d{2}-\d{2}|\d{8}|\d{4}-W\d{2}(?:-[1-7])?|\d{4}W\d{2}[1-7]?)"
_TIME = r"(\d{2}(?::\d{2}(?::\d{2})?|\d{2}(?:\d{2})?)?)(?:(?<=\d{2}:?\d{2}:?\d{2})[.,](\d+))?"
_OFFSET = r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?"
ISO_PATTERN = rf"^{_DATE}(?:[T ]{_TIME}{_OFFSET})?$"


def format_iso(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of a timestamp in UTC, fractions dropped."""
    return F.date_format(ts, ISO_UTC)


def format_compact(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp in UTC."""
    return F.date_format(ts, COMPACT)


def target_status(text: Column) -> Column:
    """'none' for null/empty text, 'ok' for ISO-8601 date or date-time text, else 'invalid'."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("none"))
        .when(parse_target(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def parse_target(text: Column) -> Column:
    """Timestamp of ISO-8601 date or date-time text, read as UTC; null when not ISO text.

    Date only means midnight, and a week without a day its Monday; 'T' or one
    blank separates date and time; minutes, seconds, fractions and a UTC offset
    are optional; blanks around the text are not accepted.
    """
    date, time, fraction, offset = (F.regexp_extract(text, ISO_PATTERN, i) for i in range(1, 5))
    number = lambda digits: F.coalesce(digits.try_cast("int"), F.lit(0))
    digits = F.regexp_replace(date, "-", "")
    # the first week of a year is the one that holds 4 January
    first_monday = F.date_trunc("week", F.try_to_timestamp(F.concat(F.substring(digits, 1, 4), F.lit("0104")), F.lit("yyyyMMdd")))
    week, weekday = number(F.substring(digits, 6, 2)), F.greatest(number(F.substring(digits, 8, 1)), F.lit(1))
    in_week = F.date_add(first_monday, (week - 1) * 7 + weekday - 1)
    day = F.when(~F.contains(digits, F.lit("W")), digits).when(F.weekofyear(in_week) == week, F.date_format(in_week, "yyyyMMdd"))
    clock = F.rpad(F.regexp_replace(time, ":", ""), 6, "0")
    local = F.try_to_timestamp(F.concat(day, clock), F.lit("yyyyMMddHHmmss"))
    shift = F.regexp_replace(offset, ":", "")
    minutes = number(F.substring(shift, 2, 2)) * 60 + number(F.substring(shift, 4, 2))
    ahead = F.when(F.startswith(shift, F.lit("-")), -minutes).otherwise(minutes).cast("bigint")
    micros = number(F.rpad(F.substring(fraction, 1, 6), 6, "0"))
    return F.timestamp_micros(F.unix_micros(local) + micros - ahead * 60_000_000)
