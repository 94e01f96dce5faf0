"""Date columns: stored posting dates, relative phrases and UTC days.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never raises under ANSI mode: text that is not a date, an
impossible day or a huge count gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# Micro-seconds from 1970-01-01 back to 0001-01-01 00:00 UTC, the earliest
# instant a resolved phrase may reach.
_FIRST_INSTANT_MICROS = -62_135_596_800_000_000
_FIRST_DAY = "0001-01-01"

# A relative phrase: ASCII digits, optional ASCII blanks, a lower-case unit,
# an optional plural "s", optional blanks and "ago". Anchored at the start
# only, so trailing words such as "(edited)" are ignored. Java's \d and \s are
# ASCII-only.
PHRASE_PATTERN = r"^(\d+)\s*(day|week|month|year)s?\s*ago"
# The same phrase with minutes and hours as extra units.
TIMED_PHRASE_PATTERN = r"^(\d+)\s*(minute|hour|day|week|month|year)s?\s*ago"

# Largest count kept before arithmetic; anything bigger lands before year 1.
_COUNT_CAP = 10_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def posted_date(text: Column | str) -> Column:
    """DATE of ``text`` when it is exactly a valid calendar date ``YYYY-MM-DD``.

    Any other text (phrases such as ``1 week ago``, padded values, impossible
    days such as ``2025-02-30``, year ``0000``) gives NULL.
    """
    c = _col(text)
    shaped = c.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def date_parts(text: Column | str) -> tuple[Column, Column, Column]:
    """``(year, month, day of month)`` of :func:`posted_date`, all NULL when no date."""
    d = posted_date(text)
    return F.year(d), F.month(d), F.dayofmonth(d)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def _phrase_count(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    return F.least(digits.try_cast("bigint"), F.lit(_COUNT_CAP))


def resolve_relative_date(text: Column | str, as_of: Column | str) -> Column:
    """Resolve a phrase such as ``2 weeks ago`` against the day ``as_of``.

    ``N days`` is ``as_of - N``, ``N weeks`` is ``as_of - 7N``, ``N months`` and
    ``N years`` step back ``N`` or ``12N`` calendar months keeping the day of
    month, clamped to the month's last day. Phrases in other units or wording,
    and results before year 1, give NULL.
    """
    t, a = _col(text), _col(as_of)
    unit = F.regexp_extract(t, PHRASE_PATTERN, 2)
    n = _phrase_count(t, PHRASE_PATTERN)
    days_back = F.datediff(a, F.lit(_FIRST_DAY).cast("date"))
    months_back = (F.year(a) - 1) * 12 + F.month(a) - 1
    return (
        F.when((unit == "day") & (n <= days_back), F.date_sub(a, n.cast("int")))
        .when((unit == "week") & (n * 7 <= days_back), F.date_sub(a, (n * 7).cast("int")))
        .when((unit == "month") & (n <= months_back), F.add_months(a, (-n).cast("int")))
        .when((unit == "year") & (n * 12 <= months_back), F.add_months(a, (-n * 12).cast("int")))
    )


def phrase_days(text: Column | str, as_of: Column | str) -> tuple[Column, Column]:
    """The first and last day that a phrase such as ``2 weeks ago`` can mean.

    The last is the day of :func:`resolve_relative_date`; the first is the day after
    that of the next greater count. Days before year 1 are left out.
    """
    t, a = _col(text), _col(as_of)
    last, unit, n = resolve_relative_date(t, a), F.regexp_extract(t, PHRASE_PATTERN, 2), _phrase_count(t, PHRASE_PATTERN)
    months = F.when(unit == "month", n + 1).when(unit == "year", n * 12 + 12)
    first = (
        F.when(last.isNull() | (unit == "day"), last)
        .when(unit == "week", F.date_sub(last, 6))
        .otherwise(F.date_add(F.add_months(a, (-months).cast("int")), 1))
    )
    return F.greatest(first, F.lit(_FIRST_DAY).cast("date")), last


def resolve_relative_time(text: Column | str, ts: Column | str) -> Column:
    """Resolve a phrase in minutes, hours, days, weeks, months or years against ``ts``.

    Returns a TIMESTAMP. Fixed units subtract exact durations; months and
    years keep the UTC time of day and clamp the day of month. Results before
    0001-01-01 UTC, and phrases that do not match, give NULL.
    """
    t = _col(text)
    micros = F.unix_micros(_col(ts))
    unit = F.regexp_extract(t, TIMED_PHRASE_PATTERN, 2)
    n = _phrase_count(t, TIMED_PHRASE_PATTERN)
    room = micros - F.lit(_FIRST_INSTANT_MICROS)

    def fixed(step_micros: int) -> Column:
        fits = n <= F.floor(room / F.lit(step_micros))
        return F.when(fits, micros - n * F.lit(step_micros))

    day = F.floor(micros / F.lit(_MICROS_PER_DAY))
    time_of_day = micros - day * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day.cast("int"))
    months_back = (F.year(date) - 1) * 12 + F.month(date) - 1

    def calendar(months: Column) -> Column:
        moved = F.add_months(date, (-months).cast("int"))
        return F.when(
            months <= months_back,
            F.unix_date(moved).cast("bigint") * F.lit(_MICROS_PER_DAY) + time_of_day,
        )

    resolved = (
        F.when(unit == "minute", fixed(60_000_000))
        .when(unit == "hour", fixed(3_600_000_000))
        .when(unit == "day", fixed(_MICROS_PER_DAY))
        .when(unit == "week", fixed(7 * _MICROS_PER_DAY))
        .when(unit == "month", calendar(n))
        .when(unit == "year", calendar(n * 12))
    )
    return F.timestamp_micros(resolved)


def age_days(posted: Column | str, as_of: Column | str) -> Column:
    """Whole days from the stored posting date to the observation day."""
    return F.datediff(_col(as_of), posted_date(posted))
