"""Plain-Python versions of the jobs' rules, used as test oracles."""

from __future__ import annotations

import calendar
import json
import re
from datetime import datetime, timedelta

FIELDS = ("job_title", "company_name", "address", "posted_time", "job_link")


def decode(value):
    """The payload as a dict, or None when it is not a JSON object."""
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def fields_of(value):
    obj = decode(value)
    return tuple(text(obj.get(f)) if obj else None for f in FIELDS)


def base_link(link):
    if link is None:
        return None
    cut = len(link)
    for ch in "?#":
        i = link.find(ch)
        if i >= 0:
            cut = min(cut, i)
    return link[:cut]


_PHRASE = re.compile(r"(\d+)\s*(minute|hour|day|week|month|year)s?\s*ago", re.ASCII)


def _months_back(d: datetime, n: int):
    total = d.year * 12 + d.month - 1 - n
    year, month = divmod(total, 12)
    if year < 1:
        return None
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return d.replace(year=year, month=month + 1, day=day)


def resolve_phrase(phrase, when: datetime, units=("day", "week", "month", "year")):
    """Brute-force phrase resolution with Python's datetime."""
    if phrase is None:
        return None
    m = _PHRASE.match(phrase)
    if not m or m.group(2) not in units:
        return None
    n, unit = int(m.group(1)), m.group(2)
    try:
        if unit == "minute":
            return when - timedelta(minutes=n)
        if unit == "hour":
            return when - timedelta(hours=n)
        if unit == "day":
            return when - timedelta(days=n)
        if unit == "week":
            return when - timedelta(weeks=n)
        if unit == "month":
            return _months_back(when, n)
        return _months_back(when, 12 * n)
    except OverflowError:
        return None
