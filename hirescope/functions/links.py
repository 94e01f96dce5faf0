"""Posting links and posting identity.

A collected link carries per-request tracking parameters, so two sightings of
one posting differ in their full link. The base link (everything before the
first ``?`` or ``#``) recognises them as one posting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import POSTING_FIELDS


def base_link(link: Column | str) -> Column:
    """``link`` cut before its first ``?`` or ``#``; NULL stays NULL."""
    c = F.col(link) if isinstance(link, str) else link
    return F.regexp_extract(c, r"^[^?#]*", 0)


def absolute_link(link: Column, page: Column) -> Column:
    """``link`` as it reads on ``page``, as an absolute URL. Absolute links stay as
    they are, also invalid ones; so does every link of a page without a URL."""
    origin = F.regexp_extract(page, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    folder = F.regexp_extract(page, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/(?:[^?#]*/)?)?", 1)
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    rest = F.substring(link, F.length(path) + 1, F.length(link))
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (
        F.when(F.coalesce(origin, F.lit("")) == "", link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, "^[^:]*:", 0), link))
        .when((link == "") | link.startswith("#"), F.concat(F.regexp_extract(page, "^[^#]*", 0), link))
        .when(link.startswith("?"), F.concat(base_link(page), link))
        .otherwise(F.concat(origin, _without_dots(whole), rest))
    )


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` steps taken."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.array_append(done, part)),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(taken, "/")).otherwise(path)


def posting_key(link: Column | str = "job_link") -> Column:
    """A struct that identifies a posting: its base link, or its content when
    the link is missing.

    Rows with a link key on ``(false, base link)`` and the content fields NULL;
    rows without one key on ``(true, NULL, title, company, address, posted)``.
    Grouping on the struct treats NULL as equal to NULL, so all link-less rows
    with the same content form one posting.
    """
    c = F.col(link) if isinstance(link, str) else link
    missing = c.isNull()
    content = [F.when(missing, F.col(f)).alias(f) for f in POSTING_FIELDS if f != "job_link"]
    return F.struct(missing.alias("no_link"), base_link(c).alias("base_link"), *content)
