"""Row identifiers.

The stored table keys rows by a UUID-shaped string. A random id gives a
replayed or retried record a second row; a content id derived from the five
fields gives it the same id on every run and cluster, so writes keyed by it
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import POSTING_FIELDS

# Marker for a NULL field in the content encoding. Non-NULL fields are written
# as "<length>:<text>", which never equals a bare "~", so the encoding is
# injective: NULL, '' and the text 'null' all encode differently.
_NULL_MARK = "~"


def content_encoding(*fields: str) -> Column:
    """Unambiguous text encoding of the fields, NULLs included."""
    names = fields or POSTING_FIELDS
    parts = [
        F.coalesce(F.concat(F.length(F.col(f)).cast("string"), F.lit(":"), F.col(f)), F.lit(_NULL_MARK))
        for f in names
    ]
    return F.concat_ws("|", *parts)


def content_id(*fields: str) -> Column:
    """Lower-case hex id shaped 8-4-4-4-12, taken from SHA-256 of the content."""
    digest = F.sha2(content_encoding(*fields), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def text_digest(text: Column | str) -> Column:
    """The first 16 bytes of the SHA-256 of ``text``, as many as a content id has.

    Stands for a long text where distinct texts are only counted: among a billion
    texts, the chance that two share a digest is below 1 in 10^20. NULL stays NULL.
    """
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def random_id() -> Column:
    """A random UUID string per row (version 4)."""
    return F.expr("uuid()")


def with_id(df: DataFrame, mode: str = "content", column: str = "id") -> DataFrame:
    """Add an id column: ``content`` (stable across replays) or ``random``."""
    if mode == "content":
        return df.withColumn(column, content_id())
    if mode == "random":
        return df.withColumn(column, random_id())
    raise ValueError(f"unknown id mode {mode!r}")
