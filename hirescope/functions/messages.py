"""JSON posting messages: decoding, status and encoding.

A message value is UTF-8 JSON holding one posting object. Decoding reads the
five fields by exact (case-sensitive) key: a string field gives its text, a
number, boolean, array or object gives its JSON text, anything absent gives
NULL. A value that is NULL, empty, not UTF-8, not
JSON, or JSON but not an object decodes to five NULLs; its status names why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import POSTING_FIELDS, POSTING_RECORD

STATUS_NULL = "null"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUS_NOT_OBJECT = "not_object"

_RECORD_DDL = POSTING_RECORD.simpleString()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    v = _col(value)
    return F.when(F.is_valid_utf8(v), v.cast("string"))


def _elements(value: Column, element: str) -> Column:
    """The value's JSON text read as the first of two array elements, the second
    being ``{}``. The reader checks a whole array, so text after the value, or a
    value that closes the array itself, doesn't pass for a single value."""
    text = F.concat(F.lit("["), payload_text(value), F.lit(",{}]"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(text, f"array<{element}>", strict)


def payload_status(value: Column | str) -> Column:
    """Why a value is not a posting object, or NULL when it is one.

    ``null`` for a NULL value, ``empty`` for zero bytes, ``malformed`` for text
    that is not UTF-8 JSON, ``not_object`` for JSON arrays, strings, numbers
    and ``null``.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(STATUS_NULL))
        .when(F.length(v) == 0, F.lit(STATUS_EMPTY))
        .when(F.coalesce(F.size(_elements(v, "string")), F.lit(0)) != 2, F.lit(STATUS_MALFORMED))
        .when(decode_payload(v).isNull(), F.lit(STATUS_NOT_OBJECT))
    )


def decode_payload(value: Column | str) -> Column:
    """Struct of the five posting fields read from a message value.

    Reading a value as the record struct yields NULL for anything but a JSON
    object (arrays, strings, numbers, ``null``), so no separate type test is
    needed.
    """
    read = _elements(_col(value), _RECORD_DDL)
    return F.when(F.size(read) == 2, F.get(read, F.lit(0)))


def with_decoded_fields(messages: DataFrame, value: str = "value", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (all by default) and the five decoded fields.

    The record is spread by a generator: as five columns of one expression, Spark
    would parse the payload again for each."""
    record = F.transform(
        F.array(_elements(F.col(value), _RECORD_DDL)), lambda read: F.when(F.size(read) == 2, F.get(read, F.lit(0)))
    )
    return messages.select(*(messages.columns if keep is None else keep), F.inline_outer(record))


def encode_record(*fields: str) -> Column:
    """UTF-8 JSON bytes of an object holding ``fields``, NULLs as explicit nulls."""
    names = fields or POSTING_FIELDS
    body = F.to_json(F.struct(*[F.col(f) for f in names]), {"ignoreNullFields": "false"})
    return body.cast("binary")
