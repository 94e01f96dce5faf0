"""Column -> Column building blocks shared by batch and streaming jobs."""

from .classify import DEFAULT_LABEL, SUBSTRING_RULES, classify_title, classify_with_rule_table
from .dates import (
    age_days,
    date_parts,
    posted_date,
    resolve_relative_date,
    resolve_relative_time,
    utc_date,
)
from .ids import content_id, random_id
from .links import base_link, posting_key
from .messages import decode_payload, encode_record, payload_status, with_decoded_fields

__all__ = [
    "DEFAULT_LABEL",
    "SUBSTRING_RULES",
    "age_days",
    "base_link",
    "classify_title",
    "classify_with_rule_table",
    "content_id",
    "date_parts",
    "decode_payload",
    "encode_record",
    "payload_status",
    "posted_date",
    "posting_key",
    "random_id",
    "resolve_relative_date",
    "resolve_relative_time",
    "utc_date",
    "with_decoded_fields",
]
