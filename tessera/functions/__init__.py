"""Scalar column expressions: splitting, trimming, number and date parsing, formatting."""

from tessera.functions.dates import WEEKDAY_LABELS, parse_date, utc_day, weekday_label
from tessera.functions.numbers import is_double, is_long, to_double, to_long
from tessera.functions.text import (
    format_record,
    has_token,
    is_blank,
    split_fields,
    split_keep_empty,
    tokens,
    trim_all,
    trim_field,
    whitespace_tokens,
)

__all__ = [
    "WEEKDAY_LABELS",
    "format_record",
    "has_token",
    "is_blank",
    "is_double",
    "is_long",
    "parse_date",
    "split_fields",
    "split_keep_empty",
    "to_double",
    "to_long",
    "tokens",
    "trim_all",
    "trim_field",
    "utc_day",
    "weekday_label",
    "whitespace_tokens",
]
