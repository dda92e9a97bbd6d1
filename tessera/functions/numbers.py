"""Column expressions that read numbers from raw strings.

Each reader either tests (``strict=False``: null when the text is not a number)
or fails the job on the first value that is not a number (``strict=True``).
Surrounding characters up to U+0020 are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col, trim_field

# An optional sign followed by base-10 digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: digits with an optional fraction and exponent, or a
# leading-dot fraction ('127', '127.85', '-3', '1e3', '.5').
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def is_long(col: Column | str) -> Column:
    """True when the trimmed text is a base-10 integer that fits in 64 bits."""
    t = trim_field(_col(col))
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("long").isNotNull(), F.lit(False))


def is_double(col: Column | str) -> Column:
    """True when the trimmed text is a decimal number."""
    t = trim_field(_col(col))
    return F.coalesce(t.rlike(DECIMAL_PATTERN) & t.try_cast("double").isNotNull(), F.lit(False))


def to_long(col: Column | str, strict: bool = False) -> Column:
    """Read a 64-bit integer; null, or a job failure when strict, otherwise."""
    raw = _col(col)
    t = trim_field(raw)
    value = F.when(is_long(raw), t.try_cast("long"))
    if not strict:
        return value
    return F.when(is_long(raw), t.try_cast("long")).when(raw.isNull(), F.lit(None).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: '"), raw, F.lit("'"))).cast("long")
    )


def to_double(col: Column | str, strict: bool = False) -> Column:
    """Read a decimal number as a double; null, or a job failure when strict, otherwise."""
    raw = _col(col)
    t = trim_field(raw)
    value = F.when(is_double(raw), t.try_cast("double"))
    if not strict:
        return value
    return F.when(is_double(raw), t.try_cast("double")).when(raw.isNull(), F.lit(None).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a number: '"), raw, F.lit("'"))).cast("double")
    )
