"""Column expressions that split, tokenise, trim and render text fields.

Every function returns a Spark ``Column`` built from built-in expressions, so
the work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a blank-trimming field reader removes at both ends:
# every code point from U+0000 up to and including U+0020 (space).
CONTROL_AND_BLANK = r"\x00-\x20"

# The characters that separate fields in whitespace-separated text:
# space, tab, line feed, carriage return and form feed.
WHITESPACE = " \t\n\r\f"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col: Column | str, sep: str) -> Column:
    """Positional split on a literal separator.

    Interior empty fields are kept and trailing empty fields are removed. A
    value without the separator is a one-element list of itself (so ``''``
    gives ``['']``), and a value made only of separators gives ``[]``.
    """
    c = _col(col)
    parts = F.split(c, re.escape(sep), -1)
    # 1-based position, counted from the end, of the last non-empty field.
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    trimmed = F.when(last_filled == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, F.lit(1), F.size(parts) - last_filled + 1)
    )
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).when(
        ~c.contains(sep), F.array(c)
    ).otherwise(trimmed)


def tokens(col: Column | str, sep: str) -> Column:
    """Maximal non-empty pieces between single-character separators, in order."""
    return F.filter(F.split(_col(col), re.escape(sep), -1), lambda x: x != F.lit(""))


def split_keep_empty(col: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empties too."""
    return F.split(_col(col), re.escape(sep), -1)


def whitespace_tokens(col: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(col), F.lit(r"[^ \t\n\r\f]+"), 0)


def trim_field(col: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends of a string."""
    return F.regexp_replace(
        _col(col), rf"^[{CONTROL_AND_BLANK}]+|[{CONTROL_AND_BLANK}]+\z", ""
    )


def trim_all(arr: Column | str) -> Column:
    """Apply :func:`trim_field` to every element of a string array."""
    return F.transform(_col(arr), trim_field)


def is_blank(col: Column | str) -> Column:
    """True for null or for a value that is empty once trimmed of U+0000..U+0020."""
    c = _col(col)
    return c.isNull() | (trim_field(c.cast("string")) == F.lit(""))


def has_token(col: Column | str, token: str, sep: str = "|") -> Column:
    """True when the separated list holds ``token`` as a whole, case-sensitive token."""
    return F.coalesce(F.array_contains(tokens(col, sep), F.lit(token)), F.lit(False))


def format_record(cols: list[Column | str], sep: str) -> Column:
    """Join values into one line; a null is written as '' so no field shifts."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
