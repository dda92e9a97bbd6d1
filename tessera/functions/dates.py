"""Column expressions for month/day/year dates and weekday labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col

# Weekday codes used by the trip reports, Monday first. Thursday is THR.
WEEKDAY_LABELS = ["MON", "TUE", "WED", "THR", "FRI", "SAT", "SUN"]

# Strict form: one or two digits, '/', one or two digits, '/', four digits.
STRICT_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![\s\S])"
# Lenient form: a prefix of digits '/' digits '/' digits; the rest is ignored.
LENIENT_MDY = r"^([0-9]+)/([0-9]+)/([0-9]+)"

# Spark dates end in the year 5,881,580.
_LAST_YEAR = 5_881_000


def _rolled_date(m: Column, d: Column, y: Column) -> Column:
    """1 January of year y, plus m-1 months, plus d-1 days (proleptic Gregorian)."""
    base = F.make_date(y, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(base, m - 1), d - 1)


def parse_date(col: Column | str, lenient: bool = False) -> Column:
    """Parse a month/day/year string into a date, null when it does not parse.

    Strict mode accepts only ``M/D/YYYY`` with one or two digit month and day
    naming a real calendar day. Lenient mode reads the leading ``m/d/y``
    numbers and rolls impossible days and months over, so ``2/30/2025`` is
    2 March 2025 and ``13/1/2025`` is 1 January 2026.
    """
    c = _col(col)
    if not lenient:
        # The pattern fixes the shape; the date parser rejects impossible days.
        return F.when(c.rlike(STRICT_MDY), F.try_to_date(c, "M/d/yyyy"))
    parts = F.split(F.regexp_extract(c, LENIENT_MDY, 0), "/")
    m = F.get(parts, 0).try_cast("int")
    d = F.get(parts, 1).try_cast("int")
    y = F.get(parts, 2).try_cast("int")
    # A day past the last date that Spark can hold has no value.
    in_range = y + m / 12.0 + d / 365.0 <= F.lit(_LAST_YEAR)
    return F.when(in_range, _rolled_date(m, d, y)).cast("date")


def weekday_label(col: Column | str) -> Column:
    """Three-letter weekday code of a date: MON TUE WED THR FRI SAT SUN."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    d = _col(col)
    # A null date must give a null label; the guard keeps element_at from
    # ever seeing a null position.
    return F.when(d.isNotNull(), F.element_at(labels, F.coalesce(F.weekday(d), F.lit(0)) + 1))


def utc_day(col: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(col)) / F.lit(micros_per_day)).cast("int"))
