"""Dispatch-base trip report jobs.

``trips`` is ``[base, trip_date, vehicles, trips]``: a base's daily report
of active vehicles and trips, with the date as written (month/day/year).
Totals are 64-bit sums of the non-null measures; a sum over only nulls is
null. The grouping keys have few values (bases x 7 weekdays), so the
partial aggregate in each task leaves almost nothing to shuffle even when a
few bases hold most reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date, weekday_label
from tessera.operators.relational import sum_by, union_all
from tessera.sources.ingest import parse_trips
from tessera.sources.sinks import write_text
from tessera.sources.tables import read_table

MEASURES = ["trips", "vehicles"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


# Reference SQL pieces: the strict and the lenient reading of a trip date.
STRICT_DATE_SQL = (
    "CASE WHEN regexp_full_match(trip_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(trip_date, '%m/%d/%Y')::DATE END"
)
LENIENT_DATE_SQL = (
    "CASE WHEN regexp_matches(trip_date, '^[0-9]+/[0-9]+/[0-9]+') "
    "AND CAST(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT) BETWEEN 1 AND 9999 "
    "THEN CAST(make_date(CAST(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 3) AS BIGINT), 1, 1) "
    "+ to_months(CAST(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 1) AS INTEGER) - 1) "
    "+ to_days(CAST(regexp_extract(trip_date, '^([0-9]+)/([0-9]+)/([0-9]+)', 2) AS INTEGER) - 1) AS DATE) END"
)
WEEKDAY_SQL = "['MON','TUE','WED','THR','FRI','SAT','SUN'][isodow({d})]"


def with_strict_day(trips: DataFrame) -> DataFrame:
    """Add ``date`` (strictly parsed, null when invalid) and its weekday ``day``."""
    d = parse_date("trip_date")
    return trips.withColumn("date", d).withColumn("day", weekday_label("date"))


def invalid_dates(trips: DataFrame) -> DataFrame:
    """Reports whose date is null or not a strict month/day/year date, with the reason."""
    checked = with_strict_day(trips)
    reason = F.when(F.col("trip_date").isNull(), F.lit("null date")).otherwise(F.lit("invalid date"))
    return checked.where(F.col("date").isNull()).select(
        "base", "trip_date", "vehicles", "trips", reason.alias("reason")
    )


def weekday_trips(trips: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Trips and vehicles per base and weekday over reports with a strict date.

    Reports with a null or invalid date are not counted (see
    :func:`invalid_dates`); with ``on_bad="fail"`` the first one fails the job.
    """
    checked = with_strict_day(trips)
    if on_bad == "fail":
        guard = F.when(
            F.col("date").isNull(),
            F.raise_error(F.concat(F.lit("invalid trip date: "), F.coalesce(F.col("trip_date"), F.lit("null")))),
        ).otherwise(F.lit(True))
        checked = checked.where(guard.cast("boolean"))
    elif on_bad != "drop":
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    valid = checked.where(F.col("date").isNotNull())
    return sum_by(valid, ["base", "day"], MEASURES).select("base", "day", "trips", "vehicles")


WEEKDAY_TRIPS_SQL = f"""
SELECT base, {WEEKDAY_SQL.format(d='d')} AS day, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT *, {STRICT_DATE_SQL} AS d FROM trips) WHERE d IS NOT NULL
GROUP BY base, day
"""


def weekday_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_trips(_trips(spark, data_dir))


def run_weekday_trips(
    spark: SparkSession, data_dir: str, output_dir: str, quarantine_dir: str | None = None, on_bad: str = "drop"
) -> DataFrame:
    """Write ``base,DAY``, a tab, ``trips,vehicles`` lines, replacing the folder.

    Reports with an invalid or null date go, with the reason, to a Parquet
    quarantine table when ``quarantine_dir`` is given.
    """
    trips = _trips(spark, data_dir)
    result = weekday_trips(trips, on_bad=on_bad)
    write_text(result, output_dir, "base_day_tab_totals", mode="overwrite")
    if quarantine_dir is not None:
        invalid_dates(trips).write.mode("overwrite").parquet(quarantine_dir)
    return result


def weekday_trips_lenient(trips: DataFrame) -> DataFrame:
    """Trips and vehicles per base and weekday with lenient, rolled-over dates.

    A null or unparsable date gives the empty weekday ``''``.
    """
    day = F.coalesce(weekday_label(parse_date("trip_date", lenient=True)), F.lit(""))
    return sum_by(trips.withColumn("day", day), ["base", "day"], MEASURES).select(
        "base", "day", "trips", "vehicles"
    )


WEEKDAY_TRIPS_LENIENT_SQL = f"""
SELECT base, coalesce({WEEKDAY_SQL.format(d='d')}, '') AS day, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trips)
GROUP BY base, day
"""


def weekday_trips_lenient_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_trips_lenient(_trips(spark, data_dir))


def run_weekday_trips_lenient(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``(base,DAY,trips,vehicles)`` lines; fails without writing if the folder exists."""
    result = weekday_trips_lenient(_trips(spark, data_dir))
    write_text(result, output_dir, "base_day_tuple", mode="errorifexists")
    return result


def monthly_base_trips(trips: DataFrame) -> DataFrame:
    """Reports, trips and vehicles per base and calendar month, strict dates only."""
    dated = trips.withColumn("month", F.trunc(parse_date("trip_date"), "month")).where(F.col("month").isNotNull())
    return dated.groupBy("base", "month").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("trips").cast("long").alias("trips"),
        F.sum("vehicles").cast("long").alias("vehicles"),
    )


MONTHLY_BASE_TRIPS_SQL = f"""
SELECT base, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT *, {STRICT_DATE_SQL} AS d FROM trips) WHERE d IS NOT NULL
GROUP BY base, month
"""


def monthly_base_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_base_trips(_trips(spark, data_dir))


def trips_per_vehicle(weekday_totals: DataFrame) -> DataFrame:
    """Trips per active vehicle for each base and weekday; null when undefined."""
    ratio = F.when(
        F.col("vehicles").isNotNull() & F.col("trips").isNotNull() & (F.col("vehicles") != 0),
        F.col("trips").cast("double") / F.col("vehicles").cast("double"),
    )
    return weekday_totals.select("base", "day", ratio.alias("ratio"))


TRIPS_PER_VEHICLE_SQL = f"""
SELECT base, day, CASE WHEN vehicles <> 0 THEN CAST(trips AS DOUBLE) / vehicles END AS ratio
FROM ({WEEKDAY_TRIPS_SQL})
"""


def trips_per_vehicle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_per_vehicle(weekday_trips_query(spark, data_dir))


def base_totals(trips: DataFrame) -> DataFrame:
    """Trips and vehicles per base over every report, whatever its date."""
    return sum_by(trips, "base", MEASURES).select("base", "trips", "vehicles")


AGG_SUM_SQL = """
SELECT base, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(vehicles) AS BIGINT) AS vehicles FROM trips GROUP BY base
"""


def agg_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_totals(_trips(spark, data_dir))


def parsed_trip_dates(trips: DataFrame, lenient: bool = False) -> DataFrame:
    """Each distinct ``trip_date`` value (null included) with its parsed date."""
    values = trips.select("trip_date").distinct()
    return values.select("trip_date", parse_date("trip_date", lenient=lenient).alias("date"))


FN_PARSE_DATE_SQL = f"SELECT trip_date, {STRICT_DATE_SQL} AS date FROM (SELECT DISTINCT trip_date FROM trips)"
FN_PARSE_DATE_LENIENT_SQL = (
    f"SELECT trip_date, {LENIENT_DATE_SQL} AS date FROM (SELECT DISTINCT trip_date FROM trips)"
)


def fn_parse_date_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_trip_dates(_trips(spark, data_dir))


def fn_parse_date_lenient_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_trip_dates(_trips(spark, data_dir), lenient=True)


def all_trip_reports(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Bag union of stored reports and reports parsed from text, tagged with their source."""
    cols = ["base", "trip_date", "vehicles", "trips"]
    stored = trips.select(F.lit("table").alias("source"), *cols)
    parsed = parse_trips(lines).good.select(F.lit("text").alias("source"), *cols)
    return union_all(stored, parsed)


def union_inputs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_trip_reports(_trips(spark, data_dir), read_table(spark, data_dir, "text_lines"))


def base_daily_anomalies(trips: DataFrame, factor: float = 2.0) -> DataFrame:
    """Reports whose trips per vehicle stray from their base's median by more than ``factor``.

    Only reports with a strict date, a positive vehicle count and a trip
    count take part. The median per base is a quantile sketch (rank error at
    most n/10 000), merged across tasks, so a base holding a tenth of all
    reports is never sorted in one task; the one-row-per-base medians are then
    joined back. A report is kept when its ratio is above ``factor`` times the
    median or below the median divided by ``factor``.
    """
    valid = (
        trips.withColumn("date", parse_date("trip_date"))
        .where(F.col("date").isNotNull() & (F.col("vehicles") > 0) & F.col("trips").isNotNull())
        .withColumn("ratio", F.col("trips").cast("double") / F.col("vehicles").cast("double"))
    )
    medians = valid.groupBy("base").agg(F.percentile_approx("ratio", 0.5, 10_000).alias("base_median"))
    scored = valid.join(medians, "base").withColumn(
        "deviation", F.when(F.col("base_median") > 0, F.col("ratio") / F.col("base_median"))
    )
    # Compared without dividing, so that a base with a median of 0 has strays too.
    median, ratio = F.col("base_median"), F.col("ratio")
    strays = (ratio > median * factor) | (ratio * factor < median)
    return scored.where(strays).select("base", "date", "trips", "vehicles", "ratio", "base_median", "deviation")


def base_daily_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_daily_anomalies(_trips(spark, data_dir))


def base_reporting_gaps(trips: DataFrame) -> DataFrame:
    """``[base, first_day, last_day, n_days]``: the days between two reports of a base on which it sent none.

    Reports without a strict date are left out. Days are made distinct first, so what is sorted for a base is
    bounded by the calendar and not by its number of reports.
    """
    days = trips.select("base", parse_date("trip_date").alias("day")).where(F.col("day").isNotNull()).distinct()
    following = F.lead("day").over(Window.partitionBy("base").orderBy("day"))
    missing = F.datediff("_next", "day") - 1
    return days.withColumn("_next", following).where(missing > 0).select(
        "base",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub("_next", 1).alias("last_day"),
        missing.cast("long").alias("n_days"),
    )


BASE_REPORTING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT base, {STRICT_DATE_SQL} AS day FROM trips),
pairs AS (SELECT base, day, lead(day) OVER (PARTITION BY base ORDER BY day) AS next_day FROM days WHERE day IS NOT NULL)
SELECT base, day + 1 AS first_day, next_day - 1 AS last_day, CAST(next_day - day - 1 AS BIGINT) AS n_days
FROM pairs WHERE next_day - day > 1
"""


def base_reporting_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_reporting_gaps(_trips(spark, data_dir))
