"""The rating log as a sequence of events: what arrived late, what it changed, what was known before.

Log lines come as ``[path, file_name, line_no, value]``. Files arrive in the byte order of
their paths, the lines of a file in order. Stored ratings are ``[user_id, movie_id, rating, rated_at]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day
from tessera.operators.running import with_earlier
from tessera.plans.text_jobs import INGEST_RATINGS_SQL
from tessera.sources.ingest import parse_ratings
from tessera.sources.tables import read_table

LAST_SECOND = 253_402_300_799  # the end of the year 9999


def timed_ratings(lines: DataFrame) -> DataFrame:
    """``[path, line_no, user_id, movie_id, rating, rated_at]`` of the good lines with a time from 1970 to 9999."""
    return parse_ratings(lines).good.where(F.unix_seconds("rated_at").between(0, LAST_SECOND))


_TIMED_RATINGS_SQL = "SELECT * FROM ({}) WHERE rated_at IS NOT NULL".format(
    INGEST_RATINGS_SQL.replace("text_lines", "log_lines").replace(
        "THEN to_timestamp(", f"AND TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND {LAST_SECOND} THEN to_timestamp("
    )
)


def late_arrivals(ratings: DataFrame) -> DataFrame:
    """Ratings that arrived after one with a later time, with that time and the difference in seconds.

    ``ratings`` is as from :func:`timed_ratings`. The newest time so far is carried from one sorted
    partition to the next, so the log is never read in one piece.
    """
    known = with_earlier(ratings, ["path", "line_no"], {"newest_before": ("max", "rated_at")})
    return known.where(F.col("rated_at") < F.col("newest_before")).select(
        "path",
        "line_no",
        "user_id",
        "movie_id",
        "rated_at",
        "newest_before",
        (F.unix_seconds("newest_before") - F.unix_seconds("rated_at")).alias("late_seconds"),
    )


RATINGS_LATE_ARRIVALS_SQL = f"""
SELECT path, line_no, user_id, movie_id, rated_at, newest_before,
       CAST(epoch(newest_before) - epoch(rated_at) AS BIGINT) AS late_seconds
FROM (SELECT *, max(rated_at) OVER (ORDER BY CAST(path AS BLOB), line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM ({_TIMED_RATINGS_SQL}))
WHERE rated_at < newest_before
"""


def ratings_late_arrivals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(timed_ratings(read_table(spark, data_dir, "log_lines")))


def restated_days(ratings: DataFrame) -> DataFrame:
    """For every file and each day that it adds ratings to: that day's count and mean before and after.

    The ratings are summed per file and day first; a day then has one row for each file that touches it.
    """
    added = ratings.groupBy("path", utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_added"), F.sum("rating").alias("_sum")
    )
    before = Window.partitionBy("day").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    summed = added.withColumns(
        {
            "n_before": F.coalesce(F.sum("n_added").over(before), F.lit(0).cast("long")),
            "_before": F.coalesce(F.sum("_sum").over(before), F.lit(0.0)),
        }
    )
    n_after = F.col("n_before") + F.col("n_added")
    return summed.select(
        "path",
        "day",
        "n_added",
        "n_before",
        n_after.alias("n_after"),
        F.when(F.col("n_before") > 0, F.col("_before") / F.col("n_before")).alias("mean_before"),
        ((F.col("_before") + F.col("_sum")) / n_after).alias("mean_after"),
    )


DAILY_RATINGS_RESTATED_SQL = f"""
WITH added AS (
  SELECT path, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n, sum(rating) AS s
  FROM ({_TIMED_RATINGS_SQL}) GROUP BY 1, 2
), summed AS (
  SELECT *, sum(n) OVER w AS all_n, sum(s) OVER w AS all_s FROM added
  WINDOW w AS (PARTITION BY day ORDER BY CAST(path AS BLOB))
)
SELECT path, day, CAST(n AS BIGINT) AS n_added, CAST(all_n - n AS BIGINT) AS n_before, CAST(all_n AS BIGINT) AS n_after,
       CASE WHEN all_n > n THEN (all_s - s) / (all_n - n) END AS mean_before, all_s / all_n AS mean_after
FROM summed
"""


def daily_ratings_restated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_days(timed_ratings(read_table(spark, data_dir, "log_lines")))


def with_past_mean(ratings: DataFrame) -> DataFrame:
    """Add ``n_before`` and ``mean_before``: the movie's finite ratings of strictly earlier times.

    Ratings are first summed per movie and moment, so those of one moment do not see each other. The moments
    of a movie are totalled in time order over as many partitions as they fill. A rating
    without a time has none before it and is before none.
    """
    usable = F.when(~F.isnan("rating") & (F.abs("rating") != float("inf")), F.col("rating"))
    moments = (
        ratings.where(F.col("rated_at").isNotNull())
        .groupBy(F.col("movie_id").alias("_movie"), F.col("rated_at").alias("_time"))
        .agg(F.count(usable).alias("_n"), F.sum(usable).alias("_s"))
    )
    past = with_earlier(moments, ["_time"], {"n_before": ("sum", "_n"), "_sum": ("sum", "_s")}, by=["_movie"])
    same = F.col("movie_id").eqNullSafe(F.col("_movie")) & (F.col("rated_at") == F.col("_time"))
    return ratings.join(past, same, "left").select(
        *ratings.columns,
        F.coalesce("n_before", F.lit(0).cast("long")).alias("n_before"),
        F.when(F.col("n_before") > 0, F.col("_sum") / F.col("n_before")).alias("mean_before"),
    )


RATINGS_WITH_PAST_MEAN_SQL = """
WITH moments AS (
  SELECT movie_id, rated_at, count(rating) FILTER (isfinite(rating)) AS n, sum(rating) FILTER (isfinite(rating)) AS s
  FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
), past AS (
  SELECT movie_id, rated_at, sum(n) OVER w AS n, sum(s) OVER w AS s FROM moments
  WINDOW w AS (PARTITION BY movie_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT r.*, CAST(coalesce(p.n, 0) AS BIGINT) AS n_before, CASE WHEN p.n > 0 THEN p.s / p.n END AS mean_before
FROM ratings r LEFT JOIN past p ON r.movie_id = p.movie_id AND r.rated_at = p.rated_at
"""


def ratings_with_past_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "movie_id", "rating", "rated_at")
    return with_past_mean(ratings)
