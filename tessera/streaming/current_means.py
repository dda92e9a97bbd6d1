"""Each movie's mean over its viewers' current ratings, kept up to date from a stream of ratings.

A viewer's newer rating of a movie replaces the older one. For every batch
the stored ratings of its viewers and movies are looked up: those it replaces
are taken out of their movies' counts and the new ones are put in, so no
batch counts the whole log again. Counts are kept per movie and rating
value. Whole numbers add up to the same in any order, so the means equal those
of a full recount however late or often a rating comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.movies import LATEST_RATING_PER_USER_MOVIE_SQL, latest_ratings
from tessera.session import work_dir
from tessera.sources.tables import table_path
from tessera.sources.versions import MergedTable
from tessera.streaming.jobs import start_stream, stream_table


def _usable(ratings: DataFrame) -> DataFrame:
    """The rating log with null for a rating that is not a finite number."""
    finite = ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    return ratings.select("user_id", "movie_id", F.when(finite, F.col("rating")).alias("rating"), "rated_at")


def _counts(current: DataFrame, sign: int) -> DataFrame:
    return current.groupBy("movie_id", "rating").agg((F.count(F.lit(1)) * sign).alias("n"))


def _merged_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("movie_id", "rating").agg(F.sum("n").alias("n")).where("n != 0")


def count_changes(stored: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """``[movie_id, rating, n]``: what current ratings in ``arrived`` add to and take from the counts of ``stored``."""
    if stored is None:
        return _counts(arrived, 1)
    pairs = arrived.select(F.col("user_id").alias("_user"), F.col("movie_id").alias("_movie"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("movie_id").eqNullSafe(F.col("_movie"))
    before = latest_ratings(stored.join(pairs, same, "left_semi"))
    after = latest_ratings(before.unionByName(arrived))
    return _merged_counts(_counts(before, -1).unionByName(_counts(after, 1)))


def movie_current_means(counts: DataFrame) -> DataFrame:
    """``[movie_id, n_raters, mean_rating]`` from the number of current ratings of each value."""
    n = F.sum(F.when(F.col("rating").isNotNull(), F.col("n")))
    means = counts.groupBy("movie_id").agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n_raters"), F.sum(F.col("rating") * F.col("n")).alias("_total")
    )
    return means.select("movie_id", "n_raters", (F.col("_total") / F.col("n_raters")).alias("mean_rating"))


def movie_current_mean_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> MergedTable:
    """Keep ``table_dir`` up to date with the ratings arriving at ``source``; return the counts behind the means.

    ``movie_current_means`` turns what the returned table reads into means. After a stop the stream goes on from
    its checkpoint, and a batch that was cut off is applied again to the same stored ratings as before.
    """
    current = MergedTable(f"{table_dir}/ratings", lambda rows: latest_ratings(rows, rows.count()))
    counts = MergedTable(f"{table_dir}/counts", _merged_counts)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        session, done = batch.sparkSession, epoch_id  # batches count from 0, steps from 1
        for table in (current, counts):
            table.drop_replaced(session, done)
        arrived = latest_ratings(_usable(batch)).persist()
        counts_changed = count_changes(current.rows(session, done), arrived)
        current.add(arrived, done + 1)
        counts.add(counts_changed, done + 1)
        arrived.unpersist()

    ratings = stream_table(spark, source, max_files_per_trigger)
    start_stream(ratings.writeStream.foreachBatch(apply_batch), checkpoint_dir, available_now)
    return counts


# Once the whole rating log is consumed: a recount from every viewer's current rating.
MOVIE_CURRENT_MEAN_SQL = f"""
WITH log AS (SELECT user_id, movie_id, CASE WHEN isfinite(rating) THEN rating END AS rating, rated_at FROM ratings),
current_ratings AS ({LATEST_RATING_PER_USER_MOVIE_SQL.replace("FROM ratings", "FROM log")})
SELECT movie_id, CAST(count(rating) AS BIGINT) AS n_raters, avg(rating) AS mean_rating
FROM current_ratings GROUP BY movie_id
"""


def movie_current_mean_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating log through the job; return the means it keeps."""
    base = work_dir(spark, "movie_current_mean_stream")
    counts = movie_current_mean_stream(spark, table_path(data_dir, "ratings"), f"{base}/table", f"{base}/checkpoint")
    stored = counts.read(spark)
    if stored is None:
        stored = spark.createDataFrame([], "movie_id long, rating double, n long")
    return movie_current_means(stored)
