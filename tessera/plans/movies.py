"""Movie-list and rating-log jobs.

``movies`` is ``[movie_id, title, genres]`` with ``genres`` a pipe-separated
list; ``ratings`` is ``[user_id, movie_id, rating, rated_at]``. Genre tokens
are pipe-split with empty tokens dropped, untrimmed and case-sensitive. A
movie id may repeat; its title is then the largest of its titles.

Ratings are always reduced per movie before they meet the movie list, so a
hot movie costs one partial row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_day, weekday_label
from tessera.functions.text import trim_field
from tessera.operators.model import fit_rating_model
from tessera.operators.near_strings import one_slip_apart
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.recommend import best_unrated
from tessera.operators.relational import (
    avg_by,
    count_by,
    distinct_tokens,
    explode_tokens,
    join_facts,
    lookup_join,
    with_token,
    without_match,
)
from tessera.operators.sketches import approx_distinct_by, frequent_items
from tessera.sources.sinks import read_text_lines, write_text
from tessera.sources.tables import read_table
from tessera.sources.versions import read_version, write_version
from tessera.session import work_dir


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- building blocks


def movie_titles(movies: DataFrame) -> DataFrame:
    """One row per movie id with the largest of its titles."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` pairs over every row of each movie."""
    return distinct_tokens(movies, "movie_id", "genres", "|", "genre")


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: count, sum and mean of the non-null ratings, repeats included."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.avg("rating").alias("avg_rating"),
    )


# ---------------------------------------------------------------- genre counts


def genre_counts(movies: DataFrame) -> DataFrame:
    """Occurrences of every genre token over all movie rows: ``[genre, n]``."""
    return count_by(explode_tokens(movies, "genres", "|", "genre"), "genre", "n")


GENRE_COUNTS_SQL = """
SELECT genre, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies)
GROUP BY genre
"""


def genre_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    (movies,) = _tables(spark, data_dir, "movies")
    return genre_counts(movies)


def run_genre_counts(
    spark: SparkSession, data_dir: str, output_dir: str, layout: str = "genre_tab_count", mode: str = "overwrite"
) -> DataFrame:
    """Genre counts of the movie list under ``data_dir``, written as text lines to ``output_dir``.

    The default layout is genre, a tab, the count, replacing an existing
    folder; ``layout="genre_space_count"`` with ``mode="errorifexists"`` is the
    second layout, which refuses an existing folder.
    """
    result = genre_counts_query(spark, data_dir)
    write_text(result, output_dir, layout, mode=mode)
    return result


def genre_counts_space_layout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts written in the space layout into a new folder; returns the rows read back."""
    out = work_dir(spark, "genre_counts_space")
    run_genre_counts(spark, data_dir, out, layout="genre_space_count", mode="errorifexists")
    pattern = r"^(.*) ([0-9]+)$"
    line = F.col("line")
    return read_text_lines(spark, out).select(
        F.regexp_extract(line, pattern, 1).alias("genre"),
        F.regexp_extract(line, pattern, 2).cast("long").alias("n"),
    )


def rerun_replaces_output_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the genre count job twice into one folder; return the lines left there.

    The second run replaces the first run's output, so the folder holds
    exactly one copy of the result, whatever state the first run left.
    """
    out = work_dir(spark, "genre_counts_rerun")
    run_genre_counts(spark, data_dir, out, mode="overwrite")
    run_genre_counts(spark, data_dir, out, mode="overwrite")
    return read_text_lines(spark, out)


RERUN_REPLACES_OUTPUT_SQL = f"""
SELECT genre || chr(9) || CAST(n AS VARCHAR) AS line FROM ({GENRE_COUNTS_SQL})
"""


# ---------------------------------------------------------------- genre statistics


def genre_mean_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies carrying it, their non-null ratings and the mean rating.

    Ratings are summed per movie first; a rating counts once in each genre
    its movie carries.
    """
    pairs = movie_genres(movies)
    per_movie = rating_summary(ratings).select("movie_id", "n_ratings", "sum_rating")
    return (
        pairs.join(per_movie, "movie_id", "left")
        .groupBy("genre")
        .agg(
            # the pairs are distinct and the per-movie side has one row per movie
            F.count(F.lit(1)).alias("n_movies"),
            F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
            F.sum("sum_rating").alias("_sum"),
        )
        .select(
            "genre",
            "n_movies",
            "n_ratings",
            F.when(F.col("n_ratings") > 0, F.col("_sum") / F.col("n_ratings")).alias("avg_rating"),
        )
    )


GENRE_MEAN_RATINGS_SQL = """
WITH pairs AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies)
), per_movie AS (
  SELECT movie_id, count(rating) AS n, sum(rating) AS s FROM ratings GROUP BY movie_id
)
SELECT genre, CAST(count(DISTINCT p.movie_id) AS BIGINT) AS n_movies,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       CASE WHEN coalesce(sum(n), 0) > 0 THEN sum(s) / sum(n) END AS avg_rating
FROM pairs p LEFT JOIN per_movie r ON p.movie_id = r.movie_id
GROUP BY genre
"""


def genre_mean_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_mean_ratings(*_tables(spark, data_dir, "movies", "ratings"))


def top_rated_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k movies with the highest mean rating in every genre.

    Means equal to 6 decimal places tie and the smaller movie id wins.
    """
    per_movie = rating_summary(ratings).where(F.col("n_ratings") > 0).select("movie_id", "avg_rating")
    candidates = movie_genres(movies).join(per_movie, "movie_id").join(movie_titles(movies), "movie_id")
    ranked = top_k_per_group(
        candidates, "genre", k, [F.round("avg_rating", 6).desc(), F.col("movie_id").asc()]
    )
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating")


TOP_RATED_PER_GENRE_SQL = """
WITH pairs AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies)
), per_movie AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(rating) > 0
), titles AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id),
ranked AS (
  SELECT p.genre, p.movie_id, t.title, r.avg_rating,
         row_number() OVER (PARTITION BY p.genre ORDER BY round(r.avg_rating, 6) DESC, p.movie_id) AS rank
  FROM pairs p JOIN per_movie r ON p.movie_id = r.movie_id JOIN titles t ON p.movie_id = t.movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating FROM ranked WHERE rank <= 3
"""


def top_rated_per_genre_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_per_genre(*_tables(spark, data_dir, "movies", "ratings"))


def genre_year_counts(movies: DataFrame) -> DataFrame:
    """Listed movies per genre and release year, the year read from a trailing ``(YYYY)``."""
    titles = movie_titles(movies)
    trimmed = F.regexp_replace("title", r"[\x00-\x20]+$", "")
    year = F.when(trimmed.rlike(r"\(([0-9]{4})\)$"), F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1).cast("int"))
    years = titles.select("movie_id", year.alias("year"))
    return (
        movie_genres(movies)
        .join(years, "movie_id")
        .groupBy("genre", "year")
        # distinct (movie, genre) pairs meet exactly one year per movie
        .agg(F.count(F.lit(1)).alias("n_movies"))
    )


GENRE_YEAR_COUNTS_SQL = """
WITH titles AS (
  SELECT movie_id, rtrim(max(title), chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7)
         || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15) || chr(16) || chr(17)
         || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26)
         || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32)) AS t
  FROM movies GROUP BY movie_id
), years AS (
  SELECT movie_id, CASE WHEN regexp_matches(t, '\\(([0-9]{4})\\)$')
                        THEN CAST(regexp_extract(t, '\\(([0-9]{4})\\)$', 1) AS INTEGER) END AS year
  FROM titles
), pairs AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies)
)
SELECT genre, year, CAST(count(DISTINCT p.movie_id) AS BIGINT) AS n_movies
FROM pairs p JOIN years y ON p.movie_id = y.movie_id GROUP BY genre, year
"""


def genre_year_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_year_counts(*_tables(spark, data_dir, "movies"))


# ---------------------------------------------------------------- per movie / per user


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per listed movie: title, non-null ratings, distinct raters and mean; unrated movies too."""
    rated = ratings.where(F.col("rating").isNotNull())
    per_movie = rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_raters"),
        F.avg("rating").alias("avg_rating"),
    )
    return movie_titles(movies).join(per_movie, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n_ratings", F.lit(0).cast("long")).alias("n_ratings"),
        F.coalesce("n_raters", F.lit(0).cast("long")).alias("n_raters"),
        "avg_rating",
    )


MOVIE_RATING_STATS_SQL = """
WITH titles AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id),
per_movie AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
)
SELECT t.movie_id, t.title, CAST(coalesce(n_ratings, 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(n_raters, 0) AS BIGINT) AS n_raters, avg_rating
FROM titles t LEFT JOIN per_movie r ON t.movie_id = r.movie_id
"""


def movie_rating_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(*_tables(spark, data_dir, "movies", "ratings"))


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct movies, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


USER_RATING_ACTIVITY_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""


def user_rating_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_activity(*_tables(spark, data_dir, "ratings"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listed movies with no non-null rating at all, with their largest title."""
    rated = ratings.where(F.col("rating").isNotNull())
    return without_match(movie_titles(movies), rated, "movie_id").select("movie_id", "title")


UNRATED_MOVIES_SQL = """
SELECT movie_id, max(title) AS title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL AND movie_id IS NOT NULL)
GROUP BY movie_id
"""


def unrated_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return unrated_movies(*_tables(spark, data_dir, "movies", "ratings"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows naming a movie absent from the movie list, unchanged."""
    return without_match(ratings, movies, "movie_id").select("user_id", "movie_id", "rating", "rated_at")


ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""


def run_orphan_ratings(spark: SparkSession, data_dir: str, quarantine_dir: str) -> int:
    """Write the orphan rating rows to a Parquet quarantine table; return their count."""
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    orphan_ratings(ratings, movies).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).count()


def orphan_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    return orphan_ratings(ratings, movies)


LOG_ROWS_PER_TASK = 500_000


def latest_ratings(log: DataFrame, n_rows: int = 0) -> DataFrame:
    """One current rating per ``(user_id, movie_id)``: the latest event wins.

    A timed event beats an untimed one; at equal times the larger rating
    wins and a null rating comes last. Events of one time are reduced first, which leaves no
    ties, so both steps are hash aggregates. Applied to its own output it changes nothing.

    Few events share a user and movie, so combining them before the shuffle would only fill a task's memory with
    all the rows that it reads. They are dealt out first. Given the number of rows of a large log, the number of
    tasks grows with it, so that each still holds about ``LOG_ROWS_PER_TASK``.
    """
    timed = F.col("rated_at").isNotNull()
    tasks = [-(-n_rows // LOG_ROWS_PER_TASK)] if n_rows > LOG_ROWS_PER_TASK else []
    per_time = log.repartition(*tasks, "user_id", "movie_id").groupBy("user_id", "movie_id", "rated_at").agg(F.max("rating").alias("rating"))
    found = per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("_timed"),
        F.max(F.when(~timed, F.col("rating"))).alias("_untimed"),
        F.max("rated_at").alias("rated_at"),
    )
    rating = F.when(timed, F.col("_timed")).otherwise(F.col("_untimed"))
    return found.select("user_id", "movie_id", rating.alias("rating"), "rated_at")


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1
"""


def upsert_latest_ratings(spark: SparkSession, log: DataFrame, target_dir: str) -> DataFrame:
    """Merge a rating log into the keyed table at ``target_dir``; idempotent.

    Every merge writes a new version of the table beside the earlier ones
    and leaves those as they are, so a stopped merge loses nothing: the
    next one starts from the last complete version.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    current = read_version(spark, target_dir)
    rows = log.select(*cols)
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    return write_version(latest_ratings(rows, rows.count()), target_dir)


def latest_rating_per_user_movie_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole rating log to a new keyed table; return the table."""
    (ratings,) = _tables(spark, data_dir, "ratings")
    return upsert_latest_ratings(spark, ratings, work_dir(spark, "latest_ratings"))


# ---------------------------------------------------------------- genre filter, joins, ranking


def filter_has_token(movies: DataFrame, token: str = "Fantasy") -> DataFrame:
    """Movie rows whose genre list holds ``token`` as a whole, case-sensitive token."""
    return with_token(movies, "genres", token, "|")


FILTER_HAS_TOKEN_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE coalesce(list_contains(list_filter(string_split(genres, '|'), lambda x: x <> ''), 'Fantasy'), false)
"""


def filter_has_token_query(spark: SparkSession, data_dir: str) -> DataFrame:
    (movies,) = _tables(spark, data_dir, "movies")
    return filter_has_token(movies).select("movie_id", "title", "genres")


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie row, genre token occurrence)."""
    return explode_tokens(movies, "genres", "|", "genre", keep=["movie_id"])


EXPLODE_TOKENS_SQL = """
SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies
"""


def explode_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_genres(*_tables(spark, data_dir, "movies"))


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating row with its movie's largest title, '' for an unknown movie."""
    return lookup_join(ratings, movies, "movie_id", "title", default="").select(
        "user_id", "movie_id", "rating", "rated_at", "title"
    )


JOIN_LOOKUP_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, coalesce(t.title, '') AS title
FROM ratings r LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t
ON r.movie_id = t.movie_id
"""


def join_lookup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    return ratings_with_titles(ratings, movies)


def genre_entities(movies: DataFrame, genre: str) -> DataFrame:
    """Distinct movie ids having a row with the exact genre token, with their largest title."""
    ids = filter_has_token(movies, genre).select("movie_id").distinct()
    return ids.join(movie_titles(movies), "movie_id")


def fantasy_ratings(movies: DataFrame, ratings: DataFrame, genre: str = "Fantasy") -> DataFrame:
    """Ratings of movies of ``genre``, one row per rating row, with the movie title."""
    entities = genre_entities(movies, genre)
    return join_facts(entities, ratings.select("movie_id", "user_id", "rating"), "movie_id").select(
        "movie_id", "title", "user_id", "rating"
    )


JOIN_ENTITY_FACTS_SQL = """
WITH ids AS (
  SELECT DISTINCT movie_id FROM movies
  WHERE coalesce(list_contains(list_filter(string_split(genres, '|'), lambda x: x <> ''), 'Fantasy'), false)
), titles AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT i.movie_id, t.title, r.user_id, r.rating
FROM ids i JOIN titles t ON i.movie_id = t.movie_id JOIN ratings r ON r.movie_id = i.movie_id
"""


def join_entity_facts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fantasy_ratings(*_tables(spark, data_dir, "movies", "ratings"))


def top_rated_in_genre(movies: DataFrame, ratings: DataFrame, k: int = 10, genre: str = "Fantasy") -> DataFrame:
    """The k movies of ``genre`` with the highest mean rating, in ascending order of mean.

    Ratings are averaged per movie before the join. Unrated movies are not
    ranked; means equal to 6 decimal places tie and the smaller id wins.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, not {k!r}")
    per_movie = rating_summary(ratings).where(F.col("n_ratings") > 0).select("movie_id", "avg_rating")
    candidates = genre_entities(movies, genre).join(per_movie, "movie_id")
    return top_k(candidates, k, "avg_rating", tie_break=["movie_id"], round_to=6).select(
        "movie_id", "title", "avg_rating"
    )


TOP_RATED_IN_GENRE_SQL = """
SELECT * FROM (WITH ids AS (
  SELECT DISTINCT movie_id FROM movies
  WHERE coalesce(list_contains(list_filter(string_split(genres, '|'), lambda x: x <> ''), 'Fantasy'), false)
), titles AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id),
per_movie AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(rating) > 0)
SELECT i.movie_id, t.title, p.avg_rating
FROM ids i JOIN titles t ON i.movie_id = t.movie_id JOIN per_movie p ON p.movie_id = i.movie_id
ORDER BY round(p.avg_rating, 6) DESC, i.movie_id LIMIT 10
) ORDER BY round(avg_rating, 6) ASC, movie_id DESC
"""


def top_rated_in_genre_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_in_genre(*_tables(spark, data_dir, "movies", "ratings"))


def run_top_rated_in_genre(
    spark: SparkSession, data_dir: str, output_dir: str, k: int = 10, genre: str = "Fantasy"
) -> DataFrame:
    """Write ``title``, a tab, the mean, in ascending order of mean; replaces the folder."""
    result = top_rated_in_genre(*_tables(spark, data_dir, "movies", "ratings"), k=k, genre=genre)
    write_text(
        result, output_dir, "title_tab_mean", mode="overwrite",
        order_by=[F.round("avg_rating", 6).asc(), F.col("movie_id").desc()],
    )
    return result


# ---------------------------------------------------------------- plain aggregates


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id, repeats and null ratings included."""
    return count_by(ratings, "movie_id", "n")


AGG_COUNT_SQL = "SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY movie_id"


def agg_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_movie(*_tables(spark, data_dir, "ratings"))


def mean_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Mean and count of each user's non-null ratings."""
    return avg_by(ratings, "user_id", "rating", name="avg_rating", count_name="n_rated")


AGG_AVG_SQL = """
SELECT user_id, avg(rating) AS avg_rating, CAST(count(rating) AS BIGINT) AS n_rated FROM ratings GROUP BY user_id
"""


def agg_avg_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_rating_per_user(*_tables(spark, data_dir, "ratings"))


def rating_day_labels(ratings: DataFrame) -> DataFrame:
    """Distinct UTC days of the rating times, each with its weekday code."""
    days = ratings.where(F.col("rated_at").isNotNull()).select(utc_day("rated_at").alias("day")).distinct()
    return days.select("day", weekday_label("day").alias("label"))


FN_WEEKDAY_LABEL_SQL = """
SELECT day, ['MON','TUE','WED','THR','FRI','SAT','SUN'][isodow(day)] AS label
FROM (SELECT DISTINCT CAST(timezone('UTC', rated_at) AS DATE) AS day FROM ratings WHERE rated_at IS NOT NULL)
"""


def fn_weekday_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_day_labels(*_tables(spark, data_dir, "ratings"))


# ---------------------------------------------------------------- activity over time and per user


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of ``rated_at``: rows, non-null ratings, their mean, distinct raters.

    Late rows count in the month of their own time; rows without a time are left out.
    """
    month = F.trunc(utc_day("rated_at"), "month")
    return (
        ratings.where(F.col("rated_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_rated"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("user_id").alias("n_users"),
        )
    )


RATINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(rating) AS BIGINT) AS n_rated, avg(rating) AS avg_rating,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def ratings_per_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_month(*_tables(spark, data_dir, "ratings"))


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: non-null ratings of movies carrying the genre, and their mean.

    Each rating meets one row with all genres of its movie and is then dealt
    out by user, so a task only holds the genres of its own users, however
    many ratings there are; ratings of unknown movies count nowhere.
    """
    carried = movie_genres(movies).groupBy("movie_id").agg(F.collect_list("genre").alias("_genres"))
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating").join(carried, "movie_id")
    return (
        rated.select("user_id", "rating", "_genres")
        .repartition("user_id")
        .select("user_id", "rating", F.explode("_genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    )


USER_GENRE_AFFINITY_SQL = """
WITH pairs AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS genre FROM movies)
)
SELECT r.user_id, p.genre, CAST(count(*) AS BIGINT) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN pairs p ON r.movie_id = p.movie_id
WHERE r.rating IS NOT NULL GROUP BY r.user_id, p.genre
"""


def user_genre_affinity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_genre_affinity(*_tables(spark, data_dir, "movies", "ratings"))


def title_near_matches(movies: DataFrame) -> DataFrame:
    """Pairs of titles one typing slip apart, one of which may be misspelt, with the movies that carry each."""
    titles = movies.select(trim_field("title").alias("title"), "movie_id").dropna(subset=["title"])
    carried = titles.groupBy("title").agg(F.countDistinct("movie_id").alias("n")).hint("merge")
    return (
        one_slip_apart(titles, "title")
        .toDF("title_a", "title_b")
        .join(carried.toDF("title_a", "n_movies_a"), "title_a")
        .join(carried.toDF("title_b", "n_movies_b"), "title_b")
        .select("title_a", "title_b", "n_movies_a", "n_movies_b")
    )


def movie_title_near_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_near_matches(*_tables(spark, data_dir, "movies"))


# ---------------------------------------------------------------- sketches and model


def distinct_raters_estimate(ratings: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (1% standard error)."""
    return approx_distinct_by(ratings, "movie_id", "user_id", "n_raters", rsd=0.01)


APPROX_DISTINCT_RATERS_SQL = """
SELECT movie_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS n_raters FROM ratings GROUP BY movie_id
"""


def approx_distinct_raters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raters_estimate(*_tables(spark, data_dir, "ratings"))


def frequent_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``min_share`` of all rating rows, with their share."""
    return frequent_items(ratings.select("movie_id"), "movie_id", min_share, "share")


APPROX_FREQUENT_MOVIES_SQL = """
SELECT movie_id, count(*) / (SELECT count(*) FROM ratings) AS share FROM ratings GROUP BY movie_id
HAVING count(*) / (SELECT count(*) FROM ratings) >= 0.01
"""


def approx_frequent_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_movies(*_tables(spark, data_dir, "ratings"))


def rating_prediction_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of movies that users have not rated, and of held-out ratings.

    Each user gets the ten unrated movies of the highest predicted rating, with a null ``rating``. The rows with a
    rating were kept from the model and show its error. The log is first merged to one current rating per user and movie, in
    the valid 0.5-5 star range, for movies on the movie list.
    """
    ratings, movies = _tables(spark, data_dir, "ratings", "movies")
    current = latest_ratings(ratings.where(F.col("rating").isNotNull()))
    listed = movies.select("movie_id").distinct()
    usable = current.where(F.col("rating").between(0.5, 5.0)).join(listed, "movie_id", "left_semi")
    fitted = fit_rating_model(usable)
    if fitted is None:
        return spark.createDataFrame([], "user_id long, movie_id long, rating double, prediction double")
    best = best_unrated(fitted, current, fitted.movie_index)
    unrated = best.select("user_id", "movie_id", F.lit(None).cast("double").alias("rating"), "prediction")
    return fitted.predictions.unionByName(unrated).select(
        F.col("user_id").cast("long"), F.col("movie_id").cast("long"), F.col("rating").cast("double"),
        F.col("prediction").cast("double"),
    )


def viewer_retention(ratings: DataFrame) -> DataFrame:
    """``[cohort, months_since, n_viewers, n_active, share]``: how many viewers of a first month rate in later months.

    A viewer's months are gathered as a set, which the calendar bounds, so one shuffle by viewer is enough and a
    viewer with many ratings sends each month once per task.
    """
    months = ratings.where(F.col("rated_at").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.collect_set(F.trunc(utc_day("rated_at"), "month")).alias("_months")
    )
    active = months.select(F.array_min("_months").alias("cohort"), F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort").cast("int")
    counted = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone in a cohort is active in its first month.
    viewers = F.first("n_active").over(Window.partitionBy("cohort").orderBy("months_since"))
    return counted.withColumn("n_viewers", viewers).select(
        "cohort", "months_since", "n_viewers", "n_active", (F.col("n_active") / F.col("n_viewers")).alias("share")
    )


VIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month
  FROM ratings WHERE rated_at IS NOT NULL AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n_viewers FROM cohorts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, n_viewers, count(*) AS n_active,
       count(*) / n_viewers AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, n_viewers
"""


def viewer_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewer_retention(*_tables(spark, data_dir, "ratings"))


def movie_list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``[movie_id, change, title_differs, genres_differ]``: how the movie list ``new`` differs from ``old``.

    Both lists are ``[movie_id, title, genres]`` with ``genres`` as an array. An id's titles and genres are compared as sets,
    one row per value, so an id that is repeated without end is still counted in parts. The change is ``new``,
    ``gone``, ``changed`` or ``same``; what differs is null for an id that only one list has.
    """

    def facts(listed: DataFrame, is_new: bool) -> DataFrame:
        genres = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda g: F.struct(F.lit("genre").alias("kind"), g.alias("value")))
        title = F.array(F.struct(F.lit("title").alias("kind"), F.col("title").alias("value")))
        return listed.select("movie_id", F.explode(F.concat(title, genres)).alias("_f")).select(
            "movie_id", "_f.*", F.lit(is_new).alias("_new")
        )

    values = facts(old, False).unionByName(facts(new, True)).groupBy("movie_id", "kind", "value").agg(
        F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new")
    )
    one_sided = F.col("value").isNotNull() & (F.col("_in_old") != F.col("_in_new"))
    per_movie = values.groupBy("movie_id").agg(
        F.bool_or("_in_old").alias("_in_old"),
        F.bool_or("_in_new").alias("_in_new"),
        F.bool_or((F.col("kind") == "title") & one_sided).alias("_title"),
        F.bool_or((F.col("kind") == "genre") & one_sided).alias("_genres"),
    )
    both = F.col("_in_old") & F.col("_in_new")
    change = (
        F.when(~F.col("_in_old"), "new").when(~F.col("_in_new"), "gone")
        .when(F.col("_title") | F.col("_genres"), "changed").otherwise("same")
    )
    return per_movie.select(
        "movie_id", change.alias("change"), F.when(both, F.col("_title")).alias("title_differs"),
        F.when(both, F.col("_genres")).alias("genres_differ"),
    )
