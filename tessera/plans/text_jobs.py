"""End-to-end jobs from raw text lines to results.

Each job takes a lines relation ``[path, file_name, line_no, value]``, either
read from a folder of text files with :func:`tessera.sources.lines.read_lines`
or stored as the ``text_lines`` table, tells its relations apart by file
name, parses them with the fixed schemas of :mod:`tessera.sources.ingest`
and runs the same plan as the table-based job. Bad lines are set aside with
their path, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.functions.text import split_fields, tokens, trim_all
from tessera.operators.matrix import matrix_add, matrix_multiply
from tessera.operators.ranking import top_k
from tessera.operators.relational import at_least
from tessera.operators.tiles import matrix_multiply_all
from tessera.plans.movies import genre_counts, movie_list_changes, top_rated_in_genre
from tessera.plans.products import product_descriptions
from tessera.plans.staff import HIGH_EARNER_BOUND
from tessera.plans.trips import LENIENT_DATE_SQL, WEEKDAY_SQL, weekday_trips, weekday_trips_lenient
from tessera.plans.videos import top_categories
from tessera.sources.ingest import (
    QUARANTINE_COLUMNS,
    Ingested,
    parse_codes,
    parse_employees,
    parse_matrix,
    parse_movies,
    parse_products,
    parse_ratings,
    parse_trips,
    parse_videos,
)
from tessera.sources.lines import assign_relations, lines_containing, lines_named, read_lines
from tessera.sources.sinks import write_text
from tessera.sources.tables import read_table

# ---------------------------------------------------------------- reference SQL pieces

# Text with every character up to U+0020 removed from both ends.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
# A base-10 integer that fits in 64 bits, after trimming.
_IS_LONG = (
    "(regexp_full_match(" + _TRIM + ", '[+-]?[0-9]+') AND TRY_CAST(" + _TRIM + " AS BIGINT) IS NOT NULL)"
)
# A decimal number, after trimming.
_IS_DOUBLE = "regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
# Non-empty pieces between single-character separators.
_TOKENS = "list_filter(string_split({x}, '{sep}'), lambda t: t <> '')"


def _sql_long(x: str) -> str:
    return _IS_LONG.format(x=x)


def _sql_double(x: str) -> str:
    return _IS_DOUBLE.format(x=x)


def _sql_trim(x: str) -> str:
    return _TRIM.format(x=x)


def _text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


# ---------------------------------------------------------------- line-level functions


def relation_labels(lines: DataFrame) -> DataFrame:
    """Each line labelled with its relation under the three file-naming rule sets."""
    return assign_relations(lines)


SCAN_BY_FILENAME_SQL = """
SELECT 'movies_ratings' AS rule_set, CASE WHEN contains(file_name, 'movies.dat') THEN 'movies' ELSE 'ratings' END
       AS relation, path, line_no FROM text_lines
UNION ALL
SELECT 'products_codes', CASE WHEN contains(file_name, 'relation_a') THEN 'products' ELSE 'codes' END, path, line_no
FROM text_lines
UNION ALL
SELECT 'matrices', CASE WHEN file_name = 'matrix_a' THEN 'a' ELSE 'b' END, path, line_no FROM text_lines
WHERE file_name IN ('matrix_a', 'matrix_b')
"""


def scan_by_filename_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return relation_labels(_text_lines(spark, data_dir))


def movie_line_fields(lines: DataFrame) -> DataFrame:
    """Movie-list lines split on the literal ``::``; trailing empty fields removed."""
    return lines_containing(lines, "movies.dat").select(
        "path", "line_no", split_fields("value", "::").alias("fields")
    )


FN_SPLIT_SQL = """
WITH s AS (SELECT path, line_no, value, string_split(value, '::') AS f FROM text_lines
           WHERE contains(file_name, 'movies.dat'))
SELECT path, line_no,
       CASE WHEN NOT contains(value, '::') THEN [value]
            ELSE list_slice(f, 1, len(f) - coalesce(nullif(list_position(list_reverse(list_transform(f, lambda t: t <> '')), true), 0), len(f) + 1) + 1)
       END AS fields
FROM s
"""


def fn_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_line_fields(_text_lines(spark, data_dir))


def video_line_tokens(lines: DataFrame) -> DataFrame:
    """Video lines tokenised on the pipe, empty pieces dropped."""
    return lines_named(lines, "videos.txt").select("path", "line_no", tokens("value", "|").alias("tokens"))


FN_TOKENS_SQL = f"""
SELECT path, line_no, {_TOKENS.format(x='value', sep='|')} AS tokens FROM text_lines WHERE file_name = 'videos.txt'
"""


def fn_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return video_line_tokens(_text_lines(spark, data_dir))


def staff_line_fields(lines: DataFrame) -> DataFrame:
    """Staff lines tokenised on the pipe, each token trimmed of U+0000..U+0020."""
    return lines_named(lines, "employees.txt").select(
        "path", "line_no", trim_all(tokens("value", "|")).alias("fields")
    )


FN_TRIM_FIELD_SQL = f"""
SELECT path, line_no, list_transform({_TOKENS.format(x='value', sep='|')}, lambda t: {_sql_trim('t')}) AS fields
FROM text_lines WHERE file_name = 'employees.txt'
"""


def fn_trim_field_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_line_fields(_text_lines(spark, data_dir))


def staff_lines_with_fields(lines: DataFrame, n: int = 4) -> DataFrame:
    """Staff lines with at least ``n`` non-empty pipe-separated fields, unchanged."""
    staff = lines_named(lines, "employees.txt")
    return staff.where(F.size(tokens("value", "|")) >= n).select("path", "line_no", "value")


FILTER_MIN_FIELDS_SQL = f"""
SELECT path, line_no, value FROM text_lines
WHERE file_name = 'employees.txt' AND len({_TOKENS.format(x='value', sep='|')}) >= 4
"""


def filter_min_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_lines_with_fields(_text_lines(spark, data_dir))


# ---------------------------------------------------------------- ingest jobs


def run_ingest(ingested: Ingested, target_dir: str, quarantine_dir: str) -> int:
    """Write the good rows and the quarantined lines as Parquet tables; return the bad count."""
    ingested.good.write.mode("overwrite").parquet(target_dir)
    ingested.bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_dir)
    return ingested.bad.sparkSession.read.parquet(quarantine_dir).count()


def ingest_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_movies(_text_lines(spark, data_dir)).good


INGEST_MOVIES_SQL = f"""
WITH s AS (SELECT path, line_no, string_split(value, '::') AS f FROM text_lines WHERE contains(file_name, 'movies.dat'))
SELECT path, line_no, CAST({_sql_trim('f[1]')} AS BIGINT) AS movie_id, f[2] AS title,
       {_TOKENS.format(x='f[3]', sep='|')} AS genres
FROM s WHERE len(f) >= 3 AND {_sql_long('f[1]')}
"""


def ingest_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(_text_lines(spark, data_dir)).good


INGEST_RATINGS_SQL = f"""
WITH s AS (SELECT path, line_no, value, string_split(value, '::') AS f0 FROM text_lines WHERE file_name = 'ratings.dat'),
k AS (SELECT path, line_no,
        list_transform(
          CASE WHEN NOT contains(value, '::') THEN [value]
               ELSE list_slice(f0, 1, len(f0) - coalesce(nullif(list_position(list_reverse(list_transform(f0, lambda t: t <> '')), true), 0), len(f0) + 1) + 1)
          END, lambda t: {_sql_trim('t')}) AS f
      FROM s)
SELECT path, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
       CASE WHEN len(f) >= 4 AND {_sql_long('f[4]')} THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at
FROM k WHERE len(f) >= 3 AND {_sql_long('f[1]')} AND {_sql_long('f[2]')} AND {_sql_double('f[3]')}
"""


def ingest_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trips(_text_lines(spark, data_dir)).good


INGEST_TRIPS_SQL = f"""
WITH s AS (SELECT path, line_no, {_TOKENS.format(x='value', sep=',')} AS f FROM text_lines WHERE file_name = 'trips.csv')
SELECT path, line_no, f[1] AS base, f[2] AS trip_date, CAST({_sql_trim('f[3]')} AS BIGINT) AS vehicles,
       CAST({_sql_trim('f[4]')} AS BIGINT) AS trips
FROM s WHERE len(f) >= 4 AND {_sql_long('f[3]')} AND {_sql_long('f[4]')}
"""


def ingest_videos_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_videos(_text_lines(spark, data_dir)).good


INGEST_VIDEOS_SQL = f"""
WITH s AS (SELECT path, line_no, {_TOKENS.format(x='value', sep='|')} AS f FROM text_lines WHERE file_name = 'videos.txt')
SELECT path, line_no, f[1] AS video_id, f[2] AS uploader, CAST({_sql_trim('f[3]')} AS BIGINT) AS age, f[4] AS category,
       CAST({_sql_trim('f[5]')} AS BIGINT) AS length, CAST({_sql_trim('f[6]')} AS BIGINT) AS views,
       CAST({_sql_trim('f[7]')} AS DOUBLE) AS rate
FROM s WHERE len(f) >= 7 AND {_sql_long('f[3]')} AND {_sql_long('f[5]')} AND {_sql_long('f[6]')} AND {_sql_double('f[7]')}
"""


def ingest_employees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_employees(_text_lines(spark, data_dir)).good


INGEST_EMPLOYEES_SQL = f"""
WITH s AS (SELECT path, line_no, list_transform({_TOKENS.format(x='value', sep='|')}, lambda t: {_sql_trim('t')}) AS f
           FROM text_lines WHERE file_name = 'employees.txt')
SELECT path, line_no, CAST(f[1] AS BIGINT) AS emp_id, f[2] AS dept_id, CAST(f[3] AS BIGINT) AS salary, f[4] AS emp_info
FROM s WHERE len(f) >= 4 AND {_sql_long('f[1]')} AND {_sql_long('f[3]')}
"""


def ingest_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_products(_text_lines(spark, data_dir)).good


INGEST_PRODUCTS_SQL = f"""
WITH s AS (SELECT path, line_no, {_TOKENS.format(x='value', sep='|')} AS f FROM text_lines
           WHERE contains(file_name, 'relation_a'))
SELECT path, line_no, f[1] AS product_id, f[2] AS price, f[3] AS code FROM s WHERE len(f) >= 3
"""


def ingest_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_codes(_text_lines(spark, data_dir)).good


INGEST_CODES_SQL = f"""
WITH s AS (SELECT path, line_no, {_TOKENS.format(x='value', sep='|')} AS f FROM text_lines WHERE file_name = 'relation_b')
SELECT path, line_no, f[1] AS code, f[2] AS description FROM s WHERE len(f) >= 2
"""


def scan_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_matrix(_text_lines(spark, data_dir)).good


_MATRIX_CELLS_SQL = """
WITH s AS (SELECT path, line_no, file_name, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS f FROM text_lines
           WHERE starts_with(file_name, 'matrix_'))
SELECT path, line_no, file_name AS matrix, CAST(f[1] AS BIGINT) AS i, CAST(f[2] AS BIGINT) AS j, CAST(f[3] AS BIGINT) AS v
FROM s WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""
SCAN_MATRIX_SQL = _MATRIX_CELLS_SQL


# ---------------------------------------------------------------- end-to-end text pipelines


def movies_from_lines(lines: DataFrame, on_bad: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Parsed movie lines as a ``[movie_id, title, genres]`` movie list, and the bad lines."""
    ingested = parse_movies(lines, on_bad)
    movies = ingested.good.select("movie_id", "title", F.array_join("genres", "|").alias("genres"))
    return movies, ingested.bad


def genre_counts_from_lines(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    return genre_counts(movies_from_lines(lines, on_bad)[0])


GENRE_COUNTS_TEXT_SQL = f"""
SELECT genre, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(genres) AS genre FROM ({INGEST_MOVIES_SQL}))
GROUP BY genre
"""


def genre_counts_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_counts_from_lines(_text_lines(spark, data_dir))


def run_genre_counts_text(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str, on_bad: str = "drop"
) -> DataFrame:
    """Genre counts from movie-list text files under ``input_dir``.

    Writes ``genre``, a tab, the count, replacing ``output_dir``; bad lines
    go to a Parquet quarantine table with path, line number and value.
    """
    lines = read_lines(spark, input_dir)
    movies, bad = movies_from_lines(lines, on_bad)
    result = genre_counts(movies)
    write_text(result, output_dir, "genre_tab_count", mode="overwrite")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return result


def trips_from_lines(
    lines: DataFrame, strict_dates: bool = True, on_bad: str = "drop"
) -> tuple[DataFrame, DataFrame]:
    """Parsed report lines and the bad lines; with strict dates a bad date makes a line bad.

    In fail mode the first bad line, or with strict dates the first invalid
    date, fails the job.
    """
    ingested = parse_trips(lines, on_bad=on_bad, keep_empty=not strict_dates)
    good, bad = ingested.good, ingested.bad
    if strict_dates:
        dated = good.withColumn("_ok", parse_date("trip_date").isNotNull())
        if on_bad == "fail":
            guard = F.when(
                ~F.col("_ok"),
                F.raise_error(F.concat(F.lit("invalid trip date: "), F.coalesce(F.col("trip_date"), F.lit("null")))),
            ).otherwise(F.lit(True))
            dated = dated.where(guard.cast("boolean"))
        bad = bad.unionByName(
            dated.where(~F.col("_ok")).join(lines.select("path", "line_no", "value"), ["path", "line_no"])
            .select("path", "line_no", "value", F.lit("invalid date").alias("reason"))
        )
        good = dated.where("_ok").drop("_ok")
    return good, bad


def weekday_trips_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = trips_from_lines(_text_lines(spark, data_dir), strict_dates=True)
    return weekday_trips(good)


WEEKDAY_TRIPS_TEXT_SQL = f"""
SELECT base, ['MON','TUE','WED','THR','FRI','SAT','SUN'][isodow(d)] AS day, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM (SELECT *, CASE WHEN regexp_full_match(trip_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     THEN try_strptime(trip_date, '%m/%d/%Y')::DATE END AS d FROM ({INGEST_TRIPS_SQL}))
WHERE d IS NOT NULL GROUP BY base, day
"""


def run_weekday_trips_text(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str, on_bad: str = "drop"
) -> DataFrame:
    """Weekday trip totals from report text files: ``base,DAY``, a tab, ``trips,vehicles``."""
    good, bad = trips_from_lines(read_lines(spark, input_dir), strict_dates=True, on_bad=on_bad)
    result = weekday_trips(good)
    write_text(result, output_dir, "base_day_tab_totals", mode="overwrite")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return result


def weekday_trips_lenient_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = trips_from_lines(_text_lines(spark, data_dir), strict_dates=False)
    return weekday_trips_lenient(good)


WEEKDAY_TRIPS_LENIENT_TEXT_SQL = f"""
WITH s AS (SELECT string_split(value, ',') AS f FROM text_lines WHERE file_name = 'trips.csv'),
g AS (SELECT f[1] AS base, f[2] AS trip_date, CAST({_sql_trim('f[3]')} AS BIGINT) AS vehicles,
             CAST({_sql_trim('f[4]')} AS BIGINT) AS trips
      FROM s WHERE len(f) >= 4 AND {_sql_long('f[3]')} AND {_sql_long('f[4]')})
SELECT base, coalesce({WEEKDAY_SQL.format(d=LENIENT_DATE_SQL)}, '') AS day, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM g GROUP BY base, day
"""


UNION_INPUTS_SQL = f"""
SELECT 'table' AS source, base, trip_date, vehicles, trips FROM trips
UNION ALL
SELECT 'text' AS source, base, trip_date, vehicles, trips FROM ({INGEST_TRIPS_SQL})
"""


def run_weekday_trips_lenient_text(
    spark: SparkSession, input_dir: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Lenient weekday totals from report text files: ``(base,DAY,trips,vehicles)``; refuses an existing folder."""
    good, bad = trips_from_lines(read_lines(spark, input_dir), strict_dates=False)
    result = weekday_trips_lenient(good)
    write_text(result, output_dir, "base_day_tuple", mode="errorifexists")
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return result


def top_rated_in_genre_from_lines(
    lines: DataFrame, k: int = 10, genre: str = "Fantasy", on_bad: str = "drop"
) -> DataFrame:
    """Top-k movies of a genre from movie-list and rating-log lines, told apart by file name."""
    movies, _ = movies_from_lines(lines, on_bad)
    ratings = parse_ratings(lines, on_bad).good.select("user_id", "movie_id", "rating", "rated_at")
    return top_rated_in_genre(movies, ratings, k=k, genre=genre)


def top_rated_in_genre_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_in_genre_from_lines(_text_lines(spark, data_dir))


TOP_RATED_IN_GENRE_TEXT_SQL = f"""
SELECT * FROM (WITH m AS ({INGEST_MOVIES_SQL}), r AS ({INGEST_RATINGS_SQL}),
ids AS (SELECT DISTINCT movie_id FROM m WHERE list_contains(genres, 'Fantasy')),
titles AS (SELECT movie_id, max(title) AS title FROM m GROUP BY movie_id),
per_movie AS (SELECT movie_id, avg(rating) AS avg_rating FROM r GROUP BY movie_id HAVING count(rating) > 0)
SELECT i.movie_id, t.title, p.avg_rating
FROM ids i JOIN titles t ON i.movie_id = t.movie_id JOIN per_movie p ON p.movie_id = i.movie_id
ORDER BY round(p.avg_rating, 6) DESC, i.movie_id LIMIT 10
) ORDER BY round(avg_rating, 6) ASC, movie_id DESC
"""


def top_categories_from_lines(lines: DataFrame, k: int = 5, on_bad: str = "drop") -> DataFrame:
    return top_categories(parse_videos(lines, on_bad).good, k)


def top_categories_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories_from_lines(_text_lines(spark, data_dir))


TOP_CATEGORIES_TEXT_SQL = f"""
SELECT * FROM (SELECT category, avg(rate) AS avg_rating FROM ({INGEST_VIDEOS_SQL}) GROUP BY category HAVING count(rate) > 0
ORDER BY round(avg(rate), 6) DESC, category ASC NULLS LAST LIMIT 5
) ORDER BY round(avg_rating, 6) ASC, category DESC NULLS FIRST
"""


def high_earners_from_lines(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Staff at or above 3,500,000 from staff lines, as id and salary.

    Short lines are skipped; a non-numeric id or salary is quarantined, or
    fails the job in fail mode.
    """
    staff = parse_employees(lines, on_bad).good
    return at_least(staff, "salary", HIGH_EARNER_BOUND).select("emp_id", "salary")


def high_earners_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_earners_from_lines(_text_lines(spark, data_dir))


HIGH_EARNERS_TEXT_SQL = f"""
SELECT emp_id, salary FROM ({INGEST_EMPLOYEES_SQL}) WHERE salary >= 3500000
"""


def top_earners_from_lines(lines: DataFrame, k: int = 3, on_bad: str = "drop") -> DataFrame:
    """The k best-paid distinct parsed staff records, in ascending order of salary."""
    staff = parse_employees(lines, on_bad).good.select("emp_id", "dept_id", "salary", "emp_info")
    return top_k(staff, k, "salary", tie_break=["emp_id", "dept_id", "emp_info"], distinct=True)


def top_earners_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners_from_lines(_text_lines(spark, data_dir))


TOP_EARNERS_TEXT_SQL = f"""
SELECT * FROM (SELECT * FROM (SELECT DISTINCT emp_id, dept_id, salary, emp_info FROM ({INGEST_EMPLOYEES_SQL}))
ORDER BY salary DESC, emp_id, dept_id, emp_info LIMIT 3
) ORDER BY salary ASC, emp_id DESC, dept_id DESC, emp_info DESC
"""


def product_descriptions_from_lines(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    products = parse_products(lines, on_bad).good
    codes = parse_codes(lines, on_bad).good
    return product_descriptions(products, codes)


def product_descriptions_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_descriptions_from_lines(_text_lines(spark, data_dir))


PRODUCT_DESCRIPTIONS_TEXT_SQL = f"""
SELECT p.product_id, p.price, coalesce(c.description, '') AS description
FROM ({INGEST_PRODUCTS_SQL}) p
LEFT JOIN (SELECT code, max(description) AS description FROM ({INGEST_CODES_SQL}) GROUP BY code) c ON p.code = c.code
"""


def matrix_add_from_lines(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    return matrix_add(parse_matrix(lines, on_bad).good)


def matrix_add_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_add_from_lines(_text_lines(spark, data_dir))


MATRIX_ADD_TEXT_SQL = f"SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM ({_MATRIX_CELLS_SQL}) GROUP BY i, j"


def matrix_multiply_from_lines(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    cells = parse_matrix(lines, on_bad, names=["matrix_a", "matrix_b"]).good
    a = cells.where(F.col("matrix") == "matrix_a")
    b = cells.where(F.col("matrix") == "matrix_b")
    return matrix_multiply(a, b)


def matrix_multiply_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_multiply_from_lines(_text_lines(spark, data_dir))


MATRIX_MULTIPLY_TEXT_SQL = f"""
WITH c AS ({_MATRIX_CELLS_SQL}),
a AS (SELECT i, j, sum(v) AS v FROM c WHERE matrix = 'matrix_a' GROUP BY i, j),
b AS (SELECT i, j, sum(v) AS v FROM c WHERE matrix = 'matrix_b' GROUP BY i, j)
SELECT a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v FROM a JOIN b ON a.j = b.i GROUP BY a.i, b.j
"""


def matrix_multiply_all_from_lines(lines: DataFrame, shape: tuple[int, int] | None = None) -> DataFrame:
    """The product of the files ``matrix_a`` and ``matrix_b`` with every cell present, zeros included."""
    a, b = (parse_matrix(lines, names=[name]).good for name in ("matrix_a", "matrix_b"))
    return matrix_multiply_all(a, b, shape)


def run_matrix_multiply_all_text(
    spark: SparkSession, input_dir: str, output_dir: str, shape: tuple[int, int] | None = None
) -> DataFrame:
    """Write ``i,j``, a tab, ``v`` for every cell of the product of the files under ``input_dir``; replaces the folder."""
    result = matrix_multiply_all_from_lines(read_lines(spark, input_dir), shape)
    write_text(result, output_dir, "cell_tab_value", mode="overwrite")
    return result


MATRIX_MULTIPLY_ALL_CELLS_SQL = f"""
WITH c AS ({_MATRIX_CELLS_SQL}), p AS ({MATRIX_MULTIPLY_TEXT_SQL})
SELECT a.i, b.j, coalesce(p.v, 0) AS v
FROM (SELECT DISTINCT i FROM c WHERE matrix = 'matrix_a') a CROSS JOIN (SELECT DISTINCT j FROM c WHERE matrix = 'matrix_b') b
LEFT JOIN p ON p.i = a.i AND p.j = b.j
"""


def matrix_multiply_all_cells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_multiply_all_from_lines(_text_lines(spark, data_dir))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that its relation's parser sets aside, with the relation and the reason."""
    parsers = {
        "movies": parse_movies,
        "ratings": parse_ratings,
        "trips": parse_trips,
        "videos": parse_videos,
        "employees": parse_employees,
        "products": parse_products,
        "codes": parse_codes,
        "matrices": parse_matrix,
    }
    parts = [parse(lines).bad.withColumn("relation", F.lit(name)) for name, parse in parsers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("relation", *QUARANTINE_COLUMNS)


def run_text_pipeline_outputs(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Run the text-to-text jobs that need no parameters over one input folder.

    Each result goes to a subfolder of ``output_dir`` named after the job, and
    the bad lines of every relation to a Parquet quarantine table in
    ``output_dir/_quarantine``.
    """
    lines = read_lines(spark, input_dir)
    bad_lines(lines).write.mode("overwrite").parquet(f"{output_dir}/_quarantine")
    results = {
        "top_rated_in_genre": (top_rated_in_genre_from_lines(lines), "title_tab_mean"),
        "top_categories": (top_categories_from_lines(lines), "category_tab_mean"),
        "high_earners": (high_earners_from_lines(lines), "id_salary_tab"),
        "top_earners": (top_earners_from_lines(lines), "staff_record"),
        "product_descriptions": (product_descriptions_from_lines(lines), "product_tab_price_description"),
        "matrix_add": (matrix_add_from_lines(lines), "cell_tab_value"),
        "matrix_multiply": (matrix_multiply_from_lines(lines), "cell_tab_value"),
    }
    for name, (df, layout) in results.items():
        write_text(df, f"{output_dir}/{name}", layout, mode="overwrite")
    return {name: df for name, (df, _) in results.items()}


# Text-to-text jobs over a folder of raw files: (result from lines and k, layout,
# write mode, and a function giving the order of the written lines, or None
# for any order).
TEXT_JOBS = {
    "genre_counts": (lambda lines, k, bad: genre_counts_from_lines(lines, bad), "genre_tab_count", "overwrite", None),
    "genre_counts_space_layout": (
        lambda lines, k, bad: genre_counts_from_lines(lines, bad), "genre_space_count", "errorifexists", None
    ),
    "weekday_trips": (
        lambda lines, k, bad: weekday_trips(trips_from_lines(lines, strict_dates=True, on_bad=bad)[0]),
        "base_day_tab_totals", "overwrite", None,
    ),
    "weekday_trips_lenient": (
        lambda lines, k, bad: weekday_trips_lenient(trips_from_lines(lines, strict_dates=False, on_bad=bad)[0]),
        "base_day_tuple", "errorifexists", None,
    ),
    "top_rated_in_genre": (
        lambda lines, k, bad: top_rated_in_genre_from_lines(lines, 10 if k is None else k, on_bad=bad),
        "title_tab_mean", "overwrite", lambda: [F.round("avg_rating", 6).asc(), F.col("movie_id").desc()],
    ),
    "top_categories": (
        lambda lines, k, bad: top_categories_from_lines(lines, 5 if k is None else k, on_bad=bad),
        "category_tab_mean", "overwrite",
        lambda: [F.round("avg_rating", 6).asc(), F.col("category").desc_nulls_first()],
    ),
    "high_earners": (lambda lines, k, bad: high_earners_from_lines(lines, bad), "id_salary_tab", "overwrite", None),
    "top_earners": (
        lambda lines, k, bad: top_earners_from_lines(lines, 3 if k is None else k, on_bad=bad),
        "staff_record", "overwrite", lambda: [F.col("salary").asc(), F.col("emp_id").desc()],
    ),
    "product_descriptions": (
        lambda lines, k, bad: product_descriptions_from_lines(lines, on_bad=bad),
        "product_tab_price_description", "overwrite", None,
    ),
    "matrix_add": (lambda lines, k, bad: matrix_add_from_lines(lines, on_bad=bad), "cell_tab_value", "overwrite", None),
    "matrix_multiply": (
        lambda lines, k, bad: matrix_multiply_from_lines(lines, on_bad=bad), "cell_tab_value", "overwrite", None
    ),
}


def run_text_job(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    k: int | None = None,
    quarantine_dir: str | None = None,
    on_bad: str = "drop",
) -> DataFrame:
    """Run one of :data:`TEXT_JOBS` from the raw files under ``input_dir`` to text in ``output_dir``.

    Bad input lines go to a Parquet quarantine table when ``quarantine_dir``
    is given; with ``on_bad="fail"`` the first bad line fails the job.
    """
    compute, layout, mode, order_by = TEXT_JOBS[job]
    lines = read_lines(spark, input_dir)
    result = compute(lines, k, on_bad)
    write_text(result, output_dir, layout, mode=mode, order_by=order_by() if order_by else None)
    if quarantine_dir is not None:
        bad = bad_lines(lines)
        if job == "weekday_trips":
            undated = trips_from_lines(lines)[1].where(F.col("reason") == "invalid date")
            bad = bad.unionByName(undated.withColumn("relation", F.lit("trips")))
        bad.write.mode("overwrite").parquet(quarantine_dir)
    return result


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` with path, base name and 1-based line number."""
    return read_lines(spark, folder)


MOVIE_LIST_CHANGES_SQL = f"""
WITH new_list AS ({INGEST_MOVIES_SQL}),
old_list AS (SELECT movie_id, title, {_TOKENS.format(x="coalesce(genres, '')", sep='|')} AS genres FROM movies),
n AS (SELECT movie_id, list_sort(list_distinct(list(title))) AS t, list_sort(list_distinct(flatten(list(genres)))) AS g
      FROM new_list GROUP BY movie_id),
o AS (SELECT movie_id, list_sort(list_distinct(list(title))) AS t, list_sort(list_distinct(flatten(list(genres)))) AS g
      FROM old_list GROUP BY movie_id)
SELECT coalesce(o.movie_id, n.movie_id) AS movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'new' WHEN n.movie_id IS NULL THEN 'gone'
            WHEN o.t <> n.t OR o.g <> n.g THEN 'changed' ELSE 'same' END AS change,
       o.t <> n.t AS title_differs, o.g <> n.g AS genres_differ
FROM o FULL JOIN n ON o.movie_id = n.movie_id
"""


def movie_list_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored movie list beside the one in newly arrived text files."""
    old = read_table(spark, data_dir, "movies").select("movie_id", "title", tokens("genres", "|").alias("genres"))
    return movie_list_changes(old, parse_movies(_text_lines(spark, data_dir)).good)
