"""Loading a folder of mixed raw text files into typed tables in one run.

A file's name says which relation it belongs to. The lines are read once and
laid out by relation, so that each parser afterwards reads its own files
only. Typed tables and quarantine are written as versions: loading a folder
again leaves one copy of every row, and a stopped load leaves the last complete one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import text_jobs
from tessera.session import work_dir
from tessera.sources.ingest import (
    QUARANTINE_COLUMNS,
    parse_codes,
    parse_employees,
    parse_matrix,
    parse_movies,
    parse_products,
    parse_ratings,
    parse_trips,
    parse_videos,
)
from tessera.sources.lines import LINE_COLUMNS, name_relation, read_lines
from tessera.sources.tables import read_table
from tessera.sources.versions import read_version, write_version

# Relation, file-name test and its argument; the first match wins.
FOLDER_RULES = [
    ("movies", "contains", "movies.dat"),
    ("ratings", "equals", "ratings.dat"),
    ("trips", "equals", "trips.csv"),
    ("videos", "equals", "videos.txt"),
    ("employees", "equals", "employees.txt"),
    ("products", "contains", "relation_a"),
    ("codes", "equals", "relation_b"),
    ("matrix", "starts", "matrix_"),
]
PARSERS = {
    "movies": parse_movies,
    "ratings": parse_ratings,
    "trips": parse_trips,
    "videos": parse_videos,
    "employees": parse_employees,
    "products": parse_products,
    "codes": parse_codes,
    "matrix": parse_matrix,
}


def load_lines(lines: DataFrame, target_dir: str, staging_dir: str) -> DataFrame:
    """Load a lines relation into ``<target_dir>/<relation>`` and ``<target_dir>/quarantine``; return the report.

    The report has ``[path, relation, n_lines, n_good, n_bad]`` per file. A file that no relation reads has a null relation and
    no good line; its lines are not quarantined. ``staging_dir`` must be new; it keeps the lines by relation.
    """
    spark = lines.sparkSession
    relation = F.coalesce(name_relation(F.col("file_name"), FOLDER_RULES), F.lit("none"))
    lines.select(*LINE_COLUMNS, relation.alias("relation")).write.partitionBy("relation").parquet(staging_dir)
    staged = spark.read.schema("path string, file_name string, line_no long, value string, relation string").parquet(staging_dir)

    loaded, bad = [], []
    for name, parse in PARSERS.items():
        parsed = parse(staged.where(F.col("relation") == name))
        table = write_version(parsed.good, f"{target_dir}/{name}")
        loaded.append(table.groupBy("path").agg(F.count(F.lit(1)).alias("_good")))
        bad.append(parsed.bad.select(*QUARANTINE_COLUMNS))
    write_version(reduce(DataFrame.unionByName, bad), f"{target_dir}/quarantine")

    files = staged.groupBy("path", F.nullif("relation", F.lit("none")).alias("relation")).agg(F.count(F.lit(1)).alias("n_lines"))
    n_good = F.coalesce("_good", F.lit(0).cast("long"))
    return files.join(reduce(DataFrame.unionByName, loaded), "path", "left").select(
        "path", "relation", "n_lines", n_good.alias("n_good"), (F.col("n_lines") - n_good).alias("n_bad")
    )


def load_folder(spark: SparkSession, folder: str, target_dir: str) -> DataFrame:
    """Load every text file under ``folder``; see :func:`load_lines`."""
    return load_lines(read_lines(spark, folder), target_dir, work_dir(spark, "lines_by_relation"))


def loaded_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame | None:
    """A relation of the last complete load, or ``quarantine``; None before there is one."""
    return read_version(spark, f"{target_dir}/{name}")


_GOOD_LINES_SQL = " UNION ALL ".join(
    f"SELECT path, '{name}' AS relation FROM ({sql.replace('FROM text_lines', 'FROM folder')})"
    for name, sql in [
        ("movies", text_jobs.INGEST_MOVIES_SQL),
        ("ratings", text_jobs.INGEST_RATINGS_SQL),
        ("trips", text_jobs.INGEST_TRIPS_SQL),
        ("videos", text_jobs.INGEST_VIDEOS_SQL),
        ("employees", text_jobs.INGEST_EMPLOYEES_SQL),
        ("products", text_jobs.INGEST_PRODUCTS_SQL),
        ("codes", text_jobs.INGEST_CODES_SQL),
        ("matrix", text_jobs.SCAN_MATRIX_SQL),
    ]
)

LOAD_RAW_FOLDER_SQL = f"""
WITH folder AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name, line_no, value
  FROM (SELECT path, line_no, value FROM text_lines UNION ALL SELECT path, line_no, value FROM log_lines)),
files AS (
  SELECT path, count(*) AS n_lines,
         CASE WHEN contains(file_name, 'movies.dat') THEN 'movies' WHEN file_name = 'ratings.dat' THEN 'ratings'
              WHEN file_name = 'trips.csv' THEN 'trips' WHEN file_name = 'videos.txt' THEN 'videos'
              WHEN file_name = 'employees.txt' THEN 'employees' WHEN contains(file_name, 'relation_a') THEN 'products'
              WHEN file_name = 'relation_b' THEN 'codes' WHEN starts_with(file_name, 'matrix_') THEN 'matrix' END AS relation
  FROM folder GROUP BY path, file_name),
good AS (SELECT path, relation, count(*) AS n FROM ({_GOOD_LINES_SQL}) GROUP BY path, relation)
SELECT f.path, f.relation, f.n_lines, coalesce(g.n, 0) AS n_good, f.n_lines - coalesce(g.n, 0) AS n_bad
FROM files f LEFT JOIN good g ON g.path = f.path AND g.relation = f.relation
"""


def load_raw_folder_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored raw lines and the rating log as one folder; return the report per file."""
    columns = ["path", F.substring_index("path", "/", -1).alias("file_name"), "line_no", "value"]
    texts, logs = (read_table(spark, data_dir, name).select(*columns) for name in ("text_lines", "log_lines"))
    return load_lines(texts.unionByName(logs), work_dir(spark, "loaded"), work_dir(spark, "lines_by_relation"))
