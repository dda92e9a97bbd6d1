"""Loading the stored Parquet relations by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The relations the jobs read, one Parquet file or folder each.
RELATIONS = (
    "movies",
    "ratings",
    "trips",
    "videos",
    "employees",
    "products",
    "product_codes",
    "matrix_cells",
    "text_lines",
    "star_ratings",
    "log_lines",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of relation ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored relation; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Cells ``[i, j, v]`` of the matrix stored under file name ``name``."""
    cells = read_table(spark, data_dir, "matrix_cells")
    return cells.where(cells.matrix == name).select("i", "j", "v")


def file_system(spark: SparkSession, location: str):
    """A location as a Hadoop path, and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
