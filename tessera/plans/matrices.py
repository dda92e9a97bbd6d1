"""Matrix jobs over stored cells ``[matrix, i, j, v]``.

``matrix`` is the name of the file a cell came from: ``matrix_a``,
``matrix_b`` or another name. The product jobs select their two inputs by
exact name; the addition job takes every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.matrix import matrix_add, matrix_multiply
from tessera.operators.ranking import sort_by_key
from tessera.operators.relational import product_by
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.sinks import read_sorted_text, read_text_lines, write_sorted_text, write_text
from tessera.sources.tables import read_table


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def named(cells: DataFrame, name: str) -> DataFrame:
    """Cells of the matrix stored under file name ``name``."""
    return cells.where(F.col("matrix") == name).select("i", "j", "v")


def add_all_files(cells: DataFrame) -> DataFrame:
    """Cell-wise sum over every file."""
    return matrix_add(cells.select("i", "j", "v"))


SUMMED_SQL = "SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_cells WHERE matrix = '{m}' GROUP BY i, j"
MATRIX_ADD_FILES_SQL = "SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_cells GROUP BY i, j"


def matrix_add_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_all_files(_cells(spark, data_dir))


def run_matrix_add_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``i,j``, a tab, ``v`` lines; replaces the folder."""
    result = matrix_add_files_query(spark, data_dir)
    write_text(result, output_dir, "cell_tab_value", mode="overwrite")
    return result


def matrix_add_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """matrix_a + matrix_b."""
    cells = _cells(spark, data_dir)
    return matrix_add(named(cells, "matrix_a"), named(cells, "matrix_b"))


MATRIX_ADD_SQL = """
SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_cells WHERE matrix IN ('matrix_a', 'matrix_b') GROUP BY i, j
"""


def _product_sql(left: str, right: str) -> str:
    return f"""
SELECT a.i, b.j, CAST(sum(CAST(a.v AS HUGEINT) * b.v) AS BIGINT) AS v
FROM ({left}) a JOIN ({right}) b ON a.j = b.i GROUP BY a.i, b.j
"""


def matrix_multiply_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """matrix_a x matrix_b; other files take no part."""
    cells = _cells(spark, data_dir)
    return matrix_multiply(named(cells, "matrix_a"), named(cells, "matrix_b"))


MATRIX_MULTIPLY_FILES_SQL = _product_sql(SUMMED_SQL.format(m="matrix_a"), SUMMED_SQL.format(m="matrix_b"))


def run_matrix_multiply_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``i,j``, a tab, ``v`` lines of matrix_a x matrix_b; replaces the folder."""
    result = matrix_multiply_files_query(spark, data_dir)
    write_text(result, output_dir, "cell_tab_value", mode="overwrite")
    return result


def matrix_multiply_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """matrix_c x matrix_b."""
    cells = _cells(spark, data_dir)
    return matrix_multiply(named(cells, "matrix_c"), named(cells, "matrix_b"))


MATRIX_MULTIPLY_SQL = _product_sql(SUMMED_SQL.format(m="matrix_c"), SUMMED_SQL.format(m="matrix_b"))


def matrix_chain_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """(matrix_a + matrix_c) x matrix_b: the sum is stored once, as the product reads it more than once."""
    ensure_checkpoint_dir(spark)
    cells = _cells(spark, data_dir)
    total = matrix_add(named(cells, "matrix_a"), named(cells, "matrix_c")).checkpoint()
    return matrix_multiply(total, named(cells, "matrix_b"))


MATRIX_CHAIN_PRODUCT_SQL = _product_sql(
    "SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM matrix_cells WHERE matrix IN ('matrix_a', 'matrix_c') GROUP BY i, j",
    SUMMED_SQL.format(m="matrix_b"),
)


def cell_products(cells: DataFrame) -> DataFrame:
    """Exact 64-bit product of the values recorded at each position."""
    return product_by(cells, ["i", "j"], "v")


def agg_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_products(named(_cells(spark, data_dir), "matrix_b"))


AGG_PRODUCT_SQL = """
SELECT i, j, CAST(CASE WHEN bool_or(v = 0) THEN 0
                       ELSE (CASE WHEN sum(CASE WHEN v < 0 THEN 1 ELSE 0 END) % 2 = 1 THEN -1 ELSE 1 END)
                            * CAST(round(exp(sum(ln(abs(v))))) AS HUGEINT) END AS BIGINT) AS v
FROM matrix_cells WHERE matrix = 'matrix_b' GROUP BY i, j
"""


def sorted_by_key(cells: DataFrame) -> DataFrame:
    """Cells ordered by the bytes of their rendered key ``i,j``, with 1-based ``pos``."""
    return sort_by_key(cells.select("i", "j", "v"), ["i", "j"], ",").select("pos", "i", "j", "v")


SORT_BY_KEY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(CAST(i AS VARCHAR) || ',' || CAST(j AS VARCHAR) AS BLOB)) AS BIGINT) AS pos,
       i, j, v
FROM ({MATRIX_ADD_FILES_SQL})
ORDER BY pos
"""


def sort_by_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_by_key(matrix_add_files_query(spark, data_dir))


def sink_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix sum as text into a new folder and read the lines back."""
    out = work_dir(spark, "matrix_sum_text")
    write_text(matrix_add_files_query(spark, data_dir), out, "cell_tab_value", mode="errorifexists")
    return read_text_lines(spark, out)


SINK_TEXT_SQL = f"""
SELECT CAST(i AS VARCHAR) || ',' || CAST(j AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line
FROM ({MATRIX_ADD_FILES_SQL})
"""


LINES_PER_FILE = 1_000_000
LEAST_FILES = 8


def run_matrix_add_sorted(spark: SparkSession, data_dir: str, output_dir: str, mode: str = "errorifexists") -> None:
    """Write the sum of every matrix file as ``i,j``, a tab, ``v`` lines, ordered by the bytes of ``i,j``.

    The files, read in the order of their names, form one sorted list. ``mode`` is ``errorifexists`` or ``overwrite``.
    """
    cells = matrix_add_files_query(spark, data_dir)
    key = F.concat_ws(",", F.col("i").cast("string"), F.col("j").cast("string"))
    files = max(LEAST_FILES, -(-_cells(spark, data_dir).count() // LINES_PER_FILE))
    write_sorted_text(cells, output_dir, "cell_tab_value", [key], files, mode)


MATRIX_ADD_SORTED_TEXT_SQL = f"""
SELECT pos, CAST(i AS VARCHAR) || ',' || CAST(j AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line FROM ({SORT_BY_KEY_SQL})
"""


def matrix_add_sorted_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted matrix sum into a new folder and read it back, each line with its place in the whole."""
    out = work_dir(spark, "matrix_sum_sorted")
    run_matrix_add_sorted(spark, data_dir, out)
    return read_sorted_text(spark, out)
