"""Staff jobs: salary selections, rankings and department statistics.

``employees`` is ``[emp_id, dept_id, salary, emp_info]``. Rows sharing an
id are exact copies, so "distinct staff rows" collapses copies; department
ids are compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import format_record, is_blank
from tessera.operators.ranking import top_k, top_k_per_group
from tessera.operators.relational import at_least, distinct_rows
from tessera.operators.sketches import approx_quantiles_by
from tessera.sources.sinks import write_text
from tessera.sources.tables import read_table

STAFF_COLUMNS = ["emp_id", "dept_id", "salary", "emp_info"]
# The salary bound of the high-earner selection, inclusive.
HIGH_EARNER_BOUND = 3_500_000


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


# Reference SQL piece: a value that is null or blank once trimmed of U+0000..U+0020.
def _blank_sql(col: str) -> str:
    return f"(trim(CAST({col} AS VARCHAR), chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR {col} IS NULL)"


def complete_rows(staff: DataFrame) -> DataFrame:
    """Rows where none of the four fields is null or blank."""
    cond = None
    for c in STAFF_COLUMNS:
        ok = ~is_blank(c)
        cond = ok if cond is None else cond & ok
    return staff.where(cond)


def high_earners(staff: DataFrame, bound: int = HIGH_EARNER_BOUND) -> DataFrame:
    """Complete staff rows earning at least ``bound``, as id and salary; a map-only job."""
    return at_least(complete_rows(staff), "salary", bound).select("emp_id", "salary")


HIGH_EARNERS_SQL = f"""
SELECT emp_id, salary FROM employees
WHERE salary >= 3500000 AND NOT {_blank_sql('emp_id')} AND NOT {_blank_sql('dept_id')}
  AND NOT {_blank_sql('salary')} AND NOT {_blank_sql('emp_info')}
"""


def high_earners_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_earners(_staff(spark, data_dir))


def run_high_earners(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``emp_id|salary`` lines, each followed by a tab; replaces the folder."""
    result = high_earners_query(spark, data_dir)
    write_text(result, output_dir, "id_salary_tab", mode="overwrite")
    return result


def top_earners(staff: DataFrame, k: int = 3) -> DataFrame:
    """The k best-paid distinct staff rows, in ascending order of salary.

    Copies are collapsed first; null salaries are not ranked; equal salaries
    go to the smaller id.
    """
    return top_k(staff.select(*STAFF_COLUMNS), k, "salary", tie_break=["emp_id", "dept_id", "emp_info"], distinct=True)


TOP_EARNERS_SQL = """
SELECT * FROM (SELECT * FROM (SELECT DISTINCT emp_id, dept_id, salary, emp_info FROM employees WHERE salary IS NOT NULL)
ORDER BY salary DESC, emp_id, dept_id NULLS LAST, emp_info NULLS LAST LIMIT 3
) ORDER BY salary ASC, emp_id DESC, dept_id DESC NULLS FIRST, emp_info DESC NULLS FIRST
"""


def top_earners_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners(_staff(spark, data_dir))


def run_top_earners(spark: SparkSession, data_dir: str, output_dir: str, k: int = 3) -> DataFrame:
    """Write ``emp_id|dept_id|salary|emp_info`` lines in ascending order of salary."""
    result = top_earners(_staff(spark, data_dir), k)
    write_text(
        result, output_dir, "staff_record", mode="overwrite",
        order_by=[F.col("salary").asc(), F.col("emp_id").desc()],
    )
    return result


def top_earners_per_dept(staff: DataFrame, k: int = 3) -> DataFrame:
    """The k best-paid distinct rows in each department; ties to the smaller id."""
    rows = distinct_rows(staff.select(*STAFF_COLUMNS)).where(
        F.col("salary").isNotNull() & F.col("dept_id").isNotNull()
    )
    ranked = top_k_per_group(rows, "dept_id", k, [F.col("salary").desc(), F.col("emp_id").asc()])
    return ranked.select("dept_id", F.col("rank").cast("int").alias("rank"), "emp_id", "salary")


TOP_EARNERS_PER_DEPT_SQL = """
SELECT dept_id, CAST(rank AS INTEGER) AS rank, emp_id, salary FROM (
  SELECT dept_id, emp_id, salary, row_number() OVER (PARTITION BY dept_id ORDER BY salary DESC, emp_id) AS rank
  FROM (SELECT DISTINCT * FROM employees) WHERE salary IS NOT NULL AND dept_id IS NOT NULL)
WHERE rank <= 3
"""


def top_earners_per_dept_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners_per_dept(_staff(spark, data_dir))


def dept_salary_stats(staff: DataFrame) -> DataFrame:
    """Per department over distinct rows: headcount, total, mean and top salary."""
    rows = distinct_rows(staff.select(*STAFF_COLUMNS))
    return rows.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.sum("salary").cast("long").alias("total_salary"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )


DEPT_SALARY_STATS_SQL = """
SELECT dept_id, CAST(count(*) AS BIGINT) AS n_staff, CAST(sum(salary) AS BIGINT) AS total_salary,
       avg(salary) AS avg_salary, max(salary) AS max_salary
FROM (SELECT DISTINCT * FROM employees) GROUP BY dept_id
"""


def dept_salary_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dept_salary_stats(_staff(spark, data_dir))


def salary_quantiles(staff: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile salary per department."""
    rows = distinct_rows(staff.select(*STAFF_COLUMNS)).where(
        F.col("dept_id").isNotNull() & F.col("salary").isNotNull()
    )
    return approx_quantiles_by(
        rows, "dept_id", "salary", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy=10_000, count_name="n_staff"
    )


def approx_salary_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_quantiles(_staff(spark, data_dir))


def distinct_staff(staff: DataFrame) -> DataFrame:
    """Identical staff rows collapsed to one."""
    return distinct_rows(staff.select(*STAFF_COLUMNS))


DISTINCT_ROWS_SQL = "SELECT DISTINCT emp_id, dept_id, salary, emp_info FROM employees"


def distinct_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_staff(_staff(spark, data_dir))


def salary_at_least(staff: DataFrame, bound: int = HIGH_EARNER_BOUND) -> DataFrame:
    """Staff rows with salary at or above ``bound``, unchanged."""
    return at_least(staff.select(*STAFF_COLUMNS), "salary", bound)


FILTER_THRESHOLD_SQL = "SELECT emp_id, dept_id, salary, emp_info FROM employees WHERE salary >= 3500000"


def filter_threshold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_at_least(_staff(spark, data_dir))


def staff_lines(staff: DataFrame) -> DataFrame:
    """Each row as a pipe-joined line; a null is written as '' so no field shifts."""
    return staff.select("emp_id", format_record(STAFF_COLUMNS, "|").alias("line"))


FN_FORMAT_RECORD_SQL = """
SELECT emp_id, coalesce(CAST(emp_id AS VARCHAR), '') || '|' || coalesce(dept_id, '') || '|'
       || coalesce(CAST(salary AS VARCHAR), '') || '|' || coalesce(emp_info, '') AS line
FROM employees
"""


def fn_format_record_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_lines(_staff(spark, data_dir))
