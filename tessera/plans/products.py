"""Product description lookup and its validations.

``products`` is ``[product_id, price, code]`` with price kept as raw text;
``product_codes`` maps ``code`` to ``description``. Codes match only as
exact strings. A code listed twice contributes its largest description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import to_double, to_long
from tessera.functions.text import trim_field
from tessera.operators.relational import lookup_join, without_match
from tessera.sources.sinks import write_text
from tessera.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_codes")


def product_descriptions(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Every product with its code's description, '' when nothing matches."""
    return lookup_join(products, codes, "code", "description", default="").select(
        "product_id", "price", "description"
    )


PRODUCT_DESCRIPTIONS_SQL = """
SELECT p.product_id, p.price, coalesce(c.description, '') AS description
FROM products p LEFT JOIN (SELECT code, max(description) AS description FROM product_codes GROUP BY code) c
ON p.code = c.code
"""


def product_descriptions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_descriptions(*_tables(spark, data_dir))


def run_product_descriptions(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``product_id``, a tab, ``price``, a space, ``description``; replaces the folder."""
    result = product_descriptions_query(spark, data_dir)
    write_text(result, output_dir, "product_tab_price_description", mode="overwrite")
    return result


def products_without_code(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Products whose code matches no lookup code, with the reason: null, blank or unknown."""
    unmatched = without_match(products, codes, "code")
    reason = (
        F.when(F.col("code").isNull(), F.lit("null"))
        .when(trim_field("code") == F.lit(""), F.lit("blank"))
        .otherwise(F.lit("unknown"))
    )
    return unmatched.select("product_id", "code", reason.alias("reason"))


PRODUCTS_WITHOUT_CODE_SQL = """
SELECT product_id, code,
       CASE WHEN code IS NULL THEN 'null'
            WHEN regexp_full_match(code, '[\\x00-\\x20]*') THEN 'blank' ELSE 'unknown' END AS reason
FROM products p WHERE NOT EXISTS (SELECT 1 FROM product_codes c WHERE c.code = p.code)
"""


def products_without_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_without_code(*_tables(spark, data_dir))


def run_products_without_code(spark: SparkSession, data_dir: str, quarantine_dir: str) -> int:
    """Write the unmatched products to a Parquet quarantine table; return their count."""
    products_without_code_query(spark, data_dir).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir).count()


def code_conflicts(codes: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct descriptions, the descriptions sorted by bytes."""
    pairs = codes.select("code", "description").distinct()
    return (
        pairs.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n_descriptions"),
            F.sort_array(F.collect_list("description")).alias("descriptions"),
            F.max("description").alias("chosen"),
        )
        .where(F.col("n_descriptions") >= 2)
    )


CODE_CONFLICTS_SQL = """
SELECT code, CAST(count(*) AS BIGINT) AS n_descriptions, list_sort(list(description)) AS descriptions,
       max(description) AS chosen
FROM (SELECT DISTINCT code, description FROM product_codes) GROUP BY code HAVING count(*) >= 2
"""


def code_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_conflicts(_tables(spark, data_dir)[1])


def parsed_prices(products: DataFrame, strict: bool = False) -> DataFrame:
    """Each product's raw price read as a 64-bit integer and as a double (null if not a number).

    In strict mode the job fails on the first non-null price that is not a
    number; a decimal price is a number, so it only leaves ``price_long`` null.
    """
    src = products
    if strict:
        guard = F.when(
            F.col("price").isNotNull() & to_double("price").isNull(),
            F.raise_error(F.concat(F.lit("price is not a number: "), F.col("price"))),
        ).otherwise(F.lit(True))
        src = products.where(guard.cast("boolean"))
    return src.select(
        "product_id",
        to_long("price").alias("price_long"),
        to_double("price").alias("price_double"),
    )


FN_PARSE_NUMBERS_SQL = """
SELECT product_id,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS price_long,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t AS DOUBLE) END AS price_double
FROM (SELECT product_id, regexp_replace(price, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM products)
"""


def fn_parse_numbers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_prices(_tables(spark, data_dir)[0])


def price_stats_by_description(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Per description (after the lookup, '' when a code finds none): products and price range.

    ``n_products`` counts every product row; ``n_priced``, ``min_price``,
    ``max_price`` and ``avg_price`` use the prices that read as decimal
    numbers. The lookup runs first, then one grouped aggregate combined per
    task before its shuffle.
    """
    described = product_descriptions(products, codes).withColumn("_price", to_double("price"))
    return described.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("_price").alias("n_priced"),
        F.min("_price").alias("min_price"),
        F.max("_price").alias("max_price"),
        F.avg("_price").alias("avg_price"),
    )


PRODUCT_PRICE_STATS_SQL = f"""
SELECT description, CAST(count(*) AS BIGINT) AS n_products, CAST(count(p) AS BIGINT) AS n_priced,
       min(p) AS min_price, max(p) AS max_price, avg(p) AS avg_price
FROM (SELECT d.description,
             CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t AS DOUBLE) END AS p
      FROM ({PRODUCT_DESCRIPTIONS_SQL}) d
      JOIN (SELECT product_id, regexp_replace(price, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t
            FROM products) q ON d.product_id = q.product_id)
GROUP BY description
"""


def product_price_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_stats_by_description(*_tables(spark, data_dir))
