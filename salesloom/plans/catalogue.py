"""Product catalogue operators: name-city pairs and their numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(products: DataFrame) -> DataFrame:
    # The catalogue has a fixed size, so ranking it in one window is cheap.
    return products.select(
        F.row_number().over(Window.orderBy("product_id")).cast("bigint").alias("name_pos"), "product_name"
    )


def _cities(products: DataFrame) -> Column:
    """Scalar subquery: the catalogue's distinct cities sorted by exact text."""
    return products.select(F.array_sort(F.collect_set("city"))).scalar()


def product_city_cross(products: DataFrame) -> DataFrame:
    """Every catalogue name entry paired with every distinct city.

    The distinct cities of the fixed-size catalogue arrive as one sorted
    array (a scalar subquery) at each name row, which expands it; repeated
    names stay separate entries.
    """
    return _names(products).select("name_pos", "product_name", F.explode(_cities(products)).alias("city"))


def product_sequence(products: DataFrame) -> DataFrame:
    """Name-city pairs numbered gap-free from 1: by name position, then city position."""
    pairs = _names(products).withColumn("cities", _cities(products))
    exploded = pairs.select(
        "name_pos",
        "product_name",
        F.size("cities").alias("_n"),
        F.posexplode("cities").alias("_pos", "city"),
    )
    return exploded.select(
        "name_pos",
        (F.col("_pos") + 1).cast("bigint").alias("city_pos"),
        "product_name",
        "city",
        ((F.col("name_pos") - 1) * F.col("_n") + F.col("_pos") + 1).cast("bigint").alias("product_seq"),
    )


# Reference SQL (DuckDB) for the catalogue jobs.
PRODUCT_CITY_CROSS_SQL = """WITH names AS (SELECT row_number() OVER (ORDER BY product_id) AS name_pos, product_name FROM products),
cities AS (SELECT DISTINCT city FROM products WHERE city IS NOT NULL)
SELECT CAST(name_pos AS BIGINT) AS name_pos, product_name, city FROM names, cities"""

PRODUCT_SEQUENCE_SQL = """WITH names AS (SELECT row_number() OVER (ORDER BY product_id) AS name_pos, product_name FROM products),
cities AS (SELECT city, row_number() OVER (ORDER BY city) AS city_pos FROM (SELECT DISTINCT city FROM products WHERE city IS NOT NULL)),
n AS (SELECT count(*) AS k FROM cities)
SELECT CAST(name_pos AS BIGINT) AS name_pos, CAST(city_pos AS BIGINT) AS city_pos, product_name, city,
  CAST((name_pos - 1) * k + city_pos AS BIGINT) AS product_seq FROM names, cities, n"""
