"""Placing feed sales on the map by the name of their city, spelling differences included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.plans.sales import FEED_CURRENT_CTE
from salesloom.session import materialize
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML


def place_name(text: Column) -> Column:
    """A place's name in lower case without blanks around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def near_names(left: DataFrame, right: DataFrame, distance: int = 2) -> DataFrame:
    """``name``, ``match`` and ``distance`` of all pairs of names within ``distance`` edits.

    Both frames have one column ``name`` without repeats. A right name is cut
    into one segment more than there may be edits, so at least one of them
    stands unchanged in any near name, moved by no more than ``distance``
    characters. Names are joined on segments and then compared in full.
    """
    parts = distance + 1
    numbers = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    start, end = [F.floor(F.col("n") * (F.col("i") + k) / parts).cast("int") for k in (0, 1)]

    def segments(names: DataFrame, sizes: Column) -> DataFrame:
        """The places of all segments of names with ``n`` characters."""
        cut = names.withColumn("n", sizes).where("n >= 0").withColumn("i", numbers(0, distance))
        return cut.withColumn("start", start).withColumn("size", end - start)

    stored = segments(right, F.length("name")).select(F.col("name").alias("match"), "n", "i", F.substr("name", F.col("start") + 1, "size").alias("s"))
    near = segments(left.withColumn("longer", numbers(-distance, distance)), F.length("name") + F.col("longer"))
    near = near.withColumn("moved", numbers(-distance, distance)).withColumn("start", F.col("start") + F.col("moved")).where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("name")))
    looked_up = near.select("name", "n", "i", F.substr("name", F.col("start") + 1, "size").alias("s")).distinct()
    pairs = looked_up.join(stored, ["n", "i", "s"]).select("name", "match").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "match")).where(F.col("distance") <= distance)


def regional_feed_sales(current: DataFrame, areas: DataFrame, distance: int = 2) -> DataFrame:
    """Sales and revenue of each city, with the localities nearest to it by name and their postcodes and states.

    All localities at the smallest distance count, but none beyond
    ``distance`` edits. Sales without a city form one row.
    """
    sales = current.groupBy(place_name(F.col("city")).alias("city")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    sales = materialize(sales, "city-sales")
    places = areas.select("locality", "postcode", "state").distinct().withColumn("name", place_name(F.col("locality"))).where("name is not null")
    near = near_names(sales.where("city is not null").select(F.col("city").alias("name")), places.select("name").distinct(), distance)
    nearest = near.groupBy("name").agg(F.min("distance").alias("distance"))
    matches = near.join(nearest, ["name", "distance"]).select(F.col("name").alias("city"), "distance", F.col("match").alias("name"))
    values = [F.sort_array(F.collect_set(c)).alias(a) for c, a in (("locality", "localities"), ("postcode", "postcodes"), ("state", "states"))]
    described = matches.join(places, "name").groupBy("city", "distance").agg(*values)
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("localities", "postcodes", "states")]
    return sales.join(described, "city", "left").select("city", "distance", *lists, "sale_count", "revenue")


REGIONAL_FEED_SALES_SQL = f"""WITH {_CSV}, {_XML}, {FEED_CURRENT_CTE},
cities AS (
  SELECT nullif(lower(trim(city)), '') AS city, CAST(count(*) AS BIGINT) AS sale_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM feed_current GROUP BY 1
),
places AS (SELECT DISTINCT nullif(lower(trim(locality)), '') AS name, locality, postcode, state FROM postcode_areas WHERE trim(locality) <> ''),
near AS (
  SELECT c.city, p.*, levenshtein(c.city, p.name) AS distance, min(levenshtein(c.city, p.name)) OVER (PARTITION BY c.city) AS least
  FROM cities c, places p WHERE c.city IS NOT NULL
),
found AS (
  SELECT city, CAST(least AS INTEGER) AS distance, list_sort(list(DISTINCT locality)) AS localities,
    list_sort(list(DISTINCT postcode) FILTER (WHERE postcode IS NOT NULL)) AS postcodes, list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states
  FROM near WHERE distance = least AND least <= 2 GROUP BY city, least
)
SELECT c.city, f.distance, coalesce(f.localities, []::VARCHAR[]) AS localities, coalesce(f.postcodes, []::VARCHAR[]) AS postcodes,
  coalesce(f.states, []::VARCHAR[]) AS states, c.sale_count, c.revenue
FROM cities c LEFT JOIN found f ON c.city = f.city"""
