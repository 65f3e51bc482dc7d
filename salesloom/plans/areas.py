"""The spatial dimension: statistical areas from the smallest up to the state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize

#: Levels upwards, with the columns of their codes and names.
LEVELS = [(f"sa{i}", f"SA{i}_CODE_2021", f"SA{i}_NAME_2021") for i in range(1, 5)] + [("state", "state", "state")]
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _degrees(text: str, limit: int) -> Column:
    # exact sums make means that don't depend on the order of rows
    number = F.when(F.trim(text).rlike(_DECIMAL), F.trim(text).try_cast("decimal(20,14)"))
    return F.when(F.abs(number) <= limit, number)


def spatial_areas(postcode_areas: DataFrame) -> DataFrame:
    """One row per level and area code, with its name, parent, postcodes and centre.

    Rows that repeat count once. Name and parent are those of most rows, the
    smallest text of several; ``parents`` above 1 shows that rows disagree.
    The centre is the mean over rows with a valid latitude and longitude.
    """
    latitude, longitude = _degrees("Lat_precise", 90), _degrees("Long_precise", 180)
    above = [code for _, code, _ in LEVELS[1:]] + [None]
    levels = [
        F.struct(F.lit(level).alias("level"), F.col(code).alias("area_code"), F.col(name).alias("name"), (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent"))
        for (level, code, name), parent in zip(LEVELS, above)
    ]
    both = latitude.isNotNull() & longitude.isNotNull()
    centre = [F.when(both, latitude).alias("latitude"), F.when(both, longitude).alias("longitude")]
    rows = postcode_areas.distinct().select("postcode", *centre, F.inline(F.array(*levels))).where("area_code is not null")
    rows = materialize(rows, "area-rows")
    area = ["level", "area_code"]

    def most(column: str, name: str) -> DataFrame:
        counts = rows.where(F.col(column).isNotNull()).groupBy(*area, column).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy(*area).agg(F.min(F.struct(-F.col("n"), F.col(column).alias("v")))["v"].alias(name))

    sums = rows.groupBy(*area).agg(
        F.count_distinct("parent").alias("parents"), F.count_distinct("postcode").alias("postcodes"), *[F.avg(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    )
    named = sums.join(most("name", "area_name"), area, "left").join(most("parent", "parent_code"), area, "left")
    return named.select(*area, "area_name", "parent_code", "parents", "postcodes", "latitude", "longitude")


def _spatial_areas_sql() -> str:
    above = [code for _, code, _ in LEVELS[1:]] + ["NULL"]
    each = " UNION ALL ".join(f"SELECT '{level}' AS level, {code} AS area_code, {name} AS name, CAST({parent} AS VARCHAR) AS parent, * FROM a" for (level, code, name), parent in zip(LEVELS, above))
    degrees = lambda c, limit: f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND abs(TRY_CAST({c} AS DECIMAL(20,14))) <= {limit} THEN TRY_CAST({c} AS DECIMAL(20,14)) END"
    most = lambda c: f"(SELECT {c} FROM r x WHERE x.level = r.level AND x.area_code = r.area_code AND {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    return f"""WITH a AS (SELECT DISTINCT * FROM postcode_areas), r AS (
  SELECT level, area_code, name, parent, postcode, {degrees("Lat_precise", 90)} AS lat, {degrees("Long_precise", 180)} AS lon FROM ({each}) WHERE area_code IS NOT NULL)
SELECT level, area_code, {most("name")} AS area_name, {most("parent")} AS parent_code, CAST(count(DISTINCT parent) AS BIGINT) AS parents,
  CAST(count(DISTINCT postcode) AS BIGINT) AS postcodes, avg(lat) FILTER (WHERE lon IS NOT NULL) AS latitude, avg(lon) FILTER (WHERE lat IS NOT NULL) AS longitude
FROM r GROUP BY level, area_code"""


SPATIAL_AREAS_SQL = _spatial_areas_sql()
