"""Weather station extremes, raw and in degrees Fahrenheit with a report line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import tenths_celsius_to_fahrenheit
from quarry.functions.records import format_report


def station_min_reading(readings: DataFrame) -> DataFrame:
    """Lowest raw TMIN reading (tenths of a degree Celsius) per station."""
    return readings.where(F.col("kind") == "TMIN").groupBy("station").agg(F.min("reading").alias("min_reading"))


STATION_MIN_READING_SQL = """SELECT station, MIN(reading) AS min_reading FROM station_readings
WHERE kind = 'TMIN' GROUP BY station"""


def _extreme_fahrenheit(readings: DataFrame, kind: str, agg, word: str, name: str) -> DataFrame:
    per_station = readings.where(F.col("kind") == kind).groupBy("station").agg(agg("reading").alias("x"))
    # Exact decimal with scale 2, so its text form always has two decimals.
    f = tenths_celsius_to_fahrenheit("x").cast("decimal(20,2)")
    report = format_report(f"%s {word} temperature %s F", "station", f.cast("string"))
    report = F.when(F.col("x").isNotNull(), report)
    return per_station.select("station", f.cast("double").alias(name), report.alias("report")).orderBy("station")


def station_min_fahrenheit(readings: DataFrame) -> DataFrame:
    """Lowest TMIN per station in degrees Fahrenheit, with a report line."""
    return _extreme_fahrenheit(readings, "TMIN", F.min, "minimum", "min_f")


STATION_MIN_FAHRENHEIT_SQL = """SELECT station, CAST(MIN(reading) * 0.18 + 32 AS DOUBLE) AS min_f,
  station || ' minimum temperature ' || printf('%.2f', CAST(MIN(reading) AS DECIMAL(12,0)) * 0.18 + 32) || ' F' AS report
FROM station_readings WHERE kind = 'TMIN' GROUP BY station ORDER BY station"""


def station_max_fahrenheit(readings: DataFrame) -> DataFrame:
    """Highest TMAX per station in degrees Fahrenheit, with a report line."""
    return _extreme_fahrenheit(readings, "TMAX", F.max, "maximum", "max_f")


STATION_MAX_FAHRENHEIT_SQL = """SELECT station, CAST(MAX(reading) * 0.18 + 32 AS DOUBLE) AS max_f,
  station || ' maximum temperature ' || printf('%.2f', CAST(MAX(reading) AS DECIMAL(12,0)) * 0.18 + 32) || ' F' AS report
FROM station_readings WHERE kind = 'TMAX' GROUP BY station ORDER BY station"""


def station_temperature_range(readings: DataFrame) -> DataFrame:
    """Per station and year: lowest TMIN and highest TMAX in degrees Fahrenheit (exact).

    Null readings are ignored; a station-year without a TMIN (or TMAX) reading gets null there.
    Rows by station, then year.
    """
    year = F.substring("obs_date", 1, 4)
    kinds = readings.where(F.col("kind").isin("TMIN", "TMAX")).select(
        "station", year.alias("year"),
        F.when(F.col("kind") == "TMIN", F.col("reading")).alias("tmin"),
        F.when(F.col("kind") == "TMAX", F.col("reading")).alias("tmax"),
    )
    agg = kinds.groupBy("station", "year").agg(F.min("tmin").alias("lo"), F.max("tmax").alias("hi"))
    return agg.select(
        "station", "year",
        tenths_celsius_to_fahrenheit("lo").cast("double").alias("min_f"),
        tenths_celsius_to_fahrenheit("hi").cast("double").alias("max_f"),
    ).orderBy("station", "year")


STATION_TEMPERATURE_RANGE_SQL = """SELECT station, substr(obs_date, 1, 4) AS year,
  CAST(MIN(CASE WHEN kind = 'TMIN' THEN reading END) * 0.18 + 32 AS DOUBLE) AS min_f,
  CAST(MAX(CASE WHEN kind = 'TMAX' THEN reading END) * 0.18 + 32 AS DOUBLE) AS max_f
FROM station_readings WHERE kind IN ('TMIN', 'TMAX') GROUP BY 1, 2 ORDER BY 1, 2"""
