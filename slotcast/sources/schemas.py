"""Explicit schemas of the three input tables."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

OBSERVATIONS = StructType([
    StructField("Index", LongType()),
    StructField("geohash", StringType()),
    StructField("day", IntegerType()),
    StructField("timestamp", StringType()),
    StructField("demand", DoubleType()),
    StructField("RoadType", StringType()),
    StructField("NumberofLanes", IntegerType()),
    StructField("LargeVehicles", StringType()),
    StructField("Landmarks", StringType()),
    StructField("Temperature", DoubleType()),
    StructField("Weather", StringType()),
])

TEST_ROWS = StructType([f for f in OBSERVATIONS.fields if f.name != "demand"])

FORECASTS = StructType([
    StructField("model", StringType()),
    StructField("Index", LongType()),
    StructField("demand", DoubleType()),
])

PREDICTIONS = StructType([
    StructField("Index", LongType()),
    StructField("demand", DoubleType()),
])

CATEGORY_COLUMNS = ("RoadType", "Weather", "LargeVehicles", "Landmarks")
