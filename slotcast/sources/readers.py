"""Read the input tables with explicit schemas; table folders are arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from slotcast.session import table_path
from slotcast.sources import schemas

OBSERVATIONS_TABLE = "demand_obs"
TEST_TABLE = "demand_test"
FORECASTS_TABLE = "forecasts"


def read_observations(spark: SparkSession, base: str) -> DataFrame:
    """Labelled readings ``{base}/demand_obs.parquet``."""
    return spark.read.schema(schemas.OBSERVATIONS).parquet(table_path(base, OBSERVATIONS_TABLE))


def read_test_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows to forecast ``{base}/demand_test.parquet``."""
    return spark.read.schema(schemas.TEST_ROWS).parquet(table_path(base, TEST_TABLE))


def read_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Saved model forecasts ``{base}/forecasts.parquet`` as (model, Index, demand)."""
    return spark.read.schema(schemas.FORECASTS).parquet(table_path(base, FORECASTS_TABLE))


def read_optional_predictions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """A saved (Index, demand) table, or None when the path does not exist."""
    try:
        reader = spark.read.schema(schemas.PREDICTIONS)
        if fmt == "csv":
            df = reader.option("header", True).csv(path)
        else:
            df = reader.parquet(path)
        df.schema  # resolves the path now, so a missing one is reported here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
