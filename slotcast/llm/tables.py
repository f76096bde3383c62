"""Intermediate tables of one job, in the shared scratch folder, removed once the job has its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import scratch_dir


class StepTables:
    """Stores the steps of a job so that each is computed once and a lost executor costs no earlier step.

    Stored tables have a known size, so Spark can broadcast the small ones by itself. Used as a
    context manager, it removes its own folder at the end; store results elsewhere before that.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, scratch_dir(spark, label), 0

    def store(self, df: DataFrame) -> DataFrame:
        """Writes df in one pass and returns a plan that reads it."""
        self.count += 1
        return store_table(df, f"{self.folder}/{self.count}")

    def __enter__(self) -> StepTables:
        return self

    def __exit__(self, *error) -> None:
        if self.count:
            remove_table(self.spark, self.folder)


def remove_table(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job has written itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Writes df to a new folder and returns a plan that reads it, without guessing its schema."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BITMAP_PLACES = 1 << 24


def _marked(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """df with `_hit`: true for rows whose `column` is in the only column of `wanted`, and for few others.

    The hashed values of `wanted` are marked in a bitmap of fixed size (at most 262,144 rows of 64 places), so the
    broadcast doesn't grow with the data.
    """
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(BITMAP_PLACES))
    marks = (wanted.select(place(wanted.columns[0]).alias("_place"))
                   .groupBy(F.expr("_place div 64").alias("_word"))
                   .agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_marks")))
    placed = df.withColumn("_place", place(column)).withColumn("_word", F.expr("_place div 64"))
    hit = F.expr("coalesce(getbit(_marks, int(_place % 64)) = 1, false)")
    return placed.join(F.broadcast(marks), "_word", "left").select(*df.columns, hit.alias("_hit"))


def likely_in(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of df whose `column` is in the only column of `wanted`, and few others; a join must follow.

    It spares that join's shuffle most rows it would drop.
    """
    return _marked(df, column, wanted).filter("_hit").drop("_hit")


def drop_matches(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """The rows of df whose `column` isn't in the only column of `gone`. Rows that surely stay aren't shuffled."""
    marked = _marked(df, column, gone)
    doubtful = marked.filter("_hit").join(gone.select(F.col(gone.columns[0]).alias(column)).distinct(), column, "left_anti")
    return marked.filter("NOT _hit").union(doubtful.select(*marked.columns)).drop("_hit")
