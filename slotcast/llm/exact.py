"""Exact de-duplication as a stream with disk-backed keyed state that never expires.

Texts are equal when they are the same after every run of ASCII white space became one blank. A stream
reads each row's SHA-256 digest, its identifier and a locator: the file and the place where the row lies.
It keeps, for each digest, the smallest identifier, that row's locator and the number of rows. The state
lives in RocksDB and in the checkpoint folder, so it may outgrow memory, and a run over further files goes
on from it.

A digest alone proves nothing, so the full bytes of every row that hit a known digest are compared.
Texts that share a digest but differ are told apart by their bytes. Only such rows, and those that go,
are ever shuffled with their text.

Null texts count as empty. Of rows with equal text and equal identifier one is kept. Rows with a
null identifier are kept only if no equal text has one. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import drop_matches, likely_in, store_table
from slotcast.session import cut_lineage, scratch_dir, table_path

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every partition's store reserves several MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: A group is among the largest if it has this part of all rows, so there are never more of them than this.
LARGEST_GROUPS = 1000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def update_state(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Streams the new files of `source` into the state and returns all of it.

    One row for each digest: keep (struct of id and at, the smallest identifier and its row's
    locator) and group_size.
    """
    with _disk_backed_state(spark):
        rows = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
        kept = rows.groupBy("digest").agg(_first(), F.count("*"))
        query = (kept.writeStream.outputMode("update").format("noop")
                     .option("checkpointLocation", state).trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        finally:
            query.stop()
        stored = spark.read.format("statestore").load(state)
    return stored.select("key.digest", F.col("value.min").alias("keep"), F.col("value.count").alias("group_size"))


def _first() -> Column:
    return F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "at"))


def _told_apart(texts: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Groups by full bytes for digests that different texts share; None if there is no such digest."""
    several = groups.filter("group_size > 1").select("digest")
    hits = likely_in(texts, "digest", several).withColumn("bytes", normalised(F.col("text"))).join(several, "digest", "left_semi")
    shared = hits.groupBy("digest").agg(F.min("bytes").alias("a"), F.max("bytes").alias("b")).filter("a <> b")
    shared = cut_lineage(shared.select("digest"))
    if shared.isEmpty():
        return None
    return (texts.withColumn("bytes", normalised(F.col("text"))).join(shared, "digest", "left_semi")
                 .groupBy("digest", "bytes").agg(_first().alias("keep"), F.count("*").alias("group_size")))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins rows with their groups. The largest groups, of which there are few, are sent to the rows."""
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    largest = F.broadcast(groups.filter(F.col("group_size") * LARGEST_GROUPS >= total))
    return rows.join(largest, "digest").union(rows.join(largest.select("digest"), "digest", "left_anti").join(groups, "digest"))


def _located(docs: DataFrame, stored: bool, folder: str) -> DataFrame:
    """The rows of docs as struct `row` with their locator `at`."""
    if not stored:
        docs = store_table(docs, f"{folder}/rows")
    at = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), at.alias("at"))


def _find(rows: DataFrame, id_column: str, text: str, digest: Callable[[Column], Column], folder: str) -> DataFrame:
    spark = rows.sparkSession
    texts = rows.select(F.col("row")[id_column].alias("id"), "at", F.col("row")[text].alias("text"))
    texts = texts.withColumn("digest", digest(normalised(F.col("text"))))
    seen = store_table(texts.select("digest", "id", "at"), f"{folder}/seen")
    groups = update_state(spark, f"{folder}/seen", f"{folder}/state")
    groups = store_table(groups, f"{folder}/groups")
    exact = _told_apart(texts, groups)
    found = _with_groups(seen, groups)
    if exact is not None:
        alike = exact.select("digest").distinct()
        own = texts.withColumn("bytes", normalised(F.col("text"))).join(exact, ["digest", "bytes"]).select(*found.columns)
        found = found.join(alike, "digest", "left_anti").unionByName(own)
    return found.select("id", "at", "digest", F.col("keep.id").alias("keep_id"), "group_size", (F.col("at") == F.col("keep.at")).alias("kept"))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256,
                stored: bool = False) -> DataFrame:
    """For every row of `docs`: id, locator, digest, keep_id, group_size and whether it is kept.

    Set `stored` if docs is a table read as it lies. Any other result is stored first, so that its rows have a place.
    """
    folder = scratch_dir(docs.sparkSession, "copies")
    return _find(_located(docs, stored, folder), id_column, text, digest, folder)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", stored: bool = False) -> DataFrame:
    """The rows that stay, with all their columns."""
    folder = scratch_dir(docs.sparkSession, "copies")
    rows = _located(docs, stored, folder)
    gone = store_table(_find(rows, id_column, text, sha256, folder).filter("NOT kept").select("at"), f"{folder}/gone")
    return drop_matches(rows, "at", gone).select("row.*")


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stands for its text, the size of its group, and the text's digest."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return find_copies(docs, stored=True).select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                                                 F.lower(F.hex("digest")).alias("text_sha256"))
