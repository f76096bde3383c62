"""Global row positions under a total order, without a single-partition window.

``Window.orderBy`` with no partition key sends every row to one task, and a window keyed
by a hot value (a hub cell holding a large share of rows) does the same for that value.
Instead the rows are range-partitioned and sorted on the order columns, each task numbers
its own rows, and a tiny table of per-partition counts (one row per partition, so its size
is bounded by the partition count) supplies the offsets. Work is spread over all tasks
whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.session import store_rows

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def with_global_position(df: DataFrame, order: list[Column | str], pos_col: str = "pos",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ascending ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be stable
    across recomputation after a lost executor.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_local", F.monotonically_increasing_id()
                                - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)))
    # Range bounds are sampled from the input, whose row order after a shuffle is not fixed;
    # a recomputation could partition differently. Materializing the numbered rows once in
    # the shared checkpoint folder keeps counts and rows consistent, also after a lost executor.
    tagged = store_rows(tagged)
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(pos_col, F.col("_offset") + F.col("_local"))
                  .drop("_pid", "_local", "_offset"))


#: Sketches place a value within one such part of all ranks. So many rows of a range may be listed in the end.
SKETCH_ACCURACY = 10_000
LISTED_VALUES = 10_000


def values_at(values: DataFrame, ranks: list[int]) -> dict[int, float]:
    """The values of column ``v`` at some 0-based ranks of its ascending order, without sorting it.

    Every rank lies in an open range of values. A sketch proposes two of them that are close to the
    rank, and counting tells whether one is the answer or which narrower range holds it. Ranges with
    few rows are listed in the end. Equal values only ever add to one count.
    """
    v, found = F.col("v"), {}
    spans = {rank: (None, None, 0, values.count()) for rank in ranks}  # bounds, rows up to the first and before the second
    inside = lambda low, high: (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)
    margin = 2 / SKETCH_ACCURACY
    while wide := {rank: span for rank, span in spans.items() if span[3] - span[2] > LISTED_VALUES}:
        ends = values.agg(*[
            F.percentile_approx(F.when(inside(low, high), v), [min(1.0, max(0.0, (rank - below) / (upto - below) + side)) for side in (-margin, margin)],
                                SKETCH_ACCURACY) for rank, (low, high, below, upto) in wide.items()]).first()
        counts = iter(values.agg(*[F.count_if(part) for a, b in ends for part in (v < a, v <= a, v < b, v <= b)]).first())
        for (rank, (low, high, below, upto)), (a, b) in zip(wide.items(), ends):
            before_a, with_a, before_b, with_b = (next(counts) for _ in range(4))
            if before_a <= rank < with_a or before_b <= rank < with_b:
                found[rank] = a if rank < with_a else b
                del spans[rank]
            elif rank < before_a:
                spans[rank] = (low, a, below, before_a)
            else:
                spans[rank] = (a, b, with_a, before_b) if rank < before_b else (b, high, with_b, upto)
    if spans:
        wanted = F.lit(False)
        for low, high, *_ in spans.values():
            wanted = wanted | inside(low, high)
        listed = sorted(tuple(r) for r in values.filter(wanted).groupBy("v").count().collect())
        for rank, (low, high, below, _) in spans.items():
            for value, count in listed:
                if (low is None or value > low) and (high is None or value < high):
                    below += count
                    if rank < below:
                        found[rank] = value
                        break
    return found


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles (position ``q·(n − 1)``) of the non-NULL ``col``.

    Agrees with numpy's default and DuckDB's ``quantile_cont``. Only the two order
    statistics around each position and their close neighbours reach the Spark driver.
    """
    vals = store_rows(df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull()))
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    wanted = []
    for q in probs:
        h = q * (n - 1)
        lo = int(h // 1)
        wanted.append((h, lo, min(lo + 1, n - 1)))
    got = values_at(vals, sorted({p for _, lo, hi in wanted for p in (lo, hi)}))
    return [got[lo] + (h - lo) * (got[hi] - got[lo]) for h, lo, hi in wanted]


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> list[float | None]:
    """Quantiles from a mergeable sketch: an input value within ``n/accuracy`` ranks."""
    row = df.agg(F.percentile_approx(col, probs, accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return [None for _ in probs]
    return list(row["q"])
