"""Quality classifier: regularised quadratic discriminant over transformed text statistics.

Every text becomes a short vector of statistics (word shape, symbols, case, repetition), each
squeezed so that its distribution is closer to normal. Per class, Spark sums give the mean and
covariance over all labelled rows; the covariance is shrunk towards the pooled one and towards
its own diagonal. A text's score is the logistic of the difference of the two classes' Gaussian
log-densities, computed from Cholesky factors that are worked out once.

Null texts count as empty and get the score of an empty text. Labels other than 0 and 1, null
labels and labels without a document are ignored; a document labelled more than once takes its
largest label. Both classes must occur. Columns other than the named ones are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.textarrays import WHITE, TextSlice, map_texts, text_slices
from slotcast.session import cut_lineage, table_path

FEATURES = ["words", "word_length", "symbols", "marks", "capitals", "digits", "no_letter_words",
            "distinct_words", "stutter", "line_length"]
SHRINK_POOLED, SHRINK_DIAGONAL = 0.1, 0.1
THRESHOLD = 0.7


def _classes() -> np.ndarray:
    table = np.zeros((5, 256), bool)
    table[0, [ord(c) for c in "#*$%&|<>{}[]\\^~_=+@"]] = True
    table[1, [ord(c) for c in "!?.,;:"]] = True
    table[2, 65:91] = True
    table[3, 48:58] = True
    table[4, 65:91] = table[4, 97:123] = table[4, 128:] = True
    return table


_CLASSES = _classes()


def statistics(piece: TextSlice) -> np.ndarray:
    """One row of FEATURES for each text; the added constants keep rates of short texts near the common ones."""
    starts, ends, firsts = piece.word_spans()
    words, _ = piece.word_hashes()
    n_words = np.diff(firsts)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        before = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=before[1:])
        return before[at[1:]] - before[at[:-1]]

    symbols, marks, capitals, digits, letters = (per_text(c[piece.data], piece.offsets) for c in _CLASSES)
    inside = per_text(~WHITE[piece.data], piece.offsets)
    lettered = np.zeros(len(piece.data) + 1, np.int64)
    np.cumsum(_CLASSES[4][piece.data], out=lettered[1:])
    bare = per_text(lettered[ends] == lettered[starts], firsts)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[firsts[:-1][n_words > 0]] = False
    stutter = per_text(same, firsts)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(firsts[:-1], firsts[1:])], np.int64)
    lines = per_text(piece.data == 10, piece.offsets) + 1
    rate = lambda part, whole: np.sqrt((part + 0.5) / (whole + 25.0))
    return np.stack([
        np.log1p(n_words), np.log((inside + 100.0) / (n_words + 20.0)), rate(symbols, inside), rate(marks, inside),
        rate(capitals, letters), rate(digits, inside), rate(bare, n_words),
        np.log((distinct + 30.0) / (n_words + 30.0)) / np.log(n_words + 30.0), rate(stutter, n_words),
        np.log((n_words + 10.0) / (lines + 1.0))], 1)


class NoClasses(ValueError):
    """A quality class has no labelled document."""


@dataclass(frozen=True)
class QualityModel:
    means: list[np.ndarray]
    factors: list[np.ndarray]  # inverse Cholesky factors of the class covariances
    offsets: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1)
                   for m, f, c in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


#: Scores every text 0.5; for tables from which nothing can be learned.
UNDECIDED = QualityModel([np.zeros(len(FEATURES))] * 2, [np.eye(len(FEATURES)) * 0] * 2, [0.0, 0.0])


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns with one double column for each of FEATURES."""
    return map_texts(docs, text, keep, lambda piece: list(statistics(piece).T),
                     ", ".join(f"{name} double" for name in FEATURES))


def fit(described: DataFrame, label: str = "quality") -> QualityModel:
    """Fits both class densities from sums that Spark gathers over all labelled rows."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    sums = (described.filter(F.col(label).isin(0, 1)).groupBy(label)
            .agg(F.count("*").alias("n"), *[F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)],
                 *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}_{j}") for i, j in pairs]))
    found = {r[label]: r for r in sums.collect()}
    if len(found) < 2:
        raise NoClasses("both quality classes must occur among the labelled rows")
    size = np.array([found[k]["n"] for k in (0, 1)], float)
    means = [np.array([found[k][f"m{i}"] for i in range(len(FEATURES))]) for k in (0, 1)]
    own = []
    for k in (0, 1):
        matrix = np.zeros((len(FEATURES), len(FEATURES)))
        for i, j in pairs:
            matrix[i, j] = matrix[j, i] = found[k][f"c{i}_{j}"]
        own.append(matrix)
    pooled = (size[0] * own[0] + size[1] * own[1]) / size.sum()
    factors, offsets = [], []
    for k in (0, 1):
        shrunk = (1 - SHRINK_POOLED) * own[k] + SHRINK_POOLED * pooled
        shrunk = (1 - SHRINK_DIAGONAL) * shrunk + SHRINK_DIAGONAL * np.diag(np.diag(shrunk)) + 1e-6 * np.eye(len(shrunk))
        lower = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(lower))
        offsets.append(float(np.log(size[k] / size.sum()) - np.log(np.diag(lower)).sum()))
    return QualityModel(means, factors, offsets)


def score(described: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The kept columns with score (probability of class 1) and predicted (1 from THRESHOLD on)."""
    @F.pandas_udf("double")
    def probability(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(rows.to_numpy(float)))

    scored = described.select(*keep, probability(F.struct(*FEATURES)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def labelled_quality(labels: DataFrame) -> DataFrame:
    """One usable label for each document."""
    return labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that aren't rejected, with their columns; learns from all labels. Without both classes all stay."""
    narrow = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    try:
        model = fit(describe(narrow, ["doc_id"]).join(labelled_quality(labels), "doc_id"))
    except NoClasses:
        return docs

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(statistics(piece)) for piece in text_slices(texts))]))

    # Only the text goes to Python; the other columns wait in Spark's own memory, which can spill.
    return docs.filter(probability(F.col(f"`{text}`").cast("string")) >= THRESHOLD)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores each document's quality, learning from the labels of the three quarters not held out.

    Unless both classes are among these labels, every document scores 0.5.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    described = cut_lineage(describe(docs, ["doc_id"]).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2))
    labels = labelled_quality(spark.read.parquet(table_path(folder, "labels")))
    try:
        model = fit(described.filter(~F.col("held_out")).join(labels, "doc_id"))
    except NoClasses:
        model = UNDECIDED
    return score(described, model, ["doc_id", "held_out"])
