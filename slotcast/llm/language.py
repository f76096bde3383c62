"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in Spark tasks; only the table of sums (languages x bins)
reaches the Spark driver. The log-probability matrix is broadcast, and every window of 128
characters is scored as the sparse product of its n-gram counts with it. A text's language is the
one with the largest share of its letters over all windows, so a long quotation in another
language doesn't outweigh the rest.

Null texts and texts without a letter get the language `und` and score 0. Rows without a
language are not learned from. Ties go to the language whose name sorts first. An empty
training table is an error, since there is nothing to predict; an empty table to score gives
an empty result. Columns other than the named ones are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.textarrays import TextSlice, map_texts, text_slices
from slotcast.session import table_path

UNKNOWN = "und"
BINS = 1 << 15
WINDOW = 128
ROWS_PER_LANGUAGE = 5000
_OFF = BINS  # the bin of n-grams that don't count: all blank, or across two texts
_tables: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it's no letter."""
    if not _tables:
        codes = np.full(0x110000, 32, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                lower = chr(c).lower()
                codes[c] = ord(lower) if len(lower) == 1 else c
        _tables.append(codes)
    return _tables[0]


def ngram_bins(piece: TextSlice) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bins of the 2- and 3-character runs at every position, each text's first position, letters before each position."""
    points = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins_char = np.zeros(len(piece.data) + 1, np.int64)
    np.cumsum((piece.data & 0xC0) != 0x80, out=begins_char[1:])
    offsets = begins_char[piece.offsets]
    letters = _letter_codes()[points]
    counted = np.zeros(len(letters) + 1, np.int64)
    np.cumsum(letters != 32, out=counted[1:])
    padded = np.concatenate([letters, np.full(2, 32, np.uint32)])
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    triple = pair + c * np.uint32(0xC2B2AE3D) + np.uint32(1)
    out = []
    for size, runs in ((2, pair), (3, triple)):
        bins = ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int32)
        bins[(a == 32) & (b == 32)] = _OFF
        for back in range(1, size):
            over = offsets[1:] - back
            bins[over[over >= offsets[:-1]]] = _OFF
        out.append(bins)
    return out, offsets, counted


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # languages x (BINS + 1): log probability of each bin, 0 for the last
    prior: np.ndarray


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          rows_per_language: int = ROWS_PER_LANGUAGE, smoothing: float = 0.5) -> LanguageModel:
    """Learns from about rows_per_language texts of each language, chosen by a hash of the text.

    The bound keeps training cheap: n-gram statistics settle long before. Languages with fewer
    rows are used whole. The prior comes from the counts of all labelled rows. Without any labelled
    text the model knows no language but the unknown one.
    """
    rows = labelled.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").alias("text")).dropna()
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return LanguageModel([UNKNOWN], np.zeros((1, BINS + 1), np.float32), np.zeros(1))
    languages = sorted(totals)
    place = {name: k for k, name in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / totals[name]))])
    sampled = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        sums = np.zeros((len(languages), BINS + 1))
        for batch in batches:
            codes = np.array([place[x] for x in batch.column(0).to_pylist()], np.int64)
            for piece in text_slices(batch.column(1)):
                bins, offsets, _ = ngram_bins(piece)
                of_char = np.repeat(codes[piece.first:piece.first + len(piece)], np.diff(offsets))
                for b in bins:
                    sums += np.bincount(of_char * (BINS + 1) + b, minlength=sums.size).reshape(sums.shape)
        where = np.nonzero(sums[:, :BINS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(where[0]), pa.array(where[1]), pa.array(sums[where])], names=["lang", "bin", "n"])

    counts = np.zeros((len(languages), BINS))
    sums = (sampled.mapInArrow(count, "lang long, bin long, n double")
                   .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    counts[sums["lang"].to_numpy(int), sums["bin"].to_numpy(int)] = sums["n"]
    smooth = counts + smoothing
    weights = np.zeros((len(languages), BINS + 1), np.float32)
    weights[:, :BINS] = np.log(smooth / smooth.sum(1, keepdims=True))
    seen = np.array([totals[name] for name in languages], float)
    return LanguageModel(languages, weights, np.log(seen / seen.sum()))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns with lang_pred and score, the expected share of the text's letters in that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], object)

    def score(piece: TextSlice) -> list:
        known = shared.value
        bins, offsets, counted = ngram_bins(piece)
        sizes = np.diff(offsets)
        windows = -(-sizes // WINDOW)
        of_text = np.repeat(np.arange(len(piece)), windows)
        begins = offsets[of_text] + WINDOW * (np.arange(len(of_text)) - np.repeat(np.cumsum(windows) - windows, windows))
        letters = np.diff(counted[np.append(begins, offsets[-1])])
        sums = np.tile(known.prior, (len(begins), 1))
        for k, row in enumerate(known.weights):
            for b in bins:
                if len(begins):
                    sums[:, k] += np.add.reduceat(row[b], begins, dtype=np.float64)
        chance = np.exp(sums - sums.max(1, keepdims=True))
        chance *= (letters / chance.sum(1))[:, None]
        share = np.stack([np.bincount(of_text, c, len(piece)) for c in chance.T], 1)
        total = share.sum(1)
        best = np.where(total > 0, share.argmax(1), len(known.languages))
        return [pa.array(names[best], pa.string()), np.minimum(1.0, share.max(1) / np.maximum(total, 1))]

    return map_texts(docs, text, keep, score, "lang_pred string, score double")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts each document's language, learning from the three quarters that aren't held out."""
    docs = spark.read.parquet(table_path(folder, "documents")).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = train(docs.filter(~F.col("held_out")))
    return predict(docs, model, ["doc_id", "held_out"])
