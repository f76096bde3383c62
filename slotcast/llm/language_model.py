"""Language-model scores: a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its share after the word before it, its share of all words,
and a uniform share. The mixture weights depend on how often the context was seen, and are learned by
expectation-maximisation on training words whose own occurrence is deleted from the counts.

Count tables grow with the corpus, so they are never gathered in one place. Documents are read in
blocks of BLOCK_DOCS. A block sends its distinct words and word pairs, already counted, to shards by
hash range; the shards add up the counts of all blocks and send back those a block asked for. A block
then scores its own documents. Words are known by 64-bit hashes.

Null texts are empty and hold just the end token. Repeated rows are scored once each. An empty table
gives an empty result, and without any training document every word is unknown. Other columns are
ignored. The documents must be a stored table, which is read twice and must come in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.textarrays import distinct, mix, text_slices
from slotcast.session import cut_lineage, table_path

BLOCK_DOCS = 2048
BLOCKS_PER_SHARD = 4
BUCKETS = 24
PACKED_BYTES = 1 << 24
_END = np.uint64(0x5DEECE66D5DEECE7)
_ONE = np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """Compressed integers; rising ones are stored by their differences."""
    planes = np.ascontiguousarray(values.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(packed: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token (words, then the end) its word key and its pair key, and each text's first token.

    Word keys are odd and pair keys even. The first word follows the end token.
    """
    words, sizes = [], []
    for piece in text_slices(texts):
        hashes, firsts = piece.word_hashes()
        words.append(np.insert(hashes, firsts[1:], _END))
        sizes.append(np.diff(firsts) + 1)
    tokens = np.concatenate(words) if words else np.zeros(0, np.uint64)
    begins = np.append(0, np.cumsum(np.concatenate(sizes))) if sizes else np.zeros(1, np.int64)
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return tokens | _ONE, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & ~_ONE, begins


def _count_block(texts: pa.Array, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, begins = token_keys(texts)
    training = np.repeat(~held_out, np.diff(begins))
    keys, learnt = distinct(np.concatenate([words, pairs])), np.sort(np.concatenate([words[training], pairs[training]]))
    return keys, (np.searchsorted(learnt, keys, "right") - np.searchsorted(learnt, keys)).astype(np.uint64)


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cuts batches wherever the number in their first column changes."""
    for batch in batches:
        numbers = np.asarray(batch.column(0))
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield int(numbers[a]), batch.slice(a, b - a)


def packed(blocks: DataFrame) -> DataFrame:
    """The documents of each block in a few compressed pieces, so that a shuffle of whole texts moves less."""
    def pack(batches):
        for block, part in _by_block(batches):
            for piece in text_slices(part.column(part.num_columns - 1), PACKED_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part.slice(piece.first, len(piece)))
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 names=["block", "docs"])

    return blocks.select("block", "id", "held_out", "text").mapInArrow(pack, "block long, docs binary")


def _unpacked(pieces: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(piece.as_buffer()).read_all() for piece in pieces["docs"]])


def corpus_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """For every block and shard the training counts of the block's keys; block -1 has the shard's totals."""
    edges = (np.arange(1, shards, dtype=np.float64) * (2.0 ** 64 / shards)).astype(np.uint64)

    def send(batches):
        def rows(block: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            keys, counts = _count_block(table["text"], np.asarray(table["held_out"]))
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            spans = [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays([
                pa.array([s for s, _, _ in spans], pa.int32()), pa.array([block] * len(spans), pa.int64()),
                pa.array([b - a for _, a, b in spans], pa.int64()),
                pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
                pa.array([_pack(counts[a:b]) for _, a, b in spans], pa.binary())],
                names=["shard", "block", "size", "keys", "counts"])

        at, parts = None, []
        for block, part in _by_block(batches):
            if parts and block != at:
                yield rows(at, parts)
                parts = []
            at = block
            parts.append(part)
        if parts:
            yield rows(at, parts)

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n), dtype=np.uint64) for k, n in zip(table["keys"].to_pylist(), sizes)])
        own = np.concatenate([_unpack(c, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
        merged = distinct(keys)
        back = np.searchsorted(merged, keys)
        total = np.bincount(back, own.astype(np.float64), len(merged)).astype(np.uint64)
        known = total[(merged & _ONE == _ONE) & (total > 0)]
        ends = np.cumsum(sizes)
        found = total[back]
        shard = table["shard"][0].as_py()
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), -1], pa.int64()), "shard": pa.array([shard] * (len(sizes) + 1), pa.int32()),
            "size": pa.array([*sizes, 0], pa.int64()),
            "counts": pa.array([*(_pack(found[e - n:e]) for e, n in zip(ends, sizes)), b""], pa.binary()),
            "tokens": pa.array([0] * len(sizes) + [int(known.sum())], pa.int64()),
            "words": pa.array([0] * len(sizes) + [len(known)], pa.int64())})

    sent = blocks.select("block", "held_out", "text").mapInArrow(send, "shard int, block long, size long, keys binary, counts binary")
    return sent.groupBy("shard").applyInArrow(
        add_up, "block long, shard int, size long, counts binary, tokens long, words long")


@dataclass(frozen=True)
class Mixture:
    """Corpus totals, and for each context bucket the weights of pair, word and uniform share."""
    tokens: int
    words: int
    weights: np.ndarray


def _token_counts(docs: pa.Table, counts: pa.Table) -> tuple[np.ndarray, ...]:
    """Per token the training counts of the word, the pair and the context, and each text's first token."""
    words, pairs, begins = token_keys(docs["text"])
    keys = distinct(np.concatenate([words, pairs]))
    order = np.argsort(np.asarray(counts["shard"]))
    sizes, packed = np.asarray(counts["size"])[order], counts["counts"].to_pylist()
    found = np.concatenate([_unpack(packed[k], n) for k, n in zip(order, sizes)]).astype(np.float64)
    word = found[np.searchsorted(keys, words)]
    end = found[np.searchsorted(keys, _END | _ONE)]
    return word, found[np.searchsorted(keys, pairs)], np.append(end, word[:-1]), begins


def _shares(word, pair, context, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
    return bucket, np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(word), 1 / (words + 1))])


def fit(blocks: DataFrame, counts: DataFrame, rounds: int = 25) -> Mixture:
    """Learns the mixture weights on all training words.

    Tasks only send histograms of the shares, whose size is fixed.
    """
    totals = counts.filter("block = -1").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    tokens, words = totals["tokens"] or 0, totals["words"] or 0

    def histogram(key, pieces: pa.Table, found: pa.Table) -> pa.Table:
        docs = _unpacked(pieces)
        word, pair, context, begins = _token_counts(docs, found)
        own = np.repeat(~np.asarray(docs["held_out"]), np.diff(begins))
        bucket, shares = _shares(*(x[own] - 1 for x in (word, pair, context)), tokens - 1, words)
        steps = np.where(shares[:2] > 0, np.round(-4 * np.log2(np.maximum(shares[:2], 1e-18))), 255).astype(np.int64)
        codes, n = np.unique((bucket << 16) | (steps[0] << 8) | steps[1], return_counts=True)
        return pa.table({"code": codes, "n": n})

    sums = (packed(blocks).groupBy("block").cogroup(counts.filter("block >= 0").groupBy("block"))
                  .applyInArrow(histogram, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((BUCKETS, 3), 1 / 3)
    code, n = sums["code"].to_numpy(np.int64), sums["n"].to_numpy(float)
    steps = np.stack([code >> 8 & 255, code & 255])
    shares = np.vstack([np.where(steps < 255, 2.0 ** (-steps / 4), 0.0), np.full((1, len(code)), 1 / (words + 1))])
    for _ in range(rounds):
        parts = weights[code >> 16].T * shares
        parts *= n / parts.sum(0)
        # The added constant keeps every share possible in buckets with few words.
        gathered = np.stack([np.bincount(code >> 16, p, BUCKETS) for p in parts], 1) + 0.1
        weights = gathered / gathered.sum(1, keepdims=True)
    return Mixture(tokens, words, weights)


def score(docs: DataFrame, held_out, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text with a model of those that aren't held out."""
    blocks = docs.select(
        F.expr(f"monotonically_increasing_id() div {BLOCK_DOCS}").alias("block"), F.col(f"`{id_column}`").alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").cast("string").alias("text"))
    shards = max(1, docs.count() // (BLOCK_DOCS * BLOCKS_PER_SHARD))
    counts = cut_lineage(corpus_counts(blocks, shards))
    model = fit(blocks, counts)

    def score_block(key, pieces: pa.Table, found: pa.Table) -> pa.Table:
        docs = _unpacked(pieces)
        word, pair, context, begins = _token_counts(docs, found)
        bucket, shares = _shares(word, pair, context, model.tokens, model.words)
        chance = np.log10((model.weights[bucket].T * shares).sum(0))
        base = np.log10((word + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        add = lambda values: np.add.reduceat(values, begins[:-1])
        return pa.table({
            "id": docs["id"], "held_out": docs["held_out"], "n_tokens": np.diff(begins), "n_known": add((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(docs), model.tokens), "base_score": add(base), "score": add(chance)})

    kind = blocks.schema["id"].dataType.simpleString()
    scored = (packed(blocks).groupBy("block").cogroup(counts.filter("block >= 0").groupBy("block")).applyInArrow(
        score_block, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    return scored.withColumnRenamed("id", id_column)


def run_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model of the four fifths that aren't held out."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
