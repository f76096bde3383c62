"""Hierarchical packing of documents into fixed-size token windows with several window sizes.

Every document is cut into full windows of the largest size; its rest goes to the tier of the
smallest window that holds it. Tiers are packed from the longest rest down: a rest opens a window
of its tier, and the gap after it is filled from shorter rests, the best-fitting first. If none
fits, the shortest is cut. Windows are therefore full; only the last tokens of a Spark partition
are laid out in windows of smaller powers of two. Sequences of one window size are gathered in
step groups of equal token count, so that every training step does the same work.

Each partition is packed on its own in bounded memory, without a shuffle, so the result is
reproducible when the input is a stored table. A null or empty text still yields its end token.
Repeated rows are packed once for each row. Other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.llm.textarrays import text_slices
from slotcast.llm.tokens import WordTokenizer
from slotcast.session import table_path

WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 16 * WINDOWS[0]
BUFFER_TOKENS = 1 << 20
END_TOKEN = 1
COLUMNS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "window_tokens long, step_group long")


class Packer:
    """Packs the documents of one partition.

    A rest is (length, arrival number, start, document); a document is (identifier, ids, place of its first id, number of ids).
    """

    def __init__(self, partition: int, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows = sorted(windows)
        self.step_tokens = step_tokens
        self.base = partition << 33
        self.sequences = self.arrivals = self.buffered = 0
        self.rests: list[tuple] = []
        self.steps: dict[int, list[int]] = {}
        self.step_count = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: np.ndarray) -> None:
        """Emits the document's full windows and keeps the rest."""
        size, start = self.windows[-1], 0
        document = (doc, ids, 0, len(ids))
        while len(ids) - start >= size:
            self._emit([(size, 0, start, document)], size)
            start += size
        if start < len(ids):
            # A copy, so that the rest doesn't hold on to all ids of a long document.
            self._keep(len(ids) - start, start, (doc, ids[start:].copy(), start, len(ids)))
            self.buffered += len(ids) - start
        if self.buffered >= BUFFER_TOKENS:
            self.pack()

    def _keep(self, length: int, start: int, document: tuple) -> None:
        self.arrivals += 1
        insort(self.rests, (length, self.arrivals, start, document), key=lambda r: r[:2])

    def _take(self, gap: int) -> tuple:
        """The longest rest that fits the gap, or as much of the shortest as fits."""
        fit = bisect_right(self.rests, gap, key=lambda r: r[0])
        if fit:
            return self.rests.pop(fit - 1)
        length, arrival, start, document = self.rests.pop(0)
        self._keep(length - gap, start + gap, document)
        return gap, arrival, start, document

    def pack(self, last: bool = False) -> None:
        """Fills windows until the kept rests can't fill one more; at the last, lays out those too."""
        while self.rests:
            pieces = [self.rests.pop()]
            size = next(w for w in self.windows if w >= pieces[0][0])
            gap = size - pieces[0][0]
            while gap and self.rests:
                pieces.append(self._take(gap))
                gap -= pieces[-1][0]
            if not gap:
                self._emit(pieces, size)
            elif last:
                self._emit_rest(pieces, size - gap)
            else:
                for length, _, start, document in pieces:
                    self._keep(length, start, document)
                break
        self.buffered = sum(r[0] for r in self.rests)

    def _emit_rest(self, pieces: list[tuple], total: int) -> None:
        """Cuts what fills no window into windows of the powers of two that add up to it."""
        while total:
            size = 1 << (total.bit_length() - 1)
            taken, room = [], size
            while room:
                length, arrival, start, document = pieces.pop(0)
                if length > room:
                    pieces.insert(0, (length - room, arrival, start + room, document))
                    length = room
                taken.append((length, arrival, start, document))
                room -= length
            self._emit(taken, size)
            total -= size

    def _emit(self, pieces: list[tuple], size: int) -> None:
        step = self.steps.get(size)
        if step is None or step[1] + size > self.step_tokens:
            step = self.steps[size] = [self.step_count, 0]
            self.step_count += 1
        step[1] += size
        offset = 0
        for length, _, start, (doc, ids, first, doc_tokens) in pieces:
            cut = ids[start - first:start - first + length].astype("<u4").tobytes()
            self.rows.append((doc, start, length, zlib.crc32(cut), doc_tokens, self.base + self.sequences, offset,
                              size, self.base + step[0], cut))
            offset += length
        self.sequences += 1


def pack(docs: DataFrame, tokenizer_dir: str, id_column: str = "doc_id", text: str = "text",
         with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a window; with_ids adds the piece's token ids as little-endian bytes."""
    narrow = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").cast("string").alias("_text"))
    made = StructType.fromDDL(COLUMNS + (", ids binary" if with_ids else ""))
    schema = StructType(narrow.schema.fields[:1] + made.fields)

    def run(batches):
        tokenizer, packer, kind = WordTokenizer(tokenizer_dir), Packer(TaskContext.get().partitionId()), None

        def ready():
            rows, packer.rows = packer.rows, []
            columns = list(zip(*rows))[:len(schema)]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], kind), *map(pa.array, columns[1:])], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            keys = batch.column(0).to_pylist()
            for piece in text_slices(batch.column(1)):
                ids, begins = tokenizer.encode(piece)
                for k in range(len(piece)):
                    packer.add(keys[piece.first + k], np.append(ids[begins[k]:begins[k + 1]], np.uint32(END_TOKEN)))
                if len(packer.rows) > 5000:
                    yield ready()
        packer.pack()
        packer.pack(last=True)
        if packer.rows:
            yield ready()

    return narrow.mapInArrow(run, schema)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents with the tokenizer files in TOKENIZER_DIR."""
    return pack(spark.read.parquet(table_path(folder, "documents")), os.environ["TOKENIZER_DIR"])
