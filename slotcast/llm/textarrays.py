"""Whole-column text work in numpy: words, word hashes and n-gram hashes straight from Arrow buffers.

A word is a run of bytes outside ASCII white space (blank, tab, line feed, vertical tab, form
feed, carriage return). Texts are handled in slices of bounded size, so memory does not depend
on the batch size Spark chose; one text is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
#: Work on a slice takes up to forty times its size, and a Python worker keeps that memory when it is done.
MAPPED_BYTES = 1 << 18

_ROOT = np.uint64(0x9E3779B97F4A7C15)
_ROOT_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that equal low bits of the input leave no trace."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        for k, root in enumerate((_ROOT, _ROOT_INVERSE)):
            table = np.full(length, root, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of data[start:end] for each span; equal bytes give equal hashes in any slice."""
    powers, inverses = _power_tables(max(len(data), 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


class TextSlice:
    """Some texts of a column: their bytes, where each text begins, and their first row's place in the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text the place of its first word (one more at the end)."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~WHITE[self.data]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        cuts = self.offsets[1:-1]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        begins[joined] = True
        stops[joined] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every word (A-Z lower-cased on request), and each text's first word."""
        starts, ends, firsts = self.word_spans()
        return span_hashes(self.data, starts, ends, fold_case), firsts


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cuts a string column into slices of about max_bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order, by a plain sort, which is many times faster here than np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run, no word none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ROOT + words[k:len(words) - size + 1 + k]
    return distinct(mix(runs))


def map_texts(df: DataFrame, text: str, keep: list[str], compute: Callable[[TextSlice], list], made: str) -> DataFrame:
    """Runs `compute` over every whole text and returns the kept columns with its results.

    `compute` gets a TextSlice and returns one array for each column of the DDL string `made`,
    with one entry for each text. Results leave slice by slice, so long ones never pile up.
    Rows stay in their partition; nothing is shuffled. A kept column that has the name of a made one
    gives way to it.
    """
    keep = [name for name in keep if name not in StructType.fromDDL(made).names]
    narrow = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = StructType(narrow.schema.fields[:-1] + StructType.fromDDL(made).fields)

    def run(batches):
        for batch in batches:
            for piece in text_slices(batch.column(len(keep)), MAPPED_BYTES):
                kept = batch.slice(piece.first, len(piece)).columns[:-1]
                yield pa.RecordBatch.from_arrays(kept + [pa.array(made) for made in compute(piece)], names=schema.names)

    return narrow.mapInArrow(run, schema)
