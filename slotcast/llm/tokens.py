"""Token ids of whole texts by a byte-level BPE vocabulary, encoded once per distinct word.

The vocabulary's split pattern never joins a word with the white space after it, so a text can be
cut before every single white-space character between two words. Each distinct cut is encoded
once and the ids are put back together with numpy, which is several times faster than encoding
every text. Texts with other Unicode white space are encoded in one go.

The vocabulary's added tokens, such as an end-of-text mark, keep their own id where a text holds them.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.llm.textarrays import WHITE, TextSlice, span_hashes, text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = "byte_bpe_50k.json"
CACHED_WORDS = 200_000
_OTHER_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|[\x1c-\x1f]")


def token_count(text: Column, folder: str) -> Column:
    """How many tokens each text has, with its end token; a null text has that one only."""
    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(folder)
        for column in texts:
            sizes = [np.diff(tokenizer.encode(piece)[1]) + 1 for piece in text_slices(column)]
            yield pa.array(np.concatenate(sizes) if sizes else [], pa.int64())

    return count(text.cast("string"))


class WordTokenizer:
    """Encodes slices of texts; keeps the ids of up to CACHED_WORDS words between slices."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, ADDED_TOKENS), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._encode = encoding.encode_ordinary
        self._encode_added = partial(encoding.encode, allowed_special="all", disallowed_special=())
        self._added = [token.encode() for token in added]
        self._cache: dict[int, list[int]] = {}

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice in a row, and where each text's ids begin (one more at the end)."""
        data, offsets = piece.data, piece.offsets
        white = np.ones(len(data) + 2, bool)
        white[1:-1] = WHITE[data]
        cut = white[1:-1] & ~white[:-2] & ~white[2:]
        text_bytes = data.tobytes()
        for found in _OTHER_SPACE.finditer(text_bytes):
            text = np.searchsorted(offsets, found.start(), "right") - 1
            cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, where, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        # Looking for added tokens takes longer, so it is only done where there are some.
        encode = self._encode_added if any(token in text_bytes for token in self._added) else self._encode
        cache, words = self._cache, []
        for code, a, b in zip(hashes.tolist(), starts[where].tolist(), ends[where].tolist()):
            ids = cache.get(code)
            if ids is None:
                ids = encode(data[a:b].tobytes().decode("utf-8", "replace"))
                if b - a < 64:
                    cache[code] = ids
            words.append(ids)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(words), np.uint32, int(sizes.sum()))
        lengths = sizes[back]
        after = np.cumsum(lengths)
        places = np.arange(after[-1]) + np.repeat((np.cumsum(sizes) - sizes)[back] - after + lengths, lengths)
        return flat[places], np.append(0, after)[np.searchsorted(starts, offsets)]
