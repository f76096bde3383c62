"""The corpus pipeline as a whole: its sequences decode to texts of the documents it kept."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import scale_dir


def test_sequences_decode_to_kept_texts(spark):
    folder = scale_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert len(pieces) and not pieces.duplicated(["sequence_id", "offset"]).any()
    # Mixing may take a document in several epochs; pieces of one epoch follow each other.
    for doc_id, own in pieces.groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert own["length"].sum() % len(ids) == 0
        for start, part in zip(own["start"], own["ids"]):
            assert np.frombuffer(part, "<u4").tolist() == ids[start:start + len(part) // 4]
