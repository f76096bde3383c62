"""Jobs with side effects: ingestion, submission files, candidates and streams."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from slotcast.plans import submission as sb
from slotcast.sources import readers

from .conftest import assert_frames_match, duck_for, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_final_submission_file(spark, scale):
    base = scale_dir(scale)
    out = tempfile.mkdtemp(prefix="slotcast-sub-")
    got = sb.final_submission(spark, base, out).toPandas()
    want = duck_for(base).execute(sb.FINAL_SUBMISSION_SQL).df()
    assert_frames_match(got, want, ["Index"])
    with open(f"{out}/submission.csv", "rb") as fh:
        raw = fh.read()
    assert raw.startswith(b"Index,demand\n") and b"\r" not in raw
    back = pd.read_csv(f"{out}/submission.csv")
    assert back["Index"].is_monotonic_increasing
    # a rerun keeps the earlier file aside and leaves exactly one current file
    sb.final_submission(spark, base, out)
    assert len([f for f in os.listdir(out) if f == "submission.csv"]) == 1
    assert not [f for f in os.listdir(out) if ".staging-" in f]


def test_stack_submission_and_lacking_ids(spark):
    base = scale_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="slotcast-stack-")
    got = sb.write_submission(spark, base, out).toPandas()
    want = duck_for(base).execute(sb.WRITE_SUBMISSION_SQL).df()
    assert_frames_match(got, want, ["Index"])
    lacking = spark.read.parquet(f"{out}/lacking_ids").count()
    n_test = readers.read_test_rows(spark, base).select("Index").distinct().count()
    assert lacking + len(got) == n_test


def test_candidates_written_per_name(spark):
    base = scale_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="slotcast-cand-") + "/c"
    got = sb.write_candidates(spark, base, out).toPandas()
    want = duck_for(base).execute(sb.WRITE_CANDIDATES_SQL).df()
    assert_frames_match(got, want, ["candidate", "Index"])
    one = spark.read.parquet(f"{out}/candidate=mix_90").select("Index", "demand")
    assert one.count() == (want["candidate"] == "mix_90").sum()


def _split_files(spark, base, n):
    """Copy demand_obs into ``n`` files by an id hash, with re-sent copies again in the last."""
    src = tempfile.mkdtemp(prefix="slotcast-stream-src-")
    raw = readers.read_observations(spark, base)
    bucket = F.pmod(F.xxhash64("Index"), F.lit(n))
    for i in range(n):
        part = raw.filter(bucket == i)
        if i == n - 1:
            part = part.unionByName(raw.filter(bucket == 0).limit(50))
        part.coalesce(1).write.parquet(f"{src}/batch{i}")
        name = [f for f in os.listdir(f"{src}/batch{i}") if f.endswith(".parquet")][0]
        os.rename(f"{src}/batch{i}/{name}", f"{src}/demand_obs_{i}.parquet")
    return src
