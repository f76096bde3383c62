"""The manifest's trees, proofs and checks against plain Python on small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slotcast.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root and, for each leaf, the hashes before and after its way up."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for path, k in zip(paths, at):
            start = k // 8 * 8
            path.append(("".join(level[start:k]), "".join(level[k + 1:start + 8])))
        at, level = [k // 8 for k in at], [h(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0], paths


def plain(rows, copy):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = [sorted(groups[g], key=lambda r: (r[0], leaf_of(r))) for g in names]
    trees = [tree([leaf_of(r) for r in group]) for group in ordered]
    root, upper = tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), above in zip(ordered, trees, upper):
        for row, path in zip(group, paths):
            folded = leaf_of(copy(row))
            for before, after in path + above:
                folded = h(before, folded, after)
            found.append((row[0], leaf_of(row), subroot, root, h(*(b + a for b, a in path + above)), folded, folded == root))
    return sorted(found)


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_equal_plain_python(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    sizes = {None: 9, "": 1, "en": 600 if digits == 3 else 150, "de": 8, "fr": 64, "é": 65, "z": 2, "a": 1, "b": 1, "c": 1}
    rows, k = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            k += 1
            rows.append(((k * 7919) % 10007, None if k % 5 else f"s{k}", lang, None if k % 7 == 0 else k, None if k % 11 == 0 else f"Text {k} é\n" * (k % 4)))
    rows.append(rows[3])
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, root string, rank int")
    hit = F.col("doc_id") % 3 == 0
    got = manifest.check_copy(docs, {"text": F.when(hit, F.lower("text")).otherwise(F.col("text"))})
    want = plain(rows, lambda r: (*r[:4], r[4].lower() if r[4] and r[0] % 3 == 0 else r[4]))
    assert sorted(map(tuple, got.collect())) == want
    assert {w[-1] for w in want} == {True, False}


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.check_copy(docs, {}).first()
    assert row["leaf"] == row["root"] == row["folded_root"] == h("-----") and row["proof_sha256"] == h("") and row["verified"]
    assert manifest.check_copy(docs.filter("doc_id > 0"), {}).count() == 0
