"""Phrase mining against plain Python on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from slotcast.llm import collocations

ORDER = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, max_words=5, min_count=100, top=2000, covered_percent=100):
    """The same result from one counter of all phrases of a language."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                own.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in often.items():
            for size in range(2, len(p)):
                covered.update(q for k in range(len(p) - size + 1) if 100 * a >= covered_percent * own[q := p[k:k + size]])
        best = []
        for p, a in often.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts of few words, so that many phrases repeat; with odd white space, marks, nulls and copies.
    draw = np.random.default_rng(5)
    words = ["new", "york", "New", "city", "of", "the", "été", "日本", "x\x1cy", "a", "b|c"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \x0b", "\r\n"]
    texts = ["".join(w + g for w, g in zip(draw.choice(words, 60), draw.choice(gaps, 60))) for _ in range(60)]
    texts += ["in the middle of nowhere"] * 30 + ["", " \t\n", "one", None, "...", " ".join(["so"] * 50)]
    return [(("en", "fr", None, "")[k % 4], text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("settings", [dict(min_count=5), dict(min_count=3, max_words=3, top=7), dict(min_count=6, covered_percent=60)])
def test_phrases_equal_plain_counts(spark, rows, settings, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ENTRIES", 200)
    docs = spark.createDataFrame([(lang, text, "p", 1, 2) for lang, text in rows], "lang string, text string, phrase string, a int, prefix int")
    got = collocations.mine(docs, **settings).select(*ORDER).collect()
    assert sorted(map(tuple, got)) == plain(rows, **settings)
    assert len(got) > 10


def test_full_bitmap_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "MARKS", 64)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.mine(docs, min_count=5).select(*ORDER).collect())) == plain(rows, min_count=5)


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "too short"), (None, None)], "lang string, text string")
    assert collocations.mine(docs).count() == 0
    assert collocations.mine(docs.filter("lang = 'xx'")).count() == 0
