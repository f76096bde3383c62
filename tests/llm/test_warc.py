"""Web archives: exact round trips of made-up pages, and records that are cut, shuffled or damaged."""

from __future__ import annotations

import gzip
from hashlib import sha256

import pytest

from slotcast.llm import warc
from slotcast.session import scratch_dir

LONG = "<p>é日本 " + "some words\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9000 + "</p>"
COPY = "<html>" + "the same page again " * 8
# Made-up pages: copies, a record's beginning inside a page, a null, an empty page, a short copy and odd addresses.
PAGES = [(7, "http://a/1", COPY), (3, "http://a/2", COPY), (9, None, COPY), (1, "http://a/\r\nx: y", "short"), (2, "", "short"), (4, "u", None),
         (5, "u", ""), (6, "u", LONG), (8, "u", LONG), (10, "u", LONG + "!"), (11, "u", "0\r\n\r\n"), (12, "u", "\r\n\r\n" * 90), (13, "u", "x\r\n\r\nWARC/1.1\r\n"),
         (20, "u", "x\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\n\r\n\r\n\r\nWARC/1.1\r\ny")]


def test_round_trip(spark):
    rows = PAGES + [(14, "u", "y" * n) for n in (99, 100, 8191, 8192, 8193, 65536)] + [PAGES[0], (None, "u", COPY)]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, digest string, size int")
    folder = scratch_dir(spark, "archive-test")
    warc.write_archive(pages, folder)
    got = warc.read_archive(spark, folder).collect()
    first = {}
    for key, _, html in rows:
        if key is not None and len((html or "").encode()) >= 100:
            first[html] = min(key, first.get(html, key))
    want = []
    for key, _, html in rows:
        payload = (html or "").encode()
        again = key is not None and first.get(html, key) != key
        want.append((None if key is None else str(key), "revisit" if again else "response", str(first[html]) if again else None, len(payload),
                     sha256(payload).hexdigest(), None if again else payload, True))
    order = lambda row: (row[0] or "", row[3], row[4])
    assert sorted([(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
                    None if r["payload"] is None else bytes(r["payload"]), r["intact"]) for r in got], key=order) == sorted(want, key=order)


def test_parts_come_in_any_order_and_from_any_file(spark, tmp_path):
    payload = bytes(range(256)) * 40
    parts = list(warc.page_records(5, "u", payload, sha256(payload).hexdigest(), None, "2024-01-01T00:00:00Z", 1000))
    lost = list(warc.page_records(6, "u", payload, sha256(payload).hexdigest(), None, "2024-01-01T00:00:00Z", 1000))
    bad = warc.record({"WARC-Type": "response", "Page-ID": 7}, warc.HTTP_HEAD + b"zz\r\n")
    info = warc.record({"WARC-Type": "warcinfo"}, b"software: none\r\n")
    assert len(parts) > 5
    # Archives of other writers compress every record by itself.
    cut = warc.record({"WARC-Type": "response", "Page-ID": 8}, warc.HTTP_HEAD + warc.chunked(payload))[:-5000]
    for name, chosen in (("a", [info, *parts[::-2], bad, cut]), ("b", [*parts[-2::-2], *lost[:3], *lost[4:]])):
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(one + warc.END) for one in chosen))
    got = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert set(got) == {"5", "6", "7", "8"}
    assert bytes(got["5"]["payload"]) == payload and got["5"]["intact"]
    assert not got["6"]["intact"] and not got["7"]["intact"] and not got["8"]["intact"]


@pytest.mark.parametrize("body", [b"", b"5\r\nabc", b"3\r\nabc", b"3\r\nabcde0\r\n\r\n", b"x\r\n"])
def test_broken_framing(body):
    assert warc.unchunked(body) is None


def test_framing_with_extensions():
    assert warc.unchunked(b"3;name=value\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n") == b"abc0123456789"


def test_no_pages(spark):
    folder = scratch_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder).count() == 0
