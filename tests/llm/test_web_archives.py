"""Archives read back in ranges of any size."""

import gzip
import hashlib

import pytest

from zonecast.llm.web_archives import read_archives, records_in_range, write_archives

SHARED = "<p>made-up page</p>" * 80
PAGES = [(1, "http://a.example/", SHARED), (2, None, None), (3, "http://b.example/x y\r\nz", ""), (4, "http://a.example/", SHARED),
         (5, "é", "short"), (6, "é", "short"), (7, "c", "é" * 500), (8, "c", "é" * 500), (9, "d", "x" * 3_000_000), (10, "e", SHARED)]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    rows = [(*page, "kept out") for page in PAGES]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    return write_archives(pages.repartition(3), str(tmp_path_factory.mktemp("archives") / "pages")).cache()


def test_equal_payloads_are_stored_once(files):
    got = {row["record_id"]: row for row in read_archives(files).collect()}
    assert len(got) == len(PAGES)
    stored = {"urn:page:1": "urn:page:10", "urn:page:4": "urn:page:10", "urn:page:7": "urn:page:8"}
    for page_id, _, html in PAGES:
        row, payload = got[f"urn:page:{page_id}"], (html or "").encode()
        assert row["refers_to"] == stored.get(row["record_id"])
        assert row["record_type"] == ("revisit" if row["refers_to"] else "response")
        assert row["payload"] == (None if row["refers_to"] else payload)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())


@pytest.mark.parametrize("size", [37, 1000, 1 << 20])
def test_every_record_belongs_to_one_range(files, size):
    whole = read_archives(files).select("path", "offset", "record_id").collect()
    parts = read_archives(files, size).select("path", "offset", "record_id").collect()
    assert sorted(whole) == sorted(parts)


def test_other_members_and_cut_files_are_skipped(tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    good, other = gzip.compress(record), gzip.compress(b"no record")
    path = tmp_path / "mixed.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08 junk" + other + good + b"\x1f\x8b" + good + good[:-9])
    found = list(records_in_range(str(path), 0, path.stat().st_size))
    assert [(row["record_id"], row["payload"]) for row in found] == [("urn:x:1", b"abc")] * 2


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "none"))).collect() == []
