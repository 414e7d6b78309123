from __future__ import annotations

import base64
import hashlib

from skyband.llm.staging import Stage
from skyband.llm.warc import MAGIC, archive_pages, parse_record, read_archives

#: A whole record, to be met inside a payload.
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def expected(rows):
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", i))
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    return sorted((i, len((h or "").encode()), digest(h or ""), "response" if last[h or ""] == i else "revisit",
                   None if last[h or ""] == i else last[h or ""]) for i, _, h in rows)


def test_pages_come_back(spark):
    pages = [None, "", "<p>é</p>", "<p>é</p>", RECORD, f"x{RECORD}", f"{RECORD}tail", RECORD * 5, "WARC/1.0\r\n",
             "WARC/1.0\r\nContent-Length: 9999\r\n\r\n", "\r\n\r\n", "\r\n", "long " * 50_000, RECORD]
    rows = [(i * 7, None if i % 3 else f"http://a.example/ {i}\r\n", p) for i, p in enumerate(pages)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    for parts in (1, 4):
        got = archive_pages(df.repartition(parts)).collect()
        assert sorted(tuple(r)[:5] for r in got) == expected(rows)


def test_splits_inside_records(spark):
    rows = [(i, "u", f"{RECORD * (i % 4)} page {i} " * (i % 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(tuple(r)[:5] for r in archive_pages(df).collect()) == expected(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_pages(df).collect() == []


def test_broken_headers():
    assert parse_record(b"no header") is None
    assert parse_record(b"Content-Length: x\r\n\r\n") is None
    assert parse_record(RECORD.encode()[len(MAGIC):])[0] == len(RECORD) - len(MAGIC)
