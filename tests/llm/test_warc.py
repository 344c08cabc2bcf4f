import base64
import gzip
import hashlib
import json
import os

from strata.llm.warc import archive_pages, read_records, with_payload_size

PAGES = [(1, "http://a/é x\r\ny", "<p>same</p>"), (5, "http://b", "<p>same</p>"), (3, None, "<p>same</p>"), (4, "http://c", None),
         (6, "http://d", ""), (7, "http://e", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n"), (8, "http://f", "é" * 2_000_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    index = archive_pages(pages)
    rows = {r.page_id: r for r in read_records(index).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 5, 3: 5, 5: None, 4: 6, 6: None, 7: None, 8: None}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id].payload == (payload if rows[page_id].refers_to is None else b"")
    sizes = with_payload_size(read_records(index).selectExpr(
        "page_id", "length(payload) as payload_bytes", "payload_digest", "record_type", "refers_to"))
    assert {r.page_id: r.payload_bytes for r in sizes.collect()} == {i: len((h or "").encode()) for i, _, h in PAGES}


def test_members_and_side_index(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    for path in {r.path for r in archive_pages(pages, least_bytes=1).collect()}:
        path = path.removeprefix("file://")
        with open(path, "rb") as archive, open(path + ".idx") as index:
            data, at = archive.read(), 0
            for entry in map(json.loads, index):
                assert entry["offset"] == at and entry["path"] == os.path.basename(path)
                at += entry["length"]
                assert gzip.decompress(data[entry["offset"]:at]).startswith(b"WARC/1.1\r\n")
            assert at == len(data)
    assert archive_pages(pages.limit(0)).count() == 0
