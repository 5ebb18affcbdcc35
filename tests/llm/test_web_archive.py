import base64
import gzip
import hashlib
import random
import time

from shelfspark.llm.storage import shared_path
from shelfspark.llm.web_archive import read_archive, salvage, sha1_digest, write_archive


def record(n, payload=b"text"):
    """A record made up for the test."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_sound_records_after_damage_are_found_and_gaps_are_logged():
    bad = record(2).replace(b"Content-Length: 2", b"Content-Length: 9")
    data = record(1) + bad + record(3) + b"junk" + record(4)
    found = [(x.kind, x.at, x.size) for x in salvage(data)]
    sizes = len(record(1)), len(bad)
    assert found[:2] == [("record", 0, sizes[0]), ("gap", sizes[0], sizes[1])]
    assert [k for k, _, _ in found] == ["record", "gap", "record", "gap", "record"]
    assert sum(size for _, _, size in found) == len(data)


def test_damaged_gzip_members_are_skipped():
    members = [gzip.compress(record(i, b"x" * 500 + bytes([65 + i]))) for i in range(3)]
    broken = members[1][:30] + b"\0\0\0\0" + members[1][34:]
    found = list(salvage(members[0] + broken + members[2]))
    assert [x.headers.get("warc-record-id") for x in found] == ["<urn:page:0>", None, "<urn:page:2>"]
    assert found[1].size == len(broken)
    assert list(salvage(b"")) == []


def test_pages_come_back_and_equal_ones_are_revisits(spark):
    page = "é\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(1, "http://a/ b", page), (7, None, page), (3, "http://c/", page), (4, "u", "short"), (5, "u", "short")]
    rows += [(None, "u", page), (6, "u", None), (8, "u", "")]
    path = shared_path(spark)
    write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.refers_to} == {
        1: ("revisit", 7),
        3: ("revisit", 7),
    }
    assert {r.kind for r in found.values()} == {"record"} and len(found) == len(rows)
    assert found[7].payload.decode() == page and found[1].payload_bytes == len(page.encode())
    assert found[1].payload_digest == found[7].payload_digest and found[6].payload_bytes == 0


def test_ordinary_archives_are_read_in_linear_time():
    def member(i, label):
        payload = random.Random(i).randbytes(60_000)
        digest = hashlib.sha1(payload)
        text = {"base32": base64.b32encode(digest.digest()).decode(), "hex": digest.hexdigest().upper(), "none": "?"}[label]
        head = f"WARC-Payload-Digest: {'md5' if label == 'none' else 'sha1'}:{text}\r\nContent-Length: "
        return gzip.compress(record(i, payload).replace(b"Content-Length: ", head.encode(), 1), 1)

    kinds = ["base32", "hex", "none"]
    members = [member(i, kinds[i % 3]) for i in range(1000)]
    members[500] = members[500][:9000] + b"\0" * 9 + members[500][9009:]  # deliberately damaged, made up for the test
    start = time.perf_counter()
    found = list(salvage(b"".join(members)))
    assert time.perf_counter() - start < 20  # 60 MB; over a minute if each member copied the rest of the file
    assert [x.kind for x in found] == ["record"] * 500 + ["gap"] + ["record"] * 499
    assert sum(x.size for x in found) == sum(map(len, members))
    assert sha1_digest("sha1:" + "A" * 32) == "00" * 20 and sha1_digest("md5:1") is None and sha1_digest("") is None
