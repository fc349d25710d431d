"""Archives read back exactly from any byte ranges."""

import hashlib
import tempfile
import zlib
from base64 import b32decode, b32encode

from stockpulse.llm.warc import _parse, _record, mark_revisits, read_archives, write_archives


def test_round_trip_in_ranges_of_any_size(spark):
    rows = [(i, f"http://example.com/{i} x", f"<p>é{i % 40}</p>" * (i % 40)) for i in range(300)]
    rows += [(None, None, None), (7, "http://example.com/again", rows[7][2]), (500, "", "\r\n\r\nWARC/1.1 " * 9)]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, sha1 string")
    archives = write_archives(mark_revisits(pages.repartition(3)), tempfile.mkdtemp(prefix="archives-"))
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original = first[html or ""]
        own = page_id == original
        want.append((page_id, "response" if own else "revisit", len(payload), b32encode(hashlib.sha1(payload).digest()).decode(),
                     None if own else original, payload if own else b""))
    for split in (61, 1000, 10**9):
        got = read_archives(archives, split).select(
            "page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload").collect()
        assert sorted(map(str, ((*r[:5], bytes(r[5])) for r in got))) == sorted(map(str, want))
    assert read_archives(write_archives(mark_revisits(pages.limit(0)), tempfile.mkdtemp(prefix="archives-"))).count() == 0


def test_bytes_that_only_look_like_a_member_are_passed_over(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    path, size = write_archives(mark_revisits(pages), folder).first()
    noise = b"\x1f\x8b\x08junk" + zlib.compressobj(1, zlib.DEFLATED, 31).compress(b"not an archive") + b"\x1f\x8b"
    with open(path, "rb") as source, open(f"{folder}/noisy.warc.gz", "wb") as out:
        out.write(noise + source.read() + noise)
    noisy = spark.createDataFrame([(f"{folder}/noisy.warc.gz", size + 2 * len(noise))], "path string, bytes long")
    assert [r["page_id"] for r in read_archives(noisy, 10).collect()] == [1]


def test_length_and_digest_are_those_of_the_payload_read():
    # made-up damage: the stored page differs from the one that the headers describe
    sha1 = hashlib.sha1(b"<p>whole</p>").hexdigest()
    record = _record(1, "u", "<p>whole</p>", sha1, None, "1970-01-01T00:00:00Z")
    length, digest = _parse(record.replace(b"whole</p>\r\n\r\n", b"cut"))[3:5]
    assert (length, b32decode(digest)) == (6, hashlib.sha1(b"<p>cut").digest())
    revisit = _record(2, "u", "<p>whole</p>", sha1, 1, "1970-01-01T00:00:00Z")
    assert _parse(revisit)[3:5] == (12, b32encode(bytes.fromhex(sha1)).decode())
