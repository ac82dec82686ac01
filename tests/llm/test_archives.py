"""Archives: exact round trip, revisits, and the merged index."""

import gzip
import hashlib
import random
from pathlib import Path

from ordermart.llm.archives import capture_index, merge_runs, parse_archive, url_key, write_archives

HTML = [None, "", "short", "x" * 99, "é" * 50, "é" * 50, "x" * 100, "\r\n\r\n", "a\r\n\r\nWARC/1.1\r\n\r\n" * 9, "end\r\n" * 30,
        "\r\r\n\r\n" * 40 + "\r", "end\r\n" * 30, "\r\n" + "y" * 200 + "\r\n\r", "z\x00\x85 " * 90, "short", "long " * 300_000]


def stored(folder):
    """Payload of each record by page id, read with Python alone."""
    found = {}
    for path in Path(folder).glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        for offset, headers, block in parse_archive(data.split(b"\r\n\r\n")):
            assert data[offset:].startswith(b"WARC/1.1\r\n")
            found[headers["WARC-Record-ID"]] = block.partition(b"\r\n\r\n")[2].decode()
    return found


def test_round_trip_and_revisits(spark, scratch):
    rows = [(i, f"http://b{i % 3}.example.com/p?q= {i}\n" if i % 5 else None, h, "x", "y") for i, h in enumerate(HTML, 7)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, digest string, first string")
    write_archives(pages.repartition(3), f"{scratch}/a")
    first = {}
    for i, _, h, _, _ in rows:
        first.setdefault(h or "", i)
    got = {int(r.id): r for r in capture_index(spark, f"{scratch}/a").collect()}
    payloads = stored(f"{scratch}/a")
    assert len(got) == len(rows)
    for i, _, h, _, _ in rows:
        raw = (h or "").encode()
        source = first[h or ""] if len(raw) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if source == i else ("revisit", str(source)))
        assert payloads[f"<urn:page:{i}>"] == ("" if source != i else h or "")


def test_index_is_in_global_order(spark, scratch):
    rows = [(i, f"http://www{i % 7}.example.com/{i % 11}", f"page {i}", i % 5) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, day int").repartition(6)
    write_archives(pages, f"{scratch}/b", captured_at=pages.day.cast("timestamp"))
    found = [(r.url_key, r.captured_at) for r in capture_index(spark, f"{scratch}/b").collect()]
    assert len(found) == 400 and found == sorted(found)


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/c")
    assert capture_index(spark, f"{scratch}/c").collect() == []


def test_merge_runs():
    pick = random.Random(2)
    for k in range(9):
        runs = [sorted(pick.choices(range(50), k=pick.randrange(12))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key():
    assert url_key("HTTP://u@Www.Example.com/A?b") == "com,example,www)/a?b"
    assert url_key("") == ")/"
