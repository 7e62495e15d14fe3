"""Round trips of WARC archives, and reading no more than asked for."""

from __future__ import annotations

import gzip

from rfmstore.llm import warc
from rfmstore.llm.warc import digest, page_records, read_warc, write_warc


def test_round_trip(spark, tmp_path):
    long_page = "<p>" + "é漢 text\r\n\r\n" * 30_000
    rows = [(1, "http://a/\r\nX: y", "one"), (2, None, "two"), (5, "u", "one"), (3, "u", "one"), (4, "u", None),
            (6, "u", ""), (7, "u", long_page), (None, "u", "two"), (2, "u", "two"), (8, "u", "HTTP/1.1\r\n\r\nx")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "archives")
    write_warc(page_records(pages), path)
    back = read_warc(spark, path).collect()
    assert len(back) == len(rows)
    text = {f"<urn:page:{'' if i is None else i}>": (html or "").encode() for i, _, html in rows}
    for r in back:
        payload = text[r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert bytes(r.payload) == (payload if r.record_type == "response" else b"")
    refers = {r.record_id: r.refers_to for r in back if r.record_type == "revisit"}
    assert refers == {"<urn:page:1>": "<urn:page:5>", "<urn:page:3>": "<urn:page:5>", "<urn:page:4>": "<urn:page:6>"}
    for file in (tmp_path / "archives").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") >= 1


def test_filters_reach_the_reader(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i // 2}") for i in range(20)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    write_warc(page_records(pages), path)
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 10
    reader = warc.ArchiveReader(path, True)
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")]))
    assert sum(1 for part in reader.partitions() for _ in reader.read(part)) == 10


def test_archives_of_other_writers(spark, tmp_path):
    """Members without a length field, in a folder without a listing."""
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(record) * 3)
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [("warcinfo", b"abcd")] * 3


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_warc(page_records(spark.createDataFrame([], "page_id long, url string, html string, sha1 int")), path)
    assert read_warc(spark, path).count() == 0
