import gzip
import hashlib
import os

from spacetile.llm.archive import read_archives, write_archives


def test_round_trip(spark, scratch):
    long = "<p>é" * 50
    # Made-up pages: copies, small copies, nulls, a repeated row and a URL with a line break.
    rows = [(5, "http://a/5", long), (3, "http://a/3", long), (9, None, long), (1, "http://a/1", "tiny"), (2, "http://a/2", "tiny"),
            (4, "http://a/\r\nX: y", None), (None, "http://a/", long), (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n" * 20), (3, "http://a/3", long)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, body string")
    folder = os.path.join(scratch, "archives")
    manifest = write_archives(pages, folder, file_bytes=600).collect()
    assert len(manifest) > 1 and sum(m.records for m in manifest) == len(rows)
    for m in manifest:
        with open(os.path.join(folder, m.name), "rb") as f:
            data = f.read()
        assert len(data) == m.bytes and hashlib.sha256(data).hexdigest() == m.sha256
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    got = read_archives(spark, folder).collect()
    want = []
    for page, _, html in rows:
        body = (html or "").encode()
        first = 3 if html == long and page not in (None, 3) else None
        want.append((page, len(body), hashlib.sha256(body).hexdigest(), "revisit" if first else "response", first))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got], key=key) == sorted(want, key=key)


def test_no_pages(spark, scratch):
    folder = os.path.join(scratch, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).collect() == []


def test_same_pages_give_the_same_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("spacetile.llm.archive.SHARD_BYTES", 20_000)
    rows = [(i if i % 50 else None, f"http://made.up/{i}", f"<p>{i % 90}</p>" * 60) for i in range(400)]
    files = []
    for parts in (3, 11):
        pages = spark.createDataFrame(rows[::-1] if parts == 3 else rows, "page_id long, url string, html string").repartition(parts)
        manifest = write_archives(pages, f"{scratch}/{parts}", file_bytes=2000)
        files.append(sorted((r.name, r.records, r.sha256) for r in manifest.collect()))
        assert sorted(os.listdir(f"{scratch}/{parts}")) == sorted([name for name, *_ in files[-1]] + ["manifest.parquet"])
    assert files[0] == files[1] and len(files[0]) > 5
