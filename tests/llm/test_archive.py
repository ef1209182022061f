"""Web archives: round trips, revisits and what other programs read from the files."""

import datetime as dt
import glob
import hashlib
import io
import os
import random

import zstandard

from sectorscope.llm import queries, warc

KIND = "page_id long, url string, html string, frame string"
SEPARATOR = warc.EMPTY_FRAME.decode()


def test_pages_come_back_and_repeats_are_stored_once(spark, scratch):
    rng = random.Random(5)
    page = lambda n: "<p>" + " ".join(rng.choice(["día", "sol", "mar", "luz", "日本"]) + str(rng.randrange(99)) for _ in range(n)) + "</p>"
    long, copied, small = page(60_000), page(400), "<p>short</p>"
    noise = SEPARATOR.join("".join(chr(rng.randrange(1, 127)) for _ in range(40)) for _ in range(50))  # holds the separator itself
    rows = [(i, f"http://a.example/{i}", page(300), "x") for i in range(100, 160)]
    rows += [(1, "http://a.example/ü \r\nb", copied, "x"), (2, None, copied, "x"), (9, "http://a.example/9", copied, None), (9, "http://a.example/9", copied, None)]
    rows += [(3, "u", small, "x"), (4, "u", small, "x"), (5, "u", None, "x"), (6, "u", "", "x"), (7, "u", long, "x"), (8, "u", noise, "x")]
    path = os.path.join(scratch, "archive")
    pages = spark.createDataFrame(rows, KIND)
    warc.write_archive(pages.repartition(3), path, date=dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc))
    got = sorted(warc.read_archive(spark, path).collect(), key=lambda r: r["record_id"])
    assert [r["record_id"] for r in got] == sorted(r[0] for r in rows)
    texts = {i: (html or "").encode() for i, _, html, _ in rows}
    for r in got:
        body = texts[r["record_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        again = r["record_id"] in (1, 2)
        assert (r["record_type"], r["refers_to"], r["payload"]) == (("revisit", 9, None) if again else ("response", None, body))
    urls = {r["record_id"]: r["url"] for r in got}
    assert urls[1] == "http://a.example/ü%20%0D%0Ab" and urls[2] == "about:blank"

    # Any decompressor that knows the dictionary reads a whole file; the empty frames between records vanish.
    whole = b""
    for name in glob.glob(f"{path}/part-*"):
        with open(name, "rb") as f:
            raw = f.read()
        assert raw[:4] == warc.DICTIONARY_FRAME
        known = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(raw[8 : 8 + int.from_bytes(raw[4:8], "little")]))
        whole += zstandard.ZstdDecompressor(dict_data=known).stream_reader(io.BytesIO(raw), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\nWARC-Type: re") == len(rows) and whole.count(copied.encode()) == 2


def test_archives_of_few_or_no_pages(spark, scratch):
    for n in (0, 1):  # too few to train a dictionary
        path = os.path.join(scratch, f"archive{n}")
        warc.write_archive(spark.createDataFrame([(1, "u", "<p>a</p>", "x")] * n, KIND), path)
        assert [bytes(r["payload"]) for r in warc.read_archive(spark, path).collect()] == [b"<p>a</p>"] * n


def test_query_over_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").where("page_id IS NOT NULL").collect()
    want = sorted((r["page_id"], len((r["html"] or "").encode()), hashlib.sha1((r["html"] or "").encode()).hexdigest()) for r in pages)
    got = queries.web_archive(spark, odd).collect()
    assert sorted(tuple(r)[:3] for r in got) == want
    assert {r["record_type"] for r in got} <= {"response", "revisit"}
