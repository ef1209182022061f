r"""Web archives in the WARC format, compressed record by record with a shared Zstandard dictionary.

A dictionary is trained on some of the records.  Every archive file begins with
it, compressed, in a skippable frame as the format for ``.warc.zst`` files lays down, and
each record is a frame of its own, so any record can be read alone and small
pages still compress well.  A payload that occurs several times is stored once;
the other captures become revisit records that refer to it.

Files are written and read by Spark's text source, which passes bytes through
unchanged, works with every file system and commits whole tasks only.  Its line
separator is an empty skippable frame, which decompressors ignore.
"""

from __future__ import annotations

import base64
import datetime as dt
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of the skippable frames that separate records and that hold the dictionary.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
#: Records and bytes of each that the dictionary is trained on, and its greatest size.
SAMPLED, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 112_640
LEVELS = range(3, 20)
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _uri(record_id: int) -> str:
    return f"<urn:x-record:{record_id}>"


def _header(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def warc_record(record_id: int, url: str | None, date: str, sha1: str, length: int, payload: bytes, refers_to: int | None) -> bytes:
    """One response or, with ``refers_to``, one revisit; ``length`` and ``sha1`` are those of the full payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", length)])
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "about:blank")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(record_id)), ("WARC-Date", date),
        ("WARC-Target-URI", target), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        *([("WARC-Profile", IDENTICAL_PAYLOAD), ("WARC-Refers-To", _uri(refers_to))] if revisit else []),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)),
    ]
    return b"WARC/1.1\r\n" + _header(fields) + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record that :func:`warc_record` made; a revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].rpartition(":")[2][:-1]) if name in fields else None
    return {
        "record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def compressed(record: bytes, dictionary: zstandard.ZstdCompressionDict | None, levels: range = LEVELS) -> bytes:
    """The record as one frame that does not contain the separator.

    Blocks end within each separator in the record, so that none is copied as
    it is; should one arise by chance, another level gives other bytes.
    """
    pieces = record.split(EMPTY_FRAME)
    for level in levels:
        out = zstandard.ZstdCompressor(level=level, dict_data=dictionary).compressobj(size=len(record))
        frame = []
        for i, piece in enumerate(pieces):
            if i:
                frame += [out.compress(EMPTY_FRAME[:4]), out.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK), out.compress(EMPTY_FRAME[4:])]
            frame.append(out.compress(piece))
        whole = b"".join([*frame, out.flush()])
        if EMPTY_FRAME not in whole:
            return whole
    raise ValueError("a record cannot be compressed without the separator")


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if they are too few or too small to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(id, sha1, refers_to) for captures whose payload a capture of greater id repeats."""
    big = pages.where(F.col("length") >= min_bytes).select("id", "sha1")
    kept = big.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return big.join(kept, "sha1").where("id < refers_to").distinct()


def write_archive(pages: DataFrame, path: str, min_bytes: int = 1000, date: dt.datetime | None = None) -> None:
    """Write one record for each row of (page_id, url, html) to archive files in the new folder ``path``.

    Of the captures of one payload of at least ``min_bytes``, that of the
    greatest id is the response and the others revisit it; rows that repeat its
    id are responses too.  A null text is an empty payload and a null address
    ``about:blank``.  Ids must not be null.  An empty table gives an archive
    without records.  ``date`` is the time of capture, now if not given.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload")).select(
        "id", "url", "payload", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("length")
    )
    ids = [r[0] for r in pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLED).collect()]
    chosen = rows.where(F.col("id").isin(ids)).withColumn("payload", F.substring("payload", 1, SAMPLE_BYTES)).limit(SAMPLED).collect()
    dictionary = train_dictionary([warc_record(r["id"], r["url"], stamp, r["sha1"], r["length"], bytes(r["payload"]), None) for r in chosen])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        body = compressed(dictionary, None)  # may hold the separator too
        first = [DICTIONARY_FRAME + struct.pack("<I", len(body)) + body] if dictionary else []
        for frame in frames:
            for at in range(0, len(frame), 512):
                part = frame.iloc[at : at + 512]
                refers_to = [None if pd.isna(r) else int(r) for r in part["refers_to"]]
                fields = zip(part["id"], part["url"], part["sha1"], part["length"], part["payload"], refers_to)
                records = [compressed(warc_record(i, url, stamp, sha1, n, body, to), trained) for i, url, sha1, n, body, to in fields]
                yield pd.DataFrame({"frame": first + records})
                first = []

    known = rows.join(revisits(rows, min_bytes), ["id", "sha1"], "left")
    stored = known.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))  # revisits need only its digest
    archive = stored.select("id", "url", "sha1", "length", "payload", "refers_to").mapInPandas(pack, "frame binary")
    archive.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload_bytes, payload_digest, payload) of every record in the archive at ``path``.

    Size and hexadecimal SHA-1 are those of the full payload, as the record
    states them; the payload itself is null for revisits.
    """
    frames = spark.read.option("lineSep", EMPTY_FRAME.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_FRAME)
    found = frames.where(is_dictionary).first()  # all files of an archive have the same one
    dictionary = zstandard.ZstdDecompressor().decompress(bytes(found["frame"])[8:]) if found else b""

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for frame in frames:
            for at in range(0, len(frame), 512):
                rows = [parse_record(reader.decompress(x)) for x in frame["frame"].iloc[at : at + 512]]
                yield pd.DataFrame(rows).astype({"refers_to": "Int64"})

    kind = "record_id long, record_type string, url string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return frames.where(~is_dictionary).mapInPandas(unpack, kind)
