"""Write pages to WARC archives and read selected records back through an index.

Each record is a gzip member of its own, so it can be read without the rest of
its file.  Writing gives an index first: file, offset, length, URL and payload
digest of every record.  Readers pick records in the index alone; the byte
ranges they need are sorted and joined where they lie close together.

A page whose payload equals that of an earlier page is written as a revisit
record that refers to it.  Archives of tasks that were lost and run again stay unread,
because no index row names them.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.store import checkpoint, file_system, new_file, new_folder

#: Shorter payloads are stored again each time: a revisit record would be as long.
LEAST_REVISIT = 100
#: Ranges up to so many bytes apart are read at once, in reads of up to ``READ_BYTES``.
GAP, READ_BYTES = 64_000, 8_000_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record(page: dict, date: str) -> bytes:
    """One gzip member with the page's response or revisit record."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    body = HTTP if revisit else HTTP + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    if page["url"]:
        head["WARC-Target-URI"] = quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse(member: bytes) -> dict:
    """The record that a gzip member holds, its payload checked against the digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    payload = None if fields["WARC-Type"] == "revisit" else body.partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(fields["WARC-Payload-Length"]),
        "payload_digest": digest,
        "refers_to": number("WARC-Refers-To"),
        "payload": payload,
    }


def write_archives(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write a record for each page; gives the archives' folder and the stored index.

    ``pages`` needs ``page_id`` (unique, not null), ``url`` and ``html``; other
    columns are ignored.  A null ``html`` is an empty payload, a null ``url`` is left out.
    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the smallest ``page_id`` is
    written in full.  An empty table gives an empty index.
    """
    folder = new_folder(pages.sparkSession, "warc")
    body = F.coalesce("html", F.lit("")).cast("binary")
    facts = pages.select("page_id", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    facts = checkpoint(facts)
    first = facts.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    )
    # Most payloads occur once, so only the repeated ones are looked up.
    repeated = first.where("n > 1").select("digest", "first")
    known = facts.join(repeated, "digest", "left").select(
        "page_id", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )
    full = pages.select("page_id", "url", "html").join(known, "page_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, at = [], 0
        with new_file(folder, ".warc.gz") as (name, out):
            for batch in batches:
                for page in batch.to_pylist():
                    member = record(page, date)
                    out.write(member)
                    index.append((page["page_id"], page["url"], page["digest"], name, at, len(member)))
                    at += len(member)
        columns = list(zip(*index, strict=True)) if index else [()] * 6
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        names = ["page_id", "url", "digest", "file", "offset", "length"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return folder, checkpoint(full.mapInArrow(write, INDEX))


def read_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) ranges: gives start and end of each read and its ranges."""
    held: list[tuple[int, int]] = []
    for offset, length in ranges:
        if held and (offset - sum(held[-1]) > GAP or offset + length - held[0][0] > READ_BYTES):
            yield held[0][0], sum(held[-1]), held
            held = []
        held.append((offset, length))
    if held:
        yield held[0][0], sum(held[-1]), held


def read_records(folder: str, selected: DataFrame) -> DataFrame:
    """The records that the rows of ``selected`` (a selection of the index) point to.

    Gives type, id, payload size and digest, the page that a revisit refers to, and
    the payload (null for a revisit).  A damaged record raises an error.
    """

    def read(rows: pa.Table) -> pa.Table:
        system, root = file_system(folder)
        rows = rows.sort_by("offset")
        out = []
        with system.open_input_file(f"{root}/{rows['file'][0].as_py()}") as source:
            spans = zip(rows["offset"].to_pylist(), rows["length"].to_pylist(), strict=True)
            for start, end, held in read_ranges(list(spans)):
                data = source.read_at(end - start, start)
                out += [parse(data[o - start : o - start + n]) for o, n in held]
        return pa.Table.from_pylist(out, PARSED)

    # Each task reads one stretch of one file.
    stretch = F.floor(F.col("offset") / READ_BYTES)
    return selected.groupBy("file", stretch.alias("stretch")).applyInArrow(read, RECORD)


PARSED = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
