"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with some WARC
records, and a seek table in a skippable frame at its end. Reading one record
takes its frame's bytes only, and any Zstandard tool can unpack the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.text import arrow_schema, steps
from salesloom.session import materialize, new_run_dir

#: Unpacked bytes after which a frame ends, and packed bytes after which a bundle ends.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 256 << 20
#: Magic numbers of the seekable format: skippable frame, and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id string, bundle string, frame int, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = "record_id string, page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a shared folder or file."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record_id(page_id: int | None) -> str:
    """The identifier of a page's record, which follows from the page's id."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}"


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page in ``refers_to`` without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(page_id)}>",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        head.append(f"WARC-Page-ID: {page_id}")
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{record_id(refers_to)}>",
            f"WARC-Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_records(data: bytes) -> Iterator[dict]:
    """The records of one unpacked frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "record_id": fields["WARC-Record-ID"][1:-1],
            "page_id": number("WARC-Page-ID"),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To-Page-ID"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", data[body:payload])[1]),
            "payload": data[payload:end],
        }
        at = end + 4


class BundleWriter:
    """Writes one bundle and keeps the place of each record in it."""

    def __init__(self, path: str):
        system, plain = open_folder(path)
        self.path, self.out = path, system.open_output_stream(plain, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frame: list[bytes] = []
        self.ids: list[str] = []
        self.held = self.written = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, name: str, record: bytes) -> list[tuple]:
        """Add a record; returns index rows of the frame if that completed one."""
        self.frame.append(record)
        self.ids.append(name)
        self.held += len(record)
        return self.flush() if self.held >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        if not self.frame:
            return []
        packed = self.packer.compress(b"".join(self.frame))
        rows, offset = [], 0
        for name, record in zip(self.ids, self.frame):
            rows.append((name, self.path, len(self.frames), self.written, len(packed), offset, len(record)))
            offset += len(record)
        self.out.write(packed)
        self.frames.append((len(packed), self.held))
        self.written += len(packed)
        self.frame, self.ids, self.held = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """Start and packed length of each frame, from the end of the bundle."""
    system, plain = open_folder(path)
    with system.open_input_file(plain) as f:
        size = f.size()
        count, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        entries = f.read_at(8 * count, size - 9 - 8 * count)
    found, start = [], 0
    for packed, _ in struct.iter_unpack("<II", entries):
        found.append((start, packed))
        start += packed
    return found


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page that holds the same payload.

    Of equal payloads of at least ``least_bytes`` the largest page id is
    stored, and the others refer to it. Winners are found by a grouped
    maximum over digests, so a payload that a third of all pages share never
    meets in one task. They are stored first: as long as they are few, pages
    are joined with them where they are read, and no html is shuffled.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("_digest"))
    kept = (
        pages.where(F.octet_length(payload) >= least_bytes)
        .groupBy(F.sha1(payload.cast("binary")).alias("_digest"))
        .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    kept = materialize(kept, "repeated-payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("_kept")), F.col("_kept"))
    return digested.join(kept, "_digest", "left").select("page_id", "url", "html", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per page into bundles under ``folder``; returns the index of records.

    ``page_id`` is a whole number, ``url`` and ``html`` are text; a NULL html
    is an empty payload. Each task attempt writes bundles of its own, and the
    index, itself stored, lists those of the attempts that counted, so a lost
    executor leaves at most files that nothing refers to.
    """

    schema = arrow_schema(INDEX)
    listed = lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in steps(batches, "html"):
            rows = []
            for page in batch.to_pylist():
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                record = encode_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"])
                rows += bundle.add(record_id(page["page_id"]), record)
                if bundle.written >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            if rows:
                yield listed(rows)
        if bundle:
            yield listed(bundle.close())

    system, plain = open_folder(folder)
    system.create_dir(plain, recursive=True)
    return materialize(revisits(pages, least_bytes).mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, read frame by frame; filter the index to read only some."""
    frames = index.groupBy("bundle", "frame_start", "frame_bytes").agg(F.collect_set("record_id").alias("wanted"))

    schema = arrow_schema(RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                system, plain = open_folder(frame["bundle"])
                with system.open_input_file(plain) as f:
                    packed = f.read_at(frame["frame_bytes"], frame["frame_start"])
                wanted = set(frame["wanted"])
                records = [r for r in decode_records(zstandard.ZstdDecompressor().decompress(packed)) if r["record_id"] in wanted]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    return frames.mapInArrow(read, RECORD)


def archive_and_read(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive every page under the shared folder, then read all archives back."""
    folder = new_run_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder, least_bytes))
