"""Web archives (WARC) as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with
a seek table of its frames, in the public seekable format: a skippable frame
that ordinary Zstandard readers pass over. The index maps each page to bundle,
frame and offset within the frame, so a reader fetches only the frames it needs.

A payload that occurs several times is stored once, as a response; the other
pages become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import numbered
from rentscope.session import written

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: dict, prefix: str, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the payload's length, not the payload."""
    payload, revisit = page["payload"], page["keep_row"] != page["row"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"

    def name(row: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{prefix}/{row}').urn}>"

    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page["row"])),
              ("WARC-Date", date), ("WARC-Target-URI", url or f"urn:page:{page['page_id']}"),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", name(page["keep_row"])),
                   ("Page-Refers-To", page["keep_id"])]
    body = http.encode() + (b"" if revisit else payload)
    fields += [("Page-ID", page["page_id"]), ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", len(body))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record written above, with the payload (None for a revisit)."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Page-Refers-To")}
    return {"page_id": number["Page-ID"], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "refers_to": number["Page-Refers-To"], "payload": None if revisit else payload}


class BundleWriter:
    """Writes frames and, at the end, their seek table to one file."""

    def __init__(self, files, path: str):
        import zstandard

        self.out, self.sizes, self.waiting = files.open_output_stream(path, compression=None), [], []
        self.held = self.size = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset in it."""
        place = len(self.sizes), self.held
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.waiting:
            frame = self.packer.compress(b"".join(self.waiting))
            self.out.write(frame)
            self.sizes.append((len(frame), self.held))
            self.size += len(frame)
            self.waiting, self.held = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack(
            "<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def frame_starts(file) -> list[tuple[int, int]]:
    """(start, size) of each frame, from the seek table at a bundle's end."""
    end = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the bundle")
    table, at, found = file.read_at(8 * frames, end - 9 - 8 * frames), 0, []
    for size, _ in struct.iter_unpack("<II", table):
        found.append((at, size))
        at += size
    return found


def stored_once(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """(row, keep_row, keep_id): for each page the one of equal payload that is stored.

    The largest page_id is; among rows that repeat it, one of them. Smaller payloads than
    ``min_revisit_bytes`` are all stored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = written(pages.select("row", "page_id", F.sha2(payload, 256).alias("sha"),
                                 F.octet_length(payload).alias("size")), "payloads")
    first = written(known.where(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(
        F.coalesce(F.max_by("row", "page_id"), F.max("row")).alias("keep_row"), F.max("page_id").alias("keep_id")),
        "stored-payloads")
    return written(known.join(first, "sha", "left").select(
        "row", F.when(F.col("size") >= min_revisit_bytes, F.col("keep_row")).otherwise(F.col("row")).alias("keep_row"),
        "keep_id"), "payload-records")


def write_bundles(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page (page_id, url, html) to bundles in ``folder``; returns their index.

    ``folder`` is a path or URI on storage that all executors share. Each attempt of a task writes
    files of its own and the index names only those of attempts that succeeded. A NULL html is an
    empty payload.
    """
    source = numbered(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), "row")
    records = source.join(stored_once(source, min_revisit_bytes), "row")

    def stored(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs
        from pyspark import TaskContext

        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        task, bundle, number = TaskContext.get(), None, 0
        for batch in batches:
            index = []
            for at in range(batch.num_rows):
                page = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                page["payload"] = (page.pop("html") or "").encode()
                record = record_bytes(page, folder, date)
                if bundle is None:
                    path = f"{base}/part-{task.partitionId():06}-{task.taskAttemptId()}-{number}.warc.zst"
                    bundle, number = BundleWriter(files, path), number + 1
                index.append((page["page_id"], path, *bundle.add(record), len(record)))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in index], kind) for k, kind in
                 enumerate((pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return written(records.mapInArrow(stored, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` (or some of its rows) names, each frame fetched once.

    payload_digest is checked against the payload; a revisit has no payload of its own.
    """
    frames = (index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("records")))

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard
        from pyarrow import fs

        files, _ = fs.FileSystem.from_uri(folder)
        opened, opener = {}, zstandard.ZstdDecompressor()
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORD.split(", ")] + ["payload"] * with_payload
        for batch in batches:
            for path, frame, records in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "records"))):
                if path not in opened:
                    opened = {path: (file := files.open_input_file(path), frame_starts(file))}
                file, starts = opened[path]
                start, size = starts[frame]
                data = opener.decompress(file.read_at(size, start))
                found = [parse_record(data[r["offset"]:r["offset"] + r["length"]]) for r in records]
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], kind)
                                                  for c, kind in zip(names, kinds)], names)

    return frames.mapInArrow(read, RECORD + ", payload binary" * with_payload)
