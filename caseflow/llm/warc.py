"""Web archives in WARC 1.1, one Zstandard frame a record, with a shared dictionary.

The dictionary is built from a sample of the records to be archived and stands,
compressed, in a skippable frame at the head of each file, as ``.warc.zst`` readers expect.
Payloads that were already archived become ``revisit`` records without a payload.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, smallest_hashes, spread_join, storage, stored
from caseflow.session import scratch_path

_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 110 << 10
#: Records that the dictionary is built from, and the most bytes taken from one of them.
SAMPLE, SAMPLE_BYTES = 1000, 16 << 10
#: Shorter payloads are archived again each time.
LEAST_REVISITED = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           written: str) -> bytes:
    """One WARC record: a response, or a revisit of the record named by ``refers_to``."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", written),
              ("WARC-Target-URI", " ".join((url or "about:blank").split())),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary, or nothing if the records are too few or too short for one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


class _Frames(io.RawIOBase):
    """The contents of all frames of a Zstandard file, one after the other."""

    def __init__(self, file: io.RawIOBase, dictionary: zstandard.ZstdCompressionDict | None):
        options = {"dict_data": dictionary} if dictionary else {}
        self._file, self._left = file, b""
        self._frames = zstandard.ZstdDecompressor(**options).decompressobj(read_across_frames=True)

    def readable(self) -> bool:
        return True

    def readinto(self, target: bytearray) -> int:
        while not self._left and (raw := self._file.read(1 << 16)):
            self._left = memoryview(self._frames.decompress(raw))
        size = min(len(target), len(self._left))
        target[:size] = self._left[:size]
        self._left = self._left[size:]
        return size


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.decode().strip()
    return fields


def read_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of every record of an open ``.warc.zst`` file."""
    magic, size = struct.unpack("<2I", file.read(8))
    dictionary = None
    if magic == _DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    else:
        file.seek(0)
    stream = io.BufferedReader(_Frames(file, dictionary), 1 << 20)
    while stream.readline():  # WARC/1.1
        fields = _headers(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(4)
        block.readline()  # the status
        yield fields, _headers(block), block.read()


def write_archives(pages: DataFrame, folder: str, written: datetime | None = None) -> DataFrame:
    """Write a record for every page and return the paths of the archives.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Null html is
    an empty payload, a null url the address ``about:blank``.  Of equal payloads of at least
    ``LEAST_REVISITED`` bytes, that with the smallest ``page_id`` is a response and the others
    revisit it; rows that repeat that id are responses too, and so are payloads that only
    pages without an id have.  An empty table gives no archive.  The dictionary is built from the
    first bytes of a sample of records: that only matters to how small the archives are.
    """
    moment = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    firsts = (rows.where(F.octet_length("html") >= LEAST_REVISITED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where(F.col("pages") > 1))
    archived = spread_join(rows, firsts.select("digest", "first"), "digest", "page_id").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    sample = smallest_hashes(rows, "page_id", "digest", size=SAMPLE).select(
        "page_id", "url", "digest", F.substring(F.col("html").cast("binary"), 1, SAMPLE_BYTES).alias("html"))
    dictionary = build_dictionary([record(r["page_id"], r["url"], bytes(r["html"]), r["digest"], None, moment)
                                   for r in sample.collect()])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **options)
        system, base = storage(folder)
        name, out = f"pages-{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(base, recursive=True)
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    if dictionary:
                        frame = zstandard.compress(dictionary)
                        out.write(struct.pack("<2I", _DICTIONARY_FRAME, len(frame)) + frame)
                out.write(compressor.compress(record(row["page_id"], row["url"], row["html"].encode(), row["digest"],
                                                     row["refers_to"], moment)))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return stored(map_arrow(archived, write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """What the archives say of every page, the digests of responses taken from their payloads."""
    def number(field: str | None) -> int | None:
        digits = (field or "").removeprefix("<urn:page:").rstrip(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, own = storage(path)
            rows: list[dict] = []
            with system.open_input_file(own) as file:
                for fields, http, payload in read_records(file):
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response":
                        digest = hashlib.sha256(payload).hexdigest()
                    rows.append({"page_id": number(fields["warc-record-id"]), "payload_bytes": int(http["content-length"]),
                                 "payload_digest": digest, "record_type": kind,
                                 "refers_to": number(fields.get("warc-refers-to"))})
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    # one short row stands for a whole archive: a task each
    return map_arrow(archives.repartition(max(1, archives.count())), read, _READ)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and read the archives back."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc")))
