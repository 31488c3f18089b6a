"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A file is a row of self-contained segments.  Each segment ranks the ids that occur
in it by how often they do, so that the 256 most frequent ids take one byte and
nearly all others two.  The lengths (1 to 4 bytes, two bits each) stand in control
bytes apart from the data bytes; a 256-row table turns a control byte into four
lengths, and numpy gathers all values of a segment at once.

Segment layout, little-endian: the header ``_HEADER``, the ids by rank (uint32), the
document ids (int64), a byte per document that is 0 where the document id is null, the
documents' lengths (uint32), the control bytes and the data bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.texts import ID, library_encoder, map_arrow, storage, stored
from caseflow.session import scratch_path

_MAGIC = b"TIDS0001"
_HEADER = struct.Struct("<8s5Q")  # magic, documents, ids, ranks, control bytes, data bytes
_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], np.uint8)
SEGMENT_IDS = 4_000_000

_MANIFEST = "path string, part int, segment int, position long, size long, ids long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, ID)
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[:len(values)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of :func:`encode_values`, by table lookup."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.frombuffer(data, np.uint8)
    values = data[starts].astype(ID)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= data[starts[longer] + byte].astype(ID) << ID.type(8 * byte)
    return values


def encode_segment(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """One segment from documents given as packed 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), ID)
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype(ID)
    rank = np.zeros(len(counts), ID)
    rank[by_rank] = np.arange(len(by_rank), dtype=ID)
    control, data = encode_values(rank[ids])
    return b"".join((
        _HEADER.pack(_MAGIC, len(documents), len(ids), len(by_rank), len(control), len(data)),
        by_rank.tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        bytes(d is not None for d in doc_ids),
        np.array([len(d) // 4 for d in documents], ID).tobytes(),
        control, data))


def decode_segment(raw: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, document lengths and all ids of a segment."""
    magic, n_docs, n_ids, n_ranks, n_control, n_data = _HEADER.unpack_from(raw)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    at = _HEADER.size

    def take(size: int) -> bytes:
        nonlocal at
        at += size
        return raw[at - size:at]

    by_rank = np.frombuffer(take(4 * n_ranks), ID)
    doc_ids = np.frombuffer(take(8 * n_docs), "<i8").tolist()
    given = take(n_docs)
    lengths = np.frombuffer(take(4 * n_docs), ID).astype(np.int64)
    values = decode_values(take(n_control), take(n_data), n_ids)
    return [d if g else None for d, g in zip(doc_ids, given)], lengths, by_rank[values]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document, append ``end_id`` and write files in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty and still gets its end id, a null ``doc_id`` comes first, repeated rows are all
    written.  An empty table gives no file.  ``folder`` is a URI that all tasks can write to.
    Returns the manifest, one row per segment; files left by failed attempts are not in it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = library_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], ID).tobytes()
        system, base = storage(folder)
        path = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
        doc_ids, texts, held, position, rows = [], [], 0, 0, []
        out = None

        def flush():
            nonlocal doc_ids, texts, held, position, out
            if not texts:
                return
            if out is None:
                system.create_dir(base, recursive=True)
                out = system.open_output_stream(f"{base}/{path}", compression=None)
            raw = encode_segment(doc_ids, texts)
            out.write(raw)
            rows.append((f"{folder}/{path}", part, len(rows), position, len(raw), held))
            position += len(raw)
            doc_ids, texts, held = [], [], 0

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.each(batch.column("text"))):
                ids += end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_IDS:
                    flush()
        flush()
        if out is not None:
            out.close()
        names = ("path", "part", "segment", "position", "size", "ids")
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    ordered = (documents.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(map_arrow(ordered, write, _MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files back: per document its id, position in the corpus, length and checksum."""
    parts = manifest.groupBy("part").agg(F.sum("ids").alias("_ids"))
    earlier = (Window.unboundedPreceding, -1)
    # one row per written partition, however long the texts are
    bases = parts.select("part", F.coalesce(F.sum("_ids").over(Window.orderBy("part").rowsBetween(*earlier)),
                                            F.lit(0)).alias("_base"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier)
    placed = (manifest.withColumn("_within", F.coalesce(F.sum("ids").over(within), F.lit(0))).join(bases, "part")
              .select("path", "position", "size", (F.col("_base") + F.col("_within")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = storage(row["path"])
                with system.open_input_file(path) as file:
                    doc_ids, lengths, ids = decode_segment(file.read_at(row["size"], row["position"]))
                ends = np.cumsum(lengths)
                view = memoryview(ids.astype(ID, copy=False)).cast("B")
                crcs = [zlib.crc32(view[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # a manifest is small but stands for much data: deal its rows out to all cores
    tasks = max(manifest.sparkSession.sparkContext.defaultParallelism, manifest.count() // 8)
    return map_arrow(placed.repartition(tasks), read, _DOCUMENTS)


def token_file_round_trip(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``documents`` as token files in a new shared folder and describe what is read back."""
    folder = scratch_path(documents.sparkSession, "token-files")
    return read_token_files(write_token_files(documents, tokenizer, end_id, folder))
