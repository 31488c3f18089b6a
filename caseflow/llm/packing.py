"""Best-fit packing of documents into training sequences by hierarchical residual packing.

Every task packs its own pieces best-fit, longest first, and gives out the sequences
that are nearly full.  The others become items of the next round, in which fewer
tasks each see the leftovers of many, until one task sees them all or a round saves
next to nothing.  A task holds at most ``HELD`` items, each a short description of a
piece and never its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import ID, library_encoder, map_arrow, stored

HELD = 100_000
#: Free places, as a share of a sequence, at which it counts as nearly full.
SLACK = 1 / 128
#: A further round must save at least this share of the sequences it gets.
LEAST_SAVING = 0.01

_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
_BIN = pa.schema([("sequence_id", pa.int64()), ("done", pa.bool_()), ("length", pa.int64()),
                  ("pieces", pa.list_(_PIECE))])
_BIN_DDL = ("sequence_id long, done boolean, length long, pieces array<struct<doc_id: long, piece: int, "
            "start: long, length: long, ids_crc32: long, offset: long>>")


def best_fit(items: list[tuple[int, list]], capacity: int) -> list[tuple[int, list]]:
    """Pack ``(length, pieces)`` items, longest first, each where it leaves the least room.

    An integer holds one bit per amount of free room that some open sequence has, so
    the tightest fit is its lowest set bit from the item's length upwards.
    """
    open_by_room: dict[int, list[list]] = {}
    rooms, packed = 0, []
    for length, pieces in sorted(items, key=lambda item: -item[0]):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, []
            packed.append(sequence)
        sequence.extend(pieces)
        room -= length
        if room:
            open_by_room.setdefault(room, []).append(sequence)
            rooms |= 1 << room
    return [(sum(p["length"] for p in pieces), pieces) for pieces in packed]


def _pack(items: Iterator[tuple[int, list]], capacity: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Pack a task's items in bounded portions; what is not nearly full joins the next portion."""
    first_id = level << 56 | TaskContext.get().partitionId() << 30
    full, given = capacity - int(capacity * SLACK), 0

    def batch(bins: list[tuple[int, list]], done: bool) -> pa.RecordBatch:
        nonlocal given
        for _, pieces in bins:
            at = 0
            for piece in pieces:
                piece["offset"] = at
                at += piece["length"]
        rows = [{"sequence_id": first_id + given + i, "done": done or length >= full, "length": length,
                 "pieces": pieces} for i, (length, pieces) in enumerate(bins)]
        given += len(rows)
        return pa.RecordBatch.from_pylist(rows, schema=_BIN)

    held: list[tuple[int, list]] = []
    limit = HELD
    for item in items:
        held.append(item)
        if len(held) >= limit:
            bins = best_fit(held, capacity)
            yield batch([b for b in bins if b[0] >= full], True)
            held = [b for b in bins if b[0] < full]
            if len(held) > HELD // 2:  # sequences that nothing fits into: leave them to the next round
                yield batch(held, last)
                held = []
    if held:
        yield batch(best_fit(held, capacity), last)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                   items_per_task: int = 32_768) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its
    ids and ``end_id``; a null or empty text is that id alone.  Only documents longer than
    ``capacity`` are cut, into pieces of that length and a rest.  Rows with a null or repeated
    ``doc_id`` are packed like any other; an empty table gives no rows.  Returns a row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list]]:
        encode, end = library_encoder(tokenizer), np.array([end_id], ID).tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.each(batch.column("text"))):
                ids = memoryview(ids + end)
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    yield len(piece) // 4, [{"doc_id": doc_id, "piece": number, "start": at // 4,
                                             "length": len(piece) // 4, "ids_crc32": zlib.crc32(piece)}]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack(pieces(batches), capacity, 0, False)

    packed = stored(map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), first, _BIN_DDL), "packed")
    underfull = packed.where(~F.col("done"))
    finished, waiting, level = packed.where("done"), underfull.count(), 0
    while waiting:
        level += 1
        tasks = -(-waiting // items_per_task)

        def again(last: bool, level: int = level):
            def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                rows = (row for batch in batches for row in batch.to_pylist())
                return _pack(((r["length"], r["pieces"]) for r in rows), capacity, level, last)
            return merge

        dealt = underfull.repartition(tasks, F.xxhash64("sequence_id", F.lit(level)))
        packed = stored(map_arrow(dealt, again(tasks == 1), _BIN_DDL), "packed")
        finished = finished.unionByName(packed.where("done"))
        underfull = packed.where(~F.col("done"))
        before, waiting = waiting, underfull.count()
        if waiting and waiting + packed.where("done").count() > (1 - LEAST_SAVING) * before:
            finished, waiting = finished.unionByName(underfull), 0
    return finished.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
