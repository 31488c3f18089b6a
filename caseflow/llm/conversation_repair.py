"""Repair of damaged conversations by the cheapest edits.

A conversation should be empty, or an optional system message and then pairs of a user's and
an assistant's.  Rows are kept, given another role or deleted, and empty ones are inserted, so
that the whole costs least.  The choice is a shortest path in a lattice of rows and of states
of the wanted order, searched from both ends at once.

Conversations are cut into blocks of rows.  A block gives its cheapest edits from each state to
each, and only these are put together by conversation, so the rows of a very long one are
searched by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, stored

#: States: nothing written, then after a system, a user's and an assistant's message; what may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
ADJACENT = {"su", "ua", "au"}
#: Costs of edits; a truncated row that is not deleted costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows are cut into blocks of two to this power.
BLOCK_BITS = 9

_WHITE = r"\x20\x09-\x0D"


def _edges(faults: str, initials: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """Edits possible before ``row`` in ``state``: cost, initial, and where they lead."""
    for role, after in FOLLOWS[state].items():
        if role in ROLES:
            yield INSERT, "I", row, after
    if row == len(faults):
        return
    yield DELETE, "D", row + 1, state
    if faults[row] not in "bd":
        more = TRUNCATED if faults[row] == "t" else 0
        for role, after in FOLLOWS[state].items():
            if role == initials[row]:
                yield more, "K", row + 1, after
            if role in ROLES:
                yield REROLE + more, "R", row + 1, after


def _edges_back(faults: str, initials: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """The same edits, found from where they lead."""
    for before in range(len(FOLLOWS)):
        for place in (row, row - 1):
            if place >= 0:
                for cost, edit, *target in _edges(faults, initials, place, before):
                    if target == [row, state]:
                        yield cost, edit, place, before


@lru_cache(maxsize=100_000)
def cheapest_edits(faults: str, initials: str, entry: int, exits: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost from state ``entry`` before the rows to one of ``exits`` after them, and the edits.

    ``faults`` has a letter for each row: b(lank), d(uplicate), t(runcated) or another.  Among equal
    costs the edits whose initials come first win.  Two searches settle nodes by cost, and by
    rows passed among equal costs, because keeping a row is free.  They go on until no path
    across can be as cheap as the best, so every cheapest crossing is seen.
    """
    rows = len(faults)
    label = [{(0, entry): (0, "")}, {(rows, state): (0, "") for state in exits}]
    heaps = [[(0, 0, entry)], [(0, 0, state) for state in exits]]
    settled: list[dict] = [{}, {}]
    best = (inf, "")
    while heaps[0] or heaps[1]:
        side = 0 if not heaps[1] or heaps[0] and heaps[0][0] <= heaps[1][0] else 1
        if sum(heap[0][0] for heap in heaps if heap) > best[0]:
            break
        _, passed, state = heappop(heaps[side])
        node = (rows - passed if side else passed, state)
        if node in settled[side]:
            continue
        cost, edits = settled[side][node] = label[side][node]
        for more, edit, *target in (_edges_back if side else _edges)(faults, initials, *node):
            target = tuple(target)
            found = cost + more, edit + edits if side else edits + edit
            if target in settled[1 - side]:
                rest, others = settled[1 - side][target]
                best = min(best, (found[0] + rest, others + found[1] if side else found[1] + others))
            if target not in settled[side] and found < label[side].get(target, (inf, "")):
                label[side][target] = found
                heappush(heaps[side], (found[0], rows - target[0] if side else target[0], target[1]))
    return best if best[0] < inf else None


class _Chain(NamedTuple):
    """Edits chosen so far, the last block's first."""

    block: int
    entry: int
    edits: str
    before: _Chain | None


def _smaller(a: _Chain, b: _Chain) -> bool:
    """Whether the edits of ``a``, put together, come before those of ``b``; both have the same blocks."""
    ends: tuple[list[str], list[str]] = ([], [])
    while a is not b:
        ends[0].append(a.edits)
        ends[1].append(b.edits)
        a, b = a.before, b.before
    return "".join(reversed(ends[0])) < "".join(reversed(ends[1]))


def _put_together(blocks: Iterable[dict]) -> dict:
    """Choose the cheapest way through the blocks of a conversation and add up their counts."""
    best: dict[int, tuple[int, _Chain | None]] = {0: (0, None)}
    total = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "turns"], 0)
    first_turn = last_turn = None
    last_initial = ""
    for block in blocks:
        for name in ("blank", "duplicate", "truncated", "illegal"):
            total[name] += block[name]
        total["illegal"] += bool(last_initial) and last_initial + block["first_initial"] not in ADJACENT
        last_initial = block["last_initial"]
        if block["first_turn"] is not None:
            total["turns"] += block["turns"] - (block["first_turn"] == last_turn)
            first_turn, last_turn = block["first_turn"] if first_turn is None else first_turn, block["last_turn"]
        reached: dict[int, tuple[int, _Chain | None]] = {}
        for way in block["ways"]:
            if way["entry"] in best:
                cost, before = best[way["entry"]]
                found = cost + way["cost"], _Chain(block["block"], way["entry"], way["edits"], before)
                known = reached.get(way["exit"])
                if known is None or found[0] < known[0] or found[0] == known[0] and _smaller(found[1], known[1]):
                    reached[way["exit"]] = found
        best = reached
    (total["cost"], chain), = best.values()
    gaps = 0 if first_turn is None else last_turn - first_turn + 1 - total["turns"]
    chosen = []
    while chain:
        chosen.append({"block": chain.block, "entry": chain.entry, "edits": chain.edits})
        chain = chain.before
    return total | {"gaps": gaps if gaps < 2 ** 63 else None, "chosen": chosen[::-1]}


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


_BLOCKS_DDL = ("conv_id long, block long, rows array<long>, faults string, initials string, first_initial string, last_initial string, "
               "first_turn long, last_turn long, turns int, blank int, duplicate int, truncated int, illegal int, first boolean, last boolean, "
               "ways array<struct<entry: int, exit: int, cost: long, edits: string>>")
_SOLVED = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                     ("chosen", pa.list_(pa.struct([("block", pa.int64()), ("entry", pa.int32()), ("edits", pa.string())])))])
_SOLVED_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "chosen array<struct<block: long, entry: int, edits: string>>")
_EDITS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("row", pa.int64())])
_EDITS_DDL = "conv_id long, place long, edit string, new_role string, row long"


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each block from every state it may begin in to every one it may end in."""
    for batch in batches:
        ways = []
        for faults, initials, first, last in zip(*[batch.column(c).to_pylist() for c in ("faults", "initials", "first", "last")]):
            found = [(entry, exits, cheapest_edits(faults, initials, entry, exits))
                     for entry in ((0,) if first else range(4)) for exits in ((COMPLETE,) if last else ((0,), (1,), (2,), (3,)))]
            ways.append([{"entry": entry, "exit": exits[0], "cost": way[0], "edits": way[1]} for entry, exits, way in found if way])
        kind = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield batch.append_column("ways", pa.array(ways, kind))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations from blocks that come in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return _batches(({"conv_id": key} | _put_together(blocks) for key, blocks in groupby(rows, lambda row: row["conv_id"])), _SOLVED)


def _edits_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each message of the repaired conversations; inserted ones get negative row numbers."""
    def messages() -> Iterator[dict]:
        for batch in batches:
            for block in batch.to_pylist():
                state, rows = block["entry"], iter(zip(block["rows"], block["initials"]))
                for place, edit in enumerate(block["edits"], block["block"] << BLOCK_BITS + 2):
                    row, initial = (-1 - place, None) if edit == "I" else next(rows)
                    if edit != "D":
                        role = initial if edit == "K" else next(r for r in FOLLOWS[state] if r in ROLES)
                        state = FOLLOWS[state][role]
                        yield {"conv_id": block["conv_id"], "place": place, "edit": edit, "row": row,
                               "new_role": None if edit == "K" else ROLES[role]}
    return _batches(messages(), _EDITS)


def _in_order(rows: DataFrame) -> DataFrame:
    """Rows without their texts, with ``at``, a number that rises with turn within each conversation."""
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("row")]
    narrow = rows.select("conv_id", "turn", "row", "initial", "fault", "digest")
    return stored(narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def _blocks(ordered: DataFrame) -> DataFrame:
    """One row for each conversation and block of its rows, with their faults, initials and counts."""
    first = ordered.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("original"))
    fault = F.when((F.col("fault") != "b") & F.col("original").isNull(), "d").otherwise(F.col("fault"))
    marked = ordered.join(first, "at", "left").withColumn("fault", fault)
    blocks = marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "row", "fault", "initial"))).alias("all"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.size(F.collect_set("turn")).alias("turns"))
    ends = (ordered.groupBy("conv_id").agg(*[F.shiftright(f("at"), BLOCK_BITS).alias(name) for f, name in ((F.min, "least"), (F.max, "most"))])
                   .withColumnRenamed("conv_id", "ends_of"))
    blocks = blocks.join(ends, F.col("conv_id").eqNullSafe(F.col("ends_of")))
    initials = F.col("all.initial")
    pairs = F.zip_with(initials, F.slice(initials, 2, 1 << BLOCK_BITS), lambda a, b: F.concat(a, b))  # the last one has no partner: null
    return blocks.select(
        "conv_id", "block", F.col("all.row").alias("rows"), F.array_join("all.fault", "").alias("faults"),
        F.array_join(initials, "").alias("initials"), F.element_at(initials, 1).alias("first_initial"),
        F.element_at(initials, -1).alias("last_initial"), "first_turn", "last_turn", "turns",
        *[F.size(F.filter("all.fault", lambda f: f == name[0])).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.size(F.filter(pairs, lambda p: ~p.isin(*ADJACENT))).alias("illegal"),
        (F.col("block") == F.col("least")).alias("first"), (F.col("block") == F.col("most")).alias("last"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cheapest repair of every conversation: a report, and the repaired messages.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are ignored.  A null role or
    text counts as one space, rows without ``conv_id`` are one conversation.  Rows count by turn,
    those without one first, and in the order of the table among equal turns.  A row is blank if its
    text has only white space, else duplicate if its role and text came before, else truncated if
    it does not end in ``.``, ``!`` or ``?``.  Blank and duplicate rows must go, and a role that starts
    with none of ``s``, ``u`` and ``a`` cannot stay.

    The report has for each ``conv_id`` ``gaps`` (turns missing between the first and the last),
    ``blank, duplicate, truncated``, ``illegal`` (neighbours whose roles should not follow each
    other), ``cost`` and ``audit``, the initials of the edits in order: D(elete), I(nsert), K(eep),
    R(erole); of equally cheap ones the first by alphabet.  The messages have ``conv_id, place``
    (rising, not gapless), ``edit, role, text``; inserted ones have an empty text.
    An empty table gives no rows.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    fault = F.when(~text.rlike(f"[^{_WHITE}]"), "b").when(~text.rlike(rf"[.!?][{_WHITE}]*\z"), "t").otherwise("n")
    initial = F.substring(role, 1, 1)
    rows = stored(conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.monotonically_increasing_id().alias("row"), role.alias("role"), text.alias("text"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"),
        F.unhex(F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"), 256)).alias("digest")), "conversations")
    blocks = stored(map_arrow(_blocks(_in_order(rows)), _ways, _BLOCKS_DDL), "conversation-blocks")
    in_order = blocks.drop("rows", "faults", "initials").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    solved = stored(map_arrow(in_order, _solve, _SOLVED_DDL), "repairs")
    chosen = solved.select(F.col("conv_id").alias("chosen_for"), F.inline("chosen")).withColumnRenamed("block", "chosen_block")
    edited = blocks.select("conv_id", "block", "rows", "initials").join(
        chosen, F.col("conv_id").eqNullSafe(F.col("chosen_for")) & (F.col("block") == F.col("chosen_block")))
    edits = map_arrow(edited.drop("chosen_for", "chosen_block"), _edits_of_rows, _EDITS_DDL)
    messages = edits.join(rows.select("row", "role", "text"), "row", "left").select(
        "conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return solved.select("*", F.array_join("chosen.edits", "").alias("audit")).drop("chosen"), messages


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of each conversation, from messages that come in order and are never held together."""
    def found() -> Iterator[dict]:
        messages = (message for batch in batches for message in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]))
        for key, own in groupby(messages, lambda message: message[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in own:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield {"conv_id": key, "repaired_sha256": digest.hexdigest()}
    return _batches(found(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a checksum of each repaired conversation.

    ``repaired_sha256`` is that of the messages as ``role:text``, joined by line ends.  Each
    ``conv_id`` of ``ids`` has a row: one without messages has no faults, costs nothing and has an
    empty audit and the checksum of an empty text.  A checksum takes its text in order, so one
    task reads all messages of a conversation for it, a batch at a time.
    """
    report, messages = repair_conversations(conversations)
    in_order = messages.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    checksums = map_arrow(in_order, _checksums, "conv_id long, repaired_sha256 string")
    every = report.unionByName(checksums, True).unionByName(ids.select(F.col("conv_id").cast("long")), True)
    numbers = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.groupBy("conv_id").agg(
        *numbers, F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
