"""Secrets in texts: fixed patterns, and formats learnt from what the patterns find.

The patterns label credentials of three kinds.  From a sample of each kind a probabilistic
automaton is inferred: the values form a prefix tree, whose states are merged as long as
their statistics are compatible.  Every other long token of every text is then scored by how
likely the automata are to write it, against an automaton of the texts' ordinary tokens.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.texts import Remembered, map_arrow, stored

#: Kinds of credentials, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex"]
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_ASSIGNED = 8
#: Access keys of at least 16 characters, and runs of at least 32 hexadecimal digits.
FIXED = {"access": re.compile("AKIA[A-Z0-9]{12,}"), "hex": re.compile("[0-9a-f]{32,}")}
#: Tokens that are scored: whole runs of the characters that credentials are made of.
TOKEN = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ORDINARY = "ordinary"

#: Values of each kind that an automaton is inferred from, and the longest value used for that.
SAMPLE, LONGEST_FITTED = 2_000, 256
#: Confidence of the test that keeps two states apart; smaller values merge more.
ALPHA = 0.01
#: Share of each state's probability left to symbols that it never wrote.
UNSEEN = 1e-3
#: Share of a kind's own sample that may score below the least likelihood accepted.
MISSED = 0.05

_FOUND = pa.schema([("doc_id", pa.int64()), ("kind", pa.list_(pa.string())), ("start", pa.list_(pa.int64())),
                    ("end", pa.list_(pa.int64())), ("value", pa.list_(pa.string()))])
_FOUND_DDL = "doc_id long, kind array<string>, start array<long>, end array<long>, value array<string>"
_SPANS_DDL = "doc_id long, base array<struct<kind: string, start: long, end: long>>, learnt array<struct<kind: string, start: long, end: long>>"


def pattern_matches(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of every match of a pattern, those of one kind never overlapping."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    return found + [(kind, m.start(), m.end(), m[0]) for kind, pattern in FIXED.items() for m in pattern.finditer(text)]


def tokens_outside(text: str, spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
    """``(start, end, token)`` of the long tokens that share no character with ``spans``."""
    taken = sorted(spans)
    at = 0
    for match in TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            yield match.start(), match.end(), match[0]


#: Classes of symbols that are alike; every other symbol is a class of its own.
MEMBERS = {"digit": string.digits, "small": string.ascii_lowercase, "capital": string.ascii_uppercase}
_CLASS_OF = {symbol: kind for kind, members in MEMBERS.items() for symbol in members}


def _class(symbol: str) -> str:
    return _CLASS_OF.get(symbol, symbol)


def _shares(taken: dict[str, int], count: int) -> dict[str, float]:
    """Share of each symbol and of each class of them."""
    shares = defaultdict(float)
    for symbol, times in taken.items():
        shares[symbol] += times / count
        if (kind := _class(symbol)) != symbol:
            shares[kind] += times / count
    return shares


class Automaton:
    """Probabilistic automaton inferred from strings by merging states of their prefix tree.

    A state holds how many strings reach it (``count``), end there (``ends``) and leave it by
    each symbol (``taken``).  The state with most evidence among the successors of those kept is
    merged into the first kept one that is compatible, or else kept: the two must agree within a
    Hoeffding bound in how often strings end, each symbol and each class of symbols follows, and
    so must their successors.  Merged states forget how long a string is, so lengths are counted.
    """

    def __init__(self, strings: Iterable[str], alpha: float = ALPHA):
        self._margin = math.sqrt(0.5 * math.log(2 / alpha))
        self.count, self.ends = [0], [0]
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self._lengths: dict[int, int] = defaultdict(int)
        for value in strings:
            self._add(value)
            self._lengths[len(value)] += 1
        self._merge_states()

    def _add(self, value: str) -> None:
        state = 0
        self.count[0] += 1
        for symbol in value:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.count)
                self.count.append(0)
                self.ends.append(0)
                self.next.append({})
                self.taken.append({})
            self.taken[state][symbol] = self.taken[state].get(symbol, 0) + 1
            state = self.next[state][symbol]
            self.count[state] += 1
        self.ends[state] += 1

    def _compatible(self, kept: int, other: int) -> bool:
        waiting = [(kept, other)]
        while waiting:
            a, b = waiting.pop()
            if a == b:
                continue
            n, m = self.count[a], self.count[b]
            bound = self._margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            if bound < 1:
                left, right = _shares(self.taken[a], n), _shares(self.taken[b], m)
                if any(abs(left[s] - right[s]) > bound for s in left.keys() | right.keys()):
                    return False
            waiting += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, kept: int, other: int) -> None:
        """Add the subtree ``other`` to the automaton from ``kept`` on."""
        waiting = [(kept, other)]
        while waiting:
            a, b = waiting.pop()
            self.count[a] += self.count[b]
            self.ends[a] += self.ends[b]
            for symbol, times in self.taken[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + times
                if symbol in self.next[a]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        kept = {0: None}  # in order of arrival
        while fresh := [(self.count[t], state, symbol) for state in kept for symbol, t in self.next[state].items() if t not in kept]:
            _, state, symbol = max(fresh)
            target = self.next[state][symbol]
            match = next((k for k in kept if self._compatible(k, target)), None)
            if match is None:
                kept[target] = None
            else:
                self.next[state][symbol] = match
                self._fold(match, target)
        self._strings = sum(self._lengths.values())
        number = {state: i for i, state in enumerate(kept)}
        self.ends = [self.ends[k] for k in kept]
        self.count = [self.count[k] for k in kept]
        self.taken = [self.taken[k] for k in kept]
        self.next = [{s: number[t] for s, t in self.next[k].items()} for k in kept]
        self._steps = [dict(self._smoothed(state)) for state in range(len(kept))]

    def _smoothed(self, state: int) -> Iterator[tuple[str, tuple[float, int]]]:
        """Chance and next state of each symbol; one never written goes where most of its class do."""
        taken, follow = self.taken[state], self.next[state]
        classes = defaultdict(list)
        for symbol in taken:
            classes[_class(symbol)].append(symbol)
        for kind, seen in classes.items():
            written = sum(taken[s] for s in seen)
            usual = follow[max(seen, key=lambda s: (taken[s], s))]
            members = MEMBERS.get(kind, seen)
            for symbol in members:
                chance = (taken.get(symbol, 0) + 0.5) / (written + 0.5 * len(members))
                yield symbol, (math.log((1 - UNSEEN) * chance * written / self.count[state]), follow.get(symbol, usual))

    def likelihood(self, value: str) -> float:
        """Natural logarithm of the chance of a string, its length included, divided by that length.

        After a symbol of a class that its state never wrote, the automaton is back at the start.
        """
        state, unseen = 0, math.log(UNSEEN / 64)
        of_length = self._lengths.get(len(value), 0) / max(self._strings, 1)
        total = math.log((1 - UNSEEN) * of_length + UNSEEN / LONGEST_FITTED)
        for symbol in value:
            chance, state = self._steps[state].get(symbol, (unseen, 0))
            total += chance
        return total / max(len(value), 1)


class Formats:
    """Automata of the kinds of credentials and of ordinary tokens, and the least likelihoods accepted."""

    def __init__(self, samples: dict[str, list[str]]):
        self.ordinary = Automaton(samples.get(ORDINARY, []))
        self.kinds = {}
        for kind in KINDS:
            values = sorted(samples.get(kind, []))
            if len(values) > 1:  # every second value shapes the automaton, the others its threshold
                automaton = Automaton(values[::2])
                own = sorted(map(automaton.likelihood, values[1::2]))
                self.kinds[kind] = automaton, own[int(MISSED * len(own))]

    def kind_of(self, token: str) -> str | None:
        """The likeliest kind of credential that has written the token; None for an ordinary one."""
        best, chance = None, self.ordinary.likelihood(token)
        for kind, (automaton, least) in self.kinds.items():
            own = automaton.likelihood(token)
            if own >= least and own > chance:
                best, chance = kind, own
        return best


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = defaultdict(list)
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = pattern_matches(text)
            found += [(ORDINARY, *token) for token in tokens_outside(text, [m[1:3] for m in found])]
            for name, values in zip(_FOUND.names[1:], zip(*found) if found else ((),) * 4):
                rows[name].append(list(values))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id")] + [pa.array(rows[f.name], f.type) for f in list(_FOUND)[1:]], schema=_FOUND)


def _samples(found: DataFrame, sample: int) -> dict[str, list[str]]:
    """Up to ``sample`` different values of each kind, those with the smallest hashes."""
    values = found.select(F.explode(F.arrays_zip("kind", "value")).alias("v")).select("v.*")
    values = values.where(F.length("value") <= LONGEST_FITTED).distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    samples = defaultdict(list)
    for kind, value in values.select("kind", "value", place.alias("place")).where(F.col("place") <= sample).drop("place").collect():
        samples[kind].append(value)
    return samples


def find_secrets(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Spans of secrets in every whole text: ``doc_id, base, learnt``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  ``base`` lists the
    matches of the patterns, ``learnt`` further tokens written in the format of one of the kinds,
    both by start and then kind; starts and ends count characters, the end is exclusive.
    Every row gives one, whatever its id; a null or empty text has no spans.  ``sample`` bounds the
    different values of a kind from which its automaton is inferred; all tokens are scored.  A kind
    with fewer than two values has no automaton.
    """
    found = stored(map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), _find, _FOUND_DDL), "credentials")
    formats = documents.sparkSession.sparkContext.broadcast(Formats(_samples(found, sample)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = Remembered(formats.value.kind_of)
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            base, learnt = [], []
            for row in batch.to_pylist():
                known, others = [], []
                for kind, start, end, value in zip(row["kind"], row["start"], row["end"], row["value"]):
                    if kind != ORDINARY:
                        known.append((start, KINDS.index(kind), end))
                    elif kind := kind_of[value]:
                        others.append((start, KINDS.index(kind), end))
                for spans_, out in ((known, base), (others, learnt)):
                    out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans_)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, spans), pa.array(learnt, spans)], ["doc_id", "base", "learnt"])

    return map_arrow(found, score, _SPANS_DDL)


def span_report(secrets: DataFrame) -> DataFrame:
    """Counts and checksums of :func:`find_secrets`.

    ``doc_id``, matches of each pattern (``n_assign, n_access, n_hex``), ``base_sha256`` of their
    list, and ``spans``, the list of all: ``kind:start:end``, joined by commas.
    """
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def matches(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    place = F.create_map(*[F.lit(v) for i, kind in enumerate(KINDS) for v in (kind, i)])
    ordered = F.array_sort(F.transform(F.concat("base", "learnt"),
                                       lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                          s["end"].alias("end"), s["kind"].alias("kind"))))
    return secrets.select(
        "doc_id", *map(matches, KINDS),
        F.sha2(F.encode(listed("base"), "UTF-8"), 256).alias("base_sha256"), listed(ordered).alias("spans"))
