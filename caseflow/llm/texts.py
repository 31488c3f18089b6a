"""Whole texts to token ids inside tasks, and small helpers for tables of texts.

A text is cut before every single space that a non-space character follows.  No
pattern used to split texts before byte-pair merging has a match across such a
cut, so the ids of a text are those of its chunks put together.  Chunks repeat
far more often than texts do, which is why their ids are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import scratch_path, ship_package

_CUT = re.compile(r" (?=\S)")
#: A space that is no place to cut, in Arrow's syntax.
_NO_CUT = r" (?:[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: Latin letters, and such a word with the punctuation that ends its chunk.
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(punctuation)}]*)")
_LONGEST_KEPT = 64
#: Marks by which keys that come again are told, by their hashes.
_MARKS = 1 << 20
#: Bytes of text that are encoded together.
_PORTION = 1 << 21
ID = np.dtype("<u4")


class Remembered(dict):
    """``compute(key)`` for every key; short keys are remembered, the ``limit`` latest that come again at least.

    A full memory becomes the old one, from which keys that are still in use move over.  From then on a new
    key must come twice: most come only once, and would take up most of the memory.
    """

    def __init__(self, compute: Callable, limit: int = 450_000):
        super().__init__()
        self._compute, self._limit, self._old = compute, limit, {}
        self._met = bytearray(_MARKS)

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
            mark = hash(key) % _MARKS
            if len(key) > _LONGEST_KEPT or self._old and not self._met[mark]:
                self._met[mark] = 1
                return value
        if len(self) >= self._limit:
            self._old, self._met = self.copy(), bytearray(_MARKS)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit integers; a null text counts as empty.

    A new chunk is cut further where no pattern matches across either: around a single
    line end between two words, and between a letter and the punctuation that ends the chunk.
    ``encode_word`` may be a quicker way for Latin words; it gets the space before the word, or
    an empty string, and the word.
    """

    def __init__(self, encode: Callable[[str], list[int]], encode_word: Callable[[str, str], list[int]] | None = None,
                 remembered: int = 450_000):
        self._encode = encode
        self._encode_word = encode_word or (lambda before, word: encode(before + word))
        self._plain = Remembered(lambda chunk: self._parts("", chunk), remembered // 2)
        self._after_space = Remembered(lambda chunk: self._parts(" ", chunk), remembered)

    def _parts(self, before: str, chunk: str) -> bytes:
        own = self._after_space if before else self._plain
        if found := _WORD.fullmatch(chunk):
            word, end = found.groups()
            return own[word] + self._plain[end] if end else array("I", self._encode_word(before, word)).tobytes()
        first, *rest = chunk.split("\n")
        if rest and all(line and not line[0].isspace() and not line[-1].isspace() for line in (first, *rest)):
            return own[first] + b"".join(self._plain["\n"] + self._plain[line] for line in rest)
        word = chunk.rstrip(punctuation)
        if word != chunk and word[-1:].isalpha() and len(word[-1].lower()) == 1:
            return own[word] + self._plain[chunk[len(word):]]
        return array("I", self._encode(before + chunk)).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = _CUT.split(text)
        return self._plain[first] + b"".join(map(self._after_space.__getitem__, rest))

    def each(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every text of a column, in order."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _PORTION)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
            yield from self._together(texts[start:end])

    def _together(self, texts: pa.Array) -> Iterator[bytes]:
        """The same for a few texts: each different chunk is looked up once, and its ids are copied to all its places."""
        texts = pc.fill_null(texts, "")
        other = pc.match_substring_regex(texts, _NO_CUT)
        split = pc.split_pattern(pc.if_else(other, "", texts), " ")
        bounds, chunks = split.offsets.to_numpy(), split.flatten()
        later = np.ones(len(chunks), bool)
        later[bounds[:-1]] = False
        coded = chunks.filter(pa.array(later)).dictionary_encode()
        ids = list(map(self._after_space.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)))
        which = np.empty(len(chunks), np.int64)
        which[later] = coded.indices.to_numpy()
        which[~later] = np.arange(len(ids), len(ids) + len(texts))
        ids += [self(texts[i].as_py()) if whole else self._plain[first] for i, (whole, first) in enumerate(
            zip(other.to_pylist(), chunks.take(pa.array(bounds[:-1])).to_pylist()))]

        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // ID.itemsize
        starts, lengths = (np.cumsum(sizes) - sizes)[which], sizes[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        placed = np.frombuffer(b"".join(ids), ID)[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        limits = ends[bounds].tolist()
        for start, end in zip(limits, limits[1:]):
            yield placed[start:end].tobytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> TextEncoder:
    """Encoder of a ``tokenizers`` JSON file, one per worker process.

    The strings of special tokens are ordinary text when they occur in a document.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return TextEncoder(lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids, _word_encoder(tokenizer), 100_000)


def _word_encoder(tokenizer) -> Callable[[str, str], list[int]] | None:
    """The tokenizer's own model for Latin words, without normalizing and splitting each anew.

    How the tokenizer spells a letter for its model is asked once.  None if a word is not spelled letter by letter.
    """
    def spelled(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None or not all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        return None
    letters = {ord(letter): "".join(spelled(letter)) for letter in _LETTERS}
    word = _LETTERS + _LETTERS[::-1]
    plain, (spaced, *more) = word.translate(letters), spelled(" " + word)
    if spelled(word) != [plain] or more or not spaced.endswith(plain):
        return None
    space, model = spaced.removesuffix(plain), tokenizer.model
    return lambda before, word: [token.id for token in model.tokenize((space if before else "") + word.translate(letters))]


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and read it from there.

    Later steps then repeat neither its work nor its lineage when executors are lost.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


#: Columns of arrays cut into slices, which :func:`array_sums` adds up.
SLICES_DDL = "key string, slice int, sums binary"
_SLICE = 1 << 11


def array_sums(partials: DataFrame) -> dict[str, np.ndarray]:
    """Sums of double arrays by key, from rows that :func:`packed_arrays` made of them.

    Each slice of an array is added up in one task, which holds no more than it, so the work of many
    partial sums is spread and only the sums reach the driver.  Keys must come from a fixed set.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                place, values = (row["key"], row["slice"]), np.frombuffer(row["sums"])
                totals[place] = totals[place] + values if place in totals else values
        yield _packed(totals)

    found: dict[str, list[np.ndarray]] = {}
    for row in sorted(map_arrow(partials.repartition("key", "slice"), add, SLICES_DDL).collect(), key=lambda row: row["slice"]):
        found.setdefault(row["key"], []).append(np.frombuffer(row["sums"]))
    return {key: np.concatenate(slices) for key, slices in found.items()}


def _packed(slices: dict[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([key for key, _ in slices], pa.string()), pa.array([place for _, place in slices], pa.int32()),
         pa.array([values.astype(float).tobytes() for values in slices.values()], pa.binary())], ["key", "slice", "sums"])


def packed_arrays(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Arrays by key, cut into slices."""
    return _packed({(key, at // _SLICE): values.ravel()[at:at + _SLICE] for key, values in arrays.items() for at in range(0, values.size, _SLICE)})


def smallest_hashes(rows: DataFrame, *by: str, size: int) -> DataFrame:
    """The ``size`` rows with the smallest hashes of the columns ``by``, the same ones in every run.

    Rows with hashes beyond twice the share that is wanted are left out first: however many tasks
    there are, they give about ``2 * size`` rows together.
    """
    share = min(1.0, 2 * size / max(rows.count(), 1))
    return rows.where(F.xxhash64(*by) <= min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)).orderBy(F.xxhash64(*by), *by).limit(size)


def spread_join(rows: DataFrame, few: DataFrame, key: str, by: str, how: str = "left", tasks: int = 16) -> DataFrame:
    """Join ``rows`` with ``few``, where every key occurs once, dealing rows with one key to several tasks.

    The column ``by`` deals them out; rows with a null key are dealt out as well.
    """
    copies = few.withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return rows.withColumn("dealt", F.pmod(F.hash(by), F.lit(tasks))).join(copies, [key, "dealt"], how).drop("dealt")


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The store behind a URI and the path there; Spark also writes local URIs with a single slash."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
