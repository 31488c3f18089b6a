"""Byte-level byte-pair encoding and decoding from a file of merge ranks.

The pairs of a piece are the leaves of a segment tree over its byte positions, whose
root is the lowest rank and, among equals, the leftmost pair.  A merge changes three
leaves, so a piece of n bytes takes O(n log n) steps even when it is one very long word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import ID, Remembered, TextEncoder, map_arrow

#: How texts are split before merging: published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: itself if the vocabulary has it, else merged from its bytes."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by a token's first byte

    def pair(first: int) -> int:
        second = ends[first]
        rank = ranks.get(piece[first:ends[second]]) if second < n else None
        return _NO_PAIR if rank is None else rank << 32 | first

    tree = [_NO_PAIR] * width + [pair(i) for i in range(n)] + [_NO_PAIR] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(first: int, value: int) -> None:
        node = width + first
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] != _NO_PAIR:
        first = tree[1] & _POSITION
        second = ends[first]
        ends[first] = after = ends[second]
        if after < n:
            before[after] = first
        put(second, _NO_PAIR)
        put(first, pair(first))
        if before[first] >= 0:
            put(before[first], pair(before[first]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class BytePairs:
    """Encoder and decoder for one file of base64 tokens and their ranks."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as file:
            self._ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        pieces, ids = regex.compile(split), Remembered(lambda piece: merge_bytes(piece.encode(), self._ranks))
        self.encode = TextEncoder(lambda chunk: [i for piece in pieces.findall(chunk) for i in ids[piece]])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, ID).tolist()))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(path)


def encode_and_decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the bytes they decode to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text is
    empty; null and repeated ``doc_id`` values are kept, each row by itself.  Returns
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py())
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), run,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
