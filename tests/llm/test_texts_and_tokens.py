"""Token files, packing and byte pairs against the tokenizer libraries (all texts made up)."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from caseflow.llm.byte_pairs import SPLIT, BytePairs, encode_and_decode, merge_bytes
from caseflow.llm.packing import best_fit, pack_documents
from caseflow.llm.texts import ID, Remembered, TextEncoder, library_encoder, tokenizer_file
from caseflow.llm.token_files import decode_values, encode_values, token_file_round_trip

BYTES, WORDS, RANKS = map(tokenizer_file, ("byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"))
TEXTS = [(5, "Hello, world.\nIt's  a test"), (1, None), (9, ""), (3, "same same"), (4, "same same"), (None, "no id"),
         (2, "word " * 3000), (7, "x" * 5000), (8, " \n\t é世界😀 <|endoftext|>")]


@pytest.fixture(scope="module")
def documents(spark):
    # extra columns with names that the operators use themselves
    return spark.createDataFrame([(i, t, "a", 1) for i, t in TEXTS], "doc_id long, text string, ids string, start int")


def tokenizer(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, ID).tobytes())


def test_chunks_give_the_ids_of_whole_texts():
    parts = ["a", "The", " ", "  ", "\n", "\n\n", "\r", "\t", ".", ",", "'s", "'", "1", "²", "é", "́", "̸", "<", "ß",
             "ΣΑΣ", "İ", "\xa0", "　", "\x1c", "\x85", "世界", "😀", "<|endoftext|>", "_", "ﬁ"]
    chosen, pairs = random.Random(3), BytePairs(RANKS)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pairs._ranks, special_tokens={})
    libraries = [(library_encoder(path), tokenizer(path)) for path in (BYTES, WORDS)]
    for _ in range(2000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 12)))
        assert np.frombuffer(pairs.encode(text), ID).tolist() == own.encode_ordinary(text)
        assert pairs.decode(pairs.encode(text)) == text.encode()
        for encode, library in libraries:
            assert np.frombuffer(encode(text), ID).tolist() == library(text)


def test_keys_that_come_once_do_not_fill_the_memory():
    computed = []
    memory = Remembered(lambda key: computed.append(key) or key.upper(), limit=1000)
    keys = [f"word{number}" for number in range(20_000)]
    assert [memory[key] for key in keys] == [key.upper() for key in keys]
    assert len(memory) < 500  # a few share their mark with another key
    again = keys[-400:]
    assert [memory[key] for key in again] == [key.upper() for key in again]
    computed.clear()
    assert [memory[key] for key in again] == [key.upper() for key in again]
    assert not computed


def test_a_column_of_texts_gives_the_ids_of_each():
    parts = ["a", "The", "Été", "İ", "ǅ", "ſ", " ", " ", " ", "\n", "\t", "\v", "\x85", "\u3000", ".", "'s", "1", "世界", "́"]
    chosen = random.Random(4)
    texts = [None, "", " ", *("".join(chosen.choices(parts, k=chosen.randint(1, 30))) for _ in range(2000)), "long " * 900_000, "end"]
    for path in (BYTES, WORDS):
        got, library = library_encoder(path).each(pa.array(texts)[1:]), tokenizer(path)
        for text, ids in zip(texts[1:], got, strict=True):
            assert np.array_equal(np.frombuffer(ids, ID), library(text))
        assert list(library_encoder(path).each(pa.array([None, None], pa.string()))) == [b"", b""]
        assert not list(library_encoder(path).each(pa.array([], pa.string())))


def test_latin_words_skip_the_normalizer():
    whole, words = [], []
    encode = TextEncoder(lambda chunk: whole.append(chunk) or [1], lambda before, word: words.append(before + word) or [2])
    assert [len(ids) // 4 for ids in encode.each(pa.array(["tide tide, 7", "über tide"]))] == [4, 2]
    assert sorted(words) == [" tide", "tide", "über"] and sorted(whole) == [" 7", ","]


def test_merging_takes_the_leftmost_of_equal_pairs():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aab": 3}
    assert merge_bytes(b"aaa", ranks) == [2, 0]
    assert merge_bytes(b"aaaab", ranks) == [2, 3]


def test_variable_length_code_returns_its_values():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], ID)
    for n in range(len(values) + 1):
        assert decode_values(*encode_values(values[:n]), n).tolist() == values[:n].tolist()


def test_token_files_hold_all_documents_in_order(spark, documents):
    got = sorted(map(tuple, token_file_round_trip(documents, BYTES).collect()), key=lambda r: r[1])
    start, encode = 0, tokenizer(BYTES)
    for (doc_id, text), row in zip(sorted(TEXTS, key=lambda r: (r[0] is not None, r[0])), got, strict=True):
        ids = encode(text) + [2]
        assert row == (doc_id, start, len(ids), crc(ids))
        start += len(ids)
    assert token_file_round_trip(documents.limit(0), BYTES).count() == 0


def test_packing_places_every_piece_once_without_gaps(documents):
    rows, encode, places = pack_documents(documents, WORDS).collect(), tokenizer(WORDS), {}
    expected = []
    for doc_id, text in TEXTS:
        ids = encode(text) + [0]
        expected += [(doc_id, at // 2048, at, len(ids[at:at + 2048]), crc(ids[at:at + 2048])) for at in range(0, len(ids), 2048)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r[:5])) for r in rows)
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(places) == -(-sum(r.length for r in rows) // 2048)
    assert pack_documents(documents.limit(0), WORDS).count() == 0


def test_best_fit_takes_the_tightest_room():
    packed = best_fit([(n, [{"length": n}]) for n in (6, 5, 4, 3, 2)], 10)
    assert sorted(sorted(p["length"] for p in pieces) for _, pieces in packed) == [[2, 3, 5], [4, 6]]


def test_byte_pairs_decode_to_the_text(documents):
    rows = encode_and_decode(documents, RANKS).collect()
    assert sorted(r.decoded_sha256 for r in rows) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in TEXTS)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 9)} == {0}
