"""Secrets in texts.  All credentials here are made up for the test."""

import hashlib
import random
import re
import string

from caseflow.llm.secret_formats import Automaton, find_secrets, pattern_matches, span_report, tokens_outside

SCHEMA = "doc_id long, text string, spans string"


def _plain_matches(text):
    """The patterns as they are defined: every greedy match, short ones dropped afterwards."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, m.end(), "assign"))
    for place, kind, pattern, least in ((1, "access", r"AKIA[A-Z0-9]+", 16), (2, "hex", r"[0-9a-f]+", 32)):
        found += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def _report(spark, rows):
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    return {r.doc_id: r for r in span_report(find_secrets(df)).collect()}


def test_patterns_find_what_their_definition_says(spark):
    rng = random.Random(5)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "password", "toKen", "AKIA", "AKIA" + "Q7" * 7, "=", ": ", ' = "', "' : '", "'",
             '"', "f00" * 11, "0123456789abcdef" * 2, "abc", "é", "😀", " ", "\n", "x" * 7, "y" * 8, ".", "-", "K"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 14)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "word " * 60_000 + 'token="abcdefgh"')]
    got = _report(spark, rows)
    assert len(got) == len(rows)
    for i, text in rows:
        wanted = _plain_matches(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(w.startswith(k) for w in wanted) for k in ("assign", "access", "hex")]
        assert set(wanted) <= set(got[i].spans.split(",") if got[i].spans else [])


def test_tokens_in_a_labelled_format_are_found_without_their_label(spark):
    rng = random.Random(1)

    def key():
        return "sk_" + "".join(rng.choices(string.ascii_letters + string.digits, k=29))

    def word():
        return "".join(rng.choices(["ver", "ein", "heit", "lich", "ung", "der", "keit"], k=6))

    rows = [(i, f"Set api_key = {key()} before {word()} and {word()}") for i in range(600)]
    rows += [(1000 + i, f"{word()} {key()} {word()} 4{rng.randrange(10 ** 15):015d}") for i in range(50)]
    got = _report(spark, rows)
    hidden = [text for i, text in rows if i >= 1000]
    found = [got[1000 + i].spans for i in range(50)]
    right = [f"assign:{t.index('sk_')}:{t.index('sk_') + 32}" for t in hidden]
    assert sum(f == r for f, r in zip(found, right)) >= 45
    assert all(f in (r, "") for f, r in zip(found, right))
    assert all(got[i].spans.count("assign") == 1 for i in range(600))


def test_automaton_keeps_states_apart_that_write_different_symbols():
    rng = random.Random(2)
    automaton = Automaton([f"AB{rng.randrange(10 ** 6):06d}" for _ in range(500)])
    assert automaton.likelihood("AB123456") > automaton.likelihood("12AB3456") + 1
    assert 3 <= len(automaton.count) <= 6


def test_tokens_that_touch_a_match_are_left_out():
    text = 'secret="abcdefgh12345678" then abcdefgh-12345678'
    spans = [m[1:3] for m in pattern_matches(text)]
    assert [t[2] for t in tokens_outside(text, spans)] == ["abcdefgh-12345678"]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "token=12345678"), (1, "token=12345678"), (None, "token=12345678")]
    df = spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)
    assert sorted((r.doc_id or 0, r.spans) for r in span_report(find_secrets(df)).collect()) == [
        (0, "assign:0:14"), (1, "assign:0:14"), (1, "assign:0:14")]
    assert span_report(find_secrets(df.limit(0))).count() == 0
