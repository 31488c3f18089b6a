"""Repaired conversations against an exhaustive search.  All messages are made up for the test."""

import hashlib
import random
import re

import pytest

from caseflow.llm import conversation_repair
from caseflow.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return faults


def _repair(rows):
    """Report and messages of one conversation, keeping the best edits for each role written last."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    faults = _faults(rows)

    def inserted(found):
        """Up to two empty messages more; further ones only cost."""
        every = list(found)
        for _ in range(2):
            every += [(c + 3, a + "I", m + [(r, "")]) for c, a, m in every for r in ("user", "assistant")]
        return every

    def best(found):
        kept = {}
        for cost, audit, messages in found:
            roles = "".join(r[:1] or "-" for r, _ in messages)
            if re.fullmatch("s?(ua)*u?", roles):
                key = roles[-1:]
                kept[key] = min(kept.get(key, (cost, audit, messages)), (cost, audit, messages), key=lambda f: f[:2])
        return list(kept.values())

    found = best(inserted([(0, "", [])]))
    for (_, role, text), fault in zip(rows, faults):
        new = [(c + 4, a + "D", m) for c, a, m in found]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            for c, a, m in found:
                new.append((c + more, a + "K", m + [(role, text)]))
                new += [(c + more + 3, a + "R", m + [(r, text)]) for r in ("user", "assistant")]
        found = best(inserted(new))
    cost, audit, messages = min((f for f in found if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in f[2]))), key=lambda f: f[:2])
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), messages


def _conversations(n, longest, seed=4):
    rng, rows = random.Random(seed), {}
    for conv in range(n):
        rows[conv] = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant"] * 5 + ["system", "tool", None, ""]),
                       rng.choice(["Yes.", "No!", "Why? ", "cut off", "cut", "", " \n", None, f"{rng.random()}."])) for _ in range(rng.randrange(1, longest))]
    return rows


@pytest.mark.parametrize("bits", [1, 9])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)  # blocks of two rows, and of more than any conversation has
    rows = _conversations(150, 14)
    table = spark.createDataFrame([(c, *r, "clash") for c, own in rows.items() for r in own], SCHEMA).coalesce(1)
    report, messages = repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    texts = {}
    for m in sorted(messages.collect(), key=lambda m: m.place):
        texts.setdefault(m.conv_id, []).append((m.role, m.text))
    for conv, own in rows.items():
        wanted, repaired = _repair(own)
        assert got[conv] == wanted, own
        assert texts.get(conv, []) == repaired, own


def test_search_from_both_ends_on_long_conversations():
    for own in _conversations(30, 80, seed=8).values():
        own = [(i, role or "tool", text or "") for i, (_, role, text) in enumerate(own)]
        letters = "".join(fault[:1] or "n" for fault in _faults(own))
        assert cheapest_edits(letters, "".join(role[0] for _, role, _ in own), 0, (0, 3)) == _repair(own)[0][5:]


def test_report_lists_lost_conversations_and_checksums(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Ho."), (None, 0, "user", "Hm.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Ho.").hexdigest() and got[1].audit == "KK"
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert (got[None].cost, got[None].audit) == (3, "KI")
    assert repair_report(table.limit(0), ids.limit(0)).count() == 0


def test_one_long_conversation_and_very_long_texts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000) if i != 1001] + [(2, 0, "user", "word " * 200_000 + "."), (2, 1, "assistant", "end")]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3), spark.createDataFrame([], "conv_id long")).collect()}
    assert (got[1].gaps, got[1].cost, got[1].audit) == (1, 3, "K" * 1001 + "I" + "K" * 1998)
    assert (got[2].truncated, got[2].cost, got[2].audit) == (1, 3, "KK")
