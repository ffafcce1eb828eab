"""Repair of conversations; all turns here are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from shopflow.llm.conversations import FIRST_CODE, INITIALS, least_audits, repair_report

SPACE = " \t\n\x0b\f\r"


def brute(rows):
    """(cost, audit) and repaired turns, by trying all edits of a short conversation."""
    def fault(i):
        role, text = rows[i]
        if not text.strip(SPACE):
            return "blank"
        if (role, text) in rows[:i]:
            return "duplicate"
        return "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else ""

    faults = [fault(i) for i in range(len(rows))]

    @lru_cache(None)
    def go(i, so_far, inserts):
        found = []
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", so_far):
                found.append((0, "", ()))
        else:
            role, text = rows[i]
            found += [(c + 4, "D" + a, r) for c, a, r in go(i + 1, so_far, 0)]
            if faults[i] in ("", "truncated"):
                more = 3 if faults[i] else 0
                for letter, cost, new in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
                    if re.fullmatch("s?(ua)*u?", so_far + (new[:1] or "-")):
                        found += [(c + cost + more, letter + a, ((new, text), *r)) for c, a, r in go(i + 1, so_far + new[:1], 0)]
        if inserts < 3:
            for new in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", so_far + new[:1]):
                    found += [(c + 3, "I" + a, ((new, ""), *r)) for c, a, r in go(i, so_far + new[:1], inserts + 1)]
        return [min(found)] if found else []

    (cost, audit, repaired), = go(0, "", 0)
    return faults, cost, audit, repaired


def conversation(rng, length):
    roles = ["system", "user", "assistant", "assistant", "user", "tool", ""]
    texts = ["Yes.", "No!", "why", "And then?", " \n", "", "Fine. \t", "Good"]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(length)]


def test_cheapest_repair_with_least_audit_equals_brute_force(spark):
    rng = random.Random(5)
    cases = {i: conversation(rng, i % 7) for i in range(150)}
    rows = [(c, t + (t > 2), role, text, "x") for c, turns in cases.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in repair_report(
        turns, spark.createDataFrame([(c,) for c in cases], "conv_id long")).collect()}
    assert len(found) == len(cases)
    for c, case in cases.items():
        faults, cost, audit, repaired = brute(tuple(case))
        row = found[c]
        assert (row.cost, row.audit) == (cost, audit), case
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(case, case[1:]))
        assert row.gaps == (1 if len(case) > 3 else 0)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hello."), (1, None, None, None), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
            (None, 1, "user", "Alone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (0, 1, 1, "DKKD")
    assert (found[None].cost, found[None].audit) == (3, "KI")
    assert repair_report(turns.limit(0)).count() == 0


def test_long_conversation_is_followed_over_many_blocks(monkeypatch):
    from shopflow.llm import conversations
    rng = random.Random(3)
    cases = [bytes(FIRST_CODE + 4 * rng.randrange(len(INITIALS) + 1) + rng.randrange(4) for _ in range(n))
             for n in (3, 0, 700, 1, 64, 5, 63)]
    whole = least_audits(cases)
    monkeypatch.setattr(conversations, "BLOCK", 64)
    assert least_audits(cases) == whole
    assert all(len(a) - a.count(b"I") == len(c) for c, (a, _) in zip(cases, whole))
