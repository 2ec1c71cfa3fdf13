"""Conversation repair against a plain search over all edits. The turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from labelaudit.llm.conversations import Turn, cheapest_edits, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string, fault int"
BLANKS = " \t\n\x0b\x0c\r"


def _first_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.rstrip(BLANKS)
        fault = 1 if not bare else 2 if (role, text) in seen else 0 if bare[-1] in ".!?" else 3
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def _plain_repair(turns):
    """The least (cost, letters) and the repaired turns, by trying every edit."""
    due = {"": "u", "s": "u", "a": "u", "u": "a"}
    full = {"u": "user", "a": "assistant"}

    @cache
    def best(at, last, inserted):
        options = []
        if at == len(turns) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            cost, letters, rest = best(at, due[last], inserted + 1)
            options.append((cost + 2, "I" + letters, ((full[due[last]], ""), *rest)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, letters, rest = best(at + 1, last, 0)
            options.append((cost + 3, "D" + letters, rest))
            if fault not in (1, 2):
                more = fault == 3
                cost, letters, rest = best(at + 1, due[last], 0)
                options.append((cost + 2 + more, "R" + letters, ((full[due[last]], text), *rest)))
                if role[:1] == due[last] or (role[:1] == "s" and last == ""):
                    cost, letters, rest = best(at + 1, role[:1], 0)
                    options.append((cost + more, "K" + letters, ((role, text), *rest)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def _random_turns(rng, n):
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No", "", "  ", "Why?\n", "Fine!", "so,"]
    return [
        (rng.choices(roles, (5, 5, 1, 1, 1))[0], rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.")
        for _ in range(n)
    ]


@pytest.mark.parametrize("at_once", [1, 2, 5, 256])
def test_edits_are_the_first_of_the_cheapest(at_once):
    rng = random.Random(at_once)
    for _ in range(400):
        turns = _first_faults(_random_turns(rng, rng.randrange(0, 14)))
        edits = list(cheapest_edits(iter(turns), at_once))
        cost, letters, repaired = _plain_repair(tuple(turns))
        assert ("".join(e.letter for e in edits), sum(e.cost for e in edits)) == (letters, cost)
        assert tuple((e.role, e.text) for e in edits if e.role is not None) == repaired


def test_reading_stays_close_to_what_is_settled():
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield Turn("user" if read % 2 else "assistant", f"Text {read}.", 0)

    edits = cheapest_edits(endless(), 16)
    assert [next(edits).letter for _ in range(5000)] == ["K"] * 5000
    assert read < 5100


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(7)
    rows = [(c, t, *turn) for c in range(60) for t, turn in enumerate(_random_turns(rng, rng.randrange(1, 12)))]
    rows += [(60, t, "user" if t % 2 else "assistant", f"Long {t}.") for t in range(3000)]
    rows += [(61, None, "user", "Hi."), (61, 5, "assistant", "Hello."), (61, 9, None, None), (61, 5, "assistant", "Hello.")]
    rows += [(62, None, None, None), (None, 1, "user", "Who?")]
    return rows


def test_reports_equal_a_plain_reading(spark, turns):
    expected = {}
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort()
        numbers = {r[1] for r in rows if r[0]}
        judged = _first_faults([r[2:] for r in rows])
        faults = [t.fault for t in judged]
        initials = [t.role[:1] for t in judged]
        illegal = sum((a, b) not in {("s", "u"), ("u", "a"), ("a", "u")} for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        if len(rows) > 1000:
            cost, letters, repaired = 4, "I" + "K" * len(rows) + "I", None
        else:
            cost, letters, repaired = _plain_repair(tuple(judged))
        expected[conv_id] = (gaps, *[faults.count(f) for f in (1, 2, 3)], illegal, cost, letters)
        if repaired is not None:
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
            expected[conv_id] += (digest,)
    df = spark.createDataFrame([(*r, "x", 9) for r in turns], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_reports(df).collect()}
    assert found.keys() == expected.keys()
    for conv_id, row in expected.items():
        assert found[conv_id][: len(row)] == row
    rows = repaired_turns(df).where("conv_id = 60").orderBy("place").collect()
    assert "".join(r["edit"] for r in rows) == found[60][6]
    assert [r["role"] for r in rows] == ["user", "assistant"] * 1501


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_reports(none).collect() == [] and repaired_turns(none).collect() == []
    ids = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    rows = repair_reports(none, ids).orderBy("conv_id").collect()
    assert [tuple(r) for r in rows] == [(i, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for i in (1, 2)]
