"""Conversation repair against trying every combination of edits."""

import random
import re
from hashlib import sha256

import pytest

from wayfare.llm import conversation_repair
from wayfare.llm.conversation_repair import conversation_digests, lightest_edits, repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def every_repair(marks):
    """The cheapest edits by breadth: all strings of edits up to the cost of deleting everything."""
    turns = [marks[k : k + 2] for k in range(0, len(marks), 2)]
    limit = 2 * len(turns)
    found = []

    def go(k, said, cost, audit):
        if cost > limit:
            return
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            found.append((cost, audit, said))
        for speaker in "ua":
            if re.fullmatch("(s?(ua)*u?)?", said + speaker):
                go(k, said + speaker, cost + 5, audit + "I")
        if k < len(turns):
            initial, fault = turns[k]
            go(k + 1, said, cost + 2, audit + "D")
            if fault in ".t":
                more = cost + (5 if fault == "t" else 0)
                for speaker, price, edit in ((initial, 0, "K"), ("u", 1, "R"), ("a", 1, "R")):
                    if re.fullmatch("(s?(ua)*u?)?", said + speaker):
                        go(k + 1, said + speaker, more + price, audit + edit)

    go(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("seed", range(150))
def test_edits_are_the_lightest(seed):
    draw = random.Random(seed)
    marks = "".join(draw.choice("suuaa?") + draw.choice("....tbd") for _ in range(draw.randrange(0, 8)))
    cost, steps = lightest_edits(marks)
    audit = "".join(steps).translate(str.maketrans("uaUA", "IIRR"))
    assert (cost, audit) == every_repair(marks)[:2]


def in_a_loop(turns):
    """Faults, repair and mended lines of one conversation."""
    key = lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " ")
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in sorted(turns, key=key)]
    seen, marks = set(), ""
    for _, role, text in rows:
        words = text.rstrip(SPACE)
        fault = "b" if not words else "d" if (role, text) in seen else "." if words[-1] in ".!?" else "t"
        seen.add((role, text))
        marks += (role[0] if role[0] in "sua" else "?") + fault
    cost, audit, said = every_repair(marks)
    lines, speakers, left = [], iter(said), iter(rows)
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit != "D":
            speaker = next(speakers)
            role = row[1] if edit == "K" else {"u": "user", "a": "assistant"}[speaker]
            lines.append(f"{role}:{row[2] if row else ''}")
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = zip(marks[::2], marks[2::2])
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairs)
    digest = sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return gaps, *(marks[1::2].count(x) for x in "bdt"), illegal, cost, audit, digest


@pytest.mark.parametrize("segment", [2, 65_536])
def test_repair_equals_a_loop(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    draw = random.Random(segment)
    # Invented turns, damaged on purpose.
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "Same again!", "Yes. \t", "été…", "long " * 5000 + "."]
    rows = [
        (conv, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), draw.choice(texts))
        for conv in range(60)
        for _ in range(draw.randrange(1, 8))
    ]
    table = spark.createDataFrame([*rows, (None, 1, "user", "Nobody's.")], "conv_id long, turn long, role string, text string")
    plans, mended = repair_conversations(table.selectExpr("*", "1 as place", "'x' as hash", "2 as copy").repartition(5))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(mended).collect()}
    found = {
        r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id)) for r in plans.collect()
    }
    assert found == {conv: in_a_loop([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_no_conversations(spark):
    plans, mended = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == mended.count() == conversation_digests(mended).count() == 0


def test_long_conversation():
    cost, steps = lightest_edits("u.a." * 20_000)
    assert (cost, set(steps), len(steps)) == (0, {"K"}, 40_000)
