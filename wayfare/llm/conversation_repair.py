"""Repair the structure of conversations with the fewest, lightest edits.

A sound conversation has an optional system turn, then turns of the user and
the assistant in pairs. Damaged ones have empty, repeated or cut-off turns,
missing turns and wrong speakers. Edits that mend them have costs, and the
lightest set is found by deduction: an item says how the last turns of a
conversation can be mended to follow a given speaker, and each edit derives an
item from another. An agenda settles items from the lightest on.

Only two letters a turn are gathered for this, never a conversation's texts.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize, scratch_path

SPACES = " \t\n\x0b\x0c\r"
#: What each edit costs; a cut-off turn that stays costs more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: ``(before, speaker, after)``: who can speak next. A conversation ends before it starts or after an assistant.
START, OPENED, ASKED, ANSWERED = range(4)
TURNS = [(START, "s", OPENED), (START, "u", ASKED), (OPENED, "u", ASKED), (ASKED, "a", ANSWERED), (ANSWERED, "u", ASKED)]
ENDS = (START, ANSWERED)
SPEAKERS = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

#: Turns whose letters are put together at a time, and characters of a text that settle the order of turns.
SEGMENT = 65_536
HEAD = 100
#: Conversations that look the same are solved once; longer ones are not kept.
REMEMBERED_CHARS = 64


class Repair(NamedTuple):
    """``plans`` has one row per conversation, ``turns`` the mended conversations."""

    plans: DataFrame
    turns: DataFrame


def lightest_edits(marks: str) -> tuple[int, list[str]]:
    """The least cost to mend a conversation, and the steps for each of its turns.

    ``marks`` has two letters a turn: the speaker's initial and the fault,
    ``.`` for none, ``t`` for cut off, ``b`` or ``d`` for turns that must go.
    Steps are ``K`` keep, ``D`` delete, ``U`` and ``A`` change the speaker to
    user and assistant, ``u`` and ``a`` insert an empty turn of theirs before
    the turn, or at the end of the conversation.

    Among the cheapest solutions the one with the least string of initials of
    the edits (D, I, K, R) is taken. Items are settled by cost, then by turns
    covered, then by initial: every edit adds to the cost or covers a turn, so
    what is derived never comes before what it is derived from. An item has one
    successor for each initial, so comparing initials compares whole strings.
    """
    n = len(marks) // 2
    agenda = [(0, 0, "", end, "", -1) for end in ENDS]
    settled: dict[tuple[int, int], tuple[str, int, int]] = {}
    while (n, START) not in settled:
        cost, covered, edit, state, step, after = heappop(agenda)
        if (covered, state) in settled:
            continue
        settled[covered, state] = (step, covered - (edit not in ("", "I")), after)
        initial, fault = marks[2 * (n - covered) - 2 : 2 * (n - covered)] if covered < n else ("", "b")
        if covered < n:
            heappush(agenda, (cost + DELETE, covered + 1, "D", state, "D", state))
        for before, speaker, then in TURNS:
            if then != state:
                continue
            if speaker in SPEAKERS:
                heappush(agenda, (cost + INSERT, covered, "I", before, speaker, state))
            if fault in ".t":
                more = cost + (CUT_OFF if fault == "t" else 0)
                if speaker == initial:
                    heappush(agenda, (more + KEEP, covered + 1, "K", before, "K", state))
                elif speaker in SPEAKERS:
                    heappush(agenda, (more + REROLE, covered + 1, "R", before, speaker.upper(), state))
        if (covered, state) == (n, START):
            total = cost
    steps, covered, state = [""] * n, n, START
    while settled[covered, state][2] >= 0:
        step, next_covered, next_state = settled[covered, state]
        steps[min(n - covered, n - 1)] += step
        covered, state = next_covered, next_state
    return total, steps


_remembered = lru_cache(200_000)(lightest_edits)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``place``, a number that follows their order; long conversations spread over several tasks."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    keys = said.withColumn("head", F.left("text", F.lit(HEAD))).withColumn("hash", F.md5("text")).withColumn("copy", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "head", "hash", "copy"]
    placed = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.drop("head", "copy").withColumn("place", F.monotonically_increasing_id())


def _solved(batches):
    """One row per conversation from the marks of its segments."""
    for batch in batches:
        rows = []
        for conv_id, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            marks = "".join(p["marks"] for p in parts)
            cost, steps = (_remembered if len(marks) <= REMEMBERED_CHARS else lightest_edits)(marks)
            speakers, faults = marks[::2], marks[1::2]
            places = (p["place"] + k for p in parts for k in range(len(p["marks"]) // 2))
            audit = "".join(steps).translate(str.maketrans("uaUA", "IIRR"))
            rows.append(
                {
                    "conv_id": conv_id,
                    **{name: faults.count(letter) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))},
                    "illegal": sum(x + y not in SOUND_PAIRS for x, y in zip(speakers, speakers[1:])),
                    "cost": cost,
                    "audit": audit,
                    "edits": [{"place": place, "steps": s} for place, s in zip(places, steps) if s != "K"],
                }
            )
        numbers = [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
        edits = pa.list_(pa.struct([("place", pa.int64()), ("steps", pa.string())]))
        schema = pa.schema([("conv_id", batch.schema.field(0).type), *numbers, ("audit", pa.string()), ("edits", edits)])
        yield from pa.Table.from_pylist(rows, schema).to_batches()


def repair_conversations(turns: DataFrame) -> Repair:
    """Mend every conversation of ``turns (conv_id, turn, role, text)`` with the lightest edits.

    A turn is faulty if it has no text, if its speaker has said the same
    earlier, or if its text does not end with a full stop, ``!`` or ``?``; the
    first of these counts. Faulty turns of the first two kinds are deleted.

    ``plans`` has for each conversation ``gaps`` (turn numbers that are missing
    between the first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` turns, ``illegal`` (neighbours that cannot follow each other),
    ``cost`` and ``audit`` (initials of the edits in order). ``turns`` has the
    mended conversations: ``conv_id``, ``role`` and ``text`` in order of
    ``place`` and ``step``.

    Turns are ordered by number, NULL first, then by role and text. A NULL role
    or text is one space; turns without a conversation are left out; speakers
    are told apart by their first letter. Other columns are ignored.
    """
    spark = turns.sparkSession
    placed = materialize(ordered_turns(turns), scratch_path(spark, "turns"))
    firsts = placed.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(end == "", "b").when(F.col("first").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise(".")
    initial = F.left("role", F.lit(1))
    marks = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault)
    marked = placed.join(firsts, "place", "left").select("conv_id", "place", marks.alias("marks"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "marks")))
    segments = marked.groupBy("conv_id", F.floor(F.col("place") / SEGMENT)).agg(
        F.min("place").alias("place"), F.array_join(in_order["marks"], "").alias("marks")
    )
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, edits array<struct<place: long, steps: string>>"
    )
    solved = materialize(segments.groupBy("conv_id").agg(in_order).mapInArrow(_solved, schema), scratch_path(spark, "repairs"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    plans = solved.drop("edits").join(placed.groupBy("conv_id").agg(gaps.alias("gaps")), "conv_id")

    edits = solved.select(F.explode("edits").alias("edit")).select("edit.*")
    steps = F.split(F.coalesce("steps", F.lit("K")), "")
    code = F.col("code")
    mended = (
        placed.join(edits, "place", "left")
        .select("conv_id", "place", "role", "text", F.posexplode(steps).alias("step", "code"))
        .where(~code.isin("D", ""))
        .select(
            "conv_id", "place", "step",
            F.when(code.isin("u", "U"), SPEAKERS["u"]).when(code.isin("a", "A"), SPEAKERS["a"]).otherwise(F.col("role")).alias("role"),
            F.when(code.isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
        )
    )
    return Repair(plans, mended)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, read as a stream and never held whole."""

    def run(batches):
        now, digest = None, None
        for batch in batches:
            found = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                line = f"{role}:{text}".encode()
                if digest is None or conv_id != now:
                    if digest is not None:
                        found.append((now, digest.hexdigest()))
                    now, digest = conv_id, sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield made(batch, found)
        if digest is not None:
            yield made(batch, [(now, digest.hexdigest())])

    def made(batch, found):
        ids, digests = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
