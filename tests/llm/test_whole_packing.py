"""Packing whole documents: every id in one place, and as few sequences as an exhaustive search finds."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfare.llm.whole_packing import complete_bins, fewest_possible, pack_whole
from wayfare.llm.word_ids import tokenizer_path


def fewest(sizes, window):
    """The least number of sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= sizes[k]}.values():
            place(k + 1, [*rooms[:i], rooms[i] - sizes[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, window - sizes[k]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_small_sets_need_the_fewest_sequences(seed):
    draw = random.Random(seed)
    window = draw.choice([10, 20, 50])
    sizes = sorted((draw.randrange(1, window + 1) for _ in range(draw.randrange(1, 11))), reverse=True)
    plan = complete_bins(dict(Counter(sizes)), window)
    assert sum((Counter({n: c * times for n, c in Counter(f).items()}) for f, times in plan), Counter()) == Counter(sizes)
    assert all(sum(f) <= window for f, _ in plan)
    assert fewest_possible(dict(Counter(sizes)), window) <= sum(t for _, t in plan) == fewest(sizes, window)


def test_many_pieces_come_close_to_the_bound():
    draw = random.Random(1)
    counts = Counter(min(1024, int(draw.expovariate(1 / 400)) + 1) for _ in range(50_000))
    used = sum(times for _, times in complete_bins(dict(counts)))
    assert used <= fewest_possible(dict(counts), 1024) + 1
    huge = {n: 10**9 * c for n, c in counts.items()}
    assert sum(times for _, times in complete_bins(huge)) <= fewest_possible(huge, 1024) * 1.0001


def test_every_id_has_one_place(odd_docs):
    library = Tokenizer.from_file(tokenizer_path())
    ids = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4") for r in odd_docs.collect()}
    pieces = pack_whole(odd_docs).collect()
    at, ends, last = dict.fromkeys(ids, 0), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.piece)):
        part = ids[p.doc_id][p.start : p.start + p.length].tobytes()
        assert (p.start, p.piece) == (at[p.doc_id], last.get(p.doc_id, -1) + 1)
        assert (p.ids, p.ids_crc32) == (part, zlib.crc32(part)) and p.length > 0
        assert p.piece == 0 or p.length == 1024
        at[p.doc_id] += p.length
        last[p.doc_id] = p.piece
    assert at == {i: len(x) for i, x in ids.items()}
    assert all(last[i] + 1 == -(-len(x) // 1024) for i, x in ids.items())
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
    assert len(ends) == fewest_possible(dict(Counter(p.length for p in pieces)), 1024)


def test_packing_nothing(no_docs):
    assert complete_bins({}) == []
    assert pack_whole(no_docs).count() == 0
