"""Collocations against counting every phrase in a loop."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wayfare.llm import phrases
from wayfare.llm.phrases import count_pairs, mine_phrases, strongest


def counted(rows, min_count, top, longest=5):
    found, words_of = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts = found.setdefault(lang, Counter())
            for size in range(1, longest + 1):
                counts.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and counts[p[i:j]] == a}
        rows = []
        for p, a in often.items():
            if p not in inside:
                n = words_of[lang]
                score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r, n))
        out += [(lang, k + 1, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r, n) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def random_rows(count, seed=3):
    draw = random.Random(seed)
    words = ["The", "of", "été", "a", "b", "c\xa0d", "über", "x" * 50, "\x1c", "one", "two", "three"]
    saying = "one two three four, five six seven eight nine ten. "
    return [
        (draw.choice(["en", "de", None]), saying * draw.randrange(3) + "".join(draw.choice(words) + draw.choice("  \t\n .,") for _ in range(draw.randrange(60))))
        for _ in range(count)
    ]


@pytest.mark.parametrize("chunk", [200, 2_000_000])
def test_phrases_equal_a_loop(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    monkeypatch.setattr(phrases, "BLOCK", chunk)
    rows = [*random_rows(300), (None, None), ("en", ""), ("fr", " \t\n"), ("und", "one two " * 20)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as a", "2 as id", "'x' as word", "3 as n").repartition(3)
    for min_count, top in ((5, 2000), (20, 7)):
        found = strongest(mine_phrases(docs, min_count), top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        assert sorted(map(tuple, found.collect())) == counted(rows, min_count, top)


def test_nothing_to_mine(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", None), ("en", "rare words")], "lang string, text string")).count() == 0


@pytest.mark.parametrize("size", [0, 1, 1000, 600_000])
def test_tiles_count_every_pair(size):
    draw = np.random.default_rng(size)
    crowded = draw.random(size) < 0.7
    a, b = (np.where(crowded, draw.integers(0, 3000, size), draw.integers(0, 10**10, size)) for _ in range(2))
    x, y, n, which = count_pairs(a, b)
    assert dict(zip(zip(x.tolist(), y.tolist()), n.tolist())) == Counter(zip(a.tolist(), b.tolist()))
    assert len(set(zip(x.tolist(), y.tolist()))) == len(x)
    assert np.array_equal(x[which], a) and np.array_equal(y[which], b)
