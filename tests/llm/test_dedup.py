"""Exact and near duplicates against plain loops over small tables."""

import hashlib
import random
from collections import defaultdict

import pytest
import xxhash

from wayfare.llm.components import connected_components
from wayfare.llm.exact_dedup import SEGMENT_BYTES, drop_copies, text_groups
from wayfare.llm.simhash import drop_near_duplicates, near_duplicates


def roots(nodes, links):
    """The smallest node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_rows(seed=7):
    """Texts of which many differ from another in one word far into a long text."""
    draw = random.Random(seed)
    rows = []
    for _ in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
        for _ in range(6):
            changed = list(words)
            changed[draw.randrange(400)] = "changed"
            rows.append(" ".join(changed))
    return list(enumerate(rows))


@pytest.mark.parametrize("partitions", [1, 5])
def test_near_duplicates_equal_all_pairs(spark, odd_rows, partitions):
    rows = [(i, t) for i, t in odd_rows if i is not None] + [(i + 100, t) for i, t in near_rows()]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)).collect()
    prints = {i: simhash(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert any(prints[a] != prints[b] for a, b in links)
    least = roots(prints, links)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}


def test_near_duplicates_of_odd_tables(odd_docs, no_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(no_docs).count() == 0


def test_components(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(0, 60)] + [(500, k) for k in range(501, 700)]
    links += [(draw.randrange(1000, 1400), draw.randrange(1000, 1400)) for _ in range(200)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [x for x in links if x[0] != x[1]]
    assert {r.node: r.root for r in found} == roots({n for x in real for n in x}, real)
    assert len(found) == len({n for x in real for n in x})


@pytest.mark.parametrize("filter_bits", [1 << 28, SEGMENT_BYTES * 8])
def test_equal_texts(spark, odd_rows, filter_bits):
    rows = [(i, t) for i, t in odd_rows if i is not None] + [(100 + k, f"text {k % 70_000}") for k in range(70_300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = text_groups(docs, filter_bits=filter_bits).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_equal_texts_of_odd_tables(odd_docs, no_docs):
    found = text_groups(odd_docs)
    assert found.count() == odd_docs.count()
    assert text_groups(no_docs).count() == 0
    assert text_groups(no_docs).columns == found.columns
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.selectExpr("coalesce(text, '') as t").distinct().count() == left.count()
    assert drop_copies(no_docs).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "b"), (None, "d"), (None, "d"), (4, None), (5, "")]
    left = drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, "a"), (2, "b"), (3, "c"), (None, "d"), (5, "")], key=str)


def test_one_document_of_each_near_group_stays(spark, no_docs):
    rows = [(9, "one two"), (3, "ONE  two"), (3, "another text"), (None, "one two"), (7, "alone here")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[1], rows[2], rows[3], rows[4]], key=str)
    assert drop_near_duplicates(no_docs).count() == 0
