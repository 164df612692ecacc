"""Byte-pair encoding and packing against the tokenizers library."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm import bpe
from wayfare.llm.packing import WINDOW, pack, pack_lengths
from wayfare.llm.word_ids import tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def random_texts(count=300, seed=5):
    draw = random.Random(seed)
    letters = "aaaabcdeeeilnorstth  \n'.,-0123477ABÉéüñ中🙂\t"
    return ["".join(draw.choices(letters, k=draw.randrange(1, 200))) for _ in range(count)]


def test_encoding_equals_the_library(library):
    _, words = bpe.encoder(tokenizer_path())
    for text, ids in zip(random_texts(), words.encode(random_texts())):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_texts(spark, odd_docs, no_docs, library):
    def digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded))

    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    found = bpe.round_trip_digests(odd_docs).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: digests(t) for i, t in texts.items()}
    again = bpe.decode(bpe.encode(odd_docs))
    assert {r.doc_id: r.text for r in again.collect()} == {i: t or "" for i, t in texts.items()}
    assert bpe.round_trip_digests(no_docs).count() == bpe.encode(no_docs).count() == 0


@pytest.mark.parametrize("block_tokens", [20_000, 4_000_000])
def test_pack_places_every_id_once(odd_docs, library, block_tokens):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = pack(odd_docs, block_tokens=block_tokens).withColumn("crc", F.crc32("ids")).collect()
    at, ends = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.start, len(part), p.doc_tokens) == (at[p.doc_id], p.length, len(ids[p.doc_id]))
        assert p.crc == zlib.crc32(part.tobytes()) and p.length > 0
        at[p.doc_id] += p.length
    assert at == {i: len(x) for i, x in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= WINDOW
    if block_tokens > 20_000:
        assert sum(n < WINDOW for n in ends.values()) <= 3  # one for each task


@pytest.mark.parametrize("lengths", [[], [0, 0], [700] * 900, [1023] * 5, list(range(1024))])
def test_only_the_last_sequence_is_short(lengths):
    sequences = [sum(n for _, _, n in s) for s in pack_lengths(lengths)]
    assert sum(sequences) == sum(lengths)
    assert all(n == WINDOW for n in sequences[:-1]) or sum(n < WINDOW for n in sequences) == 1


def test_packing_nothing(no_docs):
    assert pack(no_docs).count() == 0
