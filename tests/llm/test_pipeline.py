"""The corpus stages in a row, on a small corpus that is made up for the tests."""

import random

import pytest

import corpus_pipeline
from wayfare.llm.simhash import fingerprint

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi ya zo".split()


def prose(draw, sentences=40):
    """Sentences of invented words."""
    return "\n".join(
        " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(8, 16))).capitalize() + "."
        for _ in range(sentences)
    )


def near_copy(draw, text):
    """The text with one word changed such that few bits of its fingerprint differ."""
    while True:
        words = text.split(" ")
        words[draw.randrange(len(words))] = "changed"
        other = " ".join(words)
        if other != text and (fingerprint(text.encode()) ^ fingerprint(other.encode())).bit_count() <= 2:
            return other


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sixty good documents, sixty bad ones, and copies and odd rows; the folder and the good ids."""
    draw = random.Random(11)
    good = {k: prose(draw) for k in range(60)}
    rows = [*good.items(), *((100 + k, "BUY $$$ now!!! ### 99% " * draw.randrange(12, 60)) for k in range(60))]
    labels = [(k, int(k < 100)) for k, _ in rows]
    good[5] += " Write to made.up.person@example.com."
    rows[5] = (5, good[5])
    rows += [(200, good[0]), (201, near_copy(draw, good[1])), (2, good[2]), (None, good[3]), (202, None), (203, "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], COLUMNS)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, {200, *range(1, 60)}


def test_stages_keep_columns_and_one_of_each(spark, corpus):
    folder, kept = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.simpleString() == spark.read.parquet(f"{folder}/documents.parquet").schema.simpleString()
    found = {r.doc_id: r.text for r in docs.collect()}
    assert set(found) == kept and docs.count() == len(kept)
    assert found[5].endswith("Write to <EMAIL>") or found[5].endswith("Write to <EMAIL>.")


def test_run_packs_what_is_kept(spark, corpus):
    folder, kept = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == kept
    held = {p.doc_id: sum(q.length for q in pieces if q.doc_id == p.doc_id) for p in pieces}
    assert all(held[p.doc_id] == p.doc_tokens for p in pieces)


def test_stages_take_empty_tables(spark, corpus):
    folder, _ = corpus
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
