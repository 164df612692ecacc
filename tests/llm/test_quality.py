"""Text statistics, quality models and language model."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import language_model as lm
from wayfare.llm import quality_rank, quality_rules
from wayfare.llm.text_stats import FEATURES, text_stats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The counts by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)) if words else 0, len(lines) - len(set(lines)), len(repeated)]


def labelled(spark, count=600):
    """Made-up prose, and the same with symbols or shouting in every word."""
    draw = random.Random(1)
    docs, labels = [], []
    for k in range(count):
        words = [draw.choice("the of and tree house river light stone bread".split()) + draw.choice(["", "", "s", "."]) for _ in range(80)]
        good = k % 3 > 0
        docs.append((k, " ".join(w if good else draw.choice([w + "###", w.upper() + "!!"]) for w in words)))
        labels.append((k, int(good)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_counts_equal_plain_loops(odd_rows):
    draw = random.Random(2)
    texts = [t for _, t in odd_rows if len(t or "") < 50_000]
    texts += ["".join(draw.choices("ab  \n#|", k=draw.randrange(300))) for _ in range(200)]
    for text in texts:
        assert text_stats(text)[0] == counted(text)


@pytest.mark.parametrize("module", [quality_rank, quality_rules])
def test_held_out_accuracy(spark, module):
    docs, labels = labelled(spark)
    train = labels.where("doc_id % 4 > 0")
    if module is quality_rank:
        model = quality_rank.fit_ranking(*quality_rank.labelled_features(docs, train, "quality", 10_000))
        found = quality_rank.rank_quality(docs, model).selectExpr("doc_id", f"score >= {quality_rank.GOOD_FROM} as good")
    else:
        found = quality_rules.apply_rules(docs, quality_rules.learn_rules(docs, train)).selectExpr("doc_id", "kept as good")
    rows = found.join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    assert np.mean([r.good == bool(r.quality) for r in rows]) > 0.97


def test_threshold_covers_all_labels(spark):
    """A third of all documents is good, which a model fitted on few others cannot know."""
    docs, labels = labelled(spark)
    fitted = quality_rank.fit_ranking(*quality_rank.labelled_features(docs, labels, "quality", 30))
    third = labels.selectExpr("doc_id", "int(doc_id % 3 = 1) as quality")
    model = quality_rank.set_threshold(fitted, docs, third)
    good = quality_rank.rank_quality(docs, model).where(f"score >= {quality_rank.GOOD_FROM} - 1e-9").count()
    assert abs(good - 200) <= 1
    assert quality_rank.set_threshold(fitted, docs, labels.limit(0)).threshold == fitted.threshold


def test_quality_of_odd_tables(spark, odd_docs, no_docs):
    docs, labels = labelled(spark, 200)
    trees = quality_rules.learn_rules(docs, labels)
    ruled = quality_rules.apply_rules(odd_docs, trees)
    assert ruled.count() == odd_docs.count()
    assert ruled.where("n_words < 50 and kept").count() == 0
    kept = quality_rules.keep_good_documents(odd_docs, trees)
    assert kept.columns == odd_docs.columns and kept.count() == ruled.where("kept").count()
    ranked = quality_rank.rank_quality(odd_docs, quality_rank.fit_ranking(np.zeros((0, len(FEATURES))), np.zeros(0)))
    assert ranked.where("score between 0 and 1").count() == odd_docs.count()
    assert quality_rules.apply_rules(no_docs, quality_rules.learn_rules(no_docs, labels)).count() == 0


def test_trees_respect_falling_features():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(2000, 3))
    good = (np.sin(3 * x[:, 0]) + x[:, 1] + draw.normal(size=2000) > 0).astype(float)
    trees = quality_rules.fit_trees(x, good, np.array([True, False, False]))
    for row in x[:50]:
        line = np.repeat(row[None], 60, axis=0)
        line[:, 0] = np.linspace(-4, 4, 60)
        assert (np.diff(trees.chances(line)) <= 1e-12).all()


def plain_chances(texts):
    """The chance of a word after two others, by plain loops over the training texts."""
    runs, total = Counter(), 0
    for text in texts:
        words = ["<", "<", *lm.tokens(text.encode())]
        runs.update({("<",): 1, ("<", "<"): 1})
        for k in range(2, len(words)):
            runs.update(tuple(words[k - n : k + 1]) for n in range(3))
            total += 1
    size = sum(len(r) == 1 and r != ("<",) for r in runs)

    def chance(first, before, word):
        p = (runs[(word,)] + 0.5) / (total + 0.5 * (size + 1))
        for prior, context in zip(lm.PRIORS, [(before,), (first, before)]):
            p = (runs[(*context, word)] + prior * p) / (runs[context] + prior)
        return p

    return chance


def test_language_model_scores(spark, odd_docs, no_docs, monkeypatch):
    """Base scores follow the counts exactly; on held-out text that has order, the model beats them."""
    monkeypatch.setattr(lm, "BLOCK", 2000)
    draw = random.Random(4)
    pairs = [("red", "wine"), ("blue", "sky"), ("old", "man"), ("wet", "dog"), ("big", "hat")]
    texts = [" ".join(w for _ in range(60) for w in draw.choice(pairs)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    training = docs.where("doc_id % 3 > 0")
    known = Counter(word for r in training.collect() for word in lm.tokens((r.text or "").encode()))
    assert lm.vocabulary(training) == (known.total(), len(known))
    chance = plain_chances([t for k, t in enumerate(texts) if k % 3])
    total = sum(known.values())
    assert total == 200 * 121
    learnt = training.selectExpr("doc_id + 1000 as doc_id", "text", "true as learn")
    for source in (docs.where("doc_id % 3 = 0"), odd_docs):
        both = source.selectExpr("doc_id", "text", "false as learn").union(learnt)
        found = lm.score(both, F.col("learn")).collect()
        assert len(found) == both.count()
        rows = {r.doc_id: r for r in found}
        for doc in source.collect():
            words = lm.tokens(None if doc.text is None else doc.text.encode())
            base = sum(math.log10((known.get(w, 0) + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
            full = sum(math.log10(chance(*run)) for run in zip(["<", "<", *words], ["<", *words], words))
            r = rows[doc.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
            assert r.base_score == pytest.approx(base, rel=1e-9)
            assert r.score == pytest.approx(full, rel=1e-9)
            assert source is odd_docs or r.score > r.base_score + 10
    assert lm.score(no_docs, F.lit(True)).count() == 0
    assert lm.score(odd_docs, F.lit(False)).where("n_known = 0").count() == odd_docs.count()


def test_context_predicts_each_of_many_words(spark):
    """Made-up pairs of words that all end alike: the first tells which second one follows."""
    draw = random.Random(5)
    texts = [" ".join(f"a{k}ing b{k}ing" for k in draw.choices(range(200), k=100)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in lm.score(docs, F.col("doc_id") % 4 > 0).where("doc_id % 4 = 0").collect():
        assert r.score > 0.75 * r.base_score


def test_chances_of_all_words_sum_to_one():
    chance = plain_chances(["a b a c the end of a b", "b c d e f g h i j k l m n o p q r s t u v w x y"])
    words = {w for t in ("a b a c the end of a b", "b c d e f g h i j k l m n o p q r s t u v w x y") for w in lm.tokens(t.encode())}
    for context in [("<", "<"), ("<", b"a"), (b"a", b"b"), (b"x", b"unknown")]:
        assert sum(chance(*context, w) for w in [*words, b"unknown"]) == pytest.approx(1)
