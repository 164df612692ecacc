"""The jobs over a folder of tables, against plain loops over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_dedup import roots, simhash
from tests.llm.test_quality import WORD, counted, labelled
from tests.llm.test_texts import PLAIN, TEXTS, valid
from wayfare.llm.bpe import encoded_documents
from wayfare.llm.exact_dedup import exact_duplicate_documents
from wayfare.llm.language_model import scored_documents
from wayfare.llm.packing import packed_documents
from wayfare.llm.personal_data import personal_data_in_documents
from wayfare.llm.quality_rank import document_quality
from wayfare.llm.quality_rules import judged_documents
from wayfare.llm.simhash import near_duplicate_documents
from wayfare.llm.word_ids import tokenizer_path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id, of):
    return zlib.crc32(str(doc_id).encode()) % of


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up prose with labels, and odd texts without; some texts are there twice."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs, labels = labelled(spark, 300)
    odd = [t for t in ODD_TEXTS + TEXTS + ODD_TEXTS[:6] if len(t or "") < 10_000]
    more = spark.createDataFrame([(1000 + k, t) for k, t in enumerate(odd)], "doc_id long, text string")
    docs = docs.unionByName(more).selectExpr("*", "'en' as lang", "'made up' as source", "cast(length(text) as long) as n_chars")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels.withColumn("toxic", F.lit(0)).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def rows_by_id(found, texts):
    rows = found.collect()
    assert len(rows) == len(texts)
    return {r.doc_id: r for r in rows}


def test_copies(spark, tables, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for i, r in rows_by_id(exact_duplicate_documents(spark, tables), texts).items():
        same = groups[texts[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), i == max(same), sha256(texts[i]))


def test_near_copies(spark, tables, texts):
    prints = {i: simhash(t) for i, t in texts.items()}
    least = roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    for i, r in rows_by_id(near_duplicate_documents(spark, tables), texts).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", least[i])


def test_personal_data_of_known_forms(spark, tables, texts):
    for i, r in rows_by_id(personal_data_in_documents(spark, tables), texts).items():
        spans = [(k, m.start(), m.end()) for k, form in PLAIN.items() for m in re.finditer(form, texts[i]) if valid(k, m[0])]
        numbers = Counter(k for k, _, _ in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [numbers[k] for k in PLAIN]
        found = [f"{k}:{start}:{end}" for k, start, end in spans]
        assert r.base_sha256 == sha256(",".join(found))
        assert set(found) <= set(r.spans.split(","))


def test_token_ids_and_pieces(spark, tables, texts):
    library = Tokenizer.from_file(tokenizer_path())
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for i, r in rows_by_id(encoded_documents(spark, tables), texts).items():
        decoded = library.decode(ids[i], skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids[i]), sha256(",".join(map(str, ids[i]))), sha256(decoded))
    pieces, used = defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, tables).collect():
        part = np.array([*ids[r.doc_id], 0][r.start : r.start + r.length], "<u4")
        assert (len(part), zlib.crc32(part.tobytes()), len(ids[r.doc_id]) + 1) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id].append((r.start, r.length))
        used[r.sequence_id].append((r.offset, r.length))
    for parts in [*pieces.values(), *used.values()]:
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert {i: sum(n for _, n in parts) for i, parts in pieces.items()} == {i: len(x) + 1 for i, x in ids.items()}
    assert max(sum(n for _, n in parts) for parts in used.values()) <= 1024


def test_rules(spark, tables, texts):
    for i, r in rows_by_id(judged_documents(spark, tables), texts).items():
        counts = counted(texts[i])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


def test_quality_is_learnt_without_the_held_out_labels(spark, tables, texts, tmp_path):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    found, turned = (rows_by_id(document_quality(spark, str(folder)), texts) for folder in (tables, tmp_path))
    right = []
    for i, r in found.items():
        assert r.held_out == (remainder(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        assert turned[i].score == pytest.approx(r.score, abs=1e-6)
        right += [r.predicted == int(i % 3 > 0)] * (r.held_out and i < 300)
    assert np.mean(right) > 0.95


def test_language_model_counts_only_training_texts(spark, tables, texts):
    tokens = {i: [*WORD.findall(t.encode().lower().decode()), None] for i, t in texts.items()}
    seen = Counter(w for i, words in tokens.items() if remainder(i, 5) != 1 for w in words)
    total = sum(seen.values())
    for i, r in rows_by_id(scored_documents(spark, tables), texts).items():
        words = tokens[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (remainder(i, 5) == 1, len(words), total)
        assert r.n_known == sum(w in seen for w in words)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0
