"""URL verdicts, personal data and chat rendering against plain loops."""

import random
import re

from pyspark.sql import functions as F

from wayfare.llm.chat import rotate_perspectives
from wayfare.llm.personal_data import CANDIDATES, accept_spans, learn_spans, mask_personal_data, with_candidates
from wayfare.llm.url_filter import LISTED, judge_urls

URLS = [
    None, "", "no scheme.net/en/", "http://a.example.net/en/1?x=/de/", "HTTPS://Shop.Example.NET/en", "https://example.net/en/",
    "https://notexample.net/en/x", "http://x.example.com/de/a/b/c", "http://x.example.com/de#/", "http://example.com", "http://net",
    "http://net/", "http://a.org/fr/x", "http://a.org/de/fr/", "ftp://b.org?/fr/", "a://b://c.net/", "http://" + "s." * 3000 + "net/" + "d/" * 3000,
]

# Made-up personal data.
TEXTS = [
    None,
    "",
    "write to ann.b+c@mail.example.com, or bob@host or x@y.zz_d@e.ff now",
    "from 10.0.0.1 or 300.1.1.1 or 1.2.3.4.5.6.7.8 or 001.02.3.255.9",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111 4111111111111111",
    "call +1 (555) 010-9999 or +49 30 123 or +1 (555) 010-9999 10.1.1.1",
    'token = "0123456789abcdef0123456789abcdef01234567" end',
    "é" * 50 + " 🙂 a@b.cc " + "1" * 30_000 + " " + "a" * 30_000 + " 1.2.3.4",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_urls_equal_a_scan_of_the_list(spark):
    listed = spark.createDataFrame(LISTED + [(None, "block"), ("unused.example/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as row")
    found = judge_urls(pages, listed).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        url = URLS[r.page_id % len(URLS)] or ""
        rest = url.partition("://")[2]
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host) :])[0]
        fits = [
            (len(rule), rule, verdict)
            for rule, verdict in LISTED
            if f".{host}".endswith(f".{rule.split('/')[0]}") and path.startswith(rule[rule.index("/") :])
        ]
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))
    assert judge_urls(pages.limit(0), listed).count() == judge_urls(pages, listed.limit(0)).where("rule is not null").count() == 0


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    doubled = [d if k % 2 == 0 else d * 2 // 10 + d * 2 % 10 for k, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind != "ip" or all(int(x) <= 255 for x in text.split(".")),
        "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("spans", F.lit(1))
    candidates = with_candidates(docs.drop("spans"))
    weights = learn_spans(candidates)
    for r in accept_spans(candidates, weights).collect():
        text = TEXTS[r.doc_id] or ""
        plain = [(k, m.start(), m.end()) for k, p in PLAIN.items() if len(text) < 10_000 for m in re.finditer(p, text) if valid(k, m[0])]
        if len(text) < 10_000:
            assert [tuple(s) for s in r.base_spans] == plain
        else:
            assert [s.kind for s in r.base_spans] == ["email", "ip"]
        assert {tuple(s) for s in r.base_spans} <= {tuple(s) for s in r.spans}
    masked = mask_personal_data(docs, weights)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[1] == ""
    assert texts[6] == 'token = "<SECRET>" end'
    assert texts[5] == "call <PHONE> or +49 30 123 or <PHONE> <IP>"
    assert texts[4] == "card <CARD> and 4111-1111-1111-1112 and <CARD> <CARD>"
    assert learn_spans(with_candidates(docs.select("text").limit(0))) == {}


def test_secrets_with_as_many_digits_as_a_card(spark):
    """Made-up keys with 16 digits: spread out, at the start, and at the start with a valid card number."""
    keys = ["a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6", "1234567890123456abcdefabcdefabcd", "4111111111111111abcdefabcdefabcd"]
    docs = spark.createDataFrame([(k, f'token = "{key}" end') for k, key in enumerate(keys)], "doc_id long, text string")
    candidates = with_candidates(docs)
    weights = learn_spans(candidates)
    for r in accept_spans(candidates, weights).collect():
        assert ("secret", 9, 41) in [tuple(s) for s in r.spans]
    assert "<SECRET>" in mask_personal_data(docs, weights).where("doc_id = 0").first().text
    assert not mask_personal_data(docs, weights).where("text like '%abcdef%' or text like '%a1b2%'").count()


def test_rotated_dialogues(spark):
    """Made-up turns, with a long talk, a repeated turn and missing values."""
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, "ann", None)]
    turns += [(2, k, "abc"[k % 3], f"part {k}") for k in range(700)] + [(3, 0, "system", "alone"), (None, 0, "x", "y"), (4, None, None, "who")]
    turns += [(5, None, "abc"[k % 3], f"a turn without a number {k % 90}") for k in range(300)] + [(5, -1, "a", "early"), (5, 300, "b", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("size", F.lit("x"))
    found = rotate_perspectives(frame).collect()
    for conv in (1, 2, 4, 5):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        for speaker in {t[2] or "unknown" for t in own} - {"system"}:
            text, trained = "", []
            for _, _, role, words in own:
                role, words = role or "unknown", words or ""
                head = "<|system|>\n" if role == "system" else "<|assistant|>\n" if role == speaker else f"<|user|>\n{role}: "
                trained += [words] * (role == speaker)
                text += f"{head}{words}\n"
            rows = sorted((r for r in found if (r.conv_id, r.speaker) == (conv, speaker)), key=lambda r: r.start)
            assert "".join(r.rendered for r in rows) == text
            assert [text[r.train_start : r.train_end] for r in rows if r.train_start is not None] == trained
    assert {r.conv_id for r in found} == {1, 2, 4, 5}
    assert rotate_perspectives(frame.limit(0)).count() == 0


#: Weights that accept every span of a known form.
WEIGHTS = {"form+": 2.0, "form-": -1.0}


def masked(text, spans):
    """The text with its spans replaced one after the other."""
    out, at = "", 0
    for start, end, kind in sorted((s.start, s.end, s.kind) for s in spans):
        if start >= at:
            out += text[at:start] + f"<{kind.upper()}>"
        at = max(at, end)
    return out + text[at:]


def test_spans_that_overlap(spark):
    """Candidates of random texts against comparing each with all plain spans."""
    draw = random.Random(4)
    # Made-up fragments that run into each other.
    parts = ["10.0.0.1", "a@b.cc", "4111 1111 1111 1111", "4111111111111111", "+1 555 010 9999", '"', "'", "0123456789abcdef" * 2, " ", " ", "é", "-", "7"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    some = 0
    for r in with_candidates(docs).collect():
        base, expected = [(s.start, s.end) for s in r.base_spans], []
        for m in re.finditer(CANDIDATES, r.text):
            kind = "phone" if m[0][0] == "+" else "card" if re.fullmatch("[0-9 -]{16,19}", m[0]) else "secret"
            met = [(s, e) for s, e in base if s < m.end() and m.start() < e and not (kind == "secret" and m.start() <= s and e <= m.end())]
            if not met and (kind != "card" or valid("card", m[0])):
                expected.append((kind, m.start(), m.end()))
        assert [(c.kind, c.start, c.end) for c in r.candidates] == expected
        some += len(expected)
    assert some
    spans = {r.doc_id: r.spans for r in accept_spans(with_candidates(docs), WEIGHTS).collect()}
    assert {r.doc_id: r.text for r in mask_personal_data(docs, WEIGHTS).collect()} == {k: masked(t, spans[k]) for k, t in enumerate(texts)}


def test_a_long_log_and_columns_of_any_name(spark):
    """A text with very many addresses is masked in seconds; columns named like the operator's own stay as they are."""
    log = "é from 10.0.0.1 ok\n" * 50_000
    docs = spark.createDataFrame([(1, log)], "doc_id long, text string").selectExpr("7 as spans", "*", "'b' as base_spans", "8 as candidates", "9 as doc")
    (row,) = mask_personal_data(docs, WEIGHTS).collect()
    assert row.asDict() == {"spans": 7, "doc_id": 1, "text": log.replace("10.0.0.1", "<IP>"), "base_spans": "b", "candidates": 8, "doc": 9}
