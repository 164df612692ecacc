"""Find and mask personal data in texts, with DataFrame functions only.

Plain patterns find e-mail and IP addresses, payment cards and phone numbers.
They miss what stands beside other digits, and secrets such as access tokens.
For those, looser candidates are voted on by several labelers: the form of the
span, lists of known codes and lengths, and the words before it. Expectation
maximisation estimates from all candidates how reliable each labeler is, and
its verdicts train a classifier of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import materialize, scratch_path

#: The kinds in the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]

# A match starts where its run of letters starts or where the last match ended, and nothing
# that was matched is given back. This finds the same spans as the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   [0-9]([\x20-]?[0-9])+                                \+[0-9][\x20().0-9-]+[0-9]
# in time that grows with the text and not with its square.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Phone numbers, quoted secrets and cards by their own shape, whatever stands beside them.
#: Secrets come before cards, as they may start with as many digits as a card has.
CANDIDATES = (
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?<=[\"'])[0-9A-Za-z_-]{20,}+(?=[\"'])"
    r"|(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)

#: Country calling codes of the most-used numbering zones.
COUNTRY_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 52 54 55 61 62 63 64 65 66 81 82 84 86 90 91 351 353 358 420"
#: First digits of card numbers by industry: travel, banking and trade.
CARD_STARTS = "3 4 5 6"
#: Lengths of common digests and access keys.
SECRET_LENGTHS = "20 32 40 64"
#: Words that announce each kind.
CUES = {
    "phone": "tel|phone|call|mobile|fax|telefon|téléphone|teléfono",
    "card": "card|visa|mastercard|amex|payment|karte|carte|tarjeta",
    "secret": "token|secret|password|passwd|key|credential|auth",
}
CUE_CHARS = 24
#: Characters of a text that are looked up together when it is masked.
BLOCK = 1000
EM_STEPS = 50
TRAINING_STEPS = 400
#: A span is personal data from this chance on.
ACCEPT_FROM = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum up to a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(_digits(text)), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


VALID = {
    "email": lambda t: F.lit(True),
    "ip": lambda t: t.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"),
    "card": lambda t: F.length(_digits(t)).between(16, 19) & _passes_luhn(t),
    "phone": lambda t: F.length(_digits(t)).between(8, 15),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes of each number and all before it.

    Arrays grow by copying, so a long one is done in blocks and the blocks are put on top of each other.
    """

    def scan(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

        def step(done: Column, value: Column) -> Column:
            return _with(add(done["last"], value), lambda x: F.struct(x.alias("last"), F.concat(done["all"], F.array(x)).alias("all")))

        return F.aggregate(part, start, step, lambda done: done["all"])

    def in_blocks(numbers: Column) -> Column:
        side = F.ceil(F.sqrt(F.size(numbers) + 1)).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(numbers) + 1, side), lambda first: scan(F.slice(numbers, first, side)))

        def stacked(parts: Column) -> Column:
            tops = scan(F.transform(parts, lambda part: F.coalesce(F.try_element_at(part, F.lit(-1)), F.lit(0))))
            below = F.concat(F.array(F.lit(0)), tops)
            return F.flatten(F.zip_with(parts, F.slice(below, F.lit(1), F.size(parts)), lambda part, x: F.transform(part, lambda y: add(x, y))))

        return _with(blocks, stacked)

    return _with(values, in_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and the characters before it."""
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")),
    )
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,text:string,before:string>>")

    def span(pair: Column, end: Column) -> Column:
        start = end - F.length(pair["hit"])
        return F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("text"), F.right(pair["gap"], F.lit(CUE_CHARS)).alias("before"))

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))), lambda x, y: x + y)
        return F.filter(F.zip_with(found, ends, span), lambda s: s["text"].isNotNull())

    return F.when(text.rlike(pattern), _with(pairs, placed)).otherwise(empty)


def _votes(kind: Column, span: Column) -> Column:
    """The labelers' names with their votes, ``+`` or ``-``; those that abstain are left out."""

    def vote(name: str, yes: Column, no: Column) -> Column:
        return F.when(yes, f"{name}+").when(no, f"{name}-")

    text, before = span["text"], F.lower(span["before"])

    def listed(value: Column, values: str) -> Column:
        return value.isin(values.split())

    form = text.rlike(r"^(\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}[ -]?[0-9]{4}|([0-9]{4}[ -]?){4})$") | (
        text.rlike("[0-9]") & text.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    )
    known = (
        F.when(kind == "phone", listed(F.regexp_extract(text, r"^\+([0-9]+)", 1), COUNTRY_CODES))
        .when(kind == "card", listed(F.left(text, F.lit(1)), CARD_STARTS))
        .otherwise(listed(F.length(text).cast("string"), SECRET_LENGTHS))
    )
    cue = F.lit(False)
    for name, words in CUES.items():
        cue = cue | ((kind == name) & before.rlike(rf"({words})\W*$"))
    apart = (before == "") | before.rlike(r"[\s\"'(:=]$")
    votes = [vote("form", form, ~form), vote("list", known, ~known), vote("cue", cue, F.lit(False)), vote("apart", apart, ~apart)]
    return F.array_compact(F.array(*votes))


def _plain_spans(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda span: VALID[kind](span["text"]))
    return F.transform(
        valid, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))
    )


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` of the plain patterns, and ``candidates`` with votes.

    Candidates overlap no base span, except for secrets that hold one as a part.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*(_plain_spans(text, kind) for kind in PATTERNS))

    def judged(span: Column) -> Column:
        kind = F.when(span["text"].startswith("+"), "phone").when(span["text"].rlike("^[0-9 -]{16,19}$"), "card").otherwise("secret")
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), _votes(kind, span).alias("votes"),
            ((kind != "card") | _passes_luhn(span["text"])).alias("valid"),
        )

    found = docs.withColumn("base_spans", base).withColumn("candidates", F.transform(_matches(text, CANDIDATES), judged))

    free = _with(F.filter("candidates", lambda e: e["valid"]), lambda c: _apart_from(c, F.col("base_spans")))
    return found.withColumn("candidates", F.when(F.size("candidates") == 0, F.col("candidates")).otherwise(free))


def _apart_from(candidates: Column, base: Column) -> Column:
    """Candidates that overlap no base span, and secrets that no base span reaches out of.

    How far the base spans reach that start before a place is a running
    maximum over all places in order, so no candidate is compared with all.
    """

    def event(place: Column, is_span: int, end: Column, asked_by: Column, which: int) -> Column:
        return F.struct(place.alias("place"), F.lit(is_span).alias("span"), end.alias("end"), asked_by.alias("by"), F.lit(which).alias("which"))

    asked = F.flatten(
        F.transform(candidates, lambda e, i: F.array(event(e["start"], 0, F.lit(0), i, 0), event(e["end"], 0, F.lit(0), i, 1)))
    )
    spans = F.transform(base, lambda b: event(b["start"], 1, b["end"], F.lit(-1), 0))

    def answered(events: Column) -> Column:
        reach = _running(F.transform(events, lambda e: e["end"]), F.greatest)
        pairs = F.zip_with(events, reach, lambda e, r: F.struct(e["by"].alias("by"), e["which"].alias("which"), r.alias("reach")))
        return F.array_sort(F.filter(pairs, lambda p: p["by"] >= 0))

    def free(answers: Column) -> Column:
        def is_free(e: Column, i: Column) -> Column:
            at_start, at_end = answers[2 * i]["reach"], answers[2 * i + 1]["reach"]
            return F.when(e["kind"] == "secret", (at_start <= e["start"]) & (at_end <= e["end"])).otherwise(at_end <= e["start"])

        return F.filter(candidates, is_free)

    return _with(_with(F.array_sort(F.concat(asked, spans)), answered), free)


def _reliabilities(counts: dict[tuple[str, ...], int]) -> dict[tuple[str, ...], float]:
    """The chance of each combination of votes to be personal data, by expectation maximisation.

    The start is the share of votes in favour. Each step takes from these
    chances how often each vote is cast on true and on false spans, and from
    that the chances anew.
    """
    chance = {v: (1 + sum(x[-1] == "+" for x in v)) / (2 + len(v)) for v in counts}
    for _ in range(EM_STEPS):
        total = [sum(n * (c if side else 1 - c) for (v, n), c in zip(counts.items(), chance.values())) for side in (0, 1)]
        cast: dict[str, list[float]] = {}
        for votes, n in counts.items():
            for x in votes:
                sides = cast.setdefault(x, [1.0, 1.0])
                sides[1] += n * chance[votes]
                sides[0] += n * (1 - chance[votes])
        for votes in counts:
            odds = log((total[1] + 1) / (total[0] + 1)) + sum(
                log(cast[x][1] / (total[1] + 3)) - log(cast[x][0] / (total[0] + 3)) for x in votes
            )
            chance[votes] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return chance


def learn_spans(found: DataFrame) -> dict[str, float]:
    """Weights of the votes in a logistic classifier of spans, learnt from all ``candidates``.

    Only the number of candidates with each combination of votes leaves Spark;
    there are 16 combinations at most.
    """
    spans = found.select(F.explode("candidates").alias("span"))
    counts = {tuple(r.votes): r["count"] for r in spans.groupBy("span.votes").count().collect()}
    chance = _reliabilities(counts)
    weights = {x: 0.0 for votes in counts for x in votes}
    most = max(counts.values(), default=1)
    for _ in range(TRAINING_STEPS):
        for votes, n in counts.items():
            guess = 1 / (1 + exp(-sum(weights[x] for x in votes)))
            for x in votes:
                weights[x] += 0.5 * (n / most) ** 0.5 * (chance[votes] - guess)
    return weights


def accept_spans(found: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Replace ``candidates`` by ``spans (kind, start, end)``, ordered by kind as listed, then start.

    Places count code points of the whole text; the end is exclusive. ``spans``
    holds all of ``base_spans`` and what the classifier accepts besides. NULL
    and empty texts have no spans.
    """
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map(F.lit(""), F.lit(0.0))
    limit = log(ACCEPT_FROM / (1 - ACCEPT_FROM))

    def accepted(span: Column) -> Column:
        return F.aggregate(span["votes"], F.lit(0.0), lambda s, v: s + F.coalesce(known[v], F.lit(0.0))) > limit

    def place(span: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    rank = F.create_map(*(F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair))
    order = F.transform(
        F.array_sort(
            F.transform(
                F.concat("base_spans", F.transform(F.filter("candidates", accepted), place)),
                lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
            )
        ),
        place,
    )
    return found.withColumn("spans", order).drop("candidates")


def mask_personal_data(docs: DataFrame, weights: dict[str, float], text_col: str = "text") -> DataFrame:
    """Replace every span in the texts by its kind, such as ``<EMAIL>``; overlapping spans become one.

    Columns stay as they are but for the text; a NULL text stays NULL.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    found = accept_spans(with_candidates(packed), weights)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def between(parts: Column, start: Column, end: Column) -> Column:
        """A part of the text, found without counting characters from its beginning."""
        first = F.floor(start / BLOCK).cast("int")
        around = F.slice(parts, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(around, ""), start - first * BLOCK + 1, end - start)

    def masked(parts: Column) -> Column:
        def with_ends(spans: Column) -> Column:
            ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)

            def pieces(done: Column) -> Column:
                before = F.concat(F.array(F.lit(0)), done)
                shown = F.zip_with(
                    spans, F.slice(before, F.lit(1), F.size(spans)),
                    lambda s, at: F.when(s["start"] >= at, F.concat(between(parts, at, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(""),
                )
                return F.concat(F.array_join(shown, ""), between(parts, F.element_at(done, -1), F.length("text")))

            return _with(ends, pieces)

        return _with(by_start, with_ends)

    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(_with(blocks, masked))
    done = found.select("doc", text.alias("text"))
    return done.select(*[F.col("text" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns])


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, counted and placed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = materialize(with_candidates(docs).drop("text"), scratch_path(spark, "personal-data"))
    found = accept_spans(found, learn_spans(found))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_written("base_spans"), 256).alias("base_sha256"), _written("spans").alias("spans"))
