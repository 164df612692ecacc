"""Byte-pair encoding and decoding of texts, with prefixes shared between words."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.word_ids import WordIds, special_tokens, tokenizer_path

#: How byte-level BPE splits a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pairs of neighbouring tokens remembered between calls; this only bounds memory.
KEPT_PAIRS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TrieBpe:
    """A vocabulary that encodes many words in one walk over the trie of their prefixes.

    The encoding of a prefix is that of a shorter prefix and one last token. So
    it is enough to keep the last token of each prefix: it is the one token that
    ends there and may follow the last token of what is before it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()

        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.specials = special_tokens(path)
        self.ids = {to_bytes(t): i for t, i in model["vocab"].items() if t not in self.specials}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.longest = max(map(len, self.ids))
        self.ranks: dict[tuple[int, int], int] = {}  # of the pairs that merge
        self.made: dict[int, tuple[int, int, int]] = {}  # rank and parts of each merged token
        for rank, merge in enumerate(model["merges"]):
            left, right = (self.ids[to_bytes(t)] for t in (merge if isinstance(merge, list) else merge.split(" ")))
            self.ranks[left, right] = rank
            self.made.setdefault(self.ids[self.tokens[left] + self.tokens[right]], (rank, left, right))
        self.known_follows: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge of a rank under ``before`` spans the border of two neighbouring tokens.

        Goes back in time: the token made last gives way to its part at the
        border, and a pair there merges if its rank came up while both parts stood.
        Of equal ranks the left pair merges first, so it comes before the right token's own merge.
        """
        while True:
            if self.ranks.get((left, right), before) < before:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a and (not b or a[0] > b[0]):
                before, left = a[0], a[2]
            elif b:
                before, right = b[0] + 0.5, b[1]
            else:
                return True

    def reached(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in that one token."""
        made = self.made.get(token)
        return not made or (self.stay_apart(made[1], made[2], made[0]) and self.reached(made[1]) and self.reached(made[2]))

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The ids of distinct pieces. In sorted order they are the trie's leaves, depth first."""
        out: dict[bytes, list[int]] = {}
        before, last = b"", [-1]  # last[i]: last token of the first i bytes
        ids, follows, tokens = self.ids.get, self.known_follows, self.tokens
        if len(follows) > KEPT_PAIRS:
            follows.clear()
        for piece in sorted(pieces):
            shared = len(commonprefix((before, piece)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = ids(piece[start:end])
                    if token is None:
                        continue
                    pair = (last[start], token)
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self.reached(token) and (not start or self.stay_apart(*pair))
                    if fits:
                        last.append(token)
                        break
            found, end = [], len(piece)
            while end:
                found.append(last[end])
                end -= len(tokens[last[end]])
            out[piece] = found[::-1]
            before = piece
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        split = [[p.encode() for p in PIECES.findall(word)] for word in words]
        ids = self.encode_pieces({piece for pieces in split for piece in pieces})
        return [[i for piece in pieces for i in ids[piece]] for pieces in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


_encoders: dict[str, tuple[TrieBpe, WordIds]] = {}


def encoder(path: str) -> tuple[TrieBpe, WordIds]:
    """The vocabulary and encoder of a file, loaded once per Python process."""
    if path not in _encoders:
        bpe = TrieBpe(path)
        _encoders[path] = bpe, WordIds(bpe.encode_words, bpe.specials)
    return _encoders[path]


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row, ``ids`` an array of the whole text's token ids.

    A NULL text counts as empty and has no ids. Special tokens written out in a
    text become their ids.
    """
    path = tokenizer_path(path)

    def run(batches):
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            ids = [x.astype(np.int32) for x in encoder(path)[1].encode(texts)]
            offsets = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, text)`` of the rows that ``encode`` gives; a NULL array counts as empty."""
    path = tokenizer_path(path)

    def run(batches):
        for batch in batches:
            texts = [encoder(path)[0].decode(ids.as_py() or ()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Length and digests of each text's ids and of the text decoded from them.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256``. They show, without
    moving texts or ids, whether two encoders agree and whether texts survive.
    """
    path = tokenizer_path(path)

    def run(batches):
        for batch in batches:
            bpe, words = encoder(path)
            decimals = _decimals(max(bpe.tokens) + 1)
            rows = []
            for ids in words.encode(t.as_py() or "" for t in batch.column(1)):
                ids = ids.tolist()
                joined = ",".join(map(decimals.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


@lru_cache(2)
def _decimals(count: int) -> list[str]:
    return [str(i) for i in range(count)]


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
