"""Token ids of texts by way of their distinct words.

Byte-level BPE vocabularies split a text into pieces before merging, and a
piece never spans the space before a word. So a text's ids are those of its
space-separated words in a row, and a word needs encoding only once per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np

TOKENIZER_NAME = "byte_bpe_50k.json"
#: Words kept between texts, and characters of texts looked up at a time; both only bound memory.
KEPT_WORDS = 1_000_000
CHARS_AT_ONCE = 4_000_000

_LOOSE_SPACE = re.compile(r" (?!\S)")
_WORD_SPACE = re.compile(r" (?=\S)")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def special_tokens(path: str) -> dict[str, int]:
    """The strings that stand for one id wherever they occur in a text."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class WordIds:
    """Encodes texts; ``encode_words`` gives the ids of each of a list of distinct words."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]], specials: dict[str, int]):
        self.encode_words = encode_words
        self.specials = specials
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
        self.first: dict[str, bytes] = {}  # words at the start of a text, by word
        self.later: dict[str, bytes] = {}  # words with a space before them, by word without it

    def _learn(self, known: dict[str, bytes], words: set[str], prefix: str) -> None:
        new = sorted(words.difference(known))
        if len(known) + len(new) > KEPT_WORDS:
            known.clear()
            new = sorted(words)
        for word, ids in zip(new, self.encode_words([prefix + w for w in new])):
            known[word] = np.array(ids, "<u4").tobytes()

    def _split(self, text: str) -> list[list[str]]:
        """Words of the stretches between special tokens; specials stand alone in every other place."""
        parts = self.special.split(text) if self.specials and any(s in text for s in self.specials) else [text]
        return [
            [part] if k % 2 else (_WORD_SPACE.split(part) if _LOOSE_SPACE.search(part) else part.split(" "))
            for k, part in enumerate(parts)
        ]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian 32-bit numbers."""
        held: list[list[list[str]]] = []
        size = 0
        for text in texts:
            held.append(self._split(text))
            size += len(text)
            if size > CHARS_AT_ONCE:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, texts: list[list[list[str]]]) -> Iterator[np.ndarray]:
        first, later = set(), set()
        for parts in texts:
            for words in parts[::2]:
                first.add(words[0])
                later.update(words[1:])
        self._learn(self.first, first, "")
        self._learn(self.later, later, " ")
        one, get = self.first, self.later.__getitem__
        for parts in texts:
            out = []
            for k, words in enumerate(parts):
                if k % 2:
                    out.append(np.array([self.specials[words[0]]], "<u4").tobytes())
                else:
                    out.append(one[words[0]])
                    out.extend(map(get, words[1:]))
            yield np.frombuffer(b"".join(out), "<u4")
