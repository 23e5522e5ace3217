"""Byte-level BPE vocabularies read from a ``tokenizers`` JSON file.

The file is read once on the machine that starts the job; the parsed
vocabulary (a few MB, fixed by the file) is broadcast to the tasks, so
executors need no copy of the file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import regex

# How a text falls into pre-tokens: contractions, words, numbers, other signs, white space.
# The regex module counts some unassigned code points (Cn) as letters; the vocabulary's splitting does not.
_LETTER, _NUMBER = r"[^\P{L}\p{Cn}]", r"[^\P{N}\p{Cn}]"
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+"
                 rf"| ?(?:(?!{_LETTER}|{_NUMBER})\S)+|\s+(?!\S)|\s+")


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[str, int]:
    """The characters by which a vocabulary file writes bytes: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteVocabulary:
    """Tokens as byte strings, the merge list in rank order, and special strings matched before splitting."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]  # left id, right id, merged id; the position is the rank
    specials: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        with open(path, encoding="utf-8") as file:
            raw = json.load(file)
        as_byte = _printable_bytes()
        specials = {t["content"]: t["id"] for t in raw.get("added_tokens", [])}
        ids = raw["model"]["vocab"]
        tokens = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for text, i in ids.items():
            tokens[i] = text.encode() if text in specials else bytes(as_byte[c] for c in text)
        for text, i in specials.items():
            tokens[i] = text.encode()
        merges = []
        for pair in raw["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.append((ids[left], ids[right], ids[left + right]))
        return cls(tokens, merges, specials)

    def byte_ids(self) -> list[int]:
        """The id of each single byte."""
        found = {t: i for i, t in enumerate(self.tokens) if len(t) == 1}
        return [found[bytes([b])] for b in range(256)]

    def splitter(self) -> Splitter:
        return Splitter(self.specials)


class Splitter:
    """Cuts texts into pre-tokens; special strings stay whole.

    A lone space between two visible characters always begins a new pre-token, so a text
    is first cut there. Those chunks repeat a lot, and callers can remember results by chunk.
    """

    def __init__(self, specials: dict[str, int]):
        self._words = regex.compile(SPLIT_PATTERN)
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, longest_first))) if specials else None
        self._wide_space = re.compile(r"\s \S|\S \s|\s \s|^ | $")
        self._lone_space = re.compile(r"(?<=\S) (?=\S)")

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Stretches of the text in order, each with whether it is a special string."""
        start = 0
        for match in self._special.finditer(text) if self._special else ():
            if match.start() > start:
                yield text[start:match.start()], False
            yield match.group(), True
            start = match.end()
        if start < len(text):
            yield text[start:], False

    def chunks(self, ordinary: str) -> list[str]:
        """The text cut at its lone spaces; each chunk but the first lacks its leading space."""
        if self._wide_space.search(ordinary):
            return self._lone_space.split(ordinary)
        return ordinary.split(" ")

    def words(self, chunk: str) -> list[str]:
        """The pre-tokens of a chunk, which has its leading space if it has one in the text."""
        return self._words.findall(chunk)
