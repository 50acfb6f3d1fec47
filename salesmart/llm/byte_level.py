"""Byte-level BPE vocabularies: their files and encoders."""

from __future__ import annotations

import base64
import json
from dataclasses import dataclass, field
from functools import cached_property

import regex
import tiktoken

# Where texts are split before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern looks ahead after white space and gives up on runs of about a million characters.
# Longer ones than this are taken out first; all but their last character are one match anyway.
LONG = 50_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG},}}")


def _letters() -> dict[str, int]:
    """The printable letter that stands for each byte in JSON vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Bytes of every token with its id, and special tokens by their text.

    Small enough to travel with each task (some ten thousand tokens, whatever the corpus), so
    executors need no tokenizer files.
    """
    ranks: dict[bytes, int]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file (.tiktoken) or a byte-level BPE tokenizer file (.json)."""
        if path.endswith(".tiktoken"):
            with open(path, "rb") as f:
                return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        if stored["model"]["type"] != "BPE" or (stored["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        byte_of = _letters()
        return cls({bytes(byte_of[c] for c in token): rank for token, rank in stored["model"]["vocab"].items()
                    if token not in special}, special)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens=self.special)

    @cached_property
    def _one_word(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str, special: bool = False) -> list[int]:
        """Token ids of a text of any kind; special tokens in it count as such only if asked for."""
        allowed, ids, begin = set(self.special) if special else set(), [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= LONG else ():
            end = space.end()
            if end < len(text) and not any(text.startswith(token, end) for token in allowed):
                end -= 1
            ids += self.encoding.encode(text[begin:space.start()], allowed_special=allowed, disallowed_special=())
            ids += self._one_word.encode_ordinary(text[space.start():end])
            begin = end
        return ids + self.encoding.encode(text[begin:], allowed_special=allowed, disallowed_special=())

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        return {i: b for b, i in self.ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def __getstate__(self):
        return {"ranks": self.ranks, "special": self.special}
