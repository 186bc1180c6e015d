"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: Units (a space and what follows it) whose ids a worker remembers.
CACHED_UNITS = 300_000
#: How byte-level BPE splits a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_AFTER_SPACE = re.compile(r"\s ")
_WORD_END = re.compile(r"(?<=\S) ")


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file, to be handed to tasks (at most a few MB)."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files show each byte as a printable character: itself, or the next one free from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    A text is cut before each space that follows a word; no token spans such
    a cut, so every unit has the same ids wherever it stands, and frequent
    units are looked up instead of encoded again.
    """

    def __init__(self, content: str):
        super().__init__()
        spec = json.loads(content)
        if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("the tokenizer file must hold a byte-level BPE without a normalizer")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.model = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.model.encode(unit, allowed_special="all"), np.uint32).tobytes()
        if len(self) < CACHED_UNITS:
            self[unit] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        units = _WORD_END.split(text) if _AFTER_SPACE.search(text) else text.split(" ")
        units[1:] = [" " + unit for unit in units[1:]]
        return b"".join(map(self.__getitem__, units))


@functools.lru_cache(maxsize=1)
def text_encoder(content: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(content)
