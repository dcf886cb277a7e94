"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: Words whose ids an encoder remembers before it starts afresh, and the most characters of one.
#: Texts without spaces are single words; without the second bound, all of them would be kept.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHARS = 32

#: How these vocabularies split texts into parts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are cut before a space that a visible character follows.  PATTERN
#: always starts a new part there, so the ids of the parts, joined, are the
#: ids of the text.
_BREAK = re.compile(r" (?=\S)")


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """Encodes texts word by word, each common word once, with the ids of the whole text.

    ``path`` is a file of base64 tokens and their ranks.  ``special_tokens``
    gives strings within texts an id of their own; without it they count as
    ordinary text.
    """

    def __init__(self, path: str, special_tokens: dict[str, int] | None = None):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}
        self._special = {token: np.array([number], "<u4").tobytes() for token, number in (special_tokens or {}).items()}

    def _packed(self, part: str) -> bytes:
        return np.array(self._encode(part), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers; null and empty texts have none."""
        text = text or ""
        if any(token in text for token in self._special):
            parts = re.split("(" + "|".join(map(re.escape, self._special)) + ")", text)
            return b"".join(self._special.get(part) or self._ordinary(part) for part in parts)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        first, *parts = _BREAK.split(text)
        words = self._words
        new = set(parts).difference(words)
        if len(words) + len(new) > REMEMBERED_WORDS:
            words.clear()
            new = set(parts)
        long = {word: self._packed(f" {word}") for word in new if len(word) > REMEMBERED_CHARS}
        for word in new.difference(long):
            words[word] = self._packed(f" {word}")
        known = words.__getitem__ if not long else lambda word: long[word] if word in long else words[word]
        return self._packed(first) + b"".join(map(known, parts))
