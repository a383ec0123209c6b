"""Token ids of whole texts, at the speed of a dictionary lookup per word.

The tokenizer never joins a space to the word before it, so a text may be cut
before each space that stands alone, and the ids of each word are looked up
after their first use. Texts with longer runs of white space are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Callable

import numpy as np

# How the vocabulary's tokenizer splits a text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same where no two white-space characters meet; without a look-ahead it is much faster.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
SPECIAL = {"<|endoftext|>": 50256}

_BROAD_SPACE = re.compile(r" \s|\s ")
_RUN_OF_SPACE = re.compile(r"\s\s")
LITTLE_ENDIAN = sys.byteorder == "little"
# Words kept by the lookup: at most this many, none longer than this.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 40
# Longer words go to the tokenizer whose time does not grow with the square of a word's length.
LONG_WORD = 2_000
_LONG = re.compile(rf"\S{{{LONG_WORD}}}")


def tokenizer_dir(path: str | None) -> str:
    """``path``, or the folder that TOKENIZER_DIR names where this runs."""
    return path or os.environ["TOKENIZER_DIR"]


class _Words(dict):
    """Bytes of the ids (little-endian, 32 bits each) of each word after ``before``."""

    def __init__(self, before: str, encode: Callable[[str], bytes]) -> None:
        self.before, self.encode = before, encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.before + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """The byte-level tokenizer of ``byte_bpe_50k`` in ``folder``; special tokens are recognised in texts."""

    def __init__(self, folder: str) -> None:
        import tiktoken

        self.folder, self.slow = folder, None
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.plain = tiktoken.Encoding("single_spaces", pat_str=SPLIT_SINGLE, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = _Words("", self._encode), _Words(" ", self._encode)

    def _encode(self, text: str) -> bytes:
        if len(text) >= LONG_WORD and _LONG.search(text):
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            ids = self.slow.encode(text, add_special_tokens=False).ids
        elif "<|" in text:
            ids = self.fast.encode(text, allowed_special="all")
        elif _RUN_OF_SPACE.search(text):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.plain.encode_ordinary(text)
        return array("I", ids).tobytes() if LITTLE_ENDIAN else np.array(ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if _BROAD_SPACE.search(text):
            return self._encode(text)
        head, *words = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, words))
