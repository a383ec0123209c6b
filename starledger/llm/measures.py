"""Figures about one text, each worked out when first asked for."""

from __future__ import annotations

from collections import Counter
from functools import cached_property

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Measures:
    """Word, line and symbol figures of a whole text. Words are separated by ASCII white space; null has none."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    def count(self, characters: bytes) -> int:
        """Occurrences of any of these ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - self.count(_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self.count(_CAPITALS)

    @cached_property
    def n_different_words(self) -> int:
        return len(set(self.words))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\v\f\r")]

    @property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more, all occurrences included."""
        windows = list(zip(self.words, self.words[1:], self.words[2:], strict=False))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered = until = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, until)
                until = i + 3
        return covered
