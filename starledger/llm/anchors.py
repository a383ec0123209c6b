"""Content-defined anchors: a sparse set of places at which equal stretches of text meet.

Two places in a corpus that hold the same ``length`` bytes also agree on which
short gram inside those bytes has the smallest hash. That gram is the *anchor*
of the window. Consecutive windows mostly share their anchor, so one record per
anchor (about one per 40 bytes) stands for all of them, and equal windows are
always found under equal anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRAM = 24
_ODD = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1
# One 64-bit number per byte value, so that hashes do not depend on how close two byte values are.
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            self.up, self.down = (
                np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, base, dtype=np.uint64))))
                for base in (np.uint64(_ODD), np.uint64(pow(_ODD, -1, _WORD + 1)))
            )
        return self.up[:n], self.down[:n]


_POWERS = Powers()


class Hashes:
    """Hashes of any stretch of ``data`` (uint8), from sums over its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position that has as many."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor, as parallel arrays."""

    doc: np.ndarray  # index of the document among those given
    start: np.ndarray  # first window of the run: its first byte in the document
    windows: np.ndarray  # number of windows in the run
    anchor: np.ndarray  # hash of the anchor's gram
    content: np.ndarray  # hash of all bytes of the run, and of the anchor's place in them


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def segments(texts: list[bytes], length: int) -> Segments:
    """The anchored runs of all windows of ``length`` bytes in ``texts``; none crosses a text."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum(sizes)
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return Segments(none, none, none, none, none)
    gram = min(GRAM, length)
    hashes = Hashes(data)
    grams = hashes.every(gram)
    # The first 32 bits are compared, whatever the amount of text; of equal ones the leftmost counts, which is the same one
    # in every copy of a window. The other bits hold the position, so the smallest number also tells where it is.
    low = np.uint64((1 << 32) - 1)
    numbers = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(numbers, length - gram + 1) & low).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    whole = doc[: len(anchor)] == doc[length - 1 :]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    breaks = np.flatnonzero(np.append(new | ~whole, True))
    last = breaks[np.searchsorted(breaks, first, side="right")]
    at = anchor[first]
    content = mix(hashes.of(first, last - 1 + length) + (at - first).astype(np.uint64) * np.uint64(_ODD) + (last - first).astype(np.uint64))
    in_doc = doc[first]
    return Segments(in_doc, first - (ends - sizes)[in_doc], last - first, grams[at].view(np.int64), content.view(np.int64))
