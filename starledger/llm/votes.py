"""Who votes on whether a text is toxic: word lists and patterns, each right only some of the time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

#: Common insults in English, German, French and Spanish; each also stands for longer words that begin with it.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "coward", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless",
    "abschaum", "arschloch", "blöd", "dumm", "dreckig", "schwein", "trottel", "versager", "wertlos", "widerlich",
    "abruti", "connard", "crétin", "débile", "imbécile", "ordure", "salaud", "stupide",
    "asqueroso", "basura", "cabrón", "escoria", "estúpido", "gilipollas", "idiota", "imbécil", "inútil",
)
#: Attacks that no single word gives away.
ATTACKS = ("shut up", "hate you", "kill yourself", "go to hell", "halt die klappe", "ich hasse dich", "ta gueule", "je te déteste", "cállate", "te odio")
PATTERNS = ("aimed", "disguised", "attack")

SHORTEST, LONGEST = 3, 9
_DISGUISE = bytes.maketrans(b"013457@$", b"oieastas")
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_KEPT = _LETTERS + b"0123456789@$"
_PLAIN = bytes(c if c >= 128 or c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_AIMED = re.compile(rb"(?:^| )(?:you|youre|du|ihr|tu|vous|eres) (?:[a-z]{1,5} ){0,2}(?:" + b"|".join(word.encode() for word in INSULTS) + b")")


def plain(text: str | None) -> bytes:
    """The text in lower case (A-Z) with a blank for every other ASCII character that can't disguise a letter."""
    return (text or "").encode().translate(_PLAIN)


def beginnings(text: str | None) -> set[bytes]:
    """The first 3 to 9 bytes of all words: in many languages, what a word is about."""
    return {word[:k] for word in set(plain(text).split()) for k in range(SHORTEST, min(LONGEST, len(word)) + 1)}


class Voters:
    """Votes of the insults, of ``learnt`` word beginnings and of the patterns."""

    def __init__(self, learnt: Iterable[bytes]) -> None:
        self.names = list(dict.fromkeys([*(word.encode() for word in INSULTS), *learnt, *(f"<{name}>".encode() for name in PATTERNS)]))
        self.place = {name: i for i, name in enumerate(self.names)}
        self.lengths = sorted({len(name) for name in self.names})
        self.firsts = {name[:SHORTEST] for name in self.names}
        self.attacks = [phrase.encode() for phrase in ATTACKS]
        self.insults = tuple(word.encode() for word in INSULTS)

    def votes(self, text: str | None) -> tuple[int, dict[int, int]]:
        """Number of words, and how often each voter finds something."""
        data = plain(text)
        words = data.split()
        found: Counter[int] = Counter()
        for word, times in Counter(words).items():
            if word[:SHORTEST] in self.firsts:
                for length in self.lengths:
                    if length > len(word):
                        break
                    place = self.place.get(word[:length])
                    if place is not None:
                        found[place] += times
            clear = word.translate(_DISGUISE)
            if clear != word and clear.startswith(self.insults) and not word.startswith(self.insults):
                found[self.place[b"<disguised>"]] += times
        if found:
            found[self.place[b"<aimed>"]] += len(_AIMED.findall(data))
        found[self.place[b"<attack>"]] += sum(data.count(phrase) for phrase in self.attacks)
        return len(words), {place: times for place, times in found.items() if times}
