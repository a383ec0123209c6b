"""How many guesses a value withstands, by the cheapest way to put it together.

A value is cut into segments, each of a kind that people choose and attackers
try first: common words, what looks like a word, dates, repeats and keyboard walks, with brute force for the
rest. Dynamic programming over the value's positions finds the cut that costs
least. Costs are in bits (the logarithm of the number of guesses).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

# Words that passwords and placeholders are made of, most common first.
WORDS = """
password pass word secret token admin user login test example changeme change me your my the key api access root
welcome hello love master default guest temp demo sample dummy fake none null true false value string here enter
insert placeholder todo xxx abc qwerty letmein monkey dragon football baseball sunshine princess shadow iloveyou
trust no one super star summer winter spring autumn monday friday january august december company office server
database db data system service account email name id new old dev prod stage local host
""".split()
RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = max(map(len, WORDS))
# One character for each, so that places in the value stay the same.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Digits and signs that stand for letters.
SUBSTITUTES = str.maketrans("@48310$57", "aabeiosst")

# Bits by which each letter (a to z in a row) surprises after another (one row for each of a to z), counted over English words.
PAIRS = """
95459759596353959342678869 36663889369279368446389969 39693993494499289573589979 38962879279578489547468879
48436568799453857235867589 49883399299497399465499959 49992654399564479347498988 28982899399766399464597969
56455559999452369544959795 38852868588888268848288888 47861567398575559637696979 39752889297398379855579939
25982999399748439958599979 48444628496786589833669979 66557669696442559355455789 39882895498398349254599969
99999699999599999656099999 37652769396656479544678959 59492794396678447942497969 39682894299688489345598959
44464659599443649333899899 39791999399899499979999999 27873993398584399448887989 59363996399969729963799769
56564769399444529534976966 29991997399779599969997966
""".split()
SURPRISE = {chr(97 + i) + chr(97 + j): int(bits) for i, row in enumerate(PAIRS) for j, bits in enumerate(row)}
# Letters whose pairs surprise by less than this on average look like a word; nearly all words do, and few random letters.
WORDLIKE = 4.8
# A word from a large dictionary, and what each letter of a long compound adds at least.
DICTIONARY_BITS, LETTER_BITS = 17.0, 1.3
SHORTEST_WORDLIKE, LONGEST_WORDLIKE = 6, 24  # shorter ones are as cheap to try blindly

# Rows of a keyboard; neighbours in a row, and keys one place apart in neighbouring rows, make a walk.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
PLACES = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
LONGEST_UNIT = 8  # of a repeat

_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.](?:19|20)?\d\d")

CHARACTER_BITS = math.log2(10)  # a character tried blindly, given what attackers know of habits
SEGMENT_BITS = 1.0  # choosing to go on with another segment


def _neighbours(a: str, b: str) -> bool:
    if a == b or a not in PLACES or b not in PLACES:
        return False
    (r1, c1), (r2, c2) = PLACES[a], PLACES[b]
    return abs(r1 - r2) <= 1 and abs(c1 - c2) <= 1


def walk_ends(text: str) -> list[int]:
    """For each place, the end of the keyboard walk that begins there."""
    ends = [len(text)] * len(text)
    for i in range(len(text) - 2, -1, -1):
        ends[i] = ends[i + 1] if _neighbours(text[i], text[i + 1]) else i + 1
    return ends


def repeat_ends(value: str, unit: int) -> list[int]:
    """For each place, where the repeats of the ``unit`` characters there end."""
    ends, same = [0] * len(value), 0
    for i in range(len(value) - 1, -1, -1):
        same = same + 1 if i + unit < len(value) and value[i] == value[i + unit] else 0
        ends[i] = i + unit * (1 + same // unit)
    return ends


def wordlike_ends(value: str, start: int) -> Iterator[int]:
    """Ends of the stretches from ``start`` that look like a word: letters in one case or title case, in likely pairs."""
    surprise, rest = 0, value[start + 1 : start + 2]
    for end in range(start + 2, min(start + LONGEST_WORDLIKE, len(value)) + 1):
        pair = value[end - 2 : end]
        bits = SURPRISE.get(pair.translate(LOWER))
        if bits is None or pair[1].islower() != rest.islower() or (rest.isupper() and value[start].islower()):
            return
        surprise += bits
        if end - start >= SHORTEST_WORDLIKE and surprise < WORDLIKE * (end - start - 1):
            yield end


def guess_bits(value: str) -> float:
    """Bits of the cheapest segmentation of ``value``; 0 for an empty one. The time grows with the length only."""
    if not value:
        return 0.0
    lower = value.translate(LOWER)
    plain = lower.translate(SUBSTITUTES)
    walks = walk_ends(lower)
    repeats = [(unit, repeat_ends(value, unit)) for unit in range(1, LONGEST_UNIT + 1)]
    best = [0.0] + [math.inf] * len(value)
    blind = [0.0] + [math.inf] * len(value)  # the same, if the last segment is brute force

    def offer(end: int, bits: float) -> None:
        best[end] = min(best[end], bits)

    for start in range(len(value)):
        begun = best[start] + SEGMENT_BITS
        blind[start + 1] = min(blind[start] if start else math.inf, begun) + CHARACTER_BITS
        offer(start + 1, blind[start + 1])
        for end in range(start + 2, min(start + LONGEST_WORD, len(value)) + 1):
            rank = RANK.get(lower[start:end]) or 2 * RANK.get(plain[start:end], 0)
            if rank:
                written = value[start:end]
                offer(end, begun + math.log2(rank) + (0 if written == written.lower() else 1 if written.istitle() or written.isupper() else end - start))
        for end in wordlike_ends(value, start):
            offer(end, begun + max(DICTIONARY_BITS, LETTER_BITS * (end - start)))
        if date := _DATE.match(value, start):
            offer(date.end(), begun + math.log2(120 if date.end() - start == 4 else 120 * 365))
        for unit, ends in repeats:
            if ends[start] > start + unit:
                offer(ends[start], begun + unit * CHARACTER_BITS + math.log2((ends[start] - start) // unit))
        if walks[start] - start > 2:
            offer(walks[start], begun + math.log2(len(PLACES)) + math.log2(8) + math.log2(walks[start] - start))
    return best[-1]
