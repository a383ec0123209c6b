import random
import re
from collections import Counter

from starledger.llm import chunks
from starledger.llm.collocations import find_collocations


def plain_version(rows, least, top, longest=5):
    """The same result from counting every phrase of every text."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = any(b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts(seed, count):
    rng = random.Random(seed)
    words = ["the", "Of", "river", "bank", "état", "ö", "x", "new", "York", "city", "tall"]
    passage = " ".join(rng.choices(words, k=300))
    for i in range(count):
        body = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for _ in range(rng.randint(0, 120)))
        yield rng.choice(["en", "de", None]), body + (passage if i % 3 == 0 else "") + rng.choice(["", " in new york city", "!"])


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = [*texts(41, 150), ("en", None), ("fr", ""), ("fr", " .. "), ("en", "the of"), ("en", "the of")]
    df = spark.createDataFrame([(lang, text, 0, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(5)
    for least, top in ((40, 2000), (8, 25)):
        assert sorted(map(tuple, find_collocations(df, least=least, top=top).collect())) == plain_version(rows, least, top)


def test_long_text_is_worked_on_in_portions(spark):
    long = " ".join(text for _, text in texts(42, 60)) * 120
    assert len(long) > chunks.PORTION
    df = spark.createDataFrame([("en", long)], "lang string, text string")
    assert sorted(map(tuple, find_collocations(df, least=5000, top=50).collect())) == plain_version([("en", long)], 5000, 50)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_each_phrase_is_owned_by_one_chunk():
    parts = [chunks.plain(text) for _, text in texts(43, 30)]
    owned = list(chunks.chunks_of(parts, 4))
    words = [word for part in parts for word in part.split()]
    assert [word for _, chunk, own in owned for word in chunk.split()[:own]] == words
    assert len(owned) > len(parts)
