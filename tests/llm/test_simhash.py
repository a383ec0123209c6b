import random

import pytest
import xxhash

from starledger.llm import simhash
from starledger.llm.components import connected_components
from starledger.llm.simhash import fingerprint, near_duplicates, one_of_each


def plain_fingerprint(text: str, n: int) -> int:
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for u, v in pairs:
            low = min(label[u], label[v])
            if label[u] != low or label[v] != low:
                label[u] = label[v] = low
                changed = True
    return label


def test_fingerprint_of_whole_text():
    for text in ("", "One", "one TWO", "Ünder the A b c Ünder the a\nB", "x " * 500):
        assert fingerprint(text) == plain_fingerprint(text, 3)
    assert fingerprint(None) == 0


def test_connected_components(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame([*pairs, (None, 3)], "u long, v long")).collect()
    labels = components(pairs, {n for pair in pairs for n in pair})
    assert sorted((r["node"], r["component"]) for r in rows) == sorted((n, c) for n, c in labels.items() if n != c)


@pytest.mark.parametrize(("crowded", "max_bits"), [(64, 3), (1, 3), (64, 5), (64, 0)])
def test_equals_brute_force(spark, monkeypatch, crowded, max_bits):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(60)]
    docs = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([2, 40, 120]))
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    rows = [(3 * i + 1, t, 0, "x") for i, t in enumerate(docs)] + [(0, None, 0, "x"), (2, "", 0, "x")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp int, node string"), max_bits=max_bits).collect()
    codes = {d: plain_fingerprint(t or "", 3) for d, t, _, _ in rows}
    pairs = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= max_bits]
    label = components(pairs, codes)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {d: (f"{c:016x}", label[d]) for d, c in codes.items()}


def test_odd_rows(spark):
    df = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "only this")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates(df).collect() if r["component_id"])
    assert got == [(0, 5), (5, 5), (5, 5)]
    assert near_duplicates(df.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c", 1), (5, "a b c", 1), (7, "a b c", 2), (None, "a b c", 3), (None, "only this", 4), (None, "only this", 4)]
    rows += [(9, "one version", 5), (9, "a b c", 6), (10, None, 7), (11, "", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r["digest"] for r in kept.collect()) == [1, 4, 5, 7]
    assert one_of_each(df.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [64, 1])
def test_one_id_on_unrelated_texts_joins_no_groups(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(8)
    one, other = (" ".join(f"{letter}{rng.randrange(900)}" for _ in range(400)) for letter in "ab")
    rows = [(1, one), (1, other), (2, one + " end"), (3, other + " end"), (4, one), (5, other)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"], r["text"]) for r in one_of_each(df).collect()) == sorted([(1, one), (1, other)])
    assert {r["component_id"] for r in near_duplicates(df).collect()} == {1}
