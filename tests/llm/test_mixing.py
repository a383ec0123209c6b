import random
from collections import Counter, defaultdict

import pytest

from starledger.llm.mixing import mix_sources, take_mix


def plain_targets(sizes: dict, most: float) -> dict:
    order = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * unit for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(8)
    names = ["a", "b", "é", "Z", "zz", "tiny", None]
    rows = []
    for i in range(4000):
        source = rng.choices(names, weights=[40, 10, 10, 5, 20, 0.2, 3])[0]
        rows.append((i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 300])), source, 1.0, "x"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size double, rank string")
    got = mix_sources(df).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, _, s, _, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3
    assert target == pytest.approx(plain_targets(sizes, 3))
    for s in names:
        assert abs(taken[s] - target[s]) <= 150
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(df.repartition(3)).collect()))
    rows_taken = take_mix(df)
    assert rows_taken.columns == df.columns
    assert Counter(r["doc_id"] for r in rows_taken.collect()) == Counter({r["doc_id"]: r["copies"] for r in got if r["copies"]})


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "x y", None), (2, "", None)], "doc_id long, text string, source string")
    assert sorted((r["doc_id"] or 0, r["size"]) for r in mix_sources(df).collect()) == [(0, 2), (1, 0), (1, 0), (2, 0)]
    assert mix_sources(df.where("doc_id = 1")).count() == 2
    assert mix_sources(df.limit(0)).count() == 0
    assert [r["text"] for r in take_mix(df).where("text <> ''").collect()] == ["x y"]
    assert take_mix(df.limit(0)).count() == 0
