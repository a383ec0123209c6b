import random
from collections import defaultdict

import pytest

from starledger.llm import top_k as module
from starledger.llm.top_k import top_k


@pytest.mark.parametrize(("shard", "block", "cell"), [(8192, 8192, 1024), (70, 9, 20)])
def test_equals_brute_force_with_ties_and_copies(spark, monkeypatch, shard, block, cell):
    monkeypatch.setattr(module, "CELL_ROWS", cell)
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "QUERY_BLOCK", block)
    monkeypatch.setattr(module, "LEAF", 16)
    rng = random.Random(13)
    vectors = {i: [float(rng.randint(-6, 6)) for _ in range(5)] for i in range(300)}
    vectors |= {i: [1.0, 2.0, 3.0, 4.0, 5.0] for i in range(300, 420)}
    odd = [(900, None), (901, [1.0, None, 2.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (None, [1.0] * 5)]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "id long, vector array<double>, cell int")
    got = defaultdict(list)
    for r in top_k(df, df.where("id % 20 = 0 or id > 900"), 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    expected = {}
    for q in (i for i in vectors if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q]
        expected[q] = [(i, -s) for s, i in sorted(scores)[:7]]
    assert got == expected


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0]), (3, [])], "id long, vector array<double>")
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == [(1, 1, 2, 3), (1, 2, 3, 0), (2, 1, 1, 3), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    assert top_k(df.limit(0), df.limit(0), 5).count() == 0


def test_repeated_id_asks_once_and_answers_with_each_row(spark):
    df = spark.createDataFrame([(1, [2.0]), (1, [1.0]), (2, [3.0])], "id long, vector array<double>")
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == [(1, 1, 2, 3), (2, 1, 1, 6), (2, 2, 1, 3)]


def test_far_cells_are_not_searched(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 50)
    searched = []
    search = module._search
    monkeypatch.setattr(module, "_search", lambda queries, *rest: searched.append(queries.count()) or search(queries, *rest))
    rng = random.Random(5)
    # Eight tight groups along the axes: only a query's own group can hold its best matches.
    rows = [(i, [float(rng.randint(-3, 3) + 1000 * (i % 8 == axis)) for axis in range(8)]) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = top_k(df, df, 5)
    assert got.where("query_id % 8 <> vec_id % 8").count() == 0 and got.count() == 4000
    assert searched[0] == 800 and searched[1] < 800 * 4  # of 15 other cells
