"""All credentials in this test are made up."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(16)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    copied = text(300)
    rows = [(i, text(200), "en", rng.choice("abc"), 0) for i in range(60)]
    rows += [(100 + i, copied + f" end{i}", "en", "a", 0) for i in range(5)]
    rows += [(200, "short", "en", "a", 0), (201, None, None, None, None), (202, text(100) + " token=0123456789abcdef0123", "en", "b", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if k < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{k}.parquet")
        docs = spark.read.parquet(f"{tmp_path}/{k}.parquet")
        seen.append({r["doc_id"]: r for r in docs.collect()} if k < 4 else {p["doc_id"]: r for r in docs.collect() for p in r["pieces"]})
    assert {200, 201}.isdisjoint(seen[0]) and len(seen[0]) == 66
    assert set(seen[1]) == set(seen[0]) - {101, 102, 103, 104}
    assert seen[2][202]["text"].endswith("token=[assign]") and seen[2][202]["n_chars"] == len(seen[2][202]["text"])
    assert seen[3] and set(seen[4]) == set(seen[3])
    assert all(len(r["ids"]) == sum(p["length"] for p in r["pieces"]) for r in seen[4].values())
