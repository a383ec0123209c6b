import random
import zlib

import numpy as np

from starledger.llm.quality_model import FEATURES, features, fit, score_quality


def test_tables_learn_single_features_and_a_pair():
    rng = np.random.default_rng(11)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.7) ^ ((x[:, 1] > 0.5) & (x[:, 2] < 0.5))).astype(float)
    score = fit(x[:4000], y[:4000]).scores(x[4000:])
    assert ((score > 0.5) == y[4000:]).mean() > 0.9


def test_without_labels_every_score_is_a_half():
    width = len(FEATURES)
    assert fit(np.zeros((0, width)), np.zeros(0)).scores(np.zeros((3, width))).tolist() == [0.5] * 3


def test_features_of_texts_without_words():
    assert features(None) == features("") == features(" \n") == (0.0,) * len(FEATURES)


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    docs, labels = [], []
    for i in range(1500):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randint(40, 150))]
        good = rng.random() < 0.7
        docs.append((i, " ".join(w if good else w + "%%" for w in words), i % 2, 0.5))
        labels.append((i, int(good), None))
    docs += [(2000, None, 0, 0.0), (2001, "", 0, 0.0), (None, "word", 0, 0.0), docs[3]]
    df = spark.createDataFrame(docs, "doc_id long, text string, quality int, score double")
    known = spark.createDataFrame([*labels, (5000, 1, None), (2000, None, None)], "doc_id long, quality int, toxic int")
    rows = score_quality(df, known).collect()
    assert len(rows) == len(docs)
    truth = {i: q for i, q, _ in labels}
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert {r["doc_id"] for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(df.limit(0), known.limit(0)).count() == 0
