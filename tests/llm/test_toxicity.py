"""The insults and texts in these tests are made up."""

import random
import zlib

import numpy as np

from starledger.llm.toxicity import label_model, score_toxicity
from starledger.llm.votes import Voters, beginnings


def test_label_model_finds_what_has_no_label():
    rng = np.random.default_rng(51)
    truth = rng.random(4000) < 0.2
    votes = np.array([np.where(truth, rng.random(4000) < 0.5, rng.random(4000) < 0.004) for _ in range(6)]).T
    votes = np.column_stack([votes, votes[:, 0], votes[:, 0]]).astype(float)  # two more voters repeat the first
    given = np.where(rng.random(4000) < 0.5, truth, np.nan).astype(float)
    belief = label_model(votes, given)
    assert ((belief > 0.5) == truth).mean() > 0.97
    assert ((label_model(votes, np.full(4000, np.nan)) > 0.5) == truth).mean() > 0.9


def test_voters_see_inflected_disguised_and_aimed_insults():
    voters = Voters([b"grumpf"])
    count = lambda text: {voters.names[place].decode(): times for place, times in voters.votes(text)[1].items()}
    assert count("You IDIOTS, grumpfly grumpf!") == {"idiot": 1, "grumpf": 2, "<aimed>": 1}
    assert count("such an 1d10t") == {"<disguised>": 1}
    assert count("oh shut up") == {"<attack>": 1}
    assert count(None) == count("") == count("a kind word") == {}
    assert beginnings("Abcde, ab") == {b"abc", b"abcd", b"abcde"}


def test_held_out_accuracy(spark):
    rng = random.Random(52)
    docs, labels = [], []
    for i in range(1500):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.randrange(90)}" for _ in range(rng.randint(20, 90))]
        toxic = rng.random() < 0.25
        if toxic:
            # An insult from the lists, or one of a tongue that no list knows.
            words[3:3] = rng.choices(["moron", "pathetic"], k=2) if i % 2 else [f"zork{rng.randrange(50)}", f"zork{rng.randrange(50)}"]
        docs.append((i, " ".join(words), 7, 0.5))
        if i % 3:
            labels.append((i, int(toxic) if rng.random() > 0.01 else int(not toxic), None))
    docs += [(2000, None, 0, 0.0), (2001, "", 0, 0.0), (None, "word", 0, 0.0), docs[3], (2002, "calm words " * 300_000, 0, 0.0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int, score double").repartition(6)
    known = spark.createDataFrame([*labels, (5000, 1, None), (2000, None, None), labels[0]], "doc_id long, toxic int, quality int")
    rows = score_toxicity(df, known).collect()
    assert len(rows) == len(docs)
    truth = {i: y for i, y, _ in labels}
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert {r["doc_id"] for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]] for r in held]) > 0.96
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["score"] < 0.5 for r in rows if r["doc_id"] is None or r["doc_id"] >= 2000)


def test_without_labels_the_lists_decide_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(i, "you stupid moron" if i % 5 == 1 else "a fine day") for i in range(100)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["doc_id"] % 5 for r in score_toxicity(df, none).where("score >= 0.5").collect()} == {1}
    assert score_toxicity(df.limit(0), none).count() == 0
