import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starledger.llm.packing import BestFit, cut, join_sequences, pack_best_fit, token_pieces
from starledger.llm.tokens import ByteBpe

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_tokenizer_on_odd_spacing_and_symbols():
    rng = random.Random(1)
    slow, fast = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), ByteBpe(FOLDER)
    parts = [" ", "  ", "\n", "\n\n", "\t", " ", "　", "don't", "we'll", "'s", "Été", "x1", "42", "日本", "<|endoftext|>", "<|", "--", "🙂", "a" * 50, "\r\n", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["word " * 5000, "q" * 30_000, "-" * 5000 + " end", ""]
    for text in texts:
        assert np.frombuffer(fast.ids(text), "<u4").tolist() == slow.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_cut_leaves_only_the_first_piece_short():
    assert cut(5, 5) == [(0, 5)]
    assert cut(12, 5) == [(0, 2), (2, 5), (7, 5)]
    assert cut(1, 5) == [(0, 1)]


def test_fullest_sequence_closes_when_too_many_are_open():
    packer = BestFit(10, 2)
    assert [packer.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_round_trip(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["tall", "ships", "sail", "été", "\n"], k=rng.choice([0, 3, 30, 200]))), "x", 7) for i in range(300)]
    docs += [(900, None, None, None), (901, "", "x", 1), docs[5], (None, "no id", "x", 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, piece string, length int")
    rows = pack_best_fit(token_pieces(df, limit=64), capacity=64).collect()
    slow = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = []
    for doc, text, _, _ in docs:
        ids = slow.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(doc, k, s, n, np.array(ids[s : s + n], "<u2").tobytes()) for k, (s, n) in enumerate(cut(len(ids), 64))]
    key = lambda r: (r[0] is None, *(x or 0 for x in r))
    assert sorted((tuple(r[:5]) for r in rows), key=key) == sorted(expected, key=key)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.03 * total / 64 + 1
    assert pack_best_fit(token_pieces(df.limit(0))).count() == 0


def test_sequences_hold_the_ids_of_their_pieces(spark):
    rng = random.Random(3)
    docs = {i: " ".join(rng.choices(["tall", "ships", "sail", "été"], k=rng.choice([0, 3, 30, 200]))) for i in range(200)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    slow = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = {doc: slow.encode(text, add_special_tokens=False).ids + [0] for doc, text in docs.items()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # sequences that span batches
    try:
        sequences = join_sequences(pack_best_fit(token_pieces(df, limit=64), capacity=64)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len({r["sequence_id"] for r in sequences}) == len(sequences)
    found = defaultdict(dict)
    for r in sequences:
        at = 0
        for doc, _, start, length in r["pieces"]:
            found[doc][start] = r["ids"][at : at + length]
            at += length
        assert at == len(r["ids"]) <= 64
    assert {doc: [i for _, ids in sorted(parts.items()) for i in ids] for doc, parts in found.items()} == expected
    assert join_sequences(pack_best_fit(token_pieces(df.limit(0)))).count() == 0
