import hashlib
import random

from starledger.llm.anchors import segments
from starledger.llm.repeats import remove_repeats


def brute_force(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc in sorted(texts):
        data = texts[doc]
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def removed(spark, rows, length):
    df = spark.createDataFrame(rows, "doc_id long, text string, bytes int, doc int")
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(df, length=length).collect()}


def test_equals_brute_force_on_copied_and_edited_passages(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(20, 300))) for _ in range(12)]
    texts = {}
    for doc in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice("xyz ") for _ in range(rng.randint(0, 90))) for _ in range(rng.randint(0, 5))]
        text = "".join(parts)
        if text and rng.random() < 0.4:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts[doc * 7 % 151] = text
    texts[500] = "ab" * 200
    texts[501] = "z" * 333
    rows = [(d, t, 1, 2) for d, t in texts.items()]
    for length in (40, 100):
        assert removed(spark, rows, length) == brute_force({d: t.encode() for d, t in texts.items()}, length)


def test_odd_rows(spark):
    passage = "".join(random.Random(5).choices("abcdef", k=130))
    rows = [(1, None, 0, 0), (2, "", 0, 0), (3, passage, 0, 0), (3, passage, 0, 0), (4, passage, 0, 0), (None, passage, 0, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bytes int, doc int")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(df).collect())
    assert got == [(0, 130, 0, 0), (1, 0, 0, 0), (2, 0, 0, 0), (3, 130, 0, 0), (3, 130, 0, 0), (4, 130, 130, 1)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_anchors_do_not_depend_on_the_texts_beside():
    rng = random.Random(61)
    text = rng.randbytes(700)
    alone = segments([text], 100)
    for beside in (1, 40, 3_000):
        among = segments([text, *(rng.randbytes(900) for _ in range(beside))], 100)
        mine = among.doc == 0
        assert (among.start[mine] == alone.start).all()
        assert (among.anchor[mine] == alone.anchor).all() and (among.content[mine] == alone.content).all()
