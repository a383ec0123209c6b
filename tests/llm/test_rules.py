import random

from starledger.llm.measures import Measures
from starledger.llm.rules import RULES, few_different_words, judge_by_rules, keep_by_rules, planned, rejected


def plain_repeat_words(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)})


def test_measures_equal_plain_counts():
    rng = random.Random(9)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", "|", " ", "A"]) for _ in range(rng.randint(0, 120)))
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        lines = [line for line in text.split("\n") if line.replace("\t", "").replace(" ", "")]
        m = Measures(text)
        assert (m.n_words, m.word_chars, m.n_symbols) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
        assert m.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert m.n_repeat_words == plain_repeat_words(words)


def test_order_prefers_cheap_and_selective_rules_and_changes_no_verdict():
    rng = random.Random(10)
    clean = [" ".join(f"word{rng.randrange(500)}" for _ in range(200)) for _ in range(20)]
    noisy = [" ".join(f"w{rng.randrange(500)}###" for _ in range(200)) for _ in range(20)]
    order = planned(clean + noisy, RULES)
    assert order[0].name == "full_of_symbols"
    for text in [*clean, *noisy, "", None]:
        assert rejected(text, RULES) == rejected(text, order) == (text not in clean)


def test_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, 1), (1, good, 1), (2, None, 1), (3, "", 1), (None, good, 1), (4, good + " word" * 200_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert sorted(r["doc_id"] or 0 for r in keep_by_rules(df).collect()) == [0, 1, 1]
    assert keep_by_rules(df).columns == df.columns
    judged = judge_by_rules(df).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["kept"]) for r in judged) == [
        (0, 80, True), (1, 80, True), (1, 80, True), (2, 0, False), (3, 0, False), (4, 200_080, False)
    ]
    assert judge_by_rules(df.limit(0)).count() == keep_by_rules(df.limit(0)).count() == 0


def test_variety_is_judged_alike_at_every_length():
    few = lambda n, different: few_different_words(Measures(" ".join(f"w{i % different}" for i in range(n))))
    for n in (500, 1_999, 2_000, 2_001, 60_000):
        bound = n**0.7 / 2
        assert few(n, int(bound * 0.95)) and not few(n, int(bound * 1.05) + 1)
