"""Finding the same customer in two lists that share no ids and spell names differently.

Only records that share a word of their name and their address, or a rare word, are compared. How much each
agreement is worth is learnt without examples: expectation and maximisation split the compared pairs into the same and
different customers by the patterns of what agrees (Fellegi and Sunter's model). A record is matched to the one that fits it
best if that one fits no other record better.
"""

from __future__ import annotations

from collections import defaultdict
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.joins import sized_broadcast
from starledger.sources.workdir import materialize

#: Latin letters with accents, and the plain letters that stand for them.
ACCENTED, PLAIN = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ", "AAAAAACEEEEIIIINOOOOOOUUUUY"
# A word that at most this many records of a list have is reason enough to compare them.
RARE = 20
# Shares of a name's letters that may differ, from equal names on.
LEVELS = (0.0, 0.12, 0.25, 0.4)
ROUNDS, SURE = 40, 0.5


def plain_name(name: str | Column) -> Column:
    """A name in capitals without accents."""
    return F.translate(F.upper(name), ACCENTED, PLAIN)


def _learn(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that pairs of each pattern are the same customer, from the number of pairs per pattern."""
    total = sum(patterns.values())
    # Pairs that agree in most fields are taken for the same customer to begin with.
    belief = {p: 0.9 if sum(level == 0 for level in p) > len(p) / 2 else 0.1 for p in patterns}
    for _ in range(ROUNDS if patterns else 0):
        same = sum(n * belief[p] for p, n in patterns.items())
        # Pairs per field and level: those of the same customer, and others.
        found: dict[tuple[int, int], list[float]] = defaultdict(lambda: [0.1, 0.1])
        for p, n in patterns.items():
            for level in enumerate(p):
                found[level][0] += n * belief[p]
                found[level][1] += n * (1 - belief[p])
        for p in patterns:
            likely = (same + 1) * prod(found[level][0] / (same + 1) for level in enumerate(p))
            unlikely = (total - same + 1) * prod(found[level][1] / (total - same + 1) for level in enumerate(p))
            belief[p] = likely / (likely + unlikely)
    return belief


def match_records(first: DataFrame, second: DataFrame, id_col: str, name_col: str, place_cols: list[str], other_cols: list[str]) -> DataFrame:
    """Records of ``second`` with the record of ``first`` that is the same customer: ``id_col``, ``matched_id``.

    Both lists have one record per id, with a name, the columns of an address (``place_cols``) and ``other_cols`` to
    compare. No id occurs twice on either side. Records without a name are not matched, and neither are those that fit two others equally well.
    """

    def prepared(df: DataFrame, side: str) -> DataFrame:
        words = F.array_sort(F.filter(F.split(plain_name(name_col), "[^A-Z0-9]+"), lambda word: word != ""))
        return materialize(df.select(F.col(id_col).alias(f"{side}_id"), words.alias(f"{side}_words"), *[F.col(c).alias(f"{side}_{c}") for c in [*place_cols, *other_cols]]), f"{side}_list")

    a, b = prepared(first, "a"), prepared(second, "b")

    def keyed(df: DataFrame, side: str, word_only: bool) -> DataFrame:
        word = df.select(f"{side}_id", F.explode(F.array_distinct(f"{side}_words")).alias("word"), *[F.col(f"{side}_{c}").alias(c) for c in place_cols])
        if not word_only:
            return word.dropna()
        rare = word.groupBy("word").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= RARE).select("word")
        return word.join(rare, "word").select(f"{side}_id", "word")

    by_place = keyed(a, "a", False).join(keyed(b, "b", False), ["word", *place_cols]).select("a_id", "b_id")
    by_word = keyed(a, "a", True).join(keyed(b, "b", True), "word").select("a_id", "b_id")
    pairs = by_place.unionByName(by_word).distinct().join(a, "a_id").join(b, "b_id")

    names = [F.array_join(f"{side}_words", " ") for side in "ab"]
    apart = F.levenshtein(*names) / F.greatest(*map(F.length, names))
    level = sum((F.when(apart > share, 1).otherwise(0) for share in LEVELS), F.lit(0))
    agree = [F.when(F.col(f"a_{c}") == F.col(f"b_{c}"), 0).when(F.col(f"a_{c}").isNull() | F.col(f"b_{c}").isNull(), 2).otherwise(1) for c in [*place_cols, *other_cols]]
    compared = materialize(pairs.select("a_id", "b_id", apart.alias("apart"), F.array(level, *agree).alias("pattern")), "compared_pairs")
    # A few hundred patterns at most, whatever the number of pairs.
    patterns = {tuple(row["pattern"]): row["n"] for row in compared.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).collect()}
    belief = first.sparkSession.createDataFrame([(list(p), float(v)) for p, v in _learn(patterns).items()], "pattern array<int>, belief double")
    likely = compared.join(sized_broadcast(belief), "pattern").where(F.col("belief") >= SURE)
    for side in "ab":
        best = Window.partitionBy(f"{side}_id")
        fit = F.struct("belief", (-F.col("apart")).alias("near"))
        likely = likely.withColumn(f"{side}_best", F.max(fit).over(best) == fit).withColumn(f"{side}_ties", F.sum(F.col(f"{side}_best").cast("int")).over(best))
    return likely.where("a_best and b_best and a_ties = 1 and b_ties = 1").select(F.col("b_id").alias(id_col), F.col("a_id").alias("matched_id"))
