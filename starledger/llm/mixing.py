"""Mixing sources to target weights by capped water-filling.

All sources share the corpus's total size in proportion to their weights, but
no source may be repeated more than ``most`` times. Sources above that are
clamped, and what they leave is shared again among the rest, until none is above.
A source then takes each document as many whole times as its target allows, and
one more time for a seeded share of its documents.

Each document draws a number, and each source has a cut: documents that drew less
are taken once more. Only the cuts need an order, and only among the few documents
near them, so the documents themselves are neither sorted nor moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.workdir import materialize

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
# Each source's documents are cut into this many slices by the first bits of what they drew; one slice holds the cut.
SLICE_BITS = 8
SEED = 7
NEVER = -(1 << 63)


def ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank``, from 0 by code point and null last, counted range by range."""
    order = F.col("source").asc_nulls_last()
    ranges = materialize(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    # One row per range, so this running total is as short as the list of partitions.
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ranges.join(before, "part").withColumn("rank", F.col("before") + place).drop("part", "before")


def water_fill(sources: DataFrame, most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``weight``): shares of the total size, none above ``most`` times its own."""
    cap = F.col("source_size") * F.lit(float(most))
    shared = materialize(sources.withColumn("clamped", F.lit(False)), "shares")
    while True:
        sums = shared.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(F.col("clamped"), cap)).alias("fixed"),
            F.sum(F.when(~F.col("clamped"), F.col("weight"))).alias("weight"),
        ).first()
        unit = ((sums["total"] or 0) - (sums["fixed"] or 0)) / sums["weight"] if sums["weight"] else 0.0
        target = F.when(F.col("clamped"), cap).otherwise(F.col("weight") * F.lit(float(unit)))
        over = ~F.col("clamped") & (target > cap)
        if not shared.where(over).limit(1).count():
            return shared.withColumn("target", target).drop("clamped")
        shared = materialize(shared.withColumn("clamped", F.col("clamped") | over), "shares")


def _drawn(id_col: str, text_col: str, source_col: str, seed: int) -> list[Column]:
    """``source``, and the ``draw`` and ``slice`` of a document."""
    draw = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    return [F.col(source_col).cast("string").alias("source"), draw.alias("draw"), F.shiftrightunsigned(draw, 64 - SLICE_BITS).alias("slice")]


def _plan(sized: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """What each source does with each slice (``name``, ``part``): take it ``whole`` times, and once more what drew less than ``cut``.

    A null ``cut`` takes all of the slice once more.
    """
    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    shares = ranked(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    shares = water_fill(shares.withColumn("weight", weight), most).withColumnRenamed("source", "name")

    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    placed = slices.withColumn("before", before).join(shares, F.expr("source <=> name"))
    placed = placed.withColumn("whole", F.floor(epochs)).withColumn("rest", (epochs - F.col("whole")) * F.col("source_size"))
    placed = placed.select("name", F.col("slice").alias("part"), "source_size", "target", "whole", "rest", "before", (F.col("before") + F.col("slice_size")).alias("after"))

    # The cut lies where the documents below it, in the order of their draws, come nearest to the rest.
    edges = placed.where("before < rest and rest < after").select("name", "part", "rest", "before")
    near = sized.join(edges, F.expr("source <=> name and slice = part")).groupBy("name", "part", "rest", "before", "draw").agg(F.sum("size").alias("size"))
    until = F.sum("size").over(Window.partitionBy("name", "part").orderBy("draw"))
    near = near.where("size > 0").withColumn("middle", F.col("before") + until - F.col("size") / 2).where("middle >= rest")
    cuts = near.groupBy(F.col("name").alias("cut_name"), F.col("part").alias("cut_part")).agg(F.min("draw").alias("edge"))

    cut = F.when(F.col("before") >= F.col("rest"), F.lit(NEVER)).when(F.col("after") > F.col("rest"), F.col("edge"))
    plan = placed.join(cuts, F.expr("name <=> cut_name and part = cut_part"), "left")
    # Stored, so that Spark knows its size when it chooses how to join the documents with it.
    return materialize(plan.select("name", "part", "source_size", "target", "whole", cut.alias("cut")), "mix")


def _mixed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("whole") + F.when(F.col("cut").isNull() | (F.col("draw") < F.col("cut")), 1).otherwise(0)
    return docs.join(plan, F.expr("source <=> name and slice = part")).withColumn("copies", copies)


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long")
    return materialize(docs.select(F.col(id_col).alias("doc"), size.alias("size"), *_drawn(id_col, text_col, source_col, seed)), "sizes")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How often to take each document so that sources reach their target weights.

    Sources in code point order, null last, weigh ``weights`` in turn, repeating. Returns one row per
    row of ``docs``: ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its source, in words),
    ``copies`` and ``taken`` (size times copies). A source's taken words miss its target by half a document at
    most; no document is taken more than ``most`` times.

    Null and empty texts have size 0. Rows may lack an id. Rows that repeat both id and text are taken equally
    often, and count as one document in what a source may miss. The same seed gives the same mix.
    """
    sized = _sized(docs, id_col, text_col, source_col, seed)
    mixed = _mixed(sized, _plan(sized, weights, most))
    return mixed.select(F.col("doc").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as :func:`mix_sources` takes it."""
    plan = _plan(_sized(docs, id_col, text_col, source_col, seed), weights, most)
    rows = docs.select(F.struct("*").alias("row"), *_drawn(id_col, text_col, source_col, seed))
    return _mixed(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
