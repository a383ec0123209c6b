"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint's bit is set if it is set in over half of the document's shingle
hashes, so texts that share most shingles differ in few bits. Fingerprints link
when they differ in at most ``max_bits`` bits, and documents that a chain of
links joins form one group.

Pigeonring: cut the 64 bits into ``max_bits + 1`` segments on a ring. If two
fingerprints differ in ``max_bits`` bits or fewer, then from some segment on, every
run of k segments holds at most k - 1 differing bits: the first segment is equal,
the first two differ in one bit at most, and so on. Candidates must therefore
share a whole segment and half of the next one, and each further segment prunes
them before the full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.components import connected_components
from starledger.sources.workdir import materialize

SHINGLE, MAX_BITS = 3, 3
# Up to this many fingerprints that share a key are joined with each other. Larger groups are
# cut into blocks, and yield only the pairs that are needed to connect them.
CROWDED, BLOCK = 64, 2048
# A fingerprint with the smallest id that has it: ordered by id, but apart from other fingerprints of the same id.
NODE = "struct<doc: long, fp: long>"

_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the shingles of white-space separated words, repeats included; 0 without words.

    Case is ignored for A-Z. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    code = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle)), strict=False)
    hashes = [code(b" ".join(run), 42) for run in runs] or [code(b" ".join(words), 42)]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``doc``, ``fp`` (the fingerprint's 64 bits as a signed long) and ``digest`` (of the exact text) of each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), batch.column(2)], names=["doc", "fp", "digest"])

    return docs.select(F.col(id_col).cast("long"), text_col, F.xxhash64(text_col)).mapInArrow(scan, "doc long, fp long, digest long")


def _budgets(max_bits: int) -> tuple[int, list[int]]:
    """Width of a segment, and the differing bits allowed in its first k segments for each k."""
    parts = 1 << max_bits.bit_length()
    return 64 // parts, [k * max_bits // parts for k in range(1, parts + 1)]


def _turned(start: int) -> Column:
    fp = F.col("fp")
    return F.shiftleft(fp, start).bitwiseOR(F.shiftrightunsigned(fp, 64 - start)) if start else fp


def _keys(max_bits: int) -> Column:
    """What near fingerprints share at some place: an equal segment and an equal half of the next."""
    width, budgets = _budgets(max_bits)
    half, keys = width // 2, []
    for start in range(0, 64, width):
        for skipped in (0, half):
            mask = int.from_bytes((((1 << width) - 1) << (64 - width) | ((1 << half) - 1) << (64 - width - half - skipped)).to_bytes(8), signed=True)
            keys.append(F.struct(F.lit(len(keys)).alias("place"), _turned(start).bitwiseAND(F.lit(mask).cast("long")).alias("bits"), _turned(start).alias("turned")))
    return F.explode(F.array(*keys))


def _pairs(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Linked pairs among rows of equal place and bits, by a join that prunes segment by segment."""
    width, budgets = _budgets(max_bits)
    other = keyed.select("place", "bits", F.col("turned").alias("turned2"), F.col("node").alias("v"))
    near = F.col("turned") < F.col("turned2")
    for k, budget in enumerate(budgets[1:], 2):
        near &= F.bit_count(F.shiftrightunsigned(F.col("turned").bitwiseXOR(F.col("turned2")), 64 - k * width)) <= budget
    return keyed.join(other, ["place", "bits"]).where(near).select(F.col("node").alias("u"), "v")


def _forest(node: np.ndarray, code: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough linked pairs to join all that links join; each row is compared with those not reached yet."""
    width, budgets = _budgets(max_bits)
    u, v = [node[:0]], [node[:0]]
    left, reached = np.arange(len(code)), []
    while len(left) or reached:
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = left
        for k, budget in enumerate(budgets[1:], 2):
            near = near[np.bitwise_count((code[near] ^ code[at]) >> np.uint64(64 - k * width)) <= budget]
        u.append(np.full(len(near), node[at]))
        v.append(node[near])
        reached.extend(near)
        left = np.setdiff1d(left, near, assume_unique=True)
    return np.concatenate(u), np.concatenate(v)


def _crowded_pairs(keyed: DataFrame, max_bits: int) -> DataFrame:
    """The same connections for large groups: each group is cut into blocks, and each two blocks meet in a task."""
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("turned"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(F.least(block, other).alias("a"), F.greatest(block, other).alias("b")))
    met = keyed.withColumn("met", F.explode(pairs)).select("place", "bits", "met.a", "met.b", "node", "turned")

    def link(table: pa.Table) -> pa.Table:
        u, v = _forest(np.arange(len(table)), table["turned"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"u": table["node"].take(pa.array(u)), "v": table["node"].take(pa.array(v))})

    return met.groupBy("place", "bits", "a", "b").applyInArrow(link, f"u {NODE}, v {NODE}")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """:func:`fingerprints` with ``component``, the smallest id in the group, and ``family``, which tells apart groups of equal smallest id."""
    codes = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = codes.groupBy("fp").agg(F.min("doc").alias("doc")).where("doc is not null").select("fp", F.struct("doc", "fp").alias("node"))
    labels = nodes.withColumn("component", F.col("node"))
    if max_bits:
        keyed = nodes.select("node", _keys(max_bits).alias("key")).select("node", "key.*")
        shared = keyed.groupBy("place", "bits").agg(F.count("*").alias("n")).where("n > 1")
        keyed = materialize(keyed.join(shared, ["place", "bits"]), "candidates")
        links = _pairs(keyed.where(F.col("n") <= CROWDED).drop("n"), max_bits).unionByName(_crowded_pairs(keyed.where(F.col("n") > CROWDED), max_bits))
        joined = connected_components(links)
        labels = nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return codes.join(labels.select("fp", F.col("component.doc").alias("component"), F.col("component.fp").alias("family")), "fp", "left")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are joined by links of at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group; a document without partners is its own group.
    If one id stands on unrelated texts, their groups stay apart, though both may bear that id.

    Null and empty texts have fingerprint zero, which links like any other. Rows without an id are
    grouped by their text but never name a group. Only different fingerprints are compared,
    so any number of copies costs one comparison.
    """
    out = _grouped(docs, id_col, text_col, shingle, max_bits)
    return out.select(F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of :func:`near_duplicates`: that with the smallest id.

    Of rows that repeat an id within a group, one stays. A row without an id stays if no row with an id has its
    fingerprint, and then one for each fingerprint.
    """
    rows = materialize(_grouped(docs, id_col, text_col, shingle, max_bits), "groups")
    apart = F.coalesce(F.when(F.col("doc").isNotNull(), F.col("family")), F.col("fp")).alias("apart")
    first = rows.where("doc <=> component").groupBy("doc", apart, "digest").agg(F.count("*").alias("n"))
    first = first.groupBy("doc", "apart").agg(F.min(F.struct("digest", "n")).alias("pick")).select("doc", "pick.*")
    first = materialize(first, "first_of_group")
    same = lambda a, b: a["doc"].eqNullSafe(b["doc"]) & (a["digest"] == b["digest"])

    single, every = first.where("n = 1"), rows.select("doc", "digest").distinct()
    gone = materialize(every.join(single, same(every, single), "left_anti"), "gone")
    # Mostly empty; stored by itself so that its size is known, and the texts need not move to meet it.
    repeated = materialize(first.where("n > 1"), "repeated")
    marked = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("digest"))
    once = marked.join(gone, same(marked, gone), "left_anti")
    again = marked.join(repeated, same(marked, repeated), "left_semi").dropDuplicates(["doc", "digest"])
    return once.unionByName(again).select("row.*")
