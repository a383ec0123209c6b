"""Exact top-k search by inner product: branch and bound in a ball tree per shard.

A query's product with any vector in a ball is at most its product with the
centre plus its length times the radius. Balls are visited in the order of that
bound and skipped when it is below the k-th score found so far.

Vectors are dealt to cells by nearness, and large cells are split into shards. Each
query first searches one shard of its most promising cell; the k-th score from there
is where it starts in all others. Cells whose bound is below it are dropped before
anything is shuffled to them, so the work follows the cells that can still matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.sources.workdir import materialize

SHARD, QUERY_BLOCK, LEAF = 8192, 8192, 256
# A cell for every CELL_ROWS vectors, at most CELLS. Centres are fitted on SAMPLE vectors a cell; any centres give the same result.
CELL_ROWS, CELLS, SAMPLE = 1024, 1024, 20
FOUND = "query_id long, vec_id long, score long"


def highest(centre_score: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The most that a query can score in a ball; equal scores may hold smaller ids, so rounding must not lose them."""
    bound = centre_score + reach
    return bound + 1e-6 * (1 + np.abs(bound))


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    parts: tuple[Ball, ...]


def build(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Halve the points along the line from the centre to the farthest one, down to small leaves."""
    own = points[rows]
    centre = own.mean(axis=0)
    apart = ((own - centre) ** 2).sum(axis=1)
    parts: tuple[Ball, ...] = ()
    if len(rows) > LEAF and apart.max() > 0:
        order = np.argsort((own - centre) @ (own[apart.argmax()] - centre), kind="stable")
        half = len(rows) // 2
        parts = build(points, rows[order[:half]]), build(points, rows[order[half:]])
    return Ball(centre, float(np.sqrt(apart.max())), rows, parts)


class Search:
    """The best ``k`` of ``points`` for each of ``queries``, by score and then smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> None:
        self.ids, self.points, self.query_ids, self.queries = ids, points, query_ids, queries
        self.lengths = np.sqrt((queries**2).sum(axis=1))
        self.kth = floor.copy()
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(ids) and len(queries):
            self.visit(build(points, np.arange(len(ids))), np.arange(len(queries)))

    def bounds(self, ball: Ball, asking: np.ndarray) -> np.ndarray:
        return highest(self.queries[asking] @ ball.centre, self.lengths[asking] * ball.radius)

    def visit(self, ball: Ball, asking: np.ndarray) -> None:
        asking = asking[self.bounds(ball, asking) >= self.kth[asking]]
        if not len(asking):
            return
        if ball.parts:
            for part in sorted(ball.parts, key=lambda part: -self.bounds(part, asking).mean()):
                self.visit(part, asking)
            return
        for rows in np.array_split(ball.rows, -(-len(ball.rows) // LEAF)):
            score = self.queries[asking] @ self.points[rows].T
            names = np.broadcast_to(self.ids[rows], score.shape)
            score = np.where(names == self.query_ids[asking, None], -np.inf, score)
            score, names = np.hstack((self.score[asking], score)), np.hstack((self.found[asking], names))
            best = np.lexsort((names, -score))[:, : self.score.shape[1]]
            self.score[asking], self.found[asking] = np.take_along_axis(score, best, 1), np.take_along_axis(names, best, 1)
            self.kth[asking] = np.maximum(self.kth[asking], self.score[asking, -1])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of at most ``cells`` groups of near vectors. Copies in the sample count once."""
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(7).permutation(len(sample))[:cells]]
    for _ in range(5):
        near = nearest(sample, centres)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        size = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(size > 0, total / np.maximum(size, 1), centres)
    return centres


def _add_column(df: DataFrame, column: str, values: Callable[[pa.Table], pa.Array | np.ndarray]) -> DataFrame:
    """``df`` with one more column, such as ``"cell int"``, worked out from batches of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.append_column(column.split()[0], pa.array(values(rows))).to_batches()

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(add, f"{given}, {column}")


def _search(queries: DataFrame, points: DataFrame, k: int, width: int) -> DataFrame:
    """Best ``k`` points for each query of the same ``shard``. A shard that many queries ask is copied for each block of them."""

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        ids, names = given["id"].to_numpy(), asked["id"].to_numpy()
        done = Search(ids, _matrix(given["vector"], width), names, _matrix(asked["vector"], width), asked["kth"].to_numpy(), k)
        hit = np.isfinite(done.score) & (done.score >= done.kth[:, None])  # the rest cannot be among the best k
        return pa.table({"query_id": np.repeat(names, hit.sum(axis=1)), "vec_id": done.found[hit], "score": done.score[hit].astype(np.int64)})

    blocks = queries.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    asked = queries.join(blocks, "shard").withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).drop("blocks")
    given = points.join(blocks, "shard").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")
    return asked.groupBy("shard", "block").cogroup(given.groupBy("shard", "block")).applyInArrow(search, FOUND)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all ``vectors`` but those of its own id.

    Both tables hold ``id_col`` and ``vector_col``, an array of whole numbers (as long or double). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank by smaller id.

    Rows without an id or vector, or with a null or non-finite component, take no part. A shorter vector counts as
    zero where it ends. Rows that repeat an id are separate candidates, and one query: the smallest of their vectors.
    """
    valid = f"`{id_col}` is not null and `{vector_col}` is not null and forall(`{vector_col}`, x -> x is not null and abs(x) < double('infinity'))"
    view = lambda df: df.where(valid).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    points, asked = view(vectors), view(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    size = F.coalesce(F.max(F.size("vector")), F.lit(0))
    n, width = points.agg(F.count("*"), size).first()
    width = max(width, asked.agg(size).first()[0])
    if not n:
        return points.selectExpr("id as query_id", "0 as rank", "id as vec_id", "id as score")

    wanted = min(CELLS, -(-n // CELL_ROWS))
    some = points.where(F.pmod(F.xxhash64("id"), F.lit(n)) < 2 * SAMPLE * wanted).select("vector").limit(SAMPLE * wanted).toArrow()
    some = some if len(some) else points.select("vector").limit(1).toArrow()
    centres = fit_centres(_matrix(some["vector"], width), wanted)

    def distance(rows: pa.Table) -> np.ndarray:
        return np.sqrt(((_matrix(rows["vector"], width) - centres[rows["cell"].to_numpy()]) ** 2).sum(axis=1))

    points = _add_column(points, "cell long", lambda rows: nearest(_matrix(rows["vector"], width), centres))
    points = materialize(_add_column(points, "away double", distance).withColumn("lot", F.rand()), "vectors")
    cells = points.groupBy("cell").agg(F.max("away"), F.count("*")).orderBy("cell").collect()  # at most CELLS rows
    names, radius, rows_in = (np.array(c) for c in zip(*cells, strict=True))
    shards_in = -(-rows_in // SHARD)
    shards = list(zip(names.tolist(), (shards_in.cumsum() - shards_in).tolist(), shards_in.tolist(), strict=True))
    shards = F.broadcast(points.sparkSession.createDataFrame(shards, "cell long, first long, parts long"))
    points = points.join(shards, "cell").selectExpr("id", "vector", "first + cast(floor(lot * parts) as long) as shard")
    middles, enough = centres[names], (rows_in > k) | (rows_in == rows_in.max())

    def home(rows: pa.Table) -> np.ndarray:
        return names[np.where(enough, _matrix(rows["vector"], width) @ middles.T, -np.inf).argmax(axis=1)]

    def open_cells(rows: pa.Table) -> pa.Array:
        query = _matrix(rows["vector"], width)
        bound = highest(query @ middles.T, np.sqrt((query**2).sum(axis=1))[:, None] * radius)
        return pa.array([names[b >= kth] for b, kth in zip(bound, rows["kth"].to_numpy(), strict=True)], pa.list_(pa.int64()))

    asked = _add_column(asked, "cell long", home).join(shards, "cell")
    asked = materialize(asked.selectExpr("id", "vector", "first + pmod(xxhash64(id), parts) as home"), "queries")
    near = _search(asked.selectExpr("id", "vector", "double('-infinity') as kth", "home as shard"), points, k, width)
    near = materialize(near, "home_shards")
    reached = near.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    away = asked.join(reached, F.col("id") == F.col("query_id"), "left")
    away = away.selectExpr("id", "vector", "home", "coalesce(cast(least as double), double('-infinity')) as kth")
    away = _add_column(away, "cells array<long>", open_cells).withColumn("cell", F.explode("cells")).join(shards, "cell")
    away = away.withColumn("shard", F.explode(F.expr("sequence(first, first + parts - 1)"))).where("shard <> home")
    rest = _search(away.select("id", "vector", "kth", "shard"), points, k, width)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
