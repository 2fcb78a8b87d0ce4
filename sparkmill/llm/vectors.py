"""Exact inner-product search by ball trees, one per shard.

A ball's centre and radius bound the inner product of a query with all points
inside it.  Nodes are visited by that bound, and one that can't reach a
query's current k-th score is skipped.  The k-th scores found in a first shard
are shared with all others as a starting limit.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.store import saved

LEAF = 128

#: Vectors in a shard, and queries that are searched together.
SHARD, BLOCK = 16_384, 4_096


class BallTree:
    """A tree over integer vectors; leaves are runs of consecutive rows."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order, self.nodes = [], []
        self._build(points.astype(np.float64), np.arange(len(points)))
        order = np.concatenate(self.order)
        self.ids, self.points = ids[order], points[order]
        del self.order

    def _build(self, points: np.ndarray, rows: np.ndarray) -> int:
        own, at, begin = points[rows], len(self.nodes), sum(map(len, self.order))
        centre = own.mean(0)
        away = ((own - centre) ** 2).sum(1)
        self.nodes.append(None)
        children = ()
        if len(rows) > LEAF and away.max() > 0:
            far = own[away.argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            side = own @ (other - far)
            half = np.argpartition(side, len(rows) // 2)
            children = (self._build(points, rows[half[:len(rows) // 2]]), self._build(points, rows[half[len(rows) // 2:]]))
        else:
            self.order.append(rows)
        self.nodes[at] = (centre, float(np.sqrt(away.max())), begin, begin + len(rows), children)
        return at

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query numbers, row ids and scores of the best ``k`` rows that reach each query's ``floor``."""
        exact = np.abs(queries).max(initial=0).astype(float) * np.abs(self.points).max() * queries.shape[1] < 2 ** 53
        kind = np.float64 if exact else np.int64
        points, asked, norm = self.points.astype(kind), queries.astype(kind), np.linalg.norm(queries.astype(float), axis=1)
        best = np.full((len(ids), k), np.iinfo(np.int64).min)
        found, limit = np.zeros((len(ids), k), np.int64), floor.copy()

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            reach = queries[who] @ centre + norm[who] * radius
            return reach + 1e-6 * np.abs(reach) + 1

        def visit(node: int, who: np.ndarray) -> None:
            who = who[bound(node, who) >= limit[who]]
            if not len(who):
                return
            *_, begin, end, children = self.nodes[node]
            if children:
                left, right = children
                first = bound(left, who) >= bound(right, who)
                for child, some in ((left, who[first]), (right, who[~first]), (right, who[first]), (left, who[~first])):
                    visit(child, some)
                return
            scores = (asked[who] @ points[begin:end].T).astype(np.int64)
            own = self.ids[None, begin:end] == ids[who, None]
            reached = ((scores >= limit[who, None]) & ~own).any(1)
            who, scores, own = who[reached], scores[reached], own[reached]
            scores[own] = np.iinfo(np.int64).min
            both = np.concatenate([best[who], scores], 1)
            rows = np.concatenate([found[who], np.broadcast_to(self.ids[begin:end], scores.shape)], 1)
            top = np.lexsort((rows, ~both))[:, :k]
            best[who], found[who] = np.take_along_axis(both, top, 1), np.take_along_axis(rows, top, 1)
            limit[who] = np.maximum(limit[who], best[who, -1])

        visit(0, np.arange(len(ids)))
        query, place = np.nonzero(best > np.iinfo(np.int64).min)
        return query, found[query, place], best[query, place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of highest inner product.

    Both tables have ``vec_id`` and ``vector`` (array of long); nulls must be
    gone.  A query's own id is no answer, ties go to the smaller id, and
    vectors of other lengths are not compared.  Every query is compared with
    every shard; queries travel in blocks.  Empty tables give an empty result.
    """
    def build(shard: pa.Table) -> pa.Table:
        tree = BallTree(shard.column("vec_id").to_numpy(), _matrix(shard.column("vector")))
        return pa.table({"size": shard.column("size")[:1], "shard": shard.column("shard")[:1],
                         "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def gather(block: pa.Table) -> pa.Table:
        return pa.table({"size": block.column("size")[:1], "block": block.column("block")[:1],
                         "ids": pa.array([block.column("vec_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                         "asked": pa.array([_matrix(block.column("vector")).tobytes()], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                floor = np.frombuffer(row["floor"], np.int64) if row["floor"] else np.full(len(ids), np.iinfo(np.int64).min)
                query, found, score = pickle.loads(row["tree"]).search(
                    ids, np.frombuffer(row["asked"], np.int64).reshape(len(ids), -1), k, floor)
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                floor = np.full(len(ids), np.iinfo(np.int64).min)
                query, _, score = pickle.loads(row["tree"]).search(
                    ids, np.frombuffer(row["asked"], np.int64).reshape(len(ids), -1), k, floor)
                full = np.flatnonzero(np.bincount(query, minlength=len(ids)) == k)
                worst = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(worst, query, score)
                floor[full] = worst[full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]], t) for c, t in (("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()),
                                                        ("asked", pa.binary()))] + [pa.array([floor.tobytes()], pa.binary())],
                    ["size", "block", "ids", "asked", "floor"])

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    shards, blocks = max(1, -(-vectors.count() // SHARD)), max(1, -(-queries.count() // BLOCK))
    size = F.size("vector").alias("size")
    trees = saved(vectors.filter(F.size("vector") > 0).select(size, part(shards).alias("shard"), "vec_id", "vector")
                  .groupBy("size", "shard").applyInArrow(build, "size int, shard long, tree binary"), "ball-trees")
    asked = (queries.filter(F.size("vector") > 0).select(size, part(blocks).alias("block"), "vec_id", "vector")
             .groupBy("size", "block").applyInArrow(gather, "size int, block long, ids binary, asked binary"))
    first = trees.groupBy("size").agg(F.min("shard").alias("shard"))
    asked = saved(asked.join(trees.join(first, ["size", "shard"]), "size")
                  .mapInArrow(limits, "size int, block long, ids binary, asked binary, floor binary"), "query-blocks")
    every = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = every.join(asked, ["size", "block"]).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
