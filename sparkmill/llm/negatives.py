"""Hard negatives of vectors, found by coordinate pruning in length buckets.

An inner product that reaches a wanted score bounds the angle between two
vectors of known length, and the angle bounds every coordinate (Teflioudi,
Gemulla and Mykytiuk, "LEMP: Fast retrieval of large entries in a matrix
product", SIGMOD 2015).  Vectors are bucketed by length, each bucket sorts its
rows by every coordinate, and only rows inside the feasible ranges of an
anchor's largest coordinates are multiplied with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.store import saved

#: Rows in a bucket, and anchors that meet a bucket in one task.
BUCKET, BLOCK = 16_384, 4_096

#: Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 4

#: Length classes per doubling of the squared length.
CLASSES = 4

_SLACK = 1e-9


class LengthBucket:
    """Rows of similar length, with a sorted list of every coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids, self.labels = ids, labels
        self.most = float(np.abs(points).max(initial=0)) * points.shape[1]
        self.points, self.exact = points.astype(np.float64), points
        length = np.linalg.norm(self.points, axis=1)
        self.longest, self.shortest = length.max(), length.min()
        unit = self.points / np.maximum(length, 1)[:, None]
        self.order = np.argsort(unit, axis=0).astype(np.int32).T.copy()
        self.values = np.take_along_axis(unit.T, self.order.astype(np.int64), 1)

    def reaching(self, anchor: np.ndarray, score: float) -> np.ndarray | slice:
        """Rows whose inner product with ``anchor`` may be at least ``score``."""
        length = np.linalg.norm(anchor)
        if not length or not self.longest:
            return slice(None) if score <= 0 else slice(0)
        cosine = score / (length * (self.longest if score > 0 else max(self.shortest, _SLACK)))
        if cosine > 1 + _SLACK:
            return slice(0)
        if cosine <= -1:
            return slice(None)
        own = anchor / length
        focus = np.argsort(-np.abs(own))[:FOCUS]
        apart, tilt = np.arccos(min(cosine, 1)), np.arccos(np.clip(own[focus], -1, 1))
        low, high = np.cos(np.minimum(tilt + apart, np.pi)) - _SLACK, np.cos(np.maximum(tilt - apart, 0)) + _SLACK
        ranges = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right"), f)
                  for f, a, b in zip(focus.tolist(), low, high)]
        ranges = [r for r in ranges if r[1] - r[0] < len(self.ids) // 2]
        if not ranges:
            return slice(None)
        inside = np.zeros(len(self.ids), np.int8)
        for a, b, f in ranges:
            inside[self.order[f, a:b]] += 1
        return np.flatnonzero(inside == len(ranges))

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products of some rows with ``anchor``."""
        if self.most * float(np.abs(anchor).max(initial=0)) < 2 ** 53:
            return (self.points[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.exact[rows] @ anchor


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to smaller ids."""
    if len(scores) > 8 * k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _per_width(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[LengthBucket, dict, np.ndarray]]:
    """Every anchor with the bucket of the rows that have as many components."""
    if not rows.num_rows or not anchors.num_rows:
        return
    of_rows, of_anchors = (np.array(t.column("width").to_numpy()) for t in (rows, anchors))
    for width in np.intersect1d(of_rows, of_anchors):
        own, asked = rows.filter(pa.array(of_rows == width)), anchors.filter(pa.array(of_anchors == width))
        bucket = LengthBucket(own.column("vec_id").to_numpy(), own.column("label").to_numpy(), _matrix(own.column("vector")))
        yield from zip([bucket] * len(asked), asked.drop(["vector"]).to_pylist(), _matrix(asked.column("vector")))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    Both tables have ``vec_id``, ``label`` and ``vector`` (array of long), without nulls.  An
    anchor's positives are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned that score at most as high as the positive,
    and at least ``percent`` of it: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Scores are inner products; ties go to smaller ids.

    An anchor's own id is no positive.  Rows that are repeated count once.  Rows with an empty vector,
    or with a number of components that no anchor has, take no part.  A positive with a negative score has no
    negatives.  Empty tables give an empty result.
    """
    columns = ["vec_id", F.col("label").cast("long").alias("label"), "vector", F.size("vector").alias("width")]
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    kind = F.floor(F.log2(square + 1) * CLASSES).cast("int")
    rows = vectors.filter(F.size("vector") > 0).select(*columns, kind.alias("kind"))
    # The exponent of a double bounds the number of length classes, however many rows there are.
    sizes = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    first, parts, total = {}, {}, 0
    for k in sorted(sizes, reverse=True):
        first[k], parts[k] = total, -(-sizes[k] // BUCKET)
        total += parts[k]
    asked = anchors.filter(F.size("vector") > 0).select(*columns)
    blocks = max(1, -(-asked.count() // BLOCK))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    of_kind = lambda values: F.create_map(*(F.lit(x) for pair in (values or {0: 1}).items() for x in pair))[F.col("kind")]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n, 1) - 1).cast("long")))
    buckets = saved(rows.withColumn("bucket", of_kind(first) + place(of_kind(parts))).drop("kind"), "length-buckets")
    buckets = buckets.withColumn("block", every(blocks))
    asked = asked.withColumn("block", place(F.lit(blocks)))

    def meet(own: DataFrame, task, schema: str) -> DataFrame:
        spread = own.withColumn("bucket", every(total))
        return (buckets.groupBy("bucket", "block").cogroup(spread.groupBy("bucket", "block")).applyInArrow(task, schema))

    def find_positives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        for bucket, anchor, vector in _per_width(rows, asked):
            same = np.flatnonzero((bucket.labels == anchor["label"]) & (bucket.ids != anchor["vec_id"]))
            # The best of a few rows set the score that others must reach.
            few = same[:64 * positives]
            near = bucket.scores(vector, few)
            if len(same) > len(few):
                may = bucket.reaching(vector, float(np.sort(near)[-positives]))
                mask = np.zeros(len(bucket.ids), bool)
                mask[may] = True
                few = same[mask[same]]
                near = bucket.scores(vector, few)
            # Repeated rows must not crowd out others.
            _, once = np.unique(np.stack([bucket.ids[few], near]), axis=1, return_index=True)
            few, near = few[once], near[once]
            found += [(anchor["vec_id"], int(bucket.ids[few[i]]), int(near[i])) for i in _best(near, bucket.ids[few], positives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        for bucket, anchor, vector in _per_width(rows, asked):
            may = bucket.reaching(vector, min(p["positive_score"] for p in anchor["positives"]) * percent / 100)
            ids, score = bucket.ids[may], bucket.scores(vector, may)
            other = bucket.labels[may] != anchor["label"]
            for positive, best in {(p["positive_id"], p["positive_score"]) for p in anchor["positives"]}:
                fit = np.flatnonzero(other & (score <= best) & (100 * score >= percent * best))
                _, once = np.unique(np.stack([ids[fit], score[fit]]), axis=1, return_index=True)
                fit = fit[once]
                found += [(anchor["vec_id"], positive, best, int(ids[fit[i]]), int(score[fit[i]]))
                          for i in _best(score[fit], ids[fit], negatives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def top(found: DataFrame, keys: list[str], score: str, id_: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), id_)
        return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    near = top(meet(asked, find_positives, "anchor_id long, positive_id long, positive_score long"),
               ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(saved(asked.join(near, "vec_id"), "anchors-with-positives"), find_negatives,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
