"""Listening-log reports: listeners per track, play statistics, co-listening
and a skip model.

Distinct-listener counts shuffle on ``(track, user)`` first, so a hot track
is spread over many reducers before its per-track count is merged from
partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.ranking import top_k
from sparkmill.operators.states import distinct_rows, marks, summarize
from sparkmill.sources.records import parse_listen_log

# Relative standard deviation of the HyperLogLog++ listener estimate; the
# allowed 5% error is five standard deviations.
LISTENER_RSD = 0.01
# Minimum shared listeners for a reported pair of tracks.
CO_LISTENING_MIN_SHARED = 25
# Popular tracks are dealt into blocks of about this many; a task counts the pairs of two blocks in a table of 64 MB.
CO_LISTENING_BLOCK = 4096
# Pairs that one task forms, about, and those it counts at a time.
CO_LISTENING_TASK_PAIRS = 8_000_000
CO_LISTENING_CHUNK = 2_000_000
# Played tracks and related tracks that meet in one task, about, when tracks are recommended.
RECOMMEND_PLAYED = 12_000_000
RECOMMEND_RELATED = 6_000_000


def valid_plays(lines: DataFrame) -> DataFrame:
    """Valid listening records (``src_file, byte_pos, user_id, track_id, flags``)."""
    return parse_listen_log(lines).accepted


def invalid_record_count(lines: DataFrame) -> DataFrame:
    """``invalid``: number of lines that are not valid listening records."""
    return parse_listen_log(lines).rejected.agg(F.count(F.lit(1)).alias("invalid"))


def unique_listeners(plays: DataFrame) -> DataFrame:
    """``track_id, listeners``: exact distinct users per track."""
    if not marks(plays):
        return plays.groupBy("track_id").agg(F.count_distinct("user_id").alias("listeners"))
    listeners = distinct_rows(plays, ["track_id", "user_id"])
    return summarize(listeners, ["track_id"], lambda own: F.count(own(F.col("user_id"))), "listeners")


def unique_listeners_approx(plays: DataFrame, rsd: float = LISTENER_RSD) -> DataFrame:
    """``track_id, listeners_est``: HyperLogLog++ estimate of distinct users."""
    return plays.groupBy("track_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_est"))


def top_tracks_by_listeners(listeners: DataFrame, k: int = 20) -> DataFrame:
    """``rank, track_id, listeners``: most listeners first, ties by track id."""
    ranked = top_k(listeners, [F.col("listeners").desc(), F.col("track_id")], k)
    return ranked.select(F.col("rank").cast("int"), "track_id", "listeners")


def _flag(name: str):
    return F.col(name) == F.lit("1")


def track_play_stats(plays: DataFrame) -> DataFrame:
    """Per track: plays, distinct listeners, skipped, radio and shared plays."""
    return plays.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_if(_flag("is_skipped")).alias("skips"),
        F.count_if(_flag("radio")).alias("radio_plays"),
        F.count_if(_flag("is_shared")).alias("shared_plays")).withColumn(
        "skip_rate", F.col("skips") / F.col("plays"))


def user_track_plays(plays: DataFrame) -> DataFrame:
    """``user_id, track_id, plays, skips`` per pair that occurs."""
    return plays.groupBy("user_id", "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(_flag("is_skipped")).alias("skips"))


def repeat_listeners(plays: DataFrame, min_plays: int = 2) -> DataFrame:
    """``track_id, repeat_listeners``: users with ``min_plays`` unskipped plays."""
    unskipped = plays.filter(~F.coalesce(_flag("is_skipped"), F.lit(False)))
    per_user = unskipped.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_user.filter(F.col("c") >= min_plays).groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("repeat_listeners")))


def track_co_listening(plays: DataFrame, min_shared: int = CO_LISTENING_MIN_SHARED,
                       block: int = CO_LISTENING_BLOCK) -> DataFrame:
    """``track_a, track_b, shared``: track pairs with at least ``min_shared``
    common listeners (``track_a < track_b``).

    Exact.  Only tracks with ``min_shared`` listeners can qualify, so others
    are dropped first.  The rest is dealt into blocks of about ``block`` tracks.
    For every two blocks, one group receives what each user played of both and
    counts all pairs, so lists of tracks are shuffled, never the far more
    numerous pairs, and a group's counts take the same memory for any log.
    """
    # Every later step reads the distinct (user, track) table several times; a
    # reliable checkpoint in the shared checkpoint folder computes it once
    # instead of re-reading and re-parsing the whole log for each use.
    listened = plays.select("user_id", "track_id").distinct().checkpoint()
    return _co_listening(listened, _listeners(listened), min_shared, block).select("track_a", "track_b", "shared")


def _listeners(listened: DataFrame) -> DataFrame:
    """``track_id, n``: users per track in a table of distinct users and tracks."""
    return listened.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))


def _co_listening(listened: DataFrame, listeners: DataFrame, min_shared: int, block: int = CO_LISTENING_BLOCK) -> DataFrame:
    """:func:`track_co_listening` of a stored table of distinct users and tracks, and its :func:`_listeners`.

    Each pair also has ``n`` and ``m``, the listeners of either track.
    """
    popular = listeners.filter(F.col("n") >= min_shared).checkpoint()
    b = F.pmod(F.xxhash64("track_id"), F.lit(ceil(popular.count() / block) or 1)).cast("int")
    place = F.row_number().over(Window.partitionBy("b").orderBy("track_id")) - 1
    tracks = popular.select("track_id", "n", b.alias("b")).withColumn("i", place).checkpoint()
    side = 1 + (tracks.agg(F.max("i")).first()[0] or 0)
    blocks = (listened.join(tracks, "track_id").groupBy("user_id", "b")
              .agg(F.collect_list("i").alias("tracks")).checkpoint())
    degree = blocks.groupBy("user_id").agg(F.sum(F.size("tracks")).alias("d"))
    pairs = degree.agg(F.sum(F.col("d") * F.col("d") / 2)).first()[0] or 0
    by_user = blocks.repartition("user_id")  # Both sides of the join share this shuffle.
    others = by_user.select("user_id", F.col("b").alias("other"), F.col("tracks").alias("others"))
    met = (by_user.join(others, "user_id").filter(F.col("b") <= F.col("other")).select("b", "other", "tracks", "others")
           .repartition(ceil(pairs / CO_LISTENING_TASK_PAIRS) or 1, "b", "other"))
    counted = met.groupBy("b", "other").applyInArrow(
        _pair_counter(side, min_shared), "b int, i int, other int, j int, shared long")
    first = tracks.select("b", "i", F.col("track_id").alias("x"), "n")
    second = tracks.select(F.col("b").alias("other"), F.col("i").alias("j"), F.col("track_id").alias("y"), F.col("n").alias("m"))
    return (counted.join(first, ["b", "i"]).join(second, ["other", "j"])
            .select(F.least("x", "y").alias("track_a"), F.greatest("x", "y").alias("track_b"), "shared", "n", "m"))


def _pair_counter(side: int, min_shared: int):
    """A function that counts in how many rows a track of ``tracks`` meets one of ``others``.

    Tracks are numbers below ``side``, each at most once in a list.
    """
    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b, other = (k.as_py() for k in key)
        shared = np.zeros((side, side), np.int32)
        for batch in batches:
            left, right = batch.column("tracks"), batch.column("others")
            m, n = (pc.list_value_length(c).to_numpy().astype(np.int64) for c in (left, right))
            left, right = left.flatten().to_numpy(), right.flatten().to_numpy()
            first, second, size = np.cumsum(m) - m, np.cumsum(n) - n, m * n
            long = size > 1024
            for r in np.flatnonzero(long).tolist():
                shared[left[first[r]:first[r] + m[r], None], right[second[r]:second[r] + n[r]]] += 1
            first, second, n, size = (x[~long] for x in (first, second, n, size))
            ends, start = np.cumsum(size), 0
            while start < len(size):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CO_LISTENING_CHUNK, "right")))
                row = np.repeat(np.arange(start, stop), size[start:stop])
                at = np.arange(done, ends[stop - 1]) - (ends - size)[row]
                np.add.at(shared.reshape(-1), left[first[row] + at // n[row]].astype(np.int64) * side
                          + right[second[row] + at % n[row]], 1)
                start = stop
        for start in range(0, side, 256):
            i, j = np.nonzero(shared[start:start + 256] >= min_shared)
            i += start
            if b == other:  # both lists are the same, so each pair was counted in either order
                i, j = i[i < j], j[i < j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), b, np.int32)), pa.array(i.astype(np.int32)), pa.array(np.full(len(i), other, np.int32)),
                 pa.array(j.astype(np.int32)), pa.array(shared[i, j].astype(np.int64))], ["b", "i", "other", "j", "shared"])
    return count


def track_recommendations(plays: DataFrame, k: int = 10, min_shared: int = CO_LISTENING_MIN_SHARED) -> DataFrame:
    """``user_id, rank, track_id, score``: up to ``k`` tracks that each user never played.

    A track scores by its largest similarity with a track that the user played: their common
    listeners as a share of all listeners of either, if there are at least ``min_shared``.  Ties go to smaller ids.

    Each played track proposes its closest ``k`` that the user never played; further ones have these before
    them.  That is decided where a group of users meets a part of the related tracks, so proposals that
    come to nothing are never shuffled.
    """
    listened = plays.select("user_id", "track_id").distinct().checkpoint()
    similarity = F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))
    pairs = (_co_listening(listened, _listeners(listened), min_shared)
             .select("track_a", "track_b", (-similarity).alias("less")).checkpoint())
    both = (pairs.select(F.col("track_a").alias("track_id"), F.col("track_b").alias("other"), "less")
            .unionByName(pairs.select(F.col("track_b").alias("track_id"), F.col("track_a").alias("other"), "less")))
    related = (both.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("less", "other"))).alias("related"))
               .select("track_id", "related.less", "related.other").checkpoint())
    played = (listened.join(related.select("track_id"), "track_id", "left_semi")
              .groupBy("user_id").agg(F.collect_list("track_id").alias("tracks")).checkpoint())
    groups = _shares(played, "tracks", RECOMMEND_PLAYED)
    parts = _shares(related, "other", RECOMMEND_RELATED)
    wanted = F.array_distinct(F.transform("tracks", lambda t: F.pmod(F.xxhash64(t), F.lit(parts))))
    users = played.select(F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("g"), F.explode(wanted).alias("p"), "user_id", "tracks")
    near = related.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("g"),
                          F.pmod(F.xxhash64("track_id"), F.lit(parts)).alias("p"), "track_id", "less", "other")
    found = (users.groupBy("g", "p").cogroup(near.groupBy("g", "p"))
             .applyInArrow(_proposer(k), "user_id long, track_id long, less double")
             .repartition("user_id").groupBy("user_id", "track_id").agg((-F.min("less")).alias("score")))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "track_id"))
    return found.select("user_id", rank.alias("rank"), "track_id", "score").filter(F.col("rank") <= k)


def _shares(table: DataFrame, lists: str, size: int) -> int:
    """How many parts of about ``size`` list elements a table has."""
    return ceil((table.agg(F.sum(F.size(lists))).first()[0] or 0) / size) or 1


def _proposer(k: int):
    """A function that gives the ``k`` best tracks for each user, by some of the tracks they played at a time."""
    def propose(users: pa.Table, near: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(users) and len(near):
            d, m = (pc.list_value_length(c).to_numpy().astype(np.int64) for c in (users["tracks"], near["other"]))
            own, less = pc.list_flatten(users["tracks"]).to_numpy(), pc.list_flatten(near["less"]).to_numpy()
            ids, other = np.unique(pc.list_flatten(near["other"]).to_numpy(), return_inverse=True)
            user, names = np.repeat(np.arange(len(d)), d), users["user_id"].to_numpy()
            at, known = _places(ids, own)
            played = np.append(np.sort(user[known] * len(ids) + at[known]), np.iinfo(np.int64).max)
            tracks = near["track_id"].to_numpy()
            order = np.argsort(tracks)
            at, known = _places(tracks[order], own)
            row, user = order[at[known]], user[known]
            # Of the tracks a user played, no more can stand in a list than they played.
            n, begin = np.minimum(m[row], d[user] + k), (np.cumsum(m) - m)[row]
            ends, start = np.cumsum(n), 0
            while start < len(n):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + CO_LISTENING_CHUNK, "right")))
                size, first = n[start:stop], (ends - n)[start:stop] - done
                at = np.arange(ends[stop - 1] - done) + np.repeat(begin[start:stop] - first, size)
                pair = np.repeat(user[start:stop] * len(ids), size) + other[at]
                new = played[np.searchsorted(played, pair)] != pair
                nth = np.cumsum(new)
                new &= nth - np.repeat((nth - new)[first], size) <= k
                pair, score = pair[new], less[at[new]]
                order = np.lexsort((score, pair))
                order = order[_new_values(pair[order])]
                order = order[np.lexsort((pair[order], score[order], pair[order] // len(ids)))]
                who = pair[order] // len(ids)
                begins = np.flatnonzero(_new_values(who))
                best = np.arange(len(who)) - np.repeat(begins, np.diff(np.append(begins, len(who)))) < k
                found.append((names[who[best]], ids[pair[order[best]] % len(ids)], score[order[best]]))
                start = stop
        return pa.table(dict(zip(("user_id", "track_id", "less"), map(np.concatenate, zip(*found)))))
    return propose


def _places(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in sorted ``values``, and whether it does."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _new_values(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def listen_log_dedup(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, value, copies``: first delivery of each exact line."""
    firsts = lines.groupBy("value").agg(
        F.min(F.struct("src_file", "byte_pos")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return firsts.select("first.src_file", "first.byte_pos", "value", "copies")


# Plays whose hash bucket (of 100) falls below this are held out for scoring.
HOLDOUT_PERCENT = 20
# Pseudo-count pulling per-user and per-track skip rates towards the mean.
SMOOTHING_PLAYS = 10.0


def _holdout(plays: DataFrame, percent: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("src_file", "byte_pos"), F.lit(100))
    return plays.withColumn("held_out", bucket < percent).withColumn(
        "label", F.coalesce(_flag("is_skipped"), F.lit(False)).cast("double"))


def _rates(train: DataFrame, key: str, prior: float, m: float) -> DataFrame:
    return train.groupBy(key).agg(
        ((F.sum("label") + F.lit(prior * m)) / (F.count(F.lit(1)) + F.lit(m))).alias(f"{key}_rate"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias(f"{key}_plays"))


def skip_likelihood_model(plays: DataFrame, holdout_percent: int = HOLDOUT_PERCENT,
                          smoothing: float = SMOOTHING_PLAYS) -> DataFrame:
    """Score held-out plays with a learned probability of being skipped.

    Plays are split deterministically by a hash of their line position.  On
    the training share the model learns smoothed per-user and per-track skip
    rates (target encoding, computed by aggregation), then fits a logistic
    regression over those rates, play counts and the radio and shared flags
    with Spark ML (distributed gradient aggregation).  Returns the held-out
    plays: ``src_file, byte_pos, user_id, track_id, is_skipped, p_skip``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = _holdout(plays, holdout_percent)
    train = split.filter(~F.col("held_out"))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    users = _rates(train, "user_id", prior, smoothing)
    tracks = _rates(train, "track_id", prior, smoothing)

    def features(df: DataFrame) -> DataFrame:
        return (df.join(users, "user_id", "left").join(tracks, "track_id", "left")
                .fillna({"user_id_rate": prior, "track_id_rate": prior,
                         "user_id_plays": 0.0, "track_id_plays": 0.0})
                .withColumn("radio_on", _flag("radio").cast("double"))
                .withColumn("shared_on", _flag("is_shared").cast("double")))

    cols = ["user_id_rate", "track_id_rate", "user_id_plays", "track_id_plays", "radio_on", "shared_on"]
    assemble = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(maxIter=25, regParam=1e-4, labelCol="label").fit(
        assemble.transform(features(train)))
    held = assemble.transform(features(split.filter(F.col("held_out"))))
    scored = model.transform(held)
    return scored.select("src_file", "byte_pos", "user_id", "track_id", "is_skipped",
                         vector_to_array("probability")[1].alias("p_skip"))
