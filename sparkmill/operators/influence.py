"""Standing in a network: PageRank with weighted links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.graph import NotConverged, checkpoint_root
from sparkmill.operators.skew import by_shuffle

# Share of a score that is passed on along links; the rest is dealt out evenly.
DAMPING = 0.85
# Largest relative error of a score.
TOLERANCE = 1e-4
# At most about 250 rounds are needed for ten thousand million members.
MAX_ROUNDS = 300
# Links of one sender that are handled together; those of larger senders are split.
SENDER_BLOCK = 100_000


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
              max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``id, score``: PageRank of everyone in ``links`` (``src, dst``, one row per contact).

    A sender's score is passed on in proportion to its contacts with others; contacts with oneself only make
    a member appear.  Members that contact nobody else pass theirs on to all alike.  Scores sum to 1.

    Each round changes the scores by some total; the rounds that are left can add at most
    ``damping / (1 - damping)`` times as much.  They end once that is within ``tolerance`` of the least score
    possible, so every score is that exact.  Raises :class:`NotConverged` at ``max_rounds``.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/influence-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    weighted = stored(links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")), "weights")
    ids = weighted.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sent = weighted.filter("src <> dst").groupBy(F.col("src").alias("id")).agg(
        F.sum("w").alias("sent"), F.ceil(F.count(F.lit(1)) / SENDER_BLOCK).alias("parts"))
    n = ids.count()
    if not n:
        return ids.withColumn("score", F.lit(0.0))
    members = stored(ids.join(by_shuffle(sent), "id", "left").select("id", "sent", F.coalesce("parts", F.lit(1)).alias("parts")), "members")
    part = F.pmod(F.xxhash64("dst"), F.col("parts")).alias("part")
    shares = stored(weighted.filter("src <> dst").join(by_shuffle(members.select(F.col("id").alias("src"), "sent", "parts")), "src")
                    .select("src", "dst", part, (F.col("w") / F.col("sent")).alias("share")), "shares")
    scores = members.select("id", F.col("sent").isNull().alias("idle"), "parts", F.lit(1.0 / n).alias("score"))
    idle = scores.agg(F.sum(F.when(F.col("idle"), F.col("score")))).first()[0] or 0.0
    for turn in range(max_rounds):
        even = (1 - damping) / n + damping * idle / n
        scores = stored(_next_scores(scores, shares, even, damping), f"round={turn}")
        moved, idle = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))),
                                 F.coalesce(F.sum(F.when(F.col("idle"), F.col("score"))), F.lit(0.0))).first()
        if moved * damping / (1 - damping) <= tolerance * (1 - damping) / n:
            return scores.select("id", "score")
    raise NotConverged(f"scores still changing after {max_rounds} rounds")


def _next_scores(scores: DataFrame, shares: DataFrame, even: float, damping: float) -> DataFrame:
    """Scores after one round: ``even`` for everyone, and what others pass on.  ``before`` holds the old ones."""
    senders = scores.filter("not idle").select(
        F.col("id").alias("src"), "score", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    passed = shares.join(by_shuffle(senders), ["src", "part"]).groupBy(F.col("dst").alias("id")).agg(
        F.sum(F.col("share") * F.col("score")).alias("passed"))
    return scores.join(by_shuffle(passed), "id", "left").select(
        "id", "idle", "parts", (F.lit(even) + damping * F.coalesce("passed", F.lit(0.0))).alias("score"),
        F.col("score").alias("before"))
