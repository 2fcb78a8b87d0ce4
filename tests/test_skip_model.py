"""The skip model beats the base rate on held-out plays."""

from __future__ import annotations

import math
import random

from sparkmill.operators import listens as L


def test_skip_model_beats_base_rate(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        user, track = rng.randrange(200), rng.randrange(60)
        p = 0.85 if track % 3 == 0 else 0.15
        skipped = "1" if rng.random() < p else "0"
        rows.append((f"log-{i % 7}", i * 20, user, track, "0", str(rng.randrange(2)), skipped))
    plays = spark.createDataFrame(rows, "src_file string, byte_pos bigint, user_id bigint, track_id bigint, "
                                        "is_shared string, radio string, is_skipped string")
    scored = L.skip_likelihood_model(plays).collect()
    assert len(scored) > 600
    labels = [1.0 if r["is_skipped"] == "1" else 0.0 for r in scored]
    base = sum(labels) / len(labels)

    def log_loss(ps):
        return -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in zip(labels, ps)) / len(labels)

    model = log_loss([min(max(r["p_skip"], 1e-6), 1 - 1e-6) for r in scored])
    assert model < 0.8 * log_loss([base] * len(labels))
