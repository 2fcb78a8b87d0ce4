"""Hard negatives against a plain ranking of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from sparkmill.llm import negatives
from sparkmill.llm.negatives import LengthBucket, mine_negatives

SCHEMA = "vec_id long, label long, vector array<long>, bucket string, rank int"


def plain(rows: list[tuple], anchors: list[tuple], percent: int) -> set[tuple]:
    found = set()
    for anchor, label, vector in anchors:
        scored = sorted({(-int(np.dot(v, vector)), i, own == label) for i, own, v in rows if len(v) == len(vector)})
        near = [(i, -s) for s, i, same in scored if same and i != anchor][:5]
        for positive, best in near:
            fit = [(i, -s) for s, i, same in scored if not same and percent * best <= -100 * s <= 100 * best][:5]
            found |= {(anchor, positive, rank, i, best, s) for rank, (i, s) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("percent", [50, 80])
def test_against_a_plain_ranking(spark, monkeypatch, percent):
    monkeypatch.setattr(negatives, "BUCKET", 100)
    monkeypatch.setattr(negatives, "BLOCK", 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 60, (12, 6))
    rows = [(i, int(i % 4 > 0) + i % 3, np.round((centres[i % 12] + rng.normal(0, 15, 6)) * 1.5 ** (i % 7)).astype(int).tolist())
            for i in range(700)]
    rows += [(i, i % 2, [5, -3, 0, 1, 2, 2]) for i in range(800, 840)]  # ties
    rows += [(900, 1, [0] * 6), (901, 0, []), (902, 1, [3, 4]), (903, 1, [4, 3]), (904, 0, [3, 3]), rows[0], rows[5]]
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] >= 900]
    table, asked = (spark.createDataFrame([(*r, "x", 1) for r in t], SCHEMA) for t in (rows, anchors))
    assert {tuple(r) for r in mine_negatives(table, asked, percent=percent).collect()} == plain(rows, anchors, percent)
    assert mine_negatives(table.limit(0), asked).count() == mine_negatives(table, asked.limit(0)).count() == 0


def test_feasible_ranges_keep_every_row_that_reaches_the_score():
    rng = np.random.default_rng(1)
    directions = rng.normal(0, 1, (3000, 5))
    points = np.round(directions / np.linalg.norm(directions, axis=1)[:, None] * rng.uniform(900, 1000, 3000)[:, None]).astype(int)
    bucket = LengthBucket(np.arange(3000), np.zeros(3000), points)
    left = {0.2: 0, 0.9: 0, 0.999: 0}
    for anchor in points[:50]:
        scores = points @ anchor
        for part in left:
            limit = np.quantile(scores, part)
            rows = np.arange(3000)[bucket.reaching(anchor, float(limit))]
            assert set(np.flatnonzero(scores >= limit)) <= set(rows)
            left[part] += len(rows) / 50
    assert left[0.999] < 300
