"""Earlier results that can't be read stop a job; only missing ones count as none."""

from __future__ import annotations

from pathlib import Path

import pytest

from sparkmill.operators.pairs import average_salary, salary_stats_by_department
from sparkmill.streaming.common import compact, latest_by_key
from sparkmill.streaming.components import components_writer
from tests.conftest import line_table, rows_of

SCHEMA = "word string, n bigint"


def broken(folder: str) -> None:
    """A file that is no Parquet, made up for the test."""
    Path(folder).mkdir(parents=True)
    (Path(folder) / "part-0.parquet").write_bytes(b"no parquet at all, only text")


def test_component_labels(spark, scratch):
    components_writer(f"{scratch}/new")(line_table(spark, ["1 2"]), 0)
    assert rows_of(spark.read.parquet(f"{scratch}/new"), "id", "component") == [(1, 1), (2, 1)]
    broken(f"{scratch}/labels/batch_id=0")
    with pytest.raises(Exception, match="is not a Parquet file"):
        components_writer(f"{scratch}/labels")(line_table(spark, ["2 3"]), 1)
    assert not Path(f"{scratch}/labels/batch_id=1").exists()


def test_results_by_key(spark, scratch):
    assert latest_by_key(spark, f"{scratch}/none", ["word"], SCHEMA).count() == 0
    assert compact(spark, f"{scratch}/none", ["word"], SCHEMA) is None
    broken(f"{scratch}/result/batch_id=0")
    with pytest.raises(Exception, match="is not a Parquet file"):
        latest_by_key(spark, f"{scratch}/result", ["word"], SCHEMA).collect()
    spark.createDataFrame([("a", 1)], SCHEMA).write.parquet(f"{scratch}/good/batch_id=3")
    broken(f"{scratch}/good.compacted/upto=2")
    with pytest.raises(Exception, match="is not a Parquet file"):
        latest_by_key(spark, f"{scratch}/good", ["word"], SCHEMA).collect()


def test_very_large_salaries(spark):
    lines = line_table(spark, ["5,9e27,5,9e27", "6,0.1,6,0.2", "7,-9e27,7,1"])
    assert dict(rows_of(average_salary(lines))) == pytest.approx({"5": 9e27, "6": 0.15, "7": -4.5e27})
    assert salary_stats_by_department(lines).count() == 3
