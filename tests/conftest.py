"""Shared fixtures: one local Spark session and helpers to build line tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[*]")
               .appName("sparkmill-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.executorEnv.PYTHONPATH", str(ROOT)))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="sparkmill-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="sparkmill-test-")


def line_table(spark, lines: list[str], src_file: str = "in/file-0.txt", files: int = 1):
    """Line table of the given lines; ``files`` > 1 deals them round-robin into
    several files, each with byte offsets counted from its own start."""
    rows = []
    offsets = [0] * files
    for i, text in enumerate(lines):
        f = i % files
        name = src_file if files == 1 else src_file.replace("0", str(f), 1)
        rows.append((name, offsets[f], text))
        offsets[f] += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "src_file string, byte_pos bigint, value string")


def rows_of(df, *cols):
    """Sorted tuples of a DataFrame's rows (optionally of some columns)."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())
