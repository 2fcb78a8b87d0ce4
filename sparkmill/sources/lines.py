"""Line tables: one row per line of a delivered text file.

A line table has the columns ``src_file`` (path of the file), ``byte_pos``
(offset of the line's first byte, UTF-8) and ``value`` (the line without
its terminator).  Feeds arrive either already loaded as Parquet line tables
or as raw text files; both readers return the same shape.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmill.operators.positions import BLOCK_BYTES, running_before

# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines of a whole file that are passed on together.
BLOCK_LINES = 1 << 16

LINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), False),
    T.StructField("byte_pos", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``src_file``, ``byte_pos``, ``value``)."""
    return spark.read.parquet(path).select("src_file", "byte_pos", "value")


def _plain_path(uri: Column, root: str | None) -> Column:
    """The path that a file URI names, without its escapes, relative to ``root`` when given."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    if root is None:
        return path
    folder = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).strip("/") + "/"
    inside = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*", "/")
    return F.when(inside.startswith(folder), F.substring(inside, len(folder) + 1, 1 << 30)).otherwise(path)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Line table of whole files given as ``src_file, content``.

    Only line feeds end a line.  Text after the last one is a line too, unless it is empty, so an empty
    or null content gives no line.  A file is one row here, so its lines are cut where it is, with no shuffle.
    """
    return files.select("src_file", "content").mapInArrow(_cut_lines, LINE_SCHEMA)


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of the files in Arrow batches of ``src_file, content``."""
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            text = np.frombuffer(content.as_buffer() or b"", np.uint8)
            ends = np.flatnonzero(text == ord("\n"))
            starts = np.append(0, ends + 1)
            if starts[-1] == len(text):
                starts = starts[:-1]
            else:
                ends = np.append(ends, len(text))
            for first in range(0, len(starts), BLOCK_LINES):
                start, end = starts[first:first + BLOCK_LINES], ends[first:first + BLOCK_LINES]
                part = text[start[0]:end[-1]]
                bounds = np.append(0, np.cumsum(end - start)).astype(np.int32)
                values = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(part[part != ord("\n")]))
                yield pa.RecordBatch.from_arrays([pa.repeat(name.as_py(), len(start)), pa.array(start, pa.int64()), values],
                                                 ["src_file", "byte_pos", "value"])


def read_text_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Read raw text files (``\\n``-terminated, UTF-8) of a folder and its subfolders into a line table.

    ``src_file`` is the file's path, relative to ``root`` when given.  A
    line's byte offset is the sum of the UTF-8 sizes (plus one terminator
    byte) of the lines before it in its file.  Line order inside a file is
    (split start, scan order within the split); the running sum is computed
    per split by :func:`running_before`, so one large file is still spread
    over tasks.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select("value",
                   _plain_path(F.col("_metadata.file_path"), root).alias("src_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    sizes = F.octet_length(F.encode("value", "UTF-8")) + 1
    out = running_before(raw, ["src_file"], F.col("_block"), ["_block", "_seq"], sizes, "byte_pos")
    return out.select("src_file", "byte_pos", "value")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Number every line within its file by byte offset, and measure it.

    Returns ``src_file, line_no, value, n_bytes``.  Blank lines are kept and
    numbered; ``line_no`` is 1-based and gap-free within a file.
    """
    block = F.floor(F.col("byte_pos") / F.lit(BLOCK_BYTES))
    numbered = running_before(lines, ["src_file"], block, ["byte_pos"], F.lit(1), "_before")
    return numbered.select(
        "src_file",
        (F.col("_before") + 1).cast("bigint").alias("line_no"),
        "value",
        F.octet_length(F.encode("value", "UTF-8")).cast("bigint").alias("n_bytes"),
    )
