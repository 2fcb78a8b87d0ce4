"""Streaming reports equal their batch versions across restarts and late files."""

from __future__ import annotations

import os

from conftest import line_table, rows_of
from sparkmill.operators import graph as G
from sparkmill.operators import text as T
from sparkmill.sources import records as REC
from sparkmill.streaming import components as SC
from sparkmill.streaming import reports as SR
from sparkmill.streaming.common import compact, read_line_stream


def _deliver(spark, folder, lines, src_file):
    line_table(spark, lines, src_file=src_file).write.mode("append").parquet(os.path.join(folder, "in"))


def _drain(starter, spark, folder, *outs):
    q = starter(read_line_stream(spark, os.path.join(folder, "in"), 1), *outs, available_now=True)
    q.awaitTermination()


def test_word_count_stream_survives_restart(spark, scratch):
    first = ["a b a", "", "c"]
    second = ["b b", "a\td"]
    outs = (os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    _deliver(spark, scratch, first, "f1.txt")
    _drain(SR.start_word_count, spark, scratch, *outs)
    _deliver(spark, scratch, second, "f2.txt")
    _drain(SR.start_word_count, spark, scratch, *outs)
    _drain(SR.start_word_count, spark, scratch, *outs)
    got = rows_of(SR.read_word_count(spark, outs[0]))
    assert got == rows_of(T.word_count(line_table(spark, first + second)))


def test_compacted_results_read_the_same(spark, scratch):
    waves = [["a b", "c"], ["a a"], ["d b"]]
    outs = (os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    for i, wave in enumerate(waves):
        _deliver(spark, scratch, wave, f"f{i}.txt")
        _drain(SR.start_word_count, spark, scratch, *outs)
        if i == 1:
            assert compact(spark, outs[0], ["word"], "word string, n bigint") is not None
    got = rows_of(SR.read_word_count(spark, outs[0]))
    assert got == rows_of(T.word_count(line_table(spark, [x for w in waves for x in w])))


def test_listeners_stream_ignores_resent_lines(spark, scratch):
    outs = (os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    _deliver(spark, scratch, ["1|7|0|0|0", "2|7|0|0|0", "bad"], "f1.log")
    _drain(SR.start_unique_listeners, spark, scratch, *outs)
    _deliver(spark, scratch, ["1|7|0|0|0", "1|7|0|0|1", "3|8|0|0|0"], "f2.log")
    _drain(SR.start_unique_listeners, spark, scratch, *outs)
    assert rows_of(SR.read_unique_listeners(spark, outs[0])) == [(7, 2), (8, 1)]


def test_heavy_callers_stream_counts_late_files(spark, scratch):
    outs = (os.path.join(scratch, "result"), os.path.join(scratch, "ckpt"))
    _deliver(spark, scratch, ["a|x|2024-01-02 10:00:00|2024-01-02 10:40:00|1"], "20240102.cdr")
    _drain(SR.start_heavy_callers, spark, scratch, *outs)
    assert rows_of(SR.read_heavy_callers(spark, outs[0])) == []
    _deliver(spark, scratch, ["a|x|2024-01-01 10:00:00|2024-01-01 10:30:00|1"], "20240101.cdr")
    _drain(SR.start_heavy_callers, spark, scratch, *outs)
    assert rows_of(SR.read_heavy_callers(spark, outs[0])) == [("a", 70)]


def test_incremental_components_merge_across_batches(spark, scratch):
    waves = [["1 2", "3 4"], ["5 6", "x y"], ["2 3", "6 7 8"]]
    labels_dir, ckpt = os.path.join(scratch, "labels"), os.path.join(scratch, "ckpt")
    for i, wave in enumerate(waves):
        _deliver(spark, scratch, wave, f"adj-{i}.txt")
        q = SC.start_incremental_components(read_line_stream(spark, os.path.join(scratch, "in"), 1),
                                            labels_dir, ckpt)
        q.awaitTermination()
    got = rows_of(SC.read_components(spark, labels_dir))
    acc = REC.parse_adjacency(line_table(spark, [x for w in waves for x in w])).accepted
    want = rows_of(G.connected_components(G.vertex_ids(acc), G.adjacency_edges(acc)))
    assert got == want == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 5), (8, 5)]
