"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

LEAK = "which of these twelve invented questions asks for the colour of a paper moon"

#: Made up for the test: (doc_id, text, lang); only the marked rows may go.
ROWS = [
    (None, "a river runs slowly past the old mill in spring", "en"),
    (None, "nobody had opened the green door for many years", "en"),
    (7, "the baker sells warm bread before the sun is up", "en"),
    (7, "seven ships left the harbour on a windy morning", "en"),
    (7, f"so {LEAK} then", "en"),  # benchmark text
    (None, f"well {LEAK} again", "en"),  # benchmark text
    (9, "her brother repairs clocks and radios in the attic", "en"),
    (None, "her brother repairs clocks and radios in the attic", "en"),  # copy without id
    (7, "12 ... 7", None),  # no letters
    (None, None, None),  # no text
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(3)


def left(table) -> Counter:
    return Counter((r.doc_id, r.text) for r in table.collect())


def expected(*gone: int) -> Counter:
    return Counter((i, t) for k, (i, t, _) in enumerate(ROWS) if k not in gone)


def test_languages_are_judged_by_row(spark, docs):
    assert left(pipeline.known_language(spark, docs, "")) == expected(8, 9)


def test_documents_stay_where_no_language_is_labelled(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert left(pipeline.known_language(spark, unlabelled, "")) == expected(8, 9)


def test_near_duplicates_are_dropped_by_row(spark, docs):
    assert left(pipeline.one_of_each(spark, docs, "")) == expected(7)


def test_benchmark_text_is_dropped_by_row(spark, docs, scratch):
    spark.createDataFrame([("q1", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert left(pipeline.without_benchmarks(spark, docs, scratch)) == expected(4, 5)


def test_all_stages_keep_every_other_document(spark, docs, scratch):
    spark.createDataFrame([("q1", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = pipeline.run(spark, scratch).collect()
    assert Counter(r.doc_id for r in packed) == Counter([None, None, 7, 7, 9])


def test_stages_keep_columns_whose_names_operators_use(spark, docs, scratch):
    """A made-up passage that two documents share is cut; every extra column stays as it was."""
    shared = " ".join(f"shared{i}" for i in range(40))
    before, after = (" ".join(f"{own}{i}" for i in range(40)) for own in ("before", "after"))
    extra = [(20, f"{before} {shared}", "en"), (21, f"{shared} {after}", "en")]
    names = ["score", "lang_pred", "n_words", "n_removed", "kept_text", "others", "document", "node", "row"]
    table = docs.unionByName(spark.createDataFrame(extra, docs.schema)).select("*", *(F.lit(i).alias(n) for i, n in enumerate(names)))
    spark.createDataFrame([("q1", LEAK)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        table = stage(spark, table, scratch)
    rows = table.drop(pipeline.ROW).collect()
    assert {tuple(r)[3:] for r in rows} == {tuple(range(len(names)))}
    assert {r.doc_id: r.text for r in rows if r.doc_id and r.doc_id > 9} == {20: before, 21: after}
