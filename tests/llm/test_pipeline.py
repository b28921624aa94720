"""The corpus pipeline over stored tables, and its stages on odd rows."""

import os

import pytest

import corpus_pipeline
from tests.llm import brute
from tripledger.llm.ngram_join import keep_one_of_each_group


def test_one_document_of_each_group_stays(spark):
    # Made up for this test: copies, repeated rows, a repeated id with another text, and null ids.
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (3, "x"), (3, "x"), (4, "y"), (4, "a b c d e f"), (5, None), (5, None), (6, "")]
    rows += [(None, "a b c d e f"), (None, "z"), (None, "z")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, _gone string").repartition(3)
    kept = keep_one_of_each_group(docs).collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept)) == [(0, "z"), (1, "a b c d e f"), (3, "x"), (4, "y"), (5, ""), (6, "")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_stage_removes_what_it_should(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables in {folder}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, dict(docs.select("doc_id", "text").collect())
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for stage, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(function(spark, docs, folder), "stage")
        assert docs.columns == columns
        left = dict(docs.select("doc_id", "text").collect())
        gone = set(texts) - set(left)
        assert gone
        if stage == "near duplicates":
            groups = brute.near_duplicates(texts, 5, 80)
            assert set(left) == {i for i, (_, first) in groups.items() if i == first}
        elif stage == "benchmark decontamination":
            items = dict(spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect())
            assert gone == {i for i, (_, hit, _) in brute.contamination(texts, items, 10).items() if hit}
        else:
            wrong = [i for i in texts if i in labels and (i in left) != (labels[i].quality if "quality" in stage else not labels[i].toxic)]
            assert len(wrong) <= 0.05 * len(labels)
        texts = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_naming_the_answer_of_a_short_item_is_no_leak(spark, tmp_path):
    # Made up for this test: a one-word item, and a long one that two documents quote.
    long = "which river flows through the largest city of the northern plain"
    items = [("a", "Paris"), ("b", long)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, "We spent the spring in Paris and liked it"), (2, f"Quiz night: {long}?"), (3, "Paris!"), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = corpus_pipeline.unseen_documents(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 5]
