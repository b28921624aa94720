"""Shared lines, collocations and hard negatives against plain versions."""

import hashlib
import math

import numpy as np
import pytest

from tests.llm import brute
from tests.llm.test_corpus_operators import ODD_TEXTS
from tripledger.llm import queries
from tripledger.llm.collocations import find_collocations
from tripledger.llm.hard_negatives import mine_hard_negatives
from tripledger.llm.html_extraction import extract_main_text, page_blocks
from tripledger.llm.license_scan import scan_licenses
from tripledger.llm.line_dedup import drop_common_lines
from tripledger.llm.url_filter import SITE_RULES, judge_urls
from tripledger.llm.vector_search import top_inner_products


def test_texts_without_common_lines(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    wanted = sorted(
        (r.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest())
        for r, (n, dropped, text) in zip(rows, brute.without_common_lines([r.text for r in rows], 10))
    )
    assert sorted(tuple(r) for r in queries.texts_without_common_lines(spark, folder).collect()) == wanted


def test_lines_of_odd_texts(spark):
    # Made up for this test: lines equal up to case and blanks, blank lines, copies and clashing columns.
    texts = [t for _, t in ODD_TEXTS] + ["Menu\n\nÉa", " menu\t\n éa", "MENU\nmenu\nx", "a\nmenu", "a\nmenu", "\n\n", "x" * (1 << 20) + "\nmenu"]
    rows = [(i % 5, t, "old", 1, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lines string, keys int, _gone string")
    for least in (1, 3):
        found = sorted((r.lines.n_lines, r.lines.n_dropped, r.text) for r in drop_common_lines(docs, least).collect())
        assert found == sorted(brute.without_common_lines(texts, least))
    assert drop_common_lines(docs).columns == ["doc_id", "keys", "_gone", "text", "lines"]
    assert drop_common_lines(docs.where("false")).count() == 0


def test_collocations(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    assert {tuple(r) for r in queries.collocations(spark, folder).collect()} == brute.collocations(rows, 10)


def test_collocations_of_repeated_and_odd_texts(spark):
    # Made up for this test: long paths, loops, a path that ends within another, and blank texts.
    long = " ".join(f"w{i}" for i in range(70))
    texts = [(None, t) for _, t in ODD_TEXTS] + [("a", long), ("a", f"{long} more"), ("a", "x " + long[:90]), ("b", long)]
    texts += [("a", "Go go go go, go on. Go on"), ("a", "w3 w4 w5! w4 w5"), ("b", "é É é É É"), ("b", " \t\n"), ("", "a b a b")]
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    rows = [("" if lang == "" else lang, text) for lang, text in texts if lang != ""]
    for least in (1, 2):
        found = {tuple(r) for r in find_collocations(docs.where("lang is null or lang <> ''"), least=least).collect()}
        assert found == brute.collocations(rows, least)
    assert find_collocations(docs, least=1, top=1).where("lang = ''").count() == 1
    assert find_collocations(docs.where("false")).count() == 0


def test_hard_negatives(spark, folder):
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding]))
    anchors = {i for i, _, _ in rows if i % 100 == 0}
    assert {tuple(r) for r in queries.hard_negatives(spark, folder).collect()} == brute.hard_negatives(rows, anchors)


@pytest.mark.parametrize("sample_rows, cell_rows", [(300, 20), (40, 1000), (1, 7)])
def test_hard_negatives_with_ties_copies_and_odd_rows(spark, sample_rows, cell_rows):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-2, 9, 4).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, [3, 3, 3, 3]) for i in range(60)]  # made up: many copies of one vector
    rows += [(400, None, [1, 2, 3, 4]), (401, 1, None), (402, 1, [1, None, 2, 3]), (403, 1, [0, 0, 0, 0]), (404, 2, [-9, -9, -9, -9])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    sound = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    found = mine_hard_negatives(frame.where("vec_id % 9 = 0 or vec_id > 399"), frame, sample_rows=sample_rows, cell_rows=cell_rows)
    anchors = {i for i, _, _ in sound if i % 9 == 0 or i > 399}
    assert {tuple(r) for r in found.collect()} == brute.hard_negatives(sound, anchors)
    assert mine_hard_negatives(frame.where("false"), frame).count() == 0
    assert mine_hard_negatives(frame.where("false"), frame.where("false")).count() == 0


def test_vector_search_with_repeated_ids(spark):
    # Made up for this test: six rows of one id that all beat the other rows.
    rows = [(1, [9, 9 + i]) for i in range(6)] + [(i, [1, i % 3]) for i in range(2, 8)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    found = [tuple(r) for r in top_inner_products(frame.where("vec_id = 1"), frame, 5).collect()]
    scored = sorted((-(9 * a + 9 * b), i) for i, (a, b) in rows if i != 1)[:5]
    assert sorted(found) == [(1, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]


def test_extra_columns_with_helper_names_stay(spark):
    # Made up for this test.
    row = spark.createDataFrame([(1, "http://a.test/x", "<p>All rights reserved</p>", 7)], "id int, url string, body string, x int")
    for name, job in (
        ("ruling", lambda df: judge_urls(df, SITE_RULES)),
        ("_spaced", lambda df: scan_licenses(df, text_column="body")),
        ("_words", lambda df: scan_licenses(df, text_column="body")),
        ("_host", lambda df: extract_main_text(df, html_column="body")),
    ):
        assert job(row.withColumnRenamed("x", name)).first()[name] == 7


def test_headings_with_ids_stay_and_page_headers_go():
    # Made up for this test: ids that name a section, a wrapper called main, and a stray apostrophe.
    page = """<body><div class="main-wrapper"><header>Site name</header><article><h2 id="related-work">Related work</h2>
    <p data-id="notice-1">First part.</p><h2 id="search">Search</h2><p don't>It's the second part.</p></article></div></body>"""
    texts = [text for _, text, _ in page_blocks(page)]
    assert texts == ["Related work", "First part.", "Search", "It's the second part."]


def test_requests_for_hard_negatives_are_never_broadcast(spark, capsys):
    rows = spark.createDataFrame([(i, i % 2, [i % 5, i % 7]) for i in range(200)], "vec_id long, label int, vector array<long>")
    mine_hard_negatives(rows.where("vec_id % 10 = 0"), rows, cell_rows=20).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [cell" in plan and "Broadcast" not in plan
