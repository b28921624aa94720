"""Results of the corpus operators against plain versions, over stored tables and small odd rows."""

import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tripledger.llm import queries
from tripledger.llm.decontamination import mark_contamination
from tripledger.llm.license_scan import PHRASES, scan_licenses
from tripledger.llm.ngram_join import near_duplicates
from tripledger.llm.packing import fullest_choice, pack_documents
from tripledger.llm.vector_search import top_inner_products

# Made up for these tests: nulls, blanks, repeats and ties.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two three"), (7, "One two\tthree"),
    (8, "a b c d e f g h i j k l m n o p"), (9, "a b c d e f g h i j k l m n o q"), (10, "é É é É"), (11, "!!! ???"),
    (12, "word " * 3000), (13, "all rights reserved all rights reserved cc by"), (14, "Licensed under CC BY-NC 4.0."),
]
TEXT_SCHEMA = "doc_id long, text string"


def rows_of(spark, folder, table, *columns):
    return dict(spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect())


def test_similar_documents(spark, folder):
    wanted = brute.near_duplicates(rows_of(spark, folder, "documents", "doc_id", "text"), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, folder).collect()} == wanted


def test_near_duplicates_of_short_and_chained_texts(spark):
    rng = np.random.default_rng(5)
    texts = dict(ODD_TEXTS)
    for start in range(100, 1100, 100):  # chains of small edits, near and across the threshold
        words = [str(x) for x in rng.integers(0, 50, int(rng.integers(5, 90)))]
        for i in range(start, start + 25):
            texts[i] = " ".join(words)
            words[rng.integers(len(words))] = str(rng.integers(0, 50))
    frame = spark.createDataFrame(list(texts.items()), TEXT_SCHEMA).repartition(5)
    for n, percent in ((5, 80), (2, 60)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, n, percent).collect()}
        assert found == brute.near_duplicates(texts, n, percent)


def test_benchmark_leaks(spark, folder):
    items = rows_of(spark, folder, "benchmark", "item_id", "text")
    wanted = brute.contamination(rows_of(spark, folder, "documents", "doc_id", "text"), items, 10)
    found = queries.benchmark_leaks(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in found} == {
        name: (n, hit, len(held), hashlib.sha256(",".join(held).encode()).hexdigest())
        for name, (n, hit, held) in wanted.items()
    }
    assert any(r.contaminated for r in found)


@pytest.mark.parametrize("block_chars", [40, 10_000])
def test_contamination_with_short_items_in_blocks(spark, block_chars):
    texts = dict(ODD_TEXTS) | {20: "x one two three y b c d e f g h i j k l z", 21: "b c d e f g h"}
    items = {1: "One, two; three", 2: "b c d e f g h i j k l", 3: None, 4: "", 5: "c d e f g h i j k l m n", 6: "one two three"}
    docs = spark.createDataFrame(list(texts.items()), TEXT_SCHEMA).withColumn("contamination", F.lit("old"))
    marked = mark_contamination(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), 7, block_chars=block_chars)
    found = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination.item_ids) for r in marked.collect()}
    assert found == brute.contamination(texts, items, 7)


def check_licenses(rows, texts):
    for row in rows:
        n_words, places = brute.phrase_places(texts[row.doc_id], PHRASES)
        starts = [i for i, _ in places]
        labels = {PHRASES[p] for _, p in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_license_labels(spark, folder):
    check_licenses(queries.license_labels(spark, folder).collect(), rows_of(spark, folder, "documents", "doc_id", "text"))


def test_license_notices_without_a_phrase(spark):
    texts = dict(ODD_TEXTS) | {30: "x\nLicensed under the Apache License, Version 2.0\ny", 31: "the license the the version"}
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), TEXT_SCHEMA)).collect()}
    check_licenses(found.values(), texts)
    assert found[30].labels == "apache" and found[31].labels == ""
    assert found[14].labels == "cc-by,cc-by-nc" and found[13].n_base == 3


def test_license_notices_across_lines_and_in_long_lines(spark):
    # Made up for this test: a wrapped notice, and one whose words stand far apart in a long line.
    filler = " some other words of a long line" * 5
    texts = {
        1: "Copyright\n\nRedistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        2: filler.join(["dedicated", "to", "the", "public", "domain"]),
        3: filler + " and has dedicated the work\nto the public domain" + filler,
    }
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(texts.items()), TEXT_SCHEMA)).collect()}
    assert found == {1: "bsd", 2: "", 3: "public-domain"}


def test_nearest_vectors(spark, folder):
    kept = {}
    for vec_id, vector in rows_of(spark, folder, "embeddings", "vec_id", "embedding").items():
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = np.array([math.floor(64 * x) for x in vector])
    wanted = set()
    for query in (i for i in kept if i % 20 == 0):
        scores = sorted((-int(kept[query] @ v), i) for i, v in kept.items() if i != query)[:20]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == wanted


def test_vectors_with_ties_clusters_and_different_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.integers(-3, 4, 6) + 40 * np.eye(6, dtype=int)[i % 6] * (i % 7)).tolist() for i in range(400)}
    vectors |= {400: [], 401: [10**6], 402: [1, 2], 403: vectors[0], 404: vectors[0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(4)
    padded = {i: np.array(v + [0] * (6 - len(v))) for i, v in vectors.items()}
    found = top_inner_products(frame.where("vec_id % 9 = 0"), frame, 5).collect()
    wanted = set()
    for query in (i for i in padded if i % 9 == 0):
        scores = sorted((-int(padded[query] @ v), i) for i, v in padded.items() if i != query)[:5]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == wanted
    assert top_inner_products(frame.where("false"), frame, 5).count() == 0


def check_packing(rows, texts, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    covered, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length > 0 and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id].append((r.start, r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces, size in [*((covered[i], len(ids[i])) for i in texts), *((s, None) for s in filled.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == size if size else at == capacity or (at < capacity and at & (at - 1) == 0)


def test_packed_sequences(spark, folder):
    check_packing(queries.packed_sequences(spark, folder).collect(), rows_of(spark, folder, "documents", "doc_id", "text"), 1024)


def test_packing_of_odd_texts(spark):
    spaces = ["a  b", " a", "a ", "a  b", "é \n\n x", "a　\n b", "it's  I'LL 1234 ...\r\n\r\n  x", "日本 語", "<|endoftex> a"]
    texts = dict(ODD_TEXTS) | dict(enumerate(spaces, 50))
    frame = spark.createDataFrame(list(texts.items()), TEXT_SCHEMA).coalesce(1)
    check_packing(pack_documents(frame, queries.tokenizer_file(), 64).collect(), texts, 64)


def test_packing_keeps_the_ids_of_added_tokens(spark):
    mark = "<|endoftext|>"
    cases = [f"a{mark}b", f"{mark} a", f"a {mark}", mark, f"a  {mark}  b", f"x{mark}{mark}\n\n y", f"é\n {mark}é", f"<|{mark}|>"]
    texts = dict(enumerate(cases))
    frame = spark.createDataFrame(list(texts.items()), TEXT_SCHEMA).coalesce(1)
    check_packing(pack_documents(frame, queries.tokenizer_file(), 64).collect(), texts, 64)


def test_fullest_choice_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 40, rng.integers(1, 9)).tolist()
        capacity = int(rng.integers(1, 100))
        counts = {n: lengths.count(n) for n in lengths}
        chosen = fullest_choice(counts, capacity)
        assert all(c <= counts[n] for n, c in chosen.items())
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        assert sum(n * c for n, c in chosen.items()) == max(sums)
