"""Intermediate tables that the operators save."""

import time

import numpy as np
from pyspark.sql import functions as F

from tripledger.llm.ngram_join import Similarity, signatures
from tripledger.llm.tables import saved


def test_saving_a_step_frees_its_shuffle_files(spark):
    def shuffle_files():
        held = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in held.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    grouped = spark.range(1000).withColumn("half", F.expr("id div 2")).groupBy("half").count()
    rows = saved(grouped, "counts")
    for _ in range(50):
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert rows.count() == 500


def test_each_turn_makes_about_half_of_the_signatures():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 400, 200)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    elements = rng.integers(0, 1 << 52, len(rows)).astype(np.uint64)
    whole, even, odd = (
        set(zip(*(x.tolist() for x in signatures(rows, elements, Similarity(80), 3, 1, turns)))) for turns in ((0, 1), (0,), (1,))
    )
    assert even | odd == whole and not even & odd
    assert max(len(even), len(odd)) < 0.6 * len(whole)
