"""From raw documents to packed training sequences, in stages that each keep what the last one left.

``STAGES`` holds them in order; ``run`` applies them to a folder's documents and saves each result,
so a lost executor costs one stage's tasks at most. Null texts count as empty ones. Rows that repeat
another's text leave with the near duplicates. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.decontamination import mark_contamination
from tripledger.llm.ngram_join import keep_one_of_each_group
from tripledger.llm.packing import pack_documents
from tripledger.llm.quality import keep_good_documents
from tripledger.llm.queries import tokenizer_file
from tripledger.llm.tables import fresh_name, saved
from tripledger.llm.toxicity import keep_civil_documents

SHARED_WORDS = 10


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic."""
    return keep_civil_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark.

    A document goes if SHARED_WORDS words in a row stand in benchmark items, or half of its words do:
    one that merely names the answer to a short item stays. Documents without words stay."""
    mark = fresh_name(docs, "contamination")
    marked = mark_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=SHARED_WORDS, column=mark)
    found = F.col(mark)
    run = F.transform(found.spans, lambda end, i: F.when(i % 2 == 1, end - F.get(found.spans, i - 1)).otherwise(0))
    seen = (F.array_max(run) >= SHARED_WORDS) | ((found.n_hit > 0) & (found.n_hit * 2 >= found.n_words))
    return marked.where(~F.coalesce(seen, F.lit(False))).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What is left, as pieces of token sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``<folder>/documents.parquet`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder.rstrip("/")), name.replace(" ", "-"))
    return docs
