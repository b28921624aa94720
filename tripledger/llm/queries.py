"""Jobs over a folder of text tables: each reads ``<folder>/<table>.parquet`` whole, runs one
operator with its production settings and returns its result in a fixed form."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.chat_format import format_chats
from tripledger.llm.collocations import find_collocations
from tripledger.llm.decontamination import mark_contamination
from tripledger.llm.hard_negatives import mine_hard_negatives
from tripledger.llm.html_extraction import extract_main_text
from tripledger.llm.license_scan import scan_licenses
from tripledger.llm.line_dedup import drop_common_lines
from tripledger.llm.ngram_join import near_duplicates
from tripledger.llm.packing import pack_documents
from tripledger.llm.quality import score_quality
from tripledger.llm.toxicity import score_toxicity
from tripledger.llm.url_filter import SITE_RULES, SPAM_WORDS, judge_urls, word_rule
from tripledger.llm.vector_search import top_inner_products

ACCEPTED_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = [*SITE_RULES, *(word_rule("block", words) for words in SPAM_WORDS)]
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def _whole_vectors(spark: SparkSession, folder: str, scale: int) -> DataFrame:
    """The embeddings without nulls, NaN or infinities, each component as a whole number of 1 / scale."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    return vectors.select("vec_id", "label", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector, by the inner product of components in 64ths."""
    vectors = _whole_vectors(spark, folder, 64).drop("label")
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives for each of the five best positives of every 100th vector. Every seventh
    vector carries the next label, as noise that the search has to live with."""
    vectors = _whole_vectors(spark, folder, 256)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", noisy)
    return mine_hard_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: four-word n-grams, similarity 0.85 or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contamination(documents, _table(spark, folder, "benchmark"), window=10)
    found = F.col("contamination")
    return marked.select(
        "doc_id",
        found.n_words.alias("n_words"),
        found.n_hit.alias("n_hit"),
        F.size(found.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found.item_ids), ","), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"),
        found.spans.alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one starts with, as text with turn marks."""
    return format_chats(_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences of 1024 ids."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file(), capacity=1024)


def _held_out(parts: int, remainder: int) -> Column:
    """Documents kept from learning, by the checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels of three quarters of the documents."""
    held_out = _held_out(4, 2)
    labels = _table(spark, folder, "labels").where(~held_out)
    return _predictions(score_quality(_table(spark, folder, "documents"), labels), held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of the documents."""
    held_out = _held_out(3, 1)
    labels = _table(spark, folder, "labels").where(~held_out)
    return _predictions(score_toxicity(_table(spark, folder, "documents"), labels), held_out)


def texts_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those that ten documents or more share, and a digest of what is left."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    lines = F.col("lines")
    return drop_common_lines(documents, documents=10).select(
        "doc_id", lines.n_lines.alias("n_lines"), lines.n_dropped.alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, folder, "documents"))
