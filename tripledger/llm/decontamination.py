"""Benchmark decontamination: passages of documents that occur in evaluation items.

Both sides are fingerprinted by winnowing: of the short n-grams in each window of words, only the
one with the smallest hash is kept. Equal windows keep equal fingerprints, so the join of document
and benchmark fingerprints misses no shared window; each hit is then extended to the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import fresh_name
from tripledger.llm.wordhash import NON_ALPHANUMERIC, hash_words, ngram_hashes

# A block of the benchmark that every task holds at once: about 8 bytes for each character.
BLOCK_CHARS = 20_000_000


@dataclass
class _Windows:
    """Windows of one length: their sorted hashes, and the items that hold each."""

    length: int
    gram: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    items: np.ndarray

    def starts(self, hashes: np.ndarray) -> np.ndarray:
        """Where windows of the benchmark start, rows not yet considered."""
        grams = ngram_hashes(hashes, self.gram)
        kept = _winnow(grams, self.length - self.gram + 1)
        if not len(kept):
            return np.zeros(0, np.int64)
        changes = np.flatnonzero(np.concatenate([[True], kept[1:] != kept[:-1]]))
        hit = _among(kept[changes], self.fingerprints)
        near = np.flatnonzero(np.repeat(hit, np.diff(np.append(changes, len(kept)))))
        words = near[:, None] + np.arange(self.length)
        whole = np.zeros(len(near), np.uint64)
        for start in range(0, len(near), 100_000):
            part = hashes[words[start : start + 100_000]]
            whole[start : start + 100_000] = _rows_hash(part)
        return near[_among(whole, self.hashes)]


def _rows_hash(rows: np.ndarray) -> np.ndarray:
    flat = ngram_hashes(rows.ravel(), rows.shape[1])
    return flat[:: rows.shape[1]]


def _winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest n-gram hash of every window of ``width`` n-grams."""
    kept = grams[: max(0, len(grams) - width + 1)].copy()
    for i in range(1, width):
        np.minimum(kept, grams[i : i + len(kept)], out=kept)
    return kept


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _index(items: pa.Table, window: int) -> list[_Windows]:
    """The windows of a benchmark block by length: ``window`` words, or fewer for short items."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for words in hash_words(items.column("text").combine_chunks(), NON_ALPHANUMERIC):
        for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            if b > a:
                found.setdefault(min(window, b - a), []).append((words.first_row + i, words.hashes[a:b]))
    out = []
    for length, texts in found.items():
        gram = (length + 1) // 2
        grams = [_winnow(ngram_hashes(h, gram), length - gram + 1) for _, h in texts]
        whole = [ngram_hashes(h, length) for _, h in texts]
        owner = np.repeat([i for i, _ in texts], [len(w) for w in whole])
        hashes = np.concatenate(whole)
        order = np.argsort(hashes, kind="stable")
        out.append(_Windows(length, gram, np.unique(np.concatenate(grams)), hashes[order], owner[order]))
    return out


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
    column: str = "contamination",
) -> DataFrame:
    """docs with ``column``, a struct of n_words, n_hit, item_ids and spans (start, end, ... in words).

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    window is ``window`` consecutive words of an item, or a whole shorter item; an item without
    words has none. Every document word inside any occurrence of a window is hit. A null text has
    no words, and an item without an id marks words but isn't listed. An older column of that
    name is replaced.

    The benchmark is taken in blocks of about ``block_chars`` characters, and the documents pass
    by each, so a task's memory stays bounded for a benchmark of any size.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    kept = docs.drop(column)
    text = fresh_name(kept, "words_of")
    marks = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<bigint>>"
    marked = kept.withColumn(column, F.lit(None).cast(marks))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        held = docs.sparkSession.sparkContext.broadcast((_index(part, window), part.column("item").to_pylist()))
        marked = _pass(marked.withColumn(text, F.col(text_column)), text, column, held)
    return marked


def _pass(docs: DataFrame, text: str, column: str, held: Broadcast) -> DataFrame:
    """Let every document pass by one block of the benchmark."""
    schema = docs.drop(text).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = held.value
        for batch in batches:
            before = batch.column(column).to_pylist()
            after = []
            for words in hash_words(batch.column(text), NON_ALPHANUMERIC):
                after += _mark(words.hashes, words.offsets, index, names, before[words.first_row :])
            at = batch.schema.get_field_index(column)
            kind = batch.schema.field(at).type
            out = batch.set_column(at, batch.schema.field(at), pa.array(after, kind))
            yield out.select([n for n in batch.schema.names if n != text])

    return docs.mapInArrow(run, schema)


def _mark(hashes: np.ndarray, offsets: np.ndarray, index: list[_Windows], names: list[str | None], before: list) -> list:
    rows = len(offsets) - 1
    steps = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for row, old in enumerate(before[:rows]):
        if old and old["spans"]:
            items[row] = set(old["item_ids"])
            np.add.at(steps, offsets[row] + np.array(old["spans"][0::2]), 1)
            np.add.at(steps, offsets[row] + np.array(old["spans"][1::2]), -1)
    for windows in index:
        starts = windows.starts(hashes)
        row = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + windows.length <= offsets[row + 1]
        starts, row = starts[inside], row[inside]
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + windows.length, -1)
        if len(starts):
            whole = _rows_hash(hashes[starts[:, None] + np.arange(windows.length)])
            low, high = (np.searchsorted(windows.hashes, whole, side) for side in ("left", "right"))
            for r, a, b in set(zip(row.tolist(), low.tolist(), high.tolist())):
                items.setdefault(r, set()).update(names[i] for i in windows.items[a:b])
    out = []
    covered = np.cumsum(steps[:-1]) > 0
    for row in range(rows):
        a, b = offsets[row], offsets[row + 1]
        spans: list[int] = []
        if row in items:
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[a:b].astype(np.int8), [0]])))
            spans = edges.tolist()
        hit = sum(spans[1::2]) - sum(spans[0::2])
        named = sorted(i for i in items.get(row, ()) if i is not None)
        out.append({"n_words": int(b - a), "n_hit": hit, "item_ids": named, "spans": spans})
    return out

