"""Document quality: a regularised quadratic discriminant over statistics of the text.

Each class of labelled documents is a normal distribution of transformed statistics (length, letter
case, symbols, repetition and the like) with a covariance of its own, shrunk towards the pooled
variances. A document's score compares its log-densities under the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import keep_texts, saved
from tripledger.llm.wordhash import SPACES, SpanHasher, text_chunks, word_spans

SHRINKAGE = 0.1
_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, [ord(c) for c in ".,;:?"]),
    "mark": np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?'-\"" for b in _BYTES]),
    "line": _BYTES == 10,
}
N_STATISTICS = len(_CLASSES) + 8


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a chunk; all finite, also for an empty text."""
    size = np.diff(bounds)
    length = np.maximum(size, 1)
    shares = [_sums(table[data], bounds) / length for table in _CLASSES.values()]
    starts, ends = word_spans(data, bounds, SPACES)
    offsets = np.searchsorted(starts, bounds)
    count = np.diff(offsets)
    words = np.maximum(count, 1)
    rows = np.repeat(np.arange(len(size)), count)
    hashes = SpanHasher(data)(starts, ends)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    distinct = np.bincount((keys[np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))] >> np.uint64(52)).astype(np.int64), minlength=len(size))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    letters = ends - starts
    ended = _CLASSES["mark"][data[ends - 1]]
    capital = _CLASSES["upper"][data[starts]]
    statistics = [
        *(np.sqrt(s) for s in shares),
        np.log1p(size),
        np.log1p(count),
        np.log1p(_sums(letters, offsets) / words),
        np.sqrt(distinct / words),
        np.log1p(count - distinct) - np.log1p(count),
        np.sqrt(_sums(again, offsets) / words),
        np.sqrt(_sums(ended, offsets) / words),
        np.sqrt(_sums(capital, offsets) / words),
    ]
    return np.stack(statistics, axis=1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[bounds])


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal distributions with cached Cholesky factors of their covariances."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE):
        """From each class's number of rows, sum of rows and sum of outer products."""
        means = sums / counts[:, None]
        covariances = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.einsum("c,cii->i", counts / counts.sum(), covariances) + 1e-6
        shrunk = (1 - shrinkage) * covariances + shrinkage * np.diag(pooled)
        factors = np.linalg.cholesky(shrunk)
        log_determinants = 2 * np.log(np.einsum("cii->ci", factors)).sum(axis=1)
        return cls(means, factors, np.log(counts / counts.sum()) - log_determinants / 2)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        density = [
            c - (np.linalg.solve(f, (rows - m).T) ** 2).sum(axis=0) / 2
            for m, f, c in zip(self.means, self.factors, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """doc_id and score (0 to 1, higher for better text), one row per document.

    ``labels`` holds the id and label (0 or 1) of the documents to learn from; all of them are used,
    as sums that Spark adds up. Rows with a null id or label are passed over, and an id with several
    labels counts for each. A null text is scored like an empty one. Without examples of both
    classes every score is 0.5.
    """
    measured, model = _learn(docs, labels, id_column, text_column, label_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, N_STATISTICS)
            found = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, at_least: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that reach a quality score, with all their columns; see ``score_quality``."""
    _, model = _learn(docs, labels, id_column, text_column, "quality")

    def judge(texts: pa.Array) -> np.ndarray:
        return np.concatenate([model.scores(text_statistics(d, b)) >= at_least for _, d, b in text_chunks(texts)])

    return keep_texts(docs, text_column, judge) if model else docs


def _learn(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str
) -> tuple[DataFrame, QuadraticDiscriminant | None]:
    """The statistics of every text, and the model that the labelled ones give."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                found = text_statistics(data, bounds)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_STATISTICS)
                ids = batch.column("doc_id").slice(row, len(found))
                yield pa.RecordBatch.from_arrays([ids, flat.cast(pa.list_(pa.float64()))], ["doc_id", "statistics"])

    measured = saved(texts.mapInArrow(measure, "doc_id long, statistics array<double>"), "text-statistics")
    labelled = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).alias("label"))
    return measured, _fit(measured.join(labelled.where("label in (0, 1)").distinct(), "doc_id").select("label", "statistics"))


def _fit(examples: DataFrame) -> QuadraticDiscriminant | None:
    n = N_STATISTICS

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, squares = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
        for batch in batches:
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, n)
            label = np.asarray(batch.column("label"))
            for c in (0, 1):
                own = rows[label == c]
                counts[c] += len(own)
                sums[c] += own.sum(axis=0)
                squares[c] += own.T @ own
        total = np.concatenate([counts, sums.ravel(), squares.ravel()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = examples.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(2 + 2 * n + 2 * n * n)
    for cell, value in cells.collect():
        total[cell] = value
    counts = total[:2]
    if not counts.all():
        return None
    return QuadraticDiscriminant.fit(counts, total[2 : 2 + 2 * n].reshape(2, n), total[2 + 2 * n :].reshape(2, n, n))
