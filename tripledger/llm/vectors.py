"""Blocks of whole-number vectors: many rows as one, and the exact best matches between two blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "ids binary, labels binary, vectors binary, kind string"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows of a matrix, padded with zeros."""
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict[str, list]:
    """The columns PACKED of one row that holds them all, in the smallest number type that fits."""
    low, high = (int(vectors.min()), int(vectors.max())) if vectors.size else (0, 0)
    kind = next(t for t in ("int8", "int16", "int32", "int64") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return {
        "ids": [ids.astype(np.int64).tobytes()],
        "labels": [labels.astype(np.int64).tobytes()],
        "vectors": [vectors.astype(kind).tobytes()],
        "kind": [kind],
    }


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ids, labels and vectors of a packed row."""
    ids, labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
    vectors = np.frombuffer(row[prefix + "vectors"], row[prefix + "kind"])
    return ids, labels, vectors.reshape(len(ids), -1)


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """All inner products of two blocks, exactly: in floating point only where that loses nothing."""
    sizes = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (one, other)]
    kind = np.float64 if sizes[0] * sizes[1] * max(1, one.shape[1]) < 2**52 else np.int64
    return (one.astype(kind) @ other.astype(kind).T).astype(np.int64)


def best_allowed(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's k highest allowed scores, ties to the smaller id."""
    hidden = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        least = np.partition(hidden, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        allowed = allowed & (hidden >= least)
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]
