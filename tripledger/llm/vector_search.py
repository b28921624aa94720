"""Exact top-k search by inner product: a Voronoi join of queries and data.

Queries and data are grouped by pivots. A summary of each query group - its pivot and the largest
distance of a query from it - bounds every inner product between the group and a vector from below
and from above. The data's best lower bounds give a score that each query is sure to reach k times,
so only vectors whose upper bound reaches it are sent to the group. Groups are solved in blocks,
by matrix products, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import saved

PIVOTS = 16
PARTS = 16
BLOCK_ROWS = 4096


def top_inner_products(queries: DataFrame, data: DataFrame, k: int, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors, ties to the
    smaller vec_id.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers without nulls. A query
    isn't compared with rows of its own id. Shorter vectors count as padded with zeros; a repeated
    query id is answered once, for its smallest vector; repeated data rows all compete. Scores must
    fit 64 bits.
    """
    queries = saved(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vector-queries")
    data = data.select("vec_id", "vector")
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    width = max((r[0] or 0 for r in (t.agg(F.max(F.size("vector"))).first() for t in (queries, data))), default=0)
    points = np.zeros((max(1, len(chosen)), width))
    for row, one in zip(points, chosen):
        row[: len(one.vector)] = one.vector

    def by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield part.column("vec_id").to_numpy(zero_copy_only=False), _matrix(part.column("vector"), width)

    def group_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in by_batch(batches):
            away = _distances(vectors, points)
            nearest = away.argmin(axis=1)
            for group in np.unique(nearest):
                own = nearest == group
                yield _block(group, ids[own], vectors[own], float(away[own, group].max()))

    grouped = queries.mapInArrow(group_queries, "group int, radius double, ids binary, vectors binary, kind string")
    radii = {r.group: r.radius for r in grouped.groupBy("group").agg(F.max("radius").alias("radius")).collect()}
    groups = np.array(sorted(radii), int)
    centres, radius = points[groups], np.array([radii[g] for g in groups.tolist()])

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(groups)
        for ids, vectors in by_batch(batches):
            sure = centres @ vectors.T - radius[:, None] * np.linalg.norm(vectors, axis=1)
            for i, bounds in enumerate(sure):
                held, reached = (np.concatenate(pair) for pair in zip(best[i], (ids, bounds)))
                order = np.argsort(-reached, kind="stable")
                order = order[np.sort(np.unique(held[order], return_index=True)[1])[: k + 1]]
                best[i] = held[order], reached[order]
        for group, (held, reached) in zip(groups, best):
            yield pa.RecordBatch.from_pydict(
                {"group": np.full(len(held), group, np.int32), "vec_id": held, "bound": reached}
            )

    # One id more than k, since the query's own may be among them; an id counts once, however many rows have it.
    sure = data.mapInArrow(lower_bounds, "group int, vec_id long, bound double")
    sure = sure.groupBy("group", "vec_id").agg(F.max("bound").alias("bound"))
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("bound")))
    sure = sure.select("*", rank.alias("rank"))
    reached = {r.group: r.bound for r in sure.where(F.col("rank") == k + 1).collect()}
    least = np.array([reached.get(g, -np.inf) for g in groups.tolist()])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in by_batch(batches):
            length = np.linalg.norm(vectors, axis=1)
            most = centres @ vectors.T + radius[:, None] * length
            slack = 1e-9 * (1 + np.abs(most))
            for i, group in enumerate(groups):
                needed = most[i] + slack[i] >= least[i]
                if needed.any():
                    yield _block(group, ids[needed], vectors[needed], 0.0)

    sent = data.mapInArrow(send, "group int, radius double, ids binary, vectors binary, kind string")
    # A group's vectors are dealt over PARTS keys, and each of them gets the group's queries.
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    asked = grouped.select("group", *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "kind")), part)
    sent = sent.drop("radius").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int"))
    pairs = asked.join(sent, ["group", "part"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                query_ids, ids = (np.frombuffer(cell[c], np.int64) for c in ("query_ids", "ids"))
                asked = np.frombuffer(cell["query_vectors"], cell["query_kind"]).reshape(len(query_ids), width)
                yield _best(query_ids, asked, ids, np.frombuffer(cell["vectors"], cell["kind"]).reshape(len(ids), width), k)

    scored = pairs.mapInArrow(solve, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    sizes = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in points], axis=1)


def _block(group: int, ids: np.ndarray, vectors: np.ndarray, radius: float) -> pa.RecordBatch:
    """Vectors of one group as a single row, in the smallest number type that holds them."""
    low, high = (int(vectors.min()), int(vectors.max())) if vectors.size else (0, 0)
    kind = next(t for t in ("int8", "int16", "int32", "int64") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return pa.RecordBatch.from_pydict(
        {
            "group": pa.array([int(group)], pa.int32()),
            "radius": [radius],
            "ids": [ids.astype(np.int64).tobytes()],
            "vectors": [vectors.astype(kind).tobytes()],
            "kind": [kind],
        }
    )


def _best(query_ids: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's k best of a block, exactly: in floating point only where that loses nothing."""
    sizes = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (asked, vectors)]
    kind = np.float64 if sizes[0] * sizes[1] * max(1, asked.shape[1]) < 2**52 else np.int64
    scores = (asked.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
    found = []
    for query, line in zip(query_ids, scores):
        others = ids != query
        candidates, values = ids[others], line[others]
        if len(values) > k:
            close = values >= np.partition(values, len(values) - k)[len(values) - k]
            candidates, values = candidates[close], values[close]
        order = np.lexsort((candidates, -values))[:k]
        found.append((np.full(len(order), query), candidates[order], values[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
