"""Hard negatives: rows of another label that score close to, but clearly below, an anchor's positives.

The search uses a tree of split points in the style of GNAT. A row goes to the nearest split point
of each node on its way down, and every split point remembers between which distances the rows of
each sibling subtree lie. A window of scores around an anchor is a ring of distances; by the
triangle inequality, a subtree whose distances to some split point cannot meet that ring holds no
row of the window and is left out. The rows of the leaves that remain are compared exactly.

Inner products become distances once every row gets one more coordinate that brings all of them to
the same length: the score then falls as the distance grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import saved
from tripledger.llm.vectors import PACKED, best_allowed, inner_products, matrix, pack, unpack

SAMPLE_ROWS = 8192
DEGREE = 8
CELL_ROWS = 4096
ANY_SCORE = 1 << 62

REQUEST = "anchor_id long, positive_id long, positive_score long, label long, low long, high long, vector array<long>"


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    sample_rows: int = SAMPLE_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Both tables hold ``vec_id``, ``label`` and ``vector``, an array of whole numbers; a row with a
    null in any of them takes no part. The score is the inner product, which must fit 62 bits;
    shorter vectors count as padded with zeros. An anchor's positives are its ``positives`` best
    rows of the same label, its negatives for one of them the ``negatives`` best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of it. Equal scores go by the
    smaller id. A row is never compared with an anchor of its own id. Of rows that repeat an
    anchor's id, the one with the smallest label and vector is the anchor; other repeated rows
    all compete.

    The tree's split points come from ``sample_rows`` rows, chosen by hash; every row is indexed.
    """
    rows = saved(_sound(rows), "labelled-vectors")
    first = _sound(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    width, length, n_rows = rows.agg(F.max(F.size("vector")), longest, F.count("*")).first()
    width = max(width or 0, first.agg(F.max(F.size("own.vector"))).first()[0] or 0)
    index = _Index(rows, width, length or 0.0, n_rows, sample_rows, cell_rows)

    asked = first.select(
        F.col("vec_id").alias("anchor_id"), F.lit(None).cast("long").alias("positive_id"),
        F.lit(None).cast("long").alias("positive_score"), F.col("own.label").alias("label"),
        F.lit(-ANY_SCORE).alias("low"), F.lit(ANY_SCORE).alias("high"), F.col("own.vector").alias("vector"),
    )
    asked = saved(asked, "anchors")
    found = index.search(asked, positives, same_label=True)
    found = found.select("anchor_id", F.col("vec_id").alias("found_id"), F.col("score").alias("found_score")).distinct()
    score = F.col("found_score")
    windows = saved(
        asked.join(found, "anchor_id").select(
            "anchor_id", F.col("found_id").alias("positive_id"), score.alias("positive_score"), "label",
            F.ceil(score * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
            F.floor(score * most_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"), "vector",
        ).where("low <= high").repartition("anchor_id").sortWithinPartitions("anchor_id"),
        "negative-windows",
    )
    return index.search(windows, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _sound(rows: DataFrame) -> DataFrame:
    whole = F.forall("vector", lambda x: x.isNotNull())
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))


class _Index:
    """All rows in the leaves of a tree, each leaf in cells of about ``cell_rows`` rows."""

    def __init__(self, rows: DataFrame, width: int, length: float, n_rows: int, sample_rows: int, cell_rows: int) -> None:
        self.rows, self.width = rows, width
        chosen = rows.orderBy(F.xxhash64("vec_id", "vector"), "vec_id", "label").limit(sample_rows).toArrow()
        self.sample = (*(np.asarray(chosen[c]) for c in ("vec_id", "label")), matrix(chosen["vector"].combine_chunks(), width))
        self.tree = tree = Tree(_level(self.sample[2], length), length, cell_rows * len(chosen) / max(1, n_rows))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranges = tree.no_ranges()
            counts = np.zeros(tree.n_leaves, np.int64)
            for batch in batches:
                leaves = tree.place(_level(matrix(batch.column("vector"), width), length), ranges)
                counts += np.bincount(leaves, minlength=tree.n_leaves)
            low, high = (r.ravel() for r in ranges)
            slots = np.flatnonzero(low <= high)
            yield _measures("range", slots, low[slots], high[slots])
            leaves = np.flatnonzero(counts)
            yield _measures("leaf", leaves, counts[leaves], counts[leaves])

        measured = rows.select("vector").mapInArrow(measure, "what string, slot long, low double, high double")
        # One row per pair of split point and sibling, and per leaf: bounded by the sample's size.
        summary = measured.groupBy("what", "slot").agg(F.min("low"), F.max("high"), F.sum("low")).toArrow()
        slots, (low, high, total) = np.asarray(summary["slot"]), (np.asarray(summary[i]) for i in (2, 3, 4))
        ranges = np.asarray(summary["what"]) == "range"
        tree.keep_ranges(slots[ranges], low[ranges], high[ranges])
        cells = np.zeros(tree.n_leaves, np.int64)
        cells[slots[~ranges]] = np.ceil(total[~ranges] / cell_rows)
        self.first_cell = first_cell = np.concatenate([[0], np.cumsum(cells)])

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = 0
            for batch in batches:
                leaves = tree.place(_level(matrix(batch.column("vector"), width), length))
                turn = seen + np.arange(len(batch))
                seen += len(batch)
                yield batch.append_column("cell", pa.array(first_cell[leaves] + turn % np.maximum(cells[leaves], 1)))

        def fold(cell: pa.Table) -> pa.Table:
            vectors = matrix(cell["vector"].combine_chunks(), width)
            packed = pack(np.asarray(cell["vec_id"]), np.asarray(cell["label"]), vectors)
            return pa.table({"cell": cell["cell"][:1], **packed})

        celled = rows.mapInArrow(assign, "vec_id long, label long, vector array<long>, cell long")
        self.cells = saved(celled.groupBy("cell").applyInArrow(fold, f"cell long, {PACKED}"), "vector-cells")

    def search(self, requests: DataFrame, k: int, same_label: bool) -> DataFrame:
        """For each request (a saved table of REQUEST) its k best rows with a score from low to
        high: anchor_id, positive_id, positive_score, rank, vec_id, score."""
        tree, width, sample, first_cell = self.tree, self.width, self.sample, self.first_cell

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), 512):
                    batch = whole.slice(start, 512)
                    vectors = matrix(batch.column("vector"), width)
                    ids, labels, low, high = (np.asarray(batch.column(c)) for c in ("anchor_id", "label", "low", "high"))
                    # k rows of the sample in the window are sure: nothing below the last of them is needed.
                    scores = inner_products(vectors, sample[2])
                    allowed = _allowed(scores, ids, labels, low, high, sample, same_label)
                    rows, columns = best_allowed(scores, allowed, sample[0], k)
                    full = np.flatnonzero(np.bincount(rows, minlength=len(batch)) == k)
                    last = np.searchsorted(rows, full, "right") - 1
                    low = low.copy()
                    low[full] = np.maximum(low[full], scores[full, columns[last]])
                    extra = [np.asarray(batch.column(c).fill_null(0)) for c in ("positive_id", "positive_score")]
                    for leaf, needed in enumerate(tree.reached(vectors, low, high).T):
                        if not needed.any():
                            continue
                        at = np.flatnonzero(needed)
                        # An anchor's vector travels once for all of its positives.
                        _, first, anchor = np.unique(ids[at], return_index=True, return_inverse=True)
                        packed = pack(ids[at[first]], labels[at[first]], vectors[at[first]])
                        rest = np.stack([anchor, *(x[at] for x in (*extra, low, high))]).tobytes()
                        for cell in range(first_cell[leaf], first_cell[leaf + 1]):
                            yield pa.RecordBatch.from_pydict(
                                {"cell": [cell], "rest": [rest]} | {f"asked_{name}": value for name, value in packed.items()}
                            )

        asked = ", ".join(f"asked_{c}" for c in PACKED.split(", "))
        routed = requests.mapInArrow(route, f"cell long, rest binary, {asked}")

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    cell = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                    held, (ids, labels, vectors) = unpack(cell), unpack(cell, "asked_")
                    anchor, positive, reward, low, high = np.frombuffer(cell["rest"], np.int64).reshape(5, -1)
                    scores = inner_products(vectors, held[2])[anchor]
                    ids, labels = ids[anchor], labels[anchor]
                    rows, columns = best_allowed(
                        scores, _allowed(scores, ids, labels, low, high, held, same_label), held[0], k
                    )
                    found = (ids[rows], positive[rows], reward[rows], held[0][columns], scores[rows, columns])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], RESULT)

        # Requests are few, but each goes to many cells: Spark would take them for a table small enough to broadcast.
        scored = routed.join(self.cells.hint("merge"), "cell").mapInArrow(solve, ", ".join(f"{c} long" for c in RESULT))
        place = Window.partitionBy(*RESULT[:3]).orderBy(F.desc("score"), "vec_id")
        return scored.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


RESULT = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _measures(what: str, slots: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    values = {"slot": slots.astype(np.int64), "low": low.astype(float), "high": high.astype(float)}
    return pa.RecordBatch.from_pydict({"what": pa.array([what] * len(slots), pa.string()), **values})


def _allowed(scores, ids, labels, low, high, held, same_label: bool) -> np.ndarray:
    """Which held rows answer which requests."""
    same = labels[:, None] == held[1]
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    return inside & (same if same_label else ~same) & (ids[:, None] != held[0])


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more coordinate that gives all of them the squared length ``longest``."""
    own = (vectors.astype(float) ** 2).sum(axis=1)
    return np.concatenate([vectors, np.sqrt(np.maximum(longest - own, 0))[:, None]], axis=1)


class Tree:
    """Nodes of up to DEGREE split points; below each lies another node or a leaf."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_rows: float) -> None:
        self.longest, self.n_leaves = longest, 0
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []  # a node's number, or -1 - leaf
        waiting = [(np.unique(sample, axis=0), len(sample), None)]
        while waiting:
            rows, weight, parent = waiting.pop()
            if weight <= leaf_rows or len(rows) < 2 * DEGREE:
                number, self.n_leaves = -1 - self.n_leaves, self.n_leaves + 1
            else:
                number = len(self.points)
                self.points.append(_apart(rows))
                self.below.append([0] * DEGREE)
                nearest = _distances(rows, self.points[-1]).argmin(axis=1)
                waiting += [(rows[nearest == i], weight * (nearest == i).mean(), (number, i)) for i in range(DEGREE)]
            if parent:
                self.below[parent[0]][parent[1]] = number
        self.low, self.high = self.no_ranges()

    def no_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node, split point and subtree: no distance yet."""
        shape = (len(self.points), DEGREE, DEGREE)
        return np.full(shape, np.inf), np.full(shape, -np.inf)

    def keep_ranges(self, slots: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.low.ravel()[slots], self.high.ravel()[slots] = low, high

    def place(self, rows: np.ndarray, ranges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Each row's leaf; ``ranges`` are widened by the distances met on the way."""
        leaves = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))] if self.points else []
        while waiting:
            node, at = waiting.pop()
            away = _distances(rows[at], self.points[node])
            nearest = away.argmin(axis=1)
            for child in np.unique(nearest):
                own = nearest == child
                if ranges:
                    low, high = ranges[0][node, :, child], ranges[1][node, :, child]
                    np.minimum(low, away[own].min(axis=0), out=low)
                    np.maximum(high, away[own].max(axis=0), out=high)
                below = self.below[node][child]
                if below < 0:
                    leaves[at[own]] = -1 - below
                else:
                    waiting.append((below, at[own]))
        return leaves

    def reached(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a leaf may hold rows that score from low to high: request by leaf."""
        if not self.points:
            return np.ones((len(vectors), self.n_leaves), bool)
        vectors = np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1)
        total = (vectors**2).sum(axis=1) + self.longest
        inner, outer = (np.sqrt(np.maximum(total - 2.0 * score, 0)) for score in (high, low))
        slack = 1e-6 * (1 + np.sqrt(total))
        found = np.zeros((len(vectors), self.n_leaves), bool)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, at = waiting.pop()
            away = _distances(vectors[at], self.points[node])
            ring = [x[at, None] for x in (inner, outer, slack)]
            nearest = np.maximum(np.maximum(away - ring[1], ring[0] - away), 0) - ring[2]
            farthest = away + ring[1] + ring[2]
            meets = (nearest[:, :, None] <= self.high[node]) & (farthest[:, :, None] >= self.low[node])
            for child, own in enumerate(meets.all(axis=1).T):
                below = self.below[node][child]
                if below < 0:
                    found[at[own], -1 - below] = True
                elif own.any():
                    waiting.append((below, at[own]))
        return found


def _apart(rows: np.ndarray) -> np.ndarray:
    """DEGREE of the rows, each as far as possible from those before it."""
    chosen = [0]
    away = np.linalg.norm(rows - rows[0], axis=1)
    while len(chosen) < DEGREE:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
    return rows[chosen]


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(rows - p, axis=1) for p in points], axis=1)
