"""Near duplicates: documents whose word n-gram sets reach a Jaccard similarity.

The join uses PartEnum signatures. Sets are banded by size, so that two similar sets lie in the
same or in adjacent bands. Within a band the domain of n-grams is split into groups of parts, and
each set gets one signature for every choice of parts in a group. Two sets that differ in few
enough n-grams agree on all parts of at least one choice, so they share that signature; only sets
that share one are compared, and they are compared exactly.

Copies with the same n-gram set are one class from the start: the join works on one member of each
class, and copies never become pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripledger.llm.components import connected_components
from tripledger.llm.tables import fresh_name, lookup, saved
from tripledger.llm.wordhash import SPACES, Words, hash_words, mix, ngram_hashes

ROW_BITS = np.uint64(12)
ELEMENT_BITS = np.uint64(52)
_ELEMENT = np.uint64((1 << 52) - 1)
SKETCH_WORDS = 8
FIRST_BUCKETS = 12


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every row as (row, 52-bit hash), ordered by both. A row with
    fewer than n words has its whole sequence as its only n-gram."""
    counts = words.counts
    grams = ngram_hashes(words.hashes, n)
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), np.maximum(counts - n + 1, 0))
    starts = np.flatnonzero(_starts_inside(words.offsets, n, len(grams)))
    keys = (rows << ELEMENT_BITS) | (grams[starts] >> ROW_BITS)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.empty(len(short), np.uint64)
        for length in range(1, n):
            at = counts[short] == length
            if at.any():
                hashes = ngram_hashes(words.hashes, length)[words.offsets[short[at]]]
                whole[at] = mix(hashes + np.uint64(length))
        keys = np.concatenate([keys, (short.astype(np.uint64) << ELEMENT_BITS) | (whole >> ROW_BITS)])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> ELEMENT_BITS).astype(np.int64), keys & _ELEMENT


def _starts_inside(offsets: np.ndarray, n: int, size: int) -> np.ndarray:
    """Whether the n-gram at each word lies in one row."""
    inside = np.ones(size, bool)
    for back in range(1, n):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < size)]] = False
    return inside


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold in percent, with the bounds on sizes and differences it implies."""

    percent: int

    def largest_partner(self, size):
        """The most elements that a set similar to one of ``size`` elements can have."""
        return size * 100 // self.percent

    def differences(self, sizes):
        """The most elements in which two similar sets of ``sizes`` elements together differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def prefix(self, size):
        """How many elements of a set, in any fixed order, meet those of every similar set."""
        return size - -(-size * self.percent // 100) + 1

    def band_tops(self, upto: int) -> np.ndarray:
        """The largest size in each band: similar sets lie in the same or adjacent bands."""
        tops = [0]
        while tops[-1] < upto:
            tops.append(self.largest_partner(tops[-1] + 1))
        return np.array(tops[1:] or [0])


def signatures(
    rows: np.ndarray, elements: np.ndarray, similarity: Similarity, parts: int, spare: int, turns: tuple[int, ...] = (0, 1)
) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets given as (row, element), ordered by row: (row, signature).

    For K possible differences there are ceil((K + 1) / (spare + 1)) groups of ``parts`` parts.
    Some group has at most ``spare`` differences, so some choice of parts - spare of its parts has
    none. A choice without elements says nothing and gets no signature. Where a set has too few
    occupied parts for the guarantee, the elements of its prefix are signatures as well.

    A set signs in its own band and the next, one of them even and one odd: turn 0 gives the
    signatures of even bands, turn 1 those of odd ones. The two never meet."""
    present, starts, sizes = np.unique(rows, return_index=True, return_counts=True)
    if not len(present):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    local = np.repeat(np.arange(len(present)), sizes)
    hashed = mix(elements)
    tops = similarity.band_tops(int(similarity.largest_partner(sizes.max())) + 1)
    own_band = np.searchsorted(tops, sizes)
    found = []
    for band in (own_band + (own_band + turn) % 2 for turn in turns):
        most = similarity.differences(2 * tops[band])
        groups = -(-(most + 1) // (spare + 1))
        first_cell = np.concatenate([[0], np.cumsum(groups * parts)])
        group = hashed % groups.astype(np.uint64)[local]
        part = (hashed >> np.uint64(40)) % np.uint64(parts)
        cell = first_cell[local] + (group * np.uint64(parts) + part).astype(np.int64)
        sums = np.zeros(first_cell[-1], np.uint64)
        np.add.at(sums, cell, mix(hashed + np.uint64(1)))
        used = np.bincount(cell, minlength=first_cell[-1]).reshape(-1, parts) > 0
        sums = sums.reshape(-1, parts)
        owner = np.repeat(np.arange(len(present)), groups)
        number = np.arange(len(owner)) - (first_cell[:-1] // parts)[owner]
        tag = mix((band[owner].astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64))
        for choice, picked in enumerate(combinations(range(parts), parts - spare)):
            picked = list(picked)
            total = tag + np.uint64(choice)
            for i in picked:
                total = mix(total) + sums[:, i]
            kept = used[:, picked].any(axis=1)
            found.append((present[owner[kept]], mix(total[kept])))
        # A partner can avoid a common occupied choice only by differing at this many elements.
        safe = np.bincount(owner, np.minimum(used.sum(axis=1), spare + 1), len(present))
        partner = np.minimum(tops[band], similarity.largest_partner(sizes))
        for i in np.flatnonzero(safe <= similarity.differences(sizes + partner)):
            prefix = np.sort(hashed[starts[i] : starts[i] + sizes[i]])[: similarity.prefix(int(sizes[i]))]
            found.append((np.full(len(prefix), present[i]), mix(prefix ^ np.uint64(int(band[i]) + 1))))
    return np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])


def near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    parts: int = 3,
    spare: int = 1,
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links reach.

    Two documents are linked when their sets of distinct ``shingle``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100. Words are runs without ASCII white space, with A-Z
    lower-cased. A document with fewer words has its whole sequence as its only n-gram; one
    without words or text has none and is linked with nothing. Rows that repeat an id are judged
    one by one; a row without an id counts as a link but never gives a group its id.

    A link inside an already connected group may go untested, since it can't change a group.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return _grouped(texts, shingle, percent, parts, spare).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """docs with all their columns, but of each group of near duplicates only the document with the
    smallest id; see ``near_duplicates``. Of rows that repeat an id and a text, one stays."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = _grouped(texts, shingle, percent, 3, 1)
    chosen = F.col("doc_id").eqNullSafe(F.col("component_id"))
    rows = found.groupBy("doc_id", "set_id").agg(F.first(chosen).alias("chosen"), F.count("*").alias("n"))
    rows = saved(rows.where("not chosen or n > 1"), "repeated-texts")
    identity, number, gone, again = (fresh_name(docs, c) for c in ("_set", "_id", "_gone", "_again"))
    marks = lookup(rows.select(F.col("doc_id").alias(number), F.col("set_id").alias(identity), (~F.col("chosen")).alias(gone)))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = hash_words(batch.column(text_column), SPACES)
            ids = [_set_ids(words, *shingle_sets(words, shingle)).view(np.int64) for words in chunks]
            if ids:
                yield batch.append_column(again, pa.array(np.concatenate(ids)))

    known = docs.mapInArrow(identify, StructType([*docs.schema.fields, StructField(again, LongType())]))
    own_id = F.col(id_column).cast("long")
    set_id = F.when(F.col(again) != 0, F.col(again)).otherwise(F.xxhash64(F.lit("empty"), own_id))
    marked = known.join(marks, (set_id == F.col(identity)) & own_id.eqNullSafe(F.col(number)), "left")
    once = marked.where(F.col(gone).isNull()).select(*docs.columns)
    if rows.where("chosen").isEmpty():
        return once
    return once.unionByName(marked.where(~F.col(gone)).dropDuplicates([number, identity]).select(*docs.columns))


def _grouped(texts: DataFrame, shingle: int, percent: int, parts: int, spare: int) -> DataFrame:
    """near_duplicates with the id of each document's set."""
    similarity = Similarity(percent)
    rows = saved(
        texts.mapInArrow(_each(shingle, _identify), "doc_id long, n_shingles long, set_id long"), "shingle-sets"
    ).withColumn("set_id", F.coalesce("set_id", F.xxhash64(F.lit("empty"), "doc_id")))
    # Signatures outweigh the texts, so they are shuffled in two turns, each with half of them.
    even, odd = (
        _shared_signatures(
            texts.select("text").mapInArrow(
                _each(shingle, _Signer(similarity, parts, spare, turn)), "signature long, set_id long"
            )
        )
        for turn in (0, 1)
    )
    shared = saved(even.unionByName(odd).distinct(), "shared-signatures")
    sets = _candidate_sets(texts, rows, shared, shingle)

    # First every bucket's members are compared with one of them: in a bucket of near copies this
    # already connects them all. What is left are members of different groups.
    stars = shared.where("set_id <> first_id").select(F.col("first_id").alias("a"), F.col("set_id").alias("b"))
    links = saved(_similar(stars.distinct(), sets, similarity), "similar-sets")
    groups = connected_components(links)
    links = links.unionByName(_similar(_across(shared, groups, sets, similarity), sets, similarity))
    groups = connected_components(links)

    classes = rows.groupBy("set_id").agg(F.min("doc_id").alias("class_id")).join(groups, "set_id", "left")
    classes = classes.withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = classes.groupBy("group_id").agg(F.min("class_id").alias("component_id"))
    labels = saved(classes.join(smallest, "group_id").select("set_id", "component_id"), "near-duplicate-groups")
    return rows.join(labels, "set_id", "left").select("doc_id", "n_shingles", "set_id", "component_id")


def _each(shingle: int, emit: Callable) -> Callable:
    """Run ``emit(batch, words, rows, elements)`` on the n-gram sets of every chunk of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column("text"), SPACES):
                yield from emit(batch, words, *shingle_sets(words, shingle))

    return run


def _set_ids(words: Words, rows: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set, 0 for an empty one."""
    ids = np.zeros(len(words.counts), np.uint64)
    np.add.at(ids, rows, mix(elements ^ np.uint64(1 << 60)))
    return ids


def _identify(batch: pa.RecordBatch, words: Words, rows: np.ndarray, elements: np.ndarray):
    ids = _set_ids(words, rows, elements)
    yield pa.RecordBatch.from_pydict(
        {
            "doc_id": batch.column("doc_id").slice(words.first_row, len(ids)),
            "n_shingles": np.bincount(rows, minlength=len(ids)),
            "set_id": pa.array(ids.view(np.int64), mask=words.counts == 0),
        }
    )


class _Signer:
    """Emits the signatures of every distinct set once per task, so copies add nothing."""

    def __init__(self, similarity: Similarity, parts: int, spare: int, turn: int) -> None:
        self.settings = (similarity, parts, spare, (turn,))
        self.seen: set[int] = set()

    def __call__(self, batch: pa.RecordBatch, words: Words, rows: np.ndarray, elements: np.ndarray):
        ids = _set_ids(words, rows, elements)
        new = np.zeros(len(ids), bool)
        for row in np.unique(ids, return_index=True)[1]:
            new[row] = words.counts[row] > 0 and int(ids[row]) not in self.seen
        self.seen.update(ids[new].tolist())
        own = new[rows]
        owners, found = signatures(rows[own], elements[own], *self.settings)
        yield pa.RecordBatch.from_pydict(
            {"signature": found.view(np.int64), "set_id": ids[owners].view(np.int64)}
        )


def _shared_signatures(signed: DataFrame) -> DataFrame:
    """Buckets of different sets that share a signature: bucket, set_id, first_id. Signatures
    shared by the same sets are one bucket."""
    bucket = Window.partitionBy("signature")
    first, last = F.min("set_id").over(bucket), F.max("set_id").over(bucket)
    several = signed.select("*", first.alias("first_id"), last.alias("last_id")).where("first_id < last_id")
    members = several.select("signature", "set_id", "first_id").distinct()
    return saved(
        members.select(F.expr("bit_xor(xxhash64(set_id)) over (partition by signature)").alias("bucket"), "set_id", "first_id")
        .distinct(),
        "shared-signatures",
    )


def _candidate_sets(texts: DataFrame, rows: DataFrame, shared: DataFrame, shingle: int) -> DataFrame:
    """The n-grams of every set that shares a signature, with its size and a parity sketch."""
    wanted = rows.join(shared.select("set_id").distinct(), "set_id", "left_semi")
    ids = saved(wanted.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "set-owners")
    ids = lookup(ids.withColumnRenamed("doc_id", "owner"))
    owners = texts.join(ids, F.col("doc_id").eqNullSafe(F.col("owner")), "left_semi")
    sketch = ", ".join(f"s{i} long" for i in range(SKETCH_WORDS))
    sets = owners.mapInArrow(_each(shingle, _describe), f"set_id long, size long, {sketch}, elements binary")
    return saved(sets.dropDuplicates(["set_id"]), "candidate-sets")


def _describe(batch: pa.RecordBatch, words: Words, rows: np.ndarray, elements: np.ndarray):
    """Bit i of a sketch tells whether an odd number of the set's n-grams fall on i: two sketches
    differ in at most as many bits as their sets in n-grams."""
    n = len(words.counts)
    bits = SKETCH_WORDS * 64
    cells = rows * bits + (mix(elements) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(cells, minlength=n * bits) & 1).astype(np.uint8)
    sketches = np.packbits(odd).view(np.int64).reshape(n, SKETCH_WORDS)
    ends = np.searchsorted(rows, np.arange(n + 1))
    yield pa.RecordBatch.from_pydict(
        {
            "set_id": _set_ids(words, rows, elements).view(np.int64),
            "size": np.diff(ends),
            **{f"s{i}": sketches[:, i] for i in range(SKETCH_WORDS)},
            "elements": pa.array([elements[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
        }
    )


def _may_be_similar(similarity: Similarity) -> Column:
    """Whether the sizes and sketches of sets a and b leave the similarity possible."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    apart = sum(
        (F.bit_count(F.col(f"s{i}_a").bitwiseXOR(F.col(f"s{i}_b"))) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * similarity.percent) & (
        apart * (100 + similarity.percent) <= (size_a + size_b) * (100 - similarity.percent)
    )


def _side(sets: DataFrame, side: str, columns: list[str]) -> DataFrame:
    return sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))


OUTLINE = ["size", *(f"s{i}" for i in range(SKETCH_WORDS))]


def _similar(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, compared element by element."""
    possible = (
        pairs.join(_side(sets, "a", OUTLINE), "a")
        .join(_side(sets, "b", OUTLINE), "b")
        .where(_may_be_similar(similarity))
        .select("a", "b")
    )
    # The pairs are short and the sets long: pairs go to the sets, and only sets that take part are shuffled.
    possible = saved(possible, "possible-pairs")
    second = _side(sets, "b", ["elements"]).join(lookup(possible.select("b")), "b", "left_semi")
    both = lookup(possible).join(_side(sets, "a", ["elements"]), "a").join(second, "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("elements_a"), batch.column("elements_b")):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * common >= similarity.percent * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept))

    return both.select("a", "b", "elements_a", "elements_b").mapInArrow(compare, "a long, b long")


def _across(shared: DataFrame, groups: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of a bucket that no link connects yet and that sizes and sketches leave possible.

    Two sets often share many buckets. Each row carries the first few of its set's buckets: where
    two sets' first ones have some in common, the pair is made in the first of these alone."""
    members = shared.select("bucket", "set_id").join(groups, "set_id", "left")
    members = members.select("bucket", "set_id", F.coalesce("group_id", "set_id").alias("group_id"))
    bucket = Window.partitionBy("bucket")
    several = members.select(
        "*", F.min("group_id").over(bucket).alias("low"), F.max("group_id").over(bucket).alias("high")
    ).where("low < high")
    several = saved(several.drop("low", "high"), "open-buckets")
    first = F.slice(F.array_sort(F.collect_list("bucket")), 1, FIRST_BUCKETS).alias("first")
    outlines = sets.select("set_id", *OUTLINE).join(several.groupBy("set_id").agg(first), "set_id")
    outlined = saved(several.join(outlines, "set_id"), "open-buckets")
    one, other = (
        outlined.select(
            F.col("bucket").alias(f"bucket_{side}"),
            F.col("group_id").alias(f"group_{side}"),
            F.col("set_id").alias(side),
            *(F.col(c).alias(f"{c}_{side}") for c in [*OUTLINE, "first"]),
        )
        for side in "ab"
    )
    shared_first = F.array_min(F.array_intersect("first_a", "first_b"))
    open_pairs = one.join(
        other,
        (F.col("bucket_a") == F.col("bucket_b"))
        & (F.col("a") < F.col("b"))
        & (F.col("group_a") != F.col("group_b"))
        & _may_be_similar(similarity)
        & (F.coalesce(shared_first, "bucket_a") == F.col("bucket_a")),
    )
    return open_pairs.select("a", "b").distinct()
