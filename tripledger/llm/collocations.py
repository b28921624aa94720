"""Phrases whose words belong together, from a weighted de Bruijn graph of each language.

The graph's edges are the longest word sequences looked for, three words; its nodes are the two
words that neighbouring edges share. Only edges are counted in the texts. A node's count is the sum
of the edges that leave it plus the pieces of text that end there, and a word's count follows from
its nodes in the same way. Paths whose inner nodes have a single way in and out are compacted into
one row: the words of a path are looked up once, not once for every phrase they belong to, and its
inner nodes need no comparison, since the longer phrases around them are just as frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import saved
from tripledger.llm.wordhash import SpanHasher, text_chunks, word_spans

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_ENDS = PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# What a task works on at a time: bytes of text, and word occurrences to count.
CHUNK_BYTES = 1 << 17
BUFFER_WORDS = 1 << 17
# New words that a task collects before it merges them with all it has seen.
RECENT_WORDS = 1 << 15
END = 0  # stands for the word after a piece's last
# Words of a sample of texts get short numbers, so that three of them fit one key of 64 bits: that
# halves what is shuffled. All other words are known by their hashes; results do not depend on it.
NUMBER_BITS = 21
NUMBERED_WORDS = 1 << 20
SAMPLE_TEXTS = 20_000


def find_collocations(
    docs: DataFrame,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank (from 1), phrase, a, l, r, n and score.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and those into words at blanks and tabs,
    with A-Z lower-cased. A phrase of two or three words counts if it occurs ``least`` times or more
    (a, overlaps included), unless a longer such phrase that contains it occurs at least
    ``covered_percent`` percent as often. It scores 1,000,000 a² / (l r), rounded down, where l and
    r are the counts of its two parts where they fit together worst; n counts all words. Equal
    scores go by the higher a, then by the phrase's bytes.

    A null language is ``und``; null and blank texts have no words; repeated rows all count. Words
    are told apart by 62-bit hashes.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.col(text_column).alias("text"))
    numbered = _numbered_words(texts.select("text"))
    edges = texts.mapInArrow(partial(_count_edges, numbered), "lang string, x long, y long, z long, n long")
    graph = saved(_flows(edges, least), "phrase-graph")
    words = graph.where("length = 1").select("lang", F.col("a").alias("word"), F.col("n").alias("word_n"))
    spelled = texts.select("text").mapInArrow(partial(_spell, numbered), "word long, spelling binary")
    spelled = spelled.join(words.select("word").distinct(), "word", "left_semi").dropDuplicates(["word"])
    words = saved(words.join(spelled, "word").withColumn("spelling", F.col("spelling").cast("string")), "phrase-words")

    paths = _with_words(_compacted(graph, covered_percent), words)
    size = F.size("words")
    places = F.sequence(F.lit(0), F.greatest(size - 3, F.lit(0)))
    scored = paths.select("lang", F.col("n").alias("a"), F.inline(F.transform(places, _candidate)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = graph.where("length = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _buffers(batches: Iterator[pa.RecordBatch], read: Callable) -> Iterator[list[np.ndarray]]:
    """What ``read`` gives for every chunk of texts, joined to arrays of about BUFFER_WORDS words."""
    held, size = [], 0
    for batch in batches:
        for first_row, data, bounds in text_chunks(batch.column("text"), CHUNK_BYTES):
            held.append(read(batch, first_row, data, bounds))
            size += len(held[-1][0])
            if size >= BUFFER_WORDS:
                yield [np.concatenate(c) for c in zip(*held)]
                held, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def _numbered_words(texts: DataFrame) -> np.ndarray:
    """The hashes of up to NUMBERED_WORDS frequent words of about SAMPLE_TEXTS texts, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (hashes,) in _buffers(batches, lambda _, __, data, bounds: (_hashes(data, bounds),)):
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    counts = texts.sample(share, seed=1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = counts.orderBy(F.desc("n"), "word").limit(NUMBERED_WORDS).toArrow()["word"]
    return np.sort(np.asarray(words, np.int64).view(np.uint64))


def _hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return SpanHasher(data)(*word_spans(data, bounds, WORD_ENDS))


def _codes(hashes: np.ndarray, numbered: np.ndarray) -> np.ndarray:
    """A numbered word's place, from 1, or a hash above all numbers."""
    if not len(numbered):
        return hashes >> np.uint64(2) | np.uint64(1 << 62)
    place = np.minimum(np.searchsorted(numbered, hashes), len(numbered) - 1)
    return np.where(numbered[place] == hashes, place.astype(np.uint64) + np.uint64(1), hashes >> np.uint64(2) | np.uint64(1 << 62))


def _count_edges(numbered: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word with the two after it in its piece (END beyond), as a key, counted within a task."""
    langs: dict[str, int] = {}

    def read(batch: pa.RecordBatch, first_row: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends = word_spans(data, bounds, WORD_ENDS)
        a = _codes(SpanHasher(data)(starts, ends), numbered)
        rows = np.searchsorted(bounds, starts, "right") - 1
        piece = np.cumsum(PIECE_ENDS[data])[starts] + rows
        goes_on = np.append(piece[1:] == piece[:-1], False)[: len(a)]
        b = np.where(goes_on, np.roll(a, -1), END).astype(np.uint64)
        c = np.where(goes_on, np.roll(b, -1), END).astype(np.uint64)
        held = batch.column("lang").slice(first_row, len(bounds) - 1).dictionary_encode()
        numbers = np.array([langs.setdefault(name, len(langs)) for name in held.dictionary.to_pylist()], np.uint64)
        return numbers[np.asarray(held.indices)[rows]], a, b, c

    for lang, a, b, c in _buffers(batches, read):
        short = (a | b | c) >> np.uint64(NUMBER_BITS) == 0
        packed = (a << np.uint64(2 * NUMBER_BITS)) | (b << np.uint64(NUMBER_BITS)) | c | np.uint64(1 << 63)
        x, y, z = np.where(short, packed, a), np.where(short, 0, b).astype(np.uint64), np.where(short, 0, c).astype(np.uint64)
        order = np.argsort(x + y * np.uint64(0x9E3779B97F4A7C15) + z * np.uint64(0xBF58476D1CE4E5B9))
        columns = [k[order] for k in (lang, x, y, z)]
        new = np.ones(len(order), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in columns], axis=0)
        at = np.flatnonzero(new)
        lang, *keys = (k[at] for k in columns)
        names = pa.DictionaryArray.from_arrays(pa.array(lang.astype(np.int32)), pa.array(list(langs), pa.string()))
        yield pa.RecordBatch.from_arrays(
            [names.cast(pa.string()), *(pa.array(k.view(np.int64)) for k in keys), pa.array(np.diff(np.append(at, len(order))))],
            ["lang", "x", "y", "z", "n"],
        )


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _spell(numbered: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their hashes, each once per task."""
    seen = recent = np.zeros(0, np.uint64)
    for batch in batches:
        for _, data, bounds in text_chunks(batch.column("text"), CHUNK_BYTES):
            starts, ends = word_spans(data, bounds, WORD_ENDS)
            words, first = np.unique(_codes(SpanHasher(data)(starts, ends), numbered), return_index=True)
            new = ~(_among(words, seen) | _among(words, recent))
            recent = np.union1d(recent, words[new])
            if len(recent) > RECENT_WORDS:
                seen, recent = np.union1d(seen, recent), recent[:0]
            lower, first = LOWER[data].tobytes(), first[new]
            spelling = [lower[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[new].view(np.int64)), pa.array(spelling, pa.binary())], ["word", "spelling"]
            )


def _flows(edges: DataFrame, least: int) -> DataFrame:
    """Counts of phrases of 3, 2 and 1 words (length, a, b, c, n) that occur ``least`` times or
    more, and each language's total as length 0. Every count is passed on to the phrase without
    its last word, so each length is summed from the next longer one."""
    keys = ["lang", "length", "x", "y", "z"]
    counts = edges.withColumn("length", F.lit(3))
    for length in (3, 2, 1):
        counts = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
        words = _key_words()
        kept = (F.col("n") >= least) & (words[length - 1] != END)
        shorter = F.struct("lang", F.lit(length - 1).alias("length"), *_word_key(words[: length - 1]), "n")
        own = F.struct(*keys, "n")
        counts = counts.select(
            F.inline(
                F.when(F.col("length") != length, F.array(own)).when(kept, F.array(own, shorter)).otherwise(F.array(shorter))
            )
        )
    counts = counts.groupBy(*keys).agg(F.sum("n").alias("n"))
    return counts.select("lang", "length", *(word.alias(name) for word, name in zip(_key_words(), "abc")), "n")


def _key_words() -> list[Column]:
    """The three words of a key x, y, z: numbers in x if its highest bit is set, else one in each."""
    number = [F.shiftright("x", NUMBER_BITS * i).bitwiseAND((1 << NUMBER_BITS) - 1) for i in (2, 1, 0)]
    return [F.when(F.col("x") < 0, n).otherwise(F.col(c)) for n, c in zip(number, "xyz")]


def _word_key(words: list[Column]) -> list[Column]:
    """The key of up to three words; see _key_words."""
    words = words + [F.lit(END).cast("long")] * (3 - len(words))
    short = F.greatest(*words) < 1 << NUMBER_BITS
    packed = F.lit(-(1 << 63))
    for i, word in enumerate(words):
        packed = packed.bitwiseOR(F.shiftleft(word, NUMBER_BITS * (2 - i)))
    return [F.when(short, packed).otherwise(words[0]).alias("x")] + [
        F.when(short, 0).otherwise(word).cast("long").alias(name) for word, name in zip(words[1:], "yz")
    ]


def _node(first: str, second: str) -> Column:
    return F.struct("lang", F.col(first).alias("a"), F.col(second).alias("b"))


def _compacted(graph: DataFrame, covered_percent: int) -> DataFrame:
    """Paths of the graph: lang, words (hashes), flows (the counts of its nodes, in order) and n,
    the count of each of its edges. A node that no frequent edge covers is a path of two words."""
    nodes = graph.where("length = 2").select(_node("a", "b").alias("node"), F.col("n").alias("flow"))
    start, end = (nodes.select(F.col("node").alias(s), F.col("flow").alias(f"{s}_flow")) for s in ("start", "end"))
    edges = graph.where("length = 3").select("*", _node("a", "b").alias("start"), _node("b", "c").alias("end"))
    edges = saved(edges.join(start, "start").join(end, "end").drop("length"), "phrase-edges")

    sides = [edges.select("n", F.col(s).alias("node"), F.col(f"{s}_flow").alias("flow"), back.alias("back"))
             for s, back in (("start", F.lit(None)), ("end", F.col("start")))]
    sides = sides[0].unionByName(sides[1])
    covered = sides.where(F.col("n") * 100 >= F.col("flow") * covered_percent).select("node").distinct()
    alone = nodes.join(covered, "node", "left_anti").select(
        "node.lang", F.array("node.a", "node.b").alias("words"), F.array("flow").alias("flows"), F.col("flow").alias("n")
    )

    # Nodes that one edge enters and one leaves, each with the node's whole flow.
    inner = sides.where("n = flow").groupBy("node").agg(F.count("*").alias("ways"), F.max("back").alias("back"))
    steps = _first_inner_nodes(saved(inner.where("ways = 2").select("node", "back"), "inner-nodes"))
    steps = steps.select("node", F.col("back").alias("path"), F.col("steps") + 1)
    placed = edges.join(steps.toDF("start", "path", "place"), "start", "left")
    follows = F.col("end_flow") == F.col("n")
    ends = steps.select(F.col("node").alias("end"), F.lit(True).alias("leads_in"))
    placed = placed.join(ends, "end", "left").withColumn(
        "path", F.coalesce("path", F.when(F.col("leads_in") & follows, F.col("end")))
    )
    whole = F.struct(F.coalesce("path", "start").alias("node"), F.when(F.col("path").isNull(), F.col("c")).alias("c"))
    edge = F.struct(F.coalesce("place", F.lit(0)).alias("place"), "a", "b", "c", "start_flow", "end_flow")
    chains = placed.groupBy(whole.alias("path"), "lang", "n").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    first = F.col("edges")[0]
    return chains.select(
        "lang", F.concat(F.array(first.a, first.b), F.col("edges.c")).alias("words"),
        F.concat(F.array(first.start_flow), F.col("edges.end_flow")).alias("flows"), "n",
    ).unionByName(alone)


def _first_inner_nodes(inner: DataFrame) -> DataFrame:
    """For every inner node the first one of its path (back) and the steps from there: each pass
    doubles how far a node looks back."""
    known = inner.select(F.col("node").alias("back"), F.lit(1).alias("steps"))
    reach = inner.join(known, "back", "left").select(
        "node", F.when(F.col("steps").isNull(), F.col("node")).otherwise(F.col("back")).alias("back"),
        F.coalesce("steps", F.lit(0)).alias("steps"),
    )
    total = -1
    while True:
        reach = saved(reach, "path-steps")
        before, total = total, reach.agg(F.sum("steps")).first()[0]
        if total == before or not total:
            return reach
        further = reach.select(F.col("node").alias("back"), F.col("back").alias("next"), F.col("steps").alias("more"))
        reach = reach.join(further, "back").select("node", F.col("next").alias("back"), (F.col("steps") + F.col("more")).alias("steps"))


def _with_words(paths: DataFrame, words: DataFrame) -> DataFrame:
    """The paths with each word's count and spelling in place of its hash."""
    paths = saved(paths.withColumn("path", F.struct(F.xxhash64("words"), F.col("words")[0], F.col("words")[1], "n")), "phrase-paths")
    held = paths.select("lang", "path", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"])
    held = held.groupBy("lang", "path").agg(F.array_sort(F.collect_list(F.struct("place", "word_n", "spelling"))).alias("found"))
    return paths.drop("words").join(held.withColumnRenamed("found", "words"), ["lang", "path"])


def _candidate(place: Column) -> Column:
    """The phrase of a path from a place on, cut where its parts fit together worst."""
    words, flows = F.col("words"), F.col("flows")
    first, second, third = (F.get(words, place + i) for i in range(3))
    a = F.col("n")

    def cut(number: int, left: Column, right: Column) -> Column:
        wide = [x.cast("decimal(38,0)") for x in (a, left, right)]
        score = F.call_function("div", wide[0] * wide[0] * 1000000, wide[1] * wide[2])
        return F.struct(score.alias("score"), F.lit(number).alias("cut"), left.alias("l"), right.alias("r"))

    two = cut(1, first.word_n, second.word_n)
    three = F.least(cut(1, first.word_n, F.get(flows, place + 1)), cut(2, F.get(flows, place), third.word_n))
    worst = F.when(F.size(words) == 2, two).otherwise(three)
    phrase = F.array_join(F.slice(F.transform(words, lambda w: w.spelling), place + 1, 3), " ")
    return F.struct(phrase.alias("phrase"), worst.l.alias("l"), worst.r.alias("r"), worst.score.alias("score"))
