"""Packing of tokenized documents into sequences of one length, with hardly any padding.

Documents longer than a sequence fill whole sequences first. The rests are packed by minimum bin
slack: for each sequence, a bitset of reachable sums over the rests' lengths finds the choice that
fills it closest to its capacity, and the counts of each length are traced back.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.wordhash import EXACT_BYTES, SPACES, SpanHasher, text_chunks

END_OF_DOCUMENT = 0
# Rests that wait in a task before sequences are filled from them.
WAITING = 4096
CACHED_IDS = 16_000_000
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, sequence_tokens long"
)


# How a byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, whose ids are in the order of its merges, for the
    faster encoder. The file's added tokens keep their own ids wherever they stand in a text.

    The file writes every byte as a printable character: itself where it is one, else the next
    free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    vocabulary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Token ids of texts. Text is cut where white space follows a visible character, where no
    token of a byte-level BPE can lie; each distinct piece is encoded once and remembered."""

    def __init__(self, tokenizer_file: str) -> None:
        self.encoding = byte_level_encoding(tokenizer_file)
        self.added = sorted(self.encoding.special_tokens_set)
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        # All remembered ids in a row, and where each piece's start; piece 0 ends a document.
        self.ids, self.starts, self.sizes = np.array([END_OF_DOCUMENT], np.uint32), np.array([0]), np.array([1])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each chunk of rows: its first row, all ids, and where each row's ids end. Every row
        ends with END_OF_DOCUMENT."""
        for first_row, data, bounds in text_chunks(texts):
            starts, pieces = self._pieces(data, bounds)
            rows_end = np.searchsorted(starts, bounds[1:])
            order = np.insert(pieces, rows_end, 0)
            lengths = self.sizes[order]
            ends = np.cumsum(lengths)
            take = np.arange(ends[-1]) + np.repeat(self.starts[order] - (ends - lengths), lengths)
            yield first_row, self.ids[take], ends[rows_end + np.arange(len(rows_end))]
            if len(self.ids) > CACHED_IDS:
                self._clear()

    def _encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        space = SPACES[data]
        # Beyond ASCII, only U+00C0 to U+00FF are known here not to be white space.
        visible = (data > 0x20) & (data < 0x7F)
        visible[1:] |= data[:-1] == 0xC3
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & visible[:-1]
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, first, places = np.unique(SpanHasher(data, EXACT_BYTES)(starts, ends), return_index=True, return_inverse=True)
        numbers = np.array([self.known.get(h, -1) for h in hashes.tolist()])
        new = np.flatnonzero(numbers < 0)
        texts = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in first[new]]
        encoded = [self._encode(t) for t in texts]
        numbers[new] = np.arange(len(new)) + len(self.sizes)
        self.known.update(zip(hashes[new].tolist(), numbers[new].tolist()))
        sizes = np.array([len(e) for e in encoded], np.int64)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum()))
        return starts, numbers[places]


class Piece(NamedTuple):
    """Some consecutive ids of a document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def fullest_choice(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to the capacity from below.

    ``counts`` holds how many there are of each length. Bit s of the bitset says that s is a
    reachable sum; each step adds some copies of one length, and is undone while tracing back."""
    reachable, steps = 1, []
    limit, full = (1 << (capacity + 1)) - 1, 1 << capacity
    lengths = sorted(n for n in counts if n <= capacity)
    # Long and short ones in turn, which soon fill a sequence wholly.
    for i in range(len(lengths)):
        length = lengths[i // 2] if i % 2 else lengths[-1 - i // 2]
        left, copies = min(counts[length], capacity // length), 1
        while left and not reachable & full:
            copies = min(copies, left)
            steps.append((reachable, length, copies))
            reachable |= reachable << length * copies & limit
            left, copies = left - copies, copies * 2
        if reachable & full:
            break
    total, taken = reachable.bit_length() - 1, defaultdict(int)
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            taken[length] += copies
    return dict(taken)


class _Packer:
    """Fills the sequences of one task."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.rests: dict[int, list[Piece]] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.waiting = self.waiting_ids = 0
        self.rows: list[tuple] = []

    def add(self, piece: Piece) -> None:
        whole = len(piece.ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._fill([piece._replace(start=piece.start + start, ids=piece.ids[start : start + self.capacity])])
        if whole < len(piece.ids):
            self._wait(piece._replace(start=piece.start + whole, ids=piece.ids[whole:].copy()))

    def _wait(self, piece: Piece) -> None:
        length = len(piece.ids)
        self.rests[length].append(piece)
        self.counts[length] = len(self.rests[length])
        self.waiting += 1
        self.waiting_ids += length

    def _fill(self, pieces: list[Piece]) -> None:
        offset, total = 0, sum(len(p.ids) for p in pieces)
        for p in pieces:
            crc = zlib.crc32(p.ids.astype("<u4").tobytes())
            self.rows.append((p.doc_id, p.start, len(p.ids), crc, p.doc_tokens, self.sequence, offset, total))
            offset += len(p.ids)
        self.sequence += 1

    def _take(self, length: int) -> Piece:
        piece = self.rests[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.rests[length], self.counts[length]
        self.waiting -= 1
        self.waiting_ids -= length
        return piece

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` rests wait. A gap that no choice of rests fills
        takes the first part of one more; what is left at the very end goes into sequences whose
        lengths are powers of two, which need no padding."""
        while self.waiting > keep:
            few = self.waiting_ids < self.capacity
            room = 1 << self.waiting_ids.bit_length() - 1 if few else self.capacity
            chosen = [self._take(n) for n, copies in fullest_choice(self.counts, room).items() for _ in range(copies)]
            gap = room - sum(len(p.ids) for p in chosen)
            if gap:
                longest = self._take(max(self.rests))
                chosen.append(longest._replace(ids=longest.ids[:gap]))
                self._wait(longest._replace(start=longest.start + gap, ids=longest.ids[gap:]))
            self._fill(chosen)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset and sequence_tokens.

    A document is its text's ids followed by END_OF_DOCUMENT, which is all there is of an empty or
    null text. Every id lies in exactly one piece, and the pieces of a sequence follow each other
    without gaps. Sequences hold ``capacity`` ids; the few last ones of a task hold a smaller power
    of two. Each task packs its own documents, so nothing is shuffled, and a lost task packs them
    the same way again. ``tokenizer_file`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, ids, ends in encoder.encode(batch.column("text")):
                for i, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
                    packer.add(Piece(doc_ids[row + i], 0, ids[start:end], int(end - start)))
                    if packer.waiting > WAITING:
                        packer.pack(WAITING // 2)
                yield _table(packer)
        packer.pack(0)
        yield _table(packer)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, SCHEMA)


def _table(packer: _Packer) -> pa.RecordBatch:
    columns = list(zip(*packer.rows)) or [()] * 8
    packer.rows = []
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
