"""Toxicity of texts whose worst words may be disguised.

Writers hide words by look-alike characters, spacing and repetition. Such spans are taken for the
output of a noisy channel: a Viterbi search through the letters that each character may stand for
finds the likeliest word under a character model of the whole corpus. Words and restored words are
then scored by word stems that labelled toxic documents hold far more often than others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import keep_texts, saved
from tripledger.llm.wordhash import NON_ALPHANUMERIC, SpanHasher, text_chunks, word_spans

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e", "£": "l",
}
SPACERS = " .-_*"
ONE_LETTER_WORDS = "aeiouyà"
# Characters that are restored at a time, and a length beyond which spaced letters may be a sentence.
LONGEST_DISGUISE = 40
SPACED_WORD = 8
# Cost of a letter (its negative log-probability) beyond which text isn't language: words written
# together cost 2 to 4, encoded data and checksums 5 to 7.
NO_LANGUAGE = 4.5
_REPEATED = re.compile(r"(.)\1{3,}", re.DOTALL)

# Letters of the character model: 0 is any break between words, others share the last class.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýßœ"
_CLASS = {c: i + 1 for i, c in enumerate(LETTERS)}
N_CLASSES = len(LETTERS) + 2

STEM_BYTES = (4, 5, 6, 7, 8)
MAX_EXAMPLES = 20_000


def letter_classes(text: str) -> np.ndarray:
    """The model's class of every character of a text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return _TABLE[np.minimum(points, len(_TABLE) - 1)]


_TABLE = np.full(0x180, N_CLASSES - 1)
_TABLE[:0xC0] = 0
for _letter, _number in _CLASS.items():
    _TABLE[ord(_letter)] = _number


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_CLASSES**3, np.int64)
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column("text")):
                c = letter_classes(f"  {data.tobytes().decode('utf-8', 'replace')} ")
                total += np.bincount((c[:-2] * N_CLASSES + c[1:-1]) * N_CLASSES + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"letters": seen, "n": total[seen]})

    counted = texts.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    total = np.full(N_CLASSES**3, 0.1)
    for letters, n in counted.collect():
        total[letters] += n
    total = total.reshape((N_CLASSES,) * 3)
    return np.log(total / total.sum(axis=2, keepdims=True))


_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_LIKE = np.isin(_BYTES, [ord(c) for c in LOOKALIKES if ord(c) < 128])
_SIGN = _LIKE & NON_ALPHANUMERIC
_SPACER = np.isin(_BYTES, [ord(c) for c in SPACERS])
_DISGUISE = re.compile(rf"[{re.escape(''.join(LOOKALIKES))}][^\W\d_]|([a-z])\1\1", re.IGNORECASE)


def disguised_spans(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, str]]:
    """Row and text of every span that may hide words: words in which a letter follows a look-alike
    or comes three times in a row, and single letters or look-alikes set apart, one letter at least."""
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where characters start
    if len(at) < 3:
        return []
    chars = data[at]
    letter, like, spacer = _LETTER[chars], _LIKE[chars], _SPACER[chars]
    first = np.searchsorted(at, bounds[:-1][bounds[:-1] < bounds[1:]])  # of each row
    first = first[first < len(at)]
    second = first[first + 1 < len(at)] + 1

    odd = np.zeros(len(at), bool)
    odd[1:] = like[:-1] & letter[1:]
    odd[first] = False
    thrice = np.zeros(len(at), bool)
    thrice[2:] = letter[2:] & (chars[2:] == chars[1:-1]) & (chars[2:] == chars[:-2]) & (chars[2:] < 128)
    thrice[first] = thrice[second] = False
    starts, ends = word_spans(data, bounds, NON_ALPHANUMERIC & ~_LIKE)
    words = np.unique(np.searchsorted(starts, at[odd | thrice], "right") - 1)
    spans = list(zip(starts[words].tolist(), ends[words].tolist()))

    def beside(kind: np.ndarray) -> np.ndarray:
        """Whether the character before or after, in the same row, is of this kind."""
        before, after = np.zeros(len(at), bool), np.zeros(len(at), bool)
        before[1:], after[:-1] = kind[:-1], kind[1:]
        before[first] = False
        after[first[first > 0] - 1] = False
        return before | after

    # A sign beside a letter is punctuation or a spacer; a star may also be a spacer beside a sign.
    star, sign = chars == ord("*"), _SIGN[chars]
    plain = ~NON_ALPHANUMERIC[chars]
    alone = (letter | like) & ~beside(plain) & ~(sign & beside(sign & ~star)) & ~(star & beside(star))
    follows = np.zeros(len(at), bool)  # a single letter two places after another
    follows[2:] = alone[2:] & spacer[1:-1] & alone[:-2]
    follows[first] = follows[second] = False
    goes_on = np.append(follows[2:], [False, False])
    letters = np.append(0, np.cumsum(letter))
    edges = np.append(at, len(data))
    # Between two of a run's characters stands a spacer, so runs never overlap.
    for a, b in zip(np.flatnonzero(alone & ~follows & goes_on).tolist(), np.flatnonzero(follows & ~goes_on).tolist()):
        if b - a >= 4 and letters[b + 1] > letters[a]:
            spans.append((int(edges[a]), int(edges[b + 1])))
    rows = np.searchsorted(bounds, [a for a, _ in spans], "right") - 1
    return [(int(r), data[a:b].tobytes().decode("utf-8", "replace")) for r, (a, b) in zip(rows, spans)]


def _joined(span: str) -> str | None:
    """A run of single characters without the spacers between them; None for any other span."""
    return span[::2] if len(span) > 4 and all(c in SPACERS for c in span[1::2]) else None


def readings(span: str) -> Iterator[tuple[str, bool]]:
    """The parts of a disguised span to restore, and whether words may start anywhere in each.

    A run of single characters may be one word, start with a word or number of one character, or
    be a whole sentence. Long spans are read in overlapping windows."""
    spaced = _joined(span)
    text = _REPEATED.sub(r"\1\1\1", (spaced or span).lower())
    if len(text) <= LONGEST_DISGUISE:
        yield text, False
        if spaced and (text[0] in ONE_LETTER_WORDS or text[0] in LOOKALIKES):
            yield text[1:], False
    if len(text) > (SPACED_WORD if spaced else LONGEST_DISGUISE):
        step = LONGEST_DISGUISE // 2
        for start in range(0, max(1, len(text) - step), step):
            part = text[start : start + LONGEST_DISGUISE]
            if spaced or _DISGUISE.search(part):
                yield part, True


def restore(span: str, model: np.ndarray, language_only: bool = False) -> str:
    """The likeliest word behind a disguised span.

    Every character may be any letter that it looks like; one that repeats the last may also be
    dropped. States are the last two letters of the word so far. With ``language_only``, letters
    as unlikely as encoded data give an empty word."""
    span = (_joined(span) or span).lower().strip(".,;:?!()\"'")
    states = {(0, 0): (0.0, "")}
    last = ""
    for char in span:
        following: dict[tuple[int, int], tuple[float, str]] = {}
        letters = LOOKALIKES.get(char, char)
        for (a, b), (cost, word) in states.items():
            options = [(cost + model[a, b, k], (b, k), word + c) for c in letters if (k := _CLASS.get(c, N_CLASSES - 1))]
            if char == last:
                options.append((cost - 0.5, (a, b), word))
            for value, state, longer in options:
                if state not in following or value > following[state][0]:
                    following[state] = (value, longer)
        states, last = following, char
    cost, word = max((cost + model[a, b, 0], word) for (a, b), (cost, word) in states.items())
    return "" if language_only and cost < -NO_LANGUAGE * len(span) else word


@dataclass
class _Reader:
    """Turns texts into hashed stems, those of restored words included."""

    model: np.ndarray
    known: dict[tuple[str, bool], str] = field(default_factory=dict)

    def stems(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each chunk: first row, number of rows, and row, word and stem hash of every stem."""
        for first_row, data, bounds in text_chunks(texts):
            rows, words, stems = _word_stems(data, bounds)
            restored: dict[bool, list[str]] = {anywhere: [""] * (len(bounds) - 1) for anywhere in (False, True)}
            for row, span in disguised_spans(data, bounds):
                for part, anywhere in readings(span):
                    restored[anywhere][row] += f"{self._restored(part, anywhere)} "
            for anywhere, texts_of_rows in restored.items():
                if any(texts_of_rows):
                    lines = [r.encode() for r in texts_of_rows]
                    more = (_stems_anywhere if anywhere else _word_stems)(
                        np.frombuffer(b"".join(lines), np.uint8), np.append(0, np.cumsum([len(x) for x in lines]))
                    )
                    rows, words, stems = (np.concatenate(x) for x in zip((rows, words, stems), more))
            yield first_row, len(bounds) - 1, rows, words, stems

    def _restored(self, part: str, anywhere: bool) -> str:
        if (part, anywhere) not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[part, anywhere] = restore(part, self.model, anywhere)
        return self.known[part, anywhere]


def _word_stems(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and stem hash of every word and of its first bytes."""
    starts, ends = word_spans(data, bounds, NON_ALPHANUMERIC)
    rows = np.searchsorted(bounds, starts, "right") - 1
    hashed = SpanHasher(data)
    whole = hashed(starts, ends)
    out = [(rows, whole, whole)]
    for size in STEM_BYTES:
        longer = ends - starts > size
        first = starts[longer]
        out.append((rows[longer], whole[longer], hashed(first, first + size) + np.uint64(size)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _stems_anywhere(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_word_stems`` for words written together: a word of any stem's length, or the start of
    a longer one, may stand at every place."""
    starts, ends = word_spans(data, bounds, NON_ALPHANUMERIC)
    ends_at = np.repeat(ends, ends - starts)
    places = np.flatnonzero(~NON_ALPHANUMERIC[data])
    hashed = SpanHasher(data)
    out = [(np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2)]
    for size in STEM_BYTES:
        first = places[places + size <= ends_at]
        rows = np.searchsorted(bounds, first, "right") - 1
        word, stem = hashed(first, first + STEM_BYTES[0]), hashed(first, first + size)
        out += [(rows, word, stem), (rows, word, stem + np.uint64(size))]
    return tuple(np.concatenate(x) for x in zip(*out))


@dataclass(frozen=True)
class ToxicStems:
    """Stems that mark toxic texts, with their weights, ordered by hash; and how much their
    evidence counts: a constant, then a factor for the worst word and one for all of them."""

    stems: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def evidence(self, n: int, rows: np.ndarray, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """For each text: the weight of its worst word, and (as a logarithm) of all its marked words."""
        out = np.zeros((n, 2))
        if not len(self.stems) or not len(stems):
            return out
        table = np.zeros(1 << 20, bool)
        table[self.stems >> np.uint64(44)] = True
        maybe = np.flatnonzero(table[stems >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.stems, stems[maybe]), len(self.stems) - 1)
        hit = self.stems[at] == stems[maybe]
        worst: dict[tuple[int, int], float] = {}
        for row, word, weight in zip(rows[maybe[hit]].tolist(), words[maybe[hit]].tolist(), self.weights[at[hit]].tolist()):
            worst[row, word] = max(weight, worst.get((row, word), 0.0))
        for (row, _), weight in worst.items():
            out[row, 0] = max(out[row, 0], weight)
            out[row, 1] += weight
        out[:, 1] = np.log1p(out[:, 1])
        return out

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        logit = self.coefficients[0] + evidence @ self.coefficients[1:]
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic text), one row per document.

    ``labels`` holds the id and label (0 or 1) of the documents to learn from, of which up to about
    ``max_examples``, chosen by their ids' hashes, are read; the character model counts every text.
    Rows with a null id or label are passed over. A null text is scored like an empty one. Without
    examples of both classes every score is 0.5.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    judge = _learn(texts, labels, id_column, label_column, max_examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, scores in judge(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(scores)), scores], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")


def keep_civil_documents(
    docs: DataFrame, labels: DataFrame, below: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents under a toxicity score, with all their columns; see ``score_toxicity``. Without
    examples to learn from, all are kept."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    judge = _learn(texts, labels, id_column, "toxic", MAX_EXAMPLES)
    return keep_texts(docs, text_column, lambda t: np.concatenate([np.asarray(s) for _, s in judge(t)]) <= below)


def _learn(texts: DataFrame, labels: DataFrame, id_column: str, label_column: str, max_examples: int) -> Callable:
    """A function that gives the scores of an array of texts, chunk by chunk."""
    model = letter_model(texts)
    labelled = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).alias("label"))
    labelled = labelled.where("label in (0, 1) and doc_id is not null").distinct()
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    examples = saved(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"), "toxicity-examples")
    stems = _fit(examples, model)
    readers: list[_Reader] = []  # one for each task, which remembers the words it has restored
    held = texts.sparkSession.sparkContext.broadcast((model, stems))

    def judge(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        model, stems = held.value
        if not readers:
            readers.append(_Reader(model))
        for row, n, *found in readers[0].stems(texts):
            yield row, pa.array(stems.scores(stems.evidence(n, *found)) if stems else np.full(n, 0.5))

    return judge


def _fit(examples: DataFrame, model: np.ndarray) -> ToxicStems | None:
    """Weigh the stems of one half of the examples by their log-odds, and learn from the other half
    how much evidence makes a text toxic. Every stem that marks toxic examples counts; there are as many
    as the examples, whose number is limited, hold."""
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            label = np.asarray(batch.column("label")).astype(np.int64)
            for row, n, rows, _, stems in reader.stems(batch.column("text")):
                order = np.lexsort((stems, rows))
                rows, stems = rows[order], stems[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (stems[1:] != stems[:-1])
                toxic = label[row : row + n]
                found, place, docs = np.unique(stems[new], return_inverse=True, return_counts=True)
                bad = np.bincount(place, toxic[rows[new]], len(found)).astype(np.int64)
                columns = [np.append(found.view(np.int64), 0), np.append(bad, toxic.sum()), np.append(docs, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["stem", "toxic", "n"])

    counted = examples.where(half == 0).select("label", "text").mapInArrow(count, "stem long, toxic long, n long")
    counted = saved(counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "stem-counts")
    whole = counted.where("stem = 0").first()
    if not whole or not 0 < whole.toxic < whole.n:
        return None
    odds = F.log(
        ((F.col("toxic") + 0.1) / whole.toxic) / ((F.col("n") - F.col("toxic") + 0.1) / (whole.n - whole.toxic))
    )
    marked = counted.where("stem <> 0 and toxic >= 3").select("stem", odds.alias("weight")).where("weight > 3").toArrow()
    stems = np.asarray(marked.column("stem")).view(np.uint64)
    order = np.argsort(stems)
    found = ToxicStems(stems[order], np.asarray(marked.column("weight"))[order], np.zeros(3))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            for row, n, *stems in reader.stems(batch.column("text")):
                worst, every = found.evidence(n, *stems).T
                columns = [batch.column("label").slice(row, n), pa.array(worst), pa.array(every)]
                yield pa.RecordBatch.from_arrays(columns, ["label", "worst", "every"])

    rest = examples.where(half == 1).select(F.col("label").cast("long").alias("label"), "text")
    seen = np.array(rest.mapInArrow(weigh, "label long, worst double, every double").collect(), float).reshape(-1, 3)
    return ToxicStems(found.stems, found.weights, _logistic(seen[:, 1:], seen[:, 0]))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients of a slightly regularised logistic regression, constant first, by Newton's method."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    weights = np.zeros(rows.shape[1])
    penalty = np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
    return weights
