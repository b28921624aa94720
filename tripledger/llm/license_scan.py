"""License notices in texts: exact phrases, and passages that contain most of a notice's words.

Passages are overlapping windows of words, twice as long as the notice, wherever its lines break.
They and the notices are joined as sets of words. The words of each notice are put in order of their
frequency in all texts, rarest first. A window that contains enough of the notice must contain one of
its first few words, so windows without one are never compared. All of it is built from Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import rename_clashing

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license wherever their words stand side by side, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices by label, as they commonly stand in texts, without version numbers.
NOTICES = {
    "apache": "licensed under the apache license version",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc",
    "cc-by-sa": "licensed under cc by sa",
    "gnu": "this work is licensed under the gnu general public license version",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mozilla": "subject to the terms of the mozilla public license",
    "public-domain": "dedicated to the public domain",
}


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """docs with n_words, n_base, first_word, last_word, base_labels, labels and score.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased; a null
    text is empty. The base columns count the places of ``phrases`` and give the first and last
    word they start at (null without one). ``labels`` adds every notice of which one passage, up to
    twice as long, contains at least ``containment`` of the distinct words; ``score`` is the largest
    share of a notice found in a passage, or 1 where a phrase stands. Columns of these names are replaced.
    """
    # Of all other letters only the Kelvin sign would become a plain one, and no phrase has a k.
    docs, old_names = rename_clashing(docs, ("_spaced", "_words", "_places", "_base", "_shares"))
    text_column = {old: new for new, old in old_names.items()}.get(text_column, text_column)
    text = F.lower(F.coalesce(F.col(text_column), F.lit("")))
    kept = [c for c in docs.columns if c not in ADDED]
    spaced = docs.select(*kept, _words(text).alias("_spaced"))
    counts = _word_counts(spaced, sorted({w for n in notices.values() for w in n.split()}))
    joined = {name: _NoticeJoin(notice, containment, counts) for name, notice in notices.items()}

    has = {phrase: F.contains(F.concat(F.lit(" "), "_spaced", F.lit(" ")), F.lit(f" {phrase} ")) for phrase in phrases}
    rare = "|".join(sorted({w for j in joined.values() for w in j.prefix}))
    has_rare = F.col("_spaced").rlike(rf"(^| )({rare})( |$)")
    # A column of its own, since a lambda would split the text again for every word.
    spaced = spaced.withColumn("_words", F.when(reduce(Column.__or__, has.values(), has_rare), F.split("_spaced", " ")))
    places = F.concat(*(F.when(has[p], _places(F.col("_words"), p)).otherwise(_none("int")) for p in phrases))
    found = spaced.select(
        *kept,
        F.when(F.col("_spaced") == "", 0)
        .otherwise(F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "), F.lit(""))) + 1)
        .cast("long")
        .alias("n_words"),
        places.alias("_places"),
        F.array_compact(F.array(*(F.when(has[p], F.lit(label)) for p, label in phrases.items()))).alias("_base"),
        F.coalesce("_words", _none("string")).alias("_words"),
    )
    shares = {name: j.share(F.col("_words")) for name, j in joined.items()}
    shared = found.withColumn("_shares", F.when(F.size("_words") > 0, F.struct(*(s.alias(n) for n, s in shares.items()))))
    notice_labels = F.array_compact(
        F.array(*(F.when(F.col("_shares")[n] >= containment, F.lit(n)) for n in notices))
    )
    most = F.coalesce(F.greatest(F.lit(0.0), *(F.col("_shares")[n] for n in notices)), F.lit(0.0))
    return shared.select(
        *kept,
        "n_words",
        F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places").cast("long").alias("first_word"),
        F.array_max("_places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("_base", notice_labels))), ",").alias("labels"),
        F.when(F.size("_places") > 0, 1.0).otherwise(most).alias("score"),
    ).withColumnsRenamed(old_names)


ADDED = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def _none(kind: str) -> Column:
    return F.array().cast(f"array<{kind}>")


def _words(text: Column) -> Column:
    """The words of a text, one space apart."""
    return F.trim(F.regexp_replace(text, NOT_WORDS, " "))


def _places(words: Column, phrase: str) -> Column:
    """The places, from 0, at which the phrase's words stand side by side."""
    wanted = phrase.split()
    return F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: reduce(Column.__and__, (F.coalesce(F.get(words, i + n) == w, F.lit(False)) for n, w in enumerate(wanted))),
    )


def _word_counts(spaced: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often the notices' words occur in all texts: one row for each at most."""
    words = spaced.select(F.explode(F.split("_spaced", " ")).alias("word")).where(F.col("word").isin(vocabulary))
    return dict(words.groupBy("word").count().collect())


class _NoticeJoin:
    """One notice as a set of words, rarest first, and the words one of which a match must have."""

    def __init__(self, notice: str, containment: float, counts: dict[str, int]) -> None:
        self.words = sorted(set(notice.split()), key=lambda w: (counts.get(w, 0), w))
        self.needed = max(1, -int(-containment * len(self.words) // 1))
        self.prefix = self.words[: len(self.words) - self.needed + 1]
        self.width = 2 * len(notice.split())

    def share(self, words: Column) -> Column:
        """The largest share of the notice in a window of a text's words. Texts too short and windows
        without a prefix word are passed over; the best window starts with a word of the notice."""
        every, prefix = (F.array(*(F.lit(w) for w in some)) for some in (self.words, self.prefix))
        starts = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(self.words), i + 1)))

        def share_from(start: Column) -> Column:
            window = F.slice(words, start, self.width)
            common = F.size(F.array_intersect(window, every)) / len(self.words)
            return F.when(F.arrays_overlap(window, prefix), common).otherwise(0.0)

        worth = (F.size(words) >= self.needed) & F.arrays_overlap(words, prefix)
        return F.when(worth, F.array_max(F.transform(starts, share_from))).otherwise(0.0)
