"""Lines that many documents share - menus, notices, footers - taken out of all of them.

Every text is cut into lines, and each line's key (trimmed, in lower case) is hashed. The hashes are
counted by document, and lines whose key enough documents hold are dropped. Only hashes and line
numbers are shuffled; a text is put together again from its own kept runs of lines, in order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import fresh_name, saved

SPACES = " \t\n\x0b\x0c\r"


def drop_common_lines(docs: DataFrame, documents: int = 10, text_column: str = "text") -> DataFrame:
    """docs with ``text_column`` freed of every line that at least ``documents`` documents hold,
    and with a struct column ``lines``: n_lines, n_dropped.

    Lines end at a newline. Two lines are the same if they agree after white space is trimmed at
    both ends and A-Z are lower-cased. A line that is blank then is kept, and never counted. Every
    row is a document, whether or not it repeats another's id or text; a line that comes several
    times in a document counts once. A null or empty text is one empty line, and comes back empty.
    An older column named ``lines`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    identity, gone = fresh_name(docs, "_identity"), fresh_name(docs, "_gone")
    keys = F.transform(F.split(text, "\n"), _line_key)
    hashed = saved(docs.select(F.md5(text).alias(identity), keys.alias("keys")), "line-keys")
    held = hashed.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    common = saved(held.groupBy("key").count().where(F.col("count") >= documents).select("key"), "common-lines")

    # A 128-bit hash stands for a line and for a text. Copies of a text have the same lines to drop, so
    # its hash serves all of them.
    placed = hashed.select(identity, F.posexplode("keys").alias("line", "key")).where("key is not null")
    found = placed.join(common, "key", "left_semi").select(identity, "line").distinct()
    found = saved(found.groupBy(identity).agg(F.array_sort(F.collect_list("line")).alias(gone)), "dropped-lines")

    marked = docs.withColumn(identity, F.md5(text)).join(found, identity, "left")
    lines, dropped = F.split(text, "\n"), F.coalesce(F.col(gone), F.array().cast("array<int>"))
    counts = F.struct(F.size(lines).cast("long").alias("n_lines"), F.size(dropped).cast("long").alias("n_dropped"))
    kept = F.when(F.col(gone).isNull(), text).otherwise(F.array_join(_without(lines, dropped), "\n"))
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text_column.lower(), "lines")]
    return marked.select(*others, kept.alias(text_column), counts.alias("lines"))


def _line_key(line: Column) -> Column:
    """A line's hashed key, null for a blank line."""
    trimmed = F.btrim(line, F.lit(SPACES))
    lower = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(trimmed != "", F.md5(lower))


def _without(lines: Column, dropped: Column) -> Column:
    """The runs of lines between the dropped places, in one pass over each run."""
    after = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda i: i + 1))
    before = F.concat(dropped, F.array(F.size(lines)))
    runs = F.zip_with(after, before, lambda start, end: F.slice(lines, start + 1, end - start))
    return F.flatten(runs)
