"""String expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from posted text: space, tab, newline, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"


def text_key(c: Column | str) -> Column:
    """Grouping key for text that compares like the stored collation: case-insensitive and
    blind to trailing spaces. Leading spaces and accents stay significant."""
    return F.lower(F.rtrim(_col(c)))


def trim_blanks(c: Column | str) -> Column:
    """Strip spaces, tabs, newlines, carriage returns, NUL and vertical tabs from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or nothing but whitespace."""
    col = _col(c)
    return col.isNull() | (F.length(trim_blanks(col)) == 0)


def ucfirst(c: Column | str) -> Column:
    """Upper-case the first character and keep the rest; NULL stays NULL."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substr(col, F.lit(2)))


def ucwords_ascii(c: Column | str) -> Column:
    """Upper-case the first letter a-z of each word, where words start at the beginning or
    after a space, tab, newline, carriage return, vertical tab or form feed. Every other
    character keeps its case (so 'mcKay' stays 'mcKay' rather than 'Mckay')."""
    col = _col(c)
    # Split keeping the separators as their own elements, then capitalise each piece.
    # regexp_replace cannot change case, so split on a zero-width boundary instead:
    # every piece then starts either at the beginning or just after a separator.
    pieces = F.split(col, r"(?<=[ \t\n\r\x0B\f])")
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                F.substring(p, 1, 1).rlike("^[a-z]$"),
                F.concat(F.upper(F.substring(p, 1, 1)), F.substr(p, F.lit(2))),
            ).otherwise(p),
        ),
        "",
    )


def email_local_part(c: Column | str) -> Column:
    """The text before the first '@', or the whole value when there is none."""
    return F.substring_index(_col(c), "@", 1)


# One '@' with text before it and a dot inside the text after it, and no blanks.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def email_shape_ok(c: Column | str) -> Column:
    """True when the value is shaped like an address (see EMAIL_PATTERN)."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def like_escape(term: str) -> str:
    """Turn a search term into a LIKE pattern: '%' and '_' stay wildcards, as in the
    listings' SQL, and a backslash before an ordinary character is dropped because Spark
    rejects that escape."""
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else ""
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_active(term: str | None) -> bool:
    """An empty term and the term '0' both count as no search term."""
    return term is not None and term != "" and term != "0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
