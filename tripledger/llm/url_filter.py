"""URL verdicts from many pattern rules, of which each URL tries only a few.

Every rule names literal tokens that any URL it fits must hold. The rule is indexed under the one
that is rarest in the URLs themselves; the tokens of a URL fetch its candidate rules, and only those
run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import rename_clashing

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TOKEN = re.compile("[0-9A-Za-z]+")


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host + path, the tokens that it needs and its precedence."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool

    @property
    def precedence(self) -> tuple[bool, int]:
        """Site rules come before word rules, longer names before shorter ones."""
        return self.site, len(self.name)


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start as given: ``org/docs/``."""
    tokens = _TOKEN.findall(site)
    if site[-1:].isalnum():
        tokens.pop()  # a longer word of a URL may start with it
    return UrlRule(site, verdict, rf"(?:[^/]*\.)?{re.escape(site)}", tuple(tokens), True)


def word_rule(verdict: str, words: str) -> UrlRule:
    """A rule for URLs that hold these words side by side, whatever separates them."""
    tokens = _TOKEN.findall(words.lower())
    body = "[^0-9A-Za-z/]".join(tokens)
    return UrlRule(words, verdict, rf"(?i:.*(?<![0-9a-z]){body}(?![0-9a-z]))", tuple(tokens), False)


# Site rules: the longest that fits a URL decides.
SITE_RULES = (
    site_rule(ALLOW, "org/"),
    site_rule(BLOCK, "example.org/es/"),
    site_rule(BLOCK, "example.org/en/1"),
    site_rule(ALLOW, "com/fr/"),
    site_rule(BLOCK, "com/de/"),
)
# Words that mark spam and adult sites where no site rule fits.
SPAM_WORDS = (
    "cheap pills", "spam farm", "casino", "viagra", "cialis", "porn", "xxx", "poker", "escort",
    "payday loan", "free money", "replica watches", "betting", "jackpot",
)


def judge_urls(urls: DataFrame, rules: Iterable[UrlRule], url_column: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and pattern to every row of ``urls``.

    Host and path are what follows the first ``://``; both are empty for a null URL and for one
    without it. ``rule`` is the site rule that decided, else null; ``pattern`` the word rule that
    decided, else null. A URL that no rule fits is allowed. Columns of the same names are replaced.
    The rules are a parameter, held by every task; only their tokens' counts come from the URLs.
    """
    urls, old_names = rename_clashing(urls, ("ruling",))
    url_column = {old: new for new, old in old_names.items()}.get(url_column, url_column)
    rules = sorted(rules, key=lambda r: r.precedence, reverse=True)
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    judged = urls.withColumns(
        {"host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), "path": F.regexp_extract(url, parts, 2)}
    )
    index = _index(rules, _token_counts(judged, {t for r in rules for t in _index_tokens(r)}))

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        compiled = {n: re.compile(rules[n].pattern, re.DOTALL) for n in range(len(rules))}
        found = []
        for place in host + path:
            tokens = {t.lower() for t in _TOKEN.findall(place)}
            candidates = sorted({n for t in tokens for n in index.get(t, ())} | set(index.get("", ())))
            hit = next((rules[n] for n in candidates if compiled[n].match(place)), None)
            found.append(
                (hit.name if hit and hit.site else None, hit.verdict if hit else ALLOW, hit.name if hit and not hit.site else None)
            )
        return pd.DataFrame(found, columns=["rule", "verdict", "pattern"])

    ruling = judge("host", "path")
    kept = [c for c in judged.columns if c not in ("rule", "verdict", "pattern")]
    judged = judged.select(*kept, ruling.alias("ruling"))
    return judged.select(*kept, "ruling.rule", "ruling.verdict", "ruling.pattern").withColumnsRenamed(old_names)


def _index_tokens(rule: UrlRule) -> list[str]:
    """The tokens under which a rule may be indexed, in lower case."""
    return [t.lower() for t in rule.tokens]


def _token_counts(judged: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many times the rules' own tokens occur in all URLs: at most one row for each."""
    words = judged.select(F.explode(F.split(F.lower(F.concat("host", "path")), "[^0-9a-z]+")).alias("token"))
    return dict(words.where(F.col("token").isin(sorted(tokens))).groupBy("token").count().collect()) if tokens else {}


def _index(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[int]]:
    """Rule numbers by their rarest token; rules without tokens are under the empty one."""
    index = defaultdict(list)
    for number, rule in enumerate(rules):
        index[min(_index_tokens(rule), key=lambda t: (counts.get(t, 0), t), default="")].append(number)
    return dict(index)
