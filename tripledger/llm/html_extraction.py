"""Main text of web pages, found where most pages of the same host have it.

Every page scores its containers by their text. The best one votes for its generalised path - tags
and classes without numbers - and the votes of a host's pages are counted in Spark. Each page is
then read again at its host's winning path, so one odd page doesn't lose its text to a side bar.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.tables import rename_clashing, saved

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_ARTICLE = re.compile(r"/article(?:\.[^/]*)?$")
_ARTICLE_AROUND = re.compile(r"/(?:article|main)(?![^./])")
_BODY = re.compile(r"/body(?:\.[^/]*)?$")

# Elements that never close, that hold no page text, and that never hold main text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
ASIDE = frozenset("nav footer aside form button select dialog menu svg head".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
CONTAINERS = frozenset("article body center div main section table td".split())
# The id of one of these is a place to link to, and says nothing about its text.
TEXTS = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre figure figcaption".split())
# Words of a class or id that often mark what isn't the article. A wrapper or an article may bear one too.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related reply "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# The share of a page's running text that counts as most of it.
MOST = 0.7
# An open one of these ends where another of the same group starts.
_ENDS_ITSELF = {"p": BLOCKS, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


class _Element:
    """An open element: its tag, path, containers, whether its text counts, and the numbers of the
    elements around it, itself included, whose names leave that in doubt."""

    __slots__ = ("tag", "path", "container", "aside", "link", "doubts")

    def __init__(self, tag: str, attributes: str, parent: _Element | None, number: int) -> None:
        found = _NAMES.findall(attributes) if attributes else []
        names = " ".join("".join(value) for name, *value in found if name.lower() != "id" or tag not in TEXTS)
        words = set(re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())) - {""} if names else set()
        self.tag = tag
        self.link = tag == "a" or bool(parent and parent.link)
        heads_page = tag == "header" and not (parent and _ARTICLE_AROUND.search(parent.path))
        self.aside = bool(parent and parent.aside) or tag in ASIDE or heads_page
        self.doubts = parent.doubts if parent else ()
        if tag not in ("body", "html") and words & ASIDE_WORDS:
            self.doubts = (*self.doubts, number)
        self.path = parent.path if parent else ""
        self.container = parent.container if parent else ()
        if tag in CONTAINERS:
            self.path += f"/{tag}" + "".join(f".{w}" for w in sorted(words))
            self.container = (*self.container, (number, self.path))


def page_blocks(html: str) -> list[tuple[tuple, str, int]]:
    """The blocks of text outside menus, adverts and the like, in page order: the containers around
    each as (number, path), its text, and how much of it is links."""
    found_blocks: list[tuple[tuple, list[tuple[str, bool, tuple]]]] = []
    stack: list[_Element] = []
    pieces: list[tuple[str, bool, tuple]] = []  # text, whether it is a link, and its doubts
    articles: dict[int, tuple] = {}  # the doubts of each article element
    at = number = 0

    def flush() -> None:
        nonlocal pieces
        if pieces:
            found_blocks.append((stack[-1].container if stack else (), pieces))
            pieces = []

    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text and not (stack and stack[-1].aside):
            pieces.append((text, stack[-1].link, stack[-1].doubts) if stack else (text, False, ()))
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not closing:
            end = re.compile(rf"(?i)</{tag}\s*>").search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            pieces.append((" ", False, ()))
        if tag in BLOCKS:
            flush()
        if closing:
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID and not found[3].endswith("/"):
            for depth in range(len(stack) - 1, -1, -1):
                if tag in _ENDS_ITSELF.get(stack[depth].tag, ()):
                    del stack[depth:]
                    break
                if stack[depth].tag in CONTAINERS:
                    break
            number += 1
            stack.append(_Element(tag, found[3], stack[-1] if stack else None, number))
            if tag == "article":
                articles[number] = stack[-1].doubts
    flush()
    kept = _kept_doubts(found_blocks, articles)
    blocks = []
    for containers, parts in found_blocks:
        parts = [p for p in parts if not p[2] or kept.issuperset(p[2])]
        text = _SPACE.sub(" ", unescape("".join([p[0] for p in parts]))).strip()
        if text:
            blocks.append((containers, text, sum([len(p[0]) for p in parts if p[1]])))
    return blocks


def _kept_doubts(blocks: list[tuple[tuple, list[tuple[str, bool, tuple]]]], articles: dict[int, tuple]) -> set[int]:
    """The doubtful elements that hold the page's longest article, if that is longer than all text
    beyond doubt, or most of the page's running text. Beside an article beyond doubt, the latter may
    as well be comments on it, and isn't kept."""
    if not any(p[2] for _, parts in blocks for p in parts):
        return set()
    total = sound = 0
    doubtful: dict[int, int] = {}
    inside = dict.fromkeys(articles, 0)
    for containers, parts in blocks:
        values: dict[tuple, int] = {}
        for text, link, doubts in parts:
            values[doubts] = values.get(doubts, 0) + len(_SPACE.sub(" ", text).strip()) * (-1 if link else 1)
        for doubts, value in values.items():
            value = max(0, value)
            total += value
            sound += value * (not doubts)
            for element in doubts:
                doubtful[element] = doubtful.get(element, 0) + value
            for element, _ in containers:
                if element in inside:
                    inside[element] += value
    beyond_doubt = any(inside[number] and not doubts for number, doubts in articles.items())
    kept = set() if beyond_doubt else {element for element, value in doubtful.items() if value > MOST * total}
    longest = max(inside, key=inside.get, default=None)
    if longest is not None and inside[longest] > sound:
        kept.update(articles[longest])
    return kept


def best_path(blocks: list[tuple[tuple, str, int]]) -> str:
    """The path of the container that holds the page's main text: an article element with most of
    the running text, or else the innermost container with most of it, widened."""
    worth: dict[tuple, float] = {}
    total = 0.0
    for containers, text, linked in blocks:
        value = max(0, len(text) - 2 * linked)
        total += value
        for container in containers:
            worth[container] = worth.get(container, 0.0) + value
    good = [c for c, value in worth.items() if value > MOST * total]
    articles = [c for c in good if _ARTICLE.search(c[1])]
    if articles:
        return max(articles)[1]
    return _widened(blocks, max(good))[1] if good else ""


def _widened(blocks: list[tuple[tuple, str, int]], container: tuple) -> tuple:
    """The outermost container around this one up to which each adds mostly running text, such as a
    title, first lines or further sections, rather than links. An article is whole by itself, and
    of the page's body only text outside other containers counts, since those may be side columns."""
    if _ARTICLE.search(container[1]):
        return container
    around = next(containers for containers, _, _ in blocks if container in containers)
    inner = container
    for outer in reversed(around[: around.index(container)]):
        added = [(c, len(text), linked) for c, text, linked in blocks if outer in c and inner not in c]
        inner = outer
        if not added:
            continue
        if 2 * sum(linked for _, _, linked in added) > sum(size for _, size, _ in added):
            break
        if _BODY.search(outer[1]) and any(c[-1] != outer for c, _, _ in added):
            break
        container = outer
    return container


def text_at(blocks: list[tuple[tuple, str, int]], path: str) -> str | None:
    """The text of the containers with this path, one block a line; None if there is none. A single
    one is widened, since a page may have a title or first lines outside it where others have none."""
    found = {c for containers, _, _ in blocks for c in containers if c[1] == path}
    if len(found) == 1:
        found = {_widened(blocks, *found)}
    lines = [text for containers, text, _ in blocks if not found.isdisjoint(containers)]
    return "\n".join(lines) if lines else None


def extract_main_text(pages: DataFrame, html_column: str = "html", url_column: str = "url") -> DataFrame:
    """pages without the html column, with ``text``: the main text, one block a line.

    White space inside a block is one space, and character references are decoded. A null or empty
    page has an empty text. Pages without a host vote among themselves. A page that lacks its
    host's path is read at its own best one. A column named ``text`` is replaced.
    """
    pages, old_names = rename_clashing(pages, ("_host", "_path", "_html", "_rank"))
    new_names = {old: new for new, old in old_names.items()}
    html_column, url_column = (new_names.get(c, c) for c in (html_column, url_column))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda page: best_path(page_blocks(page)) if page else "")

    votes = pages.select(host.alias("_host"), vote(html_column).alias("_path")).where("_path <> ''")
    ranked = votes.groupBy("_host", "_path").count()
    first = F.row_number().over(Window.partitionBy("_host").orderBy(F.desc("count"), "_path"))
    winners = saved(ranked.select("_host", "_path", first.alias("_rank")).where("_rank = 1").drop("_rank"), "host-paths")

    @F.pandas_udf("string")
    def read(html: pd.Series, path: pd.Series) -> pd.Series:
        texts = []
        for page, wanted in zip(html, path):
            blocks = page_blocks(page) if page else []
            found = text_at(blocks, wanted) if wanted else None
            texts.append(found if found is not None else text_at(blocks, best_path(blocks)) or "\n".join(t for _, t, _ in blocks))
        return pd.Series(texts, index=html.index, dtype=object)

    kept = [c for c in pages.columns if c not in (html_column, "text")]
    placed = pages.select(*kept, F.col(html_column).alias("_html"), host.alias("_host")).join(winners, "_host", "left")
    return placed.select(*kept, read("_html", "_path").alias("text")).withColumnsRenamed(old_names)
