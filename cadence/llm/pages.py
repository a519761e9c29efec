"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score positive, or negative where they
stand outside the article of a page that marks it; tags score negative, hardly at all if they
are common within articles and strongly if they separate the parts of a page. One scan finds
the contiguous stretch with the highest sum. On pages that do not mark their article, all parts
but the unwanted ones may hold it. An advert or form in the middle of an article costs nothing,
however long it is, so that the stretch goes on behind it. Scores are log-odds from labelled pages: those
that mark their article themselves. Parts within the stretch that are not content (adverts,
forms, reader comments) are left out of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that weights are taken from at most, the first by hash of id.
LABELLED = 2000

_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe)\b" + _ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^<>]*>"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>" + _ATTRIBUTES + r")>|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
#: What can follow the last ``>`` of a page: no tag any more.
_TAIL = re.compile(r"<!--.*|(?P<text>[^<]+|<)", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)

#: Elements that hold the article of a page which marks it.
ARTICLE = {"article", "main"}
#: Elements that are never part of an article, and words in class names, ids and roles that mark such parts.
UNWANTED = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "textarea"}
UNWANTED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disclaimer", "footer", "header", "menu", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "respond", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Words that say where or how a part is laid out. A name made up of these and of unwanted ones marks it, such as ``site-footer``.
LAYOUT_NAMES = {"area", "bar", "block", "bottom", "box", "container", "content", "inner", "links", "list", "outer", "section", "site", "top", "wrap", "wrapper"}
#: Elements that divide a page into parts.
PARTS = ARTICLE | UNWANTED | {"body", "div", "section", "table"}
#: Blocks of text that can be unwanted too, but do not divide a page.
BLOCKS = {"dl", "ol", "p", "ul"}
#: Elements within a line of text: words on both sides of such a tag may be one word.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}


@dataclass
class Event:
    """A text or a tag of a page, with the part of the page it is in."""

    key: str
    text: str | None
    part: str
    article: bool
    unwanted: bool
    inline: bool = False


def _names(rest: str) -> list[str]:
    """The classes, id and role of an element."""
    return [name for found in _NAMES.findall(rest) for name in found.lower().split()]


def _key(name: str, rest: str) -> str:
    """An element's name with the words of its classes, id and role."""
    return ".".join([name, *sorted({n for found in _names(rest) for n in re.split(r"[_-]+", found) if n})])


def _marks(name: str) -> bool:
    """Whether a class, id or role says that a part is unwanted: ``menu`` and ``site-footer`` do, ``has-sidebar`` does not."""
    words = {n for n in re.split(r"[_-]+", name) if n}
    return not UNWANTED_NAMES.isdisjoint(words) and words <= UNWANTED_NAMES | LAYOUT_NAMES


def _tokens(html: str) -> Iterator[re.Match]:
    last = html.rfind(">")
    for token in _TOKEN.finditer(html):
        if token.start() > last:
            yield from _TAIL.finditer(html, token.start())
            return
        yield token


class _Open:
    """An element that is not closed yet."""

    def __init__(self, name: str, key: str, article: bool, unwanted: bool, at: int = -1, words: int = 0):
        self.name, self.key, self.article, self.unwanted, self.at, self.words = name, key, article, unwanted, at, words


def _close(parts: list[_Open], name: str) -> list[_Open]:
    """Takes the innermost open element ``name`` and all within it off ``parts``; the outermost comes last."""
    if all(part.name != name for part in parts[1:]):
        return []
    closed = [parts.pop()]
    while closed[-1].name != name:
        closed.append(parts.pop())
    return closed


def _misnamed(tokens: list[re.Match]) -> set[int]:
    """Elements whose names say that they are unwanted, though they hold an article or, outside of one, most of the page's words."""
    found, words, parts = set(), 0, [_Open("html", "html", False, False)]
    marked: list[tuple[int, int]] = []

    def end(closed: list[_Open]) -> None:
        marked.extend((part.at, words - part.words) for part in closed if part.at >= 0 and not part.article)

    for at, token in enumerate(tokens):
        if token["text"]:
            words += len(token["text"].split())
        elif (groups := token.groupdict()).get("name"):
            name = groups["name"].lower()
            if groups["close"]:
                end(_close(parts, name))
            elif name in PARTS or name in BLOCKS:
                if parts[-1].name == "p":
                    end([parts.pop()])
                if name in ARTICLE:
                    found |= {part.at for part in parts}
                parts.append(_Open(name, "", parts[-1].article or name in ARTICLE, False, at if any(map(_marks, _names(groups["rest"]))) else -1, words))
    end(parts[1:])
    return found | {at for at, held in marked if 2 * held > words}


def events(html: str) -> Iterator[Event]:
    """Texts and tags in page order. Elements that are never closed end with the part around them."""
    tokens = list(_tokens(html))
    misnamed = None
    parts = [_Open("html", "html", False, False)]
    for at, token in enumerate(tokens):
        around = parts[-1]
        if token["text"]:
            yield Event("", token["text"], around.key, around.article, around.unwanted)
            continue
        groups = token.groupdict()
        if not groups.get("name"):
            continue
        name = groups["name"].lower()
        if groups["close"]:
            closed = _close(parts, name) if name in PARTS or name in BLOCKS else []
            key, unwanted = (closed[-1].key, closed[-1].unwanted) if closed and name in PARTS else (name, around.unwanted)
            yield Event("/" + key, None, parts[-1].key, parts[-1].article, unwanted, name in INLINE)
        elif name in PARTS or name in BLOCKS:
            if around.name == "p":  # a paragraph ends where the next block begins
                parts.pop()
                around = parts[-1]
            unwanted = around.unwanted or name in UNWANTED
            if not unwanted and name != "body" and any(map(_marks, _names(groups["rest"]))):
                misnamed = _misnamed(tokens) if misnamed is None else misnamed
                unwanted = at not in misnamed
            key = _key(name, groups["rest"]) if name in PARTS else name
            yield Event(key, None, around.key, around.article, unwanted, False)
            parts.append(_Open(name, key if name in PARTS else around.key, around.article or name in ARTICLE, unwanted))
        else:
            yield Event(name, None, around.key, around.article, around.unwanted, name in INLINE)


@dataclass
class Weights:
    """Scores of tags by key, and of a word by the part it is in."""

    tags: dict[str, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)

    def score(self, event: Event, marked: bool) -> float:
        """An event's score on a page that marks its article (``marked``) or does not."""
        if event.unwanted:
            return 0.0
        if event.text is None:
            cost = self.tags.get(event.key, -2.0 if event.key.lstrip("/").split(".")[0] in PARTS else -0.01)
            return max(cost, -0.01) if event.article else cost if marked else max(cost, -0.1)
        return len(event.text.split()) * self.word(event, marked)

    def word(self, event: Event, marked: bool) -> float:
        """The score of a wanted word. What labelled pages have outside their article counts against a word only where its
        page marks another place as the article: the same ``<div>`` holds the text of pages without such marks."""
        learned = self.words.get(event.part, 0.5)
        return learned if marked and not event.article else max(learned, 0.5)


def count_labelled(html: str) -> Counter:
    """How often each tag, and words in each part, stand inside and outside the marked article; empty if there is none."""
    found, labelled = Counter(), False
    for e in events(html):
        inside = e.article and not e.unwanted
        labelled |= e.article
        if e.text is None:
            found["tag", e.key, inside] += 1
        elif e.text.strip():
            found["word", e.part, inside] += len(e.text.split())
    return found if labelled else Counter()


def weights_from(counts: Counter) -> Weights:
    odds = {(kind, key): log((counts[kind, key, True] + 0.5) / (counts[kind, key, False] + 0.5)) for kind, key, _ in counts}
    tags = {key: max(min(odd, -0.01), -5.0 if key.lstrip("/").split(".")[0] in PARTS else -0.2)
            for (kind, key), odd in odds.items() if kind == "tag"}
    return Weights(tags, {key: max(min(odd, 1.0), -1.0) for (kind, key), odd in odds.items() if kind == "word"})


def main_text(html: str | None, weights: Weights) -> str:
    """The text of the best-scoring stretch, references decoded, with single spaces."""
    page = list(events(html or ""))
    marked = any(e.article and not e.unwanted and e.text and e.text.strip() for e in page)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for at, event in enumerate(page):
        if total <= 0:
            total, start = 0.0, at
        total += weights.score(event, marked)
        if total > best:
            best, best_range = total, (start, at + 1)
    kept = []
    for event in page[slice(*best_range)]:
        if event.text is None:
            kept.append("" if event.inline else " ")
        elif not event.unwanted and weights.word(event, marked) > 0:
            kept.append(unescape(event.text))
    return " ".join("".join(kept).split())


def learned_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", labelled: int = LABELLED) -> Weights:
    """Weights from at most ``labelled`` pages, those whose ids hash lowest, as far as they mark their article."""
    ids = pages.select(F.col(id_col).alias("_pid")).where("_pid is not null").orderBy(F.xxhash64("_pid"), "_pid").limit(labelled)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for html in batch["html"]:
                found.update(count_labelled(html or ""))
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["kind", "name", "inside", "n"])

    sample = pages.join(F.broadcast(ids), pages[id_col] == ids._pid, "left_semi").select(F.col(html_col).alias("html"))
    rows = (sample.mapInPandas(counted, "kind string, name string, inside boolean, n long")
            .groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).collect())
    return weights_from(Counter({(r["kind"], r["name"], r["inside"]): r["n"] for r in rows}))


def extracted(pages: DataFrame, weights: Weights, id_col: str = "page_id", url_col: str = "url",
              html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    Null and empty pages, and those without any words, have an empty text. Repeated rows and
    null ids or urls get a row each.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, weights) for h in html], dtype=object)

    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
