"""Main text of web pages by tag-path ratios.

Every text node has a path of open tags from the root.  Content paths carry long, punctuated text in
each node; menus and link lists carry short scraps.  Per path the mean text length and the mean
number of punctuation marks are taken, smoothed over neighbouring nodes, fused to one score, and
compared with a threshold.  What the page itself says goes into the score: text of a marked article
shares the score of all articles on the same path, so that its short lines stay and teaser cards go,
and names of notices, adverts or comments, and forms, weigh a path down unless they wrap the main text.
Only tags for menus, footers and the like rule text out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from curatorium.llm.tables import read_table

# As in browsers, a quote opens a value only after an equals sign, and what the page leaves open runs to its end.
_ATTRIBUTES = r"(?>[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comment
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math|object|select)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"  # not running text
    r"|<(/?)([a-zA-Z][^\s/>]*+)(" + _ATTRIBUTES + r")(?:>|\Z)"  # tag
    r"|<[!?][^>]*+(?:>|\Z)",  # doctype, processing instruction
    re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small "
                    "span strike strong sub sup time tt u var wbr br".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside button dialog menu head".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|"
    r"nav|navbar|navigation|newsletter|notices?|popup|modal|promo|promoted|related|share|sharing|sidebar|social|"
    r"sponsored|subscribe|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟]")
NAMED = 0.01  # weight of text in a form or in an element named like boilerplate
DEEPEST = 512  # text nested deeper belongs to the element at this depth, as in browsers
WRAPPED = 0.75  # an element with this share of the page's text wraps the page, whatever its name


class Node(NamedTuple):
    path: str
    text: str
    boilerplate: bool
    article: str  # path of the innermost article around it
    named: tuple[tuple[int, str], ...]  # number and path of each form, or element named like boilerplate, around it

    @property
    def place(self) -> tuple[str, str, int]:
        """Equal for texts with the same path, article and named elements (which share one tuple)."""
        return self.path, self.article, id(self.named)


def text_nodes(html: str) -> list[Node]:
    """The page's blocks of text in page order, each with its tag path."""
    nodes: list[Node] = []
    stack: list[tuple[str, str, bool, str, tuple[tuple[int, str], ...]]] = []  # tag, path, then as in `Node`
    opened: dict[str, int] = defaultdict(int)  # elements on the stack, by tag
    too_deep: dict[str, int] = defaultdict(int)  # open elements that aren't on the stack
    held: list[str] = []
    outside = ("", False, "", ())
    where, blank = outside, True  # place of the held text, and whether it is only white space so far

    def close_block() -> None:
        nonlocal blank
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        blank = True
        if text:
            nodes.append(Node(where[0], text, *where[1:]))

    def add(text: str) -> None:
        nonlocal where, blank
        if text:
            if blank:
                where, blank = stack[-1][1:] if stack else outside, text.isspace()
            held.append(text)

    def close(depth: int) -> None:
        for element in stack[depth:]:
            opened[element[0]] -= 1
        del stack[depth:]

    at = 0
    for m in _MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        closing, tag, rest = m[2], (m[3] or "").lower(), m[4] or ""
        if not tag:
            continue
        if tag not in _INLINE:
            close_block()
        elif tag == "br":
            held.append(" ")
        if closing:
            if too_deep[tag]:
                too_deep[tag] -= 1
                continue
            if not opened[tag]:
                continue
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None and (tag not in _INLINE or all(x[0] in _INLINE for x in stack[depth:])):
                if stack[depth][2:] != (stack[depth - 1][2:] if depth else outside[1:]):
                    close_block()
                close(depth)
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:  # a new block ends an open paragraph, with what was left open in it
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in _INLINE), None)
            if depth is not None and stack[depth][0] == "p":
                close(depth)
        if len(stack) >= DEEPEST:
            too_deep[tag] += 1
            continue
        above, boilerplate, article, named = stack[-1][1:] if stack else outside
        names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(rest)) if rest else ""
        own = tag == "form" or tag not in ("html", "body") and bool(names and _BOILERPLATE_NAMES.search(names))
        if own and tag in _INLINE:
            close_block()
        if not rest.rstrip().endswith("/") or tag not in ("path", "use"):
            opened[tag] += 1
            here = above if tag in _INLINE else f"{above}/{tag}"
            stack.append((tag, here, boilerplate or tag in _BOILERPLATE_TAGS or tag == "header" and not article,
                          here if tag in _ARTICLE_TAGS else article, (*named, (m.start(), here)) if own else named))
    add(html[at:])
    close_block()
    return nodes


def path_scores(nodes: list[Node], reach: int = 1) -> np.ndarray:
    """Per node: its path's mean text length times mean punctuation, both smoothed over the nodes around it."""
    length, marks, number = defaultdict(float), defaultdict(float), defaultdict(int)
    for n in nodes:
        length[n.path] += len(n.text)
        marks[n.path] += len(_PUNCTUATION.findall(n.text))
        number[n.path] += 1
    window = np.ones(2 * reach + 1)
    weight = np.convolve(np.ones(len(nodes)), window, "full")[reach:reach + len(nodes)]
    smooth = [np.convolve([x[n.path] / number[n.path] for n in nodes], window, "full")[reach:reach + len(nodes)] / weight
              for x in (length, marks)]
    return smooth[0] * (1 + smooth[1])


def name_weights(nodes: list[Node]) -> np.ndarray:
    """Per node: `NAMED` if a form or a name around it speaks against it, else 1.

    It doesn't if its element wraps the page: it holds the main heading, half of all text in articles,
    or nearly all text, in elements of its own.
    """
    if not any(n.named for n in nodes):
        return np.ones(len(nodes))
    size, articles, length = defaultdict(int), defaultdict(int), defaultdict(int)
    for n in nodes:
        length[n.place] += len(n.text)
    places = {n.place: n for n in nodes}
    wrappers, total, total_articles = set(), sum(length.values()), 0
    for place, n in places.items():
        marked = length[place] if n.article and all(path != n.article for _, path in n.named) else 0
        total_articles += marked
        for number, path in n.named:
            articles[number] += marked
            if n.path != path:
                size[number] += length[place]
                if n.path.endswith("/h1"):
                    wrappers.add(number)
    wrappers |= {k for k, x in size.items() if x >= WRAPPED * total or articles[k] and 2 * articles[k] >= total_articles}
    weights = {place: 1 if all(k in wrappers for k, _ in n.named) else NAMED for place, n in places.items()}
    return np.array([weights[n.place] for n in nodes])


def node_scores(nodes: list[Node]) -> np.ndarray:
    """Per node: the path score, averaged with that of its article's path, and weighted by names."""
    scores, weights = path_scores(nodes), name_weights(nodes)
    total, size = defaultdict(float), defaultdict(float)
    for n, score, weight in zip(nodes, scores, weights):
        total[n.article] += score * weight * len(n.text)
        size[n.article] += weight * len(n.text)
    return weights * [(score + total[n.article] / size[n.article]) / 2 if n.article else score for n, score in zip(nodes, scores)]


def main_text(html: str | None, threshold: float = 0.2) -> str:
    """The article of a page, one line per block; empty for null, empty and text-free pages.

    Paths are kept that score at least `threshold` of the page's mean score, weighted by text length.
    """
    nodes = [n for n in text_nodes(html or "") if not n.boilerplate]
    if not nodes:
        return ""
    scores = node_scores(nodes)
    mean = np.average(scores, weights=[len(n.text) for n in nodes])
    group = [n.place for n in nodes]
    best = defaultdict(float)
    for g, score in zip(group, scores):
        best[g] = max(best[g], score)
    return "\n".join(n.text for n, g in zip(nodes, group) if best[g] >= threshold * mean)


@F.pandas_udf(StringType())
def main_text_column(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) for p in pages], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, main `text` and its length in code points, for every row of `pages`."""
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    return extract_text(read_table(spark, folder, "pages"))
