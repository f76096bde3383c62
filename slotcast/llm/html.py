"""Main text of web pages: the contiguous region with the highest score.

A page is read as a row of words and tags. A word scores by the elements around it (their names and
the words of their class, id and role), a tag costs; both weights are learned from a few labelled
pages. Blocks whose words speak against main text, such as menus, adverts or comments, add nothing
and are left out. One linear scan finds the stretch with the largest sum.

A null, empty or text-free page gives an empty text. Unclosed, crossed and cut-off tags are read as
far as they go. Repeated rows give repeated results; other columns are ignored unless kept by name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html import unescape
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.labelled_pages import LABELLED_PAGES
from slotcast.session import table_path

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)/?>|<[!?][^>]*>|<[/a-zA-Z][^<>]*\Z""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements that hold no tags, only text that isn't shown as part of the page.
RAW = frozenset(("script", "style", "textarea", "title", "iframe"))
#: Elements whose words don't count. One that is never closed hides nothing, since its end is unknown.
HIDDEN = frozenset(("noscript", "template", "svg", "select", "button", "math", "object"))
SELF_CLOSING = frozenset(("svg", "math"))
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd",
                    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
SPACING = frozenset(("br", "td", "th", "img"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Elements that an unclosed <p> or <li> can't reach across.
CONTAINERS = frozenset(("article", "aside", "body", "div", "footer", "form", "header", "html", "main", "nav", "section", "table", "ul", "ol"))
#: What a tag costs that is as common in main text as elsewhere; a word of main text earns about 1.
TAG_COST = 0.08


@dataclass
class Run:
    """Text between two tags: its block's number, the keys around it, and the tags since the run before."""
    block: int
    text: str
    keys: tuple[str, ...]
    tags: list[str]
    main: bool


def read_runs(html: str) -> list[Run]:
    """The text runs of a page in order; blocks are numbered, and a space stands for a line break or table cell."""
    runs: list[Run] = []
    open_tags: list[tuple[str, tuple[str, ...], bool]] = []
    hidden: list[tuple[int, int, list[str]]] = []  # depth, runs and tags at the start of each open hidden element
    tags: list[str] = []
    block, at, end = 0, 0, len(html)

    def put(text: str) -> None:
        nonlocal tags
        if text:
            keys = open_tags[-1][1] if open_tags else ()
            runs.append(Run(block, text, keys, tags, bool(open_tags) and open_tags[-1][2]))
            tags = []

    while at < end:
        found = _TAG.search(html, at)
        if not found:
            put(html[at:])
            break
        put(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        tags.append(name)
        if name in SPACING:
            put(" ")
        elif name not in INLINE:
            block += 1
        if found[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    del open_tags[k:]
                    while hidden and hidden[-1][0] >= k:
                        depth, first, before = hidden.pop()
                        if depth == k:
                            del runs[first:]
                            tags = before
                    break
                if open_tags[k][0] in CONTAINERS and name not in CONTAINERS:
                    break
        elif name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif name in HIDDEN:
            if not (name in SELF_CLOSING and found[0].endswith("/>")):
                hidden.append((len(open_tags), len(runs), list(tags)))
                around = open_tags[-1] if open_tags else ("", (), False)
                open_tags.append((name, *around[1:]))
        elif name not in VOID:
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            around = open_tags[-1] if open_tags else ("", (), False)
            own = {name}
            for value in _NAMES.findall(found[3]) if found[3] else ():
                own.update("." + word for word in _WORD.findall("".join(value).lower()))
            keys = around[1] if own <= set(around[1]) else tuple(sorted(own.union(around[1])))
            open_tags.append((name, keys, around[2] or "data-main" in found[3]))
    return runs


@dataclass(frozen=True)
class PageWeights:
    keys: dict[str, float]
    base: float
    tags: dict[str, float]

    def word(self, keys: tuple[str, ...]) -> float:
        """The score of a word with these keys around it; 0 or less if it isn't main text."""
        return self.base + sum(self.keys.get(key, 0.0) for key in keys)


@cache
def learn_weights(pages: tuple[str, ...] = LABELLED_PAGES, penalty: float = 0.02) -> PageWeights:
    """Logistic regression of main text on the keys around it, and a cost for each tag name."""
    runs = [run for page in pages for run in read_runs(page) if run.text.strip()]
    names = sorted({key for run in runs for key in run.keys})
    rows = np.array([[1.0, *(float(name in run.keys) for name in names)] for run in runs])
    main = np.array([run.main for run in runs], float)
    weights = np.zeros(rows.shape[1])
    ridge = penalty * len(rows) * np.eye(len(weights)) / 10
    ridge[0, 0] = 1e-6
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (main - chance) - ridge @ weights
        weights += np.linalg.solve((rows.T * (chance * (1 - chance) + 1e-9)) @ rows + ridge, slope)
    inside = Counter(tag for run in runs if run.main for tag in run.tags)
    outside = Counter(tag for run in runs if not run.main for tag in run.tags)
    costs = {tag: TAG_COST * max(0.1, 1 + math.log((outside[tag] + 1) / (inside[tag] + 1))) for tag in inside | outside}
    return PageWeights(dict(zip(names, weights[1:].tolist())), float(weights[0]), costs)


def main_text(html: str | None, weights: PageWeights) -> str:
    """The blocks of the best-scoring stretch, with an empty line between them."""
    known: dict[tuple[str, ...], float] = {}
    best = total = 0.0
    first, chosen = 0, (0, 0)
    blocks: list[tuple[float, str]] = []
    for _, runs in groupby(read_runs(html or ""), key=lambda run: run.block):
        score, cost, parts = 0.0, 0.0, []
        for run in runs:
            word = known.get(run.keys)
            if word is None:
                word = known[run.keys] = max(-3.0, min(3.0, weights.word(run.keys)))
            score += word * len(run.text.split())
            cost += sum(weights.tags.get(tag, TAG_COST) for tag in run.tags)
            parts.append(run.text)
        total -= cost
        if total <= 0:
            total, first = 0.0, len(blocks)
        total += max(0.0, score)
        blocks.append((score, "".join(parts)))
        if total > best:
            best, chosen = total, (first, len(blocks))
    lines = (" ".join(unescape(text).split()) for score, text in blocks[slice(*chosen)] if score > 0)
    return "\n\n".join(line for line in lines if line)


def extract(pages: DataFrame, keep: list[str], html: str = "html", weights: PageWeights | None = None) -> DataFrame:
    """The kept columns with the page's main text and its length in code points; these replace kept columns of their names."""
    keep = [name for name in keep if name not in ("text", "n_chars")]
    weights = weights or learn_weights()

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, weights))

    return (pages.select(*[F.col(f"`{c}`") for c in keep], text_of(F.col(f"`{html}`").cast("string")).alias("text"))
                 .withColumn("n_chars", F.length("text").cast("long")))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts the main text of every page."""
    return extract(spark.read.parquet(table_path(folder, "pages")), ["page_id", "url"])
