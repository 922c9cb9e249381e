"""Main text of web pages from flat text blocks.

A page is a sequence of text blocks, without any tree. Each has its number of
words, the share of them inside links, the same of its neighbours, and what
its enclosing elements are called. A decision tree trained on a small table of
labelled blocks tells the article from everything around it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .page_examples import KEEP, PAGES

#: Tags, comments and the elements whose content is no markup; what lies between is text.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>
    |<[!?/][^>]*>""", re.X | re.S | re.I)
ATTRIBUTE = re.compile(r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class, id or role, of what surrounds an article.
AROUND = frozenset("nav footer aside form head button dialog menu".split())
NAMES_AROUND = frozenset("""ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies
    consent notice notices alert popup modal overlay dialog nav navbar navigation menu breadcrumb breadcrumbs pagination
    header masthead footer contentinfo complementary sidebar aside widget related recommended share sharing social
    newsletter subscribe subscription signup login search comment comments reply replies discussion disqus form
    copyright legal""".split())
MAIN = frozenset(("article", "main"))

FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
            "inside_main", "inside_around", "heading")


@dataclass
class Block:
    text: str
    words: int
    link_share: float
    inside_main: bool
    inside_around: bool
    heading: bool
    keep: bool


def page_blocks(page: str) -> list[Block]:
    """Non-empty text blocks in page order, character references decoded, white space single."""
    blocks: list[Block] = []
    #: Open block elements: (name, inside an article, inside what surrounds it, marked in the examples).
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
    pieces: list[tuple[str, bool]] = []
    links = 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
        if text:
            words, linked = len(text.split()), len(html.unescape("".join(p for p, a in pieces if a)).split())
            name, main, around, keep = stack[-1]
            blocks.append(Block(text, words, min(1.0, linked / words), main, around, bool(re.fullmatch("h[1-6]", name)), keep))
        pieces.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append((page[at:tag.start()], links > 0))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                pieces.append((" ", False))
            elif name == "a":
                links = max(0, links - 1) if tag["close"] else links + 1
            continue
        finish()
        links = 0
        if tag["close"]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if opened:
                del stack[opened:]
        elif name not in EMPTY:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                stack.pop()
            _, main, around, keep = stack[-1]
            called = {w for _, value in ATTRIBUTE.findall(tag["rest"]) for w in re.findall("[a-z]+", value.lower())}
            outer = name in AROUND or name == "header" and not main or (
                name not in ("html", "body") and not (name in MAIN and not main and "comment" not in called)
                and bool(called & NAMES_AROUND))
            stack.append((name, main or name in MAIN, around or outer, keep or KEEP in tag["rest"]))
    if at < len(page):
        pieces.append((page[at:], links > 0))
    finish()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block; beyond the ends of a page lie blocks without words."""
    own = np.array([(b.words, b.link_share) for b in blocks], float).reshape(-1, 2)
    around = np.vstack((np.zeros((1, 2)), own, np.zeros((1, 2))))
    flags = np.array([(b.inside_main, b.inside_around, b.heading) for b in blocks], float).reshape(-1, 3)
    return np.hstack((own, around[:-2], around[2:], flags))


@dataclass
class DecisionTree:
    """Binary splits on one feature each, grown by Gini impurity; a leaf has no children."""

    keep: bool
    feature: int = 0
    limit: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def grow(cls, rows: np.ndarray, keep: np.ndarray, depth: int = 6, least: int = 2) -> DecisionTree:
        node = cls(bool(keep.mean() > 0.5) if len(keep) else False)
        impurity = lambda part: 2 * part.mean() * (1 - part.mean()) * len(part)
        best = impurity(keep) - 1e-9 if len(keep) else 0.0
        for feature in range(rows.shape[1] if depth else 0):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                high = rows[:, feature] > limit
                if least <= high.sum() <= len(high) - least and (left := impurity(keep[high]) + impurity(keep[~high])) < best:
                    best, node.feature, node.limit = left, feature, float(limit)
                    node.low, node.high = node, node
        if node.high:
            high = rows[:, node.feature] > node.limit
            node.low = cls.grow(rows[~high], keep[~high], depth - 1, least)
            node.high = cls.grow(rows[high], keep[high], depth - 1, least)
        return node

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.high is None or self.low is None:
            return np.full(len(rows), self.keep)
        high = rows[:, self.feature] > self.limit
        out = np.empty(len(rows), bool)
        out[high], out[~high] = self.high.decide(rows[high]), self.low.decide(rows[~high])
        return out


def train_block_tree(pages: tuple[str, ...] = PAGES) -> DecisionTree:
    """A tree from example pages, in which the marked elements are the main text."""
    parsed = [page_blocks(page) for page in pages]
    return DecisionTree.grow(np.vstack([block_features(b) for b in parsed]),
                             np.array([block.keep for b in parsed for block in b]))


def main_text(page: str, tree: DecisionTree) -> str:
    blocks = page_blocks(page)
    return "\n".join(b.text for b, keep in zip(blocks, tree.decide(block_features(blocks))) if keep) if blocks else ""


def extract_main_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, replaced if they exist; a null page has no text."""
    tree = tree or train_block_tree()

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py() or "", tree) for page in column), pa.string())

    return pages.withColumn("text", text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every saved web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
