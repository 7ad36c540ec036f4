"""Main text of web pages: flat text blocks, each judged by a decision tree.

A page is read into blocks of running text.  A block's features are its words and link density,
those of the nearest blocks before and after it, and what the markup says: whether it is page
furniture (a menu, a sidebar, an advert, reader comments) or part of an article.  The tree learns
from labelled pages, ``example_pages()`` unless others are given.  Where the markup tells nothing,
a menu gives itself away by its links, and a short line by standing behind the text and not before it.

References are decoded and white space inside a block becomes one space; kept blocks are joined by
line breaks in page order.  A NULL or empty page, or one without main text, gives an empty text.
Repeated rows are read one by one, and an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.tokens import text_parts
from panelkit.sources import read_table

BLOCKS = set("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
SILENT = set("head title script style template noscript select textarea button svg iframe object".split())
# Controls hold no text blocks, so one that is never closed ends where a block starts.
CONTROLS = {"select", "textarea", "button"}
FURNITURE = set("nav footer aside form dialog".split())
# Words that name page furniture in an element's class, id or role, and words that may follow them.
# In other compounds, such as "has-sidebar", "nav-open" or "related-work", they name something else.
NAMES = "ads? advert advertisement banner breadcrumbs? comments? consent cookies? disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo related reply replies share sharing sidebar signup social sponsored subscribe widget"
PLACES = "area bar body block bottom box buttons? container content form inner items? left links? list main posts? primary right secondary section slot text thread top unit wrap wrapper [0-9]+"
MARK = re.compile(rf"(?:^|\s)(?!(?:has|no|with|without|is|hide|show)[-_])(?:\w+?[-_]+)*(?:{'|'.join(NAMES.split())})(?:[-_]+(?:{'|'.join(PLACES.split())}))*(?=\s|$)")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def example_pages() -> list[str]:
    """Labelled pages of many shapes; the text of a block of main text starts with "+".

    Only counts matter, so all words are alike.  Every menu is combined with every ending, once
    around an article that the markup names and once around plain elements."""
    text = lambda n: " ".join(["word"] * n)
    links = "".join(f"<a href=x>{text(1)}</a> " for _ in range(5))
    remarks = "<div class=comments>" + "".join(f"<p>{text(n)}</p>" for n in (30, 1, 2, 8, 15)) + "</div>"
    menus = ["", f"<nav>{links}</nav>", f"<div>{links}</div>", f"<ul>{links.replace('<a', '<li><a')}</ul>", f"<div class=ad>{text(9)}</div>"]
    endings = ["", f"<footer>{text(12)}</footer>", f"<div>{text(4)}</div>", f"<div>{links}</div>", remarks]
    named = [sizes for n in (1, 2, 4, 6, 9, 15, 60) for sizes in ([n], [n, 30, n], [30, n, n])]
    plain = [[30], [12], [3, 40], [6, 25, 60], [4, 15, 3, 20]]
    pages = []
    for menu, ending in product(menus, endings):
        for sizes in named:
            blocks = "".join(f"<p>+{text(n)}</p>" for n in sizes)
            pages.append(f"{menu}<article><p><a href=x>+{text(3)}</a></p>{blocks}</article>{ending}")
            pages.append(f"{menu}<main>{blocks}{remarks}</main>{ending}")
        for sizes in plain:
            pages.append(menu + "".join(f"<div>+{text(n)}</div>" for n in sizes) + ending)
    return [*pages, *(f"<p>+{text(n)}</p>" for n in (1, 2, 4, 8))]


class Blocks(HTMLParser):
    """Collects (text, words, link density, furniture, article) for each block."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        self.silent: list[str] = []
        self.links = 0
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.found: list[tuple[str, int, float, bool, bool]] = []
        self.feed(page)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            density = len("".join(self.linked).split()) / len(words)
            _, furniture, article = self.open[-1] if self.open else ("", False, False)
            self.found.append((" ".join(words), len(words), min(density, 1.0), furniture, article))
        self.parts, self.linked = [], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "body":
            self.silent = []
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            if tag != "div":
                self.silent = [t for t in self.silent if t not in CONTROLS]
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            _, furniture, article = self.open[-1] if self.open else ("", False, False)
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            marked = tag not in ("html", "body", "main") and bool(MARK.search(CAMEL.sub("-", named).lower()))
            article = article or tag in ("article", "main")
            furniture = furniture or marked or tag in FURNITURE or tag == "header" and not article
            if tag != "hr":
                self.open.append((tag, furniture, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            self.silent.remove(tag)
        elif tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked.append(data)


def features(blocks: list[tuple]) -> np.ndarray:
    """Furniture, article, then words and link density of the block and of the nearest ones before
    and after it.  Furniture is passed over as a neighbour."""
    rows = np.array([[b[3], b[4], b[1], b[2]] for b in blocks], float).reshape(-1, 4)
    around = np.zeros((len(rows), 4))
    text = np.flatnonzero(rows[:, 0] == 0)
    around[text[1:], :2] = rows[text[:-1], 2:]
    around[text[:-1], 2:] = rows[text[1:], 2:]
    return np.hstack([rows, around])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A decision tree by Gini impurity: (feature, limit, below, above), or the share of main text."""
    share = float(y.mean())
    best = len(y) * share * (1 - share)
    cut = None
    for feature in range(x.shape[1]) if depth and best else ():
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = x[:, feature] < limit
            mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[below], y[~below]))
            if mixed < best - 1e-9:
                best, cut = mixed, (feature, float(limit), below)
    if cut is None:
        return share
    feature, limit, below = cut
    return feature, limit, grow_tree(x[below], y[below], depth - 1), grow_tree(x[~below], y[~below], depth - 1)


def learn_tree(pages: list[str]):
    """Learn from labelled pages, where the text of a block of main text starts with "+"."""
    read = [Blocks(page).found for page in pages]
    labels = np.array([b[0].startswith("+") for blocks in read for b in blocks], float)
    return grow_tree(np.vstack([features(blocks) for blocks in read]), labels)


def main_text(page: str, tree) -> str:
    """The blocks that the tree takes for main text, joined by line breaks."""
    blocks = Blocks(page).found
    kept = []
    for block, row in zip(blocks, features(blocks)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] < node[1] else node[3]
        if node > 0.5:
            kept.append(block[0])
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, examples: list[str] | None = None) -> DataFrame:
    """One row per page: page_id, url, text and n_chars."""
    tree = learn_tree(examples or example_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in text_parts(batch, "html"):
                texts = [main_text(page, tree) for page in found]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.record_batch(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))
