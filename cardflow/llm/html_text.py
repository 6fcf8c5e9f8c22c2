"""The main text of web pages.

A page is read as a flat list of text blocks, cut at block-level tags.  Each
block is described by its own number of words and link density, those of its
neighbours, and whether it stands in an article or in a part that its tag,
class, id or role names as something else.  A decision tree tells main text
from the rest.  It is trained on the labelled blocks of ``html_blocks.csv``.

Results for unusual input: a null or empty page, and one without main text,
gives an empty text; broken markup is read as browsers do, up to the end of
the page; repeated rows are read one by one; an empty table gives an empty
result; a column ``text`` is replaced.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from importlib.resources import files
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without text for readers.
HIDDEN_TAGS = frozenset("title script style noscript template svg math iframe object select textarea button canvas".split())
# Controls that end where a block begins: what follows an unclosed one is text of the page.
CONTROL_TAGS = frozenset(["button", "select"])
# Elements that hold parts of a page, and what they say about their text.
PART_TAGS = frozenset("article aside body details dialog div footer form header li main menu nav ol section table td ul".split())
MAIN_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("aside dialog footer form menu nav".split())
# Elements that hold the whole page or its text, whatever they are called.
WHOLE_TAGS = frozenset(["article", "body", "main"])
# Classes, ids and roles of parts that hold no main text, as "user-comments" or "sidebar-left".  Names such as
# "has-sidebar" or "content-sidebar" tell of the page's layout, not of the part.
OTHER_NAME = re.compile(
    r"(?:(?!(?:columns?|content|has|hide|is|layout|no|page|show|single|with|without)[_-])[a-z0-9]+[_-]+|page[_-]+)*"
    r"(?:ads?|advert[a-z]*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|nav|navbar|navigation|newsletter"
    r"|pagination|popup|related|replies|sidebar|signup|subscribe)"
    r"(?:[_-]+(?:area|articles?|bar|body|bottom|box|buttons?|container|content|form|inner|items?|left|links?|lists?|notice|panel|posts?|right"
    r"|section|slot|thread|top|unit|widget|wrap|wrapper|zone|[0-9]+))*", re.I
)
# Names of parts that mostly hold no main text, but also stand for the box of an article.
PERHAPS_OTHER_NAME = re.compile(
    r"(?:banner|notice|promo[a-z]*|recommend[a-z]*|share|sharing|social|sponsor[a-z]*|toolbar|widget)"
    r"(?:[_-]+(?:area|bar|box|buttons?|form|items?|links?|lists?|posts?))*", re.I
)
FEATURES = [
    "in_other_part", "in_article", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after"
]


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_article: bool
    in_other_part: int  # 1 if only a name says so that articles may have, too; 2 if it is plain


class BlockReader(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, int]] = []  # tag, in an article, in another part by tag, and by name
        self.hidden = ""
        self.link = False
        self.pieces: list[str] = []
        self.linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if (self.hidden == "title" and tag == "body") or (self.hidden in CONTROL_TAGS and tag in BLOCK_TAGS):
                self.hidden = ""
            else:
                return
        if tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
        if tag in PART_TAGS:
            _, article, by_tag, by_name = self.open[-1] if self.open else ("", False, 0, 0)
            if tag in OTHER_TAGS or (tag == "header" and not article):
                by_tag = 2
            if tag == "main":
                by_name = 0
            elif tag not in WHOLE_TAGS:
                for name in (x for k, v in attrs if v and k in ("class", "id", "role") for x in v.split()):
                    by_name = max(by_name, 2 if OTHER_NAME.fullmatch(name) else 1 if PERHAPS_OTHER_NAME.fullmatch(name) else 0)
            self.open.append((tag, article or tag in MAIN_TAGS, by_tag, by_name))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # In HTML the slash means nothing, but for foreign elements such as svg.
        if tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden or (tag == "head" and self.hidden == "title"):
                self.hidden = ""
            return
        if tag == "a":
            self.link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
        if tag in PART_TAGS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.link:
                self.linked.append(data)

    def end_block(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            _, article, by_tag, by_name = self.open[-1] if self.open else ("", False, 0, 0)
            linked = len(" ".join(self.linked).split())
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), article, max(by_tag, by_name)))
        self.pieces, self.linked = [], []


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The :data:`FEATURES` of each block; beyond the page's ends there are no words."""
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    return [
        (float(b.in_other_part), float(b.in_article), *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, b in enumerate(blocks)
    ]


def train_tree(rows: list[tuple[float, ...]], labels: list[int], depth: int = 5):
    """A decision tree as (feature, threshold, tree up to it, tree above it), or a label.

    Each split leaves the least Gini impurity; equal ones take the first
    feature and the lowest threshold.
    """
    impurity = lambda some: len(some) - sum(some.count(x) ** 2 for x in set(some)) / len(some) if some else 0.0
    splits = []
    for feature in range(len(rows[0])):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            middle = (low + high) / 2
            parts = [[x for row, x in zip(rows, labels) if (row[feature] > middle) == above] for above in (False, True)]
            splits.append((sum(map(impurity, parts)), feature, middle))
    if not depth or not splits or min(splits)[0] >= impurity(labels):
        return max(sorted(set(labels)), key=labels.count)
    _, feature, middle = min(splits)
    sides = [[i for i, row in enumerate(rows) if (row[feature] > middle) == above] for above in (False, True)]
    return (feature, middle, *(train_tree([rows[i] for i in side], [labels[i] for i in side], depth - 1) for side in sides))


def decide(tree, row: tuple[float, ...]) -> int:
    while isinstance(tree, tuple):
        feature, middle, low, high = tree
        tree = high if row[feature] > middle else low
    return tree


@cache
def block_tree():
    """The tree of the labelled blocks that come with the library."""
    with files(__package__).joinpath("html_blocks.csv").open(encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    return train_tree([tuple(float(row[x]) for x in FEATURES) for row in rows], [int(row["main"]) for row in rows])


def main_text(html: str | None) -> str:
    """The page's main text, one block per line."""
    blocks = read_blocks(html or "")
    return "\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if decide(block_tree(), row))


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` without the HTML, with ``text`` and its length in characters, ``n_chars``."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn("text", extract(html_column)).drop(*{html_column} - {"text"}).withColumn("n_chars", F.char_length("text").cast("long"))
