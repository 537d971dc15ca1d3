"""Main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its word
count and link density, those of its neighbours, and whether it stands in the
article or in page furniture.  A decision tree trained on a small labelled
table keeps the blocks that belong to the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.chunks import rows_with

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("button datalist head iframe noscript object option script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("aside dialog footer menu nav".split())
# Words of class, id and role names that mark furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer menu "
    "nav navigation navbar newsletter notice pagination popup promo promoted related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, those of reader comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments replies reply".split())
_NAME_PARTS = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")

# Labelled blocks: in the article (1); in furniture (1); words and link density
# of the block, of the one before and of the one after; main text (1).
LABELLED = """
1 0   12 0.0    0 0.0   85 0.0  1
1 0    7 0.0    3 1.0   40 0.0  1
1 0    1 0.0   60 0.0   45 0.0  1
1 0    2 0.0   30 0.0    9 0.0  1
1 0   85 0.0   12 0.0   60 0.1  1
1 0   60 0.1   85 0.0   22 0.0  1
1 0    3 1.0   50 0.0   70 0.0  1
1 0    4 0.5    8 0.0   20 0.0  1
1 0   25 0.4   70 0.0   35 0.0  1
1 0    4 0.0    3 0.0    2 0.0  1
1 0    3 0.0    2 0.0    0 0.0  1
1 0    1 0.0    1 0.0    1 0.0  1
1 0   12 0.0    4 0.0    3 0.0  1
1 0    5 0.0   90 0.0    0 0.0  1
1 0   35 0.0    1 0.0    2 0.0  1
1 0    2 1.0    3 1.0    2 1.0  1
1 0  150 0.0    3 0.0    4 0.0  1
1 0   10 0.0    5 1.0    9 0.0  1
1 0    9 0.0   25 0.2    8 0.0  1
0 0   90 0.0   10 0.0   75 0.0  1
0 0   45 0.1   90 0.0   30 0.0  1
0 0   30 0.0   45 0.1    6 0.5  1
0 0   18 0.0   60 0.0   40 0.1  1
0 0   22 0.2   35 0.0   50 0.0  1
0 0   15 0.0   20 0.0   33 0.0  1
0 0    8 0.0    2 1.0   70 0.0  1
0 0    6 0.0    3 1.0   40 0.0  1
0 0    5 0.0   40 0.0   55 0.0  1
0 0    1 1.0    1 1.0    1 1.0  0
0 0    2 1.0    1 1.0    3 1.0  0
0 0    3 1.0    2 1.0   12 0.0  0
0 0    5 0.8    4 1.0    3 1.0  0
0 0   14 0.9   60 0.0   10 1.0  0
0 0   30 0.9    5 1.0    8 0.9  0
0 0    4 0.0    2 1.0    3 1.0  0
0 0    3 0.0    5 0.6    2 0.5  0
0 1    1 1.0    1 1.0    2 1.0  0
0 1    4 1.0    0 0.0    3 1.0  0
0 1   15 0.0    3 1.0   12 0.0  0
0 1   40 0.0   12 0.0    9 0.0  0
0 1   90 0.0   70 0.0   30 0.1  0
0 1   11 0.2   80 0.0    0 0.0  0
1 1   20 0.0   45 0.0   35 0.0  0
1 1   65 0.0   30 0.0   25 0.0  0
1 1    6 0.5   50 0.0   14 0.0  0
1 1    2 0.0   20 0.0   65 0.0  0
0 1    9 0.0    1 1.0   60 0.0  0
0 1   30 0.0    1 1.0    8 0.0  0
0 1    8 0.0    0 0.0   60 0.0  0
"""


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: ``(feature, threshold, below, above)``
    or a label.  The first best split wins, so training repeats exactly."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, threshold, below)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, below = best
    return feature, threshold, train_tree(rows[below], labels[below], depth - 1), train_tree(rows[~below], labels[~below], depth - 1)


def labelled_tree() -> tuple | bool:
    """The tree trained on :data:`LABELLED`."""
    table = np.array(LABELLED.split(), float).reshape(-1, 9)
    return train_tree(table[:, :-1], table[:, -1] == 1)


def _decide(tree: tuple | bool, row: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, below, above = tree
        tree = below if row[feature] < threshold else above
    return tree


@dataclass
class _Suspect:
    """An element that may be page furniture, inside another such element.

    ``sure`` ones are furniture by their tag.  A name is no proof: it may stand
    on a wrapper around the article, as in ``<main class="has-sidebar">``.
    """

    outer: int
    sure: bool
    comments: bool
    words: int = 0
    holds_article: bool = False


class _Blocks(HTMLParser):
    """Collects ``(text, words, link density, in article, suspect)``, the last
    being the place of the innermost suspect in ``suspects``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, float, int, int]] = []
        self.suspects = [_Suspect(0, False, False)]
        # Tag, in article, innermost suspect, hidden.
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        # How often each tag is open: blocks, and the rest within each open block.
        self.blocks: Counter[str] = Counter()
        self.inline: list[Counter[str]] = [Counter()]
        self.article: str | None = None
        self.text: list[str] = []
        self.linked = 0
        self.links = 0

    def flush(self) -> None:
        words = "".join(self.text).split()
        if words:
            _, article, suspect, _ = self.open[-1]
            self.suspects[suspect].words += len(words)
            self.found.append((" ".join(words), len(words), min(1.0, self.linked / len(words)), int(article), suspect))
        self.text, self.linked = [], 0

    def close_last(self) -> None:
        tag = self.open.pop()[0]
        if tag in BLOCKS:
            self.blocks[tag] -= 1
            self.inline.pop()
        else:
            self.inline[-1][tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.text.append("\n")
        if tag in VOID:
            return
        if tag == "p" and self.open[-1][0] == "p" or tag == "li" and self.open[-1][0] == "li":
            self.close_last()
        _, article, suspect, hidden = self.open[-1]
        if tag == "a":
            self.links += 1
        elif tag not in ("html", "body"):
            names = {part.lower() for name, value in attrs if name in ("class", "id", "role") and value for part in _NAME_PARTS.split(value)}
            sure = tag in FURNITURE or tag == "header" and not article
            if sure or tag == "form" or names & FURNITURE_NAMES:
                outer = self.suspects[suspect]
                comments = outer.comments or tag not in ("article", "main") and bool(names & COMMENT_NAMES)
                self.suspects.append(_Suspect(suspect, sure, comments))
                suspect = len(self.suspects) - 1
        if tag == "main" != self.article or tag == "article" and self.article is None and not self.suspects[suspect].comments:
            # The first main element, or else the first article, is the page's own.
            for other in self.suspects if self.article else ():
                other.holds_article = False
            self.article = tag
            self.suspects[suspect].holds_article = True
        self.open.append((tag, article or tag in ("article", "main"), suspect, hidden or tag in HIDDEN))
        if tag in BLOCKS:
            self.blocks[tag] += 1
            self.inline.append(Counter())
        else:
            self.inline[-1][tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if tag == "a":
            self.links = max(0, self.links - 1)
        # An end tag closes what is open inside its element; without one it is
        # stray, and an inline one ends nothing beyond its block.
        if (self.blocks if tag in BLOCKS else self.inline[-1])[tag]:
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.text.append(data)
            if self.links:
                self.linked += len(data.split())

    def furniture(self) -> list[bool]:
        """Whether each suspect is furniture: by its tag, or by its name unless
        it holds the article or, comments aside, most of the page's words."""
        for suspect in reversed(self.suspects[1:]):
            outer = self.suspects[suspect.outer]
            outer.words += suspect.words
            outer.holds_article |= suspect.holds_article
        total, found = self.suspects[0].words, [False]
        for suspect in self.suspects[1:]:
            wraps = suspect.holds_article or not suspect.comments and 2 * suspect.words > total
            found.append(found[suspect.outer] or suspect.sure or not wraps)
        return found


def main_text(html: str, tree: tuple | bool) -> str:
    """Main text of one page: its blocks in page order, an empty line between."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    found, furniture = parser.found, parser.furniture()
    sides = [(0, 0.0), *((words, density) for _, words, density, _, _ in found), (0, 0.0)]
    kept = []
    for at, (text, words, density, article, suspect) in enumerate(found):
        if _decide(tree, (article, int(furniture[suspect]), words, density, *sides[at], *sides[at + 2])):
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """One row per input row: ``doc`` (the row itself) and ``main_text``, empty
    where the page is null, empty or has no main text."""
    tree = labelled_tree()
    packed = pages.select(F.struct("*").alias("doc"))
    schema = rows_with(packed, "main_text string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            texts = [main_text(page.as_py() or "", tree) for page in doc.field(html)]
            yield pa.record_batch([doc, pa.array(texts, pa.string())], names=schema.names)

    return packed.mapInArrow(work, schema)
