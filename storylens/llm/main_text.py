"""Main text of web pages, by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. Potentials
tie a node to its parent and to the look of its own text. Sum-product messages up
and down the tree give each node's probability of being content. The potentials
are counted on pages that mark their main text themselves, by an ``article`` or
``main`` element.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: About as many pages are read to count the potentials.
FIT_PAGES = 2_000
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select"
    " summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a reader never sees as text.
HIDDEN = frozenset("script style noscript template title textarea iframe svg object".split())
BOILERPLATE = frozenset("aside button dialog footer form header menu nav select".split())
MAIN = frozenset("article main".split())
#: Blocks that hold running text; an inline element in them never splits it.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Text right inside these forms a paragraph of its own.
OUTER = frozenset(("", "html", "body"))
#: Words in ``class``, ``id`` or ``role`` that announce something other than main text.
BOILERPLATE_WORDS = re.compile(
    r"(?i)(?:^|[^a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav"
    r"|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)(?:$|[^a-z])"
)
#: Names that tell what surrounds an element or what it is about, not what it is.
QUALIFIED = re.compile(r"(?i)(?<!\S)(?:no|has|with|without|hide|category|tag|topic)[-_]\S+")
#: Characters of a block that counts as a paragraph.
PARAGRAPH = 80
PLAIN, SIDE, CORE = range(3)
#: Weight of the general habit of an element kind against its count below one kind of parent.
_BACKING = 5.0


class PageTree(HTMLParser):
    """Block elements of a page, parents first, and its text runs in page order."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds, self.tags = [-1], [PLAIN], [""]
        #: Nodes that only their names announce as boilerplate.
        self._announced: set[int] = set()
        self.lengths, self.linked = [0], [0]
        self.texts: list[tuple[int, list[str]]] = []
        self._open = [("", 0)]
        self._hidden = self._link = ""
        self._fresh = True
        self.feed(html or "")
        self.close()
        if self._announced:
            self._weigh_names()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._hidden:
            return
        if tag in HIDDEN:
            self._hidden = tag
            return
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        announced = tag not in BOILERPLATE and tag != "body" and BOILERPLATE_WORDS.search(QUALIFIED.sub("", marks))
        kind = SIDE if tag in BOILERPLATE or announced else CORE if tag in MAIN else PLAIN
        if tag == "a":
            self._link = tag
        running = tag not in BOILERPLATE and self._open[-1][0] in RUNNING
        if tag not in BLOCKS and (kind == PLAIN or tag in VOID or running):
            if tag == "br":
                self.handle_data(" ")
            return
        self._fresh = True
        if self._open[-1][0] == "p" and tag in BLOCKS or self._open[-1][0] == tag and tag in ("li", "dd", "dt", "option"):
            self._open.pop()
        if tag not in VOID:
            self._open.append((tag, self._add_node(tag, kind)))
            if announced:
                self._announced.add(len(self.kinds) - 1)

    def _add_node(self, tag: str, kind: int) -> int:
        self.parents.append(self._open[-1][1])
        self.kinds.append(kind)
        self.tags.append(tag)
        self.lengths.append(0)
        self.linked.append(0)
        return len(self.parents) - 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Only a drawing closes itself; other hidden elements stay open despite the slash.
        if tag != "svg":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            self._hidden = "" if tag == self._hidden else self._hidden
            return
        if tag == "a":
            self._link = ""
        places = [place for place, (name, _) in enumerate(self._open) if name == tag]
        if places:
            del self._open[places[-1] :]
            self._fresh, self._link = True, ""

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        tag, node = self._open[-1]
        if self._fresh:
            if tag in OUTER:
                if not data.strip():
                    return
                node = self._add_node("p", PLAIN)
            self.texts.append((node, []))
            self._fresh = False
        node = self.texts[-1][0]
        self.texts[-1][1].append(data)
        size = len(data.strip())
        self.lengths[node] += size
        self.linked[node] += size * bool(self._link)

    def _around(self, node: int) -> set[int]:
        """``node`` and all nodes that hold it."""
        found = set()
        while node > 0:
            found.add(node)
            node = self.parents[node]
        return found

    def _weigh_names(self) -> None:
        """Take back the boilerplate kind of nodes whose names only describe the layout.

        Nodes around the main element are layout. If no paragraph of it (or of a page
        without one) stands outside announced nodes, those around most of them are too.
        An article is one whatever its names, except within another article or announced
        boilerplate, where it is a comment or a teaser.
        """
        sizes = self.lengths.copy()
        for node in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[node]] += sizes[node]
        marked = [node for node, tag in enumerate(self.tags) if tag in MAIN]
        main = max(marked, key=lambda node: (self.tags[node] == "main", sizes[node]), default=0)
        layout = self._around(main)

        groups: dict[int, int] = defaultdict(int)
        within, apart, loose = [main == 0], [False], False
        for node in range(1, len(sizes)):
            parent = self.parents[node]
            within.append(within[parent] or node == main)
            apart.append(apart[parent] or node in self._announced and node not in layout)
            if self.tags[node] in BOILERPLATE:
                within[node] = False
            if within[node] and self.lengths[node] >= PARAGRAPH and 2 * self.linked[node] <= self.lengths[node]:
                groups[parent if self.tags[node] == "p" else node] += self.lengths[node]
                loose = loose or not apart[node]
        if groups and not loose:
            layout |= self._around(max(groups, key=groups.get))

        inside = [False]
        for node in range(1, len(sizes)):
            parent = self.parents[node]
            inside.append(
                inside[parent] or self.tags[parent] == "article" or parent in self._announced and self.kinds[parent] == SIDE
            )
            if node in self._announced:
                if self.tags[node] in MAIN and (node in layout or not inside[node]):
                    self.kinds[node] = CORE
                elif node in layout:
                    self.kinds[node] = PLAIN

    def looks(self) -> list[int]:
        """Class of each node's own text, by its length and share of linked text."""
        return [
            0 if not size else 1 + 2 * ((size >= 25) + (size >= 80) + (size >= 250)) + (2 * linked > size)
            for size, linked in zip(self.lengths, self.linked, strict=True)
        ]


_LOOKS = 9


def _counts(html: str | None) -> Counter:
    """Labelled nodes of a page that marks its main text; counted with and without that mark."""
    tree, found = PageTree(html), Counter()
    if CORE not in tree.kinds:
        return found
    labels = [0]
    for parent, kind in zip(tree.parents[1:], tree.kinds[1:], strict=True):
        labels.append(int(kind != SIDE and (kind == CORE or (labels[parent] == 1))))
    for shown in (True, False):
        kinds = tree.kinds if shown else [PLAIN if kind == CORE else kind for kind in tree.kinds]
        for node, look in enumerate(tree.looks()):
            found["look", labels[node], look, 0, 0] += 1
            if node:
                parent = tree.parents[node]
                found["move", kinds[parent], labels[parent], kinds[node], labels[node]] += 1
    return found


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        total = sum((_counts(html) for html in batch["html"]), Counter())
        yield pd.DataFrame([(*key, count) for key, count in total.items()], columns=["what", "a", "b", "c", "d", "n"])


def potentials(counts: dict[tuple, int]) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed chances of a node's label given its parent's, and likelihoods of its look."""
    looks = np.ones((2, _LOOKS))
    moves = np.zeros((3, 2, 3, 2))
    for (what, a, b, c, d), count in counts.items():
        if what == "look":
            looks[a, b] += count
        else:
            moves[a, b, c, d] += count
    habit = moves.sum(axis=(0, 1)) + np.array([[0.5, 0.5], [0.5, 0.001], [0.001, 0.5]])
    habit /= habit.sum(axis=1, keepdims=True)
    moves += _BACKING * habit
    looks /= looks.sum(axis=1, keepdims=True)
    return moves / moves.sum(axis=3, keepdims=True), np.maximum(looks, 0.02)


def content_marginals(tree: PageTree, moves: list, looks: list) -> list[float]:
    """Probability of being content for each node, by messages up and then down the tree."""
    size = len(tree.parents)
    seen = [[looks[0][look], looks[1][look]] for look in tree.looks()]
    seen[0][1] = 0.0
    sent = [(1.0, 1.0)] * size
    for node in range(size - 1, 0, -1):
        parent, (off, on) = tree.parents[node], seen[node]
        by_parent = moves[tree.kinds[parent]]
        move_off, move_on = by_parent[0][tree.kinds[node]], by_parent[1][tree.kinds[node]]
        low, high = move_off[0] * off + move_off[1] * on, move_on[0] * off + move_on[1] * on
        sent[node] = low, high = low / (low + high), high / (low + high)
        above = seen[parent]
        total = above[0] * low + above[1] * high
        above[0], above[1] = above[0] * low / total, above[1] * high / total
    belief = [(1.0, 0.0)] * size
    for node in range(1, size):
        parent, (off, on) = tree.parents[node], seen[node]
        by_parent = moves[tree.kinds[parent]]
        move_off, move_on = by_parent[0][tree.kinds[node]], by_parent[1][tree.kinds[node]]
        rest = [b / m for b, m in zip(belief[parent], sent[node], strict=True)]
        low = off * (rest[0] * move_off[0] + rest[1] * move_on[0])
        high = on * (rest[0] * move_off[1] + rest[1] * move_on[1])
        belief[node] = low / (low + high), high / (low + high)
    return [on for _, on in belief]


def page_text(html: str | None, moves: list, looks: list) -> str:
    """Text blocks of the nodes that are likelier content than not, two line feeds apart.

    If there are none, all text outside boilerplate counts, so a short or bare page keeps its text.
    """
    tree = PageTree(html)
    chances = content_marginals(tree, moves, looks)
    if not any(chances[node] > 0.5 for node, _ in tree.texts):
        chances = [1.0]
        for parent, kind in zip(tree.parents[1:], tree.kinds[1:], strict=True):
            chances.append(chances[parent] * (kind != SIDE))
    blocks = (" ".join("".join(parts).split()) for node, parts in tree.texts if chances[node] > 0.5)
    return "\n\n".join(block for block in blocks if block)


def main_text_extractor(pages: DataFrame):
    """Count potentials on marked pages; returns a function from an HTML column to main text.

    About ``FIT_PAGES`` pages, chosen by a hash of the markup, are read for that.
    NULL or empty markup gives an empty text.
    """
    share = max(1, round(pages.count() / FIT_PAGES))
    counted = (
        pages.select("html").where(F.pmod(F.xxhash64("html"), F.lit(share)) == 0)
        .mapInPandas(_count_batches, "what string, a int, b int, c int, d int, n long")
        .groupBy("what", "a", "b", "c", "d").agg(F.sum("n").alias("n")).collect()
    )
    moves, looks = (table.tolist() for table in potentials({tuple(row)[:5]: row["n"] for row in counted}))

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([page_text(page, moves, looks) for page in html], dtype=object)

    return extract


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the folder."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_extractor(pages)("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
