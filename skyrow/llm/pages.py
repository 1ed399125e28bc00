"""Extract the main text of web pages.

A page is flattened into text blocks.  Each block is described by its own word count
and link density, those of the blocks before and after it, and what encloses it.  A
small decision tree, trained on the labelled blocks below, tells main text from the
rest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrow.llm.words import chunks, small_batches

#: Labelled blocks.  side: inside a menu, footer, notice and so on; story: inside an article;
#: then words and share of them in links, of the block, the one before and the one after; main: the label.
LABELLED = """
side story words links before links after links main
1 0 1 1.0 0 0.0 1 1.0 0
1 0 2 1.0 1 1.0 3 1.0 0
1 0 9 0.0 2 1.0 8 0.0 0
1 0 40 0.0 60 0.0 5 0.0 0
1 0 120 0.1 80 0.0 0 0.0 0
1 0 15 0.2 300 0.0 0 0.0 0
1 1 12 0.0 90 0.0 80 0.0 0
1 1 45 0.0 70 0.0 30 0.0 0
1 1 3 1.0 50 0.0 60 0.0 0
1 1 200 0.0 9 0.0 9 0.0 0
0 1 8 0.0 1 1.0 90 0.0 1
0 1 1 0.0 70 0.0 60 0.0 1
0 1 2 0.0 1 1.0 0 0.0 1
0 1 60 0.0 8 0.0 1 0.0 1
0 1 90 0.3 60 0.0 70 0.0 1
0 1 5 1.0 60 0.0 70 0.0 1
0 1 30 0.1 5 0.0 12 1.0 1
0 1 400 0.0 3 0.0 12 0.1 1
0 1 4 0.0 2 1.0 6 0.0 1
0 1 3 0.0 2 1.0 2 0.0 1
0 1 6 0.0 4 0.0 3 1.0 1
0 1 3 1.0 6 0.0 5 0.0 1
0 1 5 0.0 3 1.0 4 0.0 1
0 1 2 0.0 3 1.0 3 1.0 1
0 1 4 1.0 3 1.0 2 0.0 1
0 1 12 0.9 5 1.0 9 0.2 1
0 1 1 1.0 2 1.0 1 1.0 1
0 1 9 0.0 0 0.0 2 1.0 1
0 0 80 0.0 7 0.0 90 0.0 1
0 0 150 0.1 80 0.0 60 0.0 1
0 0 25 0.0 90 0.0 70 0.0 1
0 0 35 0.2 60 0.1 5 1.0 1
0 0 55 0.0 50 0.0 2 1.0 1
0 0 45 0.0 70 0.0 3 1.0 1
0 0 20 0.0 60 0.0 2 1.0 1
0 0 7 0.0 2 1.0 85 0.0 1
0 0 4 0.0 75 0.0 66 0.0 1
0 0 4 0.0 2 1.0 12 0.0 1
0 0 3 0.0 1 1.0 9 0.0 1
0 0 12 0.0 4 0.0 14 0.0 1
0 0 9 0.0 5 1.0 60 0.0 1
0 0 10 0.0 12 0.0 3 1.0 1
0 0 60 0.0 1 1.0 4 0.5 1
0 0 3 1.0 2 1.0 4 1.0 0
0 0 12 0.9 3 1.0 5 1.0 0
0 0 30 0.8 12 0.9 9 1.0 0
0 0 6 0.7 80 0.0 4 1.0 0
0 0 70 0.9 40 0.0 60 0.0 0
0 0 2 1.0 90 0.0 80 0.0 0
0 0 5 0.0 2 1.0 3 1.0 0
0 0 8 0.0 4 1.0 2 0.5 0
"""

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
_HIDDEN = frozenset("head title script style template noscript iframe object svg annotation annotation-xml select button textarea canvas".split())
_SIDE = frozenset("nav footer aside form menu dialog".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SIDE_NAME = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|replies|sidebar|side|menu|nav\w*|footer|masthead|
    breadcrumbs?|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|
    pagination|toolbar|copyright|disclaimer|contentinfo|complementary|navigation|search)(?=$|[\s_-])""", re.X | re.I)


#: Names of what is never main text, even in an article of its own.
_EXTRA_NAME = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|replies|related|recommended)(?=$|[\s_-])", re.I)
#: What may stand in a head; anything else ends it.
_IN_HEAD = frozenset("html head title script style template noscript base link meta".split())

_CELLS, _TABLE = ("td", "th", "caption"), ("table",)
#: Elements whose end tag may be left out: what the start of each tag ends, and the elements beyond which it ends nothing.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu", "table")), "option": (("option",), ("select",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table"))), **dict.fromkeys(("td", "th"), (_CELLS, _TABLE)),
    "tr": ((*_CELLS, "tr"), _TABLE), **dict.fromkeys(("thead", "tbody", "tfoot"), ((*_CELLS, "tr", "thead", "tbody", "tfoot"), _TABLE)),
}
_PARAGRAPH = (("p",), ("table", "button", "object"))


class _Flattener(HTMLParser):
    """Collects (side, names, story, text, words in links) of each block of text.

    ``names`` counts the elements around the block whose name marks them as side text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, int, bool, str, int]] = []
        self._open: list[tuple[str, bool, bool, int, bool]] = []  # tag, hidden, side, names, story
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self._text: list[str] = []
        self._linked, self._in_link = 0, False

    def _state(self) -> tuple[bool, bool, int, bool]:
        return self._open[-1][1:] if self._open else (False, False, 0, False)

    def _last(self, tag: str) -> int:
        return self._places[tag][-1] if self._places[tag] else -1

    def _close(self, place: int) -> None:
        """Close the element at this place and all within it."""
        for tag, *_ in self._open[place:]:
            self._places[tag].pop()
        del self._open[place:]

    def _end_unclosed(self, ended: tuple[str, ...], within: tuple[str, ...]) -> None:
        bound = max(map(self._last, within))
        places = [place for place in map(self._last, ended) if place > bound]
        if places:
            self._close(min(places))

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((*self._state()[1:], text, self._linked))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag == "a":
            self._in_link = True
        if self._places["head"] and (tag == "body" or self._open[-1][0] == "head" and tag not in _IN_HEAD):
            self._close(self._places["head"][0])
        if tag in _BLOCKS and self._places["p"]:
            self._end_unclosed(*_PARAGRAPH)
        if tag in _ENDS:
            self._end_unclosed(*_ENDS[tag])
        if tag in _VOID or tag not in _BLOCKS and tag not in _HIDDEN and tag not in _SIDE and tag != "span":
            return
        hidden, side, names, story = self._state()
        side = side or tag in _SIDE or tag == "header" and not story
        if tag not in ("body", "article", "main"):
            name = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            names += bool(_SIDE_NAME.search(name))
            side = side or bool(_EXTRA_NAME.search(name))
        hidden = hidden or tag in _HIDDEN or any(name == "hidden" for name, _ in attrs)
        self._places[tag].append(len(self._open))
        self._open.append((tag, hidden, side, names, story or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        if tag == "a":
            self._in_link = False
        if self._places[tag]:
            self._close(self._places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and not data.isspace():
            self._close(len(self._open) - 1)
        if not self._state()[0]:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.split())


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks, and a row of features for each."""
    page = _Flattener()
    page.feed(re.sub(r"<[/!a-zA-Z][^<>]*\Z", "", html))  # a page may end within a tag
    page.close()
    page.end_block()
    # names around every story, such as "with-sidebar", speak of the whole layout
    layout = min((names for side, names, story, *_ in page.blocks if story and not side), default=0)
    words = np.array([0, *[len(b[3].split()) for b in page.blocks], 0], float)
    links = np.array([0, *[b[4] for b in page.blocks], 0]) / np.maximum(words, 1)
    inside = np.array([(side or names > layout, story) for side, names, story, *_ in page.blocks], float).reshape(-1, 2)
    return [b[3] for b in page.blocks], np.column_stack(
        [inside, words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree of (feature, bound, tree below, tree above) that lowers the Gini impurity most at each split."""
    if depth == 0 or len(set(labels)) < 2:
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < bound
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            best = min(best, (impurity, feature, bound))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, best[1]] < best[2]
    return best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def main_text_tree() -> tuple | bool:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()[1:]], float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree: tuple | bool, block: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if block[tree[0]] < tree[1] else tree[3]
    return tree


def main_text(html: str | None) -> str:
    """The main blocks in page order, one per line."""
    texts, rows = text_blocks(html or "")
    return "\n".join(text for text, row in zip(texts, rows) if is_main(main_text_tree(), row))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a null or empty page has an empty text.

    Repeated rows are kept and other columns are ignored.
    """
    small_batches(pages)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                texts = [main_text(html) for html in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
