"""Main text of web pages by tag-path ratios.

Text nodes are grouped by the path of block elements from the root to them. Pages put an
article's paragraphs on few paths with long, punctuated text, and menus or notices on paths with
short bits. Each path gets a ratio of its text length, and of its punctuation, to its number of
nodes; both are smoothed over neighbouring nodes of a container and multiplied. Containers whose
ratio reaches a fraction of the best one are the content, however much text they hold.
An ``article`` or ``main`` element with enough of the text is preferred over its surroundings.
Without one, the article is the smallest element around the chosen containers and their siblings,
and its shorter sections and headings belong to it too.

Scripts, controls and the like never count. Navigation, forms, comments and what class names mark
as boilerplate do not count either, unless most of the page's sentences are inside.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_texts, read_table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text, and those that seldom hold an article.
UNREAD = frozenset("head script style noscript template button select textarea iframe svg canvas object".split())
ASIDE = frozenset("nav footer aside dialog menu".split())
SKIPPED = ASIDE | {"form", "header"}
#: Words in class or id attributes that mark boilerplate.
MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|menu|modal|"
                   r"nav\w*|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|"
                   r"toolbar|widget)(?:$|[\s_-])", re.I)
#: An opening tag of the key ends an open element of the values, as end tags may be left out.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
CONTAINERS = frozenset("article main section div body td".split())
ARTICLES = ("article", "main")
SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAST_SHARE = 0.2
#: Article elements with a smaller share of a page's text are teasers beside the real one.
TEASER_SHARE = 0.05


class Blocks(HTMLParser):
    """Collects (element, text) of every run of text between block-level tags, in page order.

    Elements are numbered as they open, the page itself being 0, so those inside an element follow it without a gap. What
    holds for an element and all inside it is noted once, when it opens: a page may nest as deep as it is long.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marked, self.unread = [""], [0], [False], [False]
        #: Outermost element of each kind around an element, itself included, and the innermost container; 0 for none.
        self.around = {tag: [0] for tag in ARTICLES} | {"either": [0], "container": [0]}
        #: Elements with equal tags on the way from the page to them share a path.
        self.paths, self.known = [0], {}
        self.open, self.open_tags = [0], Counter()
        self.parts: list[str] = []
        self.found: list[tuple[int, str]] = []

    def flush(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text and not self.unread[self.open[-1]]:
            self.found.append((self.open[-1], text))

    def handle_data(self, data):
        self.parts.append(data)

    def _close(self) -> str:
        tag = self.tags[self.open.pop()]
        self.open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            return
        self.flush()
        ends = ENDS.get(tag, {"p"})
        while self.tags[self.open[-1]] in ends:
            self._close()
        if tag not in VOID:
            marked = any(k in ("class", "id", "role") and v and MARKS.search(v) for k, v in attrs)
            number, parent = len(self.tags), self.open[-1]
            self.tags.append(tag)
            self.parents.append(parent)
            self.marked.append(tag in SKIPPED or marked and tag not in ("html", "body", "article", "main"))
            self.unread.append(self.unread[parent] or tag in UNREAD)
            for name in ARTICLES:
                self.around[name].append(self.around[name][parent] or number * (tag == name))
            self.around["either"].append(self.around["either"][parent] or number * (tag in ARTICLES))
            self.around["container"].append(number if tag in CONTAINERS else self.around["container"][parent])
            self.paths.append(self.known.setdefault((self.paths[parent], tag), len(self.known) + 1))
            self.open.append(number)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        if self.open_tags[tag]:
            while self._close() != tag:
                pass


def _boilerplate(page: Blocks, element: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which texts are in elements that look like boilerplate, but for elements with most of the sentences.

    Sentences, whose lengths are the ``weights``, are looked for in ``article`` elements, else in ``main``, else everywhere
    but in elements that are beside the article by definition.
    """
    everywhere = True
    for tag in ARTICLES:
        inside = weights * (np.array(page.around[tag])[element] > 0)
        if inside.sum() > TEASER_SHARE * weights.sum():
            weights, everywhere = inside, False
            break
    held = np.bincount(element, weights, len(page.tags)).tolist()
    for number in range(len(held) - 1, 0, -1):
        held[page.parents[number]] += held[number]
    silent = [False]
    for number in range(1, len(held)):
        weight = 0 if everywhere and page.tags[number] in ASIDE else held[number]
        silent.append(silent[page.parents[number]] or page.marked[number] and 2 * weight <= weights.sum())
    return np.array(silent)[element]


def _common(page: Blocks, numbers: np.ndarray) -> tuple[int, int]:
    """The innermost element around all the numbered ones, and the last element inside it."""
    low, high = int(numbers.min()), int(numbers.max())
    while low != high:
        low, high = min(low, page.parents[high]), max(low, page.parents[high])
    end = len(page.tags) - 1
    if low:
        end = low
        while end + 1 < len(page.tags) and page.parents[end + 1] >= low:
            end += 1
    return low, end


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, one per line; empty for null or when there is none."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    if not page.found:
        return ""
    element, texts = np.array([e for e, _ in page.found]), np.array([t for _, t in page.found], dtype=object)
    lengths = np.array([len(t) for t in texts], dtype=float)
    sentence = np.array([bool(SENTENCE.search(t)) for t in texts])
    use = ~_boilerplate(page, element, lengths * sentence)
    inside = use & (np.array(page.around["either"])[element] > 0)
    article = lengths[inside].sum() > TEASER_SHARE * lengths[use].sum()
    use = inside if article else use
    if not use.any():
        return ""
    element, texts, lengths, sentence = element[use], texts[use], lengths[use], sentence[use]
    number = np.array(page.around["either" if article else "container"])[element]
    signs = np.array([1 + sum(map(t.count, ".,;:!?")) for t in texts], dtype=float)
    _, at = np.unique(number * (len(page.known) + 1) + np.array(page.paths)[element], return_inverse=True)
    nodes, same = np.bincount(at), number[1:] == number[:-1]

    def smooth(totals):
        v = (totals / nodes)[at]
        return (np.where(np.r_[False, same], np.roll(v, 1), v) + 2 * v + np.where(np.r_[same, False], np.roll(v, -1), v)) / 4

    ratio = np.sqrt(smooth(np.bincount(at, lengths)) * smooth(np.bincount(at, signs)))
    _, of = np.unique(number, return_inverse=True)
    score = (np.bincount(of, ratio * lengths) / np.bincount(of, lengths))[of]
    chosen = score >= LEAST_SHARE * score.max()
    if not article:
        first, last = _common(page, np.array(page.parents)[number[chosen]])
        within = (element >= first) & (element <= last)
        chosen |= np.isin(number, number[within & sentence])
        for i in range(len(texts) - 2, -1, -1):
            chosen[i] |= chosen[i + 1] and within[i] and page.tags[element[i]] in HEADINGS
    return "\n".join(texts[chosen])


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """(id, kept columns, text, n_chars), one row per page; null or contentless pages have an empty text."""
    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             [*batch.schema.names[:-1], "text", "n_chars"])

    chosen = pages.select(id_col, *keep, pages[html_col].cast("string").alias("__html"))
    schema = chosen.drop("__html").schema.add("text", "string").add("n_chars", "long")
    return map_texts(chosen, run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))
