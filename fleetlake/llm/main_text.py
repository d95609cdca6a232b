"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered the more of them stand in links.
An element's score is the sum of its children's densities, so the parent of many dense paragraphs wins
over any one of them, and the element with the highest score is the main text. An article may go on beside it: the smallest
density on the way from the body down to that element is the threshold, and blocks beside this way that reach it belong to the text.
Blocks of links inside that element that don't reach it go.

What is never main text goes before: scripts, styles, forms and menus by their tag or role, adverts,
notices, sidebars and reader comments by their class or id. Such a word may also describe the layout around
an article (``has-sidebar``), so an element around the article, or with most of its text, stays. If the winner is part of an article element,
all of that article counts, with its headline.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import ready

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text; what a page shows within them is left out.
SKIPPED = frozenset("script style noscript template head title nav aside footer form button select option textarea "
                    "iframe object svg canvas audio video dialog menu".split())
#: Elements inside a line of text; the others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the second kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: A list or table inside an item doesn't end that item.
KEEPS = frozenset("ul ol dl table".split())
#: Blocks before which an open paragraph ends.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
#: Class and id words, and roles, of what surrounds an article.
NOISE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination pager "
                  "popup promo promoted recommended related share sharing sidebar social sponsor sponsored subscribe "
                  "toolbar widget".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())

_WORD = re.compile(r"[a-z]+")
#: Reader comments, which may be longer than the article.
_COMMENTS = re.compile(r"(?:^|\s)(?:comment|disqus)")
_UNFINISHED = re.compile(r"<[A-Za-z/!?]")


class _Page(HTMLParser):
    """A page's elements in document order, with the text of each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Of each element: tag, parent, and characters and tags inside, in total and in links.
        self.tags, self.parents = ["#page"], [-1]
        self.counts = [[0, 0, 0, 0]]
        self.open = [0]
        self.many: Counter[str] = Counter()  # open elements of each tag
        self.links = 0
        self.hidden = 0  # depth of the element being left out
        #: Elements with a noise word in their class or id, and whether they are reader comments.
        self.marked: dict[int, bool] = {}
        #: The first element of each kind that an article stands in or begins with.
        self.landmarks: dict[str, int] = {}
        #: Element and text, in order; None starts a new block.
        self.pieces: list[tuple[int, str | None]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), KEEPS | {"td", "th", "li", "button"})
        self._close(CLOSES.get(tag, ()), KEEPS)
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))
        if tag in VOID:
            self._count_tag()
            return
        known = dict(attrs)
        names = f"{known.get('class') or ''} {known.get('id') or ''}".lower()
        marked = not NOISE.isdisjoint(_WORD.findall(names))
        inside = self.many["article"] + self.many["main"] > 0 if tag == "header" else True
        noise = (tag in SKIPPED or not inside or (known.get("role") or "").lower() in ROLES or "hidden" in known)
        self._count_tag()
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.counts.append([0, 0, 0, 0])
        self.open.append(len(self.tags) - 1)
        self.many[tag] += 1
        self.links += tag == "a"
        if noise and not self.hidden:
            self.hidden = len(self.open)
        if not self.hidden:
            if marked and tag not in ("html", "body", "article", "main"):
                self.marked[self.open[-1]] = bool(_COMMENTS.search(names))
            elif tag in ("main", "h1") or (tag == "article" and not marked):
                self.landmarks.setdefault(tag, self.open[-1])

    def _count_tag(self) -> None:
        if not self.hidden:
            own = self.counts[self.open[-1]]
            own[1] += 1
            own[3] += self.links > 0

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._close((tag,), frozenset())
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))

    def _close(self, tags: tuple[str, ...], barriers: frozenset[str]) -> None:
        # Deep pages are searched only for what is there.
        for depth in range(len(self.open) - 1, 0, -1) if any(self.many[tag] for tag in tags) else ():
            tag = self.tags[self.open[depth]]
            if tag in tags:
                for k in self.open[depth:]:
                    self.links -= self.tags[k] == "a"
                    self.many[self.tags[k]] -= 1
                del self.open[depth:]
                if self.hidden > depth:
                    self.hidden = 0
                return
            if tag in barriers:
                return

    def handle_data(self, text: str) -> None:
        if not self.hidden:
            n = len(text) - text.count(" ")
            own = self.counts[self.open[-1]]
            own[0] += n
            own[2] += n if self.links else 0
            self.pieces.append((self.open[-1], text))

    def leave_out_marked(self) -> None:
        """Drop what stands in marked elements, except in those around the article."""
        if not self.marked:
            return
        plain = [chars - linked for chars, _, linked, _ in self.counts]
        for k in range(len(plain) - 1, 0, -1):
            plain[self.parents[k]] += plain[k]
        article, main = self.landmarks.get("article", 0), self.landmarks.get("main", 0)
        # Where the text stands: the article, a main element without it, or else anywhere on the page.
        homes = {k for k in (article, 0 if main in self._up(article) else main) if k} or {0}
        around = {k for mark in (homes if homes != {0} else self.landmarks.values()) for k in self._up(mark)}
        gone, home = [False] * len(plain), [0 if 0 in homes else None] * len(plain)
        for k in range(1, len(plain)):
            above = home[k] = k if k in homes else home[self.parents[k]]
            most = above is not None and 2 * plain[k] > plain[above] and not self.marked.get(k)
            gone[k] = gone[self.parents[k]] or (k in self.marked and k not in around and not most)
            if gone[k]:
                self.counts[k] = [0, 0, 0, 0]
        self.pieces = [(k, text) for k, text in self.pieces if text is None or not gone[k]]

    def main_elements(self) -> tuple[set[int], set[int]]:
        """The elements that hold the main text, by composite text density, and those inside them that don't belong to it."""
        counts, parents = self.counts, self.parents
        for k in range(len(counts) - 1, 0, -1):  # children stand behind their parents
            above = counts[parents[k]]
            for i, n in enumerate(counts[k]):
                above[i] += n
        body_chars, body_links = max(counts[0][0], 1), counts[0][2]
        density = []
        for chars, tags, linked, link_tags in counts:
            tags, plain = max(tags, 1), max(chars - linked, 1)
            base = math.log(chars / plain * linked + body_links / body_chars * chars + math.e)
            ratio = chars / max(linked, 1) * tags / max(link_tags, 1)
            density.append(chars / tags * math.log(max(ratio, 1)) / math.log(max(base, 1.0001)) if chars and base > 1
                           else chars / tags)
        score = [0.0] * len(counts)
        for k in range(1, len(counts)):
            score[parents[k]] += density[k]
        best = max(range(len(counts)), key=lambda k: (score[k], counts[k][0]))
        whole = [k for k in self._up(best) if self.tags[k] in ("article", "main")]
        if whole:
            return {whole[-1] if self.tags[whole[-1]] == "article" else whole[0]}, set()
        blocks = [k for k in range(1, len(counts)) if self.tags[k] not in INLINE]
        threshold = min((density[k] for k in self._up(best) if self.tags[k] not in ("html", "body")), default=density[best])
        menus = {k for k in blocks if parents[k] == best and density[k] < threshold and 2 * counts[k][2] > counts[k][0]}
        if self.tags[best] in ("#page", "html", "body"):
            return {best}, menus
        way = {0, *self._up(best)}
        beside = {k for k in blocks if density[k] >= threshold and k not in way and parents[k] in way and parents[k] != best}
        # A headline just above the text belongs to it.
        above = parents[best]
        if above > 0 and any(self.tags[k] == "h1" and parents[k] == above for k in range(above, best)):
            best = above
        return {best} | beside, menus

    def _up(self, k: int) -> Iterator[int]:
        while k > 0:
            yield k
            k = self.parents[k]

    def text(self) -> str:
        """The blocks of the main elements, each with single spaces, joined by one space."""
        self.leave_out_marked()
        main, other = self.main_elements()
        inside = [0 in main] + [False] * (len(self.tags) - 1)
        for k in range(1, len(self.tags)):
            inside[k] = k in main or (inside[self.parents[k]] and k not in other)
        return " ".join("".join(" " if text is None else text for k, text in self.pieces if inside[k]).split())


def main_text(html: str) -> str:
    """The main text of one page; empty if it has none."""
    page = _Page()
    page.feed(html)
    # A tag or comment that never ends isn't text.
    if not _UNFINISHED.match(page.rawdata):
        page.close()
    return page.text()


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x or "") for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
            names=["_id", "_url", "text", "n_chars"])


def extracted_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    html_column: str = "html") -> DataFrame:
    """``<id>, <url>, text, n_chars`` for every page.

    Character references are decoded and white space inside a block becomes one space. A page
    without main text, or a null one, gives an empty text. Rows may repeat; ids are integers, and other
    columns are ignored.
    """
    ready(pages.sparkSession)
    rows = pages.select(F.col(id_column).cast("bigint").alias("_id"), F.col(url_column).alias("_url"), F.col(html_column))
    return rows.mapInArrow(_extracted, "_id bigint, _url string, text string, n_chars bigint").withColumnsRenamed(
        {"_id": id_column, "_url": url_column})
