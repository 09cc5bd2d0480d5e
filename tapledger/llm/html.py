"""Main text of web pages by two passes over their blocks.

Blocks that are mostly links are left out. The first pass decides longer
blocks by their share of stop words, or by length alone on pages in a language
without known ones; the second gives the others the label of their nearest
decided neighbour. Articles get the benefit of the doubt: there, only long
blocks without sentences or stop words (lists of keywords) are decided against, and
links that recur word for word, like those below each comment of a thread.
Menus, asides and the like are left out by their tags and roles. So are forms
and what class names call adverts, comments and the like, unless hardly any
text lies outside of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrow import slabs

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they this to was
we were which will with you
als am auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht noch sich sie
sind so über um und von war wie wird zu zum zur
au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui
sa se ses son sont sur un une vous
al como con del el ella en era es esta este ha la las le lo los más me muy no o para pero por que se sin sobre su sus un
una y ya
""".split())

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements without article text, by tag and by role, and those that may have none, by a word of their class or id.
DROPPED_TAGS = frozenset("""aside audio button canvas dialog footer head iframe math menu nav noscript object script search select
style svg template textarea title video""".split())
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
DROPPED_CLASSES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|
    sidebar|side-bar|widget|comment(?!ary)\w*|disqus|respond|replies|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|site-header|
    page-header|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|toolbar|skip-link)(?:$|[\s_-])""", re.I | re.X)
FORMS = frozenset(("form", "fieldset"))
REGIONS = frozenset(("article", "main"))

# Class words that say what lies beside an element's text, and those that name the text itself.
LAYOUT = re.compile(r"(?<!\S)(?:has|with|without|no)[_-]\S+", re.I)
TEXT_CLASSES = re.compile(r"(?<!\S)(?:(?:article|entry|post|story|page|main)(?:[_-](?:body|content|text))?|content|body|text)(?!\S)", re.I)

SHORT, LONG = 70, 200
FEW_STOPS, NO_STOPS = 0.15, 0.03
MANY_LINKS, ARTICLE_LINKS = 0.2, 0.5
WORD = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?…。！？](?!\S)")
# Scripts that say as much in a third of the characters.
DENSE = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]+")


@dataclass
class Open:
    """An element that is not closed yet."""

    tag: str
    first: int                   # its first block
    kind: str = ""               # "dropped", "doubtful" or neither
    region: int | None = None    # the first block of an article within it


class Blocks(HTMLParser):
    """Collects ``(text, link characters, in an article, preformatted)`` for each block of a page, and which stretches of blocks are dropped or doubtful."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, bool, bool]] = []
        self.parts: list[str] = []
        self.linked = self.link = self.region = self.code = self.breaks = 0
        self.open: list[Open] = []
        self.marked: list[Open] = []
        self.stretches: dict[str, list[tuple[int, int]]] = {"dropped": [], "doubtful": []}

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.found.append((text, self.linked, self.region > 0, self.code > 0))
        self.parts, self.linked = [], 0

    def shut(self, at: int, tag: str = "") -> None:
        """Close the open elements from ``at`` on; only the first has an end tag, if ``tag`` is given."""
        for i in range(len(self.open) - 1, at - 1, -1):
            element = self.open.pop()
            if element.kind:
                self.end_block()
                self.marked.pop()
                # An article shows where an element ended that was never closed.
                end = len(self.found) if i == at and tag or element.region is None else element.region
                self.stretches[element.kind].append((element.first, end))
            if element.tag in REGIONS:
                self.end_block()
                self.region -= 1
            self.code -= element.tag == "pre"

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.breaks += 1
            self.parts.append(" ")
            if self.breaks > 1:
                self.end_block()
            return
        if tag in BLOCKS:
            self.end_block()
            self.link = 0
            if self.open and self.open[-1].tag == "p":
                self.shut(len(self.open) - 1)
        if tag in VOID:
            return
        attrs = dict(attrs)
        role = (attrs.get("role") or "").lower()
        kind = ""
        if tag in DROPPED_TAGS or tag == "header" and not self.region or role in DROPPED_ROLES or "hidden" in attrs:
            kind = "dropped"
        elif tag in FORMS or role == "form":
            kind = "doubtful"
        elif tag not in ("html", "body", *REGIONS) and ("class" in attrs or "id" in attrs):
            names = LAYOUT.sub("", f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
            if DROPPED_CLASSES.search(names) and not TEXT_CLASSES.search(names):
                kind = "doubtful"
        if tag == "a":
            self.link += 1
        elif tag in REGIONS:
            self.region += 1
            for element in reversed(self.marked):
                if element.region is not None:
                    break
                element.region = len(self.found)
        if kind:
            self.end_block()
        self.code += tag == "pre"
        if kind or tag in BLOCKS or tag in DROPPED_TAGS:
            self.open.append(Open(tag, len(self.found), kind))
            if kind:
                self.marked.append(self.open[-1])

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.link = max(0, self.link - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.shut(i, tag)
                break
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                break

    def handle_data(self, data):
        self.parts.append(data)
        if data.strip():
            self.breaks = 0
            self.linked += self.link > 0 and len(data)

    def unknown_decl(self, data):
        pass


def covered(stretches: list[tuple[int, int]], n: int) -> list[bool]:
    """Which of ``n`` blocks lie in any of the stretches."""
    change = [0] * (n + 1)
    for a, b in stretches:
        if a < b:
            change[a] += 1
            change[b] -= 1
    return [depth > 0 for depth in accumulate(change[:n])]


def believed(stretches: list[tuple[int, int]], sizes: list[int]) -> list[tuple[int, int]]:
    """The doubtful stretches that are left out: all but those around the page's text.

    While hardly any text lies outside of them, the one with the most text is
    taken for a container of the article, and only those within it still count.
    """
    if not stretches:
        return []
    total = [0, *accumulate(sizes)]
    free = sum(size for size, inside in zip(sizes, covered(stretches, len(sizes))) if not inside)
    if free >= LONG:
        return stretches
    stretches = sorted(set(stretches), key=lambda s: (s[0], -s[1]))
    within, outer, path = [[] for _ in stretches], [], []
    for i, (a, b) in enumerate(stretches):
        while path and stretches[path[-1]][1] < b:
            path.pop()
        (within[path[-1]] if path else outer).append(i)
        path.append(i)
    held = [total[b] - total[a] for a, b in stretches]
    heap = [(-held[i], i) for i in outer]
    heapify(heap)
    released = set()
    while heap and free < LONG and -heap[0][0] > max(LONG, 4 * free):
        _, i = heappop(heap)
        released.add(i)
        free += held[i] - sum(held[j] for j in within[i])
        for j in within[i]:
            heappush(heap, (-held[j], j))
    return [s for i, s in enumerate(stretches) if i not in released]


def length(text: str) -> int:
    return len(text) if text.isascii() else len(text) + 2 * sum(map(len, DENSE.findall(text)))


def stop_words(text: str) -> tuple[int, int]:
    """The number of stop words and of all words."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def nearest(decided: list[tuple[int, bool]], positions: list[int]) -> Iterator[tuple[int, bool | None]]:
    """Each position with the label of the decided one nearest to it; a tie goes to main text, and without any it is None."""
    at = 0
    for n in positions:
        while at < len(decided) and decided[at][0] < n:
            at += 1
        near = [(abs(n - m), not main) for m, main in decided[max(0, at - 1):at + 1]]
        yield n, not min(near)[1] if near else None


def article_text(page: Blocks, left: list[int], heavy: list[int], sizes: list[int]) -> list[int]:
    """Which of the blocks ``left`` in articles are main text; ``heavy`` are the articles' blocks of links."""
    stops = {i: stop_words(page.found[i][0]) for i in left if sizes[i] >= SHORT}
    known = sum(s for s, _ in stops.values()) >= FEW_STOPS * sum(n for _, n in stops.values())
    times = Counter(page.found[i][0] for i in heavy)
    decided = {i: False for i in heavy if times[page.found[i][0]] > 1}
    for i, (s, n) in stops.items():
        if sizes[i] >= LONG and known and s < NO_STOPS * n and not page.found[i][3] and not SENTENCE_END.search(page.found[i][0]):
            decided[i] = False
        elif sizes[i] >= LONG or known and s >= FEW_STOPS * n:
            decided[i] = True
    # Keywords are left out themselves but say nothing about the blocks beside them.
    labels = sorted((i, main) for i, main in decided.items() if main or i not in stops)
    kept = [i for i, main in nearest(labels, [i for i in left if i not in decided]) if main is not False]
    return kept + [i for i in left if decided.get(i)]


def main_text(html: str | None) -> str:
    """The blocks of main text in page order, one a line; empty for null or when there are none."""
    if not html:
        return ""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    page.shut(0)
    dropped = covered(page.stretches["dropped"], len(page.found))
    heavy = [linked > (ARTICLE_LINKS if article else MANY_LINKS) * len(text) for text, linked, article, _ in page.found]
    sizes = [0 if d or h else length(block[0]) for d, h, block in zip(dropped, heavy, page.found)]
    doubtful = covered(believed(page.stretches["doubtful"], sizes), len(page.found))
    left = [i for i, size in enumerate(sizes) if size and not doubtful[i]]
    links = [i for i, h in enumerate(heavy) if h and page.found[i][2] and not dropped[i] and not doubtful[i]]
    kept = article_text(page, [i for i in left if page.found[i][2]], links, sizes)
    around = [i for i in left if not page.found[i][2]]
    stops = {n: stop_words(page.found[i][0]) for n, i in enumerate(around) if sizes[i] >= SHORT}
    # Stop words tell nothing about a page in a language without known ones.
    strange = not kept and sum(s for s, _ in stops.values()) < FEW_STOPS * sum(n for _, n in stops.values())
    decided = [(n, strange or s >= FEW_STOPS * max(1, words)) for n, (s, words) in stops.items()]
    kept += [around[n] for n, main in decided if main]
    alone = not kept and sum(sizes[i] for i in around) >= LONG
    for n, main in nearest(decided, [n for n in range(len(around)) if n not in stops]):
        text, linked, *_ = page.found[around[n]]
        if not linked and "©" not in text and (alone if main is None else main):
            kept.append(around[n])
    return "\n".join(page.found[i][0] for i in sorted(kept))


def extract(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """The ``keep`` columns and ``text``, the main text of each page (empty for null, empty or bare pages)."""
    kept = [f"k{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, "html"):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array([main_text(h) for h in batch["html"].to_pylist()], pa.string())], names=[*kept, "text"])

    source = pages.select(*(F.col(c).alias(k) for c, k in zip(keep, kept)), F.col(html).alias("html"))
    head = ", ".join(f"{k} {pages.schema[c].dataType.simpleString()}" for c, k in zip(keep, kept))
    return source.mapInArrow(run, f"{head}, text string").toDF(*keep, "text")
