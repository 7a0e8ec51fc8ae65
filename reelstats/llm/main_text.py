"""Main text of web pages, found by what the pages of a host have in common.

Each page scores its containers by the running text directly inside them.  From the best
one it climbs to those around it that add more text than links, so that title, introduction
and further parts of an article stay with its longest part.  The container found votes, with its path of tags and classes, among the pages of its host.  All pages
of the host are then read again along the winning paths, so that a page whose article
is short still yields the article and not its longest list.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.url_rules import url_host

#: Elements that never hold main text, with all they contain.
DROPPED = frozenset("nav header footer aside form button select textarea dialog menu".split())
#: The same, for elements whose content is not markup, or not shown.
RAW = "script|style|noscript|template|iframe|svg|annotation-xml|annotation|object|title|textarea|select"
#: Words that mark page furniture, if a class, id or role holds no others than these and ``PLAIN`` ones.
FURNITURE = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    comment comments disqus respond notice notices cookie cookies consent gdpr popup modal overlay
    sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer masthead
    share sharing social related recommended newsletter subscribe subscription paywall login signup
""".split())
PLAIN = frozenset("""
    site page main top bottom left right box bar block area section container content wrapper wrap inner outer list item items
    link links button buttons icon icons post posts article articles entry story stories slot unit widget primary secondary
    global form body text title message count reply thread js wp
""".split())
#: Furniture words that also name sections of an article, or what surrounds it.
TOPICS = frozenset("""
    notice notices header footer banner sidebar social related recommended share sharing promotion subscription navigation
""".split())
COMMENTS = frozenset("comment comments disqus respond".split())
#: Elements that page furniture words never remove, and text whose id comes from its words.
WHOLE, HEADED = frozenset("html body main".split()), frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Characters from which on an element named like furniture counts as running text.
RUNNING = 100
CONTAINERS = frozenset("html body main article section div td table tbody tr center ul ol li dl figure blockquote details".split())
BLOCKS = CONTAINERS | DROPPED | frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd th thead tfoot caption figcaption summary address hr option".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tasks over which the pages of each host are spread.
PARTS = 64
MARKUP = re.compile(rf"""
    <!--.*?(?:-->|\Z)
    | <({RAW})(?=[\s/>])(?:"[^"]*"|'[^']*'|[^"'>])*+>.*?(?:</\1\s*>|\Z)
    | <[!?][^>]*+>
    | <(/?)([a-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^"'>])*+)>
""", re.X | re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def furniture(tag: str, attributes: str) -> int | None:
    """None for content, 0 for page furniture, or else the characters of running text that make the element content."""
    least = None
    if tag in WHOLE:
        return None
    for kind, value in NAMES.findall(attributes):
        named = kind.lower() == "id"
        if named and tag in HEADED:
            continue
        for name in value.strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            marks = words & FURNITURE
            only = words <= FURNITURE | PLAIN
            if not marks or tag == "article" and not marks & COMMENTS:
                continue
            if only and (marks & COMMENTS or not named and marks - TOPICS) and not (tag in HEADED and words & PLAIN):
                return 0
            if tag in BLOCKS and tag not in HEADED:
                least = max(least or 1, RUNNING if only else 1)
    return least


def letters(text: str) -> str:
    return re.sub(r"[^a-z]+", "", text.lower())


class Page:
    """The text blocks of a page, and which of them each container path covers.

    Forms are left out, except those numbered in ``wrappers``, in order of appearance.
    """

    def __init__(self, source: str, wrappers: frozenset[int] = frozenset()) -> None:
        self.wrappers, self.forms = wrappers, 0
        # characters of running text outside of forms (0) and in each, and the forms that hold an article
        self.running: dict[int, int] = defaultdict(int)
        self.holding: set[int] = set()
        self.blocks: list[str] = []
        self.spans: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.scores: dict[str, float] = defaultdict(float)
        self.worth: dict[str, float] = defaultdict(float)
        self.around: dict[str, tuple[str, str]] = {}  # tag and surrounding path of each path
        # tag, path, first block, dropped (-1, or the number of the form it lies in), worth of all text inside,
        # running text needed to stay, and the heading that makes it a section of an article
        self._open: list[list] = [["", "", 0, 0, 0.0, None, ""]]
        self._doubtful = 0
        self._text: list[str] = []
        self._link, self._linked, at = False, 0, 0
        for found in MARKUP.finditer(source):
            self._add(source[at:found.start()])
            at = found.end()
            if found[3]:
                self._tag(found[3].lower(), bool(found[2]), found[4])
        self._add(source[at:])
        self._end_block()
        while self._open:
            self._close()

    def _add(self, text: str) -> None:
        if len(text) >= RUNNING and self._open[-1][3] >= 0:
            self.running[self._open[-1][3]] += len(text.strip())
        if text and not self._open[-1][3]:
            self._text.append(text)
            self._linked += len(text) * self._link

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(html.unescape("".join(self._text)).split())
            if text:
                self.blocks.append(text)
                worth, share = len(text) - 2.0 * self._linked, 1.0
                near = [] if self._doubtful else [x for x in reversed(self._open) if x[0] in CONTAINERS or x[0] in ("", "form")][:2]
                for tag, path, *_ in near:
                    self.scores[path] += worth * share * (4 if tag in ("article", "main") else 1)
                    share /= 2
                self._open[-1][4] += worth
            self._text, self._linked = [], 0

    def _close(self) -> None:
        _, path, first, dropped, worth, least, heading = self._open.pop()
        if least is not None:
            self._doubtful -= 1
            head = self.blocks[first] if heading and len(self.blocks) > first else ""
            if worth < least and not (head and letters(head) == heading and worth > len(head)):
                self.blocks[first:] = [""] * (len(self.blocks) - first)
                return
        if self._doubtful or least is not None:  # its text stays with what surrounds it, but makes nothing the article
            if self._doubtful:
                self._open[-1][4] += worth
        elif not dropped and len(self.blocks) > first:
            self.spans[path].append((first, len(self.blocks)))
            self.worth[path] += worth
            if self._open:
                self._open[-1][4] += worth

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self._link = not ends
        if tag in BLOCKS:
            self._end_block()
            if not ends and self._open[-1][0] == "p":
                self._close()
        elif tag == "br":
            self._add(" ")
        if ends:
            if any(x[0] == tag for x in self._open):
                while self._open[-1][0] != tag:
                    self._close()
                self._close()
            return
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS:
            return
        least = furniture(tag, attributes) if attributes else None
        if tag in CONTAINERS or tag in DROPPED or least is not None:
            named = CLASS.search(attributes)
            label = ".".join([tag, *sorted(re.sub(r"\d+", "0", named[1].strip("\"'")).split())]) if named else tag
            path = f"{self._open[-1][1]}>{label}"
            self.around[path] = tag, self._open[-1][1]
            self.forms += tag == "form"
            dropped = self._open[-1][3]
            if dropped > 0 and tag in ("article", "main"):
                self.holding.add(dropped)
            if tag == "form":
                dropped = dropped or self.forms * (self.forms not in self.wrappers)
            elif tag in DROPPED or least == 0:
                dropped = -1
            heading = ""
            if least and any(x[0] in ("article", "main") for x in self._open):
                heading = next((letters(v) for kind, v in NAMES.findall(attributes) if kind.lower() == "id" and letters(v) in TOPICS), "")
            self._open.append([tag, path, len(self.blocks), dropped, 0.0, least or None, heading])
            self._doubtful += bool(least)

    def best_path(self) -> str:
        return self._whole(max(self.spans, key=lambda p: (self.scores[p], -len(p)), default=""))

    def _whole(self, path: str) -> str:
        """``path``, or the one around it that adds most text beyond its links, within the article if one is marked up."""
        steps, end = [path], 0
        while path in self.around:
            tag, path = self.around[path]
            if tag in ("article", "main"):
                end = len(steps)
            steps.append(path)
        return max(steps[:end or None], key=lambda p: self.worth[p])  # of equals, the innermost

    def text(self, paths: list[str]) -> str:
        """The blocks of the article at the first of ``paths`` that the page has, or else at its own best."""
        voted = next((p for p in paths if p in self.spans), None)
        path = self._whole(voted) if voted else self.best_path()
        covered = sorted({i for first, last in self.spans.get(path, []) for i in range(first, last)})
        return "\n".join(self.blocks[i] for i in covered if self.blocks[i])


def read_page(source: str | None) -> Page:
    """The page, with forms kept that wrap an article or most of the running text, as some site builders write them."""
    page = Page(source or "")
    outside = page.running.pop(0, 0)
    wrappers = page.holding | {form for form, size in page.running.items() if size > outside}
    return Page(source, frozenset(wrappers)) if wrappers else page


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [read_page(source).best_path() for source in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], names=["host", "path"])


def main_text(pages: DataFrame, url: str = "url", source: str = "html", share: float = 0.1) -> DataFrame:
    """``pages`` with ``text``, the main text of each, instead of the ``source`` column.

    A path wins on a host if at least ``share`` of the host's pages vote for it; a page
    that has no winning path is read along its own best one.  Blocks are joined by a
    line break, white space within them becomes one space, and character references are
    decoded.  An empty table stays empty.  Null and empty pages have an empty text, pages with a null URL count as one
    host, rows that repeat stay, and a ``text`` column in ``pages`` is replaced.
    """
    pages = pages.drop("text", "_host")
    hosted = pages.withColumn("_host", F.coalesce(url_host(F.col(f"`{url}`")), F.lit("")))
    host = Window.partitionBy("host")
    votes = (hosted.select(F.col("_host").alias("host"), F.col(f"`{source}`").alias("source"))
             .mapInArrow(_vote, "host string, path string").where("path <> ''")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
             .withColumn("all", F.sum("votes").over(host)).where(F.col("votes") >= share * F.col("all"))
             .groupBy(F.col("host").alias("_voter"))
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))).alias("_won"))
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    kept = [c for c in pages.columns if c != source]
    part = F.pmod(F.xxhash64(F.col(f"`{url}`"), F.length(F.col(f"`{source}`"))), F.lit(PARTS))  # splits large hosts
    joined = (hosted.join(votes, (F.col("_host") == F.col("_voter")) & (part == F.col("_part")), "left")
              .select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("_source"), F.col("_won.path").alias("_paths")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, paths = (c.to_pylist() for c in batch.columns[-2:])
            texts = [read_page(s).text(p or []) for s, p in zip(sources, paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = joined.select(*[F.col(f"`{c}`") for c in kept]).schema
    return joined.mapInArrow(extract, schema.add("text", "string"))
