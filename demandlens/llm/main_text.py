"""Main text of web pages by comparing pages with near URLs.

Pages of a host share its template. Each page is cut into lines of text, one
for each block, and compared with the page that comes nearest by URL path: what
the longest common subsequence of their lines holds is template and goes. Lines
inside an article that the page marks as such aren't compared, since articles
quote each other. Text that changes from page to page without belonging to the
article (adverts, reader comments) goes by its markup.

Only digests of lines travel to be compared. The texts are read again for the
result, which costs less than keeping them.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.tables import store

#: Digests that tell pages apart.
KEYS = ["of_url", "of_html"]

#: Pages on either side in URL order that a page may be compared with.
REACH = 2
#: A page that shares this much of the undecided text is a copy and shows no template.
COPY = 0.8

# What the markup says of a line.
APART, UNDECIDED, ARTICLE = 0, 1, 2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody tfoot thead title tr ul""".split())
SILENT = set("""audio button canvas datalist head iframe noframes noscript object option script select style svg template
    textarea title video""".split())
BESIDE = set("aside dialog footer form menu nav search".split())
BESIDE_ROLES = set("alert alertdialog complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in class and id that name parts beside the article.
BESIDE_NAMES = set("""ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr menu modal nav navbar navigation newsletter notice notices paywall popup promo promoted promotion
    recommended related respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar
    widget""".split())
#: Words that turn such a name into a statement about the layout, as in "no-sidebar".
LAYOUT = {"no", "has", "with", "without", "hide", "is"}
#: An element that ends where a sibling of one of these begins.
SIBLINGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}, "option": {"option"}}


def _named_beside(attributes: dict[str, str]) -> bool:
    if attributes.get("role") in BESIDE_ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if not BESIDE_NAMES.isdisjoint(words) and LAYOUT.isdisjoint(words):
            return True
    return False


class PageLines(HTMLParser):
    """The text of every block of a page, and what the markup says of it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.places: list[int] = []
        self._open: list[tuple[str, int, bool]] = []
        self._count: Counter[str] = Counter()
        self._place, self._silent = UNDECIDED, False
        self._parts: list[str] = []
        # A page cut off inside a tag ends before it.
        last = html.rfind("<")
        self.feed(html[:last] if re.fullmatch(r"</?[a-zA-Z!][^>]*", html[last:]) else html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.texts.append(text)
            self.places.append(self._place)

    def _pop(self) -> str:
        tag, place, silent = self._open.pop()
        if place != self._place:
            self._end_line()
        self._place, self._silent = place, silent
        self._count[tag] -= 1
        return tag

    def _end_before(self, tag: str) -> None:
        """Close what the start of ``tag`` ends: a paragraph, an item before it, the head."""
        if tag == "body" and self._count["head"]:
            while self._pop() != "head":
                pass
        ended = SIBLINGS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for at in range(len(self._open) - 1, -1, -1):
            name = self._open[at][0]
            if name in ended:
                while len(self._open) > at:
                    self._pop()
                if name != "p":
                    return
            elif name in BLOCKS:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_line()
            self._end_before(tag)
        elif tag in ("br", "td", "th"):
            self._parts.append(" ")
        if tag in VOID:
            return
        self._open.append((tag, self._place, self._silent))
        self._count[tag] += 1
        if tag in ("html", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        self._silent |= tag in SILENT or "hidden" in attributes
        inside = self._place == ARTICLE
        if tag in BESIDE or (tag == "header" and not inside) or _named_beside(attributes):
            if tag not in ("article", "main") or "comment" in attributes.get("class", ""):
                self._set_place(APART)
        elif self._place == UNDECIDED and (tag == "article" or attributes.get("itemprop") == "articleBody"):
            self._set_place(ARTICLE)

    def _set_place(self, place: int) -> None:
        if place != self._place:
            self._end_line()
            self._place = place

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        if self._count[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if not self._silent:
            self._parts.append(data)


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    at_a, at_b = np.flatnonzero(np.isin(a, b)), np.flatnonzero(np.isin(b, a))
    return at_a[_common(a[at_a].tolist(), b[at_b].tolist())]


def _common(a: list[int], b: list[int]) -> list[int]:
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    mid_a, mid_b = a[start:len(a) - end], b[start:len(b) - end]
    if not mid_a or not mid_b:
        found = []
    elif len(mid_a) == 1:
        found = [0] if mid_a[0] in mid_b else []
    else:
        # Halve one side; where the other is best cut shows from both ends.
        half = len(mid_a) // 2
        ahead = _lengths(mid_a[:half], mid_b)
        behind = _lengths(mid_a[half:][::-1], mid_b[::-1])[::-1]
        cut = int(np.argmax(ahead + behind))
        found = _common(mid_a[:half], mid_b[:cut]) + [half + i for i in _common(mid_a[half:], mid_b[cut:])]
    return [*range(start), *(start + i for i in found), *range(len(a) - end, len(a))]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and every beginning of ``b``, a bit for each step."""
    places: dict[int, int] = {}
    for i, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(b)) - 1
    flat = full
    for line in a:
        hit = flat & places.get(line, 0)
        flat = ((flat + hit) | (flat - hit)) & full
    bits = np.frombuffer(flat.to_bytes(len(b) // 8 + 1, "little"), dtype=np.uint8)
    steps = 1 - np.unpackbits(bits, bitorder="little")[:len(b)].astype(np.int64)
    return np.concatenate([[0], np.cumsum(steps)])


def _read_pages(batches):
    for batch in batches:
        texts, places = [], []
        for html in batch.column("html"):
            page = PageLines(html.as_py() or "")
            texts.append(page.texts)
            places.append(page.places)
        kept = [name for name in batch.schema.names if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), pa.array(texts, pa.list_(pa.string())),
             pa.array(places, pa.list_(pa.int32()))], names=[*kept, "texts", "places"])


def _number_by_url(pages: DataFrame) -> DataFrame:
    """Add ``position``: gapless numbers in the order of host and path, without gathering a host in one task."""
    keys = ["host", "path", *KEYS]
    placed = store(pages.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("at", F.monotonically_increasing_id()), "pages-by-url")
    part = F.shiftright("at", 33)
    # One row for each partition of the sort.
    sizes = placed.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = sizes.select("part", (before - F.shiftleft("part", 33)).alias("start"))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("position", F.col("at") + F.col("start")).drop("part", "start", "at"))


def _template_lines(page: dict, others: list[dict]) -> np.ndarray:
    """Which lines ``page`` shares with the nearest page that is not a copy of it."""
    own, sizes = np.array(page["lines"], dtype=np.int64), np.array(page["sizes"], dtype=np.int64)
    others = [o for o in others if o["host"] == page["host"] and o["path"] != page["path"]]
    others.sort(key=lambda o: (-len(commonprefix([o["path"], page["path"]])), abs(o["step"]), o["step"]))
    least, template = sizes.sum(), np.zeros(len(own), dtype=bool)
    for other in others:
        shared = np.zeros(len(own), dtype=bool)
        shared[common_lines(own, np.array(other["lines"], dtype=np.int64))] = True
        if sizes[shared].sum() <= COPY * sizes.sum():
            return shared
        # Should all be copies, the one that shares least shows most of the template.
        if sizes[shared].sum() < least:
            least, template = sizes[shared].sum(), shared
    return template


def _compare(batches):
    for batch in batches:
        keys, shared = [], []
        for group in batch.column("near"):
            near = group.as_py()
            page = next((p for p in near if p["step"] == 0), None)
            if page:
                keys.append([page[key] for key in KEYS])
                shared.append(_template_lines(page, [p for p in near if p["step"]]))
        columns = [pa.array([key[i] for key in keys], pa.int64()) for i in range(len(KEYS))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(shared, pa.list_(pa.bool_()))], names=[*KEYS, "shared"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page as plain text, its blocks in order, one to a line.

    ``pages`` has page_id, url and html; other columns are ignored. Returns
    page_id, url, text, n_chars and shared_lines (how many lines the page shares
    with its neighbour) for every row. Null or empty html gives an empty text.
    A page without a host in its url, or alone on its host, has no neighbour and
    is judged by its markup alone; so is one whose neighbours are all the same.
    Addresses that differ only in what follows the path are the same page and
    aren't compared. Rows may repeat; each is read on its own.
    """
    address = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\s]+)([^?#]*)"
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    lines = (pages.withColumns({"of_url": F.xxhash64("url"), "of_html": F.xxhash64("html")}).mapInArrow(
        _read_pages, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, of_url long, "
                     "of_html long, texts array<string>, places array<int>"))
    outside = F.filter(F.arrays_zip("texts", "places"), lambda l: l["places"] != ARTICLE)
    compared = lines.select(
        *KEYS, F.lower(F.regexp_extract("url", address, 1)).alias("host"),
        F.regexp_extract("url", address, 2).alias("path"),
        F.transform(outside, lambda l: F.xxhash64(l["texts"])).alias("lines"),
        F.transform(outside, lambda l: F.when(l["places"] == UNDECIDED, F.length(l["texts"])).otherwise(0))
        .alias("sizes")).where("host != '' and size(lines) > 0").dropDuplicates(KEYS)
    steps = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH))).alias("step")
    near = (_number_by_url(compared).select("*", steps)
            .groupBy((F.col("position") - F.col("step")).alias("position"))
            .agg(F.collect_list(F.struct("step", *KEYS, "host", "path", "lines", "sizes")).alias("near")))
    shared = near.select("near").mapInArrow(_compare, "of_url long, of_html long, shared array<boolean>")
    kept = F.when(F.array_contains("places", ARTICLE), F.filter(
        F.arrays_zip("texts", "places"), lambda l: l["places"] == ARTICLE)).otherwise(
            F.arrays_zip("texts", "places"))
    # What the markup sets apart need not travel; the places of other lines stay.
    kept = F.transform(kept, lambda l: F.when(l["places"] != APART, l["texts"]))
    texts = lines.select("page_id", "url", *KEYS, kept.alias("texts"), F.array_contains("places", ARTICLE).alias("marked"))
    joined = texts.join(shared, KEYS, "left")
    kept = F.filter("texts", lambda t, i: t.isNotNull() & (
        F.col("marked") | ~F.coalesce(F.get("shared", i), F.lit(False))))
    shared_lines = F.size(F.filter(F.coalesce("shared", F.array()), lambda s: s))
    return (joined.select("page_id", "url", F.array_join(kept, "\n").alias("text"), shared_lines.alias("shared_lines"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "shared_lines"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
