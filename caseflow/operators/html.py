"""HTML pages flattened into an element table, and selections over it.

``page_elements`` turns a table of pages into one row per element::

    page_id, pos, end_pos, parent_pos, depth, tag, attrs MAP<STRING,STRING>, text

``pos`` is the element's index among the page's start tags in document order
and ``end_pos`` the ``pos`` of its last descendant (its own ``pos`` when it has
none), so descendants of ``a`` are exactly the rows with
``a.pos < pos <= a.end_pos``.  Tag and attribute names are lower case;
attribute values have character references decoded; when a name repeats on an
element its first value counts.  ``text`` is all text inside the element except
script and style bodies, white-space runs collapsed to one space and trimmed.

Tree rules: void and self-closed elements are empty; other elements end at
their end tag or where their parent ends (an end tag closes the nearest open
element of that name and everything opened inside it; a stray end tag is
ignored).  Comments, the doctype and script or style bodies hold no tags.

Every selection below is a filter, a semi-join on ``(page_id, parent_pos)``,
a per-page window or a per-page aggregate over this table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.urls import plain_url, resolve_url
from caseflow.session import ship_package

# Elements that never have content (HTML void elements).
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
                       "source", "track", "wbr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
# Elements, and characters of their texts, that a task holds before it hands them on.
_MOST_ELEMENTS, _MOST_TEXT = 4096, 1 << 20

ELEMENT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("parent_pos", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("text", T.StringType()),
])

_ARROW_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("pos", pa.int32()), ("end_pos", pa.int32()), ("parent_pos", pa.int32()),
    ("depth", pa.int32()), ("tag", pa.string()), ("attrs", pa.map_(pa.string(), pa.string())),
    ("text", pa.string()),
])


class _TreeBuilder(HTMLParser):
    """Builds element records from the standard library tokenizer."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # per element: [pos, end_pos, parent_pos, depth, tag, attrs, first_text, end_text]
        self.elements: list[list] = []
        self.texts: list[str] = []
        self.stack: list[int] = []

    def _open(self, tag: str, attrs: list[tuple[str, str | None]], empty: bool) -> None:
        pos = len(self.elements)
        parent = self.stack[-1] if self.stack else None
        amap: dict[str, str] = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        n = len(self.texts)
        self.elements.append([pos, pos, parent, len(self.stack), tag, amap, n, n])
        if not empty:
            self.stack.append(pos)

    def _close_from(self, i: int) -> None:
        last = len(self.elements) - 1
        n = len(self.texts)
        for idx in self.stack[i:]:
            el = self.elements[idx]
            el[1] = last
            el[7] = n
        del self.stack[i:]

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[i]][4] == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        if self.stack and self.elements[self.stack[-1]][4] in RAW_TEXT_TAGS:
            return
        self.texts.append(data)

    def finish(self) -> None:
        self.close()
        self._close_from(0)


def parse_elements(html: str | None, tags: frozenset | None = None) -> Iterator[list]:
    """Element records of one document (none for null html), or only those with the tag names ``tags``.

    Texts of nested elements overlap, so each is put together when its element is asked for.
    """
    if html is None:
        return
    builder = _TreeBuilder()
    builder.feed(html)
    builder.finish()
    for *record, start, end in builder.elements:
        if tags is None or record[4] in tags:
            yield [*record, " ".join("".join(builder.texts[start:end]).split())]


def _element_batches(batches: Iterable[pa.RecordBatch], tags: frozenset | None) -> Iterator[pa.RecordBatch]:
    """Elements in batches of bounded size, however many pages come at once and however long they are."""
    rows, size = [], 0
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            for pos, end_pos, parent, depth, tag, attrs, text in parse_elements(html.as_py(), tags):
                rows.append((page_id.as_py(), pos, end_pos, parent, depth, tag, list(attrs.items()), text))
                size += len(text)
                if len(rows) >= _MOST_ELEMENTS or size >= _MOST_TEXT:
                    yield _element_batch(rows)
                    rows, size = [], 0
    yield _element_batch(rows)


def _element_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_ARROW_SCHEMA)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def page_elements(pages: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """One row per element of every page (no shuffle; pages are parsed where they lie).

    ``tags`` keeps only elements with those tag names; positions still count all.
    """
    keep = frozenset(t.lower() for t in tags) if tags is not None else None
    ship_package(pages.sparkSession)
    src = pages.select("page_id", "html")
    return src.mapInArrow(lambda it: _element_batches(it, keep), ELEMENT_SCHEMA)


def attr(name: str) -> Column:
    """Value of an attribute (null when absent); names are matched in lower case."""
    return F.try_element_at(F.col("attrs"), F.lit(name.lower()))


def has_attr(name: str) -> Column:
    return F.map_contains_key(F.col("attrs"), F.lit(name.lower()))


def has_class(token: str) -> Column:
    """True when ``token`` is one of the white-space separated class tokens."""
    tokens = F.split(F.trim(F.coalesce(attr("class"), F.lit(""))), r"\s+")
    return F.array_contains(tokens, F.lit(token))


def is_tag(tag: str) -> Column:
    return F.col("tag") == F.lit(tag.lower())


def elements_by_tag(elements: DataFrame, tag: str) -> DataFrame:
    return elements.where(is_tag(tag))


def elements_by_attribute(elements: DataFrame, name: str, value: str | None = None) -> DataFrame:
    """Elements with attribute ``name``, optionally with exactly ``value``."""
    cond = has_attr(name)
    if value is not None:
        cond = cond & (attr(name) == F.lit(value))
    return elements.where(cond)


def elements_by_class(elements: DataFrame, token: str) -> DataFrame:
    return elements.where(has_class(token))


def elements_matching(elements: DataFrame, *predicates: Column) -> DataFrame:
    """Elements passing every predicate (tag, attribute, class ... tests)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return elements.where(cond)


def pick_element(matches: DataFrame, which: str = "first") -> DataFrame:
    """The first or last match (by ``pos``) on each page."""
    pick = F.min_by if which == "first" else F.max_by
    cols = [c for c in matches.columns if c != "page_id"]
    return (matches.groupBy("page_id").agg(pick(F.struct(*cols), F.col("pos")).alias("_m"))
                   .select("page_id", "_m.*"))


def first_and_last(matches: DataFrame) -> DataFrame:
    """Per page: first and last match and their number."""
    first = F.min_by(F.struct("pos", "text"), F.col("pos"))
    last = F.max_by(F.struct("pos", "text"), F.col("pos"))
    agg = matches.groupBy("page_id").agg(first.alias("_f"), last.alias("_l"), F.count(F.lit(1)).alias("n"))
    return agg.select("page_id", F.col("_f.pos").alias("first_pos"), F.col("_f.text").alias("first_text"),
                      F.col("_l.pos").alias("last_pos"), F.col("_l.text").alias("last_text"), "n")


def child_elements(parents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose parent is one of ``parents`` (chainable)."""
    p = parents.select("page_id", F.col("pos").alias("parent_pos")).distinct()
    return candidates.join(p, ["page_id", "parent_pos"], "left_semi")


def descendant_elements(ancestors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates lying inside at least one of ``ancestors``, each once.

    A candidate at ``pos`` is inside an ancestor when some ancestor that starts
    before it ends at or after it; the running maximum of ancestor ``end_pos``
    in document order answers that without pairing rows.
    """
    a = ancestors.select("page_id", "pos", F.col("end_pos").alias("_reach"), F.lit(1).alias("_kind"))
    c = candidates.select("page_id", "pos", F.lit(None).cast("int").alias("_reach"), F.lit(0).alias("_kind"))
    w = (Window.partitionBy("page_id").orderBy("pos", "_kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = a.unionByName(c).withColumn("_cover", F.max("_reach").over(w))
    inside = marked.where((F.col("_kind") == 0) & (F.col("_cover") >= F.col("pos"))).select("page_id", "pos")
    return candidates.join(inside.distinct(), ["page_id", "pos"], "left_semi")


def selection_text(matches: DataFrame) -> DataFrame:
    """Texts of a page's matches in document order, joined by one space."""
    parts = F.array_sort(F.collect_list(F.struct("pos", "text")))
    return matches.groupBy("page_id").agg(
        F.array_join(F.transform(parts, lambda x: x["text"]), " ").alias("text"))


def element_attributes(matches: DataFrame) -> DataFrame:
    """One row per attribute of each match: page_id, pos, name, value."""
    return matches.select("page_id", "pos", F.explode("attrs").alias("name", "value"))


def notices(elements: DataFrame, item: str = "notice-item", panel: str = "notice-panel") -> DataFrame:
    """Elements of class ``item`` inside one of class ``panel``, with their link, label, zone and date.

    Each of these comes from the first fitting element inside the notice.  That is the next one in
    document order, if it starts before the notice ends: two ordered passes over a page find it for
    every notice, nested ones too, without pairing elements.  What is missing is null.
    """
    link = F.when(is_tag("a") & has_attr("href"), F.struct("pos", attr("href").alias("href")))
    label = F.when(has_class("label"), F.struct("pos", "text", attr("data-zone").alias("zone")))
    date = F.when(has_class("date"), F.struct("pos", "text"))
    marked = elements.select(
        "page_id", "pos", "end_pos", has_class(item).alias("_item"), F.when(has_class(panel), F.col("end_pos")).alias("_panel"),
        attr("data-id").alias("data_id"), has_class("hot").alias("hot"), link.alias("_link"), label.alias("_label"), date.alias("_date"))
    marked = marked.where(F.col("_item") | F.coalesce("_panel", "_link.pos", "_label.pos", "_date.pos").isNotNull())
    before = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("page_id").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    found = marked.withColumn("_panel", F.max("_panel").over(before))
    for name in ("_link", "_label", "_date"):
        found = found.withColumn(name, F.last(name, ignorenulls=True).over(after))

    def inside(name: str, field: str) -> Column:
        return F.when(F.col(name)["pos"] <= F.col("end_pos"), F.col(name)[field])

    return found.where(F.col("_item") & (F.col("_panel") >= F.col("pos"))).select(
        "page_id", "pos", "data_id", "hot", inside("_link", "href").alias("href"), inside("_label", "text").alias("label"),
        inside("_label", "zone").alias("zone"), inside("_date", "text").alias("notice_date"))


def crawl_frontier(pages: DataFrame) -> DataFrame:
    """Addresses that pages link to but none was fetched from, with the number of linking pages.

    Only http and https links count.  ``first_seen`` is when the first page with the link was fetched.  Links
    are counted by address before they meet the fetched pages, so a link on every page is one row there.
    """
    links = page_elements(pages, ["a"]).where(has_attr("href")).select("page_id", attr("href").alias("href"))
    found = links.join(pages.select("page_id", F.col("url").alias("base"), "fetched_at"), "page_id").select(
        resolve_url(F.col("base"), F.col("href")).alias("url"), "page_id", "fetched_at")
    linked = found.where(F.col("url").rlike("^https?:")).groupBy("url", "page_id").agg(F.min("fetched_at").alias("fetched_at"))
    targets = linked.groupBy("url").agg(F.count(F.lit(1)).alias("n_pages"), F.min("fetched_at").alias("first_seen"))
    return targets.join(pages.select(plain_url(F.col("url")).alias("url")).distinct(), "url", "left_anti")
