"""Selections over the element table of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import html as h
from caseflow.plans.results import upsert_result
from caseflow.sources.tables import read_pages

NOTICE_PANEL = "notice-panel"


def _elements(spark, data_dir, tags=None):
    return h.page_elements(read_pages(spark, data_dir), tags)


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every landed page."""
    return _elements(spark, data_dir)


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first title of every page."""
    first = h.pick_element(_elements(spark, data_dir, ["title"]), "first")
    return first.select("page_id", F.col("text").alias("title"))


def elements_by_id(spark: SparkSession, data_dir: str, id: str = "notices") -> DataFrame:
    """Elements whose id attribute equals ``id``."""
    return h.elements_by_attribute(_elements(spark, data_dir), "id", id).select("page_id", "pos", "tag", "text")


def elements_with_attribute(spark: SparkSession, data_dir: str, name: str = "data-zone") -> DataFrame:
    """Elements carrying attribute ``name``, with its value."""
    return (h.elements_by_attribute(_elements(spark, data_dir), name)
             .select("page_id", "pos", "tag", h.attr(name).alias("value"), "text"))


def elements_by_class(spark: SparkSession, data_dir: str, token: str = "hot") -> DataFrame:
    """Elements with class token ``token``, with their data-id."""
    return (h.elements_by_class(_elements(spark, data_dir), token)
             .select("page_id", "pos", "tag", h.attr("data-id").alias("data_id"), "text"))


def elements_matching_all(spark: SparkSession, data_dir: str, tag: str = "span", attribute: str = "data-zone",
                          token: str = "label") -> DataFrame:
    """Elements with that tag, that attribute and that class token."""
    m = h.elements_matching(_elements(spark, data_dir, [tag]), h.is_tag(tag), h.has_attr(attribute),
                            h.has_class(token))
    return m.select("page_id", "pos", h.attr(attribute).alias("zone"), "text")


def first_and_last_label(spark: SparkSession, data_dir: str, token: str = "label") -> DataFrame:
    """First and last element with a class token on every page."""
    return h.first_and_last(h.elements_by_class(_elements(spark, data_dir), token))


def child_notice_items(spark: SparkSession, data_dir: str, panel: str = NOTICE_PANEL) -> DataFrame:
    """List items directly inside a list directly inside a notice panel."""
    el = _elements(spark, data_dir)
    panels = h.elements_by_class(el, panel)
    lists = h.child_elements(panels, h.elements_by_tag(el, "ul"))
    items = h.child_elements(lists, h.elements_by_tag(el, "li"))
    return items.select("page_id", "pos", "text")


def descendant_list_items(spark: SparkSession, data_dir: str, panel: str = NOTICE_PANEL) -> DataFrame:
    """List items at any depth inside a notice panel, each once."""
    el = _elements(spark, data_dir)
    items = h.descendant_elements(h.elements_by_class(el, panel), h.elements_by_tag(el, "li"))
    return items.select("page_id", "pos", "text")


def label_text_per_page(spark: SparkSession, data_dir: str, token: str = "label") -> DataFrame:
    """Texts of all elements with a class token, joined per page in document order."""
    return h.selection_text(h.elements_by_class(_elements(spark, data_dir), token))


def panel_attributes(spark: SparkSession, data_dir: str, panel: str = NOTICE_PANEL) -> DataFrame:
    """Every attribute of the notice-panel elements."""
    return h.element_attributes(h.elements_by_class(_elements(spark, data_dir), panel))


def notices_to_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All notices of the landed pages, upserted into a table keyed by page and position."""
    pages = read_pages(spark, data_dir)
    found = h.notices(h.page_elements(pages)).join(pages.select("page_id", "url"), "page_id").select(
        "page_id", "pos", "url", "data_id", "hot", "href", "label", "zone", "notice_date")
    return upsert_result(spark, "notices", found, ["page_id", "pos"], target)


def crawl_frontier(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The next pages to crawl: links of the landed pages that were never fetched, upserted into a table keyed by address."""
    return upsert_result(spark, "crawl_frontier", h.crawl_frontier(read_pages(spark, data_dir)), ["url"], target)
