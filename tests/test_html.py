"""Element table and selections on small pages written for the test (content made up)."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseflow.operators import html as h
from caseflow.sources.tables import PAGES

HARBOUR = """<html lang="en"><body id="board">
<main class="tides wide">
<section class="berth" data-berth="4"><h2>Quay four</h2> <p class="note">Low <em>water</em> at six</p></section>
<section class="berth shut"><h2>Quay five</h2> <p>Closed</p>
<aside class="note">Ask the <b class="note">warden</b></aside></section>
</main>
<footer class="berth-plan">Plan</footer></body></html>"""

ODD = """<!DOCTYPE html><HTML><Body>
<!-- <li class="hot">not an element</li> -->
<DIV ID="notices" Class = "panel notice-panel"><UL><LI class="hot" data-id="1">a &amp; b<li class="hotline">c</li></UL></DIV>
<p>one<p>two <b>bold
<script>var s = "</p><li>"; </script>
<span class="label" data-zone="9">x</span><br><img src=a>"""


@pytest.fixture(scope="module")
def elements(spark):
    t = dt.datetime(2020, 5, 1)
    pages = spark.createDataFrame([(1, "u1", HARBOUR, t), (2, "u2", ODD, t), (3, "u3", None, t)], PAGES)
    return h.page_elements(pages).cache()


def texts(df):
    return [r.text for r in df.orderBy("page_id", "pos").collect()]


def test_positions_and_tree(elements):
    rows = elements.where(F.col("page_id") == 1).orderBy("pos").collect()
    assert [r.tag for r in rows] == ["html", "body", "main", "section", "h2", "p", "em", "section", "h2", "p", "aside",
                                    "b", "footer"]
    assert rows[2].end_pos == 11 and rows[7].parent_pos == 2 and rows[11].parent_pos == 10
    odd = elements.where(F.col("page_id") == 2).orderBy("pos").collect()
    assert [r.tag for r in odd] == ["html", "body", "div", "ul", "li", "li", "p", "p", "b", "script", "span", "br", "img"]
    assert odd[5].parent_pos == 4 and odd[7].parent_pos == 6 and odd[10].parent_pos == 8
    assert odd[4].text == "a & bc" and odd[6].text == "onetwo bold x" and odd[9].text == ""
    assert elements.where(F.col("page_id") == 3).count() == 0


def test_classes_are_whole_words_and_nested_matches_count_once(elements):
    board = elements.where(F.col("page_id") == 1)
    berths, notes = h.elements_by_class(board, "berth"), h.elements_by_class(board, "note")
    assert texts(berths) == ["Quay four Low water at six", "Quay five Closed Ask the warden"]
    assert texts(h.descendant_elements(board.where("tag IN ('main', 'section', 'aside')"), notes)) == [
        "Low water at six", "Ask the warden", "warden"]
    assert texts(h.child_elements(h.elements_by_class(board, "shut"), notes)) == ["Ask the warden"]
    assert texts(h.elements_matching(board, h.is_tag("p"), h.has_class("note"))) == ["Low water at six"]
    assert h.pick_element(notes, "last").collect()[0].text == "warden"
    assert h.selection_text(h.elements_by_tag(board, "h2")).collect()[0].text == "Quay four Quay five"


def test_selections_on_malformed_markup(elements):
    o = elements.where(F.col("page_id") == 2)
    hot = h.elements_by_class(o, "hot").collect()
    assert [(r.pos, r.attrs.get("data-id")) for r in hot] == [(4, "1")]
    assert [r.pos for r in h.elements_by_attribute(o, "id", "notices").collect()] == [2]
    panels = h.elements_by_class(o, "notice-panel")
    lists = h.child_elements(panels, h.elements_by_tag(o, "ul"))
    assert [r.pos for r in h.child_elements(lists, h.elements_by_tag(o, "li")).collect()] == [4]
    inside = h.descendant_elements(panels, h.elements_by_tag(o, "li"))
    assert sorted(r.pos for r in inside.collect()) == [4, 5]
    attrs = sorted((r.name, r.value) for r in h.element_attributes(panels).collect())
    assert attrs == [("class", "panel notice-panel"), ("id", "notices")]
    fl = h.first_and_last(h.elements_by_class(o, "label")).collect()[0]
    assert (fl.first_pos, fl.last_pos, fl.n, fl.first_text) == (10, 10, 1, "x")


def test_first_attribute_occurrence_counts(spark):
    pages = spark.createDataFrame([(9, "u", '<a href="/1" HREF="/2" title=x>t</a>', dt.datetime(2020, 5, 1))], PAGES)
    row = h.page_elements(pages).collect()[0]
    assert row.attrs == {"href": "/1", "title": "x"}


def _handed_on(*pages):
    """Row batches that a task makes of pages which reach it together."""
    together = pa.RecordBatch.from_pydict({"page_id": list(range(len(pages))), "html": list(pages)})
    return list(h._element_batches([together], None))


def test_elements_of_many_pages_are_handed_on_in_portions():
    sizes = [b.num_rows for b in _handed_on(*["<ul><li>a<li>b</ul>"] * 4000)]
    assert sum(sizes) == 12_000 and max(sizes) <= 4096


def test_long_texts_are_handed_on_in_portions():
    page = "<p><b class=label>" + "tide " * 20_000 + "</b></p>"
    texts = [sum(map(len, b.column("text").to_pylist())) for b in _handed_on(*[page] * 40)]
    assert sum(texts) == 40 * 2 * 99_999 and max(texts) < 1_200_000


def test_a_long_list_is_handed_on_in_portions():
    found = _handed_on("<div class=notice-panel><ul>" + "<li>x</li>" * 9000 + "</ul></div>")
    assert [b.num_rows for b in found] == [4096, 4096, 810]
    assert set(found[-1].column("parent_pos").to_pylist()) == {1}
