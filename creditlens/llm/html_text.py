"""Visible text of HTML pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never shown.
HIDDEN = frozenset("head script style template noscript iframe object svg math datalist audio video canvas".split())
# Elements that stand on lines of their own, and those set off by an empty line.
BLOCKS = frozenset("address article aside body dd details div dl dt fieldset figcaption figure footer form header html legend li main nav ol option section summary tbody tfoot thead tr ul".split())
SPACED = frozenset("blockquote h1 h2 h3 h4 h5 h6 hr p pre table".split())
# Start tags that end an open element: what they end, and the elements that shield it.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
}
ENDS_PARAGRAPH = (BLOCKS | SPACED) - {"li", "option", "tr", "tbody", "thead", "tfoot"}
UNSEEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
# Elements nested deeper are placed at this depth, so that no page exhausts the stack.
DEEPEST = 150
SPACES = re.compile(r"[ \t\n\r\f]+")


class Element:
    """One element with its children, which are elements and strings."""

    __slots__ = ("tag", "shown", "start", "span", "children")

    def __init__(self, tag: str, shown: bool = True, start: int = 1, span: int = 1) -> None:
        self.tag, self.shown, self.start, self.span = tag, shown, start, span
        self.children: list[Element | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, adding end tags that HTML lets authors leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        # Tag of a hidden element below the deepest level, and how many of that tag are open.
        self.skipped, self.nested = "", 0

    def close_up_to(self, tags: set[str], shields: set[str]) -> None:
        """End the outermost open element of ``tags`` that no element of ``shields`` encloses more closely."""
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                found = i
            elif self.open[i].tag in shields:
                break
        if found:
            del self.open[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            self.nested += tag == self.skipped
            return
        if tag == "body" and any(e.tag == "head" for e in self.open):
            self.close_up_to({"head"}, set())
        elif tag in BLOCKS | SPACED and self.open[-1].tag == "head":
            self.open.pop()
        if tag in IMPLIED_END:
            self.close_up_to(*IMPLIED_END[tag])
        if tag in ENDS_PARAGRAPH:
            self.close_up_to({"p"}, {"table", "td", "th", "button", "object"})
        given = dict(attrs)
        shown = tag not in HIDDEN and "hidden" not in given and not UNSEEN_STYLE.search(given.get("style") or "")
        start = given.get("start") or ""
        span = given.get("colspan") or ""
        span = min(max(int(span), 1), 1000) if re.fullmatch(r"[0-9]{1,9}", span) else 1
        element = Element(tag, shown, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1, span)
        self.open[-1].children.append(element)
        if tag in VOID:
            return
        if len(self.open) < DEEPEST:
            self.open.append(element)
        elif not shown:
            self.skipped, self.nested = tag, 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.nested -= tag == self.skipped
            if not self.nested:
                self.skipped = ""
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        parent = self.open[-1]
        if parent.tag in ("pre", "textarea") and not parent.children:
            # A line break right after the tag belongs to the markup.
            data = data.removeprefix("\n")
        if not self.skipped:
            parent.children.append(data)


class Page:
    """Text under construction: white space collapses, blocks start on new lines."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def text(self, data: str, exact: bool = False) -> None:
        if not data:
            return
        words = data if exact else SPACES.sub(" ", data)
        if not exact:
            self.space |= words.startswith(" ")
            stripped = words.strip(" ")
            if not stripped:
                return
            after, words = words.endswith(" "), stripped
        else:
            after = False
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " * self.space)
        self.parts.append(words)
        self.breaks, self.space = 0, after

    def line(self, n: int = 1) -> None:
        """End the line, leaving ``n - 1`` empty ones before what follows."""
        if self.parts and not self.breaks:
            self.parts[-1] = self.parts[-1].removesuffix("\n")
        self.breaks, self.space = max(self.breaks, n), False

    def result(self) -> str:
        return "".join(self.parts)


def table_text(table: Element) -> str:
    """A table's rows as lines, each column padded to its widest cell."""
    rows: list[list[tuple[str, int, int]]] = []
    around: list[str] = []
    waiting = list(reversed(table.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            around.append(node)
        elif node.shown and node.tag == "tr":
            cells = [c for c in node.children if not isinstance(c, str) and c.shown and c.tag in ("td", "th")]
            stray = [c for c in node.children if c not in cells]
            around += [render(Element("div"), [c]) for c in stray]
            ends = list(accumulate(c.span for c in cells))
            rows.append([(" ".join(render(c, c.children).split("\n")), end - c.span, c.span) for c, end in zip(cells, ends, strict=True)])
        elif node.shown and node.tag in ("thead", "tbody", "tfoot"):
            waiting += reversed(node.children)
        elif node.shown:
            around.append(render(Element("div"), [node]))
    # A cell over several columns takes their room and widens none.
    widths = [0] * max((at + span for r in rows for _, at, span in r), default=0)
    for text, at, span in (cell for r in rows for cell in r):
        if span == 1:
            widths[at] = max(widths[at], len(text))
    # A cell of running text would push every other row far to the right.
    widths = [w if w <= 60 else 0 for w in widths]
    lines = [t for t in (" ".join(a.split()) for a in around) if t]
    lines += ["  ".join(text.ljust(sum(widths[at : at + span]) + 2 * (span - 1)) for text, at, span in r).rstrip() for r in rows]
    return "\n".join(x for x in lines if x)


def render(element: Element, children: list[Element | str]) -> str:
    """The visible text of an element's children."""
    page = Page()

    def walk(parent: Element, nodes: list[Element | str], exact: bool, depth: int) -> None:
        number = parent.start
        for node in nodes:
            if isinstance(node, str):
                page.text(node, exact)
                continue
            if not node.shown:
                continue
            if node.tag == "br":
                page.line(max(1, page.breaks))
                continue
            gap = 2 if node.tag in SPACED else 1 if node.tag in BLOCKS else 0
            if gap:
                page.line(gap)
            if node.tag == "table":
                text = table_text(node)
                if text:
                    page.text(text, True)
            else:
                if node.tag == "li":
                    mark = f"{number}." if parent.tag == "ol" else "-"
                    number += 1
                    page.text("  " * max(0, depth - 1) + mark, True)
                    page.space = True
                    length = len(page.parts)
                walk(node, node.children, exact or node.tag in ("pre", "textarea"), depth + (node.tag in ("ul", "ol")))
                if node.tag == "li" and len(page.parts) == length:
                    page.space = False
                if node.tag in ("td", "th"):
                    page.space = True
            if gap:
                page.line(gap)

    walk(element, children, element.tag == "pre", 0)
    return page.result()


def visible_text(html: str | None) -> str:
    """All text of a page that a browser would show."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root, builder.root.children)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace each page's ``html`` by its visible ``text``; null and empty pages have empty text."""
    kept = [c for c in pages.columns if c not in (html, text)]
    rows = pages.select(*kept, F.col(html).cast("string"))
    schema = rows.select(*kept, F.lit("").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=schema.names)

    return rows.mapInArrow(run, schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Rows ``(page_id, url, text)`` for every page of a data folder."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
