"""Visible text of web pages, laid out as a browser would stack it.

A small tree builder closes what HTML lets authors leave open, then the tree is rendered: hidden
elements are skipped, blocks stand on lines of their own with a blank line around paragraphs,
list items carry markers, and table cells are padded to columns. A table whose cells hold
paragraphs or lists lays out a page, so its cells are stacked like other blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NEVER_SHOWN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "datalist", "canvas", "audio", "video"}
# Blocks with a blank line around them, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "article", "section", "nav", "header", "footer", "aside", "form", "fieldset"}
LINES = {"html", "body", "div", "main", "li", "dt", "dd", "tr", "caption", "address", "figcaption", "details", "summary", "legend", "hr", "option", "center"}
# A start tag closes an open element of these kinds, unless one of the second kinds lies between.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
# Any other start tag ends an open head, and so does text.
IN_HEAD = {"title", "base", "basefont", "bgsound", "link", "meta", "script", "style", "template", "noscript", "noframes"}
SELF_CLOSING = {"svg", "math"}
ENDS_PARAGRAPH = SPACED | {"div", "main", "hr", "address", "li", "dt", "dd", "details", "center"}
PARAGRAPH_SCOPE = {"table", "td", "th", "caption", "button", "object"}


class Element:
    """A tag with its attributes and children, which are elements or strings."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        style = "".join((self.attributes.get("style") or "").lower().split())
        return (
            self.tag in NEVER_SHOWN
            or "hidden" in self.attributes
            or "display:none" in style
            or "visibility:hidden" in style
            or self.tag == "input"
        )


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, with implied end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]

    def _close(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at].tag
            if tag in tags:
                del self.open[at:]
                return
            if tag in within:
                return

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, PARAGRAPH_SCOPE)
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in SELF_CLOSING:
            self.open.pop()

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag not in VOID and tag not in ("html", "body"):
            self._close({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def handle_data(self, data):
        if data.strip(" \t\n\f\r"):
            self._end_head()
        self.open[-1].children.append(data)


class Layout:
    """Collects words and breaks; white space collapses, and the widest of adjacent breaks counts.

    After a list marker, breaks are ignored until the item's first words. `stacked` tells whether
    the content needs lines of its own.
    """

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.gap = 0, False
        self.marked = self.stacked = False

    def add(self, text: str, verbatim: bool = False) -> None:
        words = text if verbatim else " ".join(text.split())
        if not words:
            self.gap |= bool(text)
            return
        self.stacked |= bool(self.parts) and self.breaks > 1
        self.marked = False
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and (self.gap or text[0].isspace()) and not verbatim:
            self.parts.append(" ")
        self.parts.append(words)
        self.breaks, self.gap = 0, text[-1].isspace() and not verbatim

    def end_line(self, lines: int) -> None:
        if not self.marked:
            self.breaks, self.gap = max(self.breaks, lines), False

    def text(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells (text, columns that it spans) padded to columns; line breaks inside a cell become spaces."""
    placed = []
    for row in rows:
        at, cells = 0, []
        for text, span in row:
            cells.append((at, at + span, " ".join(text.split())))
            at += span
        placed.append(cells)
    widths = [0] * max((cells[-1][1] for cells in placed if cells), default=0)
    begun = {first for cells in placed for first, *_ in cells}

    def width(first: int, end: int) -> int:
        return sum(widths[first:end]) + 2 * sum(at in begun for at in range(first + 1, end))

    # Narrow cells first: one that spans columns widens its last one only where they are too narrow for it.
    for first, end, text in sorted((cell for cells in placed for cell in cells[:-1]), key=lambda cell: cell[1] - cell[0]):
        widths[end - 1] += max(0, len(text) - width(first, end))
    return "\n".join("  ".join(text.ljust(width(first, end)) for first, end, text in cells).rstrip() for cells in placed if any(text for *_, text in cells))


def _span(cell: Element) -> int:
    """Columns that a cell spans, within the limits that HTML sets."""
    given = re.match(r"\s*(\d{1,9})", cell.attributes.get("colspan") or "", re.ASCII)
    return min(max(int(given[1]), 1), 1000) if given else 1


def render(root: Element) -> str:
    """Visible text below `root`. The walk keeps its own stack, so depth is no limit."""
    page = Layout()
    # A table is its rows, and for each cell whether it is stacked.
    layouts, tables, lists = [page], [], []
    stack: list[tuple[Element | str, bool]] = [(root, False)]
    preformatted = 0
    while stack:
        node, leaving = stack.pop()
        layout = layouts[-1]
        if isinstance(node, str):
            layout.add(node, verbatim=preformatted > 0)
            continue
        tag = node.tag
        if not leaving:
            if node.hidden():
                continue
            if tag == "br":
                layout.end_line(layout.breaks + 1 if layout.breaks else 1)
                continue
            if tag == "img" and node.attributes.get("alt"):
                layout.add(f" {node.attributes['alt']} ")
            if tag in ("li", "table", "pre"):
                layout.marked = False
            if tag in SPACED or tag in LINES:
                layout.end_line(2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1)
            if tag in ("ul", "ol"):
                lists.append([tag == "ol", 0])
            elif tag == "li":
                numbered = lists[-1] if lists else [False, 0]
                numbered[1] += 1
                layout.add("  " * (len(lists) - 1) + (f"{numbered[1]}." if numbered[0] else "-"), verbatim=True)
                layout.gap = layout.marked = layout.stacked = True
            elif tag == "table":
                tables.append(([], []))
            elif tag == "tr" and tables:
                tables[-1][0].append([])
            elif tag in ("td", "th") and tables:
                layouts.append(Layout())
            preformatted += tag in ("pre", "textarea")
            stack.append((node, True))
            stack.extend((child, False) for child in reversed(node.children))
            continue
        preformatted -= tag in ("pre", "textarea")
        if tag in ("td", "th") and tables:
            cell, (rows, stacked) = layouts.pop(), tables[-1]
            if not rows:
                rows.append([])
            rows[-1].append((cell.text(), _span(node)))
            stacked.append(cell.stacked)
            continue
        if tag == "li":
            layout.marked = False
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag == "table":
            rows, stacked = tables.pop()
            blocks = [text for row in rows for text, _ in row if text]
            if grid := "\n\n".join(blocks) if any(stacked) else _aligned(rows):
                layout.end_line(1)
                layout.add(grid, verbatim=True)
                layout.stacked |= "\n" in grid
        if tag in SPACED or tag in LINES:
            layout.end_line(2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1)
    return page.text()


def page_text(html: str | None) -> str | None:
    """Visible text of one page; null stays null, and a page without visible text gives an empty one.

    A tag that the page's end cuts off is not shown.
    """
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    if re.match("</?[a-zA-Z]", builder.rawdata):
        builder.rawdata = ""
    builder.close()
    return render(builder.root)


def extract_text(html: Column | str) -> Column:
    """Visible text of each page of a column."""

    def extract_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(value) for value in batch], dtype=object)

    return F.pandas_udf(extract_batches, "string")(html)
