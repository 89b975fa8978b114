"""Visible text of HTML pages, laid out as a browser would: blocks, lists and aligned table cells.

The tree builder closes elements whose end tags HTML lets authors leave out, and ignores end tags that
match nothing. Text in elements that are not shown (head, scripts, styles, `hidden`, `display: none` and
so on) is left out; navigation and advertisements are visible and stay. Paragraphs are set apart by a
blank line, list items get a bullet or number, and the cells of a table column are padded to one width.

A null page gives an empty text, and repeated rows stay separate. Broken markup never fails: what cannot be a tag is text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gustline.llm.text import read_table

#: Elements without content, those that browsers do not show, and those that start a new line or paragraph.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript iframe object audio video canvas svg select datalist textarea title".split())
LINES = set("address article aside details dd div dl dt fieldset figcaption figure footer form header hgroup legend li main nav "
            "section summary tr caption".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol blockquote pre table hr".split())
#: Open elements that a start tag closes, and the elements beyond which it closes nothing.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th", "caption"}, {"table", "tr"}),
    "th": ({"td", "th", "caption"}, {"table", "tr"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
    **{tag: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
SCOPES = {"table", "td", "th", "caption", "li"}
HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")
#: Columns wider than this are not padded, so that one long cell does not widen every row.
WIDEST_COLUMN = 60
#: Rows that a cell with rowspan=0 spans: all that are left.
MAX_ROWS = 65_534


class _Canvas:
    """Text runs and breaks of one flow: the page, a list item or a table cell. A break is its least number of line ends."""

    def __init__(self):
        self.items: list[str | int | list[str]] = []

    def lines(self) -> list[str]:
        lines, run, gap = [], [], 0
        for item in [*self.items, 1]:
            if isinstance(item, str):
                run.append(item)
                continue
            block = item if isinstance(item, list) else []
            text = BLANKS.sub(" ", "".join(run)).strip(" ")
            run = []
            for new in ([text] if text else [], block):
                if new:
                    lines += [""] * (gap - 1 if lines else 0) + new
                    gap = 1
            if isinstance(item, int):
                gap = max(gap, item)
        return lines


class _Page(HTMLParser):
    """Builds the open part of the tree and draws each element when it ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.counts: Counter[str] = Counter()
        self.unseen = self.preformatted = 0
        self.canvases = [_Canvas()]
        self.tables: list[list[list[tuple[list[str], int, int]]]] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[int | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes, until = CLOSES.get(tag, (set(), set()))
        if closes:
            self._close_within(closes, until)
        elif self.counts["p"] and (tag in LINES or tag in PARAGRAPHS):
            self._close_within({"p"}, SCOPES)
        if tag in VOID:
            self._void(tag)
            return
        values = dict(attrs)
        hides = tag in UNSEEN or "hidden" in values or bool(HIDING_STYLE.search(values.get("style") or ""))
        self.open.append((tag, hides))
        self.counts[tag] += 1
        self.unseen += hides
        self._break(tag)
        if tag == "pre":
            self.preformatted += 1
        elif tag in ("ul", "ol"):
            self.lists.append(_number(values.get("start"), 1) if tag == "ol" else None)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("li", "td", "th"):
            self.canvases.append(_Canvas())
            self.spans.append((min(max(_number(values.get("colspan"), 1), 1), 100), _number(values.get("rowspan"), 1) or MAX_ROWS))

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            while self._end_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.canvases[-1].items.append(data.strip("\n").split("\n") if self.preformatted else data)

    def text(self) -> str:
        self.close()
        while self.open:
            self._end_last()
        return "\n".join(self.canvases[0].lines())

    def _void(self, tag: str) -> None:
        if not self.unseen and tag in ("br", "hr"):
            self.canvases[-1].items.append(1 if tag == "br" else 2)

    def _break(self, tag: str) -> None:
        if tag in PARAGRAPHS or tag in LINES:
            nested = tag in ("ul", "ol") and len(self.lists) > 0
            self.canvases[-1].items.append(2 if tag in PARAGRAPHS and not nested else 1)

    def _close_within(self, tags: set[str], until: set[str]) -> None:
        """End the outermost open element of `tags` that no element of `until` encloses from within."""
        if not any(self.counts[tag] for tag in tags):
            return
        found = None
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] in tags:
                found = place
            elif self.open[place][0] in until:
                break
        while found is not None and len(self.open) > found:
            self._end_last()

    def _end_last(self) -> str:
        tag, hides = self.open.pop()
        self.counts[tag] -= 1
        if tag in ("li", "td", "th"):
            lines, spans = self.canvases.pop().lines(), self.spans.pop()
            if tag == "li":
                self._item(lines)
            else:
                self._cell(lines, *spans)
        elif tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "table":
            self.canvases[-1].items.append(_aligned(self.tables.pop()))
        elif tag == "pre":
            self.preformatted -= 1
        self.unseen -= hides
        self._break(tag)
        return tag

    def _item(self, lines: list[str]) -> None:
        number = self.lists[-1] if self.lists else None
        if number is not None and not self.unseen:
            self.lists[-1] = number + 1
        mark = "- " if number is None else f"{number}. "
        if lines:
            self.canvases[-1].items.append([mark + lines[0], *[" " * len(mark) * bool(line) + line for line in lines[1:]]])

    def _cell(self, lines: list[str], columns: int, rows: int) -> None:
        if not self.tables:
            self.canvases[-1].items.append(lines)
            return
        if not self.tables[-1]:
            self.tables[-1].append([])
        self.tables[-1][-1].append((lines, columns, rows))


def _number(text: str | None, default: int) -> int:
    return int(text) if text and re.fullmatch(r"[0-9]{1,6}", text) else default


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """The lines of a table from (lines, columns, rows) of its cells; a cell that spans several starts in the first of them."""
    widths: dict[int, int] = {}
    placed, covered = [], {}  # covered: columns that cells from above still reach into, with the rows left
    for row in rows:
        column, cells, below = 0, [], {c: left - 1 for c, left in covered.items() if left > 1}
        for lines, columns, height in row:
            while column in covered:
                column += 1
            cells.append((column, lines))
            if columns == 1:
                width = max(map(len, lines), default=0)
                widths[column] = max(widths.get(column, 0), width if width <= WIDEST_COLUMN else 0)
            if height > 1:
                below |= dict.fromkeys(range(column, column + columns), height - 1)
            column += columns
        placed.append(cells)
        covered = below
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line, at = "", 0
            for column, lines in cells:
                line += "".join(" " * (widths.get(c, 0) + 2) for c in range(at, column))
                line += (lines[i] if i < len(lines) else "").ljust(widths.get(column, 0)) + "  "
                at = column + 1
            out.append(line.rstrip(" "))
    return [line for line in out if line]


def render(html: str) -> str:
    """The visible text of one page."""
    page = _Page()
    page.feed(html)
    return page.text()


@F.arrow_udf(StringType())
def _rendered(pages: pa.Array) -> pa.Array:
    return pa.array((render(page.as_py() or "") for page in pages), pa.string())


def visible_text(html: Column) -> Column:
    """The visible text of a column of pages."""
    return _rendered(html)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every crawled page, with its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", visible_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
