"""The visible text of web pages, laid out as a reader sees it.

Tags build a stack of open elements, with the end tags that HTML lets authors leave out.
Text is laid out as its element closes: blocks start new lines, paragraphs and
headings stand apart, list items are marked and indented, and table cells are aligned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title datalist iframe object audio video canvas".split())
# Any other start tag, and any text, ends an open head.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCKS = APART | set("address article aside body center dd details dialog div dt figcaption footer form header hgroup html "
                     "legend li main menu nav option search section summary tr td th caption thead tbody tfoot".split())
# A start tag ends these open elements, unless one of the others stands between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption"}, {"table"})), "body": ({"head"}, set())}
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
SPACES = re.compile(r"[ \t\n\f\r]+")
# Columns are padded up to this width; wider cells push the rest of their row aside.
WIDEST_COLUMN = 40
MOST_SPANNED = 1_000
MOST_ROWS_SPANNED = 65_534


@dataclass
class Flow:
    """Lines laid out so far for the page or for one table cell."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    spaced: bool = True  # whether a further space would be at the start of a line or after another
    apart: bool = False  # whether the next line stands apart from the one before
    indent: str = ""
    mark: str = ""  # of a list item whose first line is still to come

    def write(self, text: str, exact: bool) -> None:
        if exact:
            first, *others = text.split("\n")
            self.put(first)
            for other in others:
                self.end_line(keep=True)
                self.put(other)
            return
        text = SPACES.sub(" ", text)
        self.put(text[1:] if self.spaced and text.startswith(" ") else text)

    def put(self, text: str) -> None:
        if text:
            self.line.append(text)
            self.spaced = text.endswith(" ")

    def end_line(self, keep: bool = False, apart: bool = False) -> None:
        text = "".join(self.line).rstrip()
        if text or keep:
            if self.apart and self.lines:
                self.lines.append("")
            margin = self.indent[:len(self.indent) - len(self.mark)] + self.mark if text else ""
            self.lines.append(margin + text)
            self.apart, self.mark = False, "" if text else self.mark
        self.line, self.spaced = [], True
        self.apart |= apart

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


class Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # element and whether it is hidden
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where elements of each name stand among the open ones
        self.hidden = self.exact = 0
        self.flows = [Flow()]
        self.tables: list[list[list[tuple[str, int, int]]]] = []
        self.spans: list[tuple[int, int]] = []
        self.lists: list[tuple[int | None, str]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS and tag not in ("html", "body"):
            self.end_open({"p"}, {"button", "td", "th", "li", "div", "table", "object"})
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        flow = self.flows[-1]
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                flow.end_line(keep=tag == "br", apart=False)
            return
        given = dict(attrs)
        hides = (tag in UNSEEN or "hidden" in given or bool(HIDING.search(given.get("style") or "")) or tag == "dialog" and "open" not in given)
        self.depths[tag].append(len(self.open))
        self.open.append((tag, hides))
        self.hidden += hides
        if self.hidden:
            return
        if tag in BLOCKS:
            flow.end_line(apart=tag in APART and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol", "menu"):
            self.lists.append((number(given.get("start"), 1) if tag == "ol" else None, flow.indent))
        elif tag == "li":
            count, indent = self.lists[-1] if self.lists else (None, "")
            flow.mark = "- " if count is None else f"{count}. "
            flow.indent = indent + " " * len(flow.mark)
            if count is not None:
                self.lists[-1] = count + 1, indent
        elif tag == "dd":
            flow.indent += "  "
        elif tag == "pre":
            self.exact += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            down = number(given.get("rowspan"), 1)  # 0: to the end of the table
            self.spans.append((min(MOST_SPANNED, max(1, number(given.get("colspan"), 1))), min(MOST_ROWS_SPANNED, max(1, down if down else MOST_ROWS_SPANNED))))
            self.flows.append(Flow())

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """A slash at the end of a start tag closes it only inside drawings and formulas."""
        self.handle_starttag(tag, attrs)
        if self.depths["svg"] or self.depths["math"]:
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag == "p" and not self.depths["p"]:
            self.flows[-1].end_line(apart=not self.hidden)
        else:
            self.end_open({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "thead", "tbody", "tfoot", "body", "html") else {"table"} - {tag})

    def end_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all inside it, if no element of ``limits`` is in between."""
        innermost = lambda names: max((self.depths[name][-1] for name in names if self.depths[name]), default=-1)
        depth = innermost(tags)
        if depth > innermost(limits):
            while len(self.open) > depth:
                self.close_last()

    def close_last(self) -> None:
        tag, hides = self.open.pop()
        self.depths[tag].pop()
        if self.hidden:
            self.hidden -= hides
            return
        flow = self.flows[-1]
        if tag in ("td", "th") and self.tables and len(self.flows) > 1:
            self.tables[-1][-1].append((self.flows.pop().text(), *self.spans.pop()))
            return
        if tag == "table" and self.tables:
            flow.end_line(apart=True)
            for line in aligned(self.tables.pop()):
                flow.put(line)
                flow.end_line()
        if tag in BLOCKS:
            flow.end_line(apart=tag in APART and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol", "menu") and self.lists:
            flow.indent = self.lists.pop()[1]
        elif tag == "li":
            flow.indent, flow.mark = self.lists[-1][1] if self.lists else "", ""
        elif tag == "dd":
            flow.indent = flow.indent[:-2]
        elif tag == "pre":
            self.exact -= 1

    def end_head(self) -> None:
        """Close the head if nothing inside it is open."""
        if self.open and self.open[-1][0] == "head":
            self.close_last()

    def handle_data(self, data: str) -> None:
        if self.hidden and SPACES.sub("", data):
            self.end_head()
        if not self.hidden:
            self.flows[-1].write(data, self.exact > 0)

    def close(self) -> None:
        """End the page. A tag or comment that was never finished is no text."""
        if UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def text(self) -> str:
        while self.open:
            self.close_last()
        return self.flows[0].text()


def number(value: str | None, otherwise: int) -> int:
    return int(value) if re.fullmatch(r"\s*[+-]?[0-9]{1,9}\s*", value or "") else otherwise


def aligned(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """The lines of a table with every column as wide as its widest cell, up to a limit.

    Cells skip the columns into which a cell of an earlier row still reaches down.
    """
    placed, widths, taken = [], {}, {}
    for row in rows:
        column, cells = 0, []
        taken = {c: n - 1 for c, n in taken.items() if n > 1}
        above = set(taken)
        for text, span, down in row:
            while column in above:
                column += 1
            if down > 1:
                taken.update(dict.fromkeys(range(column, column + span), down))
            lines = text.split("\n")
            cells.append((column, lines))
            if span == 1:
                widths[column] = max(widths.get(column, 0), min(WIDEST_COLUMN, max(map(len, lines))))
            column += span
        placed.append(cells)
    starts = [0]
    for column in range(max(widths, default=-1) + 1):
        starts.append(starts[-1] + (widths[column] + 2 if column in widths else 0))
    result = []
    for cells in placed:
        for k in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if k < len(lines) and lines[k]:
                    line = line.ljust(starts[min(column, len(starts) - 1)])
                    line += ("  " if line and not line.endswith("  ") else "") + lines[k]
            if line:
                result.append(line)
    return result


def visible_text(html: str | None) -> str:
    """The visible text of one page."""
    page = Page()
    page.feed(html or "")
    page.close()
    return page.text()


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """The pages with their visible text in column ``name``, which replaces an input column of that name.

    Null and empty pages have an empty text. Broken markup is read as browsers do:
    unknown tags are transparent, and what is left open is closed at the end.
    """
    @F.pandas_udf("string")
    def rendered(documents: pd.Series) -> pd.Series:
        return pd.Series([visible_text(h) for h in documents], dtype=object)

    return pages.withColumn(name, rendered(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_corpus(spark, folder, "pages")).select("page_id", "url", "text")
