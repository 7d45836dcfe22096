"""The text a reader sees on a web page, laid out in lines.

A page is built into nested elements: tags that HTML leaves out are
implied (a new paragraph ends the last one, a new list item the item
before, and the head ends where something can't stand in it), and end tags
without a start are passed over. Elements that browsers don't show are
dropped: scripts, styles, the head, definitions in drawings, and whatever is
hidden by attribute or inline style. All other text is kept. Blocks stand
on lines of their own, paragraphs are set apart by an empty line, list
items carry a bullet or their number, and the cells of a table are padded
so that columns line up. Options of a choice and texts of a drawing have
a line each.

An element is laid out as it closes, so nesting may be of any depth.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNSEEN = {"head", "script", "style", "template", "noscript", "title", "meta", "link", "datalist", "object", "iframe",
          "audio", "video", "canvas"}
UNSEEN_IN_SVG = {"defs", "symbol", "desc", "metadata", "clippath", "mask", "marker", "pattern"}
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style",
           "script", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "fieldset"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "aside", "header", "footer", "main", "address",
                   "li", "dt", "dd", "form", "figcaption", "details", "summary", "caption", "hr", "legend", "menu"}
# Lines of their own that don't end a paragraph around them.
LINES = {"option", "optgroup", "text"}
TABLE = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
# A start tag ends open elements of these kinds, up to the nearest element that bounds them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"optgroup", "select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
HIDDEN_STYLE = re.compile(r"(^|;)\s*(display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")
LINE_START = re.compile(r"(?<=\n)(?=[^\n])")
BREAK = "\x00"


class Element:
    """An open element: the run of text it is in, and its finished blocks (text, set apart)."""

    def __init__(self, tag: str, hidden: bool, keeps_space: bool):
        self.tag, self.hidden, self.keeps_space = tag, hidden, keeps_space
        self.run: list[str] = []
        self.blocks: list[tuple[str, bool]] = []
        self.rows: list[list[str]] = []
        self.items = 0

    def end_run(self) -> None:
        """Makes a block of the text since the last one."""
        if self.run:
            text = "".join(self.run)
            self.run = []
            if not self.keeps_space:
                text = "\n".join(line.strip(" ") for line in SPACES.sub(" ", text).split(BREAK))
            text = text.replace(BREAK, "\n").strip("\n")
            if text.strip():
                self.blocks.append((text, False))

    def text(self) -> str:
        """All blocks, with an empty line where one of two neighbours is set apart."""
        self.end_run()
        out, apart = [], False
        for text, spaced in self.blocks:
            if out:
                out.append("\n\n" if spaced or apart else "\n")
            out.append(text)
            apart = spaced
        return "".join(out)


def aligned(rows: list[list[str]]) -> str:
    """Rows of cells as lines, each column as wide as its widest cell."""
    cells = [[" ".join(cell.split()) for cell in row] for row in rows]
    widths = [0] * max(map(len, cells), default=0)
    for row in cells:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], len(cell))
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in cells)


class Layout(HTMLParser):
    """Builds the elements of one page and lays out each as it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False)]
        self.depths: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.end()
        top = self.open[-1]
        if tag in EMPTY:
            if not top.hidden and tag in ("br", "hr"):
                top.run.append(BREAK)
            return
        if tag in BLOCKS and self.depths.get("p"):
            self.end_implied({"p"}, BLOCKS | TABLE)
        if tag in IMPLIED:
            self.end_implied(*IMPLIED[tag])
        given = dict(attrs)
        top = self.open[-1]
        unseen = tag in UNSEEN or tag in UNSEEN_IN_SVG and self.depths.get("svg")
        hidden = top.hidden or bool(unseen) or "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))
        self.open.append(Element(tag, hidden, top.keeps_space or tag in ("pre", "textarea")))
        self.depths[tag] = self.depths.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.depths.get("svg"):  # only there does "/>" end an element
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.depths.get(tag):
            while self.open[-1].tag != tag:
                self.end()
            self.end()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.end()
        if not self.open[-1].hidden:
            self.open[-1].run.append(data.replace(BREAK, ""))

    def end_implied(self, kinds: set[str], bounds: set[str]) -> None:
        """Ends the outermost open element of ``kinds`` above the nearest of ``bounds``."""
        last = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in kinds:
                last = i
            elif self.open[i].tag in bounds:
                break
        while last is not None and len(self.open) > last:
            self.end()

    def end(self) -> None:
        """Closes the innermost element and hands its text to the one around it."""
        done, around = self.open.pop(), self.open[-1]
        self.depths[done.tag] -= 1
        if done.hidden:
            return
        if done.tag in ("td", "th"):
            around.rows = around.rows or [[]]
            around.rows[-1].append(done.text())
        elif done.tag in ("tr", "thead", "tbody", "tfoot"):
            around.rows += done.rows
            around.blocks += done.blocks
            around.run += done.run
        elif done.tag in BLOCKS or done.tag in LINES and (done.tag != "text" or self.depths.get("svg")):
            around.end_run()
            if done.rows:
                done.end_run()
                done.blocks.append((aligned(done.rows), False))
            if done.tag == "li":
                around.items += 1
                mark = f"{around.items}. " if around.tag == "ol" else "- "
                around.blocks.append((mark + LINE_START.sub(" " * len(mark), done.text()), False))
            elif done.tag in SPACED:
                text = done.text()
                if text:
                    around.blocks.append((text, True))
            else:
                done.end_run()
                if around.blocks:
                    around.blocks += done.blocks
                else:
                    around.blocks = done.blocks
        elif done.blocks or done.rows:  # a block inside an inline element
            around.end_run()
            around.blocks += done.blocks
            around.rows += done.rows
            around.run += done.run
        else:
            around.run += done.run

    def page(self, html: str) -> str:
        """The laid-out text of a page."""
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.end()
        return self.open[0].text()


def visible_text(html: Column | str) -> Column:
    """The laid-out visible text of a page; null for null, empty if nothing shows."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([None if p is None else Layout().page(p) for p in pages.to_pylist()], pa.string())

    return F.arrow_udf(texts, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible ``text`` of every page."""
    return pages.select("page_id", "url", visible_text("html").alias("text"))
