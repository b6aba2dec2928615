"""The visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.styles import MAX_AROUND, Styles, names

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset(
    "head title script style template noscript iframe noembed noframes object audio video canvas datalist".split()
)
# Parts of formulas and drawings that aren't shown where they stand.
UNSEEN_PARTS = frozenset(
    "annotation annotation-xml mphantom title desc defs metadata symbol clippath mask pattern marker".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul caption option optgroup".split()
)
# What a page head can hold; anything else ends it.
IN_HEAD = frozenset("base link meta title style script template noscript".split())
# Blocks with an empty line before and after.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
# An opening tag closes these open elements, unless one of the second set is open further in.
_ROW, _CELL = frozenset(["tr"]), frozenset(["td", "th"])
_IMPLIED = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "td": (_CELL, frozenset(["table"])),
    "th": (_CELL, frozenset(["table"])),
    "tr": (_ROW | _CELL, frozenset(["table"])),
    "tbody": (frozenset(["thead", "tbody", "tfoot", "caption", "colgroup"]), frozenset(["table"])),
}
_IMPLIED |= {t: _IMPLIED["tbody"] for t in ("thead", "tfoot")}
# A paragraph ends at these tags; the search for it stops at a box that can hold a paragraph.
_P_ENDS = BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup"}
_P = (frozenset(["p"]), frozenset(["td", "th", "caption", "button", "object", "li", "dd", "blockquote", "div"]))

# A comment; an opening tag with its attributes; a closing tag; anything else in angle brackets. A
# tag with an odd quotation mark ends at its first bracket.
_MARKUP = re.compile(
    r"<(?:(!--)(?:-?>|.*?--!?>|.*)|([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)"
    r"|/([a-zA-Z][^\s/>]*+)[^>]*+>|[!?/][^>]*+>)", re.S
)
_RAW_ENDS = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in RAW}
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
# Browsers nest elements no deeper than this. Boxes (lists, cells, quotes) further in are laid out in
# line with the one around them; list items keep their marks.
MAX_DEPTH = 512
# Lines of a cell are padded to their column's width up to this many characters, so that one endless
# line doesn't multiply the size of its table.
MAX_PAD = 1000
# Fields whose value is the label of a button.
_BUTTONS = frozenset(["submit", "reset", "button"])
_TABLE_PARTS = frozenset(["table", "tr", "tbody", "thead", "tfoot"])


class Flow:
    """Text of one box: white space collapsed, blocks on lines of their own."""

    __slots__ = ("parts", "gap", "space", "mark")

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = 0  # line breaks owed before the next text
        self.space = False  # a space owed before the next text
        self.mark = ""  # of a list item that has no text yet

    def text(self, text: str) -> None:
        words = " ".join(text.split())
        if not words:
            self.space = self.space or bool(text)
            return
        self.put((" " if (self.space or text[0].isspace()) and not self.gap and self.parts else "") + words)
        self.space = text[-1].isspace()

    def put(self, text: str) -> None:
        """Add text as it is, after any line breaks owed."""
        if self.gap and self.parts:
            self.parts.append("\n" * self.gap)
        self.gap, self.space = 0, False
        self.parts.append(self.mark + text)
        self.mark = ""

    def block(self, lines: int) -> None:
        self.gap, self.space = max(self.gap, lines), False

    def done(self) -> str:
        return "".join(self.parts)


class Element:
    """An open element of the tree, with what its layout needs."""

    __slots__ = ("tag", "given", "gone", "unseen", "hidden", "drawn", "pre", "flow", "count", "rows", "span")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag = tag
        self.given: dict[str, str] = {}  # attributes
        self.gone = parent.gone if parent else False  # not displayed, nor is anything inside
        self.unseen = parent.unseen if parent else False  # not visible, but elements inside can be
        self.hidden = self.gone or self.unseen
        # Part of a formula or drawing, where any tag can close itself. Blocks of a page end one.
        self.drawn = tag in ("math", "svg") or bool(parent) and parent.drawn and tag not in BLOCKS and parent.tag != "foreignobject"
        self.pre = parent.pre if parent else False
        self.flow: Flow | None = None  # only boxes laid out on their own have one
        self.count = 0  # next number of an ordered list
        self.rows: list[list[tuple[str, int]]] | None = None  # cells of a table: text, columns
        self.span = 1


def layout_table(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells with columns aligned; a cell of several lines goes on below itself."""
    widths: list[int] = []
    for row in rows:
        at = 0
        for text, span in row:
            widths.extend([0] * (at + span - len(widths)))
            if span == 1:
                widths[at] = max(widths[at], min(MAX_PAD, max(map(len, text.split("\n")))))
            at += span
    out = []
    for row in rows:
        cells, at = [], 0
        for text, span in row:
            cells.append((text.split("\n"), sum(widths[at:at + span]) + 3 * (span - 1)))
            at += span
        for i in range(max((len(lines) for lines, _ in cells), default=0)):
            while i and len(cells[-1][0]) <= i:
                cells.pop()  # nothing follows in this column
            out.append(" | ".join((lines[i] if i < len(lines) else "").ljust(width) for lines, width in cells).rstrip())
    return "\n".join(out)


class Page:
    """Builds the element tree of a page and lays out each element as it closes."""

    def __init__(self, styles: Styles | None = None) -> None:
        root = Element("html", None)
        root.flow = Flow()
        self.open = [root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag in `open`, but for the root
        self.flows = [root.flow]
        self.styles = styles or Styles()
        self.complete = styles is not None  # the style sheets are known from the start
        self.late = False  # a style sheet came after text that it may hide or show
        self.tables = 0
        self.title: str | None = None
        self.links: list[str] = []

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close()
        if tag in _P_ENDS:
            self.close_implied(*_P)
        if tag in _IMPLIED:
            self.close_implied(*_IMPLIED[tag])
        if tag in _CELL and self.tables and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.start("tr", "")
        parent = self.open[-1]
        if tag == "br":
            if not parent.hidden:
                self.flows[-1].block(self.flows[-1].gap + 1)
            return
        element = Element(tag, parent)
        given = element.given
        if "=" in attributes or "hidden" in attributes:
            for m in _ATTRIBUTE.finditer(attributes):
                given.setdefault(m[1].lower(), unescape(m[2] or m[3] or m[4] or ""))
        if tag == "a" and "href" in given:
            self.links.append(given["href"].strip())
        element.gone = parent.gone or tag in HIDDEN or "hidden" in given or element.drawn and tag in UNSEEN_PARTS
        if not element.gone and (self.styles.hiding or "style" in given):
            self.apply_styles(element)
        element.hidden = element.gone or element.unseen
        if tag in BLOCKS and not element.hidden:
            self.flows[-1].block(2 if tag in SPACED and not (tag in ("ul", "ol") and self.in_list()) else 1)
        if element.drawn and not element.hidden:
            self.set_apart(element, parent)
        if tag in VOID or element.drawn and attributes.endswith("/>"):
            if tag == "img" and given.get("alt") and not element.hidden:
                self.flows[-1].text(f" {given['alt']} ")
            elif tag == "input" and given.get("type", "").lower() in _BUTTONS and not element.hidden:
                self.flows[-1].text(f" {given.get('value', '')} ")
            return
        if not element.hidden:
            deep = len(self.flows) > MAX_DEPTH
            if tag == "pre":
                element.pre = True
            elif tag == "ol":
                start = given.get("start", "1")
                element.count = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
            elif tag == "table" and not deep:
                element.rows, self.tables = [], self.tables + 1
            elif tag == "tr" and (table := self.table()):
                table.rows.append([])
            if not deep and (tag in ("li", "blockquote") or tag in _CELL and self.table()):
                element.flow = Flow()
                self.flows.append(element.flow)
                span = given.get("colspan", "1")
                element.span = max(1, min(100, int(span))) if re.fullmatch(r"\d{1,4}", span) else 1
            elif tag == "li":
                self.flows[-1].mark = self.marker()
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def set_apart(self, element: Element, parent: Element) -> None:
        """Keep labels, cells and the two parts of a fraction from running into each other."""
        if element.tag in ("text", "mtd") or element.tag == "tspan" and "x" in element.given:
            self.flows[-1].text(" ")
        elif parent.tag == "mfrac":
            parent.count += 1
            if parent.count == 2:
                self.flows[-1].text("/")

    def in_list(self) -> bool:
        return any(e.tag == "li" for e in self.open[-3:])

    def table(self) -> Element | None:
        """The table that a row or cell belongs to, if it is laid out as one."""
        if self.tables:
            for e in reversed(self.open):
                if e.rows is not None:
                    return e
                if e.tag in ("table", *_CELL):
                    return None
        return None

    def close_implied(self, closed: frozenset[str], stops: frozenset[str]) -> None:
        """Close the outermost element of `closed` that is open within the nearest of `stops`."""
        stop = max((self.places[t][-1] for t in stops if self.places.get(t)), default=0)
        inside = [p[bisect(p, stop)] for t in closed if (p := self.places.get(t)) and p[-1] > stop]
        if inside:
            self.close_to(min(inside))

    def end(self, tag: str) -> None:
        places = self.places.get(tag)
        if not places:
            if tag == "br":
                self.start(tag, "")
            return
        # A stray end tag doesn't leave its cell.
        if tag in _TABLE_PARTS or not any(self.places[c][-1:] > places[-1:] for c in _CELL):
            self.close_to(places[-1])

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            self.close()

    def close(self) -> None:
        e = self.open.pop()
        self.places[e.tag].pop()
        if e.hidden:
            return
        if e.drawn and e.tag in ("text", "mtd"):
            self.flows[-1].text(" ")
        if e.flow is not None:
            self.flows.pop()
            text = e.flow.done().strip("\n")
            around = self.flows[-1]
            if e.tag in _CELL:
                table = self.table()
                if table and not table.rows:
                    table.rows.append([])
                if table:
                    table.rows[-1].append((text, e.span))
            elif text:
                mark = "> " if e.tag == "blockquote" else self.marker()
                indent = "> " if e.tag == "blockquote" else " " * len(mark)
                around.put(mark + text.replace("\n", "\n" + indent))
        elif e.tag == "li":
            self.flows[-1].mark = ""
        if e.rows is not None:
            self.tables -= 1
            rows = [r for r in e.rows if any(text for text, _ in r)]
            if rows:
                self.flows[-1].put(layout_table(rows))
        if e.tag in BLOCKS:
            self.flows[-1].block(2 if e.tag in SPACED and not (e.tag in ("ul", "ol") and self.in_list()) else 1)

    def marker(self) -> str:
        for e in reversed(self.open):
            if e.tag == "ol":
                e.count += 1
                return f"{e.count - 1}. "
            if e.tag in ("ul", "menu", "dir"):
                break
        return "- "

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and not text.isspace():
            self.close()
        top = self.open[-1]
        if top.hidden or not text:
            return
        if "&" in text:
            # Most pages escape nothing but ampersands, which needs no search for other names.
            plain = text.count("&") == text.count("&amp;")
            text = text.replace("&amp;", "&") if plain else unescape(text)
        if top.pre:
            self.flows[-1].put(text)
        elif top.tag not in ("table", "tr", "tbody", "thead", "tfoot") or not text.isspace():
            self.flows[-1].text(text)

    def shown(self) -> str:
        """The text of the whole page."""
        return self.flows[0].done().strip("\n")

    def apply_styles(self, element: Element) -> None:
        own, style = names(element.tag, element.given), element.given.get("style", "")
        if style or element.unseen or "*" in self.styles.hiding or not self.styles.hiding.isdisjoint(own):
            around = [(e.tag, e.given) for e in self.open[:-MAX_AROUND - 2:-1]]
            found = self.styles.hidden(own, around, style)
            element.gone = found.get("display", False)
            element.unseen = found.get("visibility", element.unseen)

    def add_styles(self, css: str) -> None:
        """Take in the style sheet of the open element, unless it is only for readers without scripts."""
        if not self.complete and not any(e.tag in ("noscript", "template") for e in self.open):
            known = self.styles.count
            self.styles.add(css, self.open[-1].given.get("media", ""))
            self.late = self.late or self.styles.count > known and (len(self.flows) > 1 or bool(self.flows[0].parts))


def read_page(html: str | None) -> Page:
    """The page with all its elements read and closed."""
    page = _read_page(html or "", Page())
    if page.late and page.styles.hiding:
        page = _read_page(html or "", Page(page.styles))
    return page


def page_text(html: str | None) -> str:
    """All text that a page shows, without its markup; empty for null and empty pages.

    Tags that HTML lets an author leave out are implied. Scripts, styles, page heads and elements
    hidden by an attribute, by their own style or by the page's style sheets give no text. What is
    hidden only in print, on some screens or until a style shows it again stays. Formulas and drawings
    give their text in line, without annotations, descriptions and definitions. Blocks stand on their
    own lines, paragraphs between empty ones, lists keep their bullets and numbers, buttons their
    labels, and the cells of a table are aligned. Broken markup never fails: an unclosed comment or
    tag hides what follows it or stands as text.
    """
    return read_page(html).shown()


def _read_page(html: str, page: Page) -> Page:
    at = 0
    last = html.rfind(">") + 1  # no tag can end behind it
    while m := _MARKUP.search(html, at, last):
        if m.start() > at:
            page.text(html[at:m.start()])
        at = m.end()
        if m[1]:
            if not m[0].endswith(("-->", "--!>")):
                at = len(html)
        elif m[2]:
            tag = m[2].lower()
            page.start(tag, m[3])
            if tag == "pre" and html.startswith("\n", at):
                at += 1  # the first line break is not part of the content
            if tag in RAW and page.open[-1].tag == tag:  # not if it closed itself
                end = _RAW_ENDS[tag].search(html, at)
                stop = end.start() if end else len(html)
                if tag == "title" and page.title is None and not page.open[-1].drawn:
                    page.title = " ".join(unescape(html[at:stop]).split())
                page.add_styles(html[at:stop]) if tag == "style" else page.text(html[at:stop])
                at = stop
        elif m[4]:
            page.end(m[4].lower())
    page.text(html[at:].partition("<!--")[0])
    page.close_to(1)
    return page


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with `text`, the visible text of each page (see `page_text`), in place of the markup.

    All rows and other columns are kept; a column named text is replaced.
    """

    def render(html: pa.Array) -> pa.Array:
        return pa.array([page_text(h.as_py()) for h in html], pa.string())

    render.__annotations__ = {"html": pa.Array, "return": pa.Array}
    return pages.withColumn("__text", F.arrow_udf(render, "string")(F.col(html_col))).select(
        *[c for c in pages.columns if c not in (html_col, "text")], F.col("__text").alias("text")
    )
