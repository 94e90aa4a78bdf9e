"""The visible text of web pages, laid out as a reader sees it.

``nested`` turns a page into properly nested starts, ends and texts: it closes
elements whose end tags are implied and drops end tags without a start. ``render``
lays them out: blocks start lines, paragraphs and headings stand apart, list items
have their marks, the cells of a table line up, and what the page hides is left
out. Both pass over a page once without recursion, so deep nesting does no harm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = set("script style textarea title noscript iframe noembed noframes xmp".split())
#: Elements that are never shown, or not as text.
UNSEEN = set("head script style title template noscript iframe noembed noframes object svg math canvas audio video datalist select".split())
#: Blocks that stand apart from their surroundings by an empty line.
APART = set("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split())
BLOCKS = APART | set(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main nav "
    "section summary tr thead tbody tfoot caption".split()
)

#: A start tag that ends open elements: which ones, and the elements at which it stops looking.
_CELLS = {"td", "th"}
#: What a head may hold; anything else ends it.
_HEAD = set("head base basefont bgsound link meta title noscript noframes style script template".split())
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": (_CELLS, {"table", "tr"}),
    "th": (_CELLS, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr"} | _CELLS, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr"} | _CELLS, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr"} | _CELLS, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
_ENDS_P = BLOCKS - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption", "legend", "summary"}
#: An end tag reaches no further than these, unless it is their own.
_WALLS = {"td", "th", "table", "button"}

_NAME = re.compile(r"</?([A-Za-z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"']\S*)))?""")
_UNSHOWN = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b")
_SPAN = re.compile(r"""(?i)colspan\s*=\s*["']?(\d{1,3})""")
_ROWS = re.compile(r"""(?i)rowspan\s*=\s*["']?(\d{1,5})""")
_FIRST = re.compile(r"""(?i)(?:^|\s)start\s*=\s*["']?(-?\d{1,9})""")
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Most spaces that a column is filled up with, and most columns that a cell may span.
WIDEST = 200
_MOST_SPANNED = 100


def hidden(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _UNSHOWN.search("".join(values))):
            return True
    return False


def markup(page: str) -> Iterator[tuple[str, str, str]]:
    """("start" | "end" | "text", tag name or text, attributes) in the order of the page."""
    at, n, lower = 0, len(page), None
    missing: set[str] = set()  # quotes that do not occur any more
    while at < n:
        start = page.find("<", at)
        if start < 0:
            yield "text", page[at:], ""
            return
        if start > at:
            yield "text", page[at:start], ""
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = n if end < 0 else end + 3
            continue
        name = _NAME.match(page, start)
        if not name:
            if page[start + 1 : start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = n if end < 0 else end + 1
            else:
                yield "text", "<", ""
                at = start + 1
            continue
        end = place = name.end()
        while True:  # the first ">" outside quotes
            end = page.find(">", place)
            quote = min((q for c in "\"'" if c not in missing and (q := page.find(c, place, end if end >= 0 else n)) >= 0), default=-1)
            if end < 0 or quote < 0:
                break
            close = page.find(page[quote], quote + 1)
            if close < 0:
                missing.add(page[quote])
                break
            place = close + 1
        if end < 0:
            return
        tag, attributes, at = name[1].lower(), page[name.end() : end], end + 1
        if page[start + 1] == "/":
            yield "end", tag, ""
            continue
        yield "start", tag, attributes
        if tag in RAW:
            lower = page.lower() if lower is None else lower
            end = lower.find(f"</{tag}", at) if len(lower) == n else page.find(f"</{tag}", at)
            yield "text", page[at : end if end >= 0 else n], ""
            at = end if end >= 0 else n


def nested(page: str) -> Iterator[tuple[str, str, str]]:
    """The page's markup with every element closed, in the order of its tree."""
    stack: list[str] = []
    opened: Counter[str] = Counter()

    def pop() -> tuple[str, str, str]:
        tag = stack.pop()
        opened[tag] -= 1
        return "end", tag, ""

    for kind, value, attributes in markup(page):
        if opened["head"] and not opened["template"]:
            other = value not in _HEAD if kind == "start" else kind == "text" and stack[-1] == "head" and value.strip(" \t\n\r\f")
            while other and opened["head"]:
                yield pop()
        if kind == "text":
            yield kind, value, ""
        elif kind == "start":
            ends, walls = _IMPLIED.get(value, (set(), set()))
            if value in _ENDS_P and opened["p"]:
                ends, walls = ends | {"p"}, walls | _WALLS
            if any(opened[t] for t in ends):
                depth = len(stack)
                lowest = None
                while depth and stack[depth - 1] not in walls:
                    depth -= 1
                    if stack[depth] in ends:
                        lowest = depth
                while lowest is not None and len(stack) > lowest:
                    yield pop()
            yield kind, value, attributes
            if value in VOID:
                yield "end", value, ""
            else:
                stack.append(value)
                opened[value] += 1
        elif opened[value]:
            depth = len(stack) - 1
            while stack[depth] != value and not (stack[depth] in _WALLS and value not in _WALLS | {"tr", "tbody", "thead", "tfoot"}):
                depth -= 1
            while stack[depth] == value and len(stack) > depth:
                yield pop()
                if depth == len(stack):
                    break
        elif value == "br":
            yield "start", "br", ""
            yield "end", "br", ""
    while stack:
        yield pop()


class Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []  # pieces of the current line
        self.apart = False

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.open or self.open[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.open.append(text)

    def close_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.open).rstrip(" ")
        self.open = []
        if line or keep_empty:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.apart = False
        self.lines += lines

    def done(self) -> list[str]:
        self.close_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


#: Lines of a cell, and how many columns and rows it takes.
Cell = tuple[list[str], int, int]


def _placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """Rows of (first column, columns, lines); cells from above keep their columns."""
    held: dict[int, tuple[int, int]] = {}  # by first column: columns, and the row at which they are free again
    out = []
    for number, row in enumerate(rows):
        held = {c: h for c, h in held.items() if h[1] > number}
        cells, column = [], 0
        for lines, span, depth in row:
            while column in held:
                column += held[column][0]
            cells.append((column, span, lines))
            if depth != 1:
                held[column] = (span, number + depth if depth else len(rows))
            column += span
        out.append(cells)
    return out


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """The lines of a table with its columns in line.

    A cell that is wider than its column's room keeps its text in one line; the
    cells to its right then follow below it, in their own columns.
    """
    placed = _placed(rows)
    widths: Counter[int] = Counter()
    for wide in (False, True):
        for column, span, lines in (cell for row in placed for cell in row if (cell[1] > 1) == wide):
            room = sum(widths[c] for c in range(column, column + span)) + 2 * (span - 1)
            last = column + span - 1
            widths[last] = min(widths[last] + max(max(map(len, lines), default=0) - room, 0), WIDEST)
    starts = [0]
    for column in range(max(widths, default=0)):
        starts.append(starts[-1] + widths[column] + 2)
    out = []
    for row in placed:
        for parts in zip_longest(*(lines for _, _, lines in row), fillvalue=""):
            line = ""
            for part, (column, _, _) in zip(parts, row, strict=True):
                if not part:
                    continue
                if line and len(line) + 2 > starts[column]:
                    out.append(line)
                    line = ""
                line = line.ljust(starts[column]) + part
            out.append(line.rstrip(" "))
    return [line for line in out if line]


def render(page: str) -> str:
    """The visible text of an HTML page."""
    flows = [Flow()]
    unseen = 0  # open elements since the outermost hidden one
    pre = 0
    lists: list[list] = []  # kind and next number of each open list
    tables: list[list[list[Cell]]] = []
    spans: list[tuple[int, int]] = []
    begun = False
    for kind, value, attributes in nested(page):
        flow = flows[-1]
        fresh, begun = begun, kind == "start" and value == "pre"
        if kind == "text":
            if unseen:
                continue
            text = unescape(value) if "&" in value else value
            if pre:
                text = text.removeprefix("\n") if fresh else text  # the line break after <pre> is not shown
                first, *rest = text.replace("\r\n", "\n").split("\n")
                flow.open.append(first)
                for line in rest:
                    flow.close_line(keep_empty=True)
                    flow.open.append(line)
            else:
                flow.write(text)
        elif kind == "start":
            if unseen or value in UNSEEN or (attributes and hidden(attributes)):
                unseen += 1
                continue
            if value in BLOCKS:
                flow.close_line()
                flow.apart |= value in APART and not (value in ("ul", "ol") and lists)
            if value == "br":
                flow.close_line(keep_empty=True)
            elif value == "pre":
                pre += 1
            elif value in ("ul", "ol", "menu"):
                first = _FIRST.search(attributes)
                lists.append([value, int(first[1]) if first else 1])
            elif value in ("li", "dd", "blockquote"):
                flows.append(Flow())
            elif value == "table":
                tables.append([])
            elif value == "tr" and tables:
                tables[-1].append([])
            elif value in _CELLS and tables:
                span = _SPAN.search(attributes)
                depth = _ROWS.search(attributes)
                spans.append((min(max(int(span[1]), 1), _MOST_SPANNED) if span else 1, int(depth[1]) if depth else 1))
                flows.append(Flow())
        else:
            if unseen:
                unseen -= 1
                continue
            if value in _CELLS and tables and spans:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append((flows.pop().done(), *spans.pop()))
                continue
            if value in BLOCKS:
                flow.close_line()
            if value in ("li", "dd", "blockquote"):
                lines = flows.pop().done()
                mark = "  "
                if value == "li":
                    mark = "- "
                    if lists and lists[-1][0] == "ol":
                        mark = f"{lists[-1][1]}. "
                        lists[-1][1] += 1
                if lines:
                    flows[-1].put([(mark if not i else " " * len(mark)) + x if x else x for i, x in enumerate(lines)])
            elif value == "pre":
                pre -= 1
            elif value in ("ul", "ol", "menu"):
                lists.pop()
            elif value == "table" and tables:
                flow.put(table_lines(tables.pop()))
            if value in APART and not (value in ("ul", "ol") and lists):
                flows[-1].apart = True
    return "\n".join(flows[0].done())


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(run, "page_id long, url string, text string")
