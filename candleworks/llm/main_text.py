"""Main text extraction from web pages using the line-block distribution algorithm (Chen, 2010).

Stripping the markup yields one line per text block, with blank lines at layout boundaries. Text lengths are summed
over a sliding window of lines. The main text starts where the sum reaches a threshold (a surge) and ends where it
drops to zero; within one container it spans from the first surge to the last drop. Length alone cannot distinguish a
short article from a long notice, so elements marked as boilerplate are stripped too, unless they wrap the article, and
link text does not count towards the length. Sections within an element marked as content are kept together.

The result depends only on the page's HTML, so duplicate rows get the same text and other columns, null or not, have no
effect. A null or empty page yields an empty string. Pages are never truncated, and unclosed tags are closed with their
parent. Malformed bytes become U+FFFD. All segments that tie for the maximum are kept. An empty table yields no rows.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.llm.expressions import sanitize_utf8

# Length multiplier for text inside `article` or `main`, and the link density above which a line is a menu entry.
LANDMARK_WEIGHT = 4
MENU_LINK_DENSITY = 0.7

# HTML elements grouped by role: void elements, layout containers, line-ending blocks and boilerplate.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LANDMARKS = frozenset(["article", "main"])
_CONTAINERS = _LANDMARKS | {"div", "td"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = (
    _CONTAINERS
    | _HEADINGS
    | frozenset(
        "address aside blockquote body caption center dd details dl dt fieldset figcaption figure footer form header hr li "
        "nav ol p pre section summary table td th tr ul".split()
    )
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_WRAPPER_TAGS = _CONTAINERS | {"form", "section", "table"}
_ENDED_BY_SIBLING = frozenset("dd dt li option p td th tr".split())

# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Affixes of modifier classes, which describe an element's state or topic, e.g. "has-sidebar" or "comments-open".
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
_MODIFIER_SUFFIXES = frozenset("closed disabled enabled open".split())
# Matches a class, id or role that marks the container of an article's sections, e.g. "content" or "post-body".
_CONTENT_LABEL = re.compile(
    r"(?:article|entry|main|post|story)(?:[-_]*(?:body|content|text))?|contents?"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Truncate numeric references: eight digits already exceed any code point, and Python refuses to parse thousands.
_LONG_REFERENCE = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class LineBlocks:
    """Main text extractor with a sliding window of `height` lines and a window sum threshold of `surge_chars`.

    If no window on a page reaches `surge_chars`, the page's maximum sum is used as the threshold.
    """

    height: int = 3
    surge_chars: int = 160

    def extract(self, html: ColumnOrName) -> Column:
        """Extract the page's main text blocks in order, separated by blank lines, with whitespace collapsed in each."""

        @F.arrow_udf("string")
        def extract_main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.main_text(page.as_py() or "") for page in pages], pa.string()
            )

        return extract_main_text(sanitize_utf8(html))

    def main_text(self, html: str) -> str:
        page = _StrippedPage(html)
        wrapper_offsets = page.frames(self.surge_chars)
        lines = (
            _StrippedPage(html, wrapper_offsets) if wrapper_offsets else page
        ).lines
        if not any(line.length for line in lines):
            return ""
        gap_before = np.array([line.is_set_apart() for line in lines])
        rows, sums = self._window_sums(lines, gap_before)
        segment_ids = np.cumsum(sums == 0)[rows]
        # A cell and text outside its table are in different layout columns, so don't sum them towards the threshold.
        rows, sums = self._window_sums(
            lines, gap_before | [line.is_at_table_edge() for line in lines]
        )
        meets_threshold = sums[rows] >= min(sums.max(), self.surge_chars)
        in_dense_segment = (np.bincount(segment_ids, meets_threshold) > 0)[segment_ids]
        keep_mask = _fill_between_marked_lines(
            in_dense_segment, np.cumsum([not line.in_common_box for line in lines])
        )
        return "\n\n".join(
            line.text
            for line, keep in zip(lines, keep_mask, strict=True)
            if keep and line.text
        )

    def _window_sums(
        self, lines: list["_Line"], gap_before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's row index and each row's window sum, with `height` blank rows at each `gap_before`."""
        rows = np.cumsum(1 + self.height * gap_before)
        lengths = np.zeros(rows[-1] + 1)
        lengths[rows] = [line.length for line in lines]
        # Use a trailing window so that a segment's first line, such as a headline, falls within the segment.
        return rows, np.convolve(lengths, np.ones(self.height))


def _fill_between_marked_lines(
    mask: np.ndarray, container_ids: np.ndarray
) -> np.ndarray:
    """Fill the mask from the first to the last marked line of each container. Ids must ascend in document order."""
    previous_ids = np.maximum.accumulate(np.where(mask, container_ids, -np.inf))
    next_ids = np.minimum.accumulate(np.where(mask, container_ids, np.inf)[::-1])[::-1]
    return previous_ids == next_ids


@dataclass
class _Element:
    """An HTML element with the offsets of its tag, first line and first character.

    Its content statistics are final once it is closed. Character counts include stripped text.
    """

    name: str
    position: int
    first_line: int
    first_char: int
    is_content: bool
    lines: int | None = None
    chars: int = 0
    holds_main: bool = False
    holds_headline: bool = False


@dataclass(frozen=True)
class _Line:
    """A text block, its weighted length, and the outermost containers `left` and `entered` since the previous line."""

    text: str
    length: int
    left: _Element | None
    entered: _Element | None
    in_common_box: bool

    def is_set_apart(self) -> bool:
        """Return whether a layout boundary precedes this line.

        Landmarks always form one. Other multi-line containers are separated from adjacent containers, but not from
        the text of an enclosing one.
        """
        containers = [element for element in (self.left, self.entered) if element]
        are_siblings = len(containers) == 2 or not self.in_common_box
        return any(
            element.name in _LANDMARKS or (are_siblings and element.lines != 1)
            for element in containers
        )

    def is_at_table_edge(self) -> bool:
        return [element.name for element in (self.left, self.entered) if element].count(
            "td"
        ) == 1


class _StrippedPage:
    """A page parsed into `lines` without markup or boilerplate. Tags at `wrapper_offsets` are not boilerplate."""

    def __init__(self, html: str, wrapper_offsets: frozenset[int] = frozenset()):
        self.lines: list[_Line] = []
        self._frames = wrapper_offsets
        self._possible_frames: list[_Element] = []
        self._chars = 0
        self._shows_article = self._in_link = self._after_break = False
        self._open: list[_Element] = []
        self._boxes: list[_Element] = []
        self._open_names: Counter[str] = Counter()
        self._open_contents = 0
        self._hidden_from: int | None = None
        self._pieces: list[str] = []
        self._linked = 0
        # State since the previous line: the outermost container closed, and the number of containers, landmarks and
        # content elements that stayed open.
        self._left: _Element | None = None
        self._common_boxes = self._common_landmarks = self._common_contents = 0
        self._after_heading = False
        position = 0
        for tag in _MARKUP.finditer(html):
            self._add_text(html[position : tag.start()])
            position = tag.end()
            if tag["closing"]:
                self._close(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"], tag.start())
        self._add_text(html[position:])
        self._end_line()
        while self._open:
            self._close(self._open[-1].name)

    def frames(self, min_chars: int) -> frozenset[int]:
        """Return the start offsets of stripped elements that wrap the article, such as a form around the whole page.

        A wrapper contains the page's `main` or, if no article is visible elsewhere, a headline and most of the text.
        """
        char_threshold = max(min_chars, self._chars / 2)

        def is_wrapper(element: _Element) -> bool:
            is_large_container = (
                element.name in _WRAPPER_TAGS and element.chars > char_threshold
            )
            return element.holds_main or (
                is_large_container and not self._shows_article
            )

        return frozenset(
            element.position for element in self._possible_frames if is_wrapper(element)
        )

    @property
    def _open_landmarks(self) -> int:
        return self._open_names["article"] + self._open_names["main"]

    @property
    def _in_landmark(self) -> bool:
        return self._open_landmarks > 0

    def _add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        self._chars += len(raw_text.strip())
        if self._hidden_from is None:
            self._pieces.append(
                unescape(
                    _LONG_REFERENCE.sub(r"\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            self._linked += len(self._pieces[-1].strip()) if self._in_link else 0
            self._after_break &= raw_text.isspace()

    def _start(self, name: str, raw_attributes: str, position: int) -> None:
        parent_tag = self._open[-1].name if self._open else None
        if (parent_tag == name and name in _ENDED_BY_SIBLING) or (
            parent_tag == "p" and name in _BLOCKS
        ):
            self._close(parent_tag)
        if name in _BLOCKS:
            self._end_line()
        elif name == "br" and self._hidden_from is None:
            self._break_line()
        if name in _VOID or (name == "svg" and raw_attributes.endswith("/")):
            return
        is_content = name in _LANDMARKS
        if self._hidden_from is None and (raw_attributes or name in _BOILERPLATE_TAGS):
            attrs = {
                key: value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(raw_attributes.lower())
            }
            if _is_invisible(name, attrs) or (
                self._is_furniture(name, attrs) and position not in self._frames
            ):
                self._hidden_from = len(self._open)
            self._in_link |= name == "a" and "href" in attrs
            is_content |= name in _WRAPPER_TAGS and any(
                map(_CONTENT_LABEL.fullmatch, _labels(attrs))
            )
        self._open.append(
            _Element(name, position, len(self.lines), self._chars, is_content)
        )
        self._open_names[name] += 1
        self._open_contents += is_content
        if name in _CONTAINERS:
            self._boxes.append(self._open[-1])

    def _is_furniture(self, name: str, attrs: dict[str, str]) -> bool:
        if name in _BOILERPLATE_TAGS and not (name == "header" and self._in_landmark):
            return True
        return name not in ("html", "body", "main") and any(
            map(_is_boilerplate_label, _labels(attrs))
        )

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace, and end the block on a second consecutive one."""
        self._pieces.append(" ")
        if self._after_break:
            self._end_line()
        self._after_break = True

    def _close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_line()
        remaining = self._open_names[name] - 1
        while self._open_names[name] > remaining >= 0:
            element = self._open.pop()
            self._note_contents(element)
            self._in_link &= element.name != "a"
            self._open_names[element.name] -= 1
            self._open_contents -= element.is_content
            self._common_landmarks = min(self._common_landmarks, self._open_landmarks)
            self._common_contents = min(self._common_contents, self._open_contents)
            if self._hidden_from == len(self._open):
                self._hidden_from = None
            if element.name in _CONTAINERS and self._boxes.pop().lines:
                self._left = element
            self._common_boxes = min(self._common_boxes, len(self._boxes))

    def _note_contents(self, element: _Element) -> None:
        element.lines, element.chars = (
            len(self.lines) - element.first_line,
            self._chars - element.first_char,
        )
        if self._hidden_from is not None and (
            element.holds_main or element.holds_headline
        ):
            self._possible_frames.append(element)
        if self._open:
            self._open[-1].holds_main |= element.holds_main or element.name == "main"
            self._open[-1].holds_headline |= (
                element.holds_headline or element.name == "h1"
            )

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        link_chars = self._linked
        self._pieces, self._linked = [], 0
        if not text:
            return
        is_heading = any(self._open_names[name] for name in _HEADINGS)
        length = max(len(text) - link_chars, 1) * (
            LANDMARK_WEIGHT if self._in_landmark else 1
        )
        if link_chars > MENU_LINK_DENSITY * len(text) and not (
            is_heading or self._open_names["p"]
        ):
            text, length = "", 0
        entered = (
            self._boxes[self._common_boxes]
            if len(self._boxes) > self._common_boxes
            else None
        )
        # Never insert a boundary within an `article` or `main`, or between a heading and the text that follows it.
        follows_heading = (
            self._after_heading
            and not is_heading
            and (self._left is None or self._left.lines == 1)
        )
        containers = (
            (None, None)
            if self._common_landmarks or follows_heading
            else (self._left, entered)
        )
        if self._common_contents:
            # Inside a content element, only an `article` or `main` creates a boundary.
            containers = [
                element if element and element.name in _LANDMARKS else None
                for element in containers
            ]
        if text or any(containers) or not self._common_contents:
            self.lines.append(
                _Line(text, length, *containers, in_common_box=self._common_boxes > 0)
            )
        self._left, self._common_boxes = None, len(self._boxes)
        self._common_landmarks, self._common_contents = (
            self._open_landmarks,
            self._open_contents,
        )
        self._after_heading = is_heading
        self._shows_article |= self._in_landmark or bool(self._open_names["h1"])


def _is_invisible(name: str, attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "").replace(" ", "")
    return name == "template" or "hidden" in attrs or "display:none" in style


def _labels(attrs: dict[str, str]) -> list[str]:
    return [
        label for key in ("class", "id", "role") for label in attrs.get(key, "").split()
    ]


def _is_boilerplate_label(label: str) -> bool:
    words = re.split(r"[^a-z]+", label)
    is_modifier = words[0] in _MODIFIER_PREFIXES or words[-1] in _MODIFIER_SUFFIXES
    return not is_modifier and not _BOILERPLATE_WORDS.isdisjoint(words)
