"""Parse an HTML page into a flat list of visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from tallybook.llm.html_names import (
    BOILERPLATE_TAGS,
    ContentHint,
    BoilerplateHint,
    hints,
    is_advert,
)
from tallybook.llm.html_tokens import EndTag, StartTag, tokens


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    heading_level: int
    # Unlinked word count of the block's container, as a fraction of the largest such count on the page.
    # Blocks with a ``BoilerplateHint.WHOLLY`` hint are excluded from the counts.
    container_share: float
    # Like ``container_share``, but a block between larger containers, such as a table inside the article,
    # takes the lower of the maximum shares before and after it.
    enclosed_share: float
    container_link_density: float
    # -1 before the page title, 2 for the title itself, 1 after it, and 0 if the page has no title.
    side_of_title: int
    furniture: BoilerplateHint
    content: ContentHint


# Tags grouped by their role in a page. All other tags are treated as inline.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_TAGS = set("ul ol li dl dt dd".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _LIST_TAGS
    | set(
        "p pre blockquote figure figcaption caption address summary hr header".split()
    )
)
_SECTION_TAGS = set(
    "html body main article section div center fieldset details table tr td th".split()
)
_CONTAINER_TAGS = _SECTION_TAGS | BOILERPLATE_TAGS - _PROSE_TAGS
_HIDDEN_TAGS = set(
    "title script style noscript template svg iframe object canvas select textarea button label".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a li dt dd td th tr".split())

_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Share of the page's text an element must exceed for its hint to identify the article or a wrapper around it.
_MIN_CONTENT_SHARE = 0.25


def text_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    for token in tokens(html):
        match token:
            case str():
                parser.add_text(token)
            case StartTag():
                parser.start(*token)
            case EndTag():
                parser.end(token.name)
    return parser.blocks()


@dataclass
class _Mark:
    """An element with a boilerplate hint, along with statistics about its content."""

    outer: "_Mark | None"
    furniture: BoilerplateHint
    # Forms and elements whose names only partly match boilerplate keywords often wrap the whole page.
    may_wrap: bool = False
    holds_opening: bool = False
    words: int = 0


class _OpenElement(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str
    mark: _Mark
    content: ContentHint = ContentHint.UNMARKED
    container: int = 0
    blocks_before: int = 0
    is_shown: bool = True
    is_link: bool = False
    is_inset: bool = False


class _RawBlock(NamedTuple):
    text: str
    words: int
    unlinked: int
    heading_level: int
    container: int
    element: _OpenElement


class _BlockParser:
    """A parser that tolerates unclosed and unmatched tags and takes constant time per tag at any nesting depth."""

    def __init__(self):
        self._marks = [_Mark(None, BoilerplateHint.NO)]
        self._open = [_OpenElement("", self._marks[0])]
        self._open_tags: Counter[str] = Counter()
        self._containers = 0
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._found: list[_RawBlock] = []
        self._after_line_break = False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag == "br" and self._after_line_break:
            self._end_block()
        if is_block:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self.add_text(" ")
            self._after_line_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(self._element(tag, attributes, is_block))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _PROSE_TAGS or tag in _CONTAINER_TAGS:
            # Treat a container that holds only inline text as a paragraph of its parent container.
            is_leaf = self._open[-1].tag == tag and self._open[-1].blocks_before == len(
                self._found
            )
            self._end_block(self._open[-2] if is_leaf else None)
        self._close(tag)

    def add_text(self, text: str) -> None:
        is_blank = text.isspace()
        if self._open[-1].is_shown and (self._pieces or not is_blank):
            self._pieces.append((text, self._open[-1]))
            self._after_line_break &= is_blank

    def blocks(self) -> list[Block]:
        self._end_block()
        title_index = self._title()
        self._settle_marks(title_index)
        unlinked_by_container = Counter()
        words_by_container = Counter()
        unlinked_by_hint = Counter()
        for block in self._found:
            if block.element.mark.furniture < BoilerplateHint.WHOLLY:
                words_by_container[block.container] += block.words
                unlinked_by_container[block.container] += block.unlinked
                unlinked_by_hint[block.element.content] += block.unlinked
        strongest_hint = max(
            (
                hint
                for hint, words in unlinked_by_hint.items()
                if words > _MIN_CONTENT_SHARE * unlinked_by_hint.total()
            ),
            default=0,
        )
        max_unlinked = max([1, *unlinked_by_container.values()])
        shares = [
            unlinked_by_container[block.container] / max_unlinked
            for block in self._found
        ]
        enclosed_shares = list(
            map(
                min,
                accumulate(shares, max),
                reversed(list(accumulate(reversed(shares), max))),
            )
        )
        return [
            Block(
                text,
                words,
                1 - unlinked / words,
                heading_level,
                shares[index],
                enclosed_shares[index],
                1
                - unlinked_by_container[container]
                / max(words_by_container[container], 1),
                (
                    0
                    if title_index is None
                    else -1 if index < title_index else 1 + (index == title_index)
                ),
                BoilerplateHint.NO if index == title_index else element.mark.furniture,
                (
                    ContentHint.BESIDE
                    if element.content < strongest_hint
                    else element.content
                ),
            )
            for index, (
                text,
                words,
                unlinked,
                heading_level,
                container,
                element,
            ) in enumerate(self._found)
        ]

    def _title(self) -> int | None:
        """Return the index of the most likely article title. An ``<h1>`` in the page header is the site name."""
        unlinked_by_container = Counter()
        for block in self._found:
            unlinked_by_container[block.container] += block.unlinked * (
                not block.element.mark.furniture
            )
        largest_container = max(
            unlinked_by_container, key=unlinked_by_container.get, default=None
        )
        scores = {
            index: (element.content, unlinked_by_container[container])
            for index, (*_, heading_level, container, element) in enumerate(self._found)
            if heading_level == 1
            and (
                element.content
                or container == largest_container
                or not element.mark.furniture
            )
        }
        return max(scores, key=scores.get, default=None)

    def _settle_marks(self, title_index: int | None) -> None:
        """Clear boilerplate hints on wrappers around the start of the article, and propagate the rest to descendants."""
        content_blocks = (block for block in self._found if block.element.content)
        opening_block = (
            next(content_blocks, None)
            if title_index is None
            else self._found[title_index]
        )
        for block in self._found:
            block.element.mark.words += block.unlinked
            block.element.mark.holds_opening |= block is opening_block
        root, *marks = self._marks
        for mark in reversed(marks):
            mark.outer.words += mark.words
            mark.outer.holds_opening |= mark.holds_opening
        for mark in marks:
            wrapper_signals = (
                mark.may_wrap,
                mark.words > _MIN_CONTENT_SHARE * root.words,
            )
            is_wrapper = (
                mark.holds_opening and any(wrapper_signals)
                if opening_block
                else all(wrapper_signals)
            )
            mark.furniture = max(
                mark.outer.furniture,
                BoilerplateHint.NO if is_wrapper else mark.furniture,
            )

    def _element(
        self, tag: str, attributes: dict[str, str], is_block: bool
    ) -> _OpenElement:
        parent = self._open[-1]
        names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            if attributes
            else ""
        )
        is_inline_ad = not is_block and is_advert(names)
        boilerplate_hint, content_hint = (
            hints(tag, names)
            if is_block or is_inline_ad
            else (BoilerplateHint.NO, ContentHint.UNMARKED)
        )
        if boilerplate_hint:
            self._marks.append(
                _Mark(
                    parent.mark,
                    boilerplate_hint,
                    may_wrap=tag == "form"
                    or boilerplate_hint == BoilerplateHint.PARTLY,
                )
            )

        self._containers += tag in _CONTAINER_TAGS
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        return _OpenElement(
            tag,
            self._marks[-1] if boilerplate_hint else parent.mark,
            max(content_hint, parent.content),
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            len(self._found),
            parent.is_shown and not is_hidden,
            parent.is_link or tag == "a" and "href" in attributes,
            parent.is_inset or is_inline_ad,
        )

    def _close(self, tag: str) -> None:
        still_open = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > still_open:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self, parent: _OpenElement | None = None) -> None:
        """Flush the buffered text as a block. Inline ads are emitted as a separate block after it."""
        for is_inline_ad in (False, True) if self._pieces else ():
            fragments = [
                (text, element)
                for text, element in self._pieces
                if element.is_inset == is_inline_ad
            ]
            if words := "".join([text for text, _ in fragments]).split():
                unlinked = max(
                    len(words)
                    - sum(
                        len(text.split())
                        for text, element in fragments
                        if element.is_link
                    ),
                    0,
                )
                heading_level = min(
                    (int(tag[1]) for tag in _HEADING_TAGS if self._open_tags[tag]),
                    default=0,
                )
                element = fragments[0][1]
                container = (parent or element).container
                self._found.append(
                    _RawBlock(
                        " ".join(words),
                        len(words),
                        unlinked,
                        heading_level,
                        container,
                        element,
                    )
                )
        self._pieces.clear()
