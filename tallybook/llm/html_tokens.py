"""Tokenize HTML into tags and text in linear time, even if it is malformed.

The standard library's parser takes quadratic time on unterminated tags, so a single such page could stall an entire
job. As in a browser, an unterminated tag, comment or script consumes the rest of the page.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# Raw text elements, whose content is not parsed as markup, mapped to the pattern that terminates them.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"(?i)</{name}[\s/>]|\Z")
    for name in ("script", "style", "textarea", "title")
}
# Truncate long decimal references: eight digits already exceed the Unicode range, and thousands would fail to convert.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokens(page: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags with lowercased names and the decoded text between them. Comments and raw text are skipped."""
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if pos < markup.start():
            yield _unescape_entities(page[pos : markup.start()])
        pos = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        if markup["slash"]:
            yield EndTag(name)
            continue
        attr_matches = _ATTRIBUTE.findall(markup["attributes"])
        yield StartTag(
            name,
            {key.lower(): "".join(value) for key, *value in reversed(attr_matches)},
        )
        ends_in_unquoted_value = (
            attr_matches
            and attr_matches[-1][-1]
            and markup["attributes"].endswith(attr_matches[-1][-1])
        )
        if markup["attributes"].endswith("/") and not ends_in_unquoted_value:
            yield EndTag(name)
        elif name in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[name].search(page, pos).start()
    if pos < len(page):
        yield _unescape_entities(page[pos:])


def _unescape_entities(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
