"""Derive boilerplate and content hints from an element's tag, class names, id and role.

These names can be misleading, so the hints are only used as classifier features.
"""

import re
from enum import IntEnum
from functools import lru_cache


class BoilerplateHint(IntEnum):
    """How closely an element's name matches boilerplate keywords: not at all, partly (as in "binary-search") or wholly."""

    NO = 0
    PARTLY = 1
    WHOLLY = 2


class ContentHint(IntEnum):
    """Whether an element is marked up as the article or main content area. ``BESIDE`` is for blocks outside of it."""

    BESIDE = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


BOILERPLATE_TAGS = set("nav aside header footer dialog menu form".split())

# Keywords in class names, ids and roles that indicate ads, other boilerplate, and generic layout.
_AD_PATTERN = r"ads?|advert\w*|sponsor\w*|promo\w*"
_BOILERPLATE_WORD = re.compile(
    r"nav|navbar|navigation|menu|menubar|breadcrumbs?|pagination|masthead|header|footer|copyright|contentinfo|side"
    r"|sidebar|complementary|widgets?|related|share|sharing|social|newsletter|subscribe|signup|login|search|cookies?"
    rf"|consent|notice|alert\w*|banner|popup|modal|dialog|comments?|commentlist|discussion|repl(y|ies)|disqus|{_AD_PATTERN}"
)
_LAYOUT_WORD = re.compile(
    r"site|page|main|top|bottom|left|right|inline|primary|secondary|global|user|reader|(post|article)s?|entry|bar|box"
    r"|block|slot|unit|area|list|links|buttons?|item|thread|form|section|container|wrap|wrapper|body|content|text"
)
_ARTICLE_NAME = re.compile(r"(article|post|entry|story)( (body|content|text))?")
_MAIN_NAME = re.compile(r"main|(main |page )?content")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@lru_cache(maxsize=1 << 12)
def hints(tag: str, names: str) -> tuple[BoilerplateHint, ContentHint]:
    """Return the boilerplate and content hints for a block element, given its tag and its class names, id and role."""
    if tag in ("html", "body"):
        return BoilerplateHint.NO, ContentHint.UNMARKED
    labels = _normalize_names(names)
    boilerplate_hint = (
        BoilerplateHint.WHOLLY
        if tag in BOILERPLATE_TAGS
        else max(map(_get_boilerplate_hint, labels), default=BoilerplateHint.NO)
    )
    if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, labels)):
        return boilerplate_hint, ContentHint.ARTICLE
    return boilerplate_hint, (
        ContentHint.MAIN
        if tag == "main" or any(map(_MAIN_NAME.fullmatch, labels))
        else ContentHint.UNMARKED
    )


@lru_cache(maxsize=1 << 12)
def is_advert(names: str) -> bool:
    return any(
        re.search(rf"\b({_AD_PATTERN})\b", name)
        and _get_boilerplate_hint(name) == BoilerplateHint.WHOLLY
        for name in _normalize_names(names)
    )


def _normalize_names(names: str) -> list[str]:
    return [" ".join(_NAME_WORD.findall(name)).lower() for name in names.split()]


def _get_boilerplate_hint(label: str) -> BoilerplateHint:
    keyword_matches = [
        bool(_BOILERPLATE_WORD.fullmatch(word))
        for word in label.split()
        if not _LAYOUT_WORD.fullmatch(word)
    ]
    return BoilerplateHint(any(keyword_matches) and 1 + all(keyword_matches))
