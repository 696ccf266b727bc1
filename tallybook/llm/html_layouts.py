"""Synthetic training data for the default block classifier: common page layouts labelled with their main text.

The classifier only uses a block's length, links and position, so the words are numbered dummy tokens. In a layout
template, ``{3-8}`` expands to three to eight words of boilerplate and ``[3-8]`` to three to eight words of main text.
"""

import random
import re
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MENU = "<ul>" + "<li><a href=/>{1-2}</a></li>" * 4 + "</ul>"
_HEADLINES = "<ul>" + "<li><a href=/>{3-12}</a></li>" * 3 + "</ul>"
_LINK_ROW = " | ".join(["<a href=/>{1-2}</a>"] * 4)
_COMMENT = "<div><div><a href=/>{1-2}</a> {1-4}</div><p>{4-70}</p></div>"

_BEFORE_ARTICLE = [
    "<div class=cookie-notice>{8-35} <a href=/>{1-2}</a></div>",
    "<header><div><a href=/>{1-3}</a></div><p>{3-9}</p></header>",
    "<header><h1>{1-4}</h1></header>",
    f"<nav>{_MENU}</nav>",
    f"<div class=breadcrumbs>{_LINK_ROW}</div>",
    "<div class=ad>{3-20}</div>",
]
_PARAGRAPHS = [
    "<p>[15-120]</p>",
    "<p>[1-30]</p>",
    "<p>[8-40] <a href=/>[1-4]</a> [5-40]</p>",
]
_BETWEEN_PARAGRAPHS = [
    "<p>[1-14]</p>",
    "<p>[1-4]</p><p>[1-10]</p><p>[1-4]</p>",
    "<h2>[1-7]</h2>",
    "<ul><li>[1-12]</li><li>[1-12]</li><li>[1-12]</li></ul>",
    "<blockquote>[6-40]</blockquote>",
    "<table><tr><td>[1-3]</td><td>[1-3]</td></tr></table>",
    "<p>[0-3] <a href=/>[2-8]</a></p>",
    "<div class=ad>{3-25}</div>",
    "<aside><p>{10-50}</p></aside>",
    "<p class=notice>{2-60}</p>",
    "<section><h2>[1-7]</h2><p>[15-80]</p></section>",
    "<div>[15-80]</div>",
]
_TITLES = [
    "<h1>[1-14]</h1>",
    "<h1>[1-14]</h1>",
    "<header><h1>[2-14]</h1><p>{2-10}</p></header>",
    "",
    "",
]
_ENDINGS = [
    "",
    "<p>[1-10]</p>",
    "<p>[1-6]</p><p>[1-2]</p>",
    f"<div class=share>{_LINK_ROW}</div>",
    f"<div>{_HEADLINES}</div>",
    _HEADLINES,
]
_WRAPPERS = [
    "<article>%s</article>",
    "<main><article>%s</article><div>{4-20}</div></main>",
    "<main>%s</main>",
]
_AFTER_ARTICLE = [
    "<section class=comments><h3>{1-3}</h3>" + _COMMENT * 3 + "</section>",
    f"<aside><h3>{{1-3}}</h3>{_HEADLINES}</aside>",
    "<aside><h2>{1-12}</h2><p>{10-45}</p></aside>",
    "<form><p>{4-18}</p><input></form>",
    "<div class=ad><a href=/>{3-12}</a></div>",
    f"<footer><p>{_LINK_ROW}</p></footer>",
    "<footer>{4-25}</footer>",
]

# Hard examples: fragments with misleading or uninformative markup that can only be classified by their words and links.
_TEASER = "<article><h3><a href=/>{3-10}</a></h3><p>{4-20}</p></article>"
_HARD_BEFORE_ARTICLE = [
    "<div class=banner-blue>{3-20}</div>",
    "<div class=ad>{1-60}</div>",
]
_HARD_BETWEEN_PARAGRAPHS = [
    "<h3>[1-7]</h3>",
    "<h4>[1-7]</h4>",
    "<p>[1-40] <span class=ad>{1-12}</span></p>",
    "<section id=social-life><h2>[1-7]</h2><p>[15-80]</p></section>",
]
_HARD_ENDINGS = [
    "<section><h2>[0-7]</h2><p>[5-120]</p></section>",
    "<section id=related-work><h2>[0-7]</h2><p>[5-120]</p></section>",
    f"<section>{_COMMENT * 2}</section>",
    "<section id=comments><h3>{0-3}</h3><article><p>{4-150}</p></article></section>",
]
_HARD_WRAPPERS = ["%s", "<div class=with-sidebar>%s</div>", "<form>%s</form>"]
_HARD_AFTER_ARTICLE = [
    f"<div>{_TEASER * 2}</div>",
    "<div class=weekly-newsletter>{4-40}</div>",
    "<footer>{1-60}</footer>",
]
_STUB_ARTICLES = [
    "<h1>[1-3]</h1><p>[1-3]</p>",
    "<h1>[1-14]</h1><p>[1-14]</p>",
    "<p>[1-4]</p>",
    "<p>[1-9]</p><p>[1-4]</p>",
]

_PLACEHOLDER = re.compile(r"([{\[])(\d+)-(\d+)[}\]]")
_ARTICLE_TAG = re.compile(r"(?<=[</])(article|main)\b")
_BOILERPLATE_TAG = re.compile(r"(?<=[</])(header|nav|aside|footer|section|div)\b[^>]*")


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 2100, seed: int = 0, tricky_share: float = 0.4
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with their ``html`` and expected main ``text``.

    A third of the pages have no article or main tags, and another third have no semantic markup at all. Half of the
    latter also have no ``<div>`` containers. Of the pages that keep their article markup, a ``tricky_share`` fraction
    include hard examples or only a stub article.
    """
    rng = random.Random(seed)
    rows = []
    for page_index in range(n_pages):
        layout = _sample_layout(
            rng, is_tricky=page_index % 3 == 0 and page_index < tricky_share * n_pages
        )
        for tag_pattern in (_ARTICLE_TAG, _BOILERPLATE_TAG)[: page_index % 3]:
            layout = tag_pattern.sub("div", layout)
        if page_index % 6 == 5:
            layout = layout.replace("div>", "p>")
        rows.append(_render_layout(layout, rng))
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _sample_layout(rng: random.Random, is_tricky: bool) -> str:
    between, endings = (
        (_HARD_BETWEEN_PARAGRAPHS, _HARD_ENDINGS)
        if is_tricky
        else (_BETWEEN_PARAGRAPHS, _ENDINGS)
    )
    body = [rng.choice(_TITLES), rng.choice(_PARAGRAPHS)]
    for _ in range(rng.randint(0, 5)):
        body += [*rng.sample(between, rng.randint(0, 1)), rng.choice(_PARAGRAPHS)]
    wrapper = rng.choice(_WRAPPERS)
    article = "".join([*body, rng.choice(endings)])
    if is_tricky:
        wrapper = rng.choice(_HARD_WRAPPERS) % wrapper
        article = rng.choice([article, article, rng.choice(_STUB_ARTICLES)])
    boilerplate_rate = rng.choice([0, 0.3, 0.5, 0.7])
    boilerplate_pools = (
        (_BEFORE_ARTICLE + _HARD_BEFORE_ARTICLE, _AFTER_ARTICLE + _HARD_AFTER_ARTICLE)
        if is_tricky
        else (_BEFORE_ARTICLE, _AFTER_ARTICLE)
    )
    before, after = (
        "".join(fragment for fragment in pool if rng.random() < boilerplate_rate)
        for pool in boilerplate_pools
    )
    return f"<html><body>{before}{wrapper % article}{after}</body></html>"


def _render_layout(layout: str, rng: random.Random) -> dict[str, str]:
    word_ids = count()

    def expand_placeholder(placeholder: re.Match) -> str:
        prefix = "main" if placeholder[1] == "[" else "other"
        return " ".join(
            f"{prefix}{next(word_ids)}"
            for _ in range(rng.randint(int(placeholder[2]), int(placeholder[3])))
        )

    html = _PLACEHOLDER.sub(expand_placeholder, layout)
    blocks = re.split("<[^>]*>", re.sub(r"</?a\b[^>]*>", "", html))
    return {
        "html": html,
        "text": "\n".join(block.strip() for block in blocks if "main" in block),
    }
