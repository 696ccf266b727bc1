import html
import re

import numpy as np
import pytest

from tallybook.llm import html_extraction
from tallybook.llm.decision_tree import Split, find_best_split, fit_tree
from tallybook.llm.html_blocks import text_blocks
from tallybook.llm.html_extraction import FEATURES, extract_main_text, fit_block_tree
from tallybook.llm.html_layouts import generate_labelled_pages
from tallybook.llm.html_tokens import EndTag, StartTag, tokens
from tests.builders import make_df
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    column,
    prose,
    stored,
    with_conflicting_columns,
)

FIRST = prose(1, 60)
SECOND = prose(2, 45)
CHATTER = prose(3, 30)
MENU_HTML = (
    "<ul><li><a href=/>Home<li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
ARTICLE_HTML = f"<h1>A made-up title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"A made-up title\n{FIRST}\nShort.\n{SECOND}"


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", enumerate(pages)),
        "text",
        "blocks",
    )
    return column(extract_main_text(pages_df, tree), "text", "page_id")


def article(page):
    fragments = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    text = "\n".join(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )
    return text, len(text)


def overlap(actual_texts, expected_texts):
    line_set_pairs = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in zip(actual_texts, expected_texts, strict=True)
    ]
    return sum(len(a & b) for a, b in line_set_pairs) / sum(
        len(a | b) for a, b in line_set_pairs
    )


def test_extracts_stored_pages_without_semantic_markup(spark, tree, medium_dir):
    pages = [row["html"] for row in stored(medium_dir, "pages")]
    stripped_pages = [
        re.sub(r"(?<=[</])(article|nav|footer|div)\b[^<>]*>", "div>", page)
        for page in pages
    ]
    assert (
        overlap(
            extract_texts(spark, tree, stripped_pages),
            [article(page)[0] for page in pages],
        )
        > 0.98
    )


def test_handles_misleading_class_and_id_names(spark, tree):
    comment_html = f"<div><p><a href=/u>someone</a> on Monday<p>{CHATTER}</div>"
    pages = [
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article></div>",
        f"<div class='page header-fixed'>{MENU_HTML}<div>{ARTICLE_HTML}</div></div>",
        f"<div class='page sidebar'><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside></div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article class='post topic-social'>{ARTICLE_HTML}</article>",
        f"<article><h1>A made-up title</h1><p>{FIRST}<section id=binary-search><h2>Short.</h2><p>{SECOND}</section>",
        f"<article>{ARTICLE_HTML}<section id=discussion><p>{CHATTER}</p></section></article>",
        f"<article>{ARTICLE_HTML}<div class=x7>{comment_html * 3}</div></article>",
        f"<article>{ARTICLE_HTML.replace('Short.', 'Sho<span class=ad>Buy <b>now</b></span>rt.')}</article>",
    ]
    assert extract_texts(spark, tree, pages) == [ARTICLE_TEXT] * len(pages)


def test_extracts_article_from_handwritten_layouts(spark, tree):
    pages = [
        f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<section id=comments><article><p>{CHATTER}"
        f"</article></section></article></main><aside><p>{CHATTER}</aside><footer>{CHATTER}</footer>",
        f"<body class=sidebar><div id=cookieBar>{CHATTER}</div><div class='wrap has-sidebar'><div class=x1>{ARTICLE_HTML}"
        f"</div><div class=sideBar><p>{CHATTER}</p></div></div><div class=user-comments><p>{CHATTER}</p></div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Made up in 2030. <a href=/t>Terms</a></table>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights are made up.</div>",
        f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<form><p>{CHATTER}<button>Send</button></form></article></form>",
        f"<article><header><h1>A made-up title</h1><p>By nobody</header><p>{FIRST}<div class=ad-slot>{CHATTER}</div>"
        f"<p>Short.<p hidden>{CHATTER}<p>{SECOND}<div style='display: none'>{CHATTER}</div>",
    ]
    assert extract_texts(spark, tree, pages) == [ARTICLE_TEXT] * len(pages)


def test_held_out_accuracy_and_use_of_neighbour_features(spark, tree):
    def collect_block_offsets(node):
        return (
            {
                FEATURES[node.feature][1],
                *collect_block_offsets(node.at_most),
                *collect_block_offsets(node.above),
            }
            if isinstance(node, Split)
            else ()
        )

    pages, expected_texts = zip(
        *generate_labelled_pages(spark, 1200, seed=1, tricky_share=0).collect()
    )
    texts = extract_texts(spark, tree, pages)
    # Without markup, a boilerplate notice between two paragraphs is indistinguishable from a third paragraph.
    for layout_index, min_accuracy in enumerate((0.99, 0.97, 0.85)):
        assert (
            overlap(texts[layout_index::3], expected_texts[layout_index::3])
            > min_accuracy
        )
    assert collect_block_offsets(tree) == {-1, 0, 1}


def test_text_and_link_features_outperform_markup_features(spark, tree, monkeypatch):
    pages, expected_texts = zip(*generate_labelled_pages(spark, 300, seed=1).collect())

    def compute_accuracy(features):
        monkeypatch.setattr(html_extraction, "FEATURES", features)
        return overlap(
            extract_texts(
                spark, fit_block_tree(generate_labelled_pages(spark, 600)), pages
            ),
            expected_texts,
        )

    markup_features = [
        feature for feature in FEATURES if feature[0] in ("furniture", "content")
    ]
    assert FEATURES[tree.feature] not in markup_features
    assert (
        compute_accuracy(
            [feature for feature in FEATURES if feature not in markup_features]
        )
        > compute_accuracy(markup_features) + 0.1
    )


def test_best_split_matches_brute_force():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (200, 4))
    labels = features @ rng.normal(size=4) + rng.normal(size=200) > 0

    def impurity(split):
        child_labels = [
            labels[(features[:, split[0]] <= split[1]) == is_left]
            for is_left in (True, False)
        ]
        return sum((child.sum() * (~child).sum()) ** 0.5 for child in child_labels)

    assert find_best_split(features, labels, 1) == min(
        ((feature, value + 0.5) for feature in range(4) for value in range(8)),
        key=impurity,
    )


def test_handles_edge_case_malformed_and_very_long_pages(spark, tree):
    cases = [
        (None, ""),
        ("", ""),
        (
            "<html><script>let a = '<p>no</p>'</script><style>p {}</style><!-- <p>no -->",
            "",
        ),
        (
            "<article><p>a &amp;lt; b&nbsp;&#x1F600;\n\t c<b>d</b>e 1 < 2</p></i></div>",
            "a &lt; b 😀 cde 1 < 2",
        ),
        (
            "<article><p>one<br>line<br> <br>two<![x]><p>two</article>",
            "one line\ntwo\ntwo",
        ),
        (f"<article><p>{VERY_LONG_TEXT}<p>End", f"{VERY_LONG_TEXT}\nEnd"),
        ("<article>" + "<div><b>" * 20_000 + "deep", "deep"),
        ("<article>" + "<p>row" * 20_000, "\n".join(["row"] * 20_000)),
        (FIRST, FIRST),
    ]
    assert extract_texts(spark, tree, [page for page, _ in cases * 2]) == [
        text for _, text in cases * 2
    ]


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "</", "<?", "<![", "<a b='", "<script>"]
)
def test_unterminated_markup_discards_remainder_without_hanging(opening):
    assert [block.text for block in text_blocks("<p>kept " + opening * 300_000)] == [
        "kept"
    ]


def test_decodes_character_references_of_any_length():
    assert list(tokens(f"&#{'0' * 5000}65;&#{'9' * 5000};&#x{'f' * 5000};")) == ["A��"]


def test_tag_boundaries_match_browser_parsing():
    page = """<A Title="1 > 0" id = 'x' id=y href=/>a<!-->b<svg a="/"/><TITLE><p></title ><script>"</p>"</SCRIPT>"""
    assert list(tokens(page)) == [
        StartTag("a", {"title": "1 > 0", "id": "x", "href": "/"}),
        "a",
        "b",
        *(StartTag("svg", {"a": "/"}), EndTag("svg")),
        *(StartTag("title", {}), EndTag("title")),
        *(StartTag("script", {}), EndTag("script")),
    ]


def test_word_counts_and_link_density():
    blocks = text_blocks(
        "<h2>One two</h2><p>three <a href=/>four five</a> <a name=x>six</a>"
    )
    assert [block[:4] for block in blocks] == [
        ("One two", 2, 0, 2),
        ("three four five six", 4, 0.5, 0),
    ]


def test_tree_fits_custom_labels_and_keeps_all_blocks_without_labels(spark):
    assert fit_tree(
        np.array([[0, 1], [0, 3], [0, 5]]), np.array([False, False, True]), 3, 1
    ) == (1, 4, False, True)
    rows = [
        ("<nav>keep</nav><p>drop", "keep"),
        ("<p>drop<nav>keep</nav><p>drop", "keep"),
        ("<p>x", None),
    ]
    labelled_df = make_df(spark, "html string, text string", rows)
    assert extract_texts(
        spark, fit_block_tree(labelled_df, min_leaf=1), ["<p>a<nav>b</nav>"]
    ) == ["b"]
    assert fit_block_tree(labelled_df.limit(0)) is True
