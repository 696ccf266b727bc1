"""Extract the main text of web pages using shallow text features.

Follows Kohlschuetter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010). Each page is
parsed into a flat list of text blocks. A decision tree classifies each block as content or boilerplate from its word
count and link density, those of the adjacent blocks, and its position in the page. Markup hints provide two more
features, which the tree treats like any other. Pages are never shuffled.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

from tallybook.llm.decision_tree import Tree, predict, fit_tree
from tallybook.llm.html_blocks import Block, text_blocks
from tallybook.llm.tasks import apply_text_udf

# Each feature is a (field, offset) pair that refers to the current (0), previous (-1) or next (1) block.
FEATURES = (
    *product(("link_density", "words"), (0, -1, 1)),
    *product(
        (
            "container_share",
            "enclosed_share",
            "container_link_density",
            "heading_level",
            "side_of_title",
        ),
        [0],
    ),
    *product(("furniture", "content"), [0]),
)

_ARROW_TYPES = {str: pa.string(), float: pa.float64()}
_BLOCK_TYPE = pa.struct(
    {
        name: _ARROW_TYPES.get(field_type, pa.int32())
        for name, field_type in Block.__annotations__.items()
    }
)


def fit_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 14,
    min_leaf: int = 3,
) -> Tree:
    """Train the block classifier on pages with ``html`` and the expected main ``text``, one block per line.

    At most ``max_blocks`` blocks are sampled for training. Pages with null text are unlabelled and ignored.
    If there are no training blocks, the resulting tree keeps every block.
    """
    blocks, lines = col("blocks"), col("lines")

    def build_example(block: Column, place: Column) -> Column:
        is_main = array_contains(lines, block["text"]).cast("double")
        return struct(
            array(is_main, *_block_features(blocks, place)).alias("numbers"),
            block["text"].alias("text"),
        )

    examples_df = (
        labelled_df.filter("text IS NOT NULL")
        .select(
            _parse_blocks("html").alias("blocks"), split("text", "\n").alias("lines")
        )
        .select(inline(transform(blocks, build_example)))
        .select("numbers", xxhash64("text", "numbers").alias("draw"))
        .orderBy("draw")
        .limit(max_blocks)
    )
    training_data = np.array([row.numbers for row in examples_df.collect()]).reshape(
        -1, len(FEATURES) + 1
    )
    return fit_tree(training_data[:, 1:], training_data[:, 0] > 0, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's ``html``, one per line in document order.

    Rows are not deduplicated and pages are not truncated. Null or empty pages, and pages without main content, yield
    an empty string. Malformed markup is parsed leniently, and an unterminated tag or comment hides everything after
    it. A single ``<br>`` becomes a space and two in a row end a block. An existing ``text`` column is overwritten and
    all others are preserved. Empty input returns no rows.
    """
    blocks = col("text")
    content_blocks = F.filter(
        blocks, lambda _, place: predict(tree, _block_features(blocks, place))
    )
    return pages.withColumn("text", _parse_blocks("html")).withColumn(
        "text", array_join(content_blocks["text"], "\n")
    )


def _parse_blocks(html: str) -> Column:
    return apply_text_udf(
        html, lambda pages: list(map(text_blocks, pages)), pa.list_(_BLOCK_TYPE)
    )


def _block_features(blocks: Column, place: Column) -> list[Column]:
    """Return the features of the block at index ``place``. Features of out-of-range neighbours default to 0."""
    return [
        coalesce(get(blocks, place + offset)[name].cast("double"), lit(0.0))
        for name, offset in FEATURES
    ]
