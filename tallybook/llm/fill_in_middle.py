"""Fill-in-the-middle (FIM) transformation of training texts, and its inverse.

Follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each text is split at
two random unit boundaries, and the middle segment is moved to the end.

To locate a split point, the text's bytes are divided into fixed-size blocks, and a Fenwick tree stores the number of
units and code points that start in each block. Descending the tree yields the block containing the split point and
the number of code points before it, so only that block has to be scanned. Sampling, reordering and restoring are
implemented in Spark SQL and require no shuffle.
"""

import string
from dataclasses import astuple, dataclass
from enum import Enum, auto
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from tallybook.llm.fenwick import FenwickForest
from tallybook.llm.tasks import apply_row_udf, sanitize_text
from tallybook.llm.words import lengths_to_offsets

BLOCK_BYTES = 128

_SPLIT_POINTS_TYPE = pa.struct(
    {"n_units": pa.int64(), "first": pa.int32(), "second": pa.int32()}
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class SplitUnit(Enum):
    """The granularity at which a text can be split."""

    CODE_POINT = auto()
    # A run of ASCII letters, or any other single code point.
    WORD = auto()
    # A line including its trailing line feed. Suitable for source code.
    LINE = auto()

    def continues(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a new code point would continue the previous unit."""
        if self is SplitUnit.LINE:
            return np.roll(text_bytes != ord("\n"), 1)
        is_word_char = _IS_LETTER.take(text_bytes) & (self is SplitUnit.WORD)
        return is_word_char & np.roll(is_word_char, 1)


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three segments.

    They must not overlap, or a sentinel and its adjacent text could form another sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        token_suffixes = [
            token[start:] for token in tokens for start in range(1, len(token))
        ]
        if any(a in b for a, b in permutations(tokens, 2)) or any(
            a.startswith(b) for a, b in product(tokens, token_suffixes)
        ):
            raise ValueError(f"the sentinels {tokens} overlap")


def fill_in_middle(
    docs: DataFrame,
    fim_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    unit: SplitUnit = SplitUnit.WORD,
) -> DataFrame:
    """Apply the FIM transformation, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Both split points fall on ``unit`` boundaries, and lengths are in code points. ``fim_percent`` of the texts are
    transformed: ``spm_percent`` of those to suffix-prefix-middle order ("spm") and the rest to prefix-suffix-middle
    order ("psm"). The others stay "plain" with null lengths, as do empty texts and texts that contain a sentinel.
    Null text is treated as empty.

    Random values are derived from the SHA-256 of the seed and ``doc_id``, with a null id treated as an empty string,
    so results are deterministic across reruns and duplicate rows. If the split points coincide, the middle is empty.
    Texts are never truncated, and empty input returns no rows. Existing columns with the five names above are
    overwritten and all others are preserved.
    """
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    rand_split_a, rand_split_b, rand_fim, rand_spm = (
        conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("bigint") for n in range(4)
    )
    text = sanitize_text("text")
    is_plain = reduce(
        or_,
        map(text.contains, astuple(sentinels)),
        (rand_fim % 100 >= fim_percent) | (text == ""),
    )
    split_points_df = docs.withColumns(
        {
            "output": apply_row_udf(
                lambda batch: _find_split_points(batch, unit),
                _SPLIT_POINTS_TYPE,
                one=rand_split_a,
                other=rand_split_b,
            ),
            "form": when(is_plain, "plain")
            .when(rand_spm % 100 < spm_percent, "spm")
            .otherwise("psm"),
        }
    )

    form = col("form")
    middle_start = col("output.first")
    middle_end = col("output.second")
    prefix = concat(lit(sentinels.prefix), left(text, middle_start))
    middle = concat(
        lit(sentinels.middle), substr(text, middle_start + 1, middle_end - middle_start)
    )
    suffix = concat(lit(sentinels.suffix), substr(text, middle_end + 1))
    context = when(form == "psm", concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    return split_points_df.withColumns(
        {
            "output": when(form == "plain", text).otherwise(concat(context, middle)),
            "n_units": col("output.n_units"),
            "prefix_chars": when(form != "plain", middle_start).cast("bigint"),
            "middle_chars": when(form != "plain", middle_end - middle_start).cast(
                "bigint"
            ),
        }
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns produced by ``fill_in_middle``."""

    def extract_segment(start_token: str, end_token: str | None = None) -> Column:
        remainder = substring_index(output, start_token, -1)
        return substring_index(remainder, end_token, 1) if end_token else remainder

    prefix, suffix, middle = astuple(sentinels)
    return (
        when(
            form == "psm",
            concat(
                extract_segment(prefix, suffix),
                extract_segment(middle),
                extract_segment(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_segment(prefix, middle),
                extract_segment(middle),
                extract_segment(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _find_split_points(batch: pa.RecordBatch, unit: SplitUnit) -> pa.Array:
    index = _UnitIndex(batch["text"], unit)
    unit_offsets = np.sort(
        [batch[column].to_numpy() % (index.n_units + 1) for column in ("one", "other")],
        axis=0,
    )
    char_offsets = (
        index.code_points_in(unit_counts).astype(np.int32)
        for unit_counts in unit_offsets
    )
    return pa.StructArray.from_arrays(
        [index.n_units, *char_offsets], type=_SPLIT_POINTS_TYPE
    )


class _UnitIndex:
    """A block-level index of unit and code point counts for a batch of texts, with one Fenwick tree per text."""

    def __init__(self, texts: pa.Array, unit: SplitUnit):
        lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(lengths)
        # Pad the buffer so that a full block can be read even if it starts after the last text.
        encoded = [*texts.cast(pa.large_binary()).to_pylist(), bytes(2 * BLOCK_BYTES)]
        text_bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self._starts_point = text_bytes & 0xC0 != 0x80
        self._starts_unit = self._starts_point & ~unit.continues(text_bytes)
        self._starts_unit[self._offsets] = True

        n_blocks = -(-lengths // BLOCK_BYTES)
        shifts = self._offsets - BLOCK_BYTES * lengths_to_offsets(n_blocks)
        block_offsets = np.append(
            BLOCK_BYTES * np.arange(n_blocks.sum()) + np.repeat(shifts[:-1], n_blocks),
            self._offsets[-1],
        )
        counts = [
            np.add.reduceat(mask, block_offsets, dtype=np.int32)
            for mask in (self._starts_unit, self._starts_point)
        ]
        self._trees = FenwickForest(np.column_stack(counts)[:-1], n_blocks)
        self.n_units = self._trees.totals()[:, 0]

    def code_points_in(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``unit_counts[i]`` units of each text ``i``."""
        block_indices, prefix_sums = self._trees.descend(unit_counts)
        positions = (self._offsets[:-1] + BLOCK_BYTES * block_indices)[
            :, None
        ] + np.arange(BLOCK_BYTES)
        is_before_split = (
            self._starts_unit[positions].cumsum(axis=1)
            <= (unit_counts - prefix_sums[:, 0])[:, None]
        )
        return prefix_sums[:, 1] + (
            self._starts_point[positions]
            & is_before_split
            & (positions < self._offsets[1:, None])
        ).sum(axis=1)
