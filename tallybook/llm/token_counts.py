"""Exact token statistics computed in a single pass over the corpus.

Documents are aggregated by token count. A corpus of T tokens has at most sqrt(2T) + 1 distinct
lengths, so the histogram is small. Suffix sums over it give exact totals, quantiles and
truncation statistics without rescanning the text.
"""

import base64
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallybook.llm.tasks import apply_text_udf
from tallybook.operators.running import total, with_running_measures
from tallybook.workspace import materialize_with_metrics

# Pre-tokenization regex for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}")


class TokenCounter:
    """Counts tokens with a ``.tiktoken`` rank file, a ``tokenizers`` JSON file or a SentencePiece ``.model``.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: Path | str, split_pattern: str = SPLIT_PATTERN):
        self._kind = Path(path).suffix
        if self._kind not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"{path} is not a .tiktoken, .json or .model file")
        self._content = Path(path).read_bytes()
        self._split_pattern = split_pattern

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""
        return apply_text_udf(
            text, lambda texts: [len(self._encode(text)) for text in texts], pa.int64()
        )

    @cached_property
    def _encode(self) -> Callable[[str], Sequence]:
        if self._kind == ".model":
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._content
            ).encode
        if self._kind == ".json":
            tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: tokenizer.encode(text, add_special_tokens=False)
        return self._rank_encoder()

    def _rank_encoder(self) -> Callable[[str], list[int]]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self._split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(text: str) -> list[int]:
            if len(
                text
            ) < _LONG_WHITESPACE_LENGTH or not _LONG_WHITESPACE_PATTERN.search(text):
                return encoding.encode_ordinary(text)
            merge_only_encoding = tiktoken.Encoding(
                "merges", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            pieces = regex.findall(self._split_pattern, text)
            return [
                token
                for piece in pieces
                for token in merge_only_encoding.encode_ordinary(piece)
            ]

        return encode


def length_histogram(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return a histogram of document lengths, with one row per distinct token count ``n_tokens``.

    ``n_docs``          number of documents of exactly this length
    ``docs_at_least``   number of documents of at least this length; ``tokens_at_least`` is their token total
    ``tokens_kept``     tokens retained if every document is truncated to this length; ``tokens_lost`` is the rest
    ``quantile``        fraction of documents of at most this length
    ``total_docs``, ``total_tokens``

    Only ``text`` is read. Duplicate rows are counted, and null and empty texts have length 0.
    Empty input returns no rows.
    """
    lengths_df = docs.select(counter.count("text").alias("n_tokens"))
    bucket_tokens = col("n_tokens") * col("n_docs")
    counts_df, metrics = materialize_with_metrics(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs")),
        docs=F.sum("n_docs"),
        tokens=F.sum(bucket_tokens),
    )
    total_docs, total_tokens = (
        lit(metrics[name]).cast("bigint") for name in ("docs", "tokens")
    )
    suffix_sums = {
        "docs_at_least": total("n_docs"),
        "tokens_at_least": total(bucket_tokens),
    }
    tokens_lost = _tokens_over_limit(col("n_tokens"))
    return with_running_measures(
        counts_df.withColumn("shortness", -col("n_tokens")),
        [],
        ["shortness"],
        suffix_sums,
    ).select(
        "n_tokens",
        "n_docs",
        *suffix_sums,
        (total_tokens - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        ((total_docs - col("docs_at_least") + col("n_docs")) / total_docs).alias(
            "quantile"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``; no rows for an empty corpus."""
    limit = col("context_limit")
    is_truncated = col("n_tokens") > limit
    # The max picks the suffix sums at the shortest length above the limit, where they are largest.
    tokens_lost = F.max(when(is_truncated, _tokens_over_limit(limit)).otherwise(0))
    return (
        histogram.withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy("context_limit")
        .agg(
            F.max(when(is_truncated, col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose cumulative fraction reaches it."""
    return (
        histogram.withColumn(
            "share", explode(lit(list(probabilities)).cast("array<double>"))
        )
        .filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _tokens_over_limit(limit: Column) -> Column:
    return col("tokens_at_least") - limit * col("docs_at_least")
