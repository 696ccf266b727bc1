"""Detect credentials in text, including multi-part credentials whose parts are only sensitive together.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates, such as an
access key or a long token, are always reported. Weak ones, such as a user name, a short password or a host, are
reported only if an interval join finds a complementary part nearby in the same scope: a secret for an identifier
or endpoint, and vice versa. Scopes are delimited by blank lines and ``[section]`` headings.

Implemented entirely in Spark SQL. Only candidate positions are shuffled, never the texts.
"""

from codecs import BOM_UTF32_BE
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallybook.llm.lookups import materialize_lookup
from tallybook.operators.rows import join_lookup
from tallybook.workspace import materialize

MAX_PAIR_DISTANCE = 200


class SecretRule(NamedTuple):
    """A detection rule. The span is what ``value`` matches after ``lead``; neither may contain a capturing group.

    Matches are leftmost and non-overlapping. Spans shorter than ``min_length`` are dropped after matching.
    Every match must contain one of the literals in ``needs_one_of``, which serve as a cheap prefilter.
    """

    name: str
    role: str
    lead: str
    value: str
    needs_one_of: tuple[str, ...] = ("",)
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT
_SECRET_VALUE = r"[A-Za-z0-9+/_.=-]+"
# A comma, semicolon or ampersand is part of a password unless it is trailing or followed by another setting.
_PASSWORD_REST = r"""(?:[^\s"',;&]++|[,;&](?=[^\s"'])(?![\w.-]{1,64}+[:=]))++"""
_ANY_PASSWORD = r"""(?=[^\s"',;&]{4})""" + _PASSWORD_REST
_LONG_VALUE_PREFIX = r"[A-Za-z0-9+/_.=-]{12,}+"
_QUOTED_VALUES = [
    rf"(?<={quote}){_LONG_VALUE_PREFIX}[^{quote}\r\n]{{1,256}}+(?={quote})"
    for quote in "\"'"
]
_PASSPHRASE_NAME = (
    r"(?i:pwd|pass(?:phrase)?|(?:secret|access|private)_?key)" + _ASSIGNMENT
)
_USER_NAME = (
    r"(?i:user(?:_?name|_?id)?|login|uid|(?:client|account|key)_?id)" + _ASSIGNMENT
)
_HOST_NAME = r"(?i:host(?:name)?|server|endpoint)" + _ASSIGNMENT
_BASE64_40_CHARS = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))"
_MIXED_CASE = r"(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])"
_PORT = r"(?::[0-9]{1,5})?"
_ASSIGNMENT_OPERATORS = (":", "=")

BASE_RULES = (
    SecretRule(
        "assign",
        "secret",
        _SECRET_NAME,
        _SECRET_VALUE,
        _ASSIGNMENT_OPERATORS,
        min_length=12,
    ),
    SecretRule("access", "identifier", "", r"AKIA[A-Z0-9]{14,}", ("AKIA",)),
    SecretRule("hex", "secret", "", r"[0-9a-f]{16,}"),
)
# An assigned secret may continue with characters outside the usual key alphabet, and that suffix is sensitive too.
_FULL_VALUE = "|".join([*_QUOTED_VALUES, _LONG_VALUE_PREFIX + _PASSWORD_REST])
# Consume values without such a suffix with an empty span, so that key names inside them do not each trigger a rescan.
_FULL_VALUE_PREFIX = f"{_SECRET_NAME}(?:(?!{_FULL_VALUE}){_LONG_VALUE_PREFIX})?+"
STRONG_RULES = (
    *BASE_RULES,
    SecretRule(
        "whole_value",
        "secret",
        _FULL_VALUE_PREFIX,
        f"(?:{_FULL_VALUE})?",
        _ASSIGNMENT_OPERATORS,
    ),
)
WEAK_RULES = (
    SecretRule(
        "short_secret",
        "secret",
        _SECRET_NAME + r"(?![A-Za-z0-9+/_.=-]{12})",
        _ANY_PASSWORD,
        _ASSIGNMENT_OPERATORS,
    ),
    SecretRule(
        "passphrase", "secret", _PASSPHRASE_NAME, _ANY_PASSWORD, _ASSIGNMENT_OPERATORS
    ),
    SecretRule("bare_key", "secret", _BASE64_40_CHARS + _MIXED_CASE, r"[A-Za-z0-9+/]+"),
    SecretRule(
        "url_password",
        "secret",
        r"://[^\s:/@]{1,128}:",
        r"[^\s/@]{1,256}(?=@)",
        ("://",),
    ),
    SecretRule(
        "user", "identifier", _USER_NAME, r"[A-Za-z0-9@_.+-]{2,}", _ASSIGNMENT_OPERATORS
    ),
    SecretRule(
        "session_key", "identifier", "", r"ASIA[A-Z0-9]{16}(?![A-Z0-9])", ("ASIA",)
    ),
    SecretRule(
        "url",
        "endpoint",
        r"://(?:[^\s/@]{1,400}@)?",
        r"[A-Za-z0-9.-]*[A-Za-z0-9]" + _PORT,
        ("://",),
    ),
    SecretRule(
        "host",
        "endpoint",
        _HOST_NAME,
        r"[A-Za-z0-9.-]++(?!://)" + _PORT,
        _ASSIGNMENT_OPERATORS,
    ),
)
_SCOPE_BREAK = SecretRule(
    "break", "break", "", r"\n[\t\r\x20]*+(?=\n|\[[^\]\n]{1,80}\])"
)
_ALL_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_BREAK)

_JOIN_KEYS = ["doc_id", "text_hash"]
_WIDE_CHARSET, _WIDE_BYTES = "UTF-32", 4


def find_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a ``spans`` column with each row's findings, sorted by start offset and then by rule order.

    A span has a ``start`` and an exclusive ``end`` as 0-based code point offsets, a ``kind``, ``role``, ``is_strong``
    and ``partner``: the start of the nearest complementary part within ``max_distance`` characters (the earlier one
    on ties), or null. ``match_start`` is the start of the full match, including any prefix such as ``token=``.
    Texts are scanned in full, and null is treated as empty. Rows with null or duplicate ids
    each get the spans of their own text. An existing ``spans`` column is replaced and all others are preserved.
    Empty input returns no rows.
    """
    candidates_df = materialize(_parts(docs))
    span = struct(
        "kind", "start", "end", "role", "is_strong", "partner", "match_start"
    ).alias("span")
    findings_df = (
        _join_nearby_candidates(candidates_df, max_distance)
        .filter("is_strong OR partner IS NOT NULL")
        .groupBy(*_JOIN_KEYS)
        .agg(
            sort_array(collect_list(struct("start", "kind_no", span)))["span"].alias(
                "spans"
            )
        )
    )
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        join_lookup(
            keyed_df, materialize_lookup(findings_df, 96 * size("spans")), _JOIN_KEYS
        )
        .select(col("row").withField("spans", coalesce("spans", array())).alias("row"))
        .select("row.*")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_distance: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Replace each run of adjacent or overlapping spans in ``text`` with the placeholder, keeping all rows and columns.

    Texts without findings, including nulls, are unchanged. In redacted texts, invalid bytes become U+FFFD.
    """
    scanned_df = find_secrets(
        docs.select("doc_id", "text", struct("*").alias("original")), max_distance
    )
    valid_text = make_valid_utf8("text")
    # With starts and ends sorted separately, no span covers the range between an end and a later next start.
    ends = array_prepend(sort_array("spans.end"), 0)
    starts = array_append("spans.start", length(valid_text))
    num_spans = size("spans")
    gaps = F.filter(
        arrays_zip(ends.alias("first"), starts.alias("stop")),
        lambda gap, i: (gap["first"] < gap["stop"]) | (i == 0) | (i == num_spans),
    )
    redacted_text = when(
        num_spans > 0, array_join(_extract_substrings(valid_text, gaps), placeholder)
    ).otherwise(col("text"))
    return scanned_df.select(
        col("original").withField("text", redacted_text).alias("row")
    ).select("row.*")


def expand_base_spans(spans: Column) -> Column:
    """Expand spans from ``BASE_RULES`` to their full match, so that an assignment includes its key name.

    The result is re-sorted by start offset and then by rule order.
    """
    rule_names = lit([rule.name for rule in _ALL_RULES])

    def expand_with_sort_key(span: Column) -> Column:
        rank = array_position(rule_names, span["kind"])
        start = when(rank <= len(BASE_RULES), span["match_start"]).otherwise(
            span["start"]
        )
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            span.withField("start", start).alias("span"),
        )

    return sort_array(transform(spans, expand_with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _extract_substrings(text: Column, ranges: Column) -> Column:
    """Extract the substring for each code point range ``[first, stop)``.

    Indexing into UTF-8 requires a scan from the start, which is quadratic over many ranges, so the text is
    sliced in a fixed-width encoding instead.
    """

    def extract_range(encoded: Column, bounds: Column) -> Column:
        sliced = substr(
            encoded,
            _WIDE_BYTES * bounds["first"] + 1,
            _WIDE_BYTES * (bounds["stop"] - bounds["first"]),
        )
        # Prepend a byte order mark so that decoding does not strip a leading U+FEFF from the substring.
        return decode(concat(lit(BOM_UTF32_BE), sliced), _WIDE_CHARSET)

    encoded_once = array(encode(text, _WIDE_CHARSET))
    return transform(
        encoded_once,
        lambda encoded: transform(
            ranges, lambda bounds: extract_range(encoded, bounds)
        ),
    )[0]


def _parts(docs: DataFrame) -> DataFrame:
    """Return one row per candidate with its kind, span and scope.

    Spark's regex functions do not return match offsets. A text alternates between gaps and matches, so a
    running sum of their lengths gives the end offset of each match.
    """
    doc_window = Window.partitionBy(*_JOIN_KEYS)
    rule_attributes = array(*(_rule_attributes(rule) for rule in _ALL_RULES))
    candidates = concat(
        *(_find_rule_matches(rule) for rule in (*STRONG_RULES, *WEAK_RULES))
    )
    candidates_with_breaks = transform(
        array(candidates),
        lambda matches: when(
            size(matches) > 0, concat(matches, _find_rule_matches(_SCOPE_BREAK))
        ),
    )[0]
    return (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            make_valid_utf8("text").alias("text"),
        )
        .select(*_JOIN_KEYS, inline(candidates_with_breaks))
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*_JOIN_KEYS, "kind_no").orderBy("place")
            ),
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "traits": rule_attributes[col("kind_no")],
            }
        )
        .selectExpr(
            *_JOIN_KEYS,
            "kind_no",
            "start",
            "end",
            "end - match_length AS match_start",
            "traits.*",
        )
        .filter("end - start >= min_length")
        .withColumn(
            "scope",
            count_if(col("role") == _SCOPE_BREAK.role).over(
                doc_window.orderBy("start")
            ),
        )
        .filter(col("role") != _SCOPE_BREAK.role)
    )


def _rule_attributes(rule: SecretRule) -> Column:
    attributes = {
        "kind": rule.name,
        "role": rule.role,
        "is_strong": rule in STRONG_RULES,
        "min_length": rule.min_length,
    }
    return struct(*(lit(value).alias(name) for name, value in attributes.items()))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in order, each with its span length and end offset relative to the previous match's end."""
    pattern = f"{rule.lead}({rule.value})"
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", lit(pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(pattern), 1).alias("value"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, i: struct(
            lit(_ALL_RULES.index(rule)).alias("kind_no"),
            i.alias("place"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["value"]).alias("length"),
            length(segment["whole"]).alias("match_length"),
        ),
    )
    may_match = reduce(or_, map(col("text").contains, rule.needs_one_of))
    return when(may_match & col("text").rlike(pattern), matches).otherwise(array())


def _join_nearby_candidates(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Find each candidate's nearest complementary part with a binned interval join.

    Bins are ``max_distance`` characters wide, so each holds few candidates regardless of text length.
    """

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            floor(bound / max(max_distance, 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return candidates_df.withColumn("bin", explode(sequence(first_bin, last_bin)))

    join_keys = [*_JOIN_KEYS, "scope", "bin", "seeks_secret"]
    probe_df = explode_bins(max_distance).withColumn(
        "seeks_secret", col("role") != "secret"
    )
    partners_df = (
        explode_bins(0)
        .withColumn("seeks_secret", col("role") == "secret")
        .selectExpr(*join_keys, "start AS other_start", "end AS other_end")
    )
    distance = greatest(
        col("other_start") - col("end"), col("start") - col("other_end")
    )
    nearest_start = F.min(when(distance.isNotNull(), struct(distance, "other_start")))[
        "other_start"
    ]
    return (
        join_lookup(
            probe_df, partners_df, join_keys, where=distance.between(0, max_distance)
        )
        .groupBy(
            *_JOIN_KEYS,
            "kind_no",
            "kind",
            "start",
            "end",
            "role",
            "is_strong",
            "match_start",
        )
        .agg(nearest_start.alias("partner"))
    )
