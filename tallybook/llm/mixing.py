"""Mix the sources of a corpus to target weights using Pareto order sampling of whole documents.

1. A word budget is allocated to the sources by weight. Each source is capped at ``max_repeats`` times its size, and
   any excess is redistributed to the others.
2. Every document is repeated once for each time its whole source fits into the target. The remainder becomes an
   inclusion probability for one extra copy, proportional to the document's size or a custom preference. A probability
   of 1 guarantees the copy.
3. The remaining probabilities sum to the sample size. Each document draws a uniform u and is ranked by the odds of u
   divided by the odds of its inclusion probability, and the lowest ranks form the sample. See Rosén, "On sampling
   with probability proportional to size" (1997).

The result is one row of sampling parameters per source, from which each document's copy count can be computed
independently. No text is shuffled and only a few totals are collected, regardless of the number or size of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallybook.llm.lookups import materialize_lookup
from tallybook.operators.rows import join_lookup
from tallybook.operators.running import row_number, total, with_running_measures
from tallybook.workspace import materialize, materialize_with_metrics

_SOURCE_KEYS = ["source"]
# Decimal sums do not depend on summation order, so reruns produce identical results.
_DECIMAL_TYPE = "decimal(37,12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Budget and sampling settings. ``size`` and ``preference`` are SQL expressions over the document columns."""

    # Total budget, as a multiple of the corpus size.
    share: float = 1.5
    max_repeats: float = 2.0
    # Defaults to the number of words separated by ASCII whitespace. A token count column also works.
    size: str = r"regexp_count(text, r'\S+')"
    # The inclusion probability of an extra copy is proportional to this value. Defaults to the size.
    preference: str | None = None
    # The rank cutoff is adjusted if the sample misses its target by more than this fraction, e.g. in a small source.
    tolerance: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. ``sources`` holds source_size, target, whole_copies, level and last_rank per source."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    recipe: MixtureConfig

    def allocations(self) -> DataFrame:
        """Return doc_id, size, source_size, target, ``taken`` (in words), source, copies and ``chance`` per row."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
            "chance",
        )

    def report(self) -> DataFrame:
        """Return sampling statistics per source, computed from the materialized sizes without reading any text.

        ``taken`` includes repeats and ``seen`` excludes them. ``epochs`` is ``taken`` divided by the source size,
        ``miss`` is the relative deviation from the target and ``share`` is the source's fraction of the mixture.
        Each ratio is null when its denominator is 0.
        """
        source_stats, metrics = materialize_with_metrics(
            self.allocations()
            .groupBy("source", "source_size", "target")
            .agg(
                count("*").alias("documents"),
                count_if(col("copies") > 0).alias("documents_taken"),
                F.sum("taken").alias("taken"),
                F.sum(least("size", "taken")).alias("seen"),
            ),
            words=F.sum("taken"),
        )
        return source_stats.withColumns(
            {
                "epochs": try_divide("taken", "source_size"),
                "miss": try_divide("taken", "target") - 1,
                "share": try_divide("taken", lit(metrics["words"] or 0)),
            }
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per copy, with all columns and a 1-based ``copy_no`` added or replaced."""
        return (
            self._with_copies(
                self.docs.select(
                    *_sampling_columns(self.recipe), struct("*").alias("row")
                )
            )
            .filter("copies > 0")
            .select("row", explode(sequence(lit(1), "copies")).alias("copy_no"))
            .select(col("row").withField("copy_no", col("copy_no")).alias("row"))
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = expr("chance = 1 OR (rank <= last_rank) IS TRUE")
        copies = when(
            col("size") > 0, col("whole_copies") + is_sampled.cast("int")
        ).otherwise(0)
        return _with_pareto_rank(df, self.sources, self.recipe.seed).withColumn(
            "copies", copies
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Sample ``docs`` (``doc_id``, ``source``, ``text``) according to ``weights`` (``source``, ``weight``).

    Null is treated as a regular source. Duplicate weights for a source are summed, and sources without a weight are
    excluded. A size, weight or preference that is null or not a positive finite number counts as 0, so null and
    blank texts are never sampled. Documents are never split. A source misses its target by at most the tolerance
    plus half a document, unless too few of its documents have a positive preference.

    Rows with the same id (including null), size and preference tie in rank and are sampled together, as if they
    were one document. Other columns do not affect sampling. Empty input produces an empty mixture.
    """
    if min(config.share, config.max_repeats) <= 0 or config.tolerance < 0:
        raise ValueError(
            "share and max_repeats must be positive, and tolerance must not be negative"
        )
    sizes = materialize(docs.select(*_sampling_columns(config)))
    count_aggs = count("*").alias("rows"), F.sum("size").alias("words")
    preference_groups = materialize(
        sizes.groupBy("source", "preference").agg(*count_aggs)
    )
    designs = materialize(
        _compute_sampling_designs(
            preference_groups,
            _compute_source_targets(preference_groups, weights, config),
        )
    )

    candidates = (
        _with_pareto_rank(sizes, designs, config.seed)
        .filter("rank IS NOT NULL")
        .groupBy("source", "rank")
        .agg(*count_aggs)
    )
    running_totals = with_running_measures(
        materialize(candidates),
        _SOURCE_KEYS,
        ["rank"],
        {"place": total("rows"), "upto": total("words")},
    )
    excess = expr("upto - words / 2 - sample_words")
    tolerance_words = config.tolerance * col("target")
    rank_cutoffs = (
        join_lookup(running_totals, designs, _SOURCE_KEYS)
        .filter(
            excess
            <= when(col("place") <= col("sample_size"), tolerance_words).otherwise(
                -tolerance_words
            )
        )
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    sources = materialize_lookup(
        join_lookup(designs, rank_cutoffs, _SOURCE_KEYS),
        octet_length(concat_ws("", "source")),
    )
    return Mixture(docs, sizes, sources, config)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources, sorted by code point with nulls last."""
    sources = materialize(
        docs.select(isnull("source").alias("is_null"), "source").distinct()
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    numbered_sources = with_running_measures(
        sources, [], sources.columns, {"place": row_number()}
    )
    return numbered_sources.select(
        "source", lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    size = _clamp_non_negative(expr(config.size)).cast("bigint")
    preference = (
        _clamp_non_negative(expr(config.preference))
        if config.preference
        else size.cast("double")
    )
    return [
        col("doc_id"),
        col("source"),
        size.alias("size"),
        preference.alias("preference"),
    ]


def _clamp_non_negative(value: Column) -> Column:
    return greatest(value.try_cast(_DECIMAL_TYPE).cast("double"), lit(0.0))


def _compute_source_targets(
    preference_groups: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    source_weights = weights.groupBy("source").agg(
        F.sum(_clamp_non_negative(col("weight")).cast(_DECIMAL_TYPE)).alias("weight")
    )
    sources = preference_groups.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        expr("sum(if(preference > 0, words, 0)) AS preferred_words"),
    )
    sources, totals = materialize_with_metrics(
        join_lookup(sources, source_weights, _SOURCE_KEYS).fillna({"weight": 0}),
        corpus=F.sum("source_size"),
        weighted=expr("sum(if(weight > 0, source_size, 0))"),
    )
    # Work in units of ``max_repeats`` words, so that a source's capacity equals its size.
    spare_capacity = (totals["weighted"] or 0) - (
        totals["corpus"] or 0
    ) * config.share / config.max_repeats
    buckets = sources.withColumns(
        {"words": col("source_size"), "spare": lit(spare_capacity)}
    )
    level = _solve_water_filling(buckets, [], "source").first().level or 0.0
    return sources.withColumn(
        "target", config.max_repeats * least(level * col("weight"), "source_size")
    )


def _compute_sampling_designs(
    preference_groups: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute each source's whole copies, sample size and ``level`` (inclusion probability per unit of preference)."""
    targets = targets.withColumn(
        "whole_copies", floor(col("target") / greatest("source_size", lit(1)))
    )
    remainders = targets.withColumn(
        "rest", expr("target - whole_copies * source_size")
    ).filter("rest > 0")
    buckets = join_lookup(
        preference_groups,
        remainders.selectExpr("source", "preferred_words - rest AS spare"),
        _SOURCE_KEYS,
        "inner",
    )
    buckets = buckets.withColumn(
        "weight", expr("preference * words").cast(_DECIMAL_TYPE)
    )
    is_uncapped = col("chance") < 1
    sample_sizes = (
        join_lookup(
            preference_groups,
            _solve_water_filling(buckets, _SOURCE_KEYS, "preference"),
            _SOURCE_KEYS,
        )
        .withColumn("chance", _inclusion_probability())
        .groupBy("source", "level")
        .agg(
            *(
                F.sum(
                    when(is_uncapped, col("chance") * col(c)).cast(_DECIMAL_TYPE)
                ).alias(c)
                for c in ("rows", "words")
            )
        )
        .selectExpr(
            "source",
            "level",
            "bigint(round(rows)) AS sample_size",
            "double(words) AS sample_words",
        )
    )
    return join_lookup(
        targets.select("source", "source_size", "target", "whole_copies"),
        sample_sizes,
        _SOURCE_KEYS,
    )


def _solve_water_filling(
    buckets: DataFrame, keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Solve for the ``level`` that leaves ``spare`` words unallocated in each group.

    Each bucket contributes level * weight, capped at its ``words``. The uncapped buckets are those with the lowest
    weight per word. Every candidate number of uncapped buckets gives a lower bound on the true level, so a single
    running sum replaces iterative redistribution.
    """
    buckets = buckets.filter("weight > 0 AND words > 0").withColumn(
        "demand", expr("double(weight) / words")
    )
    running_sums = {"open_words": total("words"), "open_weight": total("weight")}
    level = expr("max((open_words - spare) / double(open_weight)) AS level")
    return (
        with_running_measures(buckets, keys, ["demand", tiebreak_col], running_sums)
        .groupBy(*keys)
        .agg(level)
    )


def _inclusion_probability() -> Column:
    return expr("least(1D, greatest(0D, level * preference))")


def _with_pareto_rank(df: DataFrame, designs: DataFrame, seed: int) -> DataFrame:
    """Join the source's sampling design and add ``chance`` and the Pareto ``rank`` (null if ``chance`` is 0 or 1)."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    probability = col("chance")
    rank = when(
        (probability > 0) & (probability < 1),
        (uniform / (1 - uniform)) / (probability / (1 - probability)),
    )
    return (
        join_lookup(df, designs, _SOURCE_KEYS)
        .withColumn("chance", _inclusion_probability())
        .withColumn("rank", rank)
    )
