"""Predict the expense account for a line.

Each line yields several features, from specific (this payee in this ledger) to general (any
expense). The model is a lookup table of the most frequent account for each feature seen in training,
and the line's highest-confidence feature determines the prediction. Training is an aggregation and
scoring is a join, so the model stays distributed and scales with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, min_by, struct

from tallybook.functions.money import null_to_zero
from tallybook.functions.remarks import payee
from tallybook.operators.journal import POSTING_KEY
from tallybook.operators.rows import join_lookup

_FEATURE_KEY = ["kind", "scope", "clue"]


def train(spending: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Compute each feature's ``suggested_code`` and ``confidence``, adding ``smoothing`` to the denominator."""
    return (
        _extract_features(spending)
        .groupBy(*_FEATURE_KEY, "subject_code")
        .agg(count("*").alias("seen"))
        .groupBy(*_FEATURE_KEY)
        .agg(
            min_by("subject_code", struct(-col("seen"), "subject_code")).alias(
                "suggested_code"
            ),
            (F.max("seen") / (F.sum("seen") + smoothing)).alias("confidence"),
        )
    )


def suggest(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return one suggestion per ledger and posting number, using only the line's ledger, remarks and amount."""
    suggestion = struct("confidence", "suggested_code")
    # Every line has this feature, so it would be a hot key and skew the join. Apply it as a scalar instead.
    is_global_prior = expr("kind = 'any' AND scope IS NULL")
    fallback = model.filter(is_global_prior).agg(F.max(suggestion)).scalar()
    return (
        join_lookup(
            _extract_features(lines.select(*POSTING_KEY, "remarks", "amount")).filter(
                ~is_global_prior
            ),
            model,
            _FEATURE_KEY,
        )
        .groupBy(*POSTING_KEY)
        .agg(F.max(suggestion).alias("best"))
        .withColumn("best", greatest("best", fallback))
        .select(
            *POSTING_KEY,
            "best.suggested_code",
            null_to_zero("best.confidence").alias("confidence")
        )
    )


def _extract_features(lines: DataFrame) -> DataFrame:
    """Return one row per line and feature. ``scope`` is the ledger the feature applies to, or null if global."""
    features = expr("""stack(7,
            'payee',      ledger_id, payee,
            'payee',      NULL,      payee,
            'first_word', NULL,      substring_index(payee, ' ', 1),
            'last_word',  NULL,      substring_index(payee, ' ', -1),
            'amount',     ledger_id, string(amount),
            'any',        ledger_id, '',
            'any',        NULL,      ''
        )""")
    return (
        lines.withColumn("payee", payee())
        .select("*", features.alias(*_FEATURE_KEY))
        .filter("clue IS NOT NULL")
    )
