"""K-means segmentation of ledgers by spending profile."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    transform,
)

from tallybook.functions.money import null_to_zero, safe_divide, pad_missing_codes
from tallybook.models.profiles import build_spending_profiles
from tallybook.operators.statements import collect_distinct_codes
from tallybook.workspace import materialize, run_concurrently


class SegmentationResult(NamedTuple):
    """Each ledger's segment assignment and each segment's mean spending profile."""

    members: DataFrame  # ledger_id, spent, segment, distance
    mean_profiles: DataFrame  # segment, ledger_count, subject_code, share


def segment_ledgers(
    postings: DataFrame, num_segments: int = 6, restarts: int = 3
) -> SegmentationResult:
    """Cluster ledgers by each expense account's share of their total spending.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``restarts`` runs is used.
    ``distance`` is the Euclidean distance from a ledger's shares to its segment's centroid.
    """
    profiles = materialize(build_spending_profiles(postings))
    codes = collect_distinct_codes(
        profiles.select(explode("codes").alias("subject_code"))
    )
    all_codes = lit(codes).cast("array<string>")
    spending = sort_array(pad_missing_codes(col("codes"), col("amounts"), all_codes))
    shares = transform(
        spending, lambda account: safe_divide(null_to_zero(account["amount"]), "spent")
    )
    features = materialize(
        profiles.select("ledger_id", "spent", shares.alias("shares"))
    )
    features = features.withColumn("features", array_to_vector("shares"))
    assignments = (
        _fit_best_model(features, num_segments, restarts).transform(features)
        if codes
        else features.withColumn("segment", lit(0))
    )

    centroids = materialize(
        assignments.groupBy("segment").agg(
            count("*").alias("ledger_count"),
            vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
        )
    )
    distance = expr(
        "sqrt(aggregate(zip_with(shares, mean, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"
    )
    # Safe to broadcast: there are at most ``num_segments`` centroids.
    members = assignments.join(broadcast(centroids), "segment").select(
        "ledger_id", "spent", "segment", distance.alias("distance")
    )
    account_shares = explode(map_from_arrays(all_codes, "mean")).alias(
        "subject_code", "share"
    )
    return SegmentationResult(
        members, centroids.select("segment", "ledger_count", account_shares)
    )


def _fit_best_model(
    features: DataFrame, num_segments: int, restarts: int
) -> KMeansModel:
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        features.sparkSession,
        *(
            lambda estimator=estimator: estimator.fit(features)
            for estimator in estimators
        )
    )
    return min(models, key=lambda model: model.summary.trainingCost)
