"""Evaluate models on held-out data, against exact results, or on synthetic postings with injected patterns."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tallybook.models import (
    anomalies,
    association,
    forecast,
    peers,
    segments,
    suggestions,
    trends,
)
from tallybook.plans import learning
from tallybook.plans.sql import load_query
from tallybook.sources.tables import POSTINGS
from tests.builders import books, entry
from tests.comparing import assert_same_rows, run_sql


def build_spending_matrix(postings) -> pd.DataFrame:
    spending = (
        postings.where("subject_code LIKE '5%' AND amount > 0").toArrow().to_pandas()
    )
    return spending.pivot_table(
        "amount", "ledger_id", "subject_code", "sum", fill_value=0
    ).astype(float)


def compute_peer_precision(neighbors, postings) -> float:
    matrix = build_spending_matrix(postings)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    k = min(5, len(matrix) - 1)
    neighbors = neighbors.toArrow().to_pandas().sort_values("place")
    assert set(neighbors.ledger_id) == set(matrix.index)
    hits = 0
    for ledger, rows in neighbors.groupby("ledger_id"):
        exact_similarities = similarities[ledger].drop(ledger)
        assert list(rows.place) == list(range(1, k + 1))
        assert rows.peer_id.is_unique and rows.similarity.is_monotonic_decreasing
        assert np.allclose(
            rows.similarity, exact_similarities[rows.peer_id], rtol=0, atol=1e-9
        )
        hits += (rows.similarity >= exact_similarities.nlargest(k).min() - 1e-9).sum()
    return hits / len(neighbors)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_peers_match_exact_nearest_neighbors_on_realistic_data(spark, request, tables):
    postings = POSTINGS.read(spark, request.getfixturevalue(tables))
    assert compute_peer_precision(peers.similar_ledgers(postings), postings) == 1


def test_peer_search_is_exact_and_prunes_most_cells_at_scale(spark, monkeypatch):
    rng = np.random.default_rng(4)
    profiles = rng.dirichlet(np.full(12, 0.4), 30)[rng.integers(30, size=3000)]
    amounts = (
        (1000 * profiles * rng.lognormal(0, 0.3, profiles.shape)).astype(int).tolist()
    )
    codes = [str(500 + i) for i in range(12)]
    postings = books(
        spark,
        *(
            entry(1, "2030-01-01", *zip(codes, row), ledger=i)
            for i, row in enumerate(amounts)
        ),
    )
    original_search = peers._search_cells
    probe_dfs = []
    monkeypatch.setattr(
        peers,
        "_search_cells",
        lambda df, *args: original_search(probe_dfs.append(df) or df, *args),
    )

    assert compute_peer_precision(peers.similar_ledgers(postings), postings) == 1
    cell_count = probe_dfs[0].select("cell").distinct().count()
    assert (
        cell_count > 50
        and sum(df.count() for df in probe_dfs) < len(amounts) * cell_count / 5
    )


def test_peer_search_handles_identical_profiles_in_multi_block_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(peers, "BLOCK_ROWS", 4)
    identical = [
        entry(1, "2030-01-01", ("500", 3 * ledger), ledger=ledger)
        for ledger in range(1, 30)
    ]
    distinct = [
        entry(1, "2030-01-01", ("500", 10), ("523", ledger - 29), ledger=ledger)
        for ledger in range(30, 50)
    ]
    postings = books(spark, *identical, *distinct)
    assert compute_peer_precision(peers.similar_ledgers(postings), postings) == 1


def test_peer_search_returns_all_other_ledgers_when_fewer_than_k(spark, awkward_dir):
    assert (
        compute_peer_precision(
            learning.similar_ledgers(spark, awkward_dir),
            POSTINGS.read(spark, awkward_dir),
        )
        == 1
    )


def test_segments_are_compact_and_centroids_are_saved(spark, large_dir, tmp_path):
    members = (
        learning.ledger_segments(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("ledger_id")
    )
    matrix = build_spending_matrix(POSTINGS.read(spark, large_dir))
    members = members.loc[matrix.index]
    shares = matrix.div(matrix.sum(axis=1), axis=0)
    centroids = shares.groupby(members.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (members.spent == matrix.sum(axis=1)).all()
    assert np.allclose(
        members.distance,
        distances[np.arange(len(members)), members.segment],
        rtol=0,
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.98
    assert (members.distance**2).sum() <= 0.35 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    saved = pd.read_parquet(tmp_path / "mean_profiles").pivot(
        index="segment", columns="subject_code", values="share"
    )
    assert np.allclose(saved, centroids)


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    postings = books(
        spark,
        *(entry(1, "2030-01-01", ("500", ledger), ledger=ledger) for ledger in (1, 2)),
    )
    members = segments.segment_ledgers(postings, restarts=1).members
    assert_same_rows(members, [(1, 1, 0, 0.0), (2, 2, 0, 0.0)])


def test_suggestions_outperform_most_frequent_account_per_payee_baseline(
    spark, large_dir
):
    spending = run_sql(
        f"FROM ({load_query('described_postings')}) WHERE digit = '5' AND amount > 0",
        large_dir,
    )
    spending = spending.to_pandas()
    is_held_out = spending.year_month.isin(sorted(spending.year_month.unique())[-3:])
    training = spending[~is_held_out]
    held_out = spending[is_held_out]
    mode_by_payee = training.groupby("payee").subject_code.agg(
        lambda codes: codes.mode()[0]
    )
    baseline = held_out.payee.map(mode_by_payee).fillna(training.subject_code.mode()[0])

    predictions = learning.suggest_account(spark, large_dir).toArrow().to_pandas()
    is_correct = predictions.suggested_code == predictions.actual_code
    assert len(predictions) == len(held_out)
    assert (
        predictions.confidence.between(0, 1).all()
        and predictions.suggested_code.isin(training.subject_code).all()
    )
    assert is_correct.mean() > (baseline == held_out.subject_code).mean()
    assert (
        is_correct[predictions.confidence > 0.8].mean()
        > is_correct[predictions.confidence <= 0.8].mean()
    )


def test_suggestions_fall_back_to_less_specific_features(spark):
    history = [("Alder bakery 01", "500")] * 3 + [("Town rail 01", "523")] * 4
    train_df = books(
        spark,
        *(
            entry(i, "2030-01-01", (code, i + 1), remarks=text)
            for i, (text, code) in enumerate(history)
        ),
    )
    texts = ["ALDER BAKERY02", "Birch bakery 01", None]
    test_df = books(
        spark,
        *(
            entry(i, "2030-02-01", ("599", 99), remarks=text, ledger=2)
            for i, text in enumerate(texts)
        ),
    )
    predictions = suggestions.suggest(test_df, suggestions.train(train_df))
    assert_same_rows(
        predictions.select("posting_no", "suggested_code"),
        [(0, "500"), (10, "500"), (20, "523")],
    )
    untrained_predictions = suggestions.suggest(
        test_df, suggestions.train(train_df.limit(0))
    )
    assert [row.suggested_code for row in untrained_predictions.collect()] == [None] * 3


def test_forecast_outperforms_naive_baseline_without_target_leakage(spark, large_dir):
    forecast_df = learning.forecast_expenses(spark, large_dir)
    labeled = forecast_df.toArrow().to_pandas().dropna()
    assert len(labeled) > 200 and (labeled.forecast >= 0).all()
    assert (labeled.forecast - labeled.actual).abs().median() < 0.9 * (
        labeled.naive - labeled.actual
    ).abs().median()

    target_month = lit(f"{labeled.year_month.iloc[0]}-01").cast("date")
    postings = POSTINGS.read(spark, large_dir)
    perturbed_df = postings.withColumn(
        "amount",
        when(postings.posting_date >= target_month, 7).otherwise(postings.amount),
    )
    columns = ["ledger_id", "forecast", "naive"]
    assert_same_rows(
        forecast.forecast_month(perturbed_df, target_month).select(*columns),
        forecast_df.select(*columns),
    )


def test_forecast_handles_constant_negative_and_short_histories(spark):
    def make_monthly_entries(ledger, amount, month_count):
        return [
            entry(month, f"2030-{month:02}-15", ("500", amount), ledger=ledger)
            for month in range(1, month_count + 1)
        ]

    postings = books(
        spark,
        *make_monthly_entries(1, 100, 9),
        *make_monthly_entries(2, -40, 6),
        *make_monthly_entries(3, 100, 5),
        *make_monthly_entries(4, 0, 7),
    )
    forecast_df = forecast.forecast_month(postings, lit(date(2030, 9, 1))).drop("month")
    assert_same_rows(
        forecast_df, [(1, 100.0, 100, 100), (2, 0.0, -40, None), (4, 0.0, 0, None)]
    )


def test_expense_trends_for_increasing_and_constant_accounts(spark):
    postings = books(
        spark,
        *(
            entry(i, f"2030-{i + 1:02}-01", ("500", 10**12 + 3 * i), ("523", 7))
            for i in range(6)
        ),
    )
    assert_same_rows(
        trends.expense_trends(postings),
        [(1, "500", 6, 3.0, 1e12, 1.0, 1e12 + 18), (1, "523", 6, 0.0, 7.0, None, 7.0)],
    )


@pytest.mark.parametrize("copies, rule_count", [(0, 0), (4, 0), (5, 9)])
def test_association_rules_require_minimum_support(spark, copies, rule_count):
    split_entries = (
        entry(i, "2030-01-01", ("200", -3), ("500", 1), ("523", 2))
        for i in range(copies)
    )
    assert (
        association.mine_association_rules(books(spark, *split_entries)).count()
        == rule_count
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tiny_slices):
    rng = random.Random(8)

    def make_purchase(
        entry_no, code="500", payee="Grocer 01", scale=1, weekday=None, ledger=1
    ):
        day = date(2030, 1, 7) + timedelta(
            weeks=entry_no % 40, days=entry_no % 5 if weekday is None else weekday
        )
        amount = rng.randint(80, 120) * scale
        return entry(
            entry_no,
            day.isoformat(),
            ("100", -amount),
            (code, amount),
            remarks=payee,
            ledger=ledger,
        )

    injected = {
        (900, "amount"): make_purchase(900, scale=1000),
        (901, "accounts"): make_purchase(901, code="595", payee="Notary 01"),
        (902, "payee"): make_purchase(902, payee=None),
        (903, "weekday"): make_purchase(903, weekday=6),
        (904, "coding"): make_purchase(904, code="523"),
    }
    normal_entries = [
        *map(make_purchase, range(200)),
        *(make_purchase(i, "523", "Town rail 01") for i in range(200, 300)),
    ]
    other_ledger_entries = [
        make_purchase(i, code="595", scale=1000, ledger=2) for i in range(50)
    ]
    single_leg_entry = entry(1, "2030-01-01", ("100", 0), ledger=3)
    postings = books(
        spark,
        *normal_entries,
        *injected.values(),
        *other_ledger_entries,
        single_leg_entry,
    )
    ranked = anomalies.rank_entries(postings).collect()

    assert {
        (row.entry_no, row.reason)
        for row in ranked
        if row.ledger_id == 1 and row.place <= 5
    } == set(injected)
    assert sorted(row.place for row in ranked if row.ledger_id == 1) == list(
        range(1, 306)
    )
    assert all(0 <= row.score < 2 for row in ranked if row.ledger_id != 1)
    assert len(ranked) == 356


def test_single_leg_entry_on_usual_payee_account_has_zero_coding_surprise(spark):
    normal_entries = (
        entry(i, "2030-01-07", ("100", -90), ("500", 90), remarks="Grocer 01")
        for i in range(50)
    )
    single_leg_entry = entry(99, "2030-01-07", ("500", 90), remarks="Grocer 01")
    actual = (
        anomalies.rank_entries(books(spark, *normal_entries, single_leg_entry))
        .where("entry_no = 99")
        .first()
    )
    assert (actual.coding_surprise, actual.reason, actual.place) == (0, "accounts", 1)


def test_most_errors_injected_into_realistic_data_rank_in_top_decile(spark, medium_dir):
    postings = POSTINGS.read(spark, medium_dir).selectExpr(
        "*",
        "posting_no div 10 AS entry_no",
        "pmod(xxhash64(ledger_id, entry_no), 200) AS slip",
    )
    is_expense = col("subject_code").startswith("5")
    corrupted_df = postings.withColumns(
        {
            "amount": expr("if(slip = 0, amount * 100, amount)"),
            "subject_code": when(is_expense & (col("slip") == 1), "508").otherwise(
                col("subject_code")
            ),
        }
    )
    injected_df = postings.where(is_expense).where("slip < 2 AND subject_code != '508'")
    ranked_df = anomalies.rank_entries(corrupted_df).selectExpr(
        "*", "place / count(*) OVER (PARTITION BY ledger_id) AS depth"
    )
    recall_df = (
        ranked_df.join(injected_df, ["ledger_id", "entry_no"])
        .groupBy("slip")
        .agg(expr("avg(int(depth <= 0.1))"))
    )
    assert [recall > 0.6 for _, recall in recall_df.collect()] == [True, True]
