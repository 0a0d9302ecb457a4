"""Tests that models beat simple baselines on holdout data, detect injected patterns and are reproducible."""

import inspect
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.support import tables
from tests.support.compare import run_sql, collect_tuples
from tillhouse.analytics.jobs import transaction_risk_scores
from tillhouse.models import isolation, jobs, sequences
from tillhouse.models.registry import ModelNotTrained
from tillhouse.models.segments import OFFERS
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore
from tillhouse.specs import expand_placeholders


def as_pandas(df):
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def pairwise_auc(scores, labels):
    scores = scores.astype(float)
    return (
        np.sign(np.subtract.outer(scores[labels].values, scores[~labels].values)).mean()
        + 1
    ) / 2


@pytest.fixture(scope="module")
def registry_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("registry"))


@pytest.fixture(scope="module")
def churn(spark, large_sample_dir, registry_dir):
    scored_df = jobs.churn_model(spark, large_sample_dir, store_dir=registry_dir)
    return as_pandas(
        scored_df.join(
            jobs.churn_features(spark, large_sample_dir).drop("churned"), "customer_id"
        )
    )


@pytest.fixture(scope="module")
def defaults(spark, large_sample_dir):
    features_df = jobs.loan_default_features(spark, large_sample_dir).drop("defaulted")
    return as_pandas(
        jobs.loan_default_model(spark, large_sample_dir).join(features_df, "loan_id")
    )


@pytest.fixture(scope="module")
def anomalies(spark, large_sample_dir):
    return as_pandas(jobs.transaction_anomaly_model(spark, large_sample_dir))


def test_stratified_split_holds_out_a_quarter_of_each_class(churn, defaults):
    for _, class_pdf in [*churn.groupby("churned"), *defaults.groupby("defaulted")]:
        assert abs(class_pdf.is_test.sum() - len(class_pdf) / 4) <= 0.5


def test_churn_model_beats_idle_days_baseline_and_reports_correct_metrics(
    spark, churn, registry_dir
):
    test_pdf = churn[churn.is_test]
    true_positives = (test_pdf.churned & test_pdf.predicted_churn).sum()
    expected_metrics = {
        "auc": pairwise_auc(test_pdf.churn_probability, test_pdf.churned),
        "accuracy": (test_pdf.churned == test_pdf.predicted_churn).mean(),
        "precision": true_positives / test_pdf.predicted_churn.sum(),
        "recall": true_positives / test_pdf.churned.sum(),
        "train_rows": len(churn) - len(test_pdf),
        "test_rows": len(test_pdf),
    }
    assert TableStore(spark, registry_dir).read(
        "model_versions"
    ).first().metrics == pytest.approx(expected_metrics)
    assert churn.test_auc.unique() == pytest.approx([expected_metrics["auc"]])
    assert expected_metrics["auc"] > pairwise_auc(test_pdf.days_idle, test_pdf.churned)


def test_loan_default_model_beats_interest_rate_baseline(defaults):
    test_pdf = defaults[defaults.is_test]
    assert defaults.test_auc[0] == pytest.approx(
        pairwise_auc(test_pdf.default_probability, test_pdf.defaulted)
    )
    assert defaults.test_auc[0] > pairwise_auc(
        test_pdf.interest_rate, test_pdf.defaulted
    )


def test_batch_scoring_ranks_current_customers_with_registered_model(
    spark, large_sample_dir, registry_dir, churn
):
    scored_pdf = as_pandas(
        jobs.churn_batch_scoring(
            spark, large_sample_dir, store_dir=registry_dir, retrain=False
        )
    )
    ranked_deciles = scored_pdf.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    ).risk_decile.values
    assert [set(bucket) for bucket in np.array_split(ranked_deciles, 10)] == [
        {decile} for decile in range(1, 11)
    ]
    assert (
        len(scored_pdf) == len(churn)
        and scored_pdf.txn_count.sum() > churn.txn_count.sum()
    )
    probabilities = scored_pdf.churn_probability
    assert (
        probabilities[scored_pdf.days_idle >= 365].mean()
        > probabilities[scored_pdf.days_idle < 30].mean()
    )


def test_scoring_without_trained_model_raises(spark, empty_dir):
    with pytest.raises(ModelNotTrained):
        jobs.churn_batch_scoring(spark, empty_dir, retrain=False)


@pytest.mark.parametrize("default_count", [4, 12])
def test_training_is_skipped_with_too_few_defaults_or_only_defaults(
    spark, tmp_path, caplog, default_count
):
    loans = [
        tables.loan(n, status="Defaulted" if n < default_count else "Paid")
        for n in range(12)
    ]
    scored_df = jobs.loan_default_model(spark, tables.write_bank(tmp_path, loans=loans))
    assert (
        collect_tuples(scored_df, "is_test", "default_probability", "test_auc")
        == [(False, 0.5, 0.5)] * 12
    )
    assert "The fit is skipped" in caplog.text


def test_churn_model_trains_with_one_sample_per_class(spark, tmp_path):
    parent_tables = {
        "customers": [tables.customer(1), tables.customer(2)],
        "accounts": [tables.account(1)],
    }
    data_dir = tables.write_bank(
        tmp_path, bank_transactions=[tables.transaction(1)], **parent_tables
    )
    scored_df = jobs.churn_model(spark, data_dir, trees=2)
    assert collect_tuples(scored_df, "churned", "predicted_churn", "test_auc") == [
        (False, False, 0.5),
        (True, True, 0.5),
    ]


def test_top_one_percent_is_flagged_and_extreme_amounts_score_high(anomalies):
    scores = anomalies.anomaly_score
    assert (anomalies.is_anomaly == (scores > scores.quantile(0.99))).all()
    assert anomalies.is_anomaly.mean() == pytest.approx(0.01, abs=0.0005)
    assert 0 < scores.min() and scores.max() <= 1
    assert scores[anomalies.amount_z.abs() >= 5].median() > scores.quantile(0.9)


@pytest.mark.parametrize("normal_count", [60, 1000])
def test_isolation_forest_detects_injected_outliers_regardless_of_partitioning(
    spark, normal_count
):
    points = [
        *np.random.default_rng(0).normal(size=(normal_count, 2)),
        (9, 9),
        (-9, 8),
        (10, -10),
    ]
    rows = [(row_id, x, y, 1) for row_id, (x, y) in enumerate(points)]
    points_df = create_small_dataframe(
        spark, rows, "id long, x double, y double, same int"
    )

    def collect_scores(df):
        score = isolation.anomaly_score(df, "id", ["x", "y", "same"], len(points))
        return collect_tuples(df.select(score.alias("score"), "id"))

    ranked_scores = collect_scores(points_df)
    assert {row_id for _, row_id in ranked_scores[-3:]} == {
        normal_count,
        normal_count + 1,
        normal_count + 2,
    }
    assert ranked_scores[len(ranked_scores) // 2][0] < 0.5 < ranked_scores[-3][0]
    assert collect_scores(points_df.repartition(3)) == ranked_scores


def test_bitmask_leaf_lookup_matches_brute_force_bounds_check():
    rng = np.random.default_rng(4)
    samples = [
        pd.DataFrame({"tree": n, "draw": 0.0, "point": list(rng.random((256, 3)))})
        for n in range(20)
    ]
    leaves_pdf = pd.concat(map(isolation._grow_tree, samples), ignore_index=True)
    leaves_pdf.columns = ["tree", "leaf", "lows", "highs", "path_length"]
    lower_bounds = np.stack(leaves_pdf.lows)
    upper_bounds = np.stack(leaves_pdf.highs)
    points = np.vstack([rng.normal(size=(200, 3)), upper_bounds[::10].clip(0, 1)])

    in_leaf = (
        (lower_bounds < points[:, None]) & (points[:, None] <= upper_bounds)
    ).all(axis=2)
    assert leaves_pdf.leaf.max() >= 64 and set(in_leaf.sum(axis=1)) == {20}
    assert isolation._build_path_length_scorer(leaves_pdf)(points) == pytest.approx(
        in_leaf @ leaves_pdf.path_length
    )


@pytest.mark.parametrize("row_count", [1, 2, 7])
def test_identical_rows_get_neutral_anomaly_score(spark, row_count):
    df = create_small_dataframe(
        spark, [(n, 5) for n in range(row_count)], "id long, x int"
    )
    scores = collect_tuples(
        df.select(isolation.anomaly_score(df, "id", ["x"], row_count))
    )
    assert [score for (score,) in scores] == pytest.approx([0.5] * row_count)


def test_clustering_converges_labels_by_monetary_value_and_is_deterministic(
    spark, sample_dir
):
    customers_pdf = as_pandas(jobs.customer_segments_offers(spark, sample_dir))
    points = customers_pdf[["recency_days", "frequency", "monetary"]].astype(float)
    points = (points - points.mean()) / points.std()
    centroids = (
        points.groupby(customers_pdf.segment)
        .mean()
        .sort_values("monetary", ascending=False)
    )
    nearest_centroid = (
        np.square(points.values[:, None] - centroids.values).sum(axis=2).argmin(axis=1)
    )

    assert list(centroids.index) == list(OFFERS)
    assert (centroids.index[nearest_centroid] == customers_pdf.segment).mean() >= 0.99
    assert (customers_pdf.next_best_offer == customers_pdf.segment.map(OFFERS)).all()
    assert as_pandas(jobs.customer_segments_offers(spark, sample_dir)).equals(
        customers_pdf
    )


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([], []), ([5], ["Champions"]), ([5, 9, 5], ["Loyal", "Champions", "Loyal"])],
)
def test_segment_count_is_limited_by_distinct_customer_profiles(
    spark, tmp_path, amounts, segments
):
    data_dir = tables.write_bank(
        tmp_path,
        accounts=[tables.account(n, customer_id=n) for n in range(3)],
        bank_transactions=[
            tables.transaction(n, amount, account_id=n)
            for n, amount in enumerate(amounts)
        ],
    )
    customer_segments = collect_tuples(
        jobs.customer_segments_offers(spark, data_dir), "customer_id", "segment"
    )
    assert [segment for _, segment in customer_segments] == segments


def test_model_suite_matches_standalone_runs(
    spark, large_sample_dir, churn, defaults, anomalies
):
    summary = {
        name: metrics
        for name, *metrics in collect_tuples(
            jobs.model_suite_run(spark, large_sample_dir)
        )
    }
    forecast_rows = jobs.branch_revenue_naive_forecast(spark, large_sample_dir).count()
    assert summary == {
        "churn": [len(churn), "auc", churn.test_auc[0]],
        "default": [len(defaults), "auc", defaults.test_auc[0]],
        "fraud": [len(anomalies), "anomalies", anomalies.is_anomaly.sum()],
        "seg": [anomalies.customer_id.nunique(), "segments", 5],
        "forecast": [forecast_rows / 12, "forecast_rows", forecast_rows],
    }


def test_model_suite_ignores_case_and_skips_unknown_names(spark, empty_dir, caplog):
    summary_df = jobs.model_suite_run(
        spark, empty_dir, models=["CHURN", "weather", "Fraud"]
    )
    assert collect_tuples(summary_df) == [
        ("churn", 0, "auc", 0.5),
        ("fraud", 0, "anomalies", 0),
    ]
    assert "no model 'weather'" in caplog.text


@pytest.mark.usefixtures("small_tasks")
def test_transition_probabilities_match_reference_implementation(spark, awkward_dir):
    _, history = run_sql(
        awkward_dir,
        """
        SELECT customer_id, transaction_id,
               (if(transaction_type IN ('Deposit', 'Withdrawal', 'Transfer', 'Payment'), transaction_type, ''),
                abs(amount) >= 100, abs(amount) >= 1000, abs(amount) >= 9000)::VARCHAR
        FROM bank_transactions JOIN accounts USING (account_id) ORDER BY customer_id, transaction_date, transaction_id
        """,
    )
    transitions = {
        curr[1]: (curr[0], prev[2], curr[2])
        for prev, curr in pairwise(history)
        if prev[0] == curr[0]
    }
    counts = Counter(
        key
        for transition in transitions.values()
        for key in (transition, transition[:2], transition[1:], transition[1:2])
    )
    prior_weight = sequences.GLOBAL_PRIOR_WEIGHT
    expected = {
        txn_id: (
            counts[transition]
            - 1
            + prior_weight * counts[transition[1:]] / counts[transition[1:2]]
        )
        / (counts[transition[:2]] - 1 + prior_weight)
        for txn_id, transition in transitions.items()
    }
    scored_df = jobs.transaction_sequence_anomalies(spark, awkward_dir)
    assert dict(
        collect_tuples(scored_df, "transaction_id", "step_probability")
    ) == pytest.approx(expected)


def test_transition_anomalies_are_customer_specific(spark, tmp_path):
    types_by_customer = {
        1: ["Deposit", "Payment"] * 400 + ["Deposit", "Withdrawal"],
        2: ["Deposit", "Withdrawal"] * 20,
    }
    transactions = [
        tables.transaction(
            f"{customer_id}-{n:03d}", account_id=customer_id, transaction_type=txn_type
        )
        for customer_id, txn_types in types_by_customer.items()
        for n, txn_type in enumerate(txn_types)
    ]
    accounts = [
        tables.account(customer_id, customer_id=customer_id)
        for customer_id in types_by_customer
    ]
    data_dir = tables.write_bank(
        tmp_path, accounts=accounts, bank_transactions=transactions
    )
    flagged_df = jobs.transaction_sequence_anomalies(spark, data_dir).where(
        "is_anomaly"
    )
    assert collect_tuples(flagged_df, "transaction_id") == [("1-801",)]


@pytest.mark.parametrize(
    ("telltale", "winner"),
    [("risk_score", "rule_score"), ("window_volume", "isolation_forest")],
)
def test_challenger_selects_model_that_detects_most_cases(
    spark, sample_dir, tmp_path, store_dir, stored, telltale, winner
):
    features_df = jobs.anomaly_features(spark, sample_dir)
    signals_df = transaction_risk_scores(spark, sample_dir).join(
        features_df, "transaction_id"
    )
    # These "confirmed" cases are synthetic test data.
    signals_df.orderBy(signals_df[telltale].desc()).limit(150).select(
        "transaction_id"
    ).write.parquet(f"{tmp_path}/cases")
    comparison_df = jobs.fraud_model_challenger(
        spark, sample_dir, confirmed_cases=f"{tmp_path}/cases", store_dir=store_dir
    )
    rejected, selected = comparison_df.orderBy("is_selected").collect()
    assert (rejected.is_selected, selected.is_selected, selected.model_name) == (
        False,
        True,
        winner,
    )
    assert selected.cases_caught > rejected.cases_caught
    assert (
        max(selected.alert_count, rejected.alert_count)
        <= selected.scored_count / 100 + 1
    )
    assert stored("fraud_model_trials").count() == 2


def test_challenger_reports_case_source_and_prefers_confirmed_cases(
    spark, sample_dir, tmp_path
):
    unlabeled_dir = tables.copy_tables(
        sample_dir, tmp_path, "bank_transactions", "accounts", "customers", "branches"
    )
    confirmed_results, fallback_results = (
        jobs.fraud_model_challenger(spark, data_dir).collect()
        for data_dir in (sample_dir, unlabeled_dir)
    )
    query = expand_placeholders("""
        SELECT count(*) FROM bank_transactions SEMI JOIN ${booked_facts} USING (transaction_id)
        WHERE transaction_date > (SELECT max(transaction_date) FROM bank_transactions) - INTERVAL 365 DAY
          AND lower(transaction_id) IN (SELECT lower(transaction_id) FROM fraud_cases)
    """)
    _, [(case_count,)] = run_sql(sample_dir, query)
    assert {(row.case_source, row.case_count) for row in confirmed_results} == {
        ("fraud_cases", case_count)
    }
    assert {row.case_source for row in fallback_results} == {"known_patterns"}
    assert all(
        sum(row.is_selected for row in results) == 1
        for results in (confirmed_results, fallback_results)
    )


def test_evaluation_period_does_not_leak_into_isolation_forest_training(
    spark, tmp_path, monkeypatch
):
    original_grow = isolation.IsolationForest.grow
    training_sets = []
    monkeypatch.setattr(
        isolation.IsolationForest,
        "grow",
        lambda df, *args: training_sets.append(collect_tuples(df))
        or original_grow(df, *args),
    )
    parent_tables = {
        "customers": [tables.customer(1)],
        "branches": [tables.branch(1)],
        "accounts": [tables.account(1)],
    }
    for amount in (10, 90_000):
        transactions = [
            *(tables.transaction(n, n, at="2025-01-01") for n in range(5)),
            tables.transaction("tried", amount),
        ]
        data_dir = tables.write_bank(
            tmp_path / str(amount), bank_transactions=transactions, **parent_tables
        )
        jobs.fraud_model_challenger(spark, data_dir, trial_days=30)
    assert len(training_sets[0]) == 5 and training_sets[0] == training_sets[1]


@pytest.mark.parametrize(
    "job",
    [
        jobs.churn_model,
        jobs.churn_batch_scoring,
        jobs.loan_default_model,
        jobs.model_suite_run,
    ],
)
def test_boosting_jobs_default_to_100_trees(job):
    assert inspect.signature(job).parameters["trees"].default == 100


def test_excessive_loan_type_cardinality_raises(spark, tmp_path):
    data_dir = tables.write_bank(
        tmp_path,
        loans=[tables.loan(loan_id, loan_type=str(loan_id)) for loan_id in range(1001)],
    )
    with pytest.raises(ValueError, match="more than 1000 types"):
        jobs.loan_default_features(spark, data_dir)
