from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tallystar.functions.signals import SIGNAL_COLUMNS
from tallystar.jobs import JOBS, get_equivalent_sql
from tallystar.plans import learning
from tallystar.sources.warehouse import Warehouse
from tests import tables
from tests.compare import bag, query, records

MOVEMENTS_SQL = (
    "(SELECT DISTINCT * FROM ledger WHERE dest_id IS NOT NULL AND amount >= 0)"
)


def area_under_roc(rows: list[dict], score_col: str) -> float:
    positive_scores = np.array([row[score_col] for row in rows if row["is_fraud"]])
    negative_scores = np.array(
        [row[score_col] for row in rows if row["is_fraud"] is False]
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_classifier_outperforms_scorecard_on_holdout_set(spark, sample, source, target):
    scores_df = learning.fraud_classifier(spark, sample, target)
    holdout = query(
        sample,
        f"SELECT transaction_key, is_fraud FROM {MOVEMENTS_SQL} WHERE step > 2520",
    )
    assert bag(scores_df, *holdout.column_names) == bag(holdout)

    signals = query(sample, get_equivalent_sql(JOBS["scored_transactions"]))
    signal_counts = dict(bag(signals, "transaction_key", "signal_count").keys())
    rows = [
        row | {"signals": signal_counts[row["transaction_key"]]}
        for row in records(scores_df)
    ]
    auc = area_under_roc(rows, "fraud_probability")
    scorecard_auc = area_under_roc(rows, "signals")
    assert auc > max(scorecard_auc, 0.95)
    metrics_df = Warehouse(spark, target)["fraud_model_quality"].select(
        "model", "area_under_roc"
    )
    expected = {"fraud_classifier": auc, "four_signal_scorecard": scorecard_auc}
    assert dict(metrics_df.collect()) == pytest.approx(expected)

    unlabelled = query(
        sample, "SELECT * REPLACE (NULL::BOOLEAN AS is_fraud) FROM ledger"
    )
    folder = tables.write_tables(source, ledger=unlabelled)
    rescored_df = learning.fraud_classifier(spark, folder, target, retrain=False)
    assert bag(rescored_df.drop("is_fraud")) == bag(scores_df.drop("is_fraud"))


def test_classifier_has_no_leakage_from_future_rows_or_labels(spark, sample, source):
    sql = "SELECT * REPLACE (is_fraud <> (step > 2520) AS is_fraud) FROM ledger WHERE step <= 2700"
    folder = tables.write_tables(source, ledger=query(sample, sql))
    past_scores = bag(learning.fraud_classifier(spark, folder).drop("is_fraud"))
    assert past_scores and past_scores < bag(
        learning.fraud_classifier(spark, sample).drop("is_fraud")
    )


@pytest.mark.parametrize("last_step", [-100, 800])
def test_probabilities_are_valid_with_edge_cases_or_empty_training_set(
    spark, awkward, last_step
):
    rows = learning.fraud_classifier(
        spark, awkward, train_until_step=last_step
    ).collect()
    assert rows and all(0 <= row.fraud_probability <= 1 for row in rows)


def test_anomaly_scores_detect_fraud_without_labels_or_triggered_signals(
    spark, sample, source
):
    scores_df = learning.transaction_anomaly_scores(spark, sample)
    rows = records(scores_df)
    assert len(rows) == query(sample, f"FROM {MOVEMENTS_SQL}").num_rows
    assert area_under_roc(rows, "anomaly_score") > 0.9
    assert (
        area_under_roc(
            [row for row in rows if not row["signal_count"]], "anomaly_score"
        )
        > 0.8
    )

    flipped = query(sample, "SELECT * REPLACE (NOT is_fraud AS is_fraud) FROM ledger")
    rescored_df = learning.transaction_anomaly_scores(
        spark, tables.write_tables(source, ledger=flipped)
    )
    assert bag(rescored_df.drop("is_fraud")) == bag(scores_df.drop("is_fraud"))


def test_anomaly_scoring_generalises_to_another_dataset(spark, sample):
    other_folder = str(Path(sample).with_name("sf0.001"))
    rows = records(learning.transaction_anomaly_scores(spark, other_folder))
    assert area_under_roc(rows, "anomaly_score") > 0.85


@pytest.mark.parametrize("place", [4, 1025])
def test_saved_anomaly_model_reports_unseen_location_as_top_reason(
    spark, source, target, place
):
    baseline = [
        tables.ledger_entry(key, 10 + 24 * key, orig_before=10**6) for key in range(30)
    ]
    learning.transaction_anomaly_scores(
        spark, tables.write_tables(source, ledger=baseline), target
    )
    outlier = tables.ledger_entry(
        99, 10 + 24 * 40, orig_before=10**6, location_id=place
    )
    folder = tables.write_tables(source, ledger=[*baseline, outlier])
    scores_df = learning.transaction_anomaly_scores(
        spark, folder, target, retrain=False
    )
    (anomaly,) = scores_df.where("anomaly_score > 0").collect()
    assert (anomaly.transaction_key, anomaly.top_reason) == (99, "UNFAMILIAR_PLACE")


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_signal_weights_match_regression_on_unaggregated_rows(request, spark, data):
    folder = request.getfixturevalue(data)
    sql = f"""
        SELECT {", ".join(SIGNAL_COLUMNS)}, is_fraud::DOUBLE AS label
        FROM fact_transaction JOIN dim_risk_signal USING (risk_signal_key) WHERE is_fraud IN (0, 1)
    """
    facts = query(folder, sql)
    assembler = VectorAssembler(inputCols=list(SIGNAL_COLUMNS), outputCol="features")
    regression = LogisticRegression(regParam=1e-4, standardization=False, tol=1e-10)
    model = regression.fit(
        assembler.transform(spark.createDataFrame(facts)).coalesce(1)
    )

    weights = learning.scorecard_weight_fit(spark, folder).collect()
    expected = np.exp([model.intercept, *model.coefficients])
    assert [row.odds_ratio for row in weights] == pytest.approx(expected, rel=1e-3)
    counts = [
        ("intercept", len(facts)),
        *((n, sum(facts[n].to_pylist())) for n in SIGNAL_COLUMNS),
    ]
    assert [(row.term, row.rows_with_term) for row in weights] == counts


def test_weights_are_finite_under_perfect_separation_and_require_both_classes(
    spark, source
):
    non_fraud = tables.fact(1)
    fraud = tables.fact(2, risk_signal_key=108, is_fraud=1)
    folder = tables.write_tables(source, fact_transaction=[non_fraud, fraud])
    odds = dict(
        learning.scorecard_weight_fit(spark, folder)
        .select("term", "odds_ratio")
        .collect()
    )
    assert 1e3 < odds["has_receiver_ledger_gap"] < 1e7 and odds[
        "is_off_hours"
    ] == pytest.approx(1)
    tables.write_tables(source, fact_transaction=[non_fraud])
    assert learning.scorecard_weight_fit(spark, folder).isEmpty()


def test_segments_are_compact_and_reproducible_from_saved_model(spark, sample, target):
    segments_df = learning.account_segments(spark, sample, target)
    rows = segments_df.collect()
    points = np.log1p(np.array([row[1:5] for row in rows], dtype=float))
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * len(
        points
    ) * points.var(0).sum()
    assert bag(learning.account_segments(spark, sample, target, retrain=False)) == bag(
        segments_df
    )


def test_segment_features_match_sql(spark, awkward):
    sql = f"""
        SELECT account_id, count(sent) AS sent_count, coalesce(sum(sent), 0) AS sent_amount,
            count(received) AS received_count, coalesce(sum(received), 0) AS received_amount
        FROM (
            SELECT unnest([orig_id, dest_id]) AS account_id, unnest([amount, NULL]) AS sent,
                unnest([NULL, amount]) AS received
            FROM {MOVEMENTS_SQL}
        )
        WHERE account_id NOT LIKE 'M%' GROUP BY ALL
    """
    features_df = learning.account_segments(spark, awkward).drop("segment")
    assert bag(features_df) == bag(query(awkward, sql))


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, source):
    ledger = [tables.ledger_entry(n, orig_id=f"C{n}", dest_id="M1") for n in range(3)]
    segments_df = learning.account_segments(
        spark, tables.write_tables(source, ledger=ledger)
    )
    assert bag(segments_df, "segment") == {(0,): 3}


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(
    spark, sample, source
):
    forecast_df = learning.merchant_revenue_forecast(spark, sample)
    actual, naive, predicted = np.array(
        [row[2:] for row in forecast_df.collect()], dtype=float
    ).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(naive - actual).mean()

    history = query(sample, "FROM ledger WHERE step <= 24 * 114")
    rerun_df = learning.merchant_revenue_forecast(
        spark, tables.write_tables(source, ledger=history)
    )
    assert bag(rerun_df.drop("actual_revenue")) == bag(
        forecast_df.drop("actual_revenue")
    )


def test_forecast_is_sensitive_to_months_old_payment(spark, source):
    def run_forecast(oldest_amount: int) -> set:
        amounts = [oldest_amount, *[10, 30] * 56]
        days = enumerate(amounts, 2)
        ledger = [
            tables.ledger_entry(n, 24 * n, "PAYMENT", amount, dest_id="M1")
            for n, amount in days
        ]
        df = learning.merchant_revenue_forecast(
            spark, tables.write_tables(source, ledger=ledger)
        )
        return set(bag(df, "forecast_revenue"))

    assert (run_forecast(12), run_forecast(25)) == ({(12,)}, {(25,)})


def test_forecast_actual_and_naive_revenue_match_sql(spark, awkward):
    sql = f"""
        WITH payments AS (
            SELECT dest_id AS merchant_id, amount,
                DATE '2024-01-01' + floor((step - 1) / 24)::INT AS day
            FROM {MOVEMENTS_SQL} WHERE type_code = 'PAYMENT' AND dest_id LIKE 'M%'
        )
        SELECT merchant_id, DATE '2024-01-03' + ahead::INT AS calendar_date,
            sum(if(day = DATE '2024-01-03' + ahead::INT, amount, 0)) AS actual_revenue,
            sum(if(day = DATE '2023-12-27' + ahead::INT, amount, 0)) AS naive_revenue
        FROM (SELECT *, unnest(range(7)) AS ahead FROM payments)
        GROUP BY merchant_id, ahead HAVING min(day) < DATE '2024-01-03'
    """
    forecast_df = learning.merchant_revenue_forecast(
        spark, awkward, first_day=tables.day(3)
    )
    assert bag(forecast_df.drop("forecast_revenue")) == bag(query(awkward, sql))
    assert all(0 <= row.forecast_revenue < np.inf for row in forecast_df.collect())
