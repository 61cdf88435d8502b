"""Models outperform simple baselines on held-out data and handle edge-case inputs."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cupel.learning.errors import ErrorModel, area_under_roc
from cupel.learning.habits import SpendingProfiles
from cupel.learning.limits import LimitModel
from cupel.learning.segments import Segmentation
from cupel.plans import scoring
from tests.awkward import generate_edge_case_rows, write_empty_tables
from tests.support import append_rows, assert_rows_equal, create_df, run_sql


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def count_rows(data_dir: str, table: str) -> int:
    return run_sql(data_dir, f"SELECT count(*) FROM {table}")[1][0][0]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def load_metrics(out_dir) -> dict:
    (path,) = out_dir.rglob("metrics.json")
    return json.loads(path.read_text())


def test_error_model_outperforms_channel_baseline(spark, sample_data, tmp_path):
    scored = scoring.learn_transaction_errors(
        spark, sample_data, str(tmp_path)
    ).toPandas()
    train = query_to_pandas(
        sample_data, "SELECT * FROM bronze_transactions WHERE batch_no <= 1"
    )
    has_error = train.errors.fillna("").str.strip(" ") != ""
    channel_rates = has_error.groupby(train.use_chip.fillna("?")).mean()
    baseline_scores = (
        scored.use_chip.fillna("?").map(channel_rates).fillna(has_error.mean())
    )

    auc = compute_roc_auc(scored.had_error, scored.error_probability)
    assert auc > compute_roc_auc(scored.had_error, baseline_scores) + 0.03
    assert load_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-12)


def test_error_model_recovers_true_rates_on_large_dataset(spark):
    df = spark.range(3_000_000).selectExpr(
        "element_at(array('Chip', 'Swipe', NULL), int(id % 3 + 1)) AS use_chip",
        "if(id DIV 3 % 100 < 2 + 10 * (id % 3), 'bad pin', NULL) AS errors",
        "double(id % 7) AS amount",
        "CAST(NULL AS timestamp_ntz) AS transaction_date",
    )
    rates = ErrorModel.fit(df).score(df).groupBy("use_chip").avg("error_probability")
    expected = {"Chip": 0.02, "Swipe": 0.12, None: 0.22}
    assert dict(rates.collect()) == pytest.approx(expected, abs=0.002)


def test_error_model_is_no_worse_than_baseline_with_many_channels(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        {
            "batch_no": 1 + i % 2,
            "use_chip": f"channel {channel}",
            "amount": rng.uniform(1, 500),
            "errors": "bad pin" if rng.random() < channel / 70 else None,
        }
        for channel in range(60)
        for i in range(200 - 2 * channel)
    ]
    append_rows(tmp_path, "bronze_transactions", rows)
    scored = scoring.learn_transaction_errors(spark, str(tmp_path)).toPandas()
    train = pd.DataFrame(rows).query("batch_no == 1")
    baseline_scores = scored.use_chip.map(
        train.errors.notna().groupby(train.use_chip).mean()
    )
    auc = compute_roc_auc(scored.had_error, scored.error_probability)
    assert auc >= compute_roc_auc(scored.had_error, baseline_scores) > 0.75


def test_every_held_out_transaction_gets_a_probability(spark, odd_data):
    scored = scoring.learn_transaction_errors(spark, odd_data)
    expected = count_rows(odd_data, "bronze_transactions WHERE batch_no > 1")
    assert scored.where("error_probability BETWEEN 0 AND 1").count() == expected


@pytest.mark.parametrize("known_errors", [[None], ["bad pin"], [None, "bad pin"]])
def test_error_model_has_no_label_leakage(spark, tmp_path, known_errors):
    train = [
        {"batch_no": 1, "use_chip": "Chip", "errors": errors} for errors in known_errors
    ] * 50
    held_out = [
        {"batch_no": 2, "use_chip": "Wave", "errors": errors}
        for errors in (None, "bad pin")
    ]
    append_rows(tmp_path, "bronze_transactions", train + held_out)
    first, second = scoring.learn_transaction_errors(spark, str(tmp_path)).collect()
    base_rate = known_errors.count("bad pin") / len(known_errors)
    assert (
        first.error_probability
        == second.error_probability
        == pytest.approx(base_rate, abs=0.1)
    )


def test_roc_auc_gives_half_credit_for_ties(spark):
    df = create_df(
        spark,
        "hit boolean, p double",
        (True, 0.9),
        (True, 0.5),
        (False, 0.5),
        (False, 0),
    )
    assert area_under_roc(df, "hit", "p") == 3.5 / 4
    assert area_under_roc(df.where("hit"), "hit", "p") is None
    near_tie_df = create_df(
        spark, "hit boolean, p double", (True, 0.5 + 1e-12), (False, 0.5)
    )
    assert area_under_roc(near_tie_df, "hit", "p") == 1


def test_limit_model_outperforms_card_type_baseline(spark, sample_data, tmp_path):
    cards = scoring.learn_credit_limit(spark, sample_data, str(tmp_path)).toPandas()
    card_types = query_to_pandas(
        sample_data, "SELECT surrogate_key AS card_sk, card_type FROM dim_cards"
    )
    cards = cards.merge(card_types.fillna("?")).dropna(subset="credit_limit")
    train = cards[~cards.held_out]
    held_out = cards[cards.held_out]
    type_means = held_out.card_type.map(train.groupby("card_type").credit_limit.mean())
    baseline_mae = (
        (held_out.credit_limit - type_means.fillna(train.credit_limit.mean()))
        .abs()
        .mean()
    )

    mae = (held_out.credit_limit - held_out.predicted_limit).abs().mean()
    assert mae < 0.9 * baseline_mae
    assert load_metrics(tmp_path)["mean_absolute_error"] == pytest.approx(mae)
    (model_dir,) = tmp_path.glob("models/credit_limit/*")
    assert (
        LimitModel.load(spark, str(model_dir)).type_means.count()
        == train.card_type.nunique() + 1
    )


def test_every_active_card_gets_a_finite_limit(spark, odd_data):
    cards = scoring.learn_credit_limit(spark, odd_data)
    expected = count_rows(odd_data, "dim_cards WHERE is_active")
    assert cards.where("predicted_limit BETWEEN 0 AND 1e15").count() == expected


def test_limit_model_is_robust_to_missing_customers_and_income_outliers(
    spark, tmp_path
):
    incomes = {
        customer_id: 20_000.0 + 100 * customer_id for customer_id in range(1, 500)
    }
    cards = [
        {
            "card_id": customer_id,
            "client_id": customer_id,
            "credit_limit": income / 5,
            "is_active": True,
        }
        for customer_id, income in incomes.items()
    ]
    incomes[5] = 1e11
    del incomes[10]
    customers = [
        {"customer_id": n, "yearly_income": x, "is_active": True}
        for n, x in incomes.items()
    ]
    append_rows(tmp_path, "dim_cards", cards)
    append_rows(tmp_path, "dim_customers", customers)
    predictions = scoring.learn_credit_limit(spark, str(tmp_path))
    limits = dict(predictions.select("card_id", "predicted_limit").collect())
    assert [limits[5], limits[10], limits[100]] == pytest.approx(
        [14_000, 9_000, 6_000], rel=0.02
    )


@pytest.mark.parametrize("unit", [1e3, 1e306])
def test_limit_model_fits_brand_and_pin_year_at_any_scale(spark, tmp_path, unit):
    cards = [
        {
            "card_id": card_id,
            "card_brand": "ab"[card_id % 2],
            "year_pin_last_changed": 2000 + card_id % 7,
            "credit_limit": unit * (10 + 5 * (card_id % 2) + card_id % 7),
            "is_active": True,
        }
        for card_id in range(4000)
    ]
    append_rows(tmp_path, "dim_cards", cards)
    predictions = scoring.learn_credit_limit(
        spark, write_empty_tables(tmp_path)
    ).toPandas()
    assert list(predictions.predicted_limit) == pytest.approx(
        list(predictions.credit_limit), rel=0.02
    )


def test_limit_model_has_no_label_leakage(spark, awkward_data, tmp_path):
    tables = generate_edge_case_rows()
    for card in tables["dim_cards"]:
        if card["card_id"] % 5 == 0:
            card["credit_limit"] = 1e6
    for name in ("dim_cards", "dim_customers"):
        append_rows(tmp_path, name, tables[name])
    before, after = (
        dict(
            scoring.learn_credit_limit(spark, data_dir)
            .select("card_sk", "predicted_limit")
            .collect()
        )
        for data_dir in (awkward_data, str(tmp_path))
    )
    assert after == pytest.approx(before)


def test_segments_have_lower_inertia_than_single_feature_quantiles(
    spark, sample_data, tmp_path
):
    segmented = scoring.learn_customer_segments(spark, sample_data, str(tmp_path))
    versions = query_to_pandas(
        sample_data, "SELECT surrogate_key AS customer_sk, * FROM dim_customers"
    )
    customers = segmented.where("complete").toPandas().merge(versions, on="customer_sk")
    features = customers[list(scoring.SEGMENT_FEATURES)].astype(float)
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return ((scaled - scaled.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = scaled.groupby(customers.segment).mean()
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    quantile_bins = [
        pd.qcut(scaled[name].rank(method="first"), 5, labels=False) for name in scaled
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest == customers.segment).mean() >= 0.98
    assert compute_inertia(customers.segment) < min(map(compute_inertia, quantile_bins))

    (model_dir,) = tmp_path.glob("models/customer_segments/*")
    active_df = spark.read.parquet(f"{sample_data}/dim_customers.parquet").where(
        "is_active"
    )
    rescored = active_df.select(
        "surrogate_key", Segmentation.load(spark, str(model_dir)).segment()
    )
    assert_rows_equal(rescored, segmented.select("customer_sk", "segment"))


def test_segments_are_assigned_only_to_customers_with_complete_features(
    spark, odd_data
):
    is_complete = " AND ".join(
        f"isfinite({name}::DOUBLE)" for name in scoring.SEGMENT_FEATURES
    )
    sql = f"SELECT surrogate_key, ({is_complete}) IS TRUE AS c, c FROM dim_customers WHERE is_active"
    segmented = scoring.learn_customer_segments(spark, odd_data)
    actual = segmented.selectExpr(
        "customer_sk", "complete", "(segment BETWEEN 0 AND 4) IS TRUE"
    )
    assert_rows_equal(actual, run_sql(odd_data, sql)[1])


def test_anomalous_payments_score_highest_and_report_main_reason(spark, tmp_path):
    rng = random.Random(3)
    noon = datetime(2023, 5, 1, 12)

    def make_typical_payment(i: int) -> dict:
        customer_id = i % 10
        return {
            "transaction_id": i,
            "transaction_date": noon + timedelta(days=i),
            "amount": 5 * 2**customer_id * rng.uniform(0.8, 1.25),
            "customer_id": customer_id,
            "card_id": customer_id,
            "use_chip": "Chip" if customer_id % 2 else "Online",
        }

    payments = [make_typical_payment(i) for i in range(2000)]
    # Each of these anomalies would be normal for a different customer.
    payments[0]["amount"] = 2000.0
    payments[1]["use_chip"] = "Online"
    payments[2]["transaction_date"] = noon.replace(hour=3)
    append_rows(tmp_path, "fact_transactions", payments)
    scored = scoring.learn_unusual_transactions(spark, write_empty_tables(tmp_path))
    top_anomalies = scored.orderBy("unusual_score", ascending=False).limit(3)
    assert_rows_equal(
        top_anomalies.select("transaction_id", "main_reason"),
        [(0, "customer_amount"), (1, "card_channel"), (2, "customer_day_part")],
    )


def test_confirmed_fraud_scores_higher_than_other_payments(spark, sample_data):
    scored = scoring.learn_unusual_transactions(spark, sample_data).toPandas()
    reports = pd.read_parquet(f"{sample_data}/fraud_reports.parquet")
    is_fraud = scored.transaction_id.isin(
        reports.query("outcome == 'CONFIRMED'").transaction_id
    )
    assert compute_roc_auc(is_fraud, scored.unusual_score) > 0.75


def test_categorical_value_counts_do_not_collide(spark):
    """Of 3,000 categories, even-numbered ones occur five times and odd-numbered ones once."""
    events = spark.range(3000).selectExpr(
        "id AS kind", "explode(sequence(1, if(id % 2 = 0, 5, 1)))"
    )
    payments = events.selectExpr(
        "kind", "1 owner", "1D size", "1D peer_mean", "1D peer_variance"
    )
    profiles = SpendingProfiles("card", "owner", ["kind"])
    scored = profiles.score(payments, profiles.learn(payments), col("owner") == 1)
    anomaly_scores = scored.selectExpr("kind % 2", "round(card_kind, 9)").distinct()
    assert_rows_equal(anomaly_scores, [(0, 0), (1, round(5 / 6 * np.log(5), 9))])


def test_every_payment_gets_a_finite_score(spark, odd_data):
    scored = scoring.learn_unusual_transactions(spark, odd_data)
    expected = count_rows(odd_data, "fact_transactions")
    assert scored.where("unusual_score BETWEEN 0 AND 1e9").count() == expected
