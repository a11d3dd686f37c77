"""Test model accuracy on a holdout year and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallylake.models import queries
from tallylake.models.customer_value import predict_customer_value
from tallylake.models.forecast import forecast_monthly_revenue
from tallylake.models.late_shipment import predict_late_shipment
from tallylake.models.queries import HOLDOUT_START_DATE
from tallylake.models.segments import customer_segments
from tallylake.sources.dataset import SCHEMAS, read_source_tables
from tests.support import assert_same_table, connect_duckdb, create_df, supplied

SIZES = ["sf0.01", "sf0.1"]


@pytest.mark.parametrize("size", SIZES)
def test_forecast_outperforms_prior_year_average_baseline(spark, size):
    forecast_pdf = queries.forecast_monthly_revenue(spark, supplied(size)).toPandas()

    def compute_relative_mae(pdf) -> float:
        errors = pdf[["forecast_revenue", "baseline_revenue"]].sub(
            pdf.actual_revenue, axis=0
        )
        forecast_error, baseline_error = errors.abs().sum()
        return forecast_error / baseline_error

    assert compute_relative_mae(forecast_pdf) <= 1
    assert compute_relative_mae(forecast_pdf.groupby("year_month").sum()) <= 0.9


def test_forecast_reports_correct_actuals_without_data_leakage(spark, awkward_dir):
    payments, customers = read_source_tables(
        spark, awkward_dir, "payments", "customers"
    )
    train_payments = payments.where(col("paymentdate") < HOLDOUT_START_DATE)
    full_df = forecast_monthly_revenue(payments, customers, HOLDOUT_START_DATE)
    train_only_df = forecast_monthly_revenue(
        train_payments, customers, HOLDOUT_START_DATE
    )
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT country, printf('2024-%02d', m) AS year_month,
                  sum(if(year(paymentdate) = 2023, amount, 0))::DOUBLE / 12 AS baseline_revenue,
                  sum(if(year(paymentdate) = 2024 AND month(paymentdate) = m, amount, 0))::DOUBLE
                      AS actual_revenue
           FROM (SELECT *, unnest(range(1, 13)) AS m
                 FROM src_payments JOIN src_customers USING (customernumber))
           GROUP BY country, m HAVING min(paymentdate) < '2024-01-01'"""
    )

    assert_same_table(
        full_df.drop("forecast_revenue").toArrow(), expected.to_arrow_table()
    )
    assert_same_table(
        full_df.drop("actual_revenue").toArrow(),
        train_only_df.drop("actual_revenue").toArrow(),
    )
    assert full_df.toPandas().forecast_revenue.between(0, 1e18).all()


def test_forecast_uses_oldest_year_of_history(spark):
    payments, customers = read_source_tables(
        spark, supplied("sf0.01"), "payments", "customers"
    )
    multiplier = when(
        col("paymentdate").between("2021-06-01", "2021-06-30"), 3
    ).otherwise(1)

    def forecast_june(df) -> float:
        forecast_pdf = forecast_monthly_revenue(
            df, customers, HOLDOUT_START_DATE
        ).toPandas()
        return forecast_pdf.forecast_revenue[forecast_pdf.year_month == "2024-06"].sum()

    assert forecast_june(
        payments.withColumn("amount", col("amount") * multiplier)
    ) > 1.1 * forecast_june(payments)


@pytest.mark.parametrize("months", [3, 12, 30])
def test_constant_revenue_gives_constant_forecast_for_any_history_length(spark, months):
    rows = [
        (1, str(i), date(2023 - i // 12, 12 - i % 12, 1), Decimal(50))
        for i in range(months)
    ]
    customers = create_df(spark, "customernumber long, country string", [(1, "Ay")])
    payments = create_df(spark, SCHEMAS["src_payments"], rows)
    forecast_pdf = forecast_monthly_revenue(
        payments, customers, HOLDOUT_START_DATE
    ).toPandas()
    assert list(forecast_pdf.forecast_revenue) == pytest.approx([50] * 12)


@pytest.mark.parametrize("size", SIZES)
def test_late_shipment_model_meets_auc_and_calibration_thresholds(spark, size):
    shipped_pdf = (
        queries.predict_late_shipment(spark, supplied(size)).dropna().toPandas()
    )
    is_late = shipped_pdf.shipped_late
    ranks = shipped_pdf.late_probability.rank()
    roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()

    assert roc_auc >= 0.78
    assert shipped_pdf.late_probability.mean() == pytest.approx(
        is_late.mean(), abs=0.03
    )


def test_all_holdout_orders_are_scored_without_target_leakage(spark, awkward_dir):
    orders, *other_tables = read_source_tables(
        spark, awkward_dir, "orders", "orderdetails", "customers"
    )
    is_train = col("orderdate") < HOLDOUT_START_DATE
    masked_orders = orders.withColumn("shippeddate", when(is_train, col("shippeddate")))
    full_scores, masked_scores = (
        predict_late_shipment(df, *other_tables, HOLDOUT_START_DATE)
        .drop("shipped_late")
        .toArrow()
        for df in (orders, masked_orders.drop("status", "comments"))
    )

    assert_same_table(full_scores, masked_scores)
    assert len(full_scores) == orders.where(~is_train).count()
    assert full_scores.to_pandas().late_probability.between(0, 1).all()


@pytest.mark.parametrize("size", SIZES)
def test_customer_value_meets_rank_correlation_and_total_error_thresholds(spark, size):
    result_pdf = queries.predict_customer_value(spark, supplied(size)).toPandas()

    assert (
        result_pdf.predicted_value.rank().corr(result_pdf.actual_value.rank()) >= 0.55
    )
    assert result_pdf.predicted_value.sum() == pytest.approx(
        result_pdf.actual_value.sum(), rel=0.25
    )


def test_customer_value_reports_correct_totals_without_data_leakage(spark, awkward_dir):
    [payments] = read_source_tables(spark, awkward_dir, "payments")
    train_payments = payments.where(col("paymentdate") < HOLDOUT_START_DATE)
    full_df, train_only_df = (
        predict_customer_value(df, HOLDOUT_START_DATE)
        for df in (payments, train_payments)
    )
    expected = connect_duckdb(awkward_dir).sql("""SELECT customernumber,
                  sum(if(year(paymentdate) < 2024, amount, 0))::DOUBLE AS past_value,
                  sum(if(year(paymentdate) = 2024, amount, 0))::DOUBLE AS actual_value
           FROM src_payments GROUP BY ALL HAVING min(paymentdate) < '2024-01-01'""")

    assert_same_table(
        full_df.drop("predicted_value").toArrow(), expected.to_arrow_table()
    )
    assert_same_table(
        full_df.drop("actual_value").toArrow(),
        train_only_df.drop("actual_value").toArrow(),
    )
    assert full_df.toPandas().predicted_value.between(0, 1e18).all()


@pytest.mark.parametrize("size", ["sf0.001", *SIZES])
def test_segmentation_converges_to_compact_clusters(spark, size):
    segments_pdf = queries.customer_segments(spark, supplied(size)).toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.35 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "amounts", [["1"], ["1", "-4", "9"], ["1", "50", "9000", "9000.01", "9000.02"]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, amounts):
    rows = [
        (i, "A", date(2024, 1, 1), Decimal(a))
        for i, a in enumerate(amounts + ["1"] * 300)
    ]
    segments_df = customer_segments(create_df(spark, SCHEMAS["src_payments"], rows))
    by_amount = sorted(segments_df.select("monetary", "segment").distinct().collect())
    assert [segment for _, segment in by_amount] == list(range(len(amounts)))


@pytest.mark.parametrize(
    "size, lift", [("sf0.01", 0.9), ("sf0.1", 1.3), ("awkward", 0)]
)
def test_recommendations_are_unpurchased_complete_and_meet_lift_threshold(
    spark, awkward_dir, size, lift
):
    data_dir = awkward_dir if size == "awkward" else supplied(size)
    purchases = connect_duckdb(data_dir).sql(
        """SELECT DISTINCT customernumber, productcode, orderdate < '2024-01-01'
           FROM src_orderdetails
           JOIN src_orders USING (ordernumber) JOIN src_products USING (productcode)
           WHERE quantityordered > 0"""
    )
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, is_train in purchases.fetchall():
        (train_items if is_train else holdout_items)[customer].add(product)
    for customer, rank, product in sorted(
        queries.recommend_products(spark, data_dir).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])

    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    assert recommended.keys() <= train_items.keys()
    for customer, products in train_items.items():
        baseline = set(
            islice((product for product in best_sellers if product not in products), 10)
        )
        eligible = {
            product for product in recommended[customer] if product in buyer_counts
        } - products
        assert len(eligible) == len(recommended[customer]) == len(baseline)
        hits += len(eligible & holdout_items[customer])
        baseline_hits += len(baseline & holdout_items[customer])
    assert hits >= lift * baseline_hits


def test_segmentation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tallylake.models.segments._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        queries.customer_segments(spark, supplied("sf0.01"))
