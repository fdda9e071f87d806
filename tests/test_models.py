"""Model tests: exact results where possible, otherwise holdout accuracy and data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.models import (
    demand_forecast,
    demand_index,
    pricing,
    promo_response,
    smoothing,
    spoilage,
    stockout,
    weekly_rhythm,
)
from crisper.models.linear import LinearModel, cross_fit, load_model_metrics
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from crisper.sources.store import Store
from tests.odd_rows import DAYS, make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    group_records,
    make_raw_folder,
    sorted_rows,
    sample_folder,
    run_statement,
)

DAILY_SALES_SCHEMA = "store_id string, product_id string, day date, units_sold long"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def assert_auc_and_calibration(scored_df, min_auc, max_bias):
    """Check the ROC AUC and calibration of (label, probability) rows and return the AUC."""
    labels, probabilities = np.array(scored_df.dropna().collect(), dtype=float).T
    margins = np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_bias
    return auc


def test_smoothing_matches_holt_recurrence(spark, odd_folder):
    sales = [
        row
        for row in run_statement("daily_rows", odd_folder)
        if row["units_sold"] is not None
    ]
    listings = group_records(
        [row for row in sales if row["units_sold"] >= 0], "store_id", "product_id"
    )
    for row in smoothing.smoothed_demand_forecast(spark, odd_folder).collect():
        history = sorted(
            (sale["day"], sale["units_sold"]) for sale in listings.pop(row[:2])
        )
        level, trend = history[0][1], 0
        for _, sold in history[1:]:
            prev_level = level
            level = 0.3 * sold + 0.7 * (level + trend)
            trend = 0.1 * (level - prev_level) + 0.9 * trend
        assert row[2:4] == (len(history), history[-1][0])
        assert row[4:] == pytest.approx((level, trend, max(level + trend, 0)), abs=1e-9)
    assert not listings


def test_demand_index_matches_iterative_proportional_fitting(spark, odd_folder):
    sales = [
        row
        for row in run_statement("daily_rows", odd_folder)
        if (row["units_sold"] or 0) > 0
    ]
    days = sorted({row["day"] for row in sales})
    listings = group_records(sales, "store_id", "product_id")
    units = np.zeros((len(listings), len(days)))
    for i, rows in enumerate(listings.values()):
        for row in rows:
            units[i, days.index(row["day"])] = row["units_sold"]
    index = np.ones(len(days))
    observed = (units > 0).astype(float)
    for _ in range(20_000):
        index = units.sum(0) / (observed.T @ (units.sum(1) / (observed @ index)))

    result = sorted_rows(demand_index.like_for_like_demand_index(spark, odd_folder))
    assert [row[:3] for row in result] == list(zip(days, observed.sum(0), units.sum(0)))
    assert [row[3] for row in result] == pytest.approx(index / index.mean(), rel=1e-8)


def test_demand_index_handles_sparse_overlap_and_disconnected_days(spark):
    demand = [3, 9, 1, 4, 20, 7, 7, 2, 11, 5]
    rows = [
        ("S", f"link {i}", day(offset), (i + 1) ** 2 * demand[offset])
        for i in range(len(demand) - 1)
        for offset in (i, i + 1)
    ]
    rows += [
        ("S", "apart", day(30), 1),
        ("S", "apart", day(32), 3),
        ("S", "alone", day(31), 8),
    ]
    result = sorted_rows(
        demand_index.demand_index(spark.createDataFrame(rows, DAILY_SALES_SCHEMA))
    )
    expected = [*(np.array(demand) / np.mean(demand)), 0.5, 1, 1.5]
    assert [row[3] for row in result] == pytest.approx(expected, rel=1e-8)


def test_products_are_assigned_to_nearest_centroid(spark):
    rows = weekly_rhythm.cluster_demand_profiles(
        spark, sample_folder("sf0.01")
    ).collect()
    profiles = np.array([r.profile for r in rows])
    labels = np.array([r.cluster_no - 1 for r in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == cluster].mean(0) for cluster in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).all()
    assert distances.min(1).sum() <= 0.6 * ((profiles - profiles.mean(0)) ** 2).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    weeks = {
        "flat": [3] * 7,
        "also flat": [10] * 7,
        "mondays": [5, 0, 0, 0, 0, 0, 0],
        "never sold": [0] * 7,
        "no sunday": [4, 4, 4, 4, 4, 4, -1],
    }
    rows = [
        ("S", name, day(n), week[n]) for name, week in weeks.items() for n in range(7)
    ]
    profiles = weekly_rhythm.build_weekday_profiles(
        spark.createDataFrame(rows, DAILY_SALES_SCHEMA)
    )
    also_flat, flat, mondays = sorted_rows(weekly_rhythm.cluster_profiles(profiles))
    assert mondays[1] == [1, 0, 0, 0, 0, 0, 0]
    assert also_flat[2] == flat[2] and {flat[2], mondays[2]} == {1, 2}


def test_forecast_model_beats_mean_baseline_and_can_be_reloaded(spark, tmp_path):
    inputs = Inputs(spark, sample_folder("sf0.01"))
    store = Store(spark, str(tmp_path))
    result = demand_forecast.learn_demand_forecast(spark, inputs.data_dir, store.root)
    actual, baseline, predicted = np.array(result.drop(*LISTING_DAY_KEYS).collect()).T
    assert np.abs(predicted - actual).sum() <= 0.8 * np.abs(baseline - actual).sum()
    metrics = load_model_metrics(store, demand_forecast.MODEL_NAME)
    assert metrics["model_mae"] == pytest.approx(np.abs(predicted - actual).mean())

    holdout_df = inputs.daily.join(result.select(LISTING_DAY_KEYS), LISTING_DAY_KEYS)
    reloaded_result = demand_forecast.forecast(
        LinearModel.load(store, demand_forecast.MODEL_NAME),
        store.read(demand_forecast.PROFILES_TABLE),
        demand_forecast.build_daily_features(holdout_df, inputs.weather_by_day),
    )
    assert_tables_equal(reloaded_result, result)


def test_forecast_does_not_leak_holdout_outcomes(spark, odd_folder, tmp_path):
    holdout_start = DAYS[-1] - timedelta(13)
    daily = [
        row
        for row in run_statement("daily_rows", odd_folder)
        if row["units_sold"] is not None
    ]
    valid_rows = [row for row in daily if row["units_sold"] >= 0]
    holdout_line_nos = {
        row["line_no"] for row in valid_rows if row["day"] >= holdout_start
    }
    tables = make_edge_case_tables()
    for record in tables["store_inventory"]:
        if record["line_no"] in holdout_line_nos:
            record.update(
                units_sold=1, inventory_level=2, units_ordered=3, demand_forecast=4.0
            )
    result, altered = (
        demand_forecast.learn_demand_forecast(spark, folder).drop("units_sold")
        for folder in (odd_folder, make_raw_folder(tmp_path, **tables))
    )
    assert_tables_equal(altered, result)

    training = [row for row in valid_rows if row["line_no"] not in holdout_line_nos]
    listings = group_records(training, "store_id", "product_id")
    rows = result.collect()
    assert len(rows) == len(holdout_line_nos)
    for row in rows:
        mean = np.mean([sale["units_sold"] for sale in listings.get(row[:2], training)])
        assert (
            row.baseline_units == pytest.approx(mean)
            and 0 <= row.predicted_units < np.inf
        )


def test_spoilage_model_beats_rule_baseline(spark, tmp_path):
    inputs = Inputs(spark, sample_folder("sf0.01"))
    store = Store(spark, str(tmp_path))
    result = spoilage.learn_spoilage_risk(spark, inputs.data_dir, store.root)
    auc = assert_auc_and_calibration(
        result.select("spoiled", "spoil_probability"), 0.72, 0.03
    )
    metrics = load_model_metrics(store, spoilage.MODEL)
    assert metrics["rule_auc"] < metrics["auc"] == pytest.approx(auc, abs=1e-3)
    model = LinearModel.load(store, spoilage.MODEL)
    rescored_df = spoilage.score_receipts(model, inputs.receipts, inputs.weather_by_day)
    assert (
        rescored_df.filter("spoil_probability BETWEEN 0 AND 1").count()
        == result.count()
    )


def test_promo_response_model_meets_auc_and_calibration_thresholds(spark):
    result = promo_response.learn_promo_response(spark, sample_folder("sf0.01"))
    assert_auc_and_calibration(
        result.select("resp", "response_probability"), 0.68, 0.02
    )


def test_stockout_model_meets_auc_and_calibration_thresholds(spark):
    result = stockout.learn_stockout_risk(spark, sample_folder("sf0.01"))
    assert_auc_and_calibration(
        result.select("sold_out", "stockout_probability"), 0.8, 0.02
    )
    assert result.select("day").distinct().count() == 14


def test_stockout_features_do_not_leak_same_day_sales_or_future_data(spark, odd_folder):
    daily = Inputs(spark, odd_folder).daily.filter(
        "inventory_level >= 0 AND units_sold >= 0"
    )
    is_today = F.col("day") == DAYS[15]
    masked_cols = {
        name: F.when(~is_today, F.col(name)) for name in ("units_sold", "units_ordered")
    }
    as_of_df = daily.filter(F.col("day") <= DAYS[15]).withColumns(masked_cols)
    assert_tables_equal(
        *(
            stockout.build_stockout_features(df).filter(is_today).drop("sold_out")
            for df in (as_of_df, daily)
        )
    )


def test_cross_fit_excludes_scored_row_and_its_duplicates_from_training(spark):
    rng = random.Random(4)
    other_rows = [(rng.uniform(-1, 1), rng.randint(0, 1)) for _ in range(60)]

    def score_duplicates(label):
        df = spark.createDataFrame(other_rows + [(0.5, label)] * 30, "x double, y int")
        probability, _ = cross_fit(df, ["x"], "y")
        return df.filter("x = 0.5").select(probability.alias("probability"))

    assert_tables_equal(score_duplicates(0), score_duplicates(1))


@pytest.mark.parametrize(
    "job",
    [
        spoilage.learn_spoilage_risk,
        promo_response.learn_promo_response,
        stockout.learn_stockout_risk,
    ],
)
def test_probabilities_are_valid_for_edge_case_and_unlabelled_data(
    spark, odd_folder, tmp_path, job
):
    record = {"inventory_date": "1/1/2024", "store_id": "S", "product_id": "P"}
    unlabelled_dir = make_raw_folder(
        tmp_path,
        product_receipts=[{"category": "Dairy"}],
        promo_customers=[{}],
        store_inventory=[{**record, "inventory_level": 0, "units_sold": 0}],
    )
    for folder in (odd_folder, unlabelled_dir):
        probabilities = [row[-1] for row in job(spark, folder).collect()]
        assert probabilities and all(
            0 <= probability <= 1 for probability in probabilities
        )


def test_markdown_elasticity_predicts_holdout_sales(spark):
    daily = Inputs(spark, sample_folder("sf0.01")).daily
    is_holdout = F.col("day") >= "2024-05-01"
    stats_df = pricing.compute_markdown_stats(daily.filter(~is_holdout))
    elasticity_df = stats_df.join(
        pricing.estimate_markdown_elasticity(stats_df), "product_id"
    )
    markdown_df = daily.filter(is_holdout).filter(
        "discount IN (15, 20) AND holiday_promotion = 0 AND units_sold <= inventory_level"
    )
    actual, baseline, predicted = (
        markdown_df.join(elasticity_df, LISTING_KEYS)
        .selectExpr(
            "sum(units_sold)",
            "sum(mean_sales)",
            "sum(mean_sales * exp(response * (-ln(1 - discount / 100) - mean_depth)))",
        )
        .first()
    )
    assert abs(predicted - actual) < 0.25 * abs(baseline - actual)


def test_markdown_plan_increases_discount_only_while_beneficial(spark, tmp_path):
    elasticities = {"clears": 3.0, "glut": 3.0, "rigid": 0.0, "sells anyway": 3.0}
    closing_stock = {
        "clears": 3900,
        "glut": 50_000,
        "rigid": 3900,
        "sells anyway": 2000,
    }
    records = [
        {
            "inventory_date": str(day(offset)),
            "store_id": "S",
            "product_id": product,
            "category": "Dairy",
            "price": 2.0,
            "discount": (discount := offset % 5 * 5),
            "units_sold": (sold := round(1000 * (1 - discount / 100) ** -elasticity)),
            "inventory_level": sold + closing_stock[product],
        }
        for product, elasticity in elasticities.items()
        for offset in range(1500)
    ]
    plan = pricing.learn_markdown_plan(
        spark, make_raw_folder(tmp_path, store_inventory=records)
    ).collect()
    assert {row.product_id: (row.discount, row.clears) for row in plan} == {
        "clears": (10, True),
        "glut": (20, False),
        "rigid": (0, False),
    }
    for row in plan:
        assert row.price_response == pytest.approx(
            elasticities[row.product_id], abs=0.15
        )


def test_markdown_elasticity_is_clamped_between_zero_and_max_response(spark):
    # With information this large, the prior is negligible and elasticity is signal / information.
    rows = [("falls", -2e12, 1e12), ("rises", 3e12, 1e12), ("soars", 40e12, 1e12)]
    stats_df = spark.createDataFrame(
        rows, "product_id string, signal double, information double"
    )

    def get_elasticities(**kwargs):
        return [
            elasticity
            for _, elasticity in sorted_rows(
                pricing.estimate_markdown_elasticity(stats_df, **kwargs)
            )
        ]

    assert get_elasticities() == pytest.approx([0, 3, 10])
    assert get_elasticities(max_response=50) == pytest.approx([0, 3, 40])


def test_forecast_is_capped_by_max_factor(spark, odd_folder):
    def get_max_prediction(**kwargs):
        forecasts = demand_forecast.learn_demand_forecast(spark, odd_folder, **kwargs)
        return forecasts.agg(F.max("predicted_units")).first()[0]

    assert 0 < get_max_prediction(max_factor=0.01) < get_max_prediction() / 10
