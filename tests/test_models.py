"""Compare the models with simple baselines on held-out data and check for temporal leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.datasets import open_silver
from starmart.functions.dates import timestamp_literal
from starmart.models import queries, recommendations
from starmart.models.anomalies import score_deliveries
from starmart.models.categories import classify_products
from starmart.models.demand import forecast_demand
from starmart.models.recommendations import recommend_products
from starmart.models.repeat_purchase import predict_repeat_purchase
from starmart.models.segments import RFM_COLUMNS, segment_customers
from starmart.models.signals import product_categories
from starmart.operators.skew import ROWS_PER_TASK_SETTING
from starmart.scratch import materialize
from starmart.sources.snapshot import Snapshot
from tests.support import to_multiset, make_bronze_layer, frame, run_reference_sql

HELD_OUT_FROM = date(2024, 7, 1)
HELD_OUT_THROUGH = date(2024, 12, 31)
FORECAST_START_DATE = date(2024, 9, 30)
WEEKLY_UNITS_SCHEMA = {"category": "string", "week": "int", "units": "bigint"}


def compute_roc_auc(scores, labels):
    positive_ranks = pd.Series(scores).rank()[labels]
    num_positives = labels.sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_segments_are_compact(spark, sample_dir):
    customers = queries.segment_customers(spark, sample_dir).toPandas()
    log_features = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize("rows", [[(3, 1, 10)], [(-5, 0, -1), (0, 0, 0), (0, 0, -70)]])
def test_customers_with_equal_features_share_a_segment(spark, rows):
    segmented = segment_customers(frame(spark, dict.fromkeys(RFM_COLUMNS, "int"), rows))
    assert to_multiset(segmented) == to_multiset([(*row, 0) for row in rows])


def test_repeat_purchase_model_beats_recency_baseline(spark, sample_dir):
    predictions = queries.predict_repeat_purchase(spark, sample_dir).toPandas()
    labels = predictions.bought_again
    recency_auc = compute_roc_auc(pd.to_datetime(predictions.last_order_date), labels)
    assert compute_roc_auc(predictions.probability, labels) > recency_auc
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_every_prior_buyer_has_valid_probability_and_correct_label(spark, odd_dir):
    expected_sql = """
        SELECT buyer, max(day) FILTER (day < '2024-07-01') AS latest,
            bool_or(day BETWEEN '2024-07-01' AND '2024-12-31')
        FROM {order_lines} WHERE buyer IS NOT NULL GROUP BY 1 HAVING latest IS NOT NULL"""
    predictions = queries.predict_repeat_purchase(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert to_multiset(predictions.drop("probability")) == to_multiset(
        run_reference_sql(expected_sql, odd_dir)
    )


@pytest.mark.parametrize(
    "learn",
    [
        lambda sales: recommend_products(sales, HELD_OUT_FROM),
        lambda sales: predict_repeat_purchase(sales, HELD_OUT_FROM, HELD_OUT_THROUGH),
    ],
    ids=["recommendations", "repeat_purchase"],
)
def test_held_out_sales_do_not_leak_into_training(spark, sample_dir, learn):
    sales = open_silver(spark, sample_dir).sales
    train_sales = sales.where(sales.sls_order_dt < HELD_OUT_FROM)
    assert to_multiset(learn(sales).drop("bought_again")) == to_multiset(
        learn(train_sales).drop("bought_again")
    )


@pytest.mark.parametrize("snapshot", ["odd_dir", "sample_dir"])
def test_recommendations_fill_top_k_with_unseen_products_and_beat_popularity(
    request, spark, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(dict)
    for line in to_multiset(
        run_reference_sql("SELECT buyer, product, day FROM {order_lines}", data_dir)
    ):
        if None not in line:
            (purchased if line[2] < HELD_OUT_FROM else held_out)[line[0]].add(line[1])
    for customer, rank, product in queries.recommend_products(
        spark, data_dir
    ).collect():
        recommended[customer][product] = rank
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() <= purchased.keys()
    hits_over_baseline = 0
    for customer, products in purchased.items():
        baseline = set(
            islice((product for product in by_popularity if product not in products), 5)
        )
        assert sorted(recommended[customer].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert recommended[customer].keys() <= buyer_counts.keys() - products
        hits_over_baseline += len(
            held_out[customer] & recommended[customer].keys()
        ) - len(held_out[customer] & baseline)
    assert hits_over_baseline > 0 or len(purchased) < 1000


def test_skew_handling_does_not_change_recommendations(spark, configure, sample_dir):
    sales = open_silver(spark, sample_dir).sales
    expected = to_multiset(recommend_products(sales, HELD_OUT_FROM))
    configure({ROWS_PER_TASK_SETTING: 20})
    assert to_multiset(recommend_products(sales, HELD_OUT_FROM)) == expected


def test_recommendations_match_brute_force_top_k(spark, monkeypatch):
    rng = np.random.default_rng(0)
    captured_families = {}
    original_scorer = recommendations._scored_candidates
    purchased = {
        customer: {
            f"p{(customer % 6 * 12 + offset) % 72}" for offset in rng.geometric(0.2, 7)
        }
        for customer in range(150)
    }

    def capture_and_score(purchases, families, *args):
        captured_families.update({row.product: row for row in families.collect()})
        return original_scorer(purchases, families, *args)

    monkeypatch.setattr(recommendations, "_scored_candidates", capture_and_score)
    lines = [
        ("A", product, buyer, date(2024, 1, 1))
        for buyer in purchased
        for product in purchased[buyer]
    ]
    result = recommend_products(
        frame(spark, schemas.CLEANED[schemas.SALES], lines), HELD_OUT_FROM
    )
    buyer_counts = Counter(line[1] for line in lines)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    product_stats = {
        product: captured_families[rank]
        for rank, product in enumerate(by_popularity, 1)
    }
    prior = recommendations.PRIOR_PURCHASES / len(lines)
    expected = []
    for customer, products in purchased.items():
        family_counts = Counter(product_stats[product].family for product in products)
        scores = {
            p: stats.buyers * (family_counts[stats.family] / stats.size + prior)
            for p, stats in product_stats.items()
        }
        ranked = sorted(
            (p for p in by_popularity if p not in products),
            key=scores.get,
            reverse=True,
        )
        expected += [
            (customer, *recommendation) for recommendation in enumerate(ranked[:5], 1)
        ]
    assert to_multiset(result) == to_multiset(expected)


def generate_synthetic_purchases(spark, num_customers: int):
    """Generate synthetic order lines with 8 to 16 products per buyer, in five preference groups."""
    lines = [
        ("A", f"p{(buyer % 5 * 12 + buyer % 7 + offset) % 60}", buyer, date(2024, 1, 1))
        for buyer in range(num_customers)
        for offset in range(8 + buyer % 9)
    ]
    return frame(spark, schemas.CLEANED[schemas.SALES], lines)


def test_training_pass_shuffles_purchases_only_twice(
    spark, configure, tasks_of, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sales = generate_synthetic_purchases(spark, 1_000)

    def count_shuffled_records(num_passes: int) -> int:
        monkeypatch.setattr(recommendations, "PASSES", num_passes)
        with tasks_of() as tasks:
            recommend_products(sales, HELD_OUT_FROM).collect()
        return sum(task.received for task in tasks)

    def make_empty_candidates(*_):
        return frame(
            spark,
            dict.fromkeys(["customer_id", "share", "product", "score"], "int"),
            [],
        )

    monkeypatch.setattr(recommendations, "_scored_candidates", make_empty_candidates)
    assert count_shuffled_records(1) - count_shuffled_records(0) < 2.5 * sales.count()


def test_splitting_large_groups_does_not_change_recommendations(spark, monkeypatch):
    sales = generate_synthetic_purchases(spark, 60)
    expected = to_multiset(recommend_products(sales, HELD_OUT_FROM))
    monkeypatch.setattr(recommendations, "GROUP_ROWS", 11)
    assert to_multiset(recommend_products(sales, HELD_OUT_FROM)) == expected


def test_forecast_beats_yearly_mean_baseline(spark, sample_dir):
    baseline_sql = """
        SELECT lower(rtrim(category, ' ')), sum(quantity) / 52 FROM {flat_sales}
        WHERE order_date BETWEEN '2023-10-02' AND '2024-09-29' AND quantity > 0 GROUP BY 1"""
    weekly_demand = queries.forecast_category_demand(spark, sample_dir).toPandas()
    baseline = weekly_demand.category.map(
        dict(to_multiset(run_reference_sql(baseline_sql, sample_dir)).keys())
    )
    actuals = weekly_demand.actual_quantity
    assert (weekly_demand.forecast_quantity - actuals).abs().sum() < 0.9 * (
        baseline - actuals
    ).abs().sum()


def test_actual_demand_includes_join_fanout_rows(spark, sample_dir):
    expected_sql = """
        SELECT lower(rtrim(category, ' ')), date_trunc('week', order_date)::DATE,
            sum(quantity)::BIGINT
        FROM {flat_sales} WHERE order_date BETWEEN '2024-09-30' AND '2024-12-29' AND quantity > 0
            AND category IS NOT NULL GROUP BY 1, 2"""
    weekly_demand = queries.forecast_category_demand(spark, sample_dir).drop(
        "forecast_quantity"
    )
    assert to_multiset(weekly_demand) == to_multiset(
        run_reference_sql(expected_sql, sample_dir)
    )


def test_forecast_is_robust_to_outliers_and_future_data(spark):
    rows = [("steady", week, 50_000 if week == -3 else 100) for week in range(-150, 0)]
    rows += [
        ("steady", 2, 9_999),
        ("new", -1, 4),
        ("gone", -20_000, 7),
        ("unborn", 1, 5),
    ]
    weekly_demand = forecast_demand(
        frame(spark, WEEKLY_UNITS_SCHEMA, rows), FORECAST_START_DATE
    ).toPandas()
    assert set(weekly_demand.week_start) == {
        FORECAST_START_DATE + timedelta(weeks=week) for week in range(13)
    }
    forecasts = dict(list(weekly_demand.groupby("category").forecast_quantity))
    assert forecasts.keys() == {"steady", "new", "gone"}
    assert forecasts["steady"].between(95, 115).all()
    assert (forecasts["new"] == 4).all() and (forecasts["gone"] == 0).all()


def test_categories_are_predicted_for_held_out_products(spark, sample_dir):
    products = queries.classify_product_category(spark, sample_dir).toPandas()
    test_set = products[products.held_out & products.category.notna()]
    assert (
        len(test_set) >= 100
        and (test_set.category == test_set.predicted_category).mean() >= 0.8
    )
    assert products.predicted_category.isin(products.category.dropna()).all()


def test_classifier_ignores_held_out_labels_and_normalizes_names(spark):
    def make_product(key):
        name, category = ("Tent", "Shelter") if key % 2 else ("Poêle", "Kitchen ")
        if key % 5 == 0:
            name, category = f"  {name.upper()}\t", "Misfiled"
        return {"product_key": key, "product_name": name, "category": category}

    products = frame(
        spark, schemas.GOLD["dim_products"], [make_product(key) for key in range(1, 41)]
    )
    predictions = classify_products(products).select(
        "product_key", "predicted_category"
    )
    expected = [(key, "shelter" if key % 2 else "kitchen") for key in range(1, 41)]
    assert to_multiset(predictions) == to_multiset(expected)


def test_flags_only_anomalous_deliveries(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    feed = snapshot.sales_feed.where(F.month("delivered_at") < 3)
    products = snapshot.bronze.products.union(snapshot.product_changes)
    products_by_category = (
        product_categories(products).groupBy("category").agg(F.collect_list("known"))
    )
    largest_category, product_numbers = max(
        products_by_category.collect(), key=lambda row: (len(row[1]), str(row[0]))
    )

    def is_delivered_on(day):
        return F.col("delivered_at") == timestamp_literal(
            datetime(2025, 2, day, 12, 15)
        )

    def replicate_delivery(day):
        return feed.where(is_delivered_on(day)).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(9)))
        )

    # Inject six synthetic anomalies.
    extra_orders = replicate_delivery(15).withColumn(
        "sls_ord_num", F.concat("sls_ord_num", "copy")
    )
    single_category_key = F.lit(product_numbers)[
        F.pmod(F.hash("sls_ord_num", "sls_prd_key"), F.lit(len(product_numbers)))
    ]
    product_key = (
        F.when(is_delivered_on(8), "DEFAULT")
        .when(is_delivered_on(9), single_category_key)
        .otherwise(F.col("sls_prd_key"))
    )
    corrupted_feed = (
        feed.where(~is_delivered_on(22))
        .union(extra_orders.union(replicate_delivery(16)).drop("copy"))
        .withColumns(
            {
                "sls_price": F.when(~is_delivered_on(1), F.col("sls_price")),
                "sls_prd_key": product_key,
            }
        )
    )
    scored = materialize(
        score_deliveries(snapshot.bronze.sales, corrupted_feed, products)
    )
    flagged = {row.delivered_at: row for row in scored.where("is_anomalous").collect()}
    expected_reasons = {
        1: "defects",
        8: "product_mix",
        9: "product_mix",
        15: "high_volume",
    }
    expected_reasons |= {16: "extra_lines", 22: "missing"}
    flagged_by_day = {
        day: flagged.pop(datetime(2025, 2, day, 12, 15)) for day in expected_reasons
    }
    assert all(
        reason in flagged_by_day[day].reasons
        for day, reason in expected_reasons.items()
    )
    # At the sample's volume, some deliveries are empty. Any remaining flags must be for those.
    assert flagged.keys().isdisjoint(
        row[0] for row in feed.select("delivered_at").collect()
    )
    assert flagged_by_day[1].worst_defect == "bad_measure"
    assert (flagged_by_day[8].leans_on, flagged_by_day[9].leans_on) == (
        "unknown_product",
        largest_category,
    )

    is_january = F.month("delivered_at") == 1
    january_scores = score_deliveries(
        snapshot.bronze.sales, feed.where(is_january), products
    )
    assert to_multiset(january_scores) == to_multiset(scored.where(is_january))


def test_large_delivery_threshold_allows_for_daily_variation(spark):
    def generate_sales(num_days, orders_per_day, null_percentages):
        date_expr = f"date_add(DATE '2024-01-01', int(id div {orders_per_day}))"
        return spark.range(num_days * orders_per_day).selectExpr(
            "string(id) AS sls_ord_num",
            "'P' AS sls_prd_key",
            f"IF(id % 100 < array({null_percentages})[id div {orders_per_day} % 2], NULL, id) AS sls_cust_id",
            *[
                f"int(date_format({date_expr}, 'yyyyMMdd')) AS {name}"
                for name in schemas.SALES_DATES
            ],
            *[f"1 AS {name}" for name in schemas.SALES_MEASURES],
            f"CAST({date_expr} AS timestamp_ntz) AS delivered_at",
        )

    history = generate_sales(30, 1_000, "4, 8")
    feed = generate_sales(2, 50_000, "9, 30")
    scored = score_deliveries(history, feed, make_bronze_layer(spark).products).orderBy(
        "delivered_at"
    )
    assert [row.reasons for row in scored.collect()] == [None, "defects"]
