"""Detect sales feed deliveries with anomalous volume, product mix or defect rates.

Baseline rates, weekday and monthly seasonality, and daily variance are estimated from the full
history. The schedule and current level are inferred from the deliveries preceding the one being
scored. All scores are on the z-score scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.dates import int_to_date, month_start
from starmart.functions.predicates import concat_matching_names
from starmart.models.signals import (
    baseline_rates,
    period_totals,
    product_categories,
    product_weights,
    compute_signals,
)
from starmart.scratch import materialize, materialize_with_metrics
from starmart.sizing import bounded_tasks

ANOMALY_THRESHOLD = 4.0
# Window size and minimum deliveries for the rolling median that estimates the current level.
RECENT_DELIVERIES, MIN_RECENT_DELIVERIES = 14, 3
# A signal must appear in a week's worth of deliveries before it can become the new baseline.
RECENT_SIGNALS, MIN_RECENT_SIGNALS = 56, 28


def score_deliveries(
    raw_sales: DataFrame, feed: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return one row of anomaly scores per delivery, including expected but missing deliveries.

    ``reasons`` lists the checks that set ``is_anomalous``. Scores never depend on later deliveries,
    so they can be computed before a merge. The first few deliveries for each hour of the day have
    no volume score.
    """
    with bounded_tasks(raw_sales, feed):
        return materialize(_compute_anomaly_scores(raw_sales, feed, raw_products))


def _compute_anomaly_scores(
    raw_sales: DataFrame, feed: DataFrame, raw_products: DataFrame
) -> DataFrame:
    sale_date = F.coalesce(*map(int_to_date, schemas.SALES_DATES))
    history, delivered, categories = run_concurrently(
        feed.sparkSession,
        lambda: product_weights(raw_sales, sale_date),
        lambda: product_weights(feed, F.col("delivered_at")),
        lambda: product_categories(raw_products),
    )
    delays = feed.groupBy(F.col("delivered_at").alias("period")).agg(
        F.median(F.datediff("delivered_at", sale_date)).alias("delay")
    )
    delivery_totals = period_totals(delivered).join(delays, "period")
    volume_scores, rate_scores = run_concurrently(
        feed.sparkSession,
        lambda: _volume_scores(period_totals(history), delivery_totals),
        lambda: _rate_scores(
            compute_signals(delivered, categories), baseline_rates(history, categories)
        ),
    )
    anomaly_checks = {
        "missing": F.col("line_count") == 0,
        "low_volume": (F.col("line_count") > 0)
        & (F.col("volume_score") < -ANOMALY_THRESHOLD),
        "high_volume": F.col("volume_score") > ANOMALY_THRESHOLD,
        "extra_lines": F.col("line_score") > ANOMALY_THRESHOLD,
        "product_mix": F.col("mix_score") > ANOMALY_THRESHOLD,
        "defects": F.col("defect_score") > ANOMALY_THRESHOLD,
    }
    column_renames = {
        "period": "delivered_at",
        "lines": "line_count",
        "orders": "order_count",
    }
    return (
        volume_scores.join(rate_scores, "period", "left")
        .withColumnsRenamed(column_renames)
        .withColumn("reasons", concat_matching_names(anomaly_checks))
        .withColumn("is_anomalous", F.col("reasons").isNotNull())
    )


def _rate_scores(observed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score the signal furthest above its baseline per delivery and kind, by binomial deviance.

    The estimated drift caps the effective sample size, however many orders a delivery has.
    """
    rate = F.col("seen")
    expected = F.col("usual")
    orders = F.col("orders")
    trailing_window = (
        Window.partitionBy("signal").orderBy("period").rowsBetween(-RECENT_SIGNALS, -1)
    )
    recent_rate = F.when(
        F.count("*").over(trailing_window) >= MIN_RECENT_SIGNALS,
        F.percentile((F.col("weight") - 1) / orders, 0.5).over(trailing_window),
    )
    fallback_rate = 0.5 / (orders + 1)
    baseline_rate = F.coalesce(
        F.try_element_at("by_month", F.month("period")), "rate", fallback_rate
    )
    divergence = rate * F.log(rate / expected) + (1 - rate) * F.log(
        (1 - rate) / (1 - expected)
    )
    effective_size = orders / (1 + orders * F.zeroifnull("drift"))
    score = F.when(
        rate > expected, F.bround(F.sqrt(2 * effective_size * F.abs(divergence)), 4)
    )

    def get_top_signal(kind: str) -> Column:
        return F.max(
            F.when((F.col("kind") == kind) & (score > 0), F.struct("score", "signal"))
        )

    return (
        observed.join(baseline, "signal", "left")
        .withColumn("seen", F.col("weight").cast("double") / (orders + 0.5))
        .withColumn("usual", F.greatest(baseline_rate, recent_rate))
        .withColumn("score", score)
        .groupBy("period")
        .agg(
            F.zeroifnull(get_top_signal("line")["score"]).alias("line_score"),
            F.zeroifnull(get_top_signal("mix")["score"]).alias("mix_score"),
            get_top_signal("mix")["signal"].alias("leans_on"),
            F.zeroifnull(get_top_signal("defect")["score"]).alias("defect_score"),
            get_top_signal("defect")["signal"].alias("worst_defect"),
        )
    )


def _fit_seasonality(daily_totals: DataFrame) -> tuple[list[float], list[float], float]:
    """Estimate weekday and month order factors relative to the mean, and daily relative variance.

    Days are weighted by order count, so outlier dates far from the main history have little effect.
    """
    days = materialize(daily_totals.filter(F.col("period").isNotNull()))
    orders = F.col("orders")

    def fit_factors(date_part: Column, cycle_length: int) -> list[float]:
        weighted_mean = F.sum(orders.cast("decimal(18)") * orders) / F.sum(orders)
        means = dict(
            days.groupBy(date_part).agg(weighted_mean.cast("double")).collect()
        )
        mean = sum(sorted(means.values())) / max(len(means), 1)
        return [means[i] / mean if i in means else 1.0 for i in range(cycle_length)]

    weekday_factors = fit_factors(F.weekday("period"), 7)
    month_factors = fit_factors(F.month("period") - 1, 12)
    adjusted = orders / F.lit(weekday_factors)[F.weekday("period")]
    overdispersion = F.bround(
        (F.var_samp(adjusted) - F.avg(adjusted)) / F.avg(adjusted) ** 2, 6
    )
    variance = (
        days.groupBy(month_start("period"))
        .agg(overdispersion.alias("variance"), F.sum(orders).alias("orders"))
        .agg(F.greatest(F.percentile("variance", 0.5, orders), F.lit(0.0)))
    )
    return weekday_factors, month_factors, variance.first()[0]


def _fill_missing_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add a zero-count row for each day on which a regular delivery hour had no delivery."""
    deliveries, metrics = materialize_with_metrics(
        deliveries, last=F.max("period").cast("string")
    )
    latest_period = F.lit(metrics["last"]).cast("timestamp_ntz")
    hour_window = Window.partitionBy(F.hour("period")).orderBy("period")
    is_regular = (
        F.datediff("period", F.lag("period", MIN_RECENT_DELIVERIES).over(hour_window))
        < 7
    )
    gap_days = F.coalesce(
        F.datediff(F.lead("period").over(hour_window), "period") - 1,
        F.timestamp_diff("DAY", F.col("period"), latest_period),
    )
    missing = (
        deliveries.withColumn("gap", F.when(is_regular, gap_days))
        .filter("gap > 0")
        .withColumn("days", F.explode(F.sequence(F.lit(1), "gap")))
        .select(F.timestamp_add("DAY", "days", "period").alias("period"))
        .withColumns({"lines": F.lit(0), "orders": F.lit(0)})
    )
    return deliveries.unionByName(missing, allowMissingColumns=True)


def _volume_scores(daily_totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Score order counts against a seasonally adjusted trailing median for the same hour of day."""
    weekday_factors, month_factors, day_variance = _fit_seasonality(daily_totals)
    hour_window = Window.partitionBy(F.hour("period")).orderBy("period")
    trailing_window = hour_window.rowsBetween(-RECENT_DELIVERIES, -1)
    delay = F.coalesce(
        F.percentile("delay", 0.5).over(trailing_window), "delay", F.lit(0)
    )
    order_date = F.date_sub("period", delay.cast("int"))
    factor = (
        F.lit(weekday_factors)[F.weekday(order_date)]
        * F.lit(month_factors)[F.month(order_date) - 1]
    )
    adjusted = F.nullif("orders", F.lit(0)) / F.col("factor")
    num_recent = F.count(adjusted).over(trailing_window)
    level = F.when(
        num_recent >= MIN_RECENT_DELIVERIES,
        F.percentile(adjusted, 0.5).over(trailing_window),
    )

    # The square-root transform stabilises the variance of counts. The variance is inflated to
    # account for sampling error in the median level.
    expected = F.col("expected_orders")
    variance = (1 + expected * day_variance) * (
        1 + F.pi() / 2 / F.greatest(num_recent, F.lit(1))
    )
    score = 2 * (F.sqrt("orders") - F.sqrt(expected)) / F.sqrt(variance)
    return (
        _fill_missing_deliveries(deliveries)
        .withColumn("factor", factor)
        .withColumn("expected_orders", F.bround(level * F.col("factor"), 2))
        .select(
            "period",
            "lines",
            "orders",
            expected,
            F.bround(score, 4).alias("volume_score"),
        )
    )
