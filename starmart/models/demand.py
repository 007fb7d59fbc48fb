"""Weekly demand forecasts per category, using classical decomposition into level and seasonality.

Annual seasonality is estimated per category, since categories peak at different times. The level
is an exponentially weighted mean of deseasonalised weekly demand. All windows run over weekly
aggregates, so their size is bounded by the number of weeks.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.layer import Layer
from starmart.plans.fanout import weighted_sales, weighted_total
from starmart.scratch import materialize

FORECAST_WEEKS = 13
WEEKS_PER_YEAR = 52
LEVEL_HALF_LIFE_WEEKS = 9
SEASON_SMOOTHING_WEEKS = 6
# Prior weight, in units sold, that shrinks low-volume seasonal indices toward 1 (no seasonality).
SEASON_PRIOR_UNITS = 20
SPIKE_CAP_FACTOR = 2


def weekly_demand(silver: Layer, start: date) -> DataFrame:
    """Return units sold per non-null category and ``week``, where week 0 begins on ``start``."""
    week = F.floor(F.datediff("sls_order_dt", date_literal(start)) / 7).cast("int")
    return (
        weighted_sales(silver, product_labels=["category"])
        .filter(
            "sls_order_dt IS NOT NULL AND category IS NOT NULL AND sls_quantity > 0"
        )
        .groupBy("category", week.alias("week"))
        .agg(weighted_total("sls_quantity").alias("units"))
    )


def _prepare_history(weekly: DataFrame, spike_factor: float | None) -> DataFrame:
    """Return the weeks before week 0 with gaps filled, spikes capped and an annual ``trend``."""
    history = weekly.filter(F.col("week") < 0)
    window = Window.partitionBy("category").orderBy("week")
    gap_end = F.coalesce(F.lead("week").over(window), F.lit(0)) - 1
    half_year = window.rowsBetween(-WEEKS_PER_YEAR // 4, WEEKS_PER_YEAR // 4)
    year = window.rowsBetween(-WEEKS_PER_YEAR // 2, WEEKS_PER_YEAR // 2 - 1)
    upper_quartile = F.percentile(F.nullif("units", F.lit(0)), 0.75).over(half_year)
    return (
        history.withColumn("weeks", F.sequence("week", gap_end))
        .select("category", "units", F.posexplode("weeks").alias("since_sale", "week"))
        .withColumn(
            "units", F.when(F.col("since_sale") == 0, F.col("units")).otherwise(0)
        )
        .withColumn("units", F.least("units", upper_quartile * F.lit(spike_factor)))
        .withColumn(
            "trend",
            F.when(
                F.count("*").over(year) == WEEKS_PER_YEAR, F.avg("units").over(year)
            ),
        )
    )


def _seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute the smoothed ratio of demand to trend per category and ``week_of_year``."""
    radius = SEASON_SMOOTHING_WEEKS
    weight = 1 - F.abs("shift") / (radius + 1)
    units, trend = (
        F.sum(weight * F.col(name)) + SEASON_PRIOR_UNITS for name in ("units", "trend")
    )
    return (
        history.filter(F.col("trend") > 0)
        .withColumn("shift", F.explode(F.sequence(F.lit(-radius), F.lit(radius))))
        .groupBy(
            "category",
            F.expr(f"pmod(week + shift, {WEEKS_PER_YEAR})").alias("week_of_year"),
        )
        .agg((units / trend).alias("season"))
    )


def forecast_demand(
    weekly: DataFrame,
    start: date,
    num_weeks: int = FORECAST_WEEKS,
    spike_factor: float | None = SPIKE_CAP_FACTOR,
) -> DataFrame:
    """Forecast ``weekly_demand`` from week 0 on and return it alongside actual sales.

    Only earlier weeks are used for training. With less than a year of history, seasonality cannot
    be estimated and the forecast is flat. Each training week is capped at ``spike_factor`` times
    the upper quartile of the surrounding half-year, so that one bulk order isn't mistaken for
    seasonality. Pass ``None`` to disable the cap.
    """
    weekly = materialize(weekly)
    history = materialize(_prepare_history(weekly, spike_factor))
    indices = _seasonal_indices(history)

    def with_seasonal_index(df: DataFrame) -> DataFrame:
        keyed = df.withColumn("week_of_year", F.pmod("week", F.lit(WEEKS_PER_YEAR)))
        return keyed.join(indices, ["category", "week_of_year"], "left").fillna(
            {"season": 1.0}
        )

    seasonal_index = F.col("season")
    weight = F.pow(2.0, F.col("week") / LEVEL_HALF_LIFE_WEEKS)
    level = F.try_divide(F.sum(weight * F.col("units")), F.sum(weight * seasonal_index))
    return (
        with_seasonal_index(history)
        .groupBy("category")
        .agg(F.coalesce(level, F.lit(0.0)).alias("level"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(num_weeks - 1))))
        .transform(with_seasonal_index)
        .join(weekly, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(date_literal(start), F.col("week") * 7).alias("week_start"),
            F.bround(F.col("level") * seasonal_index, 4).alias("forecast_quantity"),
            F.coalesce("units", F.lit(0)).alias("actual_quantity"),
        )
    )
