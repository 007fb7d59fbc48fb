"""Repeat-purchase prediction using logistic regression on purchase timing features.

The model is trained on a cutoff one horizon earlier, whose labels are known by the prediction
cutoff. No data on or after the prediction cutoff leaks into features or training labels.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.reports.customers import dated_purchases
from starmart.scratch import materialize_with_metrics

# Time constants, in days, of the exponentially decayed purchase counts.
DECAY_DAYS = (90, 365)
# Added to the span of a customer's purchases, so that a single purchase implies a moderate rate.
PURCHASE_RATE_PRIOR_DAYS = 90
REG_PARAM = 0.001


def _build_examples(
    sales: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build pre-cutoff ``features`` and a ``bought_again`` label per cutoff and existing buyer."""
    age = F.datediff("cutoff", "sls_order_dt")
    past_age = F.when(age > 0, age)
    decayed_counts = [F.log1p(F.sum(F.exp(-past_age / days))) for days in DECAY_DAYS]
    recency = F.col("recency")
    tenure = F.col("tenure")
    purchases = F.col("purchases")
    overdue_purchases = (
        recency * purchases / (tenure - recency + PURCHASE_RATE_PRIOR_DAYS)
    )
    features = F.array(
        recency / 365, *map(F.log1p, (recency, tenure, purchases, overdue_purchases))
    )
    return (
        dated_purchases(sales)
        .select("customer_id", "sls_order_dt")
        .distinct()
        .withColumn("cutoff", F.explode(F.array(*map(date_literal, cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            F.count(past_age).alias("purchases"),
            F.array(*decayed_counts).alias("faded"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(purchases > 0)
        .select(
            "customer_id",
            "cutoff",
            F.date_sub("cutoff", recency).alias("last_order_date"),
            F.concat(features, "faded").alias("features"),
            "bought_again",
        )
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the regression and return its probability as a column expression over ``features``."""
    model = LogisticRegression(regParam=REG_PARAM).fit(
        examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
    )
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Predict each existing buyer's purchase ``probability`` from ``cutoff`` through ``end_date``.

    ``bought_again`` is the outcome observed in ``sales``. If the training set is empty or has only
    one class, every buyer gets the smoothed base rate.
    """
    horizon = end_date - cutoff + timedelta(days=1)
    is_training = F.col("cutoff") < date_literal(cutoff)
    examples, metrics = materialize_with_metrics(
        _build_examples(sales, [cutoff - horizon, cutoff], horizon.days),
        examples=F.count_if(is_training),
        returned=F.count_if(is_training & F.col("bought_again")),
    )
    probability = F.lit((metrics["returned"] + 1) / (metrics["examples"] + 2))
    if 0 < metrics["returned"] < metrics["examples"]:
        probability = _fit_probability_expr(examples.filter(is_training))
    return (
        examples.filter(~is_training)
        .withColumn("probability", F.bround(probability, 6))
        .select("customer_id", "last_order_date", "probability", "bought_again")
    )
