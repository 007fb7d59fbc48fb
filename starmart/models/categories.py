"""Predict a product's category from its name, product line and cost."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key
from starmart.scratch import scratch_folder

HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 2**14
REG_PARAM = 0.01
L1_RATIO = 0.8
MAX_ITERATIONS = 25


def _feature_tokens() -> Column:
    """Build tokens from lowercased name words (any script), product line and log2 cost bucket."""
    name = F.lower(F.coalesce("product_name", F.lit("")))
    words = F.array_distinct(F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0))
    cost_bucket = F.floor(F.log2(F.greatest("cost", F.lit(1))))
    attribute_tokens = F.array(
        F.concat_ws("=", F.lit("line"), "product_line"),
        F.concat_ws("=", F.lit("cost"), cost_bucket),
    )
    return F.concat(words, attribute_tokens)


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    model = LogisticRegression(
        regParam=REG_PARAM, elasticNetParam=L1_RATIO, maxIter=MAX_ITERATIONS
    ).fit(train_df)
    if model.numClasses > 2:
        return model
    # A binary model's training summary references the session, which cannot be serialised to
    # executors once it has observed metrics. Save and reload the model to drop the summary.
    path = scratch_folder(train_df.sparkSession, "model").uri
    model.save(path)
    return LogisticRegressionModel.load(path)


def classify_products(dim_products: DataFrame) -> DataFrame:
    """Return every product with a ``predicted_category``, null only if there is no training data.

    Products whose key is a multiple of five are ``held_out`` from training to measure accuracy.
    Uses sparse logistic regression because few words predict the category and most are noise.
    """
    products = dim_products.select(
        "product_key",
        "product_name",
        normalize_key("category").alias("category"),
        (F.col("product_key") % HOLDOUT_MODULUS == 0).alias("held_out"),
        _feature_tokens().alias("traits"),
    )
    output_cols = products.columns[:-1]
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    products = hashing_tf.transform(products)
    train_df = products.filter(F.col("category").isNotNull() & ~F.col("held_out"))
    # Safe to collect: the names come from the category lookup, which does not grow with the data.
    categories = sorted(
        row.category for row in train_df.select("category").distinct().collect()
    )
    prediction = F.lit(0)
    category_names = F.lit(categories).cast("array<string>")
    if len(categories) > 1:
        label = F.array_position(category_names, F.col("category")) - 1.0
        products = _fit(train_df.withColumn("label", label)).transform(products)
        prediction = F.col("prediction").cast("int")
    return products.select(
        *output_cols, F.get(category_names, prediction).alias("predicted_category")
    )
