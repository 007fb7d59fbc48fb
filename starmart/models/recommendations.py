"""Product recommendations based on customer affinity to learned product families.

Families are found by label propagation on the customer-product graph (after Barber and Clark,
2009). Each purchase casts one vote per iteration, and product pairs are never generated. A
product's score is the customer's purchase count in its family times its share of that family, plus
a small global popularity prior. Only integers are summed, so the result does not depend on row
order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.text import normalize_key
from starmart.operators.joins import join_on, null_safe_equal
from starmart.operators.ordering import number_rows, number_within, top_per_key
from starmart.reports.customers import dated_purchases
from starmart.scratch import materialize, materialize_with_metrics
from starmart.sizing import bounded_tasks

NUM_RECOMMENDATIONS = 5
PASSES = 6
# Purchases only support a family once they exceed this multiple of the count expected by chance.
RESOLUTION = 2
# Weight of the popularity prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 8
RANKS_PER_ROW = 10_000
# Customers and products with more purchases are salted across tasks. Does not affect results.
GROUP_ROWS = 10_000
# Sentinel family ID for the entire catalogue. Real family IDs start at 1.
WHOLE_RANGE = 0


def recommend_products(
    sales: DataFrame, cutoff: date, count: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products, using sales before ``cutoff``."""
    with bounded_tasks(sales):
        return materialize(_build_recommendations(sales, cutoff, count))


def _build_recommendations(sales: DataFrame, cutoff: date, count: int) -> DataFrame:
    purchases, metrics = materialize_with_metrics(
        dated_purchases(sales)
        .filter(
            (F.col("sls_order_dt") < date_literal(cutoff))
            & F.col("sls_prd_key").isNotNull()
        )
        .select("customer_id", normalize_key("sls_prd_key").alias("product_number"))
        .distinct(),
        purchases=F.count("*"),
    )
    total = max(metrics["purchases"], 1)
    buyer_counts = purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    # From here on, the popularity rank serves as the product ID.
    products = number_rows(
        buyer_counts, [F.desc("buyers"), "product_number"], "product"
    )
    ranks = products.select("product_number", "product")
    baskets = purchases.groupBy(F.col("customer_id").alias("owner")).agg(
        F.count("*").alias("owned")
    )
    large_baskets, basket_metrics = materialize_with_metrics(
        baskets.filter(F.col("owned") > GROUP_ROWS), rows=F.count("*")
    )
    # Each iteration joins buyer lists, not single purchases. Only large baskets have ``owned`` set.
    buyer_lists = materialize(
        join_on(purchases, F.col("customer_id"), large_baskets, F.col("owner"), "left")
        .join(products, "product_number")
        .groupBy("product", "owned", _salt_bucket("customer_id", "buyers"))
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customers"))
        .drop("share")
    )
    families = products.selectExpr(
        "product", "buyers", "product AS family", "buyers AS size"
    )
    for iteration in range(PASSES):
        labelled = _with_product_families(buyer_lists, families)
        votes = _leave_one_out_votes(
            _with_top_families(labelled.filter("owned IS NULL"), total)
        )
        if basket_metrics["rows"]:
            votes = votes.union(
                _leave_one_out_votes(
                    _join_top_families(labelled.filter("owned > 0"), total)
                )
            )
        families = _reassign_families(votes, families, total, iteration)
    scored = _scored_candidates(
        _with_product_families(buyer_lists, families), families, total, count
    )
    order_by = [F.desc("score"), "product"]
    top_per_bucket = top_per_key(
        scored, ["customer_id", "share"], order_by, count, "position"
    )
    top_products = top_per_key(
        top_per_bucket, ["customer_id"], order_by, count, "position"
    )
    return top_products.join(ranks, "product").select(
        "customer_id", "position", "product_number"
    )


def _salt_bucket(hash_col: str, rows: str) -> Column:
    """Salt a group of size ``rows`` into buckets of about ``GROUP_ROWS``; null means one bucket."""
    num_buckets = F.coalesce(F.ceil(F.col(rows) / GROUP_ROWS), F.lit(1))
    return F.pmod(F.xxhash64(hash_col), num_buckets).alias("share")


def _with_product_families(buyer_lists: DataFrame, families: DataFrame) -> DataFrame:
    """Return each purchase with its product's ``family`` and that family's ``size`` in purchases."""
    joined = buyer_lists.join(families, "product")
    return joined.withColumn("customer_id", F.explode("customers")).drop("customers")


def _excess_purchases(purchases: Column, sample_size: Column, total: int) -> Column:
    """Return purchases in a family minus ``RESOLUTION`` times the count expected for its size."""
    return purchases - F.col("size") / total * sample_size * RESOLUTION


def _with_top_families(labelled: DataFrame, total: int) -> DataFrame:
    """Add each buyer's top two families by affinity, using a single shuffle by customer."""
    window = Window.partitionBy("customer_id")
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    family_purchases = F.count("*").over(window.orderBy("family").rangeBetween(0, 0))
    basket_size = F.count("*").over(window.orderBy("family").rowsBetween(*full_frame))
    affinity_window = window.orderBy(F.desc("liking"), "family").rowsBetween(
        *full_frame
    )
    candidate = F.struct("liking", "family", "size")
    alternative = F.when(F.col("family") != F.col("choice_1.family"), candidate)
    return (
        labelled.withColumn(
            "liking", _excess_purchases(family_purchases, basket_size, total)
        )
        .withColumn("choice_1", F.first(candidate).over(affinity_window))
        .withColumn(
            "choice_2", F.first(alternative, ignorenulls=True).over(affinity_window)
        )
    )


def _join_top_families(labelled: DataFrame, total: int) -> DataFrame:
    """Compute ``_with_top_families`` with a join, for baskets too large for a window partition."""
    affinities = labelled.groupBy("customer_id", "owned", "family", "size").agg(
        _excess_purchases(F.count("*"), F.col("owned"), total).alias("liking")
    )
    candidate = F.struct("liking", "family", "size")
    top_families = (
        top_per_key(
            affinities, ["customer_id"], [F.desc("liking"), "family"], 2, "place"
        )
        .groupBy(F.col("customer_id").alias("voter"))
        .agg(
            *[
                F.max(F.when(F.col("place") == n, candidate)).alias(f"choice_{n}")
                for n in (1, 2)
            ]
        )
    )
    return labelled.join(top_families, null_safe_equal("customer_id", "voter"))


def _leave_one_out_votes(purchases: DataFrame) -> DataFrame:
    """Return the buyer's top ``family`` for each purchase, excluding that purchase itself."""
    depends_on_this_purchase = F.expr(
        "family = choice_1.family AND choice_1.liking - 1 < coalesce(choice_2.liking, 0.5)"
    )
    choice = F.when(depends_on_this_purchase, F.col("choice_2")).otherwise(
        F.col("choice_1")
    )
    vote_cols = [choice[name].alias(name) for name in ("family", "size")]
    votes = purchases.select(
        "product", "buyers", _salt_bucket("customer_id", "buyers"), *vote_cols
    )
    return votes.filter(F.col("family").isNotNull())


def _reassign_families(
    votes: DataFrame, families: DataFrame, total: int, number: int
) -> DataFrame:
    """Run iteration ``number``: move products to the family their buyers' votes support most."""
    support = _excess_purchases(F.col("count"), F.col("buyers"), total)
    top_family = F.max(F.struct(support, "family", "size", "count"))
    # A bucket with all of a product's votes emits only the winner; salted buckets emit all counts.
    family_if_salted = F.when(F.col("buyers") > GROUP_ROWS, F.col("family"))
    winners = (
        votes.repartition("product", "share")
        .groupBy("product", "share", "buyers", "family", "size")
        .count()
        .groupBy("product", "share", "buyers", family_if_salted)
        .agg(top_family.alias("best"))
        .groupBy("product", "buyers", "best.family", "best.size")
        .agg(F.sum("best.count").alias("count"))
        .groupBy("product")
        .agg(top_family["family"].alias("elected"))
    )
    # Prevent oscillation: if all products moved at once, two could swap families indefinitely.
    can_move = (F.col("elected") < F.col("family")) | (
        (F.col("product") + number) % 2 == 0
    )
    new_family = F.coalesce(F.when(can_move, F.col("elected")), "family").alias(
        "family"
    )
    joined = families.join(winners, "product", "left")
    updated = materialize(joined.select("product", "buyers", new_family))
    sizes = updated.groupBy(F.col("family").alias("sized")).agg(
        F.sum("buyers").alias("size")
    )
    return materialize(
        updated.join(sizes, null_safe_equal("family", "sized")).drop("sized")
    )


def _scored_candidates(
    purchases: DataFrame, families: DataFrame, total: int, count: int
) -> DataFrame:
    """Score unpurchased candidates for each customer's top ``count``, salted by ``share``.

    Scores follow popularity within a family, and across all families the customer has not bought
    from. Each ranking can therefore be truncated to the customer's purchase count in it plus
    ``count``.
    """
    rankings = number_within(
        families, F.col("family"), ["product"], "rank"
    ).unionByName(
        families.withColumns({"family": F.lit(WHOLE_RANGE), "rank": F.col("product")})
    )
    # Generate ranks in chunks, so that arrays stay small even for customers with many purchases.
    chunk_end = f"least(first_in_row + {RANKS_PER_ROW - 1}, count + {count})"
    affinity = F.when(
        F.col("family") != WHOLE_RANGE, F.col("count") / F.col("size")
    ).otherwise(0)
    score = F.col("buyers") * (affinity + PRIOR_PURCHASES / total)
    key_cols = ["customer_id", _salt_bucket("product", "owned"), "product"]
    candidates = (
        purchases.withColumn("family", F.explode(F.array("family", F.lit(WHOLE_RANGE))))
        .groupBy("customer_id", "owned", "family")
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(1L, count + {count}, {RANKS_PER_ROW})) AS first_in_row",
        )
        .selectExpr("*", f"explode(sequence(first_in_row, {chunk_end})) AS rank")
        .join(materialize(rankings), ["family", "rank"])
        .select(*key_cols, score.alias("score"))
    )
    # Union in purchases with a null score to exclude purchased products in the same shuffle.
    return (
        candidates.unionByName(purchases.select(*key_cols), allowMissingColumns=True)
        .repartition("customer_id", "share")
        .groupBy("customer_id", "share", "product")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
