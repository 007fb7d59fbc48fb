"""Market basket analysis. Each order, regardless of size, is treated as a set of products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_key
from starmart.operators.frames import union_all
from starmart.operators.itemsets import Baskets, item_columns

MIN_ORDERS = 3
MIN_SUPPORT_DENOMINATOR = 10_000
MAX_SET_SIZE = 4


def order_baskets(sales: DataFrame) -> Baskets:
    """Build one basket per order from lines with a non-null order number and product key."""
    lines = sales.filter(
        F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
    )
    keys = normalize_key("sls_ord_num").alias("basket"), normalize_key(
        "sls_prd_key"
    ).alias("item")
    return Baskets(lines.select(*keys))


def frequent_product_pairs(sales: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    baskets = order_baskets(sales)
    frequent_items, frequent_pairs = baskets.frequent_sets(min_orders, max_size=2)
    pair_support = F.col("pair_orders").cast("double")
    product_of_supports = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        frequent_pairs.toDF("product_a", "product_b", "pair_orders")
        .join(frequent_items.toDF("product_a", "orders_a"), "product_a")
        .join(frequent_items.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("confidence", pair_support / F.col("orders_a"))
        .withColumn("lift", pair_support * baskets.count / product_of_supports)
    )


def product_sets(
    sales: DataFrame,
    min_orders: int = MIN_ORDERS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
    max_size: int = MAX_SET_SIZE,
) -> DataFrame:
    """Return frequent itemsets of 2 to ``max_size`` products.

    Minimum support is the greater of ``min_orders`` and ``ceil(total orders / support_denominator)``.
    """
    baskets = order_baskets(sales)
    min_support = max(
        min_orders, (baskets.count + support_denominator - 1) // support_denominator
    )
    _, *itemsets_by_size = baskets.frequent_sets(min_support, max_size)
    itemset_dfs = [
        df.withColumn("set_size", F.lit(size))
        for size, df in enumerate(itemsets_by_size, 2)
    ]
    product_columns = [
        f"{name} AS {name.replace('item', 'product')}"
        for name in item_columns(max_size)
    ]
    return union_all(itemset_dfs).selectExpr(
        *product_columns, "set_size", "support AS order_count"
    )
